import math
import random
import re
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortcast.llm import familiarity, jobs, quality, toxicity
from cohortcast.llm.pu_learning import (
    TrainingConfig,
    best_bin_prior,
    sample_examples,
    non_negative_risk,
    score_histogram,
    sigmoid,
)
from cohortcast.llm.words import split_words
from cohortcast.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, tokenize_words, prose

JOBS = {"toxic": (jobs.toxicity_scores, 4, 2), "quality": (jobs.quality_scores, 5, 0)}


def ids(spark, values):
    return create_local_df(spark, [(value,) for value in values], "doc_id long")


def test_pu_risk_approximates_supervised_risk_and_stays_non_negative():
    rng = np.random.default_rng(0)
    labelled = np.arange(200_000) < 50_000
    y_true = labelled | (rng.random(len(labelled)) < 0.7)
    margins = rng.normal(np.where(y_true, 1.0, -2.0))
    supervised_risk = sigmoid(np.where(y_true, -margins, margins))[~labelled].mean()
    assert non_negative_risk(margins, labelled, ~labelled, 0.7)[0] == pytest.approx(
        supervised_risk, abs=0.005
    )
    assert non_negative_risk(np.where(labelled, 30.0, -30.0), labelled, ~labelled, 0.7)[
        0
    ] == pytest.approx(0, abs=1e-9)


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.85])
def test_estimates_class_prior_from_scores(prior):
    rng = np.random.default_rng(0)
    unlabelled = rng.normal(np.where(rng.random(20_000) < prior, 4, 0))
    thresholds = np.sort(rng.normal(4, size=5000))
    assert best_bin_prior(
        thresholds, score_histogram(thresholds, unlabelled)
    ) == pytest.approx(prior, abs=0.02)


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, [(n, str(n)) for n in range(2000)])
    positive_ids = ids(spark, range(0, 2000, 2))
    sample, repartitioned = (
        sample_examples(d, positive_ids, TrainingConfig(max_examples=50)).toPandas()
        for d in (docs, docs.repartition(3))
    )
    assert sample.positive.sum() == sample.unlabelled.sum() == 50 and set(
        sample.doc_id
    ) == set(repartitioned.doc_id)
    assert (sample.doc_id[sample.positive] % 2 == 0).all()


def test_detects_unlabelled_toxic_text_including_at_end_of_long_document(spark):
    # "Grobnik" and its inflections are synthetic insults.
    rows = [
        (100 + n, prose(n) + (f" Grobnik{n % 50} grobnik{n % 7}" if n % 5 == 0 else ""))
        for n in range(600)
    ]
    model = toxicity.fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS),
        ids(spark, [None, 100, *range(100, 700, 15)]),
        0.2,
    )
    unseen = [(1000, prose(0, 50_000) + " grobniks")]
    scored = toxicity.score_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS + unseen), model
    ).collect()
    assert len(scored) == 601 + len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in scored if row.score >= 0.3} == {
        1000,
        *range(100, 700, 5),
    }


def test_document_frequency_counts_terms_once_per_document(spark):
    rows = [(100 + n, "one " * n + "two" * (n % 2)) for n in range(50)]
    terms = enumerate(split_words(pa.array(["one two six"])).hashes.view(np.int64))
    docs = documents(spark, rows + EDGE_CASE_ROWS).repartition(5)
    terms_df = create_local_df(spark, terms, "place int, term long")
    assert [
        row.holders
        for row in toxicity.with_document_frequency(docs, terms_df)
        .orderBy("place")
        .collect()
    ] == [49, 25, 0]


def test_detects_rare_insults_in_large_vocabulary(spark):
    # All words, including the 200 insults, are synthetic.
    rng = random.Random(0)
    insults, common = (
        ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(n)]
        for n in (200, 30_000)
    )
    rows = [
        (n, " ".join(rng.choices(common, k=100) + rng.choices(insults, k=n % 5 == 0)))
        for n in range(10_000)
    ]
    docs = documents(spark, rows)
    positive_ids = ids(spark, [n for n in range(0, 10_000, 5) if n % 4])
    assert (
        toxicity._compute_document_frequencies(docs.join(positive_ids, "doc_id"))
        .where("holders > 1")
        .count()
        > 100_000
    )
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, positive_ids, 0.2)
    )
    held_out = scored.where("doc_id % 4 = 0").select("doc_id", "score").toPandas()
    rates = (held_out.score >= 0.3).groupby(held_out.doc_id % 5 == 0).mean()
    assert rates[True] >= 0.9 and rates[False] <= 0.05


def test_toxicity_scores_match_reference_sum_of_word_and_stem_weights():
    def hash_word(word):
        return split_words(pa.array([word])).hashes.view(np.int64)[0]

    stem_weights = {"kalo": -0.7, "mirent": 0.4}
    word_weights = {"ka": 0.3, "漢字": 1.5, "a" * 30_000: -2.0}
    terms = [
        *(int.from_bytes(stem.encode(), "little") for stem in stem_weights),
        *map(hash_word, word_weights),
    ]
    model = toxicity.ToxicityModel(
        pd.Index(terms),
        [np.array([*stem_weights.values(), *word_weights.values()]), np.array([-1.0])],
    )
    for _, text in EDGE_CASE_ROWS:
        doc_words = {word[0].decode() for word in tokenize_words(text)}
        margin = (
            sum(weight for word, weight in word_weights.items() if word in doc_words)
            - 1
        )
        margin += sum(
            weight
            for stem, weight in stem_weights.items()
            if any(word.startswith(stem) for word in doc_words)
        )
        assert model.score(pa.array([text or ""])).to_pylist() == pytest.approx(
            [1 / (1 + math.exp(-margin))]
        )


def test_quality_features_match_reference():
    def get_words(text):
        return [word[0] for word in tokenize_words(text)]

    def get_trigrams(text):
        data = f"  {text}  ".encode().lower()
        return [data[start : start + 3] for start in range(len(data) - 2)]

    def get_fold(text):
        return int(split_words(pa.array([text])).hashes.sum()) % 2

    trusted = [prose(seed, 6) for seed in range(8)]
    texts = [
        "",
        "Ka ka ka, 12!\n#é",
        "ab " * 9,
        "kalomirentusadoni",
        trusted[0],
        prose(9, 6),
    ]
    ngram_model = familiarity.Familiarity(familiarity.count_ngrams(pa.array(trusted)))
    for text, actual in zip(
        texts, quality.text_statistics(pa.array(texts), ngram_model)
    ):
        data, words = text.encode(), get_words(text)
        byte_counts = Counter(
            next(n for n, kind in enumerate(quality.BYTE_KINDS) if byte in kind)
            for byte in data
        )
        word_flags = (
            [len(w) <= 3 for w in words],
            [len(w) > 12 for w in words],
            [a == b for a, b in pairwise(words)],
        )
        ngram_lists = [
            list(zip(*[words[start:] for start in range(order)])) or [()]
            for order in (1, 3)
        ]
        ratios = [byte_counts[n] / (len(data) + 1) for n in range(8)] + [
            sum(flags) / (len(words) + 1) for flags in word_flags
        ]
        ratios += [1 - len(set(ngrams)) / len(ngrams) for ngrams in ngram_lists]
        out_of_fold = [other for other in trusted if get_fold(other) != get_fold(text)]
        counts = Counter(
            ngram
            for other in out_of_fold
            for trigram in get_trigrams(other)
            for ngram in (trigram, trigram[:2])
        )
        surprisals = [
            -math.log2((counts[trigram] + 0.1) / (counts[trigram[:2]] + 25.6))
            for trigram in get_trigrams(text)
        ]
        oov_rate = sum(
            word not in get_words(" ".join(out_of_fold)) for word in words
        ) / (len(words) + 1)
        assert actual == pytest.approx(
            [
                *np.sqrt(ratios),
                math.log1p(len(words)) / 10,
                np.mean(surprisals) / 8,
                oov_rate,
            ]
        )


@pytest.mark.parametrize("kind", JOBS)
def test_gradients_match_finite_differences(kind):
    rng = np.random.default_rng(0)
    positive = np.arange(60) < 20
    if kind == "toxic":
        model = toxicity.ToxicityModel(
            pd.Index(range(5)), [rng.normal(size=5), rng.normal(size=1)]
        )
        features = pa.array([np.flatnonzero(rng.random(5) < 0.4) for _ in positive])
    else:
        features = rng.random((60, 3))
        model = quality.Network.fit(
            features, positive, ~positive, 0.3, TrainingConfig(steps=4)
        )
    margins, backward = model.forward(features)
    for params, gradients in zip(
        model.parameters,
        backward(non_negative_risk(margins, positive, ~positive, 0.3)[1]),
    ):
        for index in np.ndindex(params.shape):
            risks = []
            for step in (1e-6, -2e-6, 1e-6):
                params[index] += step
                risks.append(
                    non_negative_risk(
                        model.forward(features)[0], positive, ~positive, 0.3
                    )[0]
                )
            assert gradients[index] == pytest.approx(
                (risks[0] - risks[1]) / 2e-6, abs=1e-8
            )


def test_rejects_reversed_text_and_random_consonants(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{table}.parquet")
        for table in ("documents", "labels")
    )
    model = quality.fit_quality(docs, labels.where("quality = 1"))
    rng = random.Random(0)
    clean_texts = (
        docs.join(labels.where("quality = 1"), "doc_id").toPandas().text.tolist()
    )
    # These texts are deliberately corrupted.
    consonants = [
        re.sub("[a-z]", lambda _: rng.choice("bcdfghjklmnpqrstvwxz"), text)
        for text in clean_texts
    ]
    variants = clean_texts, [text[::-1] for text in clean_texts], consonants
    acceptance_rates = [
        np.mean(model.score(pa.array(texts)).to_numpy() >= 0.3) for texts in variants
    ]
    assert acceptance_rates == pytest.approx([1, 0, 0], abs=0.02)


def test_prior_is_estimated_from_full_corpus_not_sample(spark):
    config = TrainingConfig(max_examples=400)
    trusted = ids(spark, range(1, 4000, 2))
    sample = sample_examples(
        documents(spark, [(n, "") for n in range(4000)]), trusted, config
    )
    sampled_ids = {row.doc_id for row in sample.collect()}
    low_quality_ids = {
        n for n in range(4000) if n % (4 if n in sampled_ids else 2) == 0
    }
    # The low-quality documents are synthetic.
    docs = documents(
        spark,
        [
            (n, prose(n).replace(" ", " | ") if n in low_quality_ids else prose(n))
            for n in range(4000)
        ],
    )
    assert quality.fit_quality(docs, trusted, training=config).prior == pytest.approx(
        1 - len(low_quality_ids) / 4000, abs=0.05
    )


def test_ngram_counts_and_network_use_all_documents_with_small_shards(spark):
    config = TrainingConfig(max_examples=200)
    trusted = range(1, 2000, 2)
    sample = sample_examples(
        documents(spark, [(n, "") for n in range(2000)]), ids(spark, trusted), config
    )
    low_quality_ids = set(range(0, 2000, 4)) - {row.doc_id for row in sample.collect()}
    # The low-quality documents are synthetic. A shard-sized sample would contain none of them.
    docs = documents(
        spark,
        [
            (n, prose(n).upper() if n in low_quality_ids else prose(n))
            for n in range(2000)
        ],
    )
    model = quality.fit_quality(docs, ids(spark, trusted), training=config)
    assert (
        model.familiarity.counts
        == familiarity.count_ngrams(pa.array(map(prose, trusted)))
    ).all()
    assert {
        row.doc_id
        for row in quality.score_quality(docs, model).where("score < 0.3").collect()
    } == low_quality_ids


def test_rejects_low_quality_documents_without_negative_labels(spark):
    # The low-quality documents are synthetic.
    rows = [
        (100 + n, prose(n).replace(" ", " | ") if n % 4 == 0 else prose(n))
        for n in range(1200)
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    model = quality.fit_quality(docs, ids(spark, [None, 101, *range(101, 1300, 4)]))
    scored = quality.score_quality(docs, model).toPandas()
    assert model.prior == pytest.approx(0.75, abs=0.05)
    assert (
        len(scored) == len(rows + EDGE_CASE_ROWS) and scored.score.between(0, 1).all()
    )
    assert scored[scored.text.fillna("") == ""].score.round(12).nunique() == 1
    regular = scored[scored.doc_id.between(100, 1300)]
    assert ((regular.score >= 0.3) == (regular.doc_id % 4 > 0)).mean() > 0.99


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scores_are_constant_without_positive_examples(spark, rows):
    docs = documents(spark, rows)
    unmatched_ids = ids(spark, [12345])
    toxicity_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, unmatched_ids, 0.1)
    )
    quality_df = quality.score_quality(docs, quality.fit_quality(docs, unmatched_ids))
    assert [row.score for row in toxicity_df.collect()] == pytest.approx(
        [0.1] * len(rows)
    )
    assert [row.score for row in quality_df.collect()] == [0.5] * len(rows)


@pytest.mark.parametrize(
    "label, least_found, most_mistaken", [("toxic", 0.8, 0.02), ("quality", 0.99, 0.05)]
)
def test_held_out_recall_and_false_positive_rate(
    spark, large_dir, label, least_found, most_mistaken
):
    job, n_folds, fold = JOBS[label]
    scored = job(spark, large_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    rates = held_out.groupby(label).predicted.mean()
    assert rates[1] >= least_found and rates[0] <= most_mistaken


@pytest.mark.parametrize("label", JOBS)
def test_held_out_labels_and_metadata_columns_do_not_affect_scores(
    spark, small_dir, tmp_path, label
):
    job, n_folds, fold = JOBS[label]
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    labels.loc[
        [
            zlib.crc32(str(doc_id).encode()) % n_folds == fold
            for doc_id in labels.doc_id
        ],
        label,
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    docs.assign(lang="xx", source="yy")[::-1].to_parquet(
        tmp_path / "documents.parquet", index=False
    )
    before, after = (
        job(spark, input_dir).orderBy("doc_id").toPandas().score
        for input_dir in (small_dir, str(tmp_path))
    )
    assert np.allclose(before, after, rtol=0, atol=1e-12)
