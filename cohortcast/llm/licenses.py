"""Detect licence notices with a positional inverted index of rare words, using only Spark SQL functions.

The first pass computes the document frequency of each template word. Each template is then indexed by its
anchors, the words with the highest inverse document frequency (IDF), and each posting stores the word's offset in
the template. The second pass looks up every occurrence of an anchor in a document. Postings that imply the same
template start position form a candidate, which must contain the template's key phrases and most of its IDF weight.
Document text is never shuffled, and the index size depends only on the templates.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.llm.corpus import (
    fold_ascii_case,
    to_keyed_rows,
    from_keyed_rows,
    sanitized_text,
)
from cohortcast.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate

# Two anchors must agree. Notices with variable wording get extra anchors because some words may be missing.
ANCHORS, ANCHORS_IF_FIXED = 4, 2
# A candidate packs its start position and template index into one integer, so Spark's array set functions
# can use hashing instead of pairwise comparison.
TEMPLATE_BITS = 24
# Number of words by which a notice with variable wording may extend past either end of its template.
SLACK_WORDS = 4
# All non-alphanumeric ASCII characters, listed individually so the regex engine matches them by table lookup.
SEPARATORS = (
    "["
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def _words() -> Column:
    return F.array_remove(F.split(fold_ascii_case(sanitized_text()), SEPARATORS), "")


def _tokenize_template(text: str) -> list[str]:
    """Tokenize template text the same way :func:`_words` tokenizes documents."""
    return [
        word
        for word in re.split(SEPARATORS, text.encode().decode("latin-1").lower())
        if word
    ]


def _word_array(words: Iterable[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), body)[0]


def compute_idf(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the smoothed inverse document frequency of each template word over all documents."""
    vocabulary = sorted(
        {
            word
            for template in templates
            for word in _tokenize_template(template.wording)
        }
    )
    doc_words = docs.select(
        F.explode(F.array_intersect(_words(), _word_array(vocabulary)))
    )
    doc_freqs = dict(doc_words.groupBy("col").count().collect())
    n_documents = docs.count()
    return {
        word: 1 + math.log((1 + n_documents) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, Column]:
    """Map each anchor word to its postings: template index, offset in the template and anchor rank."""
    postings = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = _tokenize_template(template.wording)
        if len(words) < 2:
            raise ValueError(
                f"a template needs two words or more: {template.wording!r}"
            )
        rarest = sorted(enumerate(words), key=lambda item: -idf[item[1]])
        for anchor, (offset, word) in enumerate(
            rarest[: ANCHORS if template.key_phrases else ANCHORS_IF_FIXED]
        ):
            postings[word].append(
                f"struct({template_id} AS template, {offset} AS offset, {anchor} AS anchor)"
            )
    return {
        word: F.expr(f"array({', '.join(entries)})")
        for word, entries in postings.items()
    }


def _find_candidates(words: Column, postings: Mapping[str, Column]) -> Column:
    """Return the packed (start, template) candidates supported by at least two anchors."""
    index = F.map_from_arrays(_word_array(postings), F.array(*postings.values()))

    def lookup_votes(word: Column, pos: Column) -> Column:
        def to_vote(posting: Column) -> Column:
            candidate = (
                F.shiftleft((pos - posting.offset).cast("long"), TEMPLATE_BITS)
                + posting.template
            )
            return F.struct(posting.anchor.alias("anchor"), candidate.alias("claim"))

        return F.when(word.isin(list(postings)), F.transform(index[word], to_vote))

    def intersect_votes(votes: Column) -> Column:
        by_anchor = [
            F.filter(votes, lambda vote: vote.anchor == anchor).claim
            for anchor in range(ANCHORS)
        ]
        return F.array_distinct(
            F.concat(*[F.array_intersect(a, b) for a, b in combinations(by_anchor, 2)])
        )

    return _bind_once(
        F.flatten(F.array_compact(F.transform(words, lookup_votes))), intersect_votes
    )


def _catalogue_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> Column:
    words = _tokenize_template(template.wording)
    total_idf = sum(idf[word] for word in words)
    phrases = [
        f" {' '.join(_tokenize_template(phrase))} "
        for phrase in template.key_phrases or [template.wording]
    ]
    return F.struct(
        F.lit(template.label).alias("label"),
        _word_array(words).alias("words"),
        _word_array(repr(idf[word] / total_idf) for word in words)
        .cast("array<double>")
        .alias("weights"),
        F.lit(phrases).alias("phrases"),
        F.lit(SLACK_WORDS if template.key_phrases else 0).alias("slack"),
    )


def _verify_candidates(
    words: Column, candidates: Column, catalogue: Column, min_score: float
) -> Column:
    def verify(candidate: Column) -> Column:
        template_id = F.pmod(candidate, 1 << TEMPLATE_BITS).cast("int")
        start = F.shiftright(candidate, TEMPLATE_BITS).cast("int")
        entry = catalogue[template_id]
        first = F.greatest(start - entry.slack, F.lit(0))
        end = start + F.size(entry.words) + entry.slack

        def match_span(span: Column) -> Column:
            passage = F.concat(F.lit(" "), F.array_join(span, " "), F.lit(" "))
            missing_weights = F.zip_with(
                entry.words,
                entry.weights,
                lambda word, idf: F.when(~F.array_contains(span, word), idf),
            )
            score = F.aggregate(
                F.array_compact(missing_weights),
                F.lit(1.0),
                lambda acc, weight: acc - weight,
            )
            match_start = F.greatest(start, F.lit(0)).alias("start")
            template = template_id.alias("template")
            match = F.struct(
                match_start, template, entry.label.alias("label"), score.alias("score")
            )
            return F.when(
                F.forall(entry.phrases, lambda phrase: passage.contains(phrase))
                & (score >= min_score),
                match,
            )

        # Fetch words by index because slicing would copy the whole word array for every candidate.
        return _bind_once(
            F.array_compact(
                F.transform(F.sequence(first, end - 1), lambda i: F.get(words, i))
            ),
            match_span,
        )

    return F.sort_array(F.array_compact(F.transform(candidates, verify)))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = BASE_PHRASES + NOTICES,
    min_score: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and ``matches``, the detected notices ordered by position, to every row.

    Each match has its implied zero-based ``start`` word position, the ``template`` index and ``label``, and a
    ``score``, the fraction of the template's IDF weight that is present. Null and empty texts have no words
    and no matches, and duplicate rows each get their own result. Other columns pass through.
    Runtime is linear in text length, and a long text needs about twenty times its size in executor heap.
    """
    idf = compute_idf(docs, templates)
    catalogue = F.array(*[_catalogue_entry(template, idf) for template in templates])
    words = F.col("words")
    matches = _verify_candidates(
        words,
        _find_candidates(words, _build_postings(templates, idf)),
        catalogue,
        min_score,
    )
    return from_keyed_rows(
        to_keyed_rows(docs).withColumn("words", _words()),
        docs,
        n_words=F.size(words).cast("long"),
        matches=matches,
    )
