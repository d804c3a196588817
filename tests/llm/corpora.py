"""Small test corpora. All text is synthetic."""

import hashlib
import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.runtime import create_local_df

SYLLABLES = "ka lo mi ren tu sa vé do ni ßa pe gor".split()
# Names the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "key others score ids words lines dropped count ranges result both data page rank text_sha256 length size id "
    "labels first kept _salt odd.name found spans cuts digest form query terms counted item_id original"
).split()


def prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, prose(4)),
    (4, prose(4)),
    (5, prose(5)),
    (5, prose(55) + "\n" + prose(4)),
    (None, prose(5)),
    (None, None),
    (None, prose(6)),
    (-7, "Ünï ΣΑΣ İ K 漢字 😀\x00 é   x <|endoftext|>it's 12\n\n  end "),
    (2**62, prose(8, 60_000)),
    (9, "a" * 30_000),
    (10, "ab " * 400),
    (11, prose(4).upper()),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def tokenize_words(text: str | None) -> list[re.Match]:
    """Return the word matches in the UTF-8 encoded text, lowercasing ASCII letters only."""
    return list(re.finditer(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def make_benchmark_df(
    spark: SparkSession, rows: list[tuple], id_type: str = "long"
) -> DataFrame:
    """Build a DataFrame from (item_id, text) rows, with extra columns to expose name collisions."""
    df = create_local_df(spark, rows, f"item_id {id_type}, text string")
    return df.withColumns(
        {name: F.lit("extra") for name in ("doc_id", "n", "query", "score")}
    )
