"""Column expressions for member interests and reputation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortcast.functions.arrays import as_column

NO_TOPIC = -1

# (exclusive lower, inclusive upper) bounds of reputation buckets 2 to 7. Scores in (300, 400] have no bucket.
SCORE_BANDS = (
    (10, 100),
    (100, 200),
    (200, 300),
    (400, 500),
    (500, 600),
    (600, float("inf")),
)


def top_interest(interests: Column | str) -> Column:
    """Return the highest-weighted topic (the first on ties), or -1 if the member has no interests."""
    weights = F.map_values(interests)
    position = F.array_position(weights, F.array_max(weights)).cast("int")
    return F.when(F.array_size(weights) == 0, NO_TOPIC).otherwise(
        F.get(F.map_keys(interests), position - 1)
    )


def shared_followed_topics(followed: Column | str, topics: Column | str) -> Column:
    """Return the sorted, distinct ``topics`` that the member follows."""
    return F.array_sort(F.array_intersect(followed, topics))


def shared_interest_topics(interests: Column | str, topics: Column | str) -> Column:
    """Return the sorted, distinct ``topics`` that appear in the member's ``interests`` map."""
    return F.array_sort(F.array_intersect(F.map_keys(interests), topics))


def shared_interest_weights(interests: Column | str, topics: Column | str) -> Column:
    """Return the member's weight for each topic in :func:`shared_interest_topics`."""
    return F.transform(
        shared_interest_topics(interests, topics),
        lambda topic: as_column(interests)[topic],
    )


def score_bucket(
    score: Column | str, bands: Sequence[tuple[float, float]] = SCORE_BANDS
) -> Column:
    """Bucket a reputation score: 1 for scores 1 to 10, 2 onwards for ``bands``, and null for any gaps.

    A score of zero or less uses its floor as the bucket.
    """
    score = as_column(score)
    bucket = F.when(score <= 0, F.floor(score)).when(score.between(1, 10), 1)
    for bucket_id, (lower, upper) in enumerate(bands, start=2):
        bucket = bucket.when((score > lower) & (score <= upper), bucket_id)
    return bucket
