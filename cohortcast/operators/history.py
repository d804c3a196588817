"""Point-in-time invitation and answer statistics, using only data from before the prediction period."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortcast.operators.joins import (
    salted_join,
    join_lookups,
    repartition_with_salt,
    union_tagged,
    select_tagged,
)
from cohortcast.operators.profiling import day_extent
from cohortcast.runtime import materialize, task_count
from cohortcast.sources.schemas import ANSWER_COUNTS, ANSWER_FLAGS, ANSWER_LISTS

ANSWER_MEASURES = (*ANSWER_FLAGS, *ANSWER_COUNTS, "diff_qa_days")
LABEL_STATS = ("inv_mean", "inv_sum", "inv_std", "inv_count")
ENTITY_KEYS = {"question": "qid", "member": "uid"}
FEATURE_PREFIXES = {"qid": "q_", "uid": "u_"}
RATE_PREDICTORS = {"q_inv_mean": "qid", "u_inv_mean": "uid"}
MAX_IN_LIST_DAYS = 400
MIN_COUNT_ROWS_PER_TASK = 20_000

DayRange = tuple[int | None, int | None]


@dataclass(frozen=True)
class Timeline:
    """Inclusive day ranges derived from the last labelled day and three window lengths.

    The ``train`` split predicts the last labelled days and the ``test`` split predicts the days after them.
    """

    last_labelled_day: int = 3867
    target_days: int = 7
    invite_days: int = 23
    answer_days: int = 51

    @property
    def cutoffs(self) -> dict[str, int]:
        """The last day of history for each split."""
        return {
            "train": self.last_labelled_day - self.target_days,
            "test": self.last_labelled_day,
        }

    @property
    def train_target(self) -> DayRange:
        return self.cutoffs["train"] + 1, None

    @property
    def invite_history(self) -> dict[str, DayRange]:
        return {
            split: (cutoff - self.invite_days + 1, cutoff)
            for split, cutoff in self.cutoffs.items()
        }

    @property
    def answer_history(self) -> dict[str, DayRange]:
        return {
            split: (cutoff - self.answer_days + 1, cutoff)
            for split, cutoff in self.cutoffs.items()
        }


def in_day_range(days: DayRange, column: str = "day") -> Column:
    """Return a predicate for an inclusive day range; either bound may be None.

    Spark pushes filters below the decoding, which is then evaluated once per column reference. Short
    ranges therefore use an IN list, which references the column only once.
    """
    first, last = days
    day = F.col(column)
    if first is None:
        return day.isNotNull() if last is None else day <= last
    if last is None:
        return day >= first
    if 0 <= last - first < MAX_IN_LIST_DAYS:
        return F.expr(f"{column} IN ({', '.join(map(str, range(first, last + 1)))})")
    return day.between(first, last)


def explode_by_split(
    df: DataFrame, ranges: Mapping[str, DayRange], day_col: str
) -> DataFrame:
    """Emit each row once per split whose day range contains it, so all splits share one scan."""
    splits = F.array(
        *[F.when(in_day_range(days, day_col), split) for split, days in ranges.items()]
    )
    first_days, last_days = zip(*ranges.values())
    in_any_range = df.filter(in_day_range((min(first_days), max(last_days)), day_col))
    return in_any_range.withColumn("split", F.explode(splits)).filter(
        "split IS NOT NULL"
    )


def explode_by_entity(
    df: DataFrame, entity_keys: Mapping[str, str] = ENTITY_KEYS, column: str = "side"
) -> DataFrame:
    """Emit each row once for its question and once for its member, with that id as ``entity_id``."""
    structs = ", ".join(
        f"named_struct('{column}', '{entity}', 'entity_id', {key})"
        for entity, key in entity_keys.items()
    )
    return df.selectExpr("*", f"inline(array({structs}))").filter(
        "entity_id IS NOT NULL"
    )


def target_invitations(
    invites: DataFrame, evaluation: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the invitations to predict: the last labelled days as ``train``, all of ``evaluation`` as ``test``."""
    return union_tagged(
        {
            "train": invites.filter(in_day_range(timeline.train_target)),
            "test": evaluation,
        }
    )


def window_extents(
    invites: DataFrame, evaluation: DataFrame, answers: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the row count and day range of each split's target, invitation history and answer history."""

    def compute_extents(
        df: DataFrame, day_col: str, windows: Mapping[tuple[str, str], DayRange]
    ) -> DataFrame:
        structs = []
        for (split, period), days in windows.items():
            day_in_window = F.when(in_day_range(days, day_col), F.col(day_col))
            structs.append(
                F.struct(
                    F.lit(split).alias("split"),
                    F.lit(period).alias("period"),
                    F.count(day_in_window).alias("n_rows"),
                    F.min(day_in_window).alias("first_day"),
                    F.max(day_in_window).alias("last_day"),
                )
            )
        return df.agg(F.array(*structs).alias("slices")).select(F.inline("slices"))

    invite_windows = {
        (split, "invite_history"): days
        for split, days in timeline.invite_history.items()
    }
    answer_windows = {
        (split, "answer_history"): days
        for split, days in timeline.answer_history.items()
    }
    return (
        compute_extents(
            invites,
            "day",
            {("train", "target"): timeline.train_target} | invite_windows,
        )
        .union(compute_extents(answers, "a_day", answer_windows))
        .union(day_extent(evaluation).selectExpr("'test'", "'target'", "*"))
    )


def with_question_times(answers: DataFrame, question_times: DataFrame) -> DataFrame:
    """Add the question's creation time and the days to answer, dropping answers with no matching question."""
    joined = salted_join(answers.drop(*ANSWER_LISTS), question_times, "qid", "inner")
    return joined.withColumn("diff_qa_days", F.col("a_day") - F.col("q_day"))


def label_totals(invites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count labelled and accepted invitations per key."""
    return invites.groupBy(*keys).agg(
        F.expr("count(label) AS inv_count"),
        F.expr("coalesce(sum(label), 0) AS inv_sum"),
    )


def stats_from_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive the mean, sum, sample standard deviation and count of a binary label from its totals."""
    return totals.selectExpr(
        *keys,
        "try_divide(inv_sum, inv_count) AS inv_mean",
        "inv_sum",
        "IF(inv_count > 1, sqrt(inv_sum / inv_count * (inv_count - inv_sum) / (inv_count - 1)), NULL) AS inv_std",
        "inv_count",
    )


def label_stats(invites: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute acceptance statistics per key."""
    return stats_from_totals(label_totals(invites, keys), keys)


def answer_stat_names(measures: Sequence[str] = ANSWER_MEASURES) -> list[str]:
    """Return the names of the aggregate columns produced by :func:`answer_stats`."""
    return [
        "ans_count",
        *(
            f"{measure}_{stat}"
            for measure in measures
            for stat in ("sum", "max", "mean")
        ),
    ]


def _aggregate_measures(
    df: DataFrame,
    keys: Sequence[str],
    count_expr: str,
    templates: Sequence[str],
    measures,
) -> DataFrame:
    expressions = [
        count_expr,
        *(template.format(m=measure) for measure in measures for template in templates),
    ]
    return df.groupBy(*keys).agg(*map(F.expr, expressions))


def answer_stats(
    answers: DataFrame, keys: Sequence[str], measures: Sequence[str] = ANSWER_MEASURES
) -> DataFrame:
    """Compute the answer count and the sum, maximum and mean of each measure per key."""
    templates = [
        "coalesce(sum({m}), 0) AS {m}_sum",
        "max({m}) AS {m}_max",
        "avg({m}) AS {m}_mean",
    ]
    return _aggregate_measures(
        answers, keys, "count(*) AS ans_count", templates, measures
    )


def answer_subtotals(
    answers: DataFrame, keys: Sequence[str], measures: Sequence[str] = ANSWER_MEASURES
) -> DataFrame:
    """Compute partial aggregates of :func:`answer_stats` that can be stored and merged later."""
    templates = [
        "sum({m}) AS {m}_sum",
        "max({m}) AS {m}_max",
        "count({m}) AS {m}_count",
    ]
    return _aggregate_measures(
        answers, keys, "count(*) AS ans_count", templates, measures
    )


def combine_subtotals(
    subtotals: DataFrame, keys: Sequence[str], measures: Sequence[str] = ANSWER_MEASURES
) -> DataFrame:
    """Merge partial aggregates from :func:`answer_subtotals` into the result of :func:`answer_stats`."""
    templates = [
        "coalesce(sum({m}_sum), 0) AS {m}_sum",
        "max({m}_max) AS {m}_max",
        "try_divide(sum({m}_sum), sum({m}_count)) AS {m}_mean",
    ]
    return _aggregate_measures(
        subtotals, keys, "sum(ans_count) AS ans_count", templates, measures
    )


def history_feature_names(measures: Sequence[str] = ANSWER_MEASURES) -> list[str]:
    """Return the names of the columns added by :func:`with_history`."""
    stats = (*LABEL_STATS, *answer_stat_names(measures))
    return [prefix + stat for prefix in FEATURE_PREFIXES.values() for stat in stats]


def build_entity_histories(
    targets: DataFrame,
    invites: DataFrame,
    answers: DataFrame,
    timeline: Timeline,
    measures: Sequence[str] = ANSWER_MEASURES,
) -> dict[str, DataFrame]:
    """Build a history feature table for each of ``qid`` and ``uid``, unique on ``split`` and that key.

    Each log is scanned and aggregated once for both splits and both keys. Only the questions and
    members that appear in a split's ``targets`` are kept.
    """
    keys = ["split", "side", "entity_id"]
    past_invites = explode_by_entity(
        explode_by_split(invites, timeline.invite_history, "day")
    )
    past_answers = explode_by_entity(
        explode_by_split(answers, timeline.answer_history, "a_day")
    )
    target_entities = (
        explode_by_entity(targets.select("split", *ENTITY_KEYS.values()))
        .select(*keys)
        .distinct()
    )
    with_label_stats = target_entities.join(
        label_stats(past_invites, keys), keys, "left"
    )
    history = materialize(
        with_label_stats.join(answer_stats(past_answers, keys, measures), keys, "left")
    )
    stats = history.columns[len(keys) :]
    return {
        key: select_tagged(history, entity, "side").toDF(
            "split", key, *[FEATURE_PREFIXES[key] + name for name in stats]
        )
        for entity, key in ENTITY_KEYS.items()
    }


def with_history(
    targets: DataFrame,
    invites: DataFrame,
    answers: DataFrame,
    timeline: Timeline,
    measures: Sequence[str] = ANSWER_MEASURES,
) -> DataFrame:
    """Add question and member history features to each target in two joins. Missing history yields nulls."""
    histories = build_entity_histories(targets, invites, answers, timeline, measures)
    return join_lookups(
        targets, *[(table, ["split", key]) for key, table in histories.items()]
    )


def historical_rate_counts(
    invites: DataFrame,
    cutoffs: Sequence[int],
    history_days: int,
    target_days: int | None = None,
) -> DataFrame:
    """Count labelled invitations after each cutoff and add the acceptance ``rate`` up to that cutoff.

    Returns one row per cutoff, predictor, id, day and label, with the invitation count in ``n``.
    Rows are aggregated first, so hot ids do not skew the window.
    """
    labelled = invites.filter("label IS NOT NULL").filter(
        F.col("day") > min(cutoffs, default=0) - history_days
    )
    exploded = explode_by_entity(labelled, RATE_PREDICTORS, "predictor").select(
        "predictor", "entity_id", "day", "label"
    )
    # Each file contains most ids, so map-side aggregation would need an entry for nearly every row, entity and cutoff.
    tasks = task_count(
        invites.sparkSession, invites.count() * len(cutoffs), MIN_COUNT_ROWS_PER_TASK
    )
    partitioned = repartition_with_salt(exploded, "entity_id", tasks).withColumn(
        "cutoff_day", F.explode(F.lit(list(cutoffs)))
    )
    days_after = F.col("day") - F.col("cutoff_day")
    in_range = partitioned.filter(days_after > -history_days)
    if target_days is not None:
        in_range = in_range.filter(days_after <= target_days)
    keys = ["cutoff_day", "predictor", "entity_id"]
    per_day = in_range.groupBy(
        *keys, F.when(days_after > 0, F.col("day")).alias("day"), "label"
    )
    counts = per_day.agg(F.count("*").alias("n"))
    history_count = F.when(F.isnull("day"), F.col("n"))
    entity_window = Window.partitionBy(*keys)
    rate = F.sum(history_count * F.col("label")).over(entity_window) / F.sum(
        history_count
    ).over(entity_window)
    return counts.withColumn("rate", rate).filter("day IS NOT NULL")
