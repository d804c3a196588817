"""Jobs that compute question and member history features and evaluate their predictive power.

The input directory may also be the output directory of ``decode_source_files``. In that case the jobs skip
decoding and read only the days they need.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import history, metrics
from cohortcast.operators.history import Timeline, in_day_range
from cohortcast.operators.joins import join_lookups, union_all
from cohortcast.plans.ingest import read_decoded
from cohortcast.runtime import create_local_df, materialize
from cohortcast.sources.workspace import Workspace

MEMBER_STATS = "member_answer_stats"
DAILY_SUBTOTALS = "member_answer_days"


def read_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read answers to known questions, with the question time, answer time and delay between them."""
    question_times = read_decoded(spark, input_dir, "questions").select(
        "qid", "q_day", "q_hour"
    )
    return history.with_question_times(
        read_decoded(spark, input_dir, "answers"), question_times
    )


def time_window_extents(
    spark: SparkSession,
    input_dir: str,
    timeline: Timeline = Timeline(),
    evaluation_table: str = "invites_eval",
) -> DataFrame:
    """Return the row count and day range of each target period and its history windows."""
    invites, evaluation = (
        read_decoded(spark, input_dir, table) for table in ("invites", evaluation_table)
    )
    return history.window_extents(
        invites, evaluation, read_answers(spark, input_dir), timeline
    )


def invite_history_rates(
    spark: SparkSession, input_dir: str, timeline: Timeline = Timeline()
) -> DataFrame:
    """Join historical acceptance statistics per question and per member onto the last week's invitations."""
    invites = read_decoded(spark, input_dir, "invites")
    past_invites = invites.filter(in_day_range(timeline.invite_history["train"]))
    targets = invites.filter(in_day_range(timeline.train_target)).select(
        "row_id", "qid", "uid", "day", "label"
    )
    stat_columns = {
        key: [prefix + stat for stat in history.LABEL_STATS]
        for key, prefix in history.FEATURE_PREFIXES.items()
    }
    rate_lookups = [
        (history.label_stats(past_invites, [key]).toDF(key, *stat_columns[key]), key)
        for key in stat_columns
    ]
    return join_lookups(targets, *rate_lookups).select(
        *targets.columns, *stat_columns["qid"], *stat_columns["uid"]
    )


def answer_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the question-to-answer delay in days for every answer to a known question."""
    columns = [
        "aid",
        "qid",
        "uid",
        "a_day",
        "a_hour",
        "q_day",
        "q_hour",
        "diff_qa_days",
    ]
    return read_answers(spark, input_dir).select(*columns)


def answer_history_stats(
    spark: SparkSession, input_dir: str, timeline: Timeline = Timeline()
) -> DataFrame:
    """Compute answer statistics per question and per member over the training history window."""
    past_answers = read_answers(spark, input_dir).filter(
        in_day_range(timeline.answer_history["train"], "a_day")
    )
    return history.answer_stats(
        history.explode_by_entity(past_answers), ["side", "entity_id"]
    )


def history_features(
    spark: SparkSession, input_dir: str, timeline: Timeline = Timeline()
) -> DataFrame:
    """Build the 100 history features for the last labelled week and the evaluation set."""
    invites, evaluation = (
        read_decoded(spark, input_dir, table) for table in ("invites", "invites_eval")
    )
    targets = history.target_invitations(invites, evaluation, timeline)
    enriched = history.with_history(
        targets, invites, read_answers(spark, input_dir), timeline
    )
    return enriched.selectExpr(
        "split", "row_id", "qid", "uid", "label", *history.history_feature_names()
    )


def _last_week_rate_counts(
    spark: SparkSession, input_dir: str, timeline: Timeline
) -> DataFrame:
    invites = read_decoded(spark, input_dir, "invites")
    return history.historical_rate_counts(
        invites, [timeline.cutoffs["train"]], timeline.invite_days
    )


def history_rate_auc(
    spark: SparkSession, input_dir: str, timeline: Timeline = Timeline()
) -> DataFrame:
    """Compute the ROC AUC of historical acceptance rates on the last week's invitations."""
    auc_scores = metrics.roc_auc(
        _last_week_rate_counts(spark, input_dir, timeline),
        "rate",
        ["predictor"],
        weight="n",
    )
    predictors = create_local_df(
        spark, zip(history.RATE_PREDICTORS), "predictor string"
    )
    return predictors.join(F.broadcast(auc_scores), "predictor", "left").fillna(
        0, ["n_rows", "n_positive"]
    )


def history_auc_approx(
    spark: SparkSession, input_dir: str, timeline: Timeline = Timeline()
) -> DataFrame:
    """Approximate the daily ROC AUC of historical acceptance rates to within 0.005."""
    rate_counts = _last_week_rate_counts(spark, input_dir, timeline)
    return metrics.approximate_roc_auc(
        rate_counts, "rate", ["predictor", "day"], weight="n"
    )


def history_rate_log_loss(
    spark: SparkSession, input_dir: str, timeline: Timeline = Timeline()
) -> DataFrame:
    """Compute the daily log loss, treating historical acceptance rates as predicted probabilities."""
    return metrics.log_loss(
        _last_week_rate_counts(spark, input_dir, timeline),
        "rate",
        ["predictor", "day"],
        weight="n",
    )


def history_cutoff_backtest(
    spark: SparkSession,
    input_dir: str,
    timeline: Timeline = Timeline(),
    periods: int = 3,
) -> DataFrame:
    """Backtest the coverage and AUC of historical acceptance rates at several cutoffs to check stability."""
    cutoffs = [
        timeline.cutoffs["train"] - offset * timeline.target_days
        for offset in range(periods)
    ]
    invites = read_decoded(spark, input_dir, "invites")
    rate_counts = history.historical_rate_counts(
        invites, cutoffs, timeline.invite_days, timeline.target_days
    )
    group_keys = ["cutoff_day", "predictor"]
    rate_totals = materialize(
        rate_counts.groupBy(*group_keys, "rate", "label").agg(F.sum("n").alias("n"))
    )
    target_counts = rate_totals.groupBy(*group_keys).agg(F.sum("n").alias("n_targets"))
    auc_scores = metrics.roc_auc(
        rate_totals, "rate", group_keys, weight="n"
    ).selectExpr(*group_keys, "n_rows AS n_scored", "auc")
    grid = create_local_df(
        spark,
        product(cutoffs, history.RATE_PREDICTORS),
        "cutoff_day int, predictor string",
    )
    results = grid.join(F.broadcast(target_counts), group_keys, "left").join(
        F.broadcast(auc_scores), group_keys, "left"
    )
    return results.fillna(0, ["n_targets", "n_scored"])


def _daily_checksums(answers: DataFrame) -> dict[int, str]:
    """Compute a checksum of each day's answers for change detection."""
    hash_sum = F.sum(
        F.xxhash64(F.to_json(F.struct("uid", *history.ANSWER_MEASURES))).cast(
            "decimal(38, 0)"
        )
    )
    return dict(
        answers.groupBy("a_day").agg(F.concat_ws("/", F.count("*"), hash_sum)).collect()
    )


def _read_subtotals(
    spark: SparkSession, empty: DataFrame, folders: Mapping[int, str]
) -> DataFrame:
    """Read the subtotals for the given days, each from the directory it was last written to."""
    dfs = [empty]
    for folder in set(folders.values()):
        days = [day for day in folders if folders[day] == folder]
        dfs.append(
            spark.read.schema(empty.schema)
            .parquet(folder)
            .filter(F.col("a_day").isin(days))
        )
    return union_all(dfs)


def update_answer_history(
    workspace: Workspace, answers: DataFrame, last_day: int, window_days: int
) -> DataFrame:
    """Incrementally update and return the stored member statistics for the window ending on ``last_day``.

    Only new or changed days are aggregated. Subtotals per member and day are retained because they are
    needed to recompute a maximum once its day leaves the window. Members with no new, changed or expired
    day are carried over; the others are upserted or deleted.
    """
    previous_state = (
        workspace.notes(MEMBER_STATS) if workspace.has(MEMBER_STATS) else {}
    )
    if last_day < previous_state.get("last_day", last_day):
        return workspace.read(MEMBER_STATS)
    window_answers = answers.filter(
        in_day_range((last_day - window_days + 1, last_day), "a_day")
        & F.col("uid").isNotNull()
    )
    checksums = _daily_checksums(window_answers)
    previous_manifest = previous_state.get("days", [])
    unchanged_folders = {
        day: folder
        for day, checksum, folder in previous_manifest
        if checksums.get(day) == checksum
    }
    stale_folders = {
        day: folder
        for day, _, folder in previous_manifest
        if day not in unchanged_folders
    }
    pending_days = [day for day in checksums if day not in unchanged_folders]
    if (
        last_day == previous_state.get("last_day")
        and not stale_folders
        and not pending_days
    ):
        return workspace.read(MEMBER_STATS)

    new_subtotals = history.answer_subtotals(
        window_answers.filter(F.col("a_day").isin(pending_days)), ["uid", "a_day"]
    )
    new_subtotals = workspace.write(DAILY_SUBTOTALS, new_subtotals)
    current_folders = unchanged_folders | dict.fromkeys(
        pending_days, workspace.location(DAILY_SUBTOTALS)
    )
    current_subtotals, stale_subtotals = (
        _read_subtotals(workspace.spark, new_subtotals.limit(0), folders)
        for folders in (current_folders, stale_folders)
    )
    affected_members = stale_subtotals.union(new_subtotals).select("uid").distinct()
    stats = history.combine_subtotals(
        current_subtotals.join(affected_members, "uid", "semi"), ["uid"]
    )
    if previous_manifest:
        stats = (
            workspace.read(MEMBER_STATS)
            .join(affected_members, "uid", "anti")
            .unionByName(stats)
        )
    manifest = [
        (day, checksums[day], folder) for day, folder in current_folders.items()
    ]
    return workspace.write(MEMBER_STATS, stats, last_day=last_day, days=manifest)


def refresh_answer_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    last_days: Sequence[int] = tuple(Timeline().cutoffs.values()),
    window_days: int = Timeline().answer_days,
) -> DataFrame:
    """Advance the stored member answer statistics to each of ``last_days`` in chronological order.

    Days before the stored high-water mark are skipped. Reruns are idempotent unless there are late-arriving answers.
    """
    workspace = Workspace(spark, output_dir)
    answers = read_answers(spark, input_dir)
    for last_day in sorted(last_days):
        update_answer_history(workspace, answers, last_day, window_days)
    return workspace.read(MEMBER_STATS)


JOBS = (
    time_window_extents,
    invite_history_rates,
    answer_delays,
    answer_history_stats,
    history_features,
    history_rate_auc,
    history_auc_approx,
    history_rate_log_loss,
    history_cutoff_backtest,
    refresh_answer_history,
)
