"""Streaming jobs for invitations: day-partitioned ingestion, acceptance statistics and scoring.

Each job processes the available files and then stops. Rerunning it with the same output directory
resumes from the checkpoint without losing or duplicating rows. Late data is never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import boosting, decoding, history
from cohortcast.operators.boosting import BoostingSettings
from cohortcast.operators.features import TOPIC_MODEL_FEATURES
from cohortcast.operators.joins import union_all
from cohortcast.plans.features import EntityTables
from cohortcast.plans.ingest import read_decoded
from cohortcast.runtime import parallel_map, create_local_df, materialize
from cohortcast.sources.models import load_model, save_model
from cohortcast.sources.workspace import Workspace
from cohortcast.streaming.arrivals import (
    FILES_PER_BATCH,
    append_to_table,
    for_each_batch,
    read_table_stream,
)

STATS_TABLE = "label_stats"
STATS_CHANGES_TABLE = "label_stats_changes"
MODEL_NAME = "models/stream"
SCORES_TABLE = "stream_scores"
# There is no validation set for early stopping, so training always runs to max_trees.
STREAM_MODEL_SETTINGS = BoostingSettings(
    max_trees=200, learning_rate=0.1, max_depth=6, patience=200
)

_ENTITY_COLUMNS = ["side", "entity_id"]
_TOTALS_SCHEMA = "side string, entity_id string, inv_count bigint, inv_sum bigint"
_SCORES_SCHEMA = "row_id bigint, qid string, uid string, dt string, probability double"


def ingest_invitations(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming invitations to a table partitioned by day, quarantining those without a valid timestamp.

    Returns stored invitation counts by day and hour, with quarantined rows under day and hour -1.
    """
    workspace = Workspace(spark, output_dir)
    decoded = decoding.invitations(
        read_table_stream(spark, arrivals_dir, "invites", files_per_batch)
    )
    sinks = [
        ("invites_by_day", decoded.filter("day IS NOT NULL"), ("day",)),
        ("invites_quarantine", decoded.filter("day IS NULL").drop("day", "hour")),
    ]
    stored = union_all(
        parallel_map(spark, lambda sink: append_to_table(workspace, *sink), sinks)
    )
    counts = [
        "count(*) AS n_invites",
        "count(label) AS n_labelled",
        "count_if(label = 1) AS n_answered",
    ]
    return (
        stored.fillna(-1, ["day", "hour"])
        .groupBy("day", "hour")
        .agg(*map(F.expr, counts))
    )


def _last_compacted_batch(workspace: Workspace) -> int:
    return max(workspace.versions(STATS_TABLE), default=-1)


def current_label_stats(workspace: Workspace) -> DataFrame:
    """Return statistics as of the last committed batch by merging the compacted table with later upserts."""
    last_compacted = _last_compacted_batch(workspace)
    totals_dfs = [
        (
            workspace.read(STATS_TABLE)
            if last_compacted >= 0
            else create_local_df(workspace.spark, [], _TOTALS_SCHEMA)
        )
    ]
    if max(workspace.versions(STATS_CHANGES_TABLE), default=-1) > last_compacted:
        totals_dfs.append(
            workspace.read_appended(STATS_CHANGES_TABLE, since=last_compacted + 1)
        )
    # Running totals never decrease, so the maximum per id is the latest value.
    latest = (
        union_all(totals_dfs)
        .groupBy(*_ENTITY_COLUMNS)
        .agg(*[F.max(name).alias(name) for name in ("inv_count", "inv_sum")])
    )
    return history.stats_from_totals(latest, _ENTITY_COLUMNS)


def keep_label_stats(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    rewrite_every: int = 20,
) -> DataFrame:
    """Incrementally update and return acceptance statistics per question and per member.

    Each batch upserts only the ids that changed. The full table is compacted every
    ``rewrite_every`` batches and when the stream has caught up.
    """
    workspace = Workspace(spark, output_dir)

    def compact_if_needed(min_pending_batches: int) -> None:
        latest_batch_id = max(workspace.versions(STATS_CHANGES_TABLE), default=-1)
        if latest_batch_id - _last_compacted_batch(workspace) >= min_pending_batches:
            workspace.write(
                STATS_TABLE, current_label_stats(workspace), version=latest_batch_id
            )

    def upsert_changes(changes: DataFrame, batch_id: int) -> None:
        if batch_id in workspace.versions(STATS_CHANGES_TABLE):
            # A replayed batch is already written, but must still run so that the state store commits.
            changes.write.format("noop").mode("append").save()
        else:
            workspace.write(STATS_CHANGES_TABLE, changes, version=batch_id)
        compact_if_needed(rewrite_every)

    stream = read_table_stream(spark, arrivals_dir, "invites", files_per_batch)
    running_totals = history.label_totals(
        history.explode_by_entity(stream), _ENTITY_COLUMNS
    )
    for_each_batch(workspace, STATS_TABLE, running_totals, upsert_changes, "update")
    compact_if_needed(1)
    return (
        workspace.read(STATS_TABLE)
        if workspace.has(STATS_TABLE)
        else current_label_stats(workspace)
    )


def train_stream_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: BoostingSettings = STREAM_MODEL_SETTINGS,
) -> DataFrame:
    """Save member and question features and a model trained on all labelled invitations, unless they exist.

    Returns the importance of each feature.
    """
    workspace = Workspace(spark, output_dir)
    entities = EntityTables.stage(workspace, input_dir)
    if not workspace.has(MODEL_NAME):
        labelled = materialize(
            entities.describe(
                read_decoded(spark, input_dir, "invites").filter("label IS NOT NULL")
            )
        )
        model = boosting.grow(labelled, TOPIC_MODEL_FEATURES, settings)
        save_model(workspace, MODEL_NAME, model, importances=model.importances())
    metadata = workspace.notes(MODEL_NAME)
    return create_local_df(
        spark,
        zip(metadata["features"], metadata["importances"]),
        "feature string, importance double",
    )


def score_invitations(
    spark: SparkSession,
    arrivals_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming invitations using the outputs of :func:`train_stream_model`, and return all scores so far."""
    workspace = Workspace(spark, output_dir)
    model = load_model(workspace, MODEL_NAME)
    entities = EntityTables.read(workspace)

    def append_scores(invitations: DataFrame, batch_id: int) -> None:
        if batch_id not in workspace.versions(SCORES_TABLE):
            scored = model.score(entities.describe(decoding.invitations(invitations)))
            workspace.write(
                SCORES_TABLE,
                scored.select(*invitations.columns, "probability"),
                version=batch_id,
            )

    stream = read_table_stream(spark, arrivals_dir, "invites_eval", files_per_batch)
    for_each_batch(workspace, SCORES_TABLE, stream, append_scores)
    return (
        workspace.read_appended(SCORES_TABLE)
        if workspace.has(SCORES_TABLE)
        else create_local_df(spark, [], _SCORES_SCHEMA)
    )


JOBS = (
    ingest_invitations,
    keep_label_stats,
    train_stream_model,
    score_invitations,
)
