"""Jobs that decode, validate and store the site's source data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.coded import TOKEN_KINDS, day_of_week
from cohortcast.functions.members import top_interest
from cohortcast.operators import decoding
from cohortcast.operators.joins import latest_per_key, union_tagged, union_all, upsert
from cohortcast.operators.profiling import (
    count_with_ranges,
    downcast_integers,
    require_row_count,
)
from cohortcast.runtime import (
    parallel_map,
    create_local_df,
    materialize,
    repartition_if_small,
)
from cohortcast.sources import delivery
from cohortcast.sources.schemas import ANSWER_LISTS, QUESTION_LISTS, SCHEMAS
from cohortcast.sources.tables import has_source, read_table
from cohortcast.sources.workspace import Workspace

INVITATION_TABLES = {
    "train": "invites",
    "test": "invites_eval",
    "test2": "invites_eval2",
}

DECODED_COLUMNS = {
    "invites": ("day", "hour"),
    "invites_eval": ("day", "hour"),
    "questions": ("q_day", "q_hour", *QUESTION_LISTS),
    "answers": ("a_day", "a_hour", *ANSWER_LISTS),
    "members": ("follow_topic", "inter_topic"),
    "token_vectors": ("embed",),
}
LOG_DAY_COLUMNS = {"invites": "day", "answers": "a_day"}


def read_decoded(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read and decode a source table, falling back to its staged copy if the raw source is missing."""
    staged_name = f"decoded/{table}"
    decode = decoding.DECODERS[table]
    if has_source(spark, input_dir, table) or not (
        workspace := Workspace(spark, input_dir)
    ).has(staged_name):
        return decode(read_table(spark, input_dir, table))
    expected_dtypes = decode(create_local_df(spark, [], SCHEMAS[table])).dtypes
    return workspace.read(staged_name).select(
        *[F.col(column).cast(dtype) for column, dtype in expected_dtypes]
    )


def stage_decoded(
    workspace: Workspace, input_dir: str, tables: Sequence[str], by_day: bool = False
) -> dict[str, DataFrame]:
    """Return the decoded tables, staging any missing ones with downcast integers and a row count check.

    With ``by_day``, log tables are partitioned by day to enable partition pruning.
    """
    spark = workspace.spark

    def stage_table(table: str) -> DataFrame:
        staged_name = f"decoded/{table}"
        if workspace.has(staged_name):
            return workspace.read(staged_name)
        decoded_df = read_decoded(spark, input_dir, table)
        n_rows, ranges = count_with_ranges(decoded_df)
        downcast_df = downcast_integers(decoded_df, ranges)
        if partition_column := LOG_DAY_COLUMNS.get(table) if by_day else None:
            downcast_df = downcast_df.hint("rebalance", partition_column)
        return workspace.write(
            staged_name, downcast_df, n_rows, partition_by=partition_column
        )

    return dict(zip(tables, parallel_map(spark, stage_table, tables)))


def _decoding_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    dtypes = dict(df.dtypes)

    def build_summary_sql(name: str) -> str:
        value_sql = (
            f"IF({name} IS NULL, 0, size({name}))"
            if dtypes[name].startswith(("array", "map"))
            else name
        )
        return (
            f"named_struct('column_name', '{name}', 'n_rows', count(*), "
            f"'n_null', count_if({name} IS NULL), 'total', coalesce(sum({value_sql}), 0))"
        )

    return df.selectExpr(
        f"array({', '.join(map(build_summary_sql, columns))}) AS columns"
    ).select(F.inline("columns"))


def decode_source_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each source as a decoded, typed table, partitioning logs by day, and summarise each decoded column.

    ``total`` is the sum for day and hour columns, and the element count for array and map columns.
    """
    staged = stage_decoded(
        Workspace(spark, output_dir), input_dir, list(DECODED_COLUMNS), by_day=True
    )
    return union_tagged(
        {
            table: _decoding_summary(df, DECODED_COLUMNS[table])
            for table, df in staged.items()
        },
        "table_name",
    )


def decode_invites(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all labelled and evaluation invitations with their day, hour and day of week."""
    invites = union_tagged(
        {
            split: read_table(spark, input_dir, table)
            for split, table in INVITATION_TABLES.items()
        }
    )
    return decoding.invitations(invites).withColumn("wk", day_of_week("day"))


def decode_questions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each question's parsed creation time and character, word and topic ID arrays."""
    return read_decoded(spark, input_dir, "questions")


def decode_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each answer with its parsed time and character and word ID arrays."""
    return read_decoded(spark, input_dir, "answers")


def decode_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each member's followed topics, weighted interests and highest-weighted interest."""
    return read_decoded(spark, input_dir, "members").select(
        "uid",
        "follow_topic",
        F.map_keys("inter_topic").alias("inter_topics"),
        F.map_values("inter_topic").alias("inter_weights"),
        top_interest("inter_topic").alias("top_topic"),
    )


def decode_token_vectors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the character, word and topic vectors and write one table per token kind.

    Rows whose ID matches no known kind are written to ``unknown_vectors``.
    """
    workspace = Workspace(spark, output_dir)
    vectors = materialize(
        decoding.token_vectors(
            repartition_if_small(read_table(spark, input_dir, "token_vectors"), "id")
        )
    )

    def write_vectors(kind: str | None) -> DataFrame:
        return workspace.write(
            f"{kind or 'unknown'}_vectors",
            vectors.filter(F.col("kind").eqNullSafe(kind)),
        )

    return union_all(parallel_map(spark, write_vectors, [*TOKEN_KINDS.values(), None]))


def validate_export_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a delivery's valid lines into one typed table per file and quarantine the rest."""
    workspace = Workspace(spark, output_dir)
    lines = read_table(spark, input_dir, "export_lines")
    validated_df = workspace.write(
        "checked_lines", delivery.validate_lines(lines), partition_by="file_name"
    )
    outputs = {
        f"loaded/{file}": delivery.accepted_rows(validated_df, file)
        for file in delivery.DELIVERED_FILES
    }
    outputs["quarantine/lines"] = delivery.rejected_lines(validated_df)
    line_id_dfs = parallel_map(
        spark,
        lambda name: workspace.write(name, outputs[name]).select("line_id"),
        outputs,
    )
    require_row_count(
        union_all(line_id_dfs), lines.count(), "the loaded and quarantined delivery"
    )
    return validated_df.select(
        "line_id", "file_name", "status", "n_fields", "field_values"
    )


def upsert_members(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each member's latest valid line from a delivery into the stored member table.

    The first run initialises the table from the source members. Reapplying a delivery is idempotent.
    """
    workspace = Workspace(spark, output_dir)
    audit_defaults = {"outcome": F.lit("kept"), "line_id": F.lit(None).cast("bigint")}
    existing_df = workspace.ensure(
        "members",
        lambda: read_table(spark, input_dir, "members").withColumns(audit_defaults),
    )

    validated_df = delivery.validate_lines(
        read_table(spark, input_dir, "export_lines").filter("file_name = 'members'")
    )
    workspace.write("quarantine/member_lines", delivery.rejected_lines(validated_df))
    updates = latest_per_key(
        delivery.accepted_rows(validated_df, "members"), "uid", "line_id"
    )
    return workspace.write(
        "members", upsert(existing_df, updates, "uid", stamp="line_id")
    )


JOBS = (
    decode_source_files,
    decode_invites,
    decode_questions,
    decode_answers,
    decode_members,
    decode_token_vectors,
    validate_export_lines,
    upsert_members,
)
