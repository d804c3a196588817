"""Jobs that profile the source tables before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.members import score_bucket
from cohortcast.operators import metrics, profiling
from cohortcast.operators.joins import union_tagged, union_all
from cohortcast.runtime import parallel_map, create_local_df
from cohortcast.sources.schemas import MEMBER_CATEGORIES
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace

FEATURE_JOINS = (
    ("invites", "questions", ["qid"]),
    ("invites", "members", ["uid"]),
    ("invites_eval", "questions", ["qid"]),
    ("invites_eval", "members", ["uid"]),
    ("answers", "questions", ["qid"]),
    ("answers", "members", ["uid"]),
    ("invites", "answers", ["qid", "uid"]),
)


def profile_source_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return exact distinct and null counts for every member and question column."""
    tables = ("members", "questions")
    profiles = {
        table: profiling.distinct_profile(read_table(spark, input_dir, table))
        for table in tables
    }
    return union_tagged(profiles, "table_name")


def profile_distinct_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of the large tables."""
    tables = ("invites", "answers", "members", "questions")
    profiles = {
        table: profiling.approximate_profile(read_table(spark, input_dir, table))
        for table in tables
    }
    return union_tagged(profiles, "table_name")


def label_crosstabs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count answered and unanswered invitations by gender, visit frequency, ``uf_b1`` and reputation bucket."""
    label_counts = (
        read_table(spark, input_dir, "invites")
        .filter("label IS NOT NULL")
        .groupBy("uid", "label")
        .count()
    )
    attributes = {name: F.col(name) for name in ("gender", "freq", "uf_b1")} | {
        "score_bucket": score_bucket("score")
    }
    joined_df = label_counts.join(read_table(spark, input_dir, "members"), "uid")
    return profiling.crosstabs(
        joined_df, attributes, "label", weight="count"
    ).withColumnRenamed("n", "n_invites")


def narrow_integer_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write invitations, answers and members downcast to the smallest integer types, and return those types."""
    workspace = Workspace(spark, output_dir)

    def downcast_table(table: str) -> list[tuple]:
        df = read_table(spark, input_dir, table)
        ranges = profiling.integer_ranges(df)
        workspace.write(f"narrowed/{table}", profiling.downcast_integers(df, ranges))
        return [(table, *column_range) for column_range in ranges]

    rows = [
        row
        for table_rows in parallel_map(
            spark, downcast_table, ("invites", "answers", "members")
        )
        for row in table_rows
    ]
    schema = "table_name string, column_name string, min_value bigint, max_value bigint, narrow_type string"
    return create_local_df(spark, rows, schema)


def drop_constant_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write members without constant columns, and return each column's dropped flag and new index."""
    members = read_table(spark, input_dir, "members")
    dropped_columns = profiling.constant_columns(members)
    retained_columns = [name for name in members.columns if name not in dropped_columns]
    if retained_columns:
        Workspace(spark, output_dir).write(
            "members_without_constants", members.select(*retained_columns)
        )
    rows = [
        (
            name,
            index,
            name in dropped_columns,
            None if name in dropped_columns else retained_columns.index(name),
        )
        for index, name in enumerate(members.columns)
    ]
    return create_local_df(
        spark,
        rows,
        "column_name string, column_index int, dropped boolean, new_index int",
    )


def join_integrity_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows that would be unmatched or fan out in each feature join."""
    table_names = {table for left, right, _ in FEATURE_JOINS for table in (left, right)}
    tables = {name: read_table(spark, input_dir, name) for name in table_names}
    return union_all(
        profiling.profile_left_join(tables[left], tables[right], join_keys).selectExpr(
            f"'{left}' AS left_table", f"'{right}' AS right_table", "*"
        )
        for left, right, join_keys in FEATURE_JOINS
    )


def partition_agreement_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute clustering agreement metrics between each anonymised member category and visit frequency."""
    assignments = read_table(spark, input_dir, "members").unpivot(
        "freq", MEMBER_CATEGORIES, "column_name", "cluster"
    )
    scores = metrics.agreement_scores(
        metrics.contingency_table(assignments, ["column_name"], label="freq"),
        ["column_name"],
    )
    column_names_df = create_local_df(
        spark, zip(MEMBER_CATEGORIES), "column_name string"
    )
    all_scores = column_names_df.join(F.broadcast(scores), "column_name", "left")
    return all_scores.fillna(0, ["n_rows", "n_classes", "n_clusters"]).fillna(1.0)


JOBS = (
    profile_source_columns,
    profile_distinct_approx,
    label_crosstabs,
    narrow_integer_columns,
    drop_constant_columns,
    join_integrity_check,
    partition_agreement_scores,
)
