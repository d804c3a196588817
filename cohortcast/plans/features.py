"""Jobs that build feature tables and the inputs of the response models."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.coded import day_of_week
from cohortcast.operators import decoding, encoding, features, history
from cohortcast.operators.history import Timeline
from cohortcast.operators.joins import (
    salted_join,
    join_lookups,
    join_lookups_on_shared_key,
    union_tagged,
)
from cohortcast.operators.profiling import IntegrityError, cast_32bit
from cohortcast.plans.history import read_answers
from cohortcast.plans.ingest import read_decoded, stage_decoded
from cohortcast.runtime import parallel_map, materialize, run_concurrently
from cohortcast.sources.schemas import MEMBER_TRAITS
from cohortcast.sources.tables import read_table
from cohortcast.sources.workspace import Workspace

INVITATION_COLUMNS = ("split", "row_id", "qid", "uid", "dt", "label")
TOPIC_MODEL_SOURCES = ("invites", "invites_eval", "members", "questions")


def _count_encoded_names(attributes: tuple[str, ...]) -> list[str]:
    encoded_columns = ["uid_enc", "qid_enc", *attributes]
    return [*encoded_columns, *(f"{column}_count" for column in encoded_columns)]


COUNT_MODEL_FEATURES = (
    "day",
    "hour",
    "q_day",
    "q_hour",
    "score",
    *_count_encoded_names(features.MEMBER_ATTRIBUTES),
)


@dataclass(frozen=True)
class HistoryRecipe:
    """Configuration for a history model: the features to include and the evaluation table to score."""

    measures: tuple[str, ...] = history.ANSWER_MEASURES
    counted_attributes: tuple[str, ...] = features.MEMBER_TEXT_ATTRIBUTES
    plain_attributes: tuple[str, ...] = ("score", *MEMBER_TRAITS)
    member_topics: bool = False
    topic_overlap: bool = False
    evaluation_table: str = "invites_eval"

    @property
    def features(self) -> list[str]:
        return [
            *history.history_feature_names(self.measures),
            "hour",
            "wk",
            *self.plain_attributes,
            *(features.MEMBER_TOPIC_FEATURES if self.member_topics else ()),
            *(features.PAIR_FEATURES if self.topic_overlap else ()),
            *_count_encoded_names(self.counted_attributes),
        ]

    def without(self, columns: Collection[str]) -> "HistoryRecipe":
        """Return a copy of the recipe that excludes the given member columns."""
        return replace(
            self,
            counted_attributes=tuple(
                name for name in self.counted_attributes if name not in columns
            ),
            plain_attributes=tuple(
                name for name in self.plain_attributes if name not in columns
            ),
        )


PLAIN_RECIPE = HistoryRecipe()
OVERLAP_RECIPE = HistoryRecipe(topic_overlap=True, evaluation_table="invites_eval2")
MAIN_RECIPE = HistoryRecipe(
    measures=tuple(
        measure for measure in history.ANSWER_MEASURES if measure != "is_good"
    ),
    counted_attributes=features.MEMBER_ATTRIBUTES,
    plain_attributes=("score",),
    member_topics=True,
)


def _read_all_invitations(spark: SparkSession, input_dir: str) -> DataFrame:
    tables = {"train": "invites", "test": "invites_eval"}
    return decoding.invitations(
        union_tagged(
            {
                split: read_table(spark, input_dir, table)
                for split, table in tables.items()
            }
        )
    )


def member_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build 20 features per member: category codes, reputation, topic counts and interest weights."""
    return features.build_member_features(read_decoded(spark, input_dir, "members"))


def question_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build six features per question: four token counts, the topic count and the creation hour."""
    return features.build_raw_question_features(
        read_table(spark, input_dir, "questions")
    )


def pair_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute topic overlap features for each distinct member-question pair in the invitations."""
    members, questions = (
        read_decoded(spark, input_dir, table) for table in ("members", "questions")
    )
    return features.build_pair_features(
        _read_all_invitations(spark, input_dir), members, questions
    )


def pair_shared_topics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each member-question pair's shared followed topics, interest topics and interest weights."""
    members, questions = (
        read_decoded(spark, input_dir, table) for table in ("members", "questions")
    )
    pairs = features.pairs_with_topics(
        _read_all_invitations(spark, input_dir), members, questions
    )
    return features.with_shared_topics(pairs)


def category_dictionaries(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each member text attribute value with its code, frequency and code after rare-value pooling."""
    dictionary = encoding.fit_dictionary(
        read_table(spark, input_dir, "members"), features.MEMBER_TEXT_ATTRIBUTES
    )
    return encoding.pool_rare_values(dictionary).selectExpr(
        "column_name",
        "category",
        "int(code) AS code",
        "n AS n_members",
        "int(pooled_code) AS pooled_code",
    )


def shared_id_codes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Assign dense question and member codes that are consistent across the last week and the evaluation set.

    Invited members missing from the member table are written out and reported. They get a null code, or
    raise ``IntegrityError`` if ``strict`` is set.
    """
    workspace = Workspace(spark, output_dir)
    invites, evaluation = (
        read_decoded(spark, input_dir, table) for table in ("invites", "invites_eval")
    )
    targets = history.target_invitations(invites, evaluation, timeline).select(
        "split", "row_id", "qid", "uid"
    )
    members = read_table(spark, input_dir, "members")

    invite_counts = targets.groupBy("uid").agg(F.count("*").alias("n_invites"))
    n_unknown = workspace.write(
        "unknown_members", invite_counts.join(members, "uid", "anti")
    ).count()
    workspace.report(
        "unknown_members",
        {"n_members": n_unknown, "listed_in": workspace.location("unknown_members")},
    )
    if strict and n_unknown:
        raise IntegrityError(f"{n_unknown} invited members are not in the member table")

    id_sources = {"qid": targets, "uid": members}
    code_lookups = parallel_map(
        spark,
        lambda key: (encoding.build_id_codes(id_sources[key], key), key),
        id_sources,
    )
    return join_lookups(targets, *code_lookups).select(
        *targets.columns, "qid_enc", "uid_enc"
    )


def _count_encoded_entities(
    invitations: DataFrame,
    members: DataFrame,
    attributes: tuple[str, ...],
    code_all_members: bool,
) -> list[DataFrame]:
    """Count-encode the question and member tables as if they had been joined to the invitations.

    Each entity is encoded once, weighted by its invitation count, so the large table needs only two joins.
    Codes are fitted on all members if ``code_all_members`` is set, otherwise on invited members only,
    including those missing from the member table.
    """

    def count_invitations_by(key: str) -> DataFrame:
        return invitations.groupBy(key).agg(F.count("*").alias("n_invites"))

    weighted_members = members.join(
        count_invitations_by("uid"), "uid", "left" if code_all_members else "right"
    )
    entities = [
        (count_invitations_by("qid"), {"qid": "qid_enc"}),
        (
            weighted_members.fillna(0, ["n_invites"]),
            {"uid": "uid_enc"} | dict(zip(attributes, attributes)),
        ),
    ]

    def encode(entity: tuple[DataFrame, dict[str, str]]) -> DataFrame:
        df, column_mapping = entity
        encoded = encoding.count_encode(
            materialize(df), column_mapping, weight="n_invites"
        )
        invited = encoded.filter("n_invites > 0").drop("n_invites")
        return invited.withColumns(
            {
                name: F.expr(f"int({name})")
                for name in attributes
                if name in column_mapping
            }
        )

    return parallel_map(invitations.sparkSession, encode, entities)


def build_count_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the count model's feature matrix for all invitations."""
    invitations = _read_all_invitations(spark, input_dir)
    attributes = features.MEMBER_ATTRIBUTES
    members = read_table(spark, input_dir, "members").select(
        "uid", "score", *attributes
    )
    per_question, per_member = _count_encoded_entities(
        invitations, members, attributes, code_all_members=False
    )
    question_times = decoding.decode_question_times(
        read_table(spark, input_dir, "questions")
    )
    matrix = join_lookups(
        invitations,
        (per_question.join(question_times, "qid", "left"), "qid"),
        (per_member, "uid"),
    )
    return matrix.selectExpr(*INVITATION_COLUMNS, *COUNT_MODEL_FEATURES)


def count_model_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all invitations with 33 features: times, reputation, and codes and counts for 14 columns."""
    return build_count_matrix(spark, input_dir).drop("qid", "uid", "dt")


def compact_count_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count model's matrix with features downcast to 32 bits, for training outside Spark."""
    return cast_32bit(count_model_matrix(spark, input_dir), COUNT_MODEL_FEATURES)


def build_history_matrix(
    spark: SparkSession, input_dir: str, recipe: HistoryRecipe, timeline: Timeline
) -> DataFrame:
    """Build a recipe's feature matrix for the last labelled week and the evaluation set."""
    invites, evaluation = (
        read_decoded(spark, input_dir, table)
        for table in ("invites", recipe.evaluation_table)
    )
    targets = history.target_invitations(invites, evaluation, timeline)
    targets = materialize(targets.withColumn("wk", day_of_week("day")))
    members = read_decoded(spark, input_dir, "members")
    attributes = members.select(
        "uid", *recipe.counted_attributes, *recipe.plain_attributes
    )
    (per_question, per_member), histories, topic_features = run_concurrently(
        spark,
        lambda: _count_encoded_entities(
            targets, attributes, recipe.counted_attributes, code_all_members=True
        ),
        lambda: history.build_entity_histories(
            targets, invites, read_answers(spark, input_dir), timeline, recipe.measures
        ),
        lambda: (
            features.build_member_features(members, attributes=())
            if recipe.member_topics
            else None
        ),
    )
    if recipe.member_topics:
        per_member = per_member.join(
            topic_features.select("uid", *features.MEMBER_TOPIC_FEATURES), "uid"
        )

    # Combine each entity's features first, so the targets are joined only once per join key.
    entities = {"qid": per_question, "uid": per_member}
    lookups = [
        (histories[key].join(df, key, "left"), ["split", key])
        for key, df in entities.items()
    ]
    if recipe.topic_overlap:
        pairs = features.build_pair_features(
            targets, members, read_decoded(spark, input_dir, "questions")
        )
        lookups.insert(0, (materialize(pairs), ["uid", "qid"]))
    return join_lookups(targets, *lookups).selectExpr(
        *INVITATION_COLUMNS, *recipe.features
    )


def history_model_matrix(
    spark: SparkSession, input_dir: str, timeline: Timeline = Timeline()
) -> DataFrame:
    """Build the main model's 128-feature matrix: history, member topics and count encodings."""
    return build_history_matrix(spark, input_dir, MAIN_RECIPE, timeline).drop(
        "qid", "uid", "dt"
    )


@dataclass(frozen=True)
class EntityTables:
    """Stored member and question features, with the topic columns needed to compute overlap for new pairs."""

    members: DataFrame
    questions: DataFrame

    @classmethod
    def read(cls, workspace: Workspace) -> "EntityTables":
        return cls(
            workspace.read("features/members"), workspace.read("features/questions")
        )

    @classmethod
    def stage(cls, workspace: Workspace, input_dir: str) -> "EntityTables":
        """Read the feature tables, first building any that are missing."""
        decoded = stage_decoded(workspace, input_dir, ["members", "questions"])
        builders = {
            "members": lambda: features.build_member_features(
                decoded["members"], keep=["follow_topic", "inter_topic"]
            ),
            "questions": lambda: features.build_question_features(
                decoded["questions"], keep=["topic"]
            ),
        }

        def read_or_build(table: str) -> DataFrame:
            return workspace.ensure(f"features/{table}", builders[table])

        return cls(*parallel_map(workspace.spark, read_or_build, builders))

    def describe(self, invitations: DataFrame) -> DataFrame:
        """Add the topic model's features to decoded invitations, including unseen member-question pairs."""
        return features.with_topic_overlap(
            join_lookups(invitations, (self.questions, "qid"), (self.members, "uid"))
        )


def stage_topic_matrix(
    workspace: Workspace, input_dir: str, with_evaluation: bool = True
) -> DataFrame:
    """Build and store the topic model's feature matrix, reusing tables completed by an earlier run.

    If ``with_evaluation`` is false, the evaluation file is not read, and its rows may be absent.
    """
    prefix = "features/" if with_evaluation else "features/training_"
    output_table = f"{prefix}invitations"
    splits = {"train": "invites"} | (
        {"test": "invites_eval"} if with_evaluation else {}
    )
    if existing_table := next(
        filter(workspace.has, ["features/invitations", output_table]), None
    ):
        return workspace.read(existing_table)
    decoded = stage_decoded(
        workspace, input_dir, [*splits.values(), "members", "questions"]
    )
    invitations = union_tagged(
        {split: decoded[table] for split, table in splits.items()}
    ).selectExpr(
        "split",
        "bigint(row_id) AS row_id",
        "qid",
        "uid",
        "dt",
        "int(label) AS label",
        "int(hour) AS hour",
    )

    def build_pairs() -> DataFrame:
        return features.build_pair_features(
            invitations, decoded["members"], decoded["questions"]
        )

    entities, pairs = run_concurrently(
        workspace.spark,
        lambda: EntityTables.stage(workspace, input_dir),
        lambda: workspace.ensure(f"{prefix}pairs", build_pairs),
    )
    with_questions = salted_join(invitations, entities.questions, "qid")
    matrix = join_lookups_on_shared_key(
        with_questions,
        "uid",
        (pairs, ["uid", "qid"]),
        (entities.members, "uid"),
        probe=invitations,
    )
    columns = [*INVITATION_COLUMNS, *features.TOPIC_MODEL_FEATURES]
    return workspace.write(
        output_table, matrix.selectExpr(*columns), expected_rows=invitations.count()
    )


def build_feature_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store member, question and pair features and join them onto every invitation: 33 features.

    The job fails if the joins drop or duplicate invitations.
    """
    return stage_topic_matrix(Workspace(spark, output_dir), input_dir).drop("dt")


JOBS = (
    member_features,
    question_features,
    pair_features,
    pair_shared_topics,
    category_dictionaries,
    shared_id_codes,
    count_model_matrix,
    compact_count_matrix,
    history_model_matrix,
    build_feature_tables,
)
