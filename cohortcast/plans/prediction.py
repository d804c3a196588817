"""Jobs that train one response model and write a probability for every evaluation invitation."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import boosting, metrics
from cohortcast.operators.boosting import BoostingSettings, Training
from cohortcast.operators.history import Timeline
from cohortcast.operators.joins import select_tagged
from cohortcast.operators.profiling import constant_columns
from cohortcast.operators.ranking import (
    stratified_folds,
    stratified_holdout,
    with_row_number,
)
from cohortcast.plans import features
from cohortcast.plans.features import (
    COUNT_MODEL_FEATURES,
    INVITATION_COLUMNS,
    HistoryRecipe,
)
from cohortcast.plans.history import time_window_extents
from cohortcast.runtime import create_local_df, materialize, run_concurrently
from cohortcast.sources.models import save_model
from cohortcast.sources.submission import write_submission
from cohortcast.sources.tables import count_source_rows, read_table
from cohortcast.sources.workspace import Workspace

FOLDS = 5
FOLD_SEED = 42

MAIN_MODEL_SETTINGS = BoostingSettings(
    max_trees=3500,
    learning_rate=0.01,
    max_depth=6,
    patience=50,
    min_rows_per_leaf=10,
    row_share=0.8,
    max_bins=425,
    trees_per_step=10,
)
HOLDOUT_MODEL_SETTINGS = replace(MAIN_MODEL_SETTINGS, max_trees=5000)
COUNT_MODEL_SETTINGS = replace(MAIN_MODEL_SETTINGS, max_trees=2000, patience=10)
FAST_MODEL_SETTINGS = BoostingSettings(
    max_trees=2000, learning_rate=0.1, max_depth=4, patience=50, max_bins=255
)


def stratified_folds_shuffled(
    spark: SparkSession, input_dir: str, folds: int = FOLDS, seed: int = FOLD_SEED
) -> DataFrame:
    """Randomly assign the labelled invitations to folds, stratified by label."""
    return stratified_folds(
        read_table(spark, input_dir, "invites").select("row_id", "label"),
        "row_id",
        folds,
        seed,
    )


def fit(
    labelled_df: DataFrame,
    feature_names: Sequence[str],
    settings: BoostingSettings,
    **options,
) -> Training:
    """Train a model, validating on the holdout if a ``held_out`` column exists and on the training set otherwise."""
    train_df = validation_df = labelled_df
    if "held_out" in labelled_df.columns:
        train_df = labelled_df.filter("NOT held_out")
        validation_df = labelled_df.filter("held_out")
    return boosting.train(train_df, validation_df, feature_names, settings, **options)


def train_and_submit(
    workspace: Workspace,
    matrix: DataFrame,
    feature_names: Sequence[str],
    settings: BoostingSettings,
    n_evaluation_rows: int,
    holdout: bool,
) -> DataFrame:
    """Train on a feature matrix's labelled rows, save the model, and score the labelled and ``test`` rows.

    Also write the test scores as the submission and the evaluation metrics as a report.
    """
    matrix = materialize(matrix)
    labelled_df = matrix.filter("label IS NOT NULL")
    test_df = matrix.filter("split = 'test'")
    if holdout:
        labelled_df = stratified_holdout(labelled_df, "row_id", FOLDS, FOLD_SEED).drop(
            "fold"
        )
        test_df = test_df.withColumn("held_out", F.lit(False))
    training = fit(labelled_df, feature_names, settings)
    columns = [*INVITATION_COLUMNS, *(["held_out"] if holdout else []), "probability"]
    scores = workspace.write(
        "scores",
        training.model.score(labelled_df.unionByName(test_df)).select(*columns),
    )

    def report_quality() -> None:
        validation_df = scores.filter("held_out" if holdout else "split = 'train'")
        quality_report = {
            "rows": "held_out" if holdout else "training",
            "best_round": training.best_round,
            "n_rounds": len(training.rounds),
            "ended_by": training.ended_by,
            "log_loss": metrics.log_loss(validation_df, "probability").first().log_loss,
            "auc": metrics.roc_auc(validation_df, "probability").first().auc,
        }
        workspace.report("model_quality", quality_report)

    run_concurrently(
        workspace.spark,
        lambda: write_submission(
            workspace, select_tagged(scores, "test"), n_evaluation_rows
        ),
        lambda: save_model(workspace, "model", training.model),
        report_quality,
    )
    return scores


def _predict_from_history(
    workspace: Workspace,
    input_dir: str,
    recipe: HistoryRecipe,
    settings: BoostingSettings,
    timeline: Timeline,
    holdout: bool,
) -> DataFrame:
    matrix = features.build_history_matrix(workspace.spark, input_dir, recipe, timeline)
    n_evaluation_rows = count_source_rows(
        workspace.spark, input_dir, recipe.evaluation_table
    )
    return train_and_submit(
        workspace, matrix, recipe.features, settings, n_evaluation_rows, holdout
    )


def _inspect_inputs(
    workspace: Workspace, input_dir: str, recipe: HistoryRecipe, timeline: Timeline
) -> HistoryRecipe:
    """Report the history windows and return the recipe without constant member columns."""
    spark = workspace.spark
    workspace.report(
        "windows",
        time_window_extents(spark, input_dir, timeline, recipe.evaluation_table),
    )
    dropped_columns = constant_columns(read_table(spark, input_dir, "members"))
    workspace.report("dropped_member_columns", dropped_columns)
    return recipe.without(dropped_columns)


def predict_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = MAIN_MODEL_SETTINGS,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Run the main job: train on the entire last labelled week with history, member and count features."""
    workspace = Workspace(spark, output_dir)
    return _predict_from_history(
        workspace, input_dir, features.MAIN_RECIPE, settings, timeline, holdout=False
    )


def predict_history_holdout(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = HOLDOUT_MODEL_SETTINGS,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Run the main job with early stopping on a stratified 20% holdout."""
    workspace = Workspace(spark, output_dir)
    return _predict_from_history(
        workspace, input_dir, features.MAIN_RECIPE, settings, timeline, holdout=True
    )


def predict_history_overlap(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = HOLDOUT_MODEL_SETTINGS,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Score the second evaluation file using history and member-question topic overlap features."""
    workspace = Workspace(spark, output_dir)
    recipe = _inspect_inputs(workspace, input_dir, features.OVERLAP_RECIPE, timeline)
    return _predict_from_history(
        workspace, input_dir, recipe, settings, timeline, holdout=True
    )


def predict_history_plain(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = FAST_MODEL_SETTINGS,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Score with a faster learner using only history and member attributes, without topic features."""
    workspace = Workspace(spark, output_dir)
    recipe = _inspect_inputs(workspace, input_dir, features.PLAIN_RECIPE, timeline)
    return _predict_from_history(
        workspace, input_dir, recipe, settings, timeline, holdout=True
    )


def predict_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = COUNT_MODEL_SETTINGS,
) -> DataFrame:
    """Train on all labelled invitations with member attributes, time features and count encodings."""
    matrix = features.build_count_matrix(spark, input_dir)
    n_evaluation_rows = count_source_rows(spark, input_dir, "invites_eval")
    workspace = Workspace(spark, output_dir)
    return train_and_submit(
        workspace,
        matrix,
        COUNT_MODEL_FEATURES,
        settings,
        n_evaluation_rows,
        holdout=False,
    )


def _fit_with_holdout(
    spark: SparkSession,
    input_dir: str,
    settings: BoostingSettings,
    timeline: Timeline,
    with_auc: bool = False,
) -> tuple[DataFrame, Training]:
    matrix = materialize(
        features.build_history_matrix(spark, input_dir, features.MAIN_RECIPE, timeline)
    )
    labelled_df = stratified_holdout(matrix, "row_id", FOLDS, FOLD_SEED)
    return labelled_df, fit(
        labelled_df, features.MAIN_RECIPE.features, settings, with_auc=with_auc
    )


def boosting_learning_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = HOLDOUT_MODEL_SETTINGS,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Return log loss and AUC for each boosting round of the holdout job, and save the best model."""
    _, training = _fit_with_holdout(spark, input_dir, settings, timeline, with_auc=True)
    save_model(Workspace(spark, output_dir), "model", training.model)
    rows = [
        (n, *round_metrics, n == training.best_round)
        for n, round_metrics in enumerate(training.rounds, start=1)
    ]
    schema = "n_trees int, train_log_loss double, valid_log_loss double, valid_auc double, is_best boolean"
    return create_local_df(spark, rows, schema)


def calibration_table(scores: DataFrame) -> DataFrame:
    """Return predicted and observed answer rates per ``probability`` decile; lower deciles get any extra rows."""
    ranked_df = with_row_number(scores, ["probability", "row_id"], size_name="total")
    large_bucket_sql = "position DIV (total DIV 10 + 1)"
    small_bucket_sql = "(position - total % 10) DIV nullif(total DIV 10, 0)"
    deciles = ranked_df.groupBy(
        F.expr(f"int(greatest({large_bucket_sql}, {small_bucket_sql})) AS decile")
    )
    aggregations = (
        "count(*) AS n_rows",
        "count_if(label = 1) AS n_positive",
        "avg(label) AS answer_rate",
        "min(probability) AS min_probability",
        "avg(probability) AS mean_probability",
        "max(probability) AS max_probability",
        "avg(probability) - avg(label) AS gap",
    )
    return deciles.agg(*map(F.expr, aggregations))


def holdout_calibration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = HOLDOUT_MODEL_SETTINGS,
    timeline: Timeline = Timeline(),
) -> DataFrame:
    """Return the holdout job's calibration table and write the underlying holdout scores."""
    labelled_df, training = _fit_with_holdout(spark, input_dir, settings, timeline)
    scores = training.model.score(labelled_df.filter("held_out")).select(
        *INVITATION_COLUMNS, "probability"
    )
    return calibration_table(
        Workspace(spark, output_dir).write("held_out_scores", scores)
    )


JOBS = (
    stratified_folds_shuffled,
    predict_history,
    predict_history_holdout,
    predict_history_overlap,
    predict_history_plain,
    predict_counts,
    boosting_learning_curve,
    holdout_calibration,
)
