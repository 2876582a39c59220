"""Queries for end-to-end model runs, model diagnostics and topic features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, try_element_at

from footfall.examples.seasonal_ridge import SEASONAL_RIDGE
from footfall.functions.sql import array_of, nested_literal
from footfall.models import topics
from footfall.plans import experiments, saved_models, scoring, training
from footfall.plans.spec import AUGMENTED_RUN, CATEGORICAL_RUN
from footfall.queries.session_features import PACKED_BLOCKS
from footfall.schema import VISITOR_KEY
from footfall.sources.inputs import Inputs, read_input, read_sessions
from footfall.sources.workspace import Workspace


def _create_job_context(spark: SparkSession, data_dir: str) -> tuple[Workspace, Inputs]:
    return Workspace.scratch(spark), Inputs(spark, data_dir)


def session_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test predictions from the cross-validated session model."""
    return training.run_session_model(
        *_create_job_context(spark, data_dir), name="session"
    ).frame


def stacked_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visitor with the session model and the visitor model stacked on it."""
    scores = training.run_stacked_model(
        *_create_job_context(spark, data_dir), name="stacked"
    ).frame
    return scores.select(
        *VISITOR_KEY, "sessions", "fold", "target", "session_score", "pred_log"
    )


def visitor_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold and test predictions from the direct visitor model."""
    return training.run_visitor_model(
        *_create_job_context(spark, data_dir), name="direct"
    ).frame


def augmented_revenue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the session model with bounced test sessions added as known zero-revenue examples."""
    predictions = training.run_session_model(
        *_create_job_context(spark, data_dir), "augmented", AUGMENTED_RUN
    )
    return training.with_training_sizes(predictions, "fit_sessions").select(
        *training.SESSION_IDS, "fold", "target", "fit_sessions", "pred_log"
    )


def categorical_session_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all tree nodes of five session models that use categorical splits on 23 features.

    Features are named after their ``session_feature_matrix`` columns, e.g. ``past_activity[0]``.
    """
    workspace, inputs = _create_job_context(spark, data_dir)
    training.run_session_model(workspace, inputs, "categorical", CATEGORICAL_RUN)
    packed_names = {
        feature: f"{PACKED_BLOCKS[block]}[{index}]"
        for block, features in workspace.read_report("session_features")[
            "blocks"
        ].items()
        if block in PACKED_BLOCKS
        for index, feature in enumerate(features)
    }
    packed_name = try_element_at(
        nested_literal(packed_names, "map<string, string>"), "feature"
    )
    nodes = workspace.read("runs/categorical/session_trees").withColumnRenamed(
        "rows", "sessions"
    )
    return nodes.withColumn("feature", coalesce(packed_name, "feature"))


def custom_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an experiment with a custom feature block and regressor, using time-series validation.

    Each session includes the block's features. The earliest sessions are used only for training,
    so their predictions default to 0.
    """
    workspace, inputs = _create_job_context(spark, data_dir)
    predictions = training.run_session_model(
        workspace, inputs, "ridge", SEASONAL_RIDGE
    ).frame
    custom_features = ("revenue_past30", "month_sin", "month_cos")
    return (
        workspace.read("matrices/session")
        .drop("fold")
        .join(
            predictions.select("session_key", "fold", "pred_log"), "session_key", "left"
        )
        .select("session_key", "split", "fold", "target", *custom_features, "pred_log")
        .fillna(0.0, ["pred_log"])
    )


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the models, then score the visitors in the raw exports."""
    workspace, inputs = _create_job_context(spark, data_dir)
    model_store = saved_models.store_visitor_model(workspace, inputs, "direct")
    scored = saved_models.score_export(
        workspace, model_store, inputs["export_lines"], "export"
    )
    frequencies = array_of(scored.notes["blocks"]["frequency"], "DOUBLE").alias(
        "frequency_stats"
    )
    return scored.frame.select(
        *VISITOR_KEY, "sessions", "target", frequencies, "pred_log"
    )


def blend_visitor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the saved direct and stacked runs using weights fitted on their train visitors."""
    sessions = read_sessions(spark, data_dir)
    predictions = read_input(spark, data_dir, "visitor_predictions")
    return scoring.blend_runs(
        Workspace.scratch(spark), sessions, predictions, "blend"
    ).drop("sessions")


def scores_from_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train new models and return a blended score for each visitor in the raw CSV exports."""
    return scoring.score_exports(
        *_create_job_context(spark, data_dir), name="blend"
    ).select(
        *VISITOR_KEY, "sessions", "target", "pred_direct", "pred_stacked", "pred_log"
    )


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a visitor model's training and validation error after each boosting round."""
    return experiments.learning_curve(*_create_job_context(spark, data_dir))


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank visitor features by gain (error reduction) across the five fold models."""
    return experiments.feature_importances(
        *_create_job_context(spark, data_dir), name="direct"
    )


def compare_validation_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session model metrics between visitor-grouped and time-series folds."""
    return experiments.compare_validation_schemes(*_create_job_context(spark, data_dir))


def compare_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare visitor model metrics as feature blocks are added incrementally."""
    return experiments.compare_feature_blocks(*_create_job_context(spark, data_dir))


def cooccurrence_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe five browser topics learned from co-occurrence with operating systems."""
    return topics.describe_topics(
        read_sessions(spark, data_dir), "browser", "operating_system"
    )


def session_topic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's topic distributions for five ordered pairs of categorical columns."""
    return topics.topic_features(read_sessions(spark, data_dir))
