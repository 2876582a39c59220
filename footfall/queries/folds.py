"""Cross-validation fold assignment and audit queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.measures import is_bounce, is_test, is_train
from footfall.operators import folds
from footfall.operators.joins import join_lookup
from footfall.plans.preparation import build_augmented_training_set
from footfall.queries.shared_sql import (
    SESSIONS_WITH_FOLDS,
    SESSION_TARGET,
    TRAIN_SESSIONS,
)
from footfall.sources.inputs import read_sessions
from footfall.sources.workspace import Workspace

_TRAIN_AND_BOUNCED_SESSIONS = (
    "(SELECT * FROM web_sessions WHERE split = 'train' OR bounces IS NOT NULL)"
)


def visitor_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train sessions to five folds, keeping each visitor in a single fold."""
    train = read_sessions(spark, data_dir).filter(is_train())
    assignments = folds.with_folds(train, folds.visitor_folds(train))
    return assignments.select("session_key", "visitor_id", "fold")


VISITOR_GROUP_FOLDS_SQL = f"""
SELECT session_key, visitor_id, fold FROM {SESSIONS_WITH_FOLDS} WHERE split = 'train'
"""


def stratified_visitor_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train sessions to five visitor-grouped folds, stratified on the rare payer class."""
    train = read_sessions(spark, data_dir).filter(is_train())
    visitors = folds.visitor_folds(train, "stratified").drop("sessions")
    return join_lookup(
        train.select("session_key", "visitor_id"), visitors, ["visitor_id"]
    )


def shuffled_visitor_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle train visitors into five equal-sized folds."""
    return folds.visitor_folds(read_sessions(spark, data_dir), "shuffled").drop(
        "is_payer"
    )


def size_balanced_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign visitors with bounced test sessions to five folds balanced by session count."""
    return folds.size_balanced_folds(
        read_sessions(spark, data_dir).filter(is_test() & is_bounce())
    )


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window folds, each validated on sessions after its training window."""
    train = read_sessions(spark, data_dir).filter(is_train())
    assignments = folds.with_time_folds(train.select("session_key", "visit_start_time"))
    return folds.explode_fold_roles(assignments, expanding=True).drop(
        "visit_start_time"
    )


def _build_time_folds_sql(source: str) -> str:
    return f"""(
    SELECT *, if(place >= n - (5 - fold) * (n // 6), 'valid', 'train') AS fold_role FROM (
        SELECT *, unnest([0, 1, 2, 3, 4]) AS fold FROM (
            SELECT *, row_number() OVER (ORDER BY visit_start_time, session_key) - 1 AS place,
                count(*) OVER () AS n
            FROM {source}
        )
    ) WHERE n >= 6 AND place < n - (4 - fold) * (n // 6)
)"""


TIME_SERIES_FOLDS_SQL = f"""
SELECT session_key, fold, fold_role FROM {_build_time_folds_sql(TRAIN_SESSIONS)}
"""


def augment_with_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment the training set with bounced test sessions, whose revenue is known to be zero."""
    augmented = build_augmented_training_set(
        Workspace.scratch(spark), read_sessions(spark, data_dir)
    )
    return augmented.select(
        "session_key", "split", "visitor_id", "visit_start_time", "target"
    )


AUGMENT_WITH_BOUNCES_SQL = f"""
SELECT session_key, split, visitor_id, visit_start_time, coalesce({SESSION_TARGET}, 0) AS target
FROM {_TRAIN_AND_BOUNCED_SESSIONS}
"""


def fold_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, payers and time range per fold and train/validation role for three schemes."""
    return folds.audit_folds(read_sessions(spark, data_dir))


FOLD_AUDIT_SQL = f"""
WITH sides AS (
    SELECT *, 'group' AS scheme, if(fold = own, 'valid', 'train') AS fold_role FROM (
        SELECT * RENAME (fold AS own), unnest([0, 1, 2, 3, 4]) AS fold
        FROM {SESSIONS_WITH_FOLDS} WHERE split = 'train'
    )
    UNION ALL BY NAME SELECT *, 'time' AS scheme FROM {_build_time_folds_sql(TRAIN_SESSIONS)}
    UNION ALL BY NAME SELECT *, 'time_augmented' AS scheme FROM {_build_time_folds_sql(_TRAIN_AND_BOUNCED_SESSIONS)}
)
SELECT scheme, fold, fold_role, count(*) AS sessions, count(DISTINCT visitor_id) AS visitors,
    count(DISTINCT visitor_id) FILTER (transaction_revenue > 0) AS payers,
    min(visit_start_time) AS first_start, max(visit_start_time) AS last_start
FROM sides GROUP BY scheme, fold, fold_role
"""
