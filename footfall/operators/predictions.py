"""Aggregate fold outputs into session predictions, visitor scores and stacking features.

``pred_log`` is the predicted ln(1 + revenue), and ``pred`` is the corresponding revenue.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    sort_array,
    struct,
    when,
)

from footfall.functions.measures import is_bounce, is_train
from footfall.operators import ordering
from footfall.operators.distributions import quantile, rank_values
from footfall.operators.grouping import per_key
from footfall.operators.visitor_stats import aggregate_per_visitor
from footfall.runtime import materialize
from footfall.schema import SESSION_KEY, VISITOR_KEY


def clip_to_non_negative(score: Column | str) -> Column:
    """Clip negative scores to 0, since revenue is never negative. Nulls are preserved."""
    return when(isnotnull(score), greatest(score, lit(0.0)))


def deduplicate_fold_scores(
    scores_df: DataFrame, keys: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """Return one ``saved_score`` per key and fold, dropping duplicates from repeated writes."""
    return scores_df.select(*keys, "fold", "saved_score").distinct()


def average_fold_scores(
    scores_df: DataFrame, keys: Sequence[str] = SESSION_KEY
) -> DataFrame:
    """Return one prediction per key by clipping fold scores, then averaging on the log scale."""
    return (
        deduplicate_fold_scores(scores_df, keys)
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("folds"),
            avg(clip_to_non_negative("saved_score")).alias("pred_log"),
        )
        .withColumn("pred", expm1("pred_log"))
    )


def visitor_score_expr(*, zero_bounces: bool) -> Column:
    """Aggregate to ln(1 + sum of ``pred``). Nulls count as 0, as do bounces if ``zero_bounces``."""
    revenue = when(~is_bounce(), col("pred")) if zero_bounces else col("pred")
    return log1p(coalesce(F.sum(revenue), lit(0.0)))


def aggregate_visitor_scores(
    sessions: DataFrame, predictions: DataFrame, *, zero_bounces: bool
) -> DataFrame:
    """Roll session predictions up to one ``pred_log`` per split and visitor."""
    return (
        sessions.join(predictions.select("session_key", "pred"), "session_key", "left")
        .groupBy(*VISITOR_KEY)
        .agg(visitor_score_expr(zero_bounces=zero_bounces).alias("pred_log"))
    )


def compute_visitor_feature_means(
    feature_matrix: DataFrame, features: Sequence[str], predictions: DataFrame
) -> DataFrame:
    """Compute ``pred_mean`` and ``<feature>_mean`` over each visitor's sessions in a split."""
    scored_df = feature_matrix.join(
        predictions.select("session_key", "pred"), "session_key", "left"
    )
    return per_key(
        scored_df,
        VISITOR_KEY,
        lambda df: aggregate_per_visitor(df, ["pred", *features], ["mean"]),
    )


class PredictionSlots:
    """Assigns each visitor's session predictions to numbered slots, ordered by session key.

    The number of slots, ``width``, is the maximum session count of any train visitor. A model has
    no training data for further slots, so longer test sequences are truncated.
    """

    def __init__(self, predictions: DataFrame) -> None:
        predictions_df = materialize(
            predictions.select(*VISITOR_KEY, "session_key", "pred")
        )
        self._train_sizes = (
            predictions_df.filter(is_train()).groupBy("visitor_id").count()
        )
        self.width = self.slots_filled_by(1)
        self._placed = ordering.window_over_groups(
            predictions_df,
            VISITOR_KEY,
            SESSION_KEY,
            place=ordering.row_number(),
            sessions=ordering.group_size(),
        ).withColumn("slot_no", col("place") - 1)

    def slots_filled_by(self, min_visitors: int) -> int:
        """Return the number of slots filled by at least ``min_visitors`` train visitors."""
        top_visitors = self._train_sizes.orderBy(desc("count")).take(min_visitors)
        return top_visitors[-1]["count"] if len(top_visitors) == min_visitors else 0

    def sequence(self) -> DataFrame:
        """Return one row per filled slot."""
        filled_df = self._placed.filter(col("slot_no") < self.width)
        return filled_df.select(*VISITOR_KEY, "slot_no", "session_key", "pred")

    def summary(self, listed_slots: int = 0) -> DataFrame:
        """Return one row per visitor with statistics of filled slots and the count of empty ones.

        If ``listed_slots`` is nonzero, also add a ``slots`` array with the predictions of the
        filled slots among the first ``listed_slots``.
        """
        # Keep at least one row per visitor, even when the width is 0.
        filled_df = materialize(
            self._placed.filter(col("slot_no") < max(self.width, 1))
        )
        pred = when(col("slot_no") < self.width, col("pred"))
        slot_entry = when(col("slot_no") < listed_slots, struct("slot_no", "pred"))
        slots = sort_array(collect_list(slot_entry))["pred"].alias("slots")
        return (
            rank_values(filled_df, VISITOR_KEY, "pred", "session_key")
            .groupBy(*VISITOR_KEY)
            .agg(
                F.max("sessions").alias("sessions"),
                log1p(avg(pred)).alias("t_mean"),
                log1p(quantile(pred, 0.5)).alias("t_median"),
                F.sum(log1p(pred)).alias("t_sum_log"),
                log1p(F.sum(pred)).alias("t_sum_act"),
                (self.width - count(pred)).alias("t_nb_sess"),
                *([slots] if listed_slots else []),
            )
        )
