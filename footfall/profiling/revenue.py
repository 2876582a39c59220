"""Revenue and conversion profiling. Expects sessions with known revenue (the train split)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    least,
    lit,
    ln,
    try_divide,
    when,
)

from footfall.functions.measures import REVENUE_PER_UNIT, total_revenue
from footfall.operators.distributions import quantile, rank_values
from footfall.operators.joins import join_lookup
from footfall.operators.ordering import with_row_index
from footfall.operators.reshape import unpivot_levels, explode_named_values
from footfall.profiling.categories import session_and_order_count_exprs

LEVEL_KEY = ("column_name", "level")
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Outlier fences are this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 1.5


def payer_share(sessions: DataFrame) -> DataFrame:
    """Return one row with the session conversion rate and the share of paying visitors."""
    total_sessions = coalesce(F.sum("sessions"), lit(0))
    total_orders = coalesce(F.sum("revenue_sessions"), lit(0))
    return _aggregate_per_visitor(sessions).agg(
        total_sessions.alias("sessions"),
        total_orders.alias("revenue_sessions"),
        try_divide(total_orders, total_sessions).alias("session_rate"),
        *_payer_count_exprs(),
    )


def compute_conversion_by_visit_count(sessions: DataFrame) -> DataFrame:
    """Compute the share of paying visitors, grouped by their session count."""
    visitors = _aggregate_per_visitor(sessions)
    return visitors.groupBy(col("sessions").alias("session_count")).agg(
        *_payer_count_exprs()
    )


def revenue_rank_curve(sessions: DataFrame) -> DataFrame:
    """Rank visitors from 0 by total revenue, breaking ties (mostly non-payers) by visitor ID."""
    visitors = sessions.groupBy("visitor_id").agg(total_revenue().alias("revenue"))
    ranked = with_row_index(visitors, ["revenue", "visitor_id"], "rank_no")
    return ranked.select(
        "visitor_id", "revenue", ln("revenue").alias("log_revenue"), "rank_no"
    )


def revenue_by_category(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute session counts and order value statistics, in currency units, per non-null level."""
    amount = col("transaction_revenue") / REVENUE_PER_UNIT
    session_counts = (
        unpivot_levels(sessions, columns, ["transaction_revenue"])
        .groupBy(*LEVEL_KEY)
        .agg(*session_and_order_count_exprs())
    )
    revenue_stats = (
        _rank_orders(sessions.filter(isnotnull("transaction_revenue")), columns)
        .groupBy(*LEVEL_KEY)
        .agg(
            F.max(amount).alias("max_revenue"),
            quantile(amount, 0.5).alias("median_revenue"),
            avg(when(amount > 0, amount)).alias("mean_nonzero_revenue"),
        )
    )
    return session_counts.join(revenue_stats, list(LEVEL_KEY), "left")


def revenue_box_stats(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact box plot statistics of paid orders per level, on raw and log scales."""
    group_keys = ["scale", *LEVEL_KEY]
    paid_orders = sessions.filter(col("transaction_revenue") > 0)
    scales = {
        "raw": col("transaction_revenue").cast("double"),
        "log": ln("transaction_revenue"),
    }
    scaled_values = explode_named_values(scales, "scale", "value")
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")

    quartiles = (
        _rank_orders(paid_orders, columns)
        .select("*", scaled_values)
        .groupBy(*group_keys)
        .agg(
            *[
                quantile(value, probability).alias(name)
                for name, probability in QUARTILES.items()
            ]
        )
    )
    is_low_outlier = value < q1 - IQR_MULTIPLIER * (q3 - q1)
    is_high_outlier = value > q3 + IQR_MULTIPLIER * (q3 - q1)
    values = unpivot_levels(paid_orders, columns, ["transaction_revenue"]).select(
        *LEVEL_KEY, scaled_values
    )
    return (
        join_lookup(values, quartiles, group_keys)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("sessions"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min(least(q1, when(~is_low_outlier, value))).alias("whisker_low"),
            F.max(greatest(q3, when(~is_high_outlier, value))).alias("whisker_high"),
            count_if(is_low_outlier | is_high_outlier).alias("outliers"),
        )
    )


def _aggregate_per_visitor(sessions: DataFrame) -> DataFrame:
    is_payer = (total_revenue() > 0).alias("is_payer")
    return sessions.groupBy("visitor_id").agg(
        *session_and_order_count_exprs(), is_payer
    )


def _payer_count_exprs() -> list[Column]:
    visitor_count = count("*")
    payer_count = count_if("is_payer")
    return [
        visitor_count.alias("visitors"),
        payer_count.alias("payers"),
        try_divide(payer_count, visitor_count).alias("payer_rate"),
    ]


def _rank_orders(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    orders_by_level = unpivot_levels(
        orders, columns, ["session_key", "transaction_revenue"]
    )
    return rank_values(orders_by_level, LEVEL_KEY, "transaction_revenue", "session_key")
