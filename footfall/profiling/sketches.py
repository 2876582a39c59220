"""Approximate profiling with fixed-size mergeable sketches, when exact results are too costly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    desc,
    explode,
    expr,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    theta_sketch_estimate,
    theta_union_agg,
)

from footfall.functions.clock import utc_timestamp
from footfall.functions.measures import hits_per_pageview
from footfall.operators.ordering import top_k_per_group
from footfall.operators.reshape import (
    unpivot_levels,
    explode_named_values,
    aggregate_per_column,
)
from footfall.operators.session_stats import (
    ACTIVITY_MEASURES,
    CALENDAR_GROUP_KEY,
    explode_calendar_units,
)
from footfall.profiling.revenue import LEVEL_KEY, QUARTILES
from footfall.runtime import spread

# Theta sketches with 2^14 entries are exact up to that size, with about 0.8% error beyond it.
THETA_LG_NOM_ENTRIES = 14
# KLL sketches of this size have a normalized rank error of about 0.3% or less.
QUANTILE_SKETCH_SIZE = 1_000
TASKS_PER_MERGE_GROUP = 1_024


def approx_cardinality(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate distinct counts per split and UTC month, with an 'all' rollup across months.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect it.
    Values are hashed first because the sketch ignores empty strings.
    """
    month = date_format(utc_timestamp("visit_start_time").cast("date"), "yyyy-MM")
    monthly_sketches = aggregate_per_column(
        _add_merge_group(sessions).withColumn("month", month),
        columns,
        ["split", "month", "gang"],
        filled="count({x})",
        sketch=f"theta_sketch_agg(if({{x}} IS NULL, NULL, xxhash64({{x}})), {THETA_LG_NOM_ENTRIES})",
    )
    estimate = theta_sketch_estimate(theta_union_agg("sketch", THETA_LG_NOM_ENTRIES))
    return (
        monthly_sketches.withColumn("period", explode(array("month", lit("all"))))
        .groupBy("split", "period", "column_name")
        .agg(F.sum("filled").alias("filled_rows"), estimate.alias("distinct_estimate"))
    )


def approx_calendar_medians(sessions: DataFrame) -> DataFrame:
    """Estimate the median of each activity measure per calendar group."""
    activity = spread(sessions.select("split", "visit_start_time", "hits", "pageviews"))
    calendar_rows = explode_calendar_units(
        activity.withColumn(
            "hits_pageviews_ratio", hits_per_pageview(null_as_zero=True)
        )
    )
    return _estimate_quantiles(
        calendar_rows, CALENDAR_GROUP_KEY, ACTIVITY_MEASURES, {"median_estimate": 0.5}
    )


def approx_revenue_quartiles(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate revenue quartiles of paid orders, in micros, for each non-null level."""
    measures = ["transaction_revenue"]
    orders = unpivot_levels(
        sessions.filter("transaction_revenue > 0"), columns, measures
    )
    return _estimate_quantiles(orders, LEVEL_KEY, measures, QUARTILES).drop("measure")


def find_frequent_levels(
    sessions: DataFrame, columns: Sequence[str], k: int = 100
) -> DataFrame:
    """Find heavy hitters: levels that occur in at least ``1 / k`` of a split's sessions.

    The first pass builds top-k sketches with enough counters that no heavy hitter is missed.
    The second pass counts only the top ``2 * k`` candidates, so rare values are never shuffled.
    """
    levels = unpivot_levels(sessions, columns, ["split"])
    estimates = (
        _add_merge_group(levels)
        .groupBy("split", "column_name", "gang")
        .agg(expr(f"approx_top_k(level, {4 * k}, {20 * k}) AS top"))
        .select("split", "column_name", inline("top").alias("level", "count"))
        .groupBy("split", *LEVEL_KEY)
        .agg(F.sum("count").alias("count"))
    )
    order_by = [desc("count"), "level"]
    candidates = top_k_per_group(
        estimates, ["split", "column_name"], order_by, 2 * k, "place"
    )
    split_sizes = sessions.groupBy("split").agg(count("*").alias("split_sessions"))
    return (
        levels.join(broadcast(candidates), ["split", *LEVEL_KEY], "left_semi")
        .groupBy("split", *LEVEL_KEY)
        .agg(count("*").alias("sessions_estimate"))
        .join(broadcast(split_sizes), "split")
        .filter(col("sessions_estimate") * k >= col("split_sessions"))
        .select("split", *LEVEL_KEY, "split_sessions", "sessions_estimate")
    )


def _estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return quantile estimates and value counts (``sessions``) per non-empty group and measure."""
    partial_sketches = (
        _add_merge_group(df)
        .groupBy(*keys, "gang")
        .agg(
            *[
                kll_sketch_agg_double(
                    col(m).cast("double"), QUANTILE_SKETCH_SIZE
                ).alias(m)
                for m in measures
            ]
        )
    )
    unpivot_expr = explode_named_values(
        {name: col(name) for name in measures}, "measure", "sketch"
    )
    value_count = kll_sketch_get_n_double("sketch")
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        partial_sketches.select(*keys, unpivot_expr)
        .filter(value_count > 0)
        .groupBy(*keys, "measure")
        .agg(kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(*keys, "measure", value_count.alias("sessions"), *estimates)
    )


def _add_merge_group(df: DataFrame) -> DataFrame:
    """Add a group ID (``gang``) so per-task sketches merge within groups, then across groups."""
    return df.withColumn(
        "gang", expr(f"spark_partition_id() div {TASKS_PER_MERGE_GROUP}")
    )
