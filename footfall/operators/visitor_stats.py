"""Visitor-level features, aggregated over each visitor's sessions within a split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from footfall.functions import clock
from footfall.functions.measures import (
    FLAG_DEFAULTS,
    flag,
    hits_per_pageview,
    log_target,
    total_revenue,
)
from footfall.functions.sql import quoted
from footfall.operators.distributions import describe_groups
from footfall.operators.encoders import count_encode, fit_level_counts
from footfall.operators.grouping import per_key
from footfall.operators.reshape import explode_named_values
from footfall.operators.session_stats import ACTIVITY_MEASURES
from footfall.runtime import materialize
from footfall.schema import CATEGORY_COLUMNS, VISITOR_KEY

NUMERIC_STATISTICS = ("min", "max", "mean", "median", "std", "sum")
SHAPE_STATISTICS = ("skew", "kurtosis", "geometric_mean", "mode")
FLAG_STATISTICS = ("sum", "min", "max", "std")
FREQUENCY_STATISTICS = ("min", "max", "mean", "std")
CYCLIC_STATISTICS = ("min", "max", "mean", "median", "std")
TIME_BASES = ("utc", "local")

# Statistics that support partial aggregation. The std of a constant group is forced to exactly 0.
MERGEABLE_STATISTICS = {
    "min": "min({x})",
    "max": "max({x})",
    "sum": "sum({x})",
    "mean": "avg({x})",
    "std": "stddev_samp({x}) * CAST(min({x}) < max({x}) AS INT)",
}


def compute_visitor_targets(sessions: DataFrame) -> DataFrame:
    """Compute each visitor's ``sessions``, exact ``revenue`` and log ``target`` (null for test)."""
    return (
        sessions.groupBy(*VISITOR_KEY)
        .agg(count("*").alias("sessions"), total_revenue().alias("revenue"))
        .withColumn("target", log_target("revenue"))
    )


def compute_activity_stats(sessions: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Aggregate hits, page views and their ratio (null without page views) per visitor."""
    with_ratio = sessions.withColumn(
        "hits_pageviews_ratio", hits_per_pageview(null_as_zero=False)
    )
    return describe_groups(with_ratio, VISITOR_KEY, ACTIVITY_MEASURES, statistics)


def compute_flag_stats(sessions: DataFrame) -> DataFrame:
    """Aggregate the mobile, bounce, new-visit, direct-traffic and video-ad flags per visitor."""
    flag_columns = list(FLAG_DEFAULTS)
    flags = sessions.select(
        *VISITOR_KEY, *[flag(name).alias(name) for name in flag_columns]
    )
    return per_key(
        flags,
        VISITOR_KEY,
        lambda df: aggregate_per_visitor(df, flag_columns, FLAG_STATISTICS),
    )


def frequency_stats(
    sessions: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    level_counts: DataFrame | None = None,
) -> DataFrame:
    """Aggregate count-encoded ``columns`` per visitor as ``<column>_frequency_<statistic>``.

    Levels are counted over both splits. Pass ``level_counts`` to use counts fitted on other data.
    """
    if level_counts is None:
        level_counts = materialize(fit_level_counts(sessions, columns))
    rename_map = {f"{column}_count": f"{column}_frequency" for column in columns}

    def encode_frequencies(df: DataFrame) -> DataFrame:
        return count_encode(
            df, level_counts, columns, keep=VISITOR_KEY
        ).withColumnsRenamed(rename_map)

    def aggregate(df: DataFrame) -> DataFrame:
        return aggregate_per_visitor(
            df, list(rename_map.values()), FREQUENCY_STATISTICS
        )

    required_columns = dict.fromkeys(["session_key", *VISITOR_KEY, *columns])
    return per_key(
        sessions.select(*map(quoted, required_columns)),
        VISITOR_KEY,
        aggregate,
        encode_frequencies,
    )


def compute_cyclic_stats_by_clock(localized: DataFrame) -> DataFrame:
    """Aggregate cyclic time encodings per visitor and ``clock`` (UTC or local)."""
    return per_key(localized, VISITOR_KEY, _aggregate_cyclic_encodings)


def compute_cyclic_stats(localized: DataFrame) -> DataFrame:
    """Compute UTC and local cyclic statistics, pivoted to ``<unit>_<wave>_<clock>_<statistic>``."""
    pivot_exprs = [
        expr(
            f"max({encoding}_{statistic}) FILTER (WHERE clock = '{time_base}') AS {encoding}_{time_base}_{statistic}"
        )
        for time_base in TIME_BASES
        for encoding in clock.CYCLIC_FEATURE_NAMES
        for statistic in CYCLIC_STATISTICS
    ]

    def aggregate(df: DataFrame) -> DataFrame:
        return _aggregate_cyclic_encodings(df).groupBy(*VISITOR_KEY).agg(*pivot_exprs)

    return per_key(localized, VISITOR_KEY, aggregate)


def aggregate_per_visitor(
    df: DataFrame, measures: Sequence[str], statistics: Sequence[str]
) -> DataFrame:
    """Compute ``<measure>_<statistic>`` per visitor. Supports only single-pass statistics."""
    agg_exprs = [
        expr(
            f"{MERGEABLE_STATISTICS[statistic].format(x=quoted(measure))} AS {quoted(f'{measure}_{statistic}')}"
        )
        for measure in measures
        for statistic in statistics
    ]
    return df.groupBy(*VISITOR_KEY).agg(*agg_exprs)


def _aggregate_cyclic_encodings(localized: DataFrame) -> DataFrame:
    timestamps = {
        "utc": clock.utc_timestamp("visit_start_time"),
        "local": col("local_time"),
    }
    exploded = localized.select(
        *VISITOR_KEY, explode_named_values(timestamps, "clock", "reading")
    )
    encoded = exploded.withColumns(clock.cyclic_features(col("reading")))
    group_key = [*VISITOR_KEY, "clock"]
    return describe_groups(
        encoded,
        group_key,
        clock.CYCLIC_FEATURE_NAMES,
        CYCLIC_STATISTICS,
        few_values=True,
    )
