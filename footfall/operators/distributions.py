"""Exact per-group statistics, including medians, computed without buffering a group's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from footfall.functions.sql import column_list_sql, quoted
from footfall.operators import ordering
from footfall.operators.joins import join_lookup, null_safe_join
from footfall.runtime import estimate_size_bytes, map_concurrently, materialize
from footfall.sources.bucketing import Bucketing

# A group with more distinct combinations of values than this is too large for one task.
GROUP_VALUES_SETTING = "spark.footfall.groupValues"
DEFAULT_GROUP_VALUES = 1_000_000
# Lower bound on the stored size of a distinct value and its keys.
MIN_BYTES_PER_VALUE = 4
HISTOGRAM_BINS = 1_024

# SQL templates that aggregate over a group's distinct values {x}, weighted by their count _rows.
# {n} is the group's row count, {ties} the number of rows equal to the value, and {upto} the number
# less than or equal to it. For large groups, {upto} is exact only at the median.
STATISTICS = {
    "min": "min({x})",
    "max": "max({x})",
    "sum": "sum({x} * _rows)",
    "mean": "if(min({x}) = max({x}), min({x}), max({mean}))",
    "median": (
        "(min({x}) FILTER (WHERE 2 * {upto} >= {n}) + min({x}) FILTER (WHERE 2 * {upto} > {n})) / 2"
    ),
    "std": "CASE WHEN {varies} THEN sqrt({s2} / (max({n}) - 1)) WHEN max({n}) > 1 THEN 0D END",
    "skew": "CASE WHEN {varies} THEN sqrt(max({n})) * {s3} / pow({s2}, 1.5D) END",
    "kurtosis": "CASE WHEN {varies} THEN max({n}) * {s4} / pow({s2}, 2) - 3 END",
    "geometric_mean": "if(min({x}) = 0, 0D, exp(sum(ln({x}) * _rows) / max({n})))",
    "mode": "min({x}) FILTER (WHERE {ties} = {most_ties})",
}


def describe_groups(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    statistics: Sequence[str],
    weight_column: str | None = None,
    *,
    few_values: bool = False,
) -> DataFrame:
    """Return one row per group with a ``<measure>_<statistic>`` column per pair, ignoring nulls.

    Rows are first pre-aggregated on the map side to one count per distinct combination of the
    measures. Each group is then processed in a single task, unless it has more combinations than
    ``spark.footfall.groupValues``. Such large groups stay distributed and are processed per
    measure: moments and mode come from partial aggregates, and the median from ``select_rank``.

    ``weight_column`` holds the number of rows that each input row represents. Set ``few_values`` to
    skip large-group detection when cardinality is known to be low, as with calendar fields.
    """
    spark = df.sparkSession
    row_count = F.sum(weight_column) if weight_column else count("*")
    counts_df = df.groupBy(*keys, *measures).agg(row_count.alias("_rows"))
    max_values = int(spark.conf.get(GROUP_VALUES_SETTING, str(DEFAULT_GROUP_VALUES)))
    if few_values or estimate_size_bytes(counts_df) < max_values * MIN_BYTES_PER_VALUE:
        return _describe_with_windows(counts_df, keys, measures, statistics)

    counts_df = materialize(counts_df)
    group_sizes_df = counts_df.groupBy(*keys).agg(count("*").alias("_values"))
    large_groups_df = materialize(group_sizes_df.filter(col("_values") > max_values))
    # Size partitions by row count: each measure adds a sort, a cost Spark's shuffle sizes miss.
    bucketing = Bucketing.for_rows(keys, counts_df.count())
    if large_groups_df.isEmpty():
        return _describe_with_windows(
            bucketing.partition(counts_df), keys, measures, statistics
        )
    flagged_df = join_lookup(counts_df, large_groups_df, keys)
    large_stats_df = large_groups_df.drop("_values")

    def describe_large_groups(measure: str) -> DataFrame:
        return _describe_distributed(
            flagged_df.filter(isnotnull("_values")), keys, measure, statistics
        )

    for measure_stats_df in map_concurrently(spark, describe_large_groups, measures):
        large_stats_df = null_safe_join(large_stats_df, measure_stats_df, keys, "left")
    small_groups_df = bucketing.partition(flagged_df.filter(isnull("_values")))
    return _describe_with_windows(
        small_groups_df, keys, measures, statistics
    ).unionByName(large_stats_df)


def select_rank(
    values_df: DataFrame, keys: Sequence[str], targets_df: DataFrame
) -> DataFrame:
    """Find the exact value at a given rank in each group, without sorting the group.

    ``values_df`` holds each ``_value`` and its count, ``_rows``. ``targets_df`` has one row per
    group with the 1-based ``_rank`` and the group's ``_low`` and ``_high`` bounds. Each pass builds
    a histogram of that range and narrows it to the bin containing the rank, until one value
    remains. That value is returned as ``_low``, with its cumulative row count as ``_upto``.
    """
    fraction_sql = (
        "coalesce(try_divide(try_subtract(_value, _low), try_subtract(_high, _low)), "
        "try_divide(_value / 2 - _low / 2, _high / 2 - _low / 2))"
    )
    # Each bound gets its own bin, so a pass makes progress even when a bound is infinite.
    bin_index = expr(
        f"CASE _value WHEN _low THEN -1 WHEN _high THEN {HISTOGRAM_BINS + 1} "
        f"ELSE floor({HISTOGRAM_BINS} * {fraction_sql}) END AS _bin"
    )
    cumulative_count = expr(
        f"_below + sum(_rows) OVER (PARTITION BY {column_list_sql(keys)} ORDER BY _bin)"
    )
    ranges_df = targets_df.withColumn("_below", lit(0))
    while True:
        ranges_df = materialize(
            join_lookup(values_df, ranges_df, keys)
            .filter("_value BETWEEN _low AND _high")
            .groupBy(*keys, "_rank", "_below", bin_index)
            .agg(
                *map(
                    expr, ["sum(_rows) _rows", "min(_value) _low", "max(_value) _high"]
                )
            )
            .withColumn("_upto", cumulative_count)
            .withColumn("_below", col("_upto") - col("_rows"))
            .drop("_bin", "_rows")
            .filter("_below < _rank AND _rank <= _upto")
        )
        if ranges_df.filter("_low < _high").isEmpty():
            return ranges_df.select(*keys, "_low", "_upto")


def _describe_with_windows(
    counts_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    statistics: Sequence[str],
) -> DataFrame:
    partition_by = f"PARTITION BY {column_list_sql(keys)}"
    ordered_window_exprs = []
    group_window_exprs = []
    aggregates = []
    for index, measure in enumerate(measures):
        x = quoted(measure)
        aliases = {
            name: f"_{name}_{index}"
            for name in ("n", "mean", "upto", "ties", "most_ties")
        }
        non_null_count = f"sum(if({x} IS NULL, NULL, _rows))"
        ordered_window_exprs += [
            f"{non_null_count} OVER ({partition_by} ORDER BY {x}) AS {aliases['upto']}",
            f"{non_null_count} OVER ({partition_by} ORDER BY {x} RANGE CURRENT ROW) AS {aliases['ties']}",
        ]
        group_window_exprs += [
            f"{non_null_count} OVER ({partition_by}) AS {aliases['n']}",
            f"sum({x} * _rows) OVER ({partition_by}) / {non_null_count} OVER ({partition_by}) AS {aliases['mean']}",
            f"max({aliases['ties']}) OVER ({partition_by}) AS {aliases['most_ties']}",
        ]
        aggregates += _statistic_exprs(measure, statistics, x=x, **aliases)
    windowed_df = counts_df.selectExpr("*", *ordered_window_exprs).selectExpr(
        "*", *group_window_exprs
    )
    return windowed_df.groupBy(*keys).agg(*aggregates)


def _describe_distributed(
    counts_df: DataFrame, keys: Sequence[str], measure: str, statistics: Sequence[str]
) -> DataFrame:
    values_df = materialize(
        counts_df.groupBy(*keys, col(quoted(measure)).alias("_value"))
        .agg(F.sum("_rows").alias("_rows"))
        .filter(isnotnull("_value"))
    )
    totals_df = materialize(
        values_df.groupBy(*keys).agg(
            *map(expr, ["sum(_rows) _n", "max(_rows) _most", "min(_value) _low"]),
            *map(expr, ["max(_value) _high", "sum(_value * _rows) / sum(_rows) _mean"]),
        )
    )
    if "median" in statistics:
        targets_df = totals_df.selectExpr(
            *map(quoted, keys), "(_n + 1) div 2 AS _rank", "_low", "_high"
        )
        medians_df = select_rank(values_df, keys, targets_df)
        totals_df = null_safe_join(totals_df.drop("_low"), medians_df, keys, "inner")
    cumulative_count = (
        "CASE WHEN _value < _low THEN 0 WHEN _value = _low THEN _upto ELSE _n END"
    )
    template_args = {
        "n": "_n",
        "mean": "_mean",
        "upto": cumulative_count,
        "ties": "_rows",
        "most_ties": "_most",
    }
    aggregates = _statistic_exprs(measure, statistics, x="_value", **template_args)
    return join_lookup(values_df, totals_df, keys).groupBy(*keys).agg(*aggregates)


def _statistic_exprs(
    measure: str, statistics: Sequence[str], x: str, **template_args: str
) -> list[Column]:
    moment_sums = {
        f"s{k}": f"sum(pow({x} - {template_args['mean']}, {k}) * _rows)"
        for k in (2, 3, 4)
    }
    substitutions = {
        "x": x,
        "varies": f"min({x}) < max({x})",
        **template_args,
        **moment_sums,
    }
    return [
        expr(
            f"{STATISTICS[name].format(**substitutions)} AS {quoted(f'{measure}_{name}')}"
        )
        for name in statistics
    ]


def rank_values(
    df: DataFrame, keys: Sequence[str], value_column: str, row_id: str
) -> DataFrame:
    """Drop null values, then add each row's rank in its group (``_place``) and the ``_size``."""
    return ordering.window_over_groups(
        df.filter(isnotnull(value_column)),
        keys,
        [value_column, row_id],
        _place=ordering.row_number(),
        _size=ordering.group_size(),
    )


def quantile(value: Column, probability: float) -> Column:
    """Aggregate the output of ``rank_values`` to an exact quantile, with linear interpolation.

    ``value`` is the ranked column or any monotonically increasing function of it.
    """
    position = (col("_size") - 1) * probability + 1
    lower = F.max(when(col("_place") == floor(position), value))
    upper = F.max(when(col("_place") == ceil(position), value))
    return lower + (upper - lower) * F.max(position - floor(position))
