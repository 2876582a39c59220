"""Traffic profiling: time series, hourly distributions and activity histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    sequence,
    trunc,
    unix_date,
)

from footfall.functions import clock
from footfall.operators.reshape import unpivot_levels, explode_named_values
from footfall.profiling.categories import session_and_order_count_exprs

EQUAL_WIDTH_BINS = 100
FIXED_BINS, FIXED_LOW, FIXED_HIGH = 25, 0, 500
# Marks the total row for each split in the coverage report.
WILDCARD = "*"


def build_activity_series(sessions: DataFrame, dimension: str) -> DataFrame:
    """Count sessions and orders by reported day and month, split and non-null ``dimension``."""
    periods = {"day": col("date"), "month": trunc("date", "month")}
    daily_counts = (
        sessions.filter(isnotnull(dimension))
        .groupBy("visit_date", "split", dimension)
        .agg(*session_and_order_count_exprs())
    )
    return (
        _add_parsed_date(daily_counts)
        .select("*", explode_named_values(periods, "grain", "period_start"))
        .groupBy("grain", "period_start", "split", dimension)
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("sessions", "revenue_sessions")
            ]
        )
    )


def compute_time_coverage(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the reported date range of each split and of each level within it."""
    daily_counts = _add_parsed_date(
        sessions.groupBy("split", "visit_date", *columns).count()
    )
    levels = unpivot_levels(
        daily_counts.withColumn("_everything", lit(WILDCARD)),
        [*columns, "_everything"],
        ["split", "date", "count"],
    )
    return (
        levels.replace("_everything", WILDCARD, "column_name")
        .groupBy("split", "column_name", "level")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_distinct("date").alias("active_days"),
            F.sum("count").alias("sessions"),
        )
    )


def profile_date_offsets(sessions: DataFrame) -> DataFrame:
    """Count sessions by country and start offset in hours from the reported date's UTC midnight."""
    utc_midnight = unix_date("date").cast("bigint") * clock.SECONDS_PER_DAY
    offset = col("visit_start_time") - utc_midnight
    country_window = Window.partitionBy("country")
    return (
        _add_parsed_date(sessions.filter(isnotnull("country")))
        .groupBy("country", floor(offset / clock.SECONDS_PER_HOUR).alias("offset_hour"))
        .agg(
            count("*").alias("sessions"),
            F.min(offset).alias("low"),
            F.max(offset).alias("high"),
        )
        .select(
            "country",
            "offset_hour",
            "sessions",
            F.min("low").over(country_window).alias("country_min_offset"),
            F.max("high").over(country_window).alias("country_max_offset"),
        )
    )


def profile_hourly_traffic(localized_sessions: DataFrame) -> DataFrame:
    """Count sessions per split and hour of day in UTC and local time, including empty hours."""
    hours = {
        "utc": F.hour(clock.utc_timestamp("visit_start_time")),
        "local": F.hour("local_time"),
    }
    return (
        localized_sessions.groupBy(
            "split", *[hour.alias(name) for name, hour in hours.items()]
        )
        .count()
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
        .groupBy("split", "hour_of_day")
        .agg(
            *[
                expr(f"sum(if({name} = hour_of_day, count, 0)) AS {name}_sessions")
                for name in hours
            ]
        )
    )


def build_histograms(
    sessions: DataFrame,
    measures: Sequence[str],
    equal_bins: int = EQUAL_WIDTH_BINS,
    fixed_bins: int = FIXED_BINS,
    fixed_range: tuple[int, int] = (FIXED_LOW, FIXED_HIGH),
) -> DataFrame:
    """Build two histograms per split and integer measure, including empty bins.

    'equal' spans the observed range; 'fixed' spans ``fixed_range`` and ignores values outside it.
    Bins are assigned using integer arithmetic, and the last bin includes its upper edge.
    """
    histogram_keys = ["split", "measure", "binning"]
    measure_window = Window.partitionBy("split", "measure")
    value_counts = (
        sessions.select(
            "split", explode_named_values({m: col(m) for m in measures}, "measure", "x")
        )
        .filter(isnotnull("x"))
        .groupBy("split", "measure", "x")
        .count()
        .withColumns(
            {
                "lo": F.min("x").over(measure_window),
                "hi": F.max("x").over(measure_window),
            }
        )
    )
    low, high = fixed_range
    bin_specs = {
        "equal": expr(f"struct(if(lo = hi, 1, {equal_bins}) AS bins, lo, hi)"),
        "fixed": expr(f"struct({fixed_bins} AS bins, {low}L AS lo, {high}L AS hi)"),
    }
    raw_index_sql = "bins * (x - lo) div greatest(hi - lo, 1)"
    bin_index_sql = f"if(x BETWEEN lo AND hi, least({raw_index_sql}, bins - 1), -1)"
    return (
        value_counts.select(
            "split",
            "measure",
            "x",
            "count",
            explode_named_values(bin_specs, "binning", "grid"),
        )
        .select(*histogram_keys, "x", "count", "grid.*")
        .groupBy(
            *histogram_keys, "bins", "lo", "hi", expr(bin_index_sql).alias("own_bin")
        )
        .agg(F.sum("count").alias("count"))
        .withColumn("bin_no", explode(sequence(lit(0), col("bins") - 1)))
        .groupBy(
            *histogram_keys,
            "bin_no",
            expr("lo + (hi - lo) * bin_no / bins AS bin_low"),
            expr("lo + (hi - lo) * (bin_no + 1) / bins AS bin_high"),
        )
        .agg(expr("sum(if(own_bin = bin_no, count, 0)) AS sessions"))
    )


def _add_parsed_date(df: DataFrame) -> DataFrame:
    """Parse ``visit_date`` into a ``date`` column and drop rows without a valid date."""
    return df.withColumn("date", clock.parse_compact_date("visit_date")).filter(
        isnotnull("date")
    )
