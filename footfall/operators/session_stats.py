"""Session-level features derived from session fields and calendar aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from footfall.functions import clock
from footfall.functions.measures import flag, hits_per_pageview, indicator, log_target
from footfall.operators.distributions import describe_groups
from footfall.operators.joins import join_lookup
from footfall.operators.reshape import explode_named_values
from footfall.runtime import materialize
from footfall.schema import NOT_SET, UNKNOWN_DOMAIN

ACTIVITY_MEASURES = ("hits", "pageviews", "hits_pageviews_ratio")
CALENDAR_STATISTICS = ("mean", "median", "sum", "std")
CALENDAR_GROUP_KEY = ("split", "unit_name", "unit_value")

# Network domains that indicate potentially low-quality traffic.
DOMAIN_FLAGS = {
    "domain_unknown": UNKNOWN_DOMAIN,
    "domain_not_set": NOT_SET,
    "domain_spam": "relaymesh.example",
}


def add_duplicate_count(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``copies``, the row count per key. Only duplicate keys are joined back."""
    duplicate_counts = (
        df.groupBy(*key).agg(count("*").alias("copies")).filter("copies > 1")
    )
    return join_lookup(df, duplicate_counts, key).withColumn(
        "copies", coalesce("copies", lit(1))
    )


def build_basic_features(sessions: DataFrame) -> DataFrame:
    """Build UTC calendar fields, clock drift, typed measures, quality flags and the log target."""
    date_parts = clock.calendar_parts(clock.utc_timestamp("visit_start_time"))
    return add_duplicate_count(sessions, ["session_id"]).select(
        "session_key",
        "split",
        *[part.alias(f"date_{unit}") for unit, part in date_parts.items()],
        clock.clock_delta().alias("clock_delta"),
        clock.seconds_within_day(clock.clock_delta()).alias("clock_delta_wrapped"),
        (col("copies") > 1).cast("int").alias("session_id_repeats"),
        "visit_number",
        "hits",
        "pageviews",
        *[
            flag(column).alias(column)
            for column in ("is_mobile", "bounces", "new_visits")
        ],
        hits_per_pageview(null_as_zero=True).alias("hits_pageviews_ratio"),
        *[
            indicator("network_domain", domain).alias(name)
            for name, domain in DOMAIN_FLAGS.items()
        ],
        log_target().alias("target"),
    )


def explode_calendar_units(df: DataFrame) -> DataFrame:
    """Explode each row into one row per UTC calendar unit, with ``unit_name`` and ``unit_value``."""
    date_parts = clock.calendar_parts(col("_clock"))
    return (
        df.withColumn("_clock", clock.utc_timestamp("visit_start_time"))
        .select("*", explode_named_values(date_parts, "unit_name", "unit_value"))
        .drop("_clock")
    )


def aggregate_calendar_stats(sessions: DataFrame) -> DataFrame:
    """Aggregate activity into ``<statistic>_<measure>`` by split, calendar unit and unit value.

    The result is bounded at about 500 calendar values per split, so it is always safe to broadcast.
    Sessions are pre-aggregated by hour before being exploded into calendar units.
    """
    start_time = col("visit_start_time")
    hour_start = (start_time - pmod(start_time, lit(clock.SECONDS_PER_HOUR))).alias(
        "visit_start_time"
    )
    hourly_counts = (
        sessions.groupBy("split", hour_start, "hits", "pageviews")
        .agg(count("*").alias("sessions"))
        .withColumn("hits_pageviews_ratio", hits_per_pageview(null_as_zero=True))
    )
    group_stats = describe_groups(
        explode_calendar_units(hourly_counts),
        CALENDAR_GROUP_KEY,
        ACTIVITY_MEASURES,
        CALENDAR_STATISTICS,
        "sessions",
    )
    return group_stats.fillna(
        0, [f"{measure}_sum" for measure in ACTIVITY_MEASURES]
    ).selectExpr(
        *CALENDAR_GROUP_KEY,
        *[
            f"{measure}_{statistic} AS {statistic}_{measure}"
            for statistic in CALENDAR_STATISTICS
            for measure in ACTIVITY_MEASURES
        ],
    )


def compute_calendar_stats_by_unit(sessions: DataFrame) -> DataFrame:
    """Return one row per session and calendar unit, with the matching group's statistics."""
    group_stats = aggregate_calendar_stats(sessions)
    session_units = explode_calendar_units(
        sessions.select("session_key", "split", "visit_start_time")
    )
    return session_units.join(
        broadcast(group_stats), list(CALENDAR_GROUP_KEY), "left"
    ).select("session_key", "unit_name", *group_stats.drop(*CALENDAR_GROUP_KEY).columns)


def calendar_features(sessions: DataFrame) -> DataFrame:
    """Build ``<statistic>_<measure>_per_<unit>`` for each calendar unit, one row per session."""
    group_stats = materialize(aggregate_calendar_stats(sessions))
    stat_columns = group_stats.drop(*CALENDAR_GROUP_KEY).columns
    date_parts = clock.calendar_parts(clock.utc_timestamp("visit_start_time"))
    features = sessions.withColumns(date_parts).select(
        "session_key", "split", *date_parts
    )
    # Pack the statistics into a struct. Whole-stage codegen fuses the joins into one method, which
    # would be too large for the JVM to compile with a separate column per statistic.
    packed_stats = group_stats.select(*CALENDAR_GROUP_KEY, struct(*stat_columns))
    for unit in date_parts:
        unit_stats = packed_stats.toDF("_split", "_unit", "_value", f"_per_{unit}")
        join_condition = expr(f"_split = split AND _unit = _name AND _value = {unit}")
        # A plain literal would be pushed down as a filter, preventing broadcast reuse across joins.
        with_unit_name = features.withColumn("_name", when(isnotnull(unit), lit(unit)))
        features = with_unit_name.join(
            broadcast(unit_stats), join_condition, "left"
        ).drop(*unit_stats.columns[:-1])
    return features.selectExpr(
        "session_key",
        *[
            f"_per_{unit}.{name} AS {name}_per_{unit}"
            for unit in date_parts
            for name in stat_columns
        ],
    )
