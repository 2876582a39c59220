"""Profiling of the raw geographic hierarchy: missing values, conflicts and time zone coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from footfall.functions.text import is_unknown
from footfall.operators.geography import (
    GEO_HIERARCHY,
    PLACE_PLACEHOLDERS,
    is_known,
    place_counts,
)
from footfall.operators.ordering import top_k_per_group
from footfall.operators.reshape import explode_named_values
from footfall.operators.timezones import latest_answers, search_term
from footfall.profiling.categories import session_and_order_count_exprs

# Expected functional dependencies, as (key columns, the parent column they determine).
FUNCTIONAL_DEPENDENCIES = {
    "place_country": (("city", "region"), "country"),
    "city_region": (("city",), "region"),
    "country_continent": (("country",), "continent"),
    "country_sub_continent": (("country",), "sub_continent"),
}
DEPENDENCY_KEY = ("dependency", "key_a", "key_b")


def count_missing_patterns(sessions: DataFrame) -> DataFrame:
    """Count sessions and orders per split and combination of missing hierarchy levels."""
    flags = [
        is_unknown(level, PLACE_PLACEHOLDERS).alias(f"{level}_missing")
        for level in GEO_HIERARCHY
    ]
    return sessions.groupBy("split", *flags).agg(*session_and_order_count_exprs())


def build_conflict_report(sessions: DataFrame) -> DataFrame:
    """Report keys that map to multiple parents, with the session count for each parent."""
    parent_count = count("*").over(Window.partitionBy(*DEPENDENCY_KEY))
    counts = _count_sessions_by_parent(sessions, *FUNCTIONAL_DEPENDENCIES)
    return counts.withColumn("parents", parent_count).filter("parents > 1")


def find_repair_candidates(sessions: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent countries per place and regions per city."""
    counts = _count_sessions_by_parent(sessions, "place_country", "city_region")
    ranked = top_k_per_group(
        counts, DEPENDENCY_KEY, [desc("sessions"), "parent"], k, "rank_no"
    )
    return ranked.selectExpr(
        "dependency AS list_name",
        "key_a AS city",
        "key_b AS region",
        "rank_no",
        "parent AS candidate",
        "sessions",
    )


def audit_time_zone_coverage(sessions: DataFrame, place_zones: DataFrame) -> DataFrame:
    """Report the time zone lookup status of each place: 'ok', 'invalid' or 'missing'."""
    search_terms = sessions.select(search_term().alias("search_term"))
    places = search_terms.groupBy("search_term").agg(count("*").alias("sessions"))
    status = (
        when(isnull("answers"), "missing")
        .when(col("is_valid"), "ok")
        .otherwise("invalid")
    )
    return places.join(latest_answers(place_zones), "search_term", "left").select(
        "search_term",
        "sessions",
        zeroifnull("answers").alias("answers"),
        "time_zone_id",
        status.alias("status"),
    )


def _count_sessions_by_parent(sessions: DataFrame, *dependencies: str) -> DataFrame:
    """Count sessions per dependency, key and parent, excluding fully unknown keys."""

    def build_mapping(key_columns: tuple[str, ...], parent_column: str) -> Column:
        fields = struct(
            col(key_columns[0]).alias("key_a"),
            (col(key_columns[1]) if len(key_columns) > 1 else lit("")).alias("key_b"),
            col(parent_column).alias("parent"),
        )
        return when(is_known(key_columns[0]) | is_known(key_columns[-1]), fields)

    mappings = {
        name: build_mapping(*FUNCTIONAL_DEPENDENCIES[name]) for name in dependencies
    }
    return (
        place_counts(sessions)
        .select("sessions", explode_named_values(mappings, "dependency", "link"))
        .filter(isnotnull("link"))
        .groupBy("dependency", "link.key_a", "link.key_b", "link.parent")
        .agg(F.sum("sessions").alias("sessions"))
    )
