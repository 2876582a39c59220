"""Cleaning of the geographic hierarchy: continent > sub-continent > country > region > city."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, nullif, struct

from footfall.functions.text import replace_unknown
from footfall.operators.joins import Lookup, join_lookup
from footfall.runtime import materialize
from footfall.schema import NOT_AVAILABLE, NOT_SET

UNKNOWN = "N/A"
PLACE_PLACEHOLDERS = (NOT_SET, NOT_AVAILABLE)
GEO_HIERARCHY = ("continent", "sub_continent", "country", "region", "city")


def normalize_places(
    sessions: DataFrame, columns: Sequence[str] = (*GEO_HIERARCHY, "metro")
) -> DataFrame:
    """Standardize all unknown location values to ``UNKNOWN``."""
    return sessions.withColumns(
        {
            column: replace_unknown(column, PLACE_PLACEHOLDERS, UNKNOWN)
            for column in columns
        }
    )


def place_counts(
    sessions: DataFrame, columns: Sequence[str] = GEO_HIERARCHY
) -> DataFrame:
    """Count ``sessions`` per distinct normalized location, for finding the most frequent values."""
    return (
        normalize_places(sessions, columns)
        .groupBy(*columns)
        .agg(count("*").alias("sessions"))
    )


def is_known(column: str) -> Column:
    """Return whether a normalized location column has a known value."""
    return col(column) != UNKNOWN


def repair_places(sessions: DataFrame, region_patches: DataFrame) -> DataFrame:
    """Make the hierarchy consistent using the most frequent values across all sessions.

    Missing regions are filled for cities listed in ``region_patches``. Each location with a known
    city or region gets its most frequent country; ties prefer 'N/A', then the name that sorts last.
    Each country then gets its most frequent continent and sub-continent from before the repair.
    """
    counts_df = materialize(place_counts(sessions))
    patch_lookup = Lookup(
        region_patches.select("city", col("region").alias("_patch")), ["city"]
    )

    def with_patched_region(df: DataFrame) -> DataFrame:
        region = coalesce(nullif("region", lit(UNKNOWN)), "_patch", "region")
        return patch_lookup.attach(df).withColumn("region", region)

    sort_key = struct("sessions", ~is_known("country"), "country")
    top_countries_df = (
        _sum_votes(with_patched_region(counts_df), "city", "region", "country")
        .filter(is_known("city") | is_known("region"))
        .groupBy("city", "region")
        .agg(F.max(sort_key)["country"].alias("_elected"))
    )
    continents_df = (
        _sum_votes(counts_df, "country", "continent", "sub_continent")
        .groupBy("country")
        .agg(
            F.min(struct(-col("sessions"), "continent", "sub_continent")).alias("pair")
        )
        .select("country", "pair.continent", "pair.sub_continent")
    )
    repaired_df = (
        join_lookup(
            with_patched_region(normalize_places(sessions)),
            top_countries_df,
            ["city", "region"],
        )
        .withColumn("country", coalesce("_elected", "country"))
        .drop("continent", "sub_continent")
    )
    return join_lookup(repaired_df, continents_df, ["country"]).select(
        *sessions.columns
    )


def fill_missing_countries(sessions: DataFrame) -> DataFrame:
    """Conservatively impute countries for locations with a known region and any missing country.

    Returns every session at such a location with the location's most frequent country. Ties prefer
    a known country over 'N/A', then the name that sorts first.
    """
    columns = ("city", "region", "country")
    sort_key = struct(-col("sessions"), ~is_known("country"), "country")
    top_countries_df = (
        place_counts(sessions, columns)
        .filter(is_known("region"))
        .groupBy("city", "region")
        .agg(
            F.min(sort_key)["country"].alias("new_country"),
            bool_or(~is_known("country")).alias("has_gap"),
        )
        .filter("has_gap")
    )
    return (
        join_lookup(
            normalize_places(sessions, columns), top_countries_df, ["city", "region"]
        )
        .filter("has_gap")
        .select(
            "session_key",
            "city",
            "region",
            col("country").alias("old_country"),
            "new_country",
        )
    )


def _sum_votes(counts_df: DataFrame, *columns: str) -> DataFrame:
    return counts_df.groupBy(*columns).agg(F.sum("sessions").alias("sessions"))
