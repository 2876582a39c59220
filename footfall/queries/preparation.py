"""Queries that ingest, merge, localize and clean sessions."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import geography, selection
from footfall.plans import evolution, preparation
from footfall.profiling.leaves import extract_feed_leaves
from footfall.queries.shared_sql import LOCALIZED_SESSIONS, NORMALIZED_PLACES
from footfall.runtime import create_local_df
from footfall.schema import SPLITS
from footfall.sources.inputs import (
    Inputs,
    Table,
    compute_fingerprint,
    read_input,
    read_sessions,
)
from footfall.sources.workspace import Workspace


def ingest_session_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid lines of the raw CSV exports into a flat, typed table."""
    lines = Inputs(spark, data_dir)["export_lines"]
    return preparation.ingest_exports(Workspace.scratch(spark), lines).frame


def evolve_session_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train and then the test exports with schema inference and list the leaf columns."""
    workspace = Workspace.scratch(spark)
    lines = Inputs(spark, data_dir)["export_lines"]
    for split in SPLITS:
        split_df = lines.frame.filter(lines.frame.split == split)
        batch = Table(split_df, compute_fingerprint(lines.fingerprint, split))
        table = evolution.load_exports(workspace, batch, split)
    return evolution.describe_columns(table, evolution.read_stored_leaves(workspace))


def flatten_feed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each feed record into one row per JSON leaf value, including undeclared fields."""
    return extract_feed_leaves(read_input(spark, data_dir, "session_feed"))


def merge_feed_into_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected sessions and return the merged session table."""
    feed = read_input(spark, data_dir, "session_feed")
    return preparation.merge_feed(
        Workspace.scratch(spark), read_sessions(spark, data_dir), feed
    )


def localize_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's time zone and local start time from the stored localized table."""
    localized = preparation.localize_sessions(
        Workspace.scratch(spark), Inputs(spark, data_dir)
    )
    return localized.frame.select(
        "session_key", "split", "search_term", "time_zone_id", "local_time"
    )


LOCALIZE_SESSIONS_SQL = f"""
SELECT session_key, split, search_term, time_zone_id, local_time FROM {LOCALIZED_SESSIONS}
"""


def repair_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's location from the stored cleaned table, with conflicts resolved."""
    cleaned = preparation.clean_sessions(
        Workspace.scratch(spark), Inputs(spark, data_dir)
    )
    return cleaned.frame.select(
        "session_key",
        "split",
        "continent",
        "sub_continent",
        "country",
        "region",
        "metro",
        "city",
    )


REPAIR_GEOGRAPHY_SQL = f"""
WITH places AS {NORMALIZED_PLACES},
parents AS (
    SELECT country, continent, sub_continent FROM places GROUP BY country, continent, sub_continent
    QUALIFY row_number() OVER (
        PARTITION BY country ORDER BY count(*) DESC, continent, sub_continent) = 1
),
patched AS (
    SELECT session_key, split, country, metro, s.city,
        if(s.region = 'N/A', coalesce(p.region, 'N/A'), s.region) AS region
    FROM places s LEFT JOIN region_patches p ON p.city = s.city
),
winners AS (
    SELECT city, region, country AS winner FROM patched WHERE city <> 'N/A' OR region <> 'N/A'
    GROUP BY city, region, country
    QUALIFY row_number() OVER (
        PARTITION BY city, region ORDER BY count(*) DESC, country = 'N/A' DESC, country DESC) = 1
)
SELECT session_key, split, continent, sub_continent, parents.country, region, metro, city
FROM patched LEFT JOIN winners USING (city, region)
JOIN parents ON parents.country = coalesce(winner, patched.country)
"""


def fill_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conservatively impute the country for locations where some sessions are missing it."""
    return geography.fill_missing_countries(read_sessions(spark, data_dir))


FILL_MISSING_COUNTRIES_SQL = f"""
WITH voted AS (
    SELECT *, count(*) OVER (PARTITION BY city, region, country) AS votes
    FROM {NORMALIZED_PLACES} WHERE region <> 'N/A'
)
SELECT session_key, city, region, country AS old_country,
    first_value(country) OVER (
        PARTITION BY city, region ORDER BY votes DESC, country = 'N/A', country) AS new_country
FROM voted QUALIFY bool_or(country = 'N/A') OVER (PARTITION BY city, region)
"""


def head_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 stored sessions per split, the sample used by debug runs."""
    return selection.head_per_split(read_sessions(spark, data_dir))


HEAD_PER_SPLIT_SQL = """
SELECT session_key,
    CAST(row_number() OVER (PARTITION BY split ORDER BY session_key) AS INTEGER) AS row_no,
    * EXCLUDE (session_key)
FROM web_sessions QUALIFY row_no <= 1000
"""


def duplicate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns that duplicate an earlier one in train, and store both splits without them."""
    duplicates = preparation.drop_duplicate_columns(
        Workspace.scratch(spark), read_sessions(spark, data_dir)
    )
    return create_local_df(
        spark, duplicates.items(), "column_name string, duplicate_of string"
    )
