"""Completeness, key, geography and drift reports for the stored sessions and the raw feed."""

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.measures import is_train
from footfall.operators import columns
from footfall.operators.geography import GEO_HIERARCHY
from footfall.profiling import categories, completeness, keys, leaves, places
from footfall.queries.shared_sql import (
    NORMALIZED_PLACES,
    SEARCH_TERM,
    TRAIN_SESSIONS,
    TIME_ZONE_LOOKUP,
    render_each,
    build_unpivot_sql,
)
from footfall.schema import CATEGORY_COLUMNS, PLACEHOLDERS
from footfall.sources.inputs import read_input, read_sessions

OPTIONAL_TOTALS = ("bounces", "new_visits", "pageviews", "transaction_revenue")

_UNPIVOTED_CELLS = """(
    FROM (
        SELECT session_key AS row_id, split AS side, CAST(COLUMNS(*) AS VARCHAR) FROM web_sessions
    )
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, side))))
)"""


def _get_profiled_columns(sessions: DataFrame) -> list[str]:
    return columns.prune_names(sessions.columns, ["session_key", "split"])


def json_leaf_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON leaf path in the raw feed, flagging those found in only one split."""
    return leaves.profile_leaf_paths(read_input(spark, data_dir, "session_feed"))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns with a single distinct non-null value, per split."""
    sessions = read_sessions(spark, data_dir)
    return columns.find_constant_columns(sessions, _get_profiled_columns(sessions))


CONSTANT_COLUMNS_SQL = f"""
SELECT side AS split, column_name, min(cell) AS constant_value, count(*) - count(cell) AS null_rows
FROM {_UNPIVOTED_CELLS} WHERE column_name NOT IN ('session_key', 'split')
GROUP BY side, column_name HAVING count(DISTINCT cell) = 1
"""


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train and test null counts and percentages for each column that contains nulls."""
    return completeness.missing_report(read_sessions(spark, data_dir))


_NULL_STATS_TEMPLATE = (
    "count(*) FILTER (side = '{x}' AND cell IS NULL) AS {x}_nulls, "
    "100 * {x}_nulls / nullif(count(*) FILTER (side = '{x}'), 0) AS {x}_percent"
)
MISSING_REPORT_SQL = f"""
SELECT column_name, {render_each(_NULL_STATS_TEMPLATE, ["train", "test"])}
FROM {_UNPIVOTED_CELLS} GROUP BY column_name HAVING count(cell) < count(*)
"""


def one_sided_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns populated in only one split."""
    return completeness.find_single_split_columns(read_sessions(spark, data_dir))


ONE_SIDED_COLUMNS_SQL = f"""
SELECT column_name, min(side) AS only_in, count(*) AS filled_rows
FROM {_UNPIVOTED_CELLS} WHERE cell IS NOT NULL GROUP BY column_name HAVING min(side) = max(side)
"""


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nullity correlation for each pair of partially null columns."""
    return completeness.compute_nullity_correlation(read_sessions(spark, data_dir))


NULLITY_CORRELATION_SQL = f"""
WITH partly_null AS (
    SELECT row_id, side, column_name, CAST(cell IS NULL AS INTEGER) AS is_null FROM {_UNPIVOTED_CELLS}
    QUALIFY count(DISTINCT is_null) OVER (PARTITION BY side, column_name) = 2
)
SELECT a.side AS split, a.column_name AS column_a, b.column_name AS column_b,
    CAST(sum(a.is_null * b.is_null) AS BIGINT) AS both_null,
    corr(a.is_null, b.is_null) AS correlation
FROM partly_null a JOIN partly_null b ON a.row_id = b.row_id AND a.column_name < b.column_name
GROUP BY ALL
"""


def null_implication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conditional fill rates of optional totals, e.g. to show bounces have no revenue."""
    train_sessions = read_sessions(spark, data_dir).filter(is_train())
    return completeness.compute_conditional_fill_rates(train_sessions, OPTIONAL_TOTALS)


_NULL_IMPLICATION_TEMPLATE = f"""
SELECT '{{x[0]}}' AS given_column, {{x[0]}} IS NULL AS given_is_null, '{{x[1]}}' AS other_column,
    count(*) AS sessions, count({{x[1]}}) AS other_filled, other_filled / sessions AS filled_rate
FROM {TRAIN_SESSIONS} GROUP BY given_is_null
"""
NULL_IMPLICATION_SQL = render_each(
    _NULL_IMPLICATION_TEMPLATE, permutations(OPTIONAL_TOTALS, 2), "UNION ALL"
)


def placeholder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report placeholder rates per column and how often each marker flag is set."""
    return completeness.compute_placeholder_rates(read_sessions(spark, data_dir))


PLACEHOLDER_RATES_SQL = f"""
SELECT side AS split, column_name, cell AS marker, count(*) AS sessions,
    count(*) / (SELECT count(*) FROM web_sessions s WHERE s.split = side) AS session_share
FROM {_UNPIVOTED_CELLS}
WHERE cell IN {PLACEHOLDERS} OR cell = '1' AND column_name IN ('bounces', 'new_visits')
GROUP BY side, column_name, cell
"""


def cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact distinct count per split and column."""
    sessions = read_sessions(spark, data_dir)
    return keys.build_cardinality_report(sessions, _get_profiled_columns(sessions))


CARDINALITY_REPORT_SQL = f"""
SELECT side AS split, column_name, count(*) AS sessions, count(DISTINCT cell) AS distinct_values,
    distinct_values / sessions AS distinct_ratio
FROM {_UNPIVOTED_CELLS} WHERE column_name NOT IN ('session_key', 'split') GROUP BY side, column_name
"""


def repeat_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate visitor and session IDs and their associated orders."""
    return keys.build_duplicate_key_report(read_sessions(spark, data_dir))


REPEAT_KEY_REPORT_SQL = f"""
SELECT split, column_name AS key_name, count(DISTINCT level) AS distinct_keys,
    count(DISTINCT level) FILTER (n > 1) AS repeated_keys,
    repeated_keys / distinct_keys AS repeated_share, count(*) FILTER (n > 1) AS repeated_rows,
    count(transaction_revenue) FILTER (n > 1) AS revenue_rows, max(n) AS max_rows
FROM (
    SELECT *, count(*) OVER (PARTITION BY split, column_name, level) AS n
    FROM {build_unpivot_sql(keys.ID_COLUMNS)}
) GROUP BY split, column_name
"""


def session_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions with a malformed ID, a duplicate natural key or mismatched timestamps."""
    return keys.session_key_audit(read_sessions(spark, data_dir))


SESSION_KEY_AUDIT_SQL = """
SELECT session_key, session_id || '_' || visit_start_time AS composite_key,
    session_id <> visitor_id || '_' || visit_id AS id_mismatch,
    count(*) OVER (PARTITION BY session_id, visit_start_time) AS copies,
    visit_start_time - visit_id AS clock_delta
FROM web_sessions QUALIFY id_mismatch OR copies > 1 OR clock_delta <> 0
"""


def split_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitor and session IDs present in both splits."""
    return keys.find_split_key_overlap(read_sessions(spark, data_dir))


_SPLIT_COUNTS = render_each(
    "count(*) FILTER (split = '{x}') AS {x}_sessions", ["train", "test"]
)
SPLIT_KEY_OVERLAP_SQL = f"""
SELECT column_name AS key_name, level AS key_value, {_SPLIT_COUNTS}
FROM {build_unpivot_sql(keys.ID_COLUMNS)} GROUP BY column_name, level HAVING count(DISTINCT split) = 2
"""


def split_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count train and test sessions for each category level."""
    return categories.count_values_by_split(
        read_sessions(spark, data_dir), CATEGORY_COLUMNS
    )


SPLIT_VALUE_COUNTS_SQL = f"""
SELECT column_name, level, {_SPLIT_COUNTS}, count(DISTINCT split) = 2 AS in_both
FROM {build_unpivot_sql(CATEGORY_COLUMNS)} WHERE level IS NOT NULL GROUP BY column_name, level
"""


def split_only_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure category drift by counting the levels exclusive to each split and their sessions."""
    return categories.split_only_levels(
        read_sessions(spark, data_dir), CATEGORY_COLUMNS
    )


SPLIT_ONLY_LEVELS_SQL = f"""
SELECT split, column_name, count(DISTINCT level) AS levels,
    count(DISTINCT level) FILTER (splits = 1) AS only_levels,
    count(level) FILTER (splits = 1) AS only_sessions, only_sessions / count(*) AS only_share
FROM (
    SELECT *, count(DISTINCT split) OVER (PARTITION BY column_name, level) AS splits
    FROM {build_unpivot_sql(CATEGORY_COLUMNS)}
) GROUP BY split, column_name
"""


def geo_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and orders for each combination of missing geographic hierarchy levels."""
    return places.count_missing_patterns(read_sessions(spark, data_dir))


_IS_MISSING_TEMPLATE = "{x} IS NULL OR {x} IN ('(not set)', 'not available in demo dataset') AS {x}_missing"
GEO_MISSING_PATTERNS_SQL = f"""
SELECT split, {render_each(_IS_MISSING_TEMPLATE, GEO_HIERARCHY)},
    count(*) AS sessions, count(transaction_revenue) AS revenue_sessions
FROM web_sessions GROUP BY ALL
"""


def geo_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report places that map to multiple parents in the geographic hierarchy."""
    return places.build_conflict_report(read_sessions(spark, data_dir))


_PARENT_COUNTS = f"""(
    WITH places AS {NORMALIZED_PLACES}
    SELECT *, count(*) AS sessions FROM (
        SELECT 'place_country' AS dependency, city AS key_a, region AS key_b, country AS parent
        FROM places WHERE city <> 'N/A' OR region <> 'N/A'
        UNION ALL SELECT 'city_region', city, '', region FROM places WHERE city <> 'N/A'
        UNION ALL SELECT 'country_continent', country, '', continent
        FROM places WHERE country <> 'N/A'
        UNION ALL SELECT 'country_sub_continent', country, '', sub_continent
        FROM places WHERE country <> 'N/A'
    ) GROUP BY ALL
)"""
GEO_CONFLICT_REPORT_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY dependency, key_a, key_b) AS parents
FROM {_PARENT_COUNTS} QUALIFY parents > 1
"""


def top_values_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """List repair candidates: the three most frequent countries per place and regions per city."""
    return places.find_repair_candidates(read_sessions(spark, data_dir))


TOP_VALUES_PER_PLACE_SQL = f"""
SELECT dependency AS list_name, key_a AS city, key_b AS region,
    CAST(row_number() OVER (PARTITION BY dependency, key_a, key_b ORDER BY sessions DESC, parent)
        AS INTEGER) AS rank_no,
    parent AS candidate, sessions
FROM {_PARENT_COUNTS} WHERE dependency IN ('place_country', 'city_region') QUALIFY rank_no <= 3
"""


def place_zone_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List places that need a time zone, flagging missing or invalid lookup entries."""
    return places.audit_time_zone_coverage(
        read_sessions(spark, data_dir), read_input(spark, data_dir, "place_zones")
    )


PLACE_ZONE_WORKLIST_SQL = f"""
SELECT search_term, sessions, coalesce(z.answers, 0) AS answers, time_zone_id,
    CASE is_valid WHEN true THEN 'ok' WHEN false THEN 'invalid' ELSE 'missing' END AS status
FROM (SELECT {SEARCH_TERM} AS search_term, count(*) AS sessions FROM web_sessions GROUP BY ALL)
LEFT JOIN {TIME_ZONE_LOOKUP} z USING (search_term)
"""
