"""Reports on traffic patterns, visitor activity and revenue."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.measures import is_train, total_revenue
from footfall.operators import selection
from footfall.operators.buckets import RULE_SET_COLUMNS
from footfall.operators.timezones import localize
from footfall.profiling import categories, keys, revenue, traffic
from footfall.queries.session_features import BUCKET_CATEGORIES_SQL
from footfall.queries.shared_sql import (
    LOCALIZED_SESSIONS,
    REPORTED_DATE,
    TRAIN_SESSIONS,
    UTC_TIMESTAMP,
    VISITOR_TARGETS,
    render_each,
    build_unpivot_sql,
)
from footfall.schema import CATEGORY_COLUMNS, CHANNEL_AND_DEVICE_COLUMNS
from footfall.sources.inputs import read_input, read_sessions

ORDER_SIZE_COLUMNS = ("country", "operating_system", "campaign")

_DATED_SESSIONS = f"(SELECT *, {REPORTED_DATE} AS reported FROM web_sessions WHERE reported IS NOT NULL)"


def _read_train_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sessions(spark, data_dir).filter(is_train())


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions by hour of day in both UTC and the visitor's local time."""
    localized = localize(
        read_sessions(spark, data_dir), read_input(spark, data_dir, "place_zones")
    )
    return traffic.profile_hourly_traffic(localized)


HOURLY_PROFILE_SQL = f"""
SELECT split, CAST(at_hour AS INTEGER) AS hour_of_day,
    count(*) FILTER (hour({UTC_TIMESTAMP}) = at_hour) AS utc_sessions,
    count(*) FILTER (hour(local_time) = at_hour) AS local_sessions
FROM (SELECT *, unnest(range(24)) AS at_hour FROM {LOCALIZED_SESSIONS}) GROUP BY split, at_hour
"""


def date_offset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile start time offsets from the reported date by country to infer its time zone."""
    return traffic.profile_date_offsets(read_sessions(spark, data_dir))


DATE_OFFSET_PROFILE_SQL = f"""
SELECT country, CAST(floor(seconds / 3600) AS BIGINT) AS offset_hour, count(*) AS sessions,
    country_min_offset, country_max_offset
FROM (
    SELECT country, visit_start_time - CAST(epoch(reported) AS BIGINT) AS seconds,
        min(seconds) OVER (PARTITION BY country) AS country_min_offset,
        max(seconds) OVER (PARTITION BY country) AS country_max_offset
    FROM {_DATED_SESSIONS} WHERE country IS NOT NULL
) GROUP BY ALL
"""


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range covered by each split, ad and campaign."""
    return traffic.compute_time_coverage(
        read_sessions(spark, data_dir), ["ad_content", "campaign"]
    )


TIME_COVERAGE_SQL = f"""
SELECT split, column_name, level, min(reported) AS first_date, max(reported) AS last_date,
    count(DISTINCT reported) AS active_days, count(*) AS sessions
FROM ({build_unpivot_sql(["ad_content", "campaign"], _DATED_SESSIONS)} UNION ALL SELECT *, '*', '*' FROM {_DATED_SESSIONS})
WHERE level IS NOT NULL GROUP BY split, column_name, level
"""


def channel_activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily and monthly sessions and orders per marketing channel."""
    return traffic.build_activity_series(
        read_sessions(spark, data_dir), "channel_grouping"
    )


_ACTIVITY_SERIES_TEMPLATE = f"""
SELECT '{{x}}' AS grain, CAST(date_trunc('{{x}}', reported) AS DATE) AS period_start, split,
    channel_grouping, count(*) AS sessions, count(transaction_revenue) AS revenue_sessions
FROM {_DATED_SESSIONS} WHERE channel_grouping IS NOT NULL GROUP BY ALL
"""
CHANNEL_ACTIVITY_SERIES_SQL = render_each(
    _ACTIVITY_SERIES_TEMPLATE, ["day", "month"], "UNION ALL"
)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of hits and page views for the train and test splits."""
    return traffic.build_histograms(
        read_sessions(spark, data_dir), ["hits", "pageviews"]
    )


MEASURE_HISTOGRAMS_SQL = """
WITH observed AS (
    SELECT split, measure, x FROM web_sessions UNPIVOT (x FOR measure IN (hits, pageviews))
),
grids AS (
    SELECT split, measure, 'equal' AS binning, min(x) AS lo, max(x) AS hi, if(lo = hi, 1, 100) AS k
    FROM observed GROUP BY split, measure
    UNION ALL SELECT DISTINCT split, measure, 'fixed', 0, 500, 25 FROM observed
)
SELECT split, measure, binning, CAST(bin AS INTEGER) AS bin_no,
    lo + (hi - lo) * bin / k AS bin_low, lo + (hi - lo) * (bin + 1) / k AS bin_high,
    count(*) FILTER (if(x = hi, bin = k - 1,
        k * (x - lo) >= bin * (hi - lo) AND k * (x - lo) < (bin + 1) * (hi - lo))) AS sessions
FROM (SELECT *, unnest(range(k)) AS bin FROM grids) JOIN observed USING (split, measure)
GROUP BY split, measure, binning, bin, lo, hi, k
"""


def top_activity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most active visitors, most frequent network domains and largest clock deltas."""
    return keys.build_top_activity_lists(read_sessions(spark, data_dir))


TOP_ACTIVITY_LISTS_SQL = """
WITH entries AS (
    SELECT split, 'visitors' AS list_name, 10 AS size, visitor_id AS entry, count(*) AS amount,
        0 AS tie_break
    FROM web_sessions GROUP BY split, visitor_id
    UNION ALL SELECT split, 'domains', 5, network_domain, count(*), 0
    FROM web_sessions WHERE network_domain IS NOT NULL GROUP BY split, network_domain
    UNION ALL SELECT split, 'clock_deltas', 5, session_id, visit_start_time - visit_id, session_key
    FROM web_sessions
)
SELECT split, list_name,
    CAST(row_number() OVER (PARTITION BY split, list_name ORDER BY amount DESC, tie_break, entry)
        AS INTEGER) AS rank_no,
    entry, amount
FROM entries QUALIFY rank_no <= size
"""


def loyal_visitor_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered session histories for highly active visitors and those in both splits."""
    return selection.loyal_visitor_timelines(read_sessions(spark, data_dir))


LOYAL_VISITOR_TIMELINES_SQL = f"""
SELECT session_key, visitor_id, is_heavy, in_both_splits,
    row_number() OVER (PARTITION BY visitor_id ORDER BY visit_start_time, session_key) AS step_no,
    split, visit_start_time, visit_number, transaction_revenue
FROM web_sessions JOIN (
    SELECT visitor_id, max(sessions) > 100 AS is_heavy, count(*) = 2 AS in_both_splits
    FROM {VISITOR_TARGETS} GROUP BY visitor_id
) USING (visitor_id)
WHERE is_heavy OR in_both_splits
"""


def payer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions of paying visitors across both splits."""
    sessions = selection.sessions_of_visitors(
        read_sessions(spark, data_dir), total_revenue() > 0
    )
    return sessions.select(
        "session_key", "split", "visitor_id", "visit_start_time", "transaction_revenue"
    )


PAYER_SESSIONS_SQL = """
SELECT session_key, split, visitor_id, visit_start_time, transaction_revenue FROM web_sessions
WHERE visitor_id IN (SELECT visitor_id FROM web_sessions WHERE transaction_revenue > 0)
"""


def payer_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractions of train sessions and train visitors that generate revenue."""
    return revenue.payer_share(_read_train_sessions(spark, data_dir))


PAYER_SHARE_SQL = f"""
SELECT count(*) AS sessions, count(transaction_revenue) AS revenue_sessions,
    revenue_sessions / nullif(sessions, 0) AS session_rate, count(DISTINCT visitor_id) AS visitors,
    count(DISTINCT visitor_id) FILTER (transaction_revenue > 0) AS payers,
    payers / nullif(visitors, 0) AS payer_rate
FROM {TRAIN_SESSIONS}
"""


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the train session conversion rate for each level of the categorical columns."""
    return categories.compute_conversion_by_category(
        _read_train_sessions(spark, data_dir), CATEGORY_COLUMNS
    )


CONVERSION_BY_CATEGORY_SQL = f"""
SELECT column_name, level, count(*) AS sessions, count(transaction_revenue) AS revenue_sessions,
    revenue_sessions / sessions AS conversion_rate
FROM {build_unpivot_sql(CATEGORY_COLUMNS, TRAIN_SESSIONS)} WHERE level IS NOT NULL
GROUP BY column_name, level
"""


def conversion_by_visit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visitor conversion rate by number of train sessions."""
    return revenue.compute_conversion_by_visit_count(
        _read_train_sessions(spark, data_dir)
    )


CONVERSION_BY_VISIT_COUNT_SQL = f"""
SELECT sessions AS session_count, count(*) AS visitors, count(*) FILTER (revenue > 0) AS payers,
    payers / visitors AS payer_rate
FROM {VISITOR_TARGETS} WHERE split = 'train' GROUP BY sessions
"""


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order values per country, operating system and campaign."""
    return revenue.revenue_by_category(
        _read_train_sessions(spark, data_dir), ORDER_SIZE_COLUMNS
    )


REVENUE_BY_CATEGORY_SQL = f"""
SELECT column_name, level, count(*) AS sessions, count(amount) AS revenue_sessions,
    max(amount) AS max_revenue, median(amount) AS median_revenue,
    avg(amount) FILTER (amount > 0) AS mean_nonzero_revenue
FROM (
    SELECT *, transaction_revenue / 1000000 AS amount
    FROM {build_unpivot_sql(ORDER_SIZE_COLUMNS, TRAIN_SESSIONS)}
) WHERE level IS NOT NULL GROUP BY column_name, level
"""


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order value quartiles, whiskers and outlier counts per channel and device level."""
    return revenue.revenue_box_stats(
        _read_train_sessions(spark, data_dir), CHANNEL_AND_DEVICE_COLUMNS
    )


REVENUE_BOX_STATS_SQL = f"""
WITH orders AS (
    SELECT column_name, level, unnest(['raw', 'log']) AS scale,
        unnest([transaction_revenue, ln(transaction_revenue)]) AS x
    FROM {build_unpivot_sql(CHANNEL_AND_DEVICE_COLUMNS, TRAIN_SESSIONS)}
    WHERE level IS NOT NULL AND transaction_revenue > 0
),
boxed AS (
    SELECT *, quantile_cont(x, 0.25) OVER box AS q1, quantile_cont(x, 0.75) OVER box AS q3
    FROM orders WINDOW box AS (PARTITION BY scale, column_name, level)
)
SELECT scale, column_name, level, count(*) AS sessions, q1, median(x) AS median, q3,
    least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
    greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
    count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM boxed GROUP BY scale, column_name, level, q1, q3
"""


def revenue_rank_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all train visitors by total revenue to show revenue concentration."""
    return revenue.revenue_rank_curve(_read_train_sessions(spark, data_dir))


REVENUE_RANK_CURVE_SQL = f"""
SELECT visitor_id, revenue, ln(nullif(revenue, 0)) AS log_revenue,
    row_number() OVER (ORDER BY revenue, visitor_id) - 1 AS rank_no
FROM {VISITOR_TARGETS} WHERE split = 'train'
"""


def device_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate train sessions and orders by browser, operating system and device category."""
    return categories.build_crosstabs(_read_train_sessions(spark, data_dir))


_CROSSTAB_TEMPLATE = f"""(
    WITH seen AS (
        SELECT CAST({{x[0]}} AS VARCHAR) AS level_a, {{x[1]}} AS level_b, hits, transaction_revenue
        FROM {TRAIN_SESSIONS} WHERE level_a IS NOT NULL AND level_b IS NOT NULL
    ),
    grid AS (
        SELECT level_a, unnest((SELECT list(DISTINCT level_b) FROM seen)) AS level_b
        FROM (SELECT DISTINCT level_a FROM seen)
    )
    SELECT '{{x[0]}}' AS column_a, '{{x[1]}}' AS column_b, level_a, level_b,
        count(hits) AS sessions, count(transaction_revenue) AS revenue_sessions
    FROM grid LEFT JOIN seen USING (level_a, level_b) GROUP BY level_a, level_b
)"""
DEVICE_CROSSTABS_SQL = render_each(
    _CROSSTAB_TEMPLATE, categories.DEVICE_PAIRS, " UNION ALL "
)


def bucket_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw levels mapped to each bucket, with session counts and maximum order value."""
    rules = read_input(spark, data_dir, "category_rules")
    return categories.audit_category_buckets(read_sessions(spark, data_dir), rules)


_BUCKET_AUDIT_TEMPLATE = """
SELECT '{x[0]}' AS rule_set, {x[1]} AS level, {x[0]}_bucket AS bucket_name,
    count(*) FILTER (split = 'train') AS train_sessions,
    count(*) FILTER (split = 'test') AS test_sessions, max(transaction_revenue) AS max_revenue
FROM bucketed WHERE level IS NOT NULL GROUP BY ALL
"""
BUCKET_AUDIT_SQL = f"""
WITH bucketed AS MATERIALIZED (FROM web_sessions JOIN ({BUCKET_CATEGORIES_SQL}) USING (session_key))
{render_each(_BUCKET_AUDIT_TEMPLATE, RULE_SET_COLUMNS.items(), "UNION ALL")}
"""
