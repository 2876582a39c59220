"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable


def render_each(template: str, values: Iterable, separator: str = ",\n    ") -> str:
    """Render ``template`` with each value substituted for ``{x}`` and join the results."""
    return separator.join(template.format(x=value) for value in values)


def build_unpivot_sql(columns: Iterable[str], source: str = "web_sessions") -> str:
    """Build a subquery that unpivots ``columns`` of ``source`` to ``column_name`` and ``level``."""
    template = f"SELECT *, '{{x}}' AS column_name, CAST({{x}} AS VARCHAR) AS level FROM {source}"
    return f"({render_each(template, columns, ' UNION ALL ')})"


UTC_TIMESTAMP = "make_timestamp(visit_start_time * 1000000)"
REPORTED_DATE = (
    "CASE WHEN visit_date BETWEEN 10000101 AND 99991231 "
    "THEN CAST(try_strptime(CAST(visit_date AS VARCHAR), '%Y%m%d') AS DATE) END"
)
SESSION_TARGET = (
    "CASE WHEN split = 'train' THEN ln(1 + coalesce(transaction_revenue, 0)) END"
)

CALENDAR_PARTS = {
    "hour": f"hour({UTC_TIMESTAMP})",
    "day": f"day({UTC_TIMESTAMP})",
    "month": f"month({UTC_TIMESTAMP})",
    "year": f"year({UTC_TIMESTAMP})",
    "weekofyear": f"weekofyear({UTC_TIMESTAMP})",
    "quarter": f"quarter({UTC_TIMESTAMP})",
    "dayofyear": f"dayofyear({UTC_TIMESTAMP})",
    "dayofweek": f"isodow({UTC_TIMESTAMP}) - 1",
}

TRAIN_SESSIONS = "(SELECT * FROM web_sessions WHERE split = 'train')"

VISITOR_TARGETS = """(
    SELECT split, visitor_id, count(*) AS sessions,
        CAST(coalesce(sum(transaction_revenue), 0) AS BIGINT) AS revenue,
        CASE WHEN split = 'train' THEN ln(1 + revenue) END AS target
    FROM web_sessions GROUP BY split, visitor_id
)"""

SESSIONS_WITH_FOLDS = f"""(
    SELECT *, {SESSION_TARGET} AS target,
        CASE WHEN split = 'train' THEN
            CAST((dense_rank() OVER (PARTITION BY split ORDER BY visitor_id) - 1) % 5 AS INTEGER)
        END AS fold
    FROM web_sessions
)"""

_NORMALIZE_PLACE_TEMPLATE = (
    "if({x} NOT IN ('(not set)', 'not available in demo dataset'), {x}, 'N/A') AS {x}"
)
_PLACE_COLUMNS = ("continent", "sub_continent", "country", "region", "metro", "city")
NORMALIZED_PLACES = f"(SELECT * REPLACE ({render_each(_NORMALIZE_PLACE_TEMPLATE, _PLACE_COLUMNS)}) FROM web_sessions)"

SEARCH_TERM = render_each(
    "if({x} NOT IN ('(not set)', 'not available in demo dataset', 'unknown.unknown'), {x}, '')",
    ("city", "region", "country"),
    " || ' ' || ",
)

TIME_ZONE_LOOKUP = """(
    SELECT search_term, time_zone_id, count(*) OVER (PARTITION BY search_term) AS answers,
        coalesce(time_zone_id IN (SELECT name FROM pg_timezone_names()), false) AS is_valid
    FROM place_zones QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY search_term)
)"""

LOCALIZED_SESSIONS = f"""(
    SELECT s.*, if(z.answers IS NULL, 'UTC', z.time_zone_id) AS time_zone_id,
        CASE WHEN coalesce(z.is_valid, true) THEN
            timezone(if(z.is_valid, z.time_zone_id, 'UTC'), to_timestamp(visit_start_time))
        END AS local_time
    FROM (SELECT *, {SEARCH_TERM} AS search_term FROM web_sessions) s
    LEFT JOIN {TIME_ZONE_LOOKUP} z ON z.search_term = s.search_term
)"""

AVERAGED_PREDICTIONS = """(
    SELECT session_key, CAST(count(*) AS INTEGER) AS folds,
        avg(greatest(saved_score, 0)) AS pred_log, exp(pred_log) - 1 AS pred
    FROM (SELECT DISTINCT * FROM session_predictions) GROUP BY session_key
)"""
