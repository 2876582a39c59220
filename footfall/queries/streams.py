"""Queries that backfill the streaming jobs by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.measures import is_test
from footfall.queries.session_features import PAST_ACTIVITY_WINDOWS_SQL, VISIT_GAPS_SQL
from footfall.queries.shared_sql import LOCALIZED_SESSIONS, SESSION_TARGET, render_each
from footfall.runtime import new_scratch_path
from footfall.schema import TARGET_ENCODED_COLUMNS
from footfall.sources.files import Folder
from footfall.sources.inputs import read_input, read_sessions
from footfall.streaming.deliveries import DailyActivity, SessionIngest
from footfall.streaming.sessions import (
    PastActivity,
    SessionEnrichmentJob,
    VisitorTotals,
)


def _create_scratch_folder(spark: SparkSession) -> Folder:
    return Folder(spark, new_scratch_path(spark))


def stream_session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed records and return the resulting flat session table."""
    feed = read_input(spark, data_dir, "session_feed")
    return SessionIngest(_create_scratch_folder(spark)).backfill(feed)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic and revenue per channel, applying all late and corrected records."""
    feed = read_input(spark, data_dir, "session_feed")
    return DailyActivity(_create_scratch_folder(spark)).backfill(feed)


def stream_visitor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's activity totals and label after streaming all sessions."""
    sessions = read_sessions(spark, data_dir).select(*VisitorTotals.READS)
    return VisitorTotals(_create_scratch_folder(spark)).backfill(sessions)


STREAM_VISITOR_TOTALS_SQL = """
SELECT split, visitor_id, count(*) AS sessions, count(bounces) AS bounces,
    min(visit_start_time) AS first_start, max(visit_start_time) AS last_start,
    CAST(sum(hits) AS BIGINT) AS hits_sum, max(hits) AS hits_max, avg(hits) AS hits_mean,
    CAST(sum(pageviews) AS BIGINT) AS pageviews_sum,
    CASE WHEN split = 'train' THEN ln(1 + coalesce(sum(transaction_revenue), 0)) END AS target
FROM web_sessions GROUP BY split, visitor_id
"""


def stream_past_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's trailing 7-day activity and visit gap, updated for late arrivals."""
    sessions = read_sessions(spark, data_dir).select(*PastActivity.READS)
    return PastActivity(_create_scratch_folder(spark)).backfill(sessions)


STREAM_PAST_ACTIVITY_SQL = f"""
SELECT session_key, count_past7_visit, hits_sum_past7, pageviews_sum_past7, gap_previous
FROM ({PAST_ACTIVITY_WINDOWS_SQL}) JOIN ({VISIT_GAPS_SQL}) USING (session_key)
"""


def stream_enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed test sessions with local time and target encodings fitted on train."""
    sessions = read_sessions(spark, data_dir)
    job = SessionEnrichmentJob(
        _create_scratch_folder(spark),
        sessions,
        read_input(spark, data_dir, "place_zones"),
    )
    return job.backfill(sessions.filter(is_test()).select(*job.READS))


STREAM_ENRICH_SESSIONS_SQL = f"""
SELECT session_key, local_time,
    {render_each("avg(target) OVER (PARTITION BY {x}) AS {x}_te", TARGET_ENCODED_COLUMNS)}
FROM (SELECT *, {SESSION_TARGET} AS target FROM {LOCALIZED_SESSIONS}) QUALIFY split = 'test'
"""
