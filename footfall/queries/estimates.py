"""Sketch-based approximate reports for tables where exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.measures import is_train
from footfall.profiling import sketches
from footfall.profiling.keys import ID_COLUMNS
from footfall.schema import CATEGORY_COLUMNS, CHANNEL_AND_DEVICE_COLUMNS
from footfall.sources.inputs import read_sessions

LONG_TAILED_COLUMNS = (
    "visitor_id",
    "network_domain",
    "keyword",
    "referral_path",
    "source",
    "city",
    "gcl_id",
)


def approx_cardinality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors, session IDs and category levels per month and split."""
    return sketches.approx_cardinality(
        read_sessions(spark, data_dir), [*ID_COLUMNS, *CATEGORY_COLUMNS]
    )


def approx_calendar_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median activity for each calendar group."""
    return sketches.approx_calendar_medians(read_sessions(spark, data_dir))


def approx_revenue_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quartiles per channel and device level."""
    train = read_sessions(spark, data_dir).filter(is_train())
    return sketches.approx_revenue_quartiles(train, CHANNEL_AND_DEVICE_COLUMNS)


def approx_frequent_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visitors, domains, keywords and referrers that account for at least 1% of a split."""
    return sketches.find_frequent_levels(
        read_sessions(spark, data_dir), LONG_TAILED_COLUMNS
    )
