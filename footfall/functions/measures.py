"""Session-level revenue, activity ratios and binary flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, log1p, sqrt, when, zeroifnull

from footfall.schema import TEST, TRAIN

# Revenue is stored in micros (millionths of a currency unit).
REVENUE_PER_UNIT = 1_000_000

# Fill value for nulls in each flag, since the tracker only records non-default values.
FLAG_DEFAULTS = {
    "is_mobile": 0,
    "bounces": 0,
    "new_visits": 0,
    "is_true_direct": 0,
    "is_video_ad": 1,
}


def is_train() -> Column:
    return col("split") == TRAIN


def is_test() -> Column:
    return col("split") == TEST


def is_bounce() -> Column:
    return col("bounces").isNotNull()


def flag(column: str) -> Column:
    """Cast a tracker flag to 0 or 1, filling nulls with its default."""
    return coalesce(col(column).cast("boolean").cast("int"), lit(FLAG_DEFAULTS[column]))


def indicator(column: str, value: str | None) -> Column:
    """Return 1 where the column equals ``value`` (null-safe), otherwise 0."""
    return col(column).eqNullSafe(value).cast("int")


def smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of counts, adding 1 to the denominator to avoid division by zero."""
    return numerator / (denominator + 1)


def hits_per_pageview(*, null_as_zero: bool) -> Column:
    """Return smoothed hits per page view; null page views give null unless ``null_as_zero``."""
    pageviews = zeroifnull("pageviews") if null_as_zero else col("pageviews")
    return smoothed_ratio(col("hits"), pageviews)


def total_revenue() -> Column:
    """Aggregate the exact total revenue of a group of sessions; 0 if it has no transactions."""
    return coalesce(F.sum("transaction_revenue"), lit(0))


def log_target(revenue: Column | str = "transaction_revenue") -> Column:
    """Return the training target: ln(1 + revenue) on train rows, null where revenue is held out."""
    return when(is_train(), log1p(coalesce(revenue, lit(0))))


def rmse(prediction: Column, target: Column) -> Column:
    """Aggregate the root mean squared error over rows where both values are non-null."""
    return sqrt(avg(F.pow(prediction - target, 2)))
