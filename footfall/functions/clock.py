"""Wall clocks and calendar fields. None of them depends on the session's time zone."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    convert_timezone,
    dayofmonth,
    dayofyear,
    expr,
    get,
    hour,
    lit,
    month,
    pmod,
    quarter,
    timestamp_add,
    weekday,
    weekofyear,
    when,
    year,
)

from footfall.functions.sql import nested_literal

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Weeks are ISO weeks, and Monday is weekday 0.
CALENDAR_UNITS = {
    "hour": hour,
    "day": dayofmonth,
    "month": month,
    "year": year,
    "weekofyear": weekofyear,
    "quarter": quarter,
    "dayofyear": dayofyear,
    "dayofweek": weekday,
}

# The first value and the period of the units that are encoded as points on a circle.
CYCLIC_UNITS = {"dayofweek": (0, 7), "hour": (0, 24), "day": (1, 31), "month": (1, 12)}
SHORT_CYCLIC_UNITS = ("dayofweek", "hour", "day")
TRIG_FUNCTIONS = {"sin": math.sin, "cos": math.cos}
CYCLIC_FEATURE_NAMES = tuple(
    f"{unit}_{wave}" for unit in SHORT_CYCLIC_UNITS for wave in TRIG_FUNCTIONS
)
CYCLIC_FEATURE_DECIMALS = 4


def utc_timestamp(epoch_seconds: Column | str) -> Column:
    """The UTC wall clock at an epoch second, as a timestamp without zone."""
    return timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def local_timestamp(epoch_seconds: Column | str, zone: Column) -> Column:
    """The wall clock in ``zone``, daylight saving included; null for a null zone."""
    return convert_timezone(lit("UTC"), zone, utc_timestamp(epoch_seconds))


def calendar_parts(clock: Column) -> dict[str, Column]:
    """Every calendar unit of a wall clock, by name."""
    return {unit: part(clock) for unit, part in CALENDAR_UNITS.items()}


def cyclic_features(
    clock: Column, units: Sequence[str] = SHORT_CYCLIC_UNITS
) -> dict[str, Column]:
    """Sine and cosine of some of the ``CYCLES``, so that the ends of each cycle lie together."""
    waves = {}
    for unit in units:
        first, period = CYCLIC_UNITS[unit]
        step = CALENDAR_UNITS[unit](clock) - first
        for name, wave in TRIG_FUNCTIONS.items():
            # Adding 0.0 turns a rounded -0.0 into 0.0.
            values = [
                round(wave(math.tau * i / period), CYCLIC_FEATURE_DECIMALS) + 0.0
                for i in range(period)
            ]
            waves[f"{unit}_{name}"] = get(nested_literal(values, "array<double>"), step)
    return waves


def parse_compact_date(column: str) -> Column:
    """The date that an eight-digit ``yyyyMMdd`` number stands for; null if there is none."""
    digits = col(column).cast("string")
    dashed = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(col(column).between(1000_01_01, 9999_12_31), dashed.try_cast("date"))


def seconds_within_day(seconds: Column) -> Column:
    """Seconds with the whole days dropped, from 0 to 86,399."""
    return pmod(seconds, lit(SECONDS_PER_DAY))


def clock_delta() -> Column:
    """Seconds from the opening of a visit to the start of this session of it."""
    return col("visit_start_time") - col("visit_id")
