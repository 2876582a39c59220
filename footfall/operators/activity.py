"""Session sequence features: rolling activity, gaps between sessions and visit numbers.

A visitor's sessions are ordered by start time, then session key, across both splits.
"""

from collections.abc import Sequence
from itertools import product
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, least, lit, when, zeroifnull

from footfall.functions.clock import SECONDS_PER_DAY, seconds_within_day
from footfall.functions.sql import column_list_sql
from footfall.operators import ordering
from footfall.operators.joins import null_safe_join
from footfall.operators.reshape import union_by_name

Direction = Literal["past", "future"]

DIRECTIONS: tuple[Direction, ...] = ("past", "future")
HORIZON_DAYS = (1, 3, 7, 14, 30)
MEASURES = ("hits", "pageviews")
VISITOR_KEY = ("visitor_id",)
VISIT_ORDER = ("visit_start_time", "session_key")
LANE_KEY = (*VISITOR_KEY, "_slice", "_lane_start")
GAP_COLUMNS = ("gap_previous", "gap_next", "gap_previous_wrapped", "gap_next_wrapped")
VISIT_NUMBER_COLUMNS = (
    "visit_number_corrected",
    "visit_number_diff",
    "lowest_visit_number",
    "visit_number_rebased",
)


class _WindowSum(NamedTuple):
    """Specification of a rolling sum of one measure over one time window."""

    direction: Direction
    days: int
    measure: str

    @property
    def name(self) -> str:
        return f"_{self.measure}_{self.direction}{self.days}"

    @property
    def far_day(self) -> int:
        return -self.days if self.direction == "past" else self.days


def activity_column_names(
    direction: Direction, days: Sequence[int] = HORIZON_DAYS
) -> list[str]:
    """Return the feature columns of ``activity_windows`` for the default measures, in order."""
    return [
        name for horizon in days for name in _features(direction, horizon, MEASURES)
    ]


def activity_windows(
    sessions: DataFrame,
    direction: Direction | Sequence[Direction],
    days: Sequence[int] = HORIZON_DAYS,
    *,
    measures: Sequence[str] = MEASURES,
    entity: str = "visitor_id",
    time: str = "visit_start_time",
    key: str = "session_key",
) -> DataFrame:
    """Compute the entity's rolling visit counts and sums of ``measures`` for each ``key``.

    ``time`` is in epoch seconds. Measures are integers or decimals, with nulls treated as 0. A
    window excludes the current session and any session exactly one horizon away. Future windows
    look ahead, so they suit batch scoring of a completed period but not live scoring. Both
    directions can be computed in one pass.

    To handle skew, a high-volume visitor is partitioned by time of day into lanes. Horizons are
    whole days, so both window bounds fall in the session's own lane, and each day of any other lane
    is entirely inside or outside the window. Each lane is therefore windowed independently, and the
    other lanes' contributions are added from daily totals.
    """
    directions = [direction] if isinstance(direction, str) else direction
    specs = [
        _WindowSum(*args) for args in product(directions, days, ["_visits", *measures])
    ]
    lanes_df = _assign_lanes(
        sessions.select(entity, time, key, lit(1), *map(zeroifnull, measures)).toDF(
            *VISITOR_KEY, *VISIT_ORDER, "_visits", *measures
        )
    )
    # Cross-lane rows sort before the sessions of their lane and day, so forward fill avoids a join.
    lane_window = f"PARTITION BY {column_list_sql(LANE_KEY)} ORDER BY {column_list_sql(VISIT_ORDER)} ROWS UNBOUNDED PRECEDING"
    # Projecting both bounds at once would generate a method too large for the JVM to compile.
    partial_exprs = [
        f"{_near_bound_sql(spec, VISIT_ORDER)} + coalesce(_other_lanes.{spec.name}, 0) AS {spec.name}"
        for spec in specs
    ]
    total_exprs = [
        f"{spec.name} {_far_bound_sql(spec, VISIT_ORDER[0])} AS {spec.name}"
        for spec in specs
    ]
    sums_df = (
        union_by_name([lanes_df, _cross_lane_sums(lanes_df, specs)])
        .withColumn(
            "_other_lanes", F.expr(f"last(_other_lanes, true) OVER ({lane_window})")
        )
        .selectExpr(*LANE_KEY, *VISIT_ORDER, "_visits", *measures, *partial_exprs)
        .filter(isnotnull("session_key"))
        .selectExpr("session_key", *total_exprs)
    )
    feature_exprs = [
        f"{expr} AS {name}"
        for window_direction, horizon in product(directions, days)
        for name, expr in _features(window_direction, horizon, measures).items()
    ]
    return sums_df.selectExpr("session_key", *feature_exprs).withColumnRenamed(
        "session_key", key
    )


def visit_sequence(sessions: DataFrame) -> DataFrame:
    """Compute ``GAP_COLUMNS`` and ``VISIT_NUMBER_COLUMNS`` for each session in a single pass."""
    start_time = col("visit_start_time")
    reported_number = col("visit_number")
    windowed_df = ordering.window_over_groups(
        sessions.select(*VISITOR_KEY, *VISIT_ORDER, reported_number),
        VISITOR_KEY,
        VISIT_ORDER,
        previous_start=ordering.previous_value("visit_start_time"),
        next_start=ordering.next_value("visit_start_time"),
        observed=ordering.row_number(),
        lowest=ordering.group_min(reported_number),
    )
    gap_previous = start_time - col("previous_start")
    gap_next = col("next_start") - start_time
    observed_number = col("observed")
    min_number = col("lowest")
    gaps = (
        gap_previous,
        gap_next,
        seconds_within_day(gap_previous),
        seconds_within_day(gap_next),
    )
    visit_numbers = (
        observed_number,
        reported_number - observed_number,
        min_number,
        observed_number - 1 + min_number,
    )
    return windowed_df.select("session_key", *VISITOR_KEY, *gaps, *visit_numbers).toDF(
        "session_key", *VISITOR_KEY, *GAP_COLUMNS, *VISIT_NUMBER_COLUMNS
    )


def visit_gaps(sessions: DataFrame) -> DataFrame:
    """Compute seconds to the visitor's previous and next sessions, both raw and modulo one day."""
    with_placeholder_df = sessions.withColumn("visit_number", lit(0))
    return visit_sequence(with_placeholder_df).select(
        "session_key", *VISITOR_KEY, *GAP_COLUMNS
    )


def resequence_visits(sessions: DataFrame) -> DataFrame:
    """Renumber each visitor's sessions and compare with the tracker's counter, which can skip."""
    return visit_sequence(sessions).select(
        "session_key", *VISITOR_KEY, *VISIT_NUMBER_COLUMNS
    )


def _assign_lanes(df: DataFrame) -> DataFrame:
    """Add each row's lane start, as a second of the day and as a timestamp on the row's day.

    A slice boundary may fall between two sessions in the same second. That second then gets its own
    lanes, which keeps the far window bound exact and splits even a burst within a single second.
    """
    second = col("_second")
    sliced_df = ordering.assign_range_slices(
        df.withColumn("_second", seconds_within_day(col("visit_start_time"))),
        [*VISITOR_KEY, "_second", "session_key"],
    )
    lane_start = (
        when(
            ordering.matches_slice_boundary("_upper", [*VISITOR_KEY, "_second"]), second
        )
        .when(
            ordering.matches_slice_boundary("_lower", VISITOR_KEY),
            least(second, col("_lower._second") + 1),
        )
        .otherwise(0)
    )
    return sliced_df.withColumns(
        {
            "_lane_start": lane_start,
            "_lane_time": col("visit_start_time") - second + lane_start,
        }
    )


def _cross_lane_sums(lanes_df: DataFrame, specs: Sequence[_WindowSum]) -> DataFrame:
    """Compute the ``_other_lanes`` window sums per lane and day for visitors that span slices."""
    measures = list(dict.fromkeys(spec.measure for spec in specs))
    daily_totals_df = (
        lanes_df.filter(ordering.may_span_slices(VISITOR_KEY))
        .groupBy(*LANE_KEY, "_lane_time")
        .agg(*[F.sum(measure).alias(measure) for measure in measures])
    )

    def all_lanes_sql(spec: _WindowSum) -> str:
        near_total, far_total = (
            f"sum(_upto_{spec.measure}) FILTER (WHERE _shift = {shift})"
            for shift in (0, spec.far_day)
        )
        past_sum = f"{near_total} - sum({spec.measure}) - {far_total}"
        return f"{past_sum if spec.direction == 'past' else f'{far_total} - {near_total}'} AS {spec.name}"

    def other_lanes_sql(spec: _WindowSum) -> str:
        current_lane_sum = f"{_near_bound_sql(spec, ['_lane_time'])} {_far_bound_sql(spec, '_lane_time')}"
        return f"{spec.name} - ({current_lane_sum}) AS {spec.name}"

    other_lane_exprs = map(other_lanes_sql, specs)
    return (
        _running_totals(
            daily_totals_df, measures, sorted({0, *(spec.far_day for spec in specs)})
        )
        .groupBy(*LANE_KEY, "_lane_time")
        .agg(
            *[F.sum(name).alias(name) for name in measures],
            *[F.expr(all_lanes_sql(spec)) for spec in specs],
        )
        .selectExpr(
            *LANE_KEY,
            "_lane_time AS visit_start_time",
            f"struct({', '.join(other_lane_exprs)}) AS _other_lanes",
        )
    )


def _running_totals(
    daily_totals_df: DataFrame, measures: Sequence[str], shifts: Sequence[int]
) -> DataFrame:
    """Add ``_upto_<measure>``, the visitor's running total at each lane, ``_shift`` days away.

    Totals are accumulated within each day and then across days, so a window partition holds at most
    one day's lanes, or one row per day. Lanes that start in the same second are included for a
    negative shift and excluded for a positive one.
    """
    shifted_df = (
        daily_totals_df.withColumn("_shift", explode(lit(list(shifts))))
        .withColumns({name: F.expr(f"if(_shift = 0, {name}, 0)") for name in measures})
        .withColumn(
            "_day", F.expr(f"(_lane_time - _lane_start) div {SECONDS_PER_DAY} + _shift")
        )
    )
    day_key = [*VISITOR_KEY, "_day"]
    visitor_window = f"PARTITION BY {column_list_sql(VISITOR_KEY)} ORDER BY _day"
    prior_totals_df = (
        shifted_df.groupBy(*day_key)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .selectExpr(
            *day_key,
            *[
                f"sum({m}) OVER ({visitor_window}) - {m} AS _before_{m}"
                for m in measures
            ],
        )
    )
    day_window = f"PARTITION BY {column_list_sql(day_key)} ORDER BY _lane_start, _shift DESC, _slice"
    return null_safe_join(shifted_df, prior_totals_df, day_key, "inner").withColumns(
        {
            f"_upto_{m}": F.expr(f"_before_{m} + sum({m}) OVER ({day_window})")
            for m in measures
        }
    )


def _near_bound_sql(spec: _WindowSum, order_by: Sequence[str]) -> str:
    """Build SQL for the lane's running total at the current row, negated for future windows.

    The window sum is computed as the difference of two running totals, because a sliding frame
    would re-aggregate the whole window for every row.
    """
    if spec.direction == "past":
        return _running_sum_sql(
            spec, f"{column_list_sql(order_by)} ROWS", "1 PRECEDING"
        )
    return "-" + _running_sum_sql(
        spec, f"{column_list_sql(order_by)} ROWS", "CURRENT ROW"
    )


def _far_bound_sql(spec: _WindowSum, time: str) -> str:
    """Build SQL for the signed running total one horizon away, to append to ``_near_bound_sql``."""
    horizon_seconds = spec.days * SECONDS_PER_DAY
    if spec.direction == "past":
        return "- " + _running_sum_sql(
            spec, f"{time} RANGE", f"{horizon_seconds} PRECEDING"
        )
    return "+ " + _running_sum_sql(
        spec, f"{time} RANGE", f"{horizon_seconds - 1} FOLLOWING"
    )


def _running_sum_sql(spec: _WindowSum, order_clause: str, frame_end: str) -> str:
    window = f"PARTITION BY {column_list_sql(LANE_KEY)} ORDER BY {order_clause} BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
    return f"coalesce(sum({spec.measure}) OVER ({window}), 0)"


def _features(
    direction: Direction, horizon: int, measures: Sequence[str]
) -> dict[str, str]:
    window_name = f"{direction}{horizon}"
    sum_columns = {
        name: _WindowSum(direction, horizon, name).name
        for name in ("_visits", *measures)
    }
    features = {f"count_{window_name}_visit": sum_columns["_visits"]}
    features |= {f"{name}_sum_{window_name}": sum_columns[name] for name in measures}
    if sum_columns.keys() >= set(MEASURES):
        features[f"hits_pageviews_ratio_{window_name}"] = (
            "{hits} / ({pageviews} + 1)".format(**sum_columns)
        )
    return features
