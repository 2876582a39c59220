"""Skew-resistant ranks and ordered windows that never send a whole table or group to one task.

``Window.partitionBy(visitor)`` sends all sessions of a visitor to a single task, and one shared
visitor id can account for a third of the traffic. The windows here first range-partition the rows,
in window order, into slices of roughly equal size. Each slice is windowed independently, and the
few groups that span a slice boundary are completed from one partial aggregate per slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    from_json,
    get,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from footfall.functions.sql import nested_literal, quoted
from footfall.operators.joins import Lookup, join_lookup, null_safe_join
from footfall.runtime import materialize

ROWS_PER_SLICE = 200_000
MIN_SLICES = 64
SAMPLED_ROWS_PER_SLICE = 16
# Maximum boundaries inlined in the query plan, and sub-ranges per range at each further level.
PLANNED_CUTS, FAN_OUT = 2_048, 64
SLICE_COLUMNS = ("_slice", "_lower", "_upper")
# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
ROW_INDEX_BITS = 33


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 0-based row index using a range-partitioned sort; ``order`` must have no ties."""
    ordered_df = materialize(
        df.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(ordered_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset = get(nested_literal(list(offsets), "array<bigint>"), partition_id)
    return ordered_df.withColumn(name, offset + col(name) % 2**ROW_INDEX_BITS)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    For ``k`` up to 1,000, Spark applies the limit before the shuffle as well, so a group receives
    at most ``k`` rows from each task.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_num).filter(col(name) <= k)


def assign_range_slices(
    df: DataFrame, order: Sequence[str], rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Add ``_slice``, which increases with ``order``, and its boundaries ``_lower`` and ``_upper``.

    Boundaries are chosen from a few sampled rows per slice and then fixed, so a row stays in the
    same slice when recomputed. The two outermost boundaries are null.

    At most about ``PLANNED_CUTS`` boundaries are inlined as literals in the query plan. If more are
    needed, the ranges between them are subdivided in parallel, to any depth required, and the finer
    boundaries are stored in lookup tables. The sample held by any one task or by the plan therefore
    does not grow with the row count.
    """
    sort_keys_df = df.select(*order)
    num_rows = max(sort_keys_df.count(), 1)
    num_slices = max(num_rows // rows_per_slice, MIN_SLICES)
    depth = max(math.ceil(math.log(num_slices / PLANNED_CUTS, FAN_OUT)), 0)
    finest_sample = sort_keys_df.sample(
        fraction=min(1.0, num_slices * SAMPLED_ROWS_PER_SLICE / num_rows), seed=0
    )
    finest_sample = materialize(finest_sample) if depth else finest_sample
    subsamples = [
        finest_sample.sample(fraction=FAN_OUT**-level, seed=level << 32)
        for level in range(depth, 0, -1)
    ]
    coarsest_sample, *finer_samples = *subsamples, finest_sample

    def select_boundaries(sampled_keys: Column) -> Column:
        return F.filter(
            sort_array(sampled_keys), lambda _, i: (i + 1) % SAMPLED_ROWS_PER_SLICE == 0
        )

    root_boundaries = select_boundaries(collect_list(struct(*order)))
    boundaries_json, num_boundaries = coarsest_sample.agg(
        to_json(root_boundaries), size(root_boundaries)
    ).first()
    unbounded = lit(None).cast(sort_keys_df.schema)
    root_slice = {
        "_slice": lit(0).cast("bigint"),
        "_lower": unbounded,
        "_upper": unbounded,
    }
    root_slice["_cuts"] = from_json(
        lit(boundaries_json), ArrayType(sort_keys_df.schema)
    )
    boundary_lookups: list[tuple[Lookup, int]] = []

    def assign_slices(rows_df: DataFrame) -> DataFrame:
        rows_df = _refine_slices(rows_df.withColumns(root_slice), order, num_boundaries)
        for lookup, max_boundaries in boundary_lookups:
            rows_df = _refine_slices(lookup.attach(rows_df), order, max_boundaries)
        return rows_df

    for sample in finer_samples:
        # Equal sort keys cannot be split, so deduplicate them to avoid inflating a range's sample.
        boundaries = select_boundaries(collect_set(struct(*order))).alias("_cuts")
        boundaries_df = materialize(
            assign_slices(sample).groupBy("_slice").agg(boundaries)
        )
        boundary_lookups.append(
            (
                Lookup(boundaries_df, ["_slice"]),
                boundaries_df.agg(F.max(size("_cuts"))).first()[0],
            )
        )
    return (
        assign_slices(df).withMetadata("_slice", {"is_nested": True})
        if depth
        else assign_slices(df)
    )


def _refine_slices(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Split each slice at the boundaries in ``_cuts`` and assign each row to its sub-slice."""
    search_df = df.withColumns({"_row": struct(*order), "_passed": lit(0)})
    # Binary search for the number of boundaries at or before the row, unrolled to allow codegen.
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = f"_passed + {2**bit}"
        step_expr = (
            f"if(try_element_at(_cuts, {probe_index}) <= _row, {probe_index}, _passed)"
        )
        search_df = search_df.withColumn("_passed", expr(step_expr))
    slice_fields = (
        f"_slice * {max_boundaries + 1} + _passed AS _slice, "
        "coalesce(get(_cuts, _passed - 1), _lower) AS _lower, "
        "coalesce(get(_cuts, _passed), _upper) AS _upper"
    )
    # The generator blocks predicate pushdown, which would repeat the search for every filter.
    passthrough_columns = [
        quoted(name) for name in df.columns if name not in (*SLICE_COLUMNS, "_cuts")
    ]
    return search_df.selectExpr(
        *passthrough_columns, f"inline(array(struct({slice_fields})))"
    )


def matches_slice_boundary(boundary: str, columns: Sequence[str]) -> Column:
    """Return whether a row equals its slice's ``_lower`` or ``_upper`` boundary on ``columns``."""
    conditions = [f"{boundary}.{quoted(name)} <=> {quoted(name)}" for name in columns]
    return expr(" AND ".join(conditions) or "true")


def may_span_slices(keys: Sequence[str]) -> Column:
    """Return whether a row's group may extend into another slice."""
    return matches_slice_boundary("_lower", keys) | matches_slice_boundary(
        "_upper", keys
    )


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function split into three steps so it can run on one slice of a group at a time.

    ``summary`` is the partial aggregate of a group's rows in one slice. ``carry`` takes that and a
    window over the group's partial aggregates, and returns the state needed from other slices.
    ``finish`` computes the result from that state (null for a group within a single slice) and a
    window over the slice's own rows.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def window_over_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: SlicedWindowFunction,
) -> DataFrame:
    """Add window functions per group of ``keys``; ``order`` is ascending and must have no ties.

    With no keys, the whole table is one group. The input is shuffled once but scanned several
    times, so materialize it first if it is expensive to compute.
    """
    return window_over_slices(
        assign_range_slices(df, [*keys, *order]), keys, order, **functions
    )


def window_over_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: SlicedWindowFunction,
) -> DataFrame:
    """Like ``window_over_groups``, for rows already sliced by the keys and a prefix of the order."""
    partition_keys = [*keys, "_slice"]
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    slice_window = Window.partitionBy(*partition_keys).orderBy(*order)
    carry_df = (
        sliced_df.filter(may_span_slices(keys))
        .groupBy(*partition_keys)
        .agg(*[f.summary.alias(name) for name, f in functions.items()])
        .select(
            *partition_keys,
            *[
                f.carry(col(name), group_window).alias(f"_carry_{name}")
                for name, f in functions.items()
            ],
        )
    )
    if sliced_df.schema["_slice"].metadata.get("is_nested"):
        joined_df = join_lookup(sliced_df, carry_df, partition_keys)
    else:
        # At most two groups per slice touch its boundaries, so PLANNED_CUTS bounds the broadcast.
        joined_df = null_safe_join(
            sliced_df, broadcast(carry_df), partition_keys, "left"
        )
    return joined_df.select(
        *[quoted(name) for name in sliced_df.columns if name not in SLICE_COLUMNS],
        *[
            f.finish(col(f"_carry_{name}"), slice_window).alias(name)
            for name, f in functions.items()
        ],
    )


def row_number() -> SlicedWindowFunction:
    """Compute the 1-based row number within the group."""
    return SlicedWindowFunction(
        count("*"),
        lambda row_count, group_window: F.sum(row_count).over(group_window) - row_count,
        lambda offset, slice_window: coalesce(offset, lit(0))
        + F.row_number().over(slice_window),
    )


def exclusive_cumsum(column: str) -> SlicedWindowFunction:
    """Sum ``column`` over the group's preceding rows. The column must not contain nulls."""
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    return SlicedWindowFunction(
        F.sum(column),
        lambda partial_sum, group_window: F.sum(partial_sum).over(group_window)
        - partial_sum,
        lambda offset, slice_window: (
            zeroifnull(offset)
            + F.sum(column).over(slice_window.rowsBetween(*running_frame))
            - col(column)
        ),
    )


def previous_value(column: str) -> SlicedWindowFunction:
    """Get the previous row's value (lag) of ``column``, which must be the leading sort column."""
    return SlicedWindowFunction(
        F.max(column),
        lambda last_value, group_window: lag(last_value).over(group_window),
        lambda carry, slice_window: coalesce(lag(column).over(slice_window), carry),
    )


def next_value(column: str) -> SlicedWindowFunction:
    """Get the next row's value (lead) of ``column``, which must be the leading sort column."""
    return SlicedWindowFunction(
        F.min(column),
        lambda first_value, group_window: lead(first_value).over(group_window),
        lambda carry, slice_window: coalesce(lead(column).over(slice_window), carry),
    )


def group_min(value: Column | str) -> SlicedWindowFunction:
    """Compute the minimum over the row's entire group."""
    return _group_aggregate(F.min, value)


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Compute the sum over the row's entire group."""
    return _group_aggregate(F.sum, value)


def group_size() -> SlicedWindowFunction:
    """Count the rows in the row's entire group."""
    return group_sum(lit(1))


def _group_aggregate(
    agg_func: Callable[[Column | str], Column], value: Column | str
) -> SlicedWindowFunction:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return SlicedWindowFunction(
        agg_func(value),
        lambda partial_agg, group_window: agg_func(partial_agg).over(
            group_window.rowsBetween(*unbounded_frame)
        ),
        lambda group_agg, slice_window: coalesce(
            group_agg, agg_func(value).over(slice_window.rowsBetween(*unbounded_frame))
        ),
    )
