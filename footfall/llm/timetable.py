"""Parallel earliest-deadline-first (EDF) scheduling of the blocks in a data mixture.

Following Dekel and Sahni (1983), the slots are partitioned into intervals (the ``stretch`` column).
Each interval is first scheduled with only the blocks released in it. A block whose deadline is also
in that interval stays there regardless of what carries over from earlier intervals. The other
blocks are pending, and each source has at most one per interval. A single pass assigns the pending
blocks to intervals, and each interval is then rescheduled. The result is identical to assigning the
slots sequentially.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from footfall.operators.reshape import union_by_name
from footfall.runtime import materialize, get_task_slots

LEAST_SLOTS, MOST_SLOTS = 2**12, 2**20
BLOCKS_PER_BATCH = 20_000
BLOCKS_SCHEMA = "deadline bigint, lane string, block bigint, release bigint, exists boolean, stretch bigint"


class Block(NamedTuple):
    """A lane's block, ordered by EDF priority. Each lane ends in a sentinel with ``exists`` false."""

    deadline: int
    lane: str
    block: int
    release: int
    exists: bool
    stretch: int


def schedule_blocks(lanes: DataFrame, interval_slots: int | None = None) -> DataFrame:
    """Assign ``release``, ``deadline`` and ``slot`` to each ``lane``'s ``blocks`` by ``weight``.

    Weights are treated as exact decimals. The mixture ends at the first slot that would go to an
    exhausted lane, and the blocks before that slot are marked ``selected``. ``interval_slots``
    affects only how the work is partitioned, not the result.
    """
    num_lanes, num_blocks = lanes.agg(count("*"), zeroifnull(F.sum("blocks"))).first()
    interval_size = interval_slots or min(
        max(math.isqrt(num_lanes * num_blocks), LEAST_SLOTS), MOST_SLOTS
    )
    partial_sums = (
        lanes.select("weight").mapInArrow(_exact_sum, "total string").collect()
    )
    total_weight = sum(Fraction(row.total) for row in partial_sums)
    num_partitions = max(get_task_slots(lanes.sparkSession), num_blocks // MOST_SLOTS)

    def assign_slots(df: DataFrame) -> DataFrame:
        intervals = (
            df.select(*Block._fields)
            .repartition(num_partitions, "stretch")
            .groupBy("stretch")
        )
        schema = f"{BLOCKS_SCHEMA}, slot bigint"
        return materialize(
            intervals.applyInArrow(
                lambda group: _schedule_interval(group, interval_size), schema
            )
        )

    local_schedule = assign_slots(
        lanes.withColumn(
            "first", expr(f"explode(sequence(0, blocks, {BLOCKS_PER_BATCH}))")
        )
        .repartition(num_partitions, "lane", "first")
        .mapInArrow(
            lambda batches: _to_record_batches(
                _generate_blocks(batches, total_weight, interval_size)
            ),
            BLOCKS_SCHEMA,
        )
    )
    interval_end = (col("stretch") + 1) * interval_size
    fixed = local_schedule.filter(col("deadline") <= interval_end)
    pending = local_schedule.filter(col("deadline") > interval_end).withColumn(
        "fits", col("slot") < interval_end
    )
    resolved = (
        union_by_name(
            [pending, fixed.groupBy("stretch").agg(count("*").alias("taken"))]
        )
        .repartition(1)
        .sortWithinPartitions("stretch")
        .mapInArrow(
            lambda batches: _to_record_batches(
                _resolve_pending_blocks(batches, interval_size)
            ),
            BLOCKS_SCHEMA,
        )
    )
    final_schedule = assign_slots(union_by_name([fixed, resolved]))
    cutoff_slot = (
        final_schedule.filter(~col("exists")).agg(F.min("slot")).first()[0] or 0
    )
    return final_schedule.filter(col("exists")).select(
        "lane",
        "block",
        "release",
        "deadline",
        "slot",
        (col("slot") < cutoff_slot).alias("selected"),
    )


def _exact_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(Fraction(str(row["weight"])) for row in _rows(batches))
    yield pa.record_batch({"total": [str(total)]})


def _generate_blocks(
    batches: Iterator[pa.RecordBatch], total_weight: Fraction, interval_size: int
) -> Iterator[Block]:
    for row in _rows(batches):
        cycle_slots, cycle_blocks = (
            total_weight / Fraction(str(row["weight"]))
        ).as_integer_ratio()
        first_block = row["first"]
        num_blocks = row["blocks"]
        for block in range(
            first_block, min(first_block + BLOCKS_PER_BATCH, num_blocks + 1)
        ):
            release = block * cycle_slots // cycle_blocks
            deadline = -(-(block + 1) * cycle_slots // cycle_blocks)
            yield Block(
                deadline,
                row["lane"],
                block,
                release,
                block < num_blocks,
                release // interval_size,
            )


def _schedule_interval(blocks: pa.Table, interval_size: int) -> pa.Table:
    """Add a ``slot`` column by EDF scheduling, starting from the interval's first slot."""
    by_priority = blocks.sort_by([(name, "ascending") for name in Block._fields[:3]])
    releases = by_priority["release"].to_pylist()
    unreleased = sorted(range(len(releases)), key=releases.__getitem__, reverse=True)
    slot = blocks["stretch"][0].as_py() * interval_size
    ready = []
    slots = [0] * len(releases)
    while unreleased or ready:
        if not ready:
            slot = max(slot, releases[unreleased[-1]])
        while unreleased and releases[unreleased[-1]] <= slot:
            heapq.heappush(ready, unreleased.pop())
        slots[heapq.heappop(ready)] = slot
        slot += 1
    return by_priority.append_column("slot", pa.array(slots, pa.int64()))


def _resolve_pending_blocks(
    batches: Iterator[pa.RecordBatch], interval_size: int
) -> Iterator[Block]:
    """Yield each pending block with ``stretch`` set to the interval it is scheduled in.

    An interval's free slots go to the highest-priority candidates: blocks carried over from earlier
    intervals, and its own pending blocks that fit when it was scheduled in isolation.
    """
    queue, next_interval = [], 0

    def dequeue_blocks(interval: int, capacity: int) -> list[Block]:
        slots = range(min(capacity, len(queue)))
        return [heapq.heappop(queue)._replace(stretch=interval) for _ in slots]

    for interval, rows in groupby(_rows(batches), lambda row: row["stretch"]):
        while queue and next_interval < interval:
            yield from dequeue_blocks(next_interval, interval_size)
            next_interval += 1
        capacity, overflow = interval_size, []
        for row in rows:
            block = Block(*map(row.get, Block._fields))
            if row["taken"]:
                capacity -= row["taken"]
            elif row["fits"]:
                heapq.heappush(queue, block)
            else:
                overflow.append(block)
        yield from dequeue_blocks(interval, capacity)
        for block in overflow:
            heapq.heappush(queue, block)
        next_interval = interval + 1
    while queue:
        yield from dequeue_blocks(next_interval, interval_size)
        next_interval += 1


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _to_record_batches(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    for batch in batched(blocks, BLOCKS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch, strict=True))), list(Block._fields)
        )
