"""Interleave sources so that every prefix of the corpus matches the target weights.

Uses proportionate-fair scheduling (Baruah et al., 1996). Block ``j`` (zero-based) of a source with
weight ``w`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each
slot is assigned to the released block with the earliest deadline, so after any ``t`` slots a
source's block count differs from ``w * t`` by less than one.

Weights are met exactly, however small. The schedule is computed from one row per source, without
reading any documents, and is then joined to the documents by block; see ``schedule_blocks``.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from footfall.llm.rows import DOCUMENTS_PER_SLICE, InputRows
from footfall.llm.timetable import schedule_blocks
from footfall.operators.joins import join_lookup
from footfall.operators.ordering import (
    assign_range_slices,
    window_over_slices,
    row_number,
)
from footfall.runtime import materialize, create_local_df

OUTPUT_COLUMNS = (
    "weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)
# A lane is the scheduling key for one source, or for all unlisted sources combined.
# Lanes sort in this order, which breaks ties between equal deadlines.
NAMED_LANE = "a:"
NULL_LANE = "b"
OTHERS_LANE = "c"


@dataclass(frozen=True)
class MixtureWeights:
    """Relative weights by source. ``others`` is the combined weight of all unlisted sources."""

    weights: Mapping[str | None, float]
    others: float = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.others)
        ):
            raise ValueError("weights must be finite and not negative")


def temperature_weights(
    docs: DataFrame, exponent: float = 0.5, block_docs: int = 4
) -> DataFrame:
    """Compute a ``weight`` per ``source`` that keeps small sources and downsamples large ones.

    A source with ``n`` blocks is allocated ``min(n, m * (n / m) ** exponent)`` blocks, rounded
    down. ``m`` is the size of the source containing the median document, so at least half of the
    corpus is in sources that are used in full, even with a long tail of tiny sources.
    """
    rows = InputRows(docs)
    sizes_df = materialize(
        rows.frame.groupBy(rows["source"].cast("string").alias("source")).agg(
            count("*").alias("docs"), ceil(count("*") / block_docs).alias("blocks")
        )
    )
    # n distinct source sizes need at least n * n / 2 blocks, so the unpartitioned window is small.
    upper_half_df = (
        sizes_df.groupBy("blocks")
        .agg(F.sum("docs").alias("docs"))
        .withColumn("upto", F.sum("docs").over(Window.orderBy("blocks")))
        .withColumn("total", F.sum("docs").over(Window.partitionBy()))
        .filter("2 * upto >= total")
    )
    blocks = col("blocks")
    median = upper_half_df.agg(F.min("blocks")).first()[0] or 1
    allocated_blocks = least(blocks, floor(median * F.pow(blocks / median, exponent)))
    return sizes_df.select("source", allocated_blocks.alias("weight"))


def mix_sources(
    docs: DataFrame,
    target_weights: MixtureWeights | DataFrame,
    *,
    block_docs: int = 4,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Order documents into a mixture that ends once any source has been read ``epochs`` times.

    Each ``source`` is shuffled using ``seed`` and split into blocks of ``block_docs`` documents;
    the last block may be partial. The weight of an empty source is redistributed to the rest.
    ``target_weights`` may be a DataFrame of ``source`` and ``weight`` with one row per source.

    Returns every input row, plus a copy for each additional ``epoch`` in which it is selected.
    Adds or overwrites these columns: the source's ``weight``; the ``block`` with its ``release``,
    ``deadline`` and ``slot``; ``position``, the read order; and ``selected``, whether the slot
    falls before the end of the mixture. For a zero-weight source, the scheduling columns are null
    and no rows are selected.

    A null source is treated as its own source. Text, whether null, empty or long, is only used as
    a tiebreaker for equal or null ids. Duplicate rows each get their own position. Empty input
    returns no rows.
    """
    if block_docs < 1 or epochs < 1:
        raise ValueError("block_docs and epochs must be at least 1")
    spark, rows = docs.sparkSession, InputRows(docs)
    others_weight = 0
    if isinstance(target_weights, MixtureWeights):
        others_weight = target_weights.others
        target_weights = create_local_df(
            spark, target_weights.weights.items(), "source string, weight double"
        )
    weights_df = target_weights.select(
        _source_key(col("source")).alias("lane"), col("weight").cast("double")
    )
    keyed_df = rows.frame.withColumn("lane", _source_key(rows["source"]))
    if others_weight:
        keyed_df, weights_df = _with_other_sources(keyed_df, weights_df, others_weight)
    hashed_df = keyed_df.withColumns(
        {"draw": xxhash64(lit(seed), rows["doc_id"]), "tie": xxhash64(rows["text"])}
    )
    sizes_df = hashed_df.groupBy("lane").agg(count("*").alias("size"))
    lane_stats_df = materialize(sizes_df.join(weights_df.filter("weight > 0"), "lane"))
    total_weight = lane_stats_df.agg(F.sum("weight")).first()[0] or 1
    n_blocks = expr(f"(size * {epochs} + {block_docs - 1}) div {block_docs}")
    schedule_df = schedule_blocks(
        lane_stats_df.select("lane", "weight", n_blocks.alias("blocks"))
    )

    sliced_df = assign_range_slices(hashed_df, ["lane", "draw"], DOCUMENTS_PER_SLICE)
    numbered_df = window_over_slices(
        sliced_df, ["lane"], ["draw", "tie"], number=row_number()
    )
    with_blocks_df = (
        join_lookup(numbered_df, lane_stats_df, ["lane"])
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("place", expr("epoch * size + number - 1"))
        .withColumn("block", expr(f"place div {block_docs}"))
    )
    scheduled_df = (
        join_lookup(with_blocks_df, schedule_df, ["lane", "block"])
        .withColumns(
            {
                "weight": col("weight") / total_weight,
                "position": expr(f"slot * {block_docs} + place % {block_docs}"),
                "selected": coalesce("selected", lit(False)),
            }
        )
        .filter("selected OR epoch = 0")
    )
    return rows.with_results(scheduled_df, *OUTPUT_COLUMNS)


def _source_key(source: Column) -> Column:
    return coalesce(concat(lit(NAMED_LANE), source.cast("string")), lit(NULL_LANE))


def _with_other_sources(
    df: DataFrame, weights_df: DataFrame, others_weight: float
) -> tuple[DataFrame, DataFrame]:
    """Map unlisted sources to one catch-all lane and return the updated rows and weights."""
    lane = when(isnull("weight"), OTHERS_LANE).otherwise(col("lane"))
    others_df = create_local_df(
        df.sparkSession, [(OTHERS_LANE, others_weight)], "lane string, weight double"
    )
    remapped_df = df.join(broadcast(weights_df), "lane", "left").withColumn(
        "lane", lane
    )
    return remapped_df.drop("weight"), weights_df.unionByName(others_df)
