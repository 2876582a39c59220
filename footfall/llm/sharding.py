"""Cluster documents into shards on several metadata dimensions, using Hilbert-curve ordering.

Sorting by one column enables file skipping only for filters on that column. A contiguous range of
the Hilbert curve has a small bounding box in every dimension, so a filter on any can skip shards.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    col,
    count,
    expr,
    lit,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from footfall.functions.sql import nested_literal, quoted
from footfall.llm.rows import DOCUMENTS_PER_SLICE, InputRows
from footfall.operators import ordering
from footfall.runtime import materialize


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], n_shards: int, *, bits: int = 8
) -> DataFrame:
    """Sort documents by Hilbert index and split into shards whose row counts differ by at most one.

    Each of the ``dimensions`` is quantised into ``2 ** bits`` buckets of roughly equal row count,
    using exact counts. Numbers are ordered by value and other types as strings, with nulls first.

    Every row is returned with these columns, replacing any of the same name: ``curve_index``,
    ``shard`` and ``slot``, the zero-based position within the shard. Rows with the same curve
    index, however many, are ordered by ``doc_id`` (nulls first), then by a hash of the text, and
    may be split across shards. The text is only a tie-breaker, so it may be null, empty or long.
    Duplicate rows get adjacent slots. If there are fewer rows than shards, some shards are empty.
    """
    if n_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "there must be a shard, 1 to 16 bits per dimension and 1 to 63 in all"
        )
    rows = InputRows(docs)
    levels = [_level(rows, name) for name in dimensions]
    buckets = map(_quantile_bucket, levels, _quantile_cuts(rows.frame, levels, bits))

    def compute_curve_index(*axes: pa.Array) -> pa.Array:
        return pa.array(hilbert_index([axis.to_numpy() for axis in axes], bits))

    indexed_df = rows.frame.withColumns(
        {
            "curve_index": arrow_udf(compute_curve_index, "bigint")(*buckets),
            "id": rows["doc_id"],
            "tie": xxhash64(rows["text"]),
        }
    )
    sliced_df = ordering.assign_range_slices(
        indexed_df, ["curve_index", "id"], DOCUMENTS_PER_SLICE
    )
    sort_cols = ["curve_index", "id", "tie"]
    n_rows = max(docs.count(), 1)
    sharded_df = (
        ordering.window_over_slices(
            sliced_df, [], sort_cols, number=ordering.row_number()
        )
        .withColumn("shard", expr(f"int((number - 1) * {n_shards}L div {n_rows})"))
        .withColumn(
            "slot",
            expr(f"number - 1 - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}"),
        )
    )
    return rows.with_results(sharded_df, "curve_index", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write rows to ``rows/shard=N`` and per-shard min/max stats to ``bounds``, under a new path."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(f"{path}/rows", compression="zstd")
    min_max_aggs = [
        struct(
            F.min(quoted(name)).alias("min"), F.max(quoted(name)).alias("max")
        ).alias(name)
        for name in dimensions
    ]
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{path}/rows"
    )
    written_df.groupBy("shard").agg(*min_max_aggs).write.parquet(f"{path}/bounds")
    # Store the schema separately, since an empty table has no shard files to infer it from.
    written_df.limit(0).write.parquet(f"{path}/columns")


def read_shards(spark: SparkSession, path: str, **ranges: tuple) -> DataFrame:
    """Read rows within inclusive ``dimension=(low, high)`` ranges, pruning non-overlapping shards."""
    df = spark.read.schema(spark.read.parquet(f"{path}/columns").schema).parquet(
        f"{path}/rows"
    )
    if not ranges:
        return df
    for name, (low, high) in ranges.items():
        df = df.filter(col(quoted(name)).between(low, high))
    return df.filter(col("shard").isin(find_overlapping_shards(spark, path, **ranges)))


def find_overlapping_shards(
    spark: SparkSession, path: str, **ranges: tuple
) -> list[int]:
    """Return the shards whose bounds overlap all the inclusive ``dimension=(low, high)`` ranges."""
    bounds_df = spark.read.parquet(f"{path}/bounds")
    for name, (low, high) in ranges.items():
        stats = col(quoted(name))
        bounds_df = bounds_df.filter((stats["max"] >= low) & (stats["min"] <= high))
    return sorted(row.shard for row in bounds_df.select("shard").collect())


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each point's Hilbert index, per Skilling's "Programming the Hilbert curve" (2004)."""
    axes = [axis.astype(np.int64) for axis in coordinates]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are the Gray code of the index.
    index = np.zeros_like(axes[0])
    for bit in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def _level(rows: InputRows, name: str) -> Column:
    """Convert a dimension's value to an order-preserving struct type shared by all dimensions."""
    is_numeric = isinstance(
        rows.frame.select(rows[name]).schema[0].dataType, NumericType
    )
    number, label = (rows[name], lit(None)) if is_numeric else (lit(None), rows[name])
    return struct(
        number.cast("double").alias("number"), label.cast("string").alias("label")
    )


def _quantile_bucket(level: Column, cuts: Column) -> Column:
    return array_max(F.filter(cuts, lambda cut: cut.level <= level).cell)


def _quantile_cuts(df: DataFrame, levels: Sequence[Column], bits: int) -> list[Column]:
    """Return an array literal per dimension of up to ``2 ** bits`` buckets and their lower bounds."""
    values_df = df.select(posexplode(array(*levels)).alias("axis", "level"))
    counts_df = materialize(
        values_df.groupBy("axis", "level").agg(count("*").alias("n"))
    )
    cumulative_df = ordering.window_over_groups(
        counts_df,
        ["axis"],
        ["level"],
        before=ordering.exclusive_cumsum("n"),
        total=ordering.group_sum("n"),
    )
    midpoint_bucket = expr(f"int((2 * before + n) * {2**bits}L div (2 * total))").alias(
        "cell"
    )
    cuts = [[] for _ in levels]
    for axis, bucket, level in (
        cumulative_df.groupBy("axis", midpoint_bucket).agg(F.min("level")).collect()
    ):
        cuts[axis].append({"cell": bucket, "level": level.asDict()})
    cuts_schema = (
        "array<struct<cell: int, level: struct<number: double, label: string>>>"
    )
    return [nested_literal(axis_cuts, cuts_schema) for axis_cuts in cuts]
