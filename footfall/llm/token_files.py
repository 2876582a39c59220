"""Store token ids as Parquet list columns, laid out for selective reads.

An output directory contains two tables. ``tokens`` has one row per document and is globally sorted
across files in file name order, by ``doc_id`` unless another sort column is given. Row-group
statistics and page indexes then prune a document lookup to a few pages, and reading only counts or
metadata skips the list column. ``parts`` is written last and stores each file's global token
offset, which also allows reading any range of tokens.
"""

import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, least, lit, xxhash64
from pyspark.sql.types import StructType

from footfall.llm.batches import (
    broadcast_with_code,
    chunk_slices,
    limit_arrow_batch_size,
    to_list_array,
)
from footfall.llm.encoding import Encoder
from footfall.llm.rows import InputRows
from footfall.operators.joins import join_lookup

ENCODE_CHUNK_BYTES = 3 * 2**20
STORED_TOKENS_SCHEMA = "part int, offset bigint, n_tokens bigint, token_ids array<int>"
RESERVED_COLUMNS = (
    "doc_id",
    "text",
    "part",
    "offset",
    "start",
    "first_token",
    "n_tokens",
    "token_ids",
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and size settings. Row groups and pages end at the first limit reached.

    ``dictionary`` bit-packs ids to the width needed for the vocabulary in use. ``delta`` bit-packs
    their differences and needs no dictionary page, which suits single-document reads.
    """

    encoding: str = "dictionary"
    compression: str = "zstd"
    row_group_bytes: int = 32 * 2**20
    row_group_rows: int = 20_000
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be dictionary or delta")
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#offset": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.block.row.count.limit": self.row_group_rows,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    metadata: Sequence[str] = (),
    order: str = "doc_id",
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize each text, append ``end_id`` and write the token ids to an unused directory.

    ``metadata`` lists columns to store alongside the ids; other columns are ignored, whatever their
    names. A null or empty text is stored as just ``end_id``, and long texts are not truncated. Rows
    are sorted by the ``order`` column, nulls first, and then by a hash of the text. Duplicate rows
    are kept. An empty corpus produces empty tables.
    """
    if conflicts := [name for name in metadata if name.lower() in RESERVED_COLUMNS]:
        raise ValueError(f"metadata cannot be called {', '.join(conflicts)}")
    spark = docs.sparkSession
    rows = InputRows(limit_arrow_batch_size(docs))
    encoder = broadcast_with_code(spark, Encoder(tokenizer_file))
    sorted_docs = (
        rows.frame.repartitionByRange(rows[order], xxhash64(rows["text"]))
        .sortWithinPartitions(rows[order], xxhash64(rows["text"]))
        .select(*[rows[name].alias(name) for name in ("doc_id", *metadata, "text")])
    )
    schema = StructType(
        [*sorted_docs.drop("text").schema, *StructType.fromDDL(STORED_TOKENS_SCHEMA)]
    )
    encoded = sorted_docs.mapInArrow(
        lambda batches: _encode_batches(batches, encoder.value, end_id), schema
    )
    encoded.write.options(**layout.options()).parquet(f"{path}/tokens")

    # The unpartitioned window is safe because it processes only one row per file.
    totals = (
        spark.read.parquet(f"{path}/tokens")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    running_total = F.sum("n").over(Window.orderBy("part"))
    parts = totals.select(
        "part",
        (running_total - col("n")).alias("first_token"),
        running_total.alias("end"),
    )
    parts.write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, metadata, ``n_tokens``, ``token_ids`` and the global offset ``start``."""
    return _with_global_offsets(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/parts")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Like ``read_token_files``, but clip documents to the global token range ``[start, stop)``."""
    parts = spark.read.parquet(f"{path}/parts").filter(
        f"first_token < {stop} AND end > {start}"
    )
    first_part, last_part, last_part_start = parts.agg(
        F.min("part"), F.max("part"), F.max("first_token")
    ).first()
    tokens = spark.read.parquet(f"{path}/tokens").filter(
        col("part").between(first_part, last_part)
        & ((col("part") < last_part) | (col("offset") < stop - (last_part_start or 0)))
    )
    slice_start = greatest("start", lit(start))
    slice_length = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
    ids = F.slice(
        "token_ids",
        (slice_start - col("start") + 1).cast("int"),
        slice_length.cast("int"),
    )
    clipped_columns = {"token_ids": ids, "n_tokens": slice_length, "start": slice_start}
    return (
        _with_global_offsets(tokens, parts)
        .filter(slice_length > 0)
        .withColumns(clipped_columns)
    )


def ids_checksum(token_ids: Column | str) -> Column:
    """Compute the CRC-32 of a list of token ids encoded as little-endian 32-bit integers."""

    def checksums(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.to_numpy().astype("<u4", copy=False)
        ids_per_row = np.split(ids, id_lists.offsets.to_numpy())[1:-1]
        return pa.array([zlib.crc32(row_ids) for row_ids in ids_per_row], pa.int64())

    return arrow_udf(checksums, "bigint")(token_ids)


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    # A task has only one core, and each extra tokenizer thread would hold its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        for chunk in chunk_slices(batch["text"], ENCODE_CHUNK_BYTES):
            id_lists = encoder.encode(batch["text"][chunk])
            raw_offsets = id_lists.offsets.to_numpy()
            ids = np.insert(id_lists.values.to_numpy(), raw_offsets[1:], end_id)
            offsets = raw_offsets + np.arange(len(raw_offsets))
            yield (
                batch[chunk]
                .drop_columns("text")
                .append_column(
                    "part", pa.array(np.full(len(id_lists), partition_id, np.int32))
                )
                .append_column("offset", pa.array(tokens_written + offsets[:-1]))
                .append_column("n_tokens", pa.array(np.diff(offsets)))
                .append_column("token_ids", to_list_array(ids, offsets))
            )
            tokens_written += len(ids)
    pa.default_memory_pool().release_unused()


def _with_global_offsets(tokens: DataFrame, parts: DataFrame) -> DataFrame:
    joined = join_lookup(tokens, parts.select("part", "first_token"), ["part"])
    return joined.withColumn("start", col("first_token") + col("offset")).drop(
        "part", "offset", "first_token"
    )
