"""Parquet folders that are bucketed and sorted by a key, so they can be joined without a shuffle.

Spark tracks bucketing only in its catalog. Each folder is therefore registered as an external
table just long enough to write or open it, so no persistent metastore is required.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.functions.sql import column_list_sql, string_literal
from footfall.sources.files import Folder

# Each bucket is sorted and joined by a single task, and rows can have hundreds of features.
ROWS_PER_BUCKET = 125_000
# Small tables use smaller buckets to retain some parallelism.
FEW_BUCKETS, LEAST_ROWS_PER_BUCKET = 8, 12_000
# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000


class Bucketing(NamedTuple):
    """A bucket spec. Tables with the same spec store equal keys under the same bucket id."""

    key: Sequence[str]
    buckets: int

    @classmethod
    def for_rows(cls, key: Sequence[str], row_count: int) -> "Bucketing":
        """Choose the bucket spec for tables with about ``row_count`` rows and a unique key."""
        min_buckets = min(FEW_BUCKETS, math.ceil(row_count / LEAST_ROWS_PER_BUCKET))
        return cls(
            key,
            min(
                max(1, min_buckets, math.ceil(row_count / ROWS_PER_BUCKET)), MAX_BUCKETS
            ),
        )

    def partition(self, df: DataFrame) -> DataFrame:
        """Repartition by bucket, so grouping by the key and ``write`` need no further shuffle."""
        if self.buckets == 1:
            # A table this small needs no fixed partition count; let Spark choose the parallelism.
            return df.repartition(*self.key)
        return df.repartition(self.buckets, *self.key)

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write one sorted file per bucket into a new folder."""
        writer = df.repartition(self.buckets, *self.key).write
        with _temp_table_name(folder.spark) as table_name:
            bucketed_writer = writer.bucketBy(self.buckets, *self.key).sortBy(*self.key)
            bucketed_writer.saveAsTable(
                table_name, format="parquet", path=folder.absolute_path
            )

    def read(self, schema: StructType, folder: Folder) -> DataFrame:
        """Read a bucketed table created by ``write`` in this or another Spark session."""
        with _temp_table_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({column_list_sql(self.key)}) SORTED BY ({column_list_sql(self.key)}) "
                f"INTO {self.buckets} BUCKETS LOCATION {string_literal(folder.absolute_path)}"
            )
            return folder.spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    table_name = f"footfall_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
