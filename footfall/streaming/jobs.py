"""Shared support for streaming jobs: a landing folder source, checkpointing and backfills."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from footfall.sources.files import Folder

BACKFILL_BATCHES = 3
# Late rows are never dropped, so state never expires and must be stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing folder, reading each file once."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


class StreamJob(ABC):
    """Keeps the tables in ``folder`` up to date, resuming from its checkpoint on restart."""

    output_mode = "append"

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply transformations that run inside the streaming query, such as stateful operators."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as a batch may be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every ``interval`` or, if omitted, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "progress").path)
            .foreachBatch(self.process)
            .trigger(**trigger)
        )
        # A query copies the session config at startup. Existing cluster settings take precedence.
        conf = stream_df.sparkSession.conf
        defaults = {
            name: value
            for name, value in STATE_STORE_SETTINGS.items()
            if conf.get(name, None) is None
        }
        try:
            for name, value in defaults.items():
                conf.set(name, value)
            return writer.start()
        finally:
            for name in defaults:
                conf.unset(name)

    def backfill(
        self, history_df: DataFrame, num_batches: int = BACKFILL_BATCHES
    ) -> DataFrame:
        """Backfill a new job by streaming a stored table's rows, unchanged, from landing files."""
        spark = history_df.sparkSession
        landing = self.folder / "backfill"
        rows_per_batch = math.ceil(history_df.count() / num_batches)
        history_df.write.option("maxRecordsPerFile", rows_per_batch).parquet(
            landing.path
        )
        num_files = sum(name.endswith(".parquet") for name in landing.names())
        stream_df = read_parquet_stream(
            spark, landing.path, history_df.schema, max(num_files // num_batches, 1)
        )
        self.start(stream_df).awaitTermination()
        return self.result()
