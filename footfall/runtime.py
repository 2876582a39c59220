"""Utilities for Spark session setup, shared storage and checkpointing to truncate lineage."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import RDD, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Minimum split size Spark uses when reading files.
MIN_SPLIT_BYTES = 4 * 2**20
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Feature blocks have one sorted file per bucket, so their joins can also skip the sort.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Recording the Python call site of every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs, which also run on any other session."""
    builder = SparkSession.builder.appName("footfall")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/footfall-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    _ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_rdd(rdd: RDD) -> RDD:
    """Eagerly checkpoint an RDD, preserving its partitioner. Call before any job uses the RDD."""
    _ensure_checkpoint_dir(SparkSession.active())
    rdd.checkpoint()
    rdd.count()
    return rdd


def memoize_per_frame(
    transform: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame], DataFrame]:
    """Memoize ``transform`` per DataFrame, materializing each result on first use. Thread-safe."""
    lock = threading.Lock()
    cached_transform = cache(lambda df: materialize(transform(df)))

    def wrapper(df: DataFrame) -> DataFrame:
        with lock:
            return cached_transform(df)

    return wrapper


def get_task_slots(spark: SparkSession) -> int:
    """Return the task count that saturates the cluster, even before all executors have started."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def get_task_memory_mb(spark: SparkSession) -> int:
    """Return the heap memory per concurrent task, in MiB."""
    sc = spark.sparkContext
    if _is_local_mode(spark):
        heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
        return heap_bytes // 2**20 // sc.defaultParallelism
    return sc._jsc.sc().executorMemory() // int(
        spark.conf.get("spark.executor.cores", "1")
    )


def spread(df: DataFrame) -> DataFrame:
    """Ensure a scanned or materialized DataFrame has a partition per core before a fan-out.

    Spark sizes tasks by input bytes, not by output rows. A DataFrame that already has enough
    partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition like ``spread``, using the optimizer's size estimate to avoid running a job."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * MIN_SPLIT_BYTES
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which tends to overestimate joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to independent items as concurrent Spark jobs, preserving result order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with exact size statistics for the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _ensure_checkpoint_dir(spark: SparkSession) -> None:
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
