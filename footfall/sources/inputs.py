"""Input table readers, and fingerprints for detecting stale outputs."""

import hashlib
import json
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from footfall.sources.bucketing import Bucketing


@dataclass(frozen=True)
class Table:
    """A DataFrame, its build metadata, and a fingerprint for detecting possible data changes."""

    frame: DataFrame
    fingerprint: str
    notes: dict[str, Any] = field(default_factory=dict)
    bucketing: Bucketing | None = None


def compute_fingerprint(*values: Any) -> str:
    """Return a short hash of JSON-serializable values."""
    return hashlib.sha256(json.dumps(values, sort_keys=True).encode()).hexdigest()[:32]


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and mtime of every file under ``paths`` without reading its contents."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return compute_fingerprint(*files_df.agg(count("*"), digest).first())


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(_get_input_path(data_dir, name))


def read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flattened sessions table."""
    return read_input(spark, data_dir, "web_sessions")


@dataclass
class Inputs:
    """A job's input tables, lazily loaded and fingerprinted on first access."""

    spark: SparkSession
    data_dir: str
    tables: dict[str, Table] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Table:
        if name not in self.tables:
            self.tables[name] = Table(
                read_input(self.spark, self.data_dir, name),
                fingerprint_files(self.spark, _get_input_path(self.data_dir, name)),
            )
        return self.tables[name]

    def replacing(self, **overrides: Table) -> "Inputs":
        """Return a copy with some tables overridden, e.g. by the output of an upstream stage."""
        return Inputs(self.spark, self.data_dir, {**self.tables, **overrides})


def _get_input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"
