"""Streaming sink tables with exactly-once micro-batch commits."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from footfall.operators.ordering import top_k_per_group
from footfall.sources import sections, versions
from footfall.sources.files import Folder

MAX_PARTS = 64


class MicroBatchTable:
    """A table that appends each micro-batch, with merge-on-read upserts if ``key`` is given.

    The manifest records the batch ID, so a batch replayed after a restart is not applied twice.
    Rows are partitioned by ``section``, a SQL expression that must be constant for each key. Once
    ``max_parts`` batches have written to a partition of a keyed table, the next batch compacts it
    into a single part. No other data is ever rewritten.
    """

    def __init__(
        self,
        output: Folder,
        key: Sequence[str] = (),
        section: str = "0",
        max_parts: int = MAX_PARTS,
    ) -> None:
        self._output = output
        self._key = list(key)
        self._section = section
        self._max_parts = max_parts

    def commit(self, batch_id: int, build_df: Callable[[], DataFrame]) -> None:
        """Write the rows returned by ``build_df``, unless this batch is already committed."""
        latest = versions.find_latest_version(self._output)
        if latest and latest.facts["batch_id"] >= batch_id:
            return
        df = build_df().withColumn("_batch_id", lit(batch_id).cast("bigint"))
        part_counts = Counter(sections.of_parts(latest) if latest and self._key else [])
        if to_compact := {
            name for name, count in part_counts.items() if count >= self._max_parts
        }:
            df = self._newest(self.all_versions(to_compact).unionByName(df))
        sections.write(
            df, self._output, self._section, replacing=to_compact, batch_id=batch_id
        )

    def exists(self) -> bool:
        return versions.find_latest_version(self._output) is not None

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._newest(versions.read_table(self._output)).drop("_batch_id")

    def all_versions(self, partitions: Collection[str]) -> DataFrame:
        """Return all rows in ``partitions``, including superseded ones, with their ``_batch_id``."""
        return sections.read(self._output, partitions)

    def matching(self, changes_df: DataFrame, range_col: str) -> DataFrame:
        """Return the current rows for the keys in ``changes_df``.

        Before the first commit, returns an empty DataFrame with the schema of ``changes_df``.

        Only partitions containing these keys are read. ``range_col`` is a numeric or date key
        column, or acts as the key for an unkeyed table. Its min/max range in each partition is
        pushed down for Parquet data skipping.
        """
        if not self.exists():
            return changes_df.limit(0)
        key = self._key or [range_col]
        by_partition = changes_df.dropna(subset=key).groupBy(
            sections.name_of(self._section)
        )
        bounds = by_partition.agg(F.min(range_col), F.max(range_col)).collect()
        predicates = [
            f"{range_col} BETWEEN '{low}' AND '{high}'" for _, low, high in bounds
        ]
        stored_df = self.all_versions({row[0] for row in bounds}).filter(
            " OR ".join(predicates) or "false"
        )
        matched_df = stored_df.join(
            changes_df.select(*key).distinct(), key, "left_semi"
        )
        return self._newest(matched_df).drop("_batch_id")

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self._key:
            return df
        return top_k_per_group(df, self._key, [desc("_batch_id")], 1, "_place").drop(
            "_place"
        )
