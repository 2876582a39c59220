"""Skew-aware joins to lookup tables that may be too large to broadcast."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, isnull, lit, struct
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from footfall.functions.sql import quoted
from footfall.runtime import materialize, get_task_slots
from footfall.sources.bucketing import Bucketing

BROADCAST_BYTES_SETTING = "spark.footfall.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Fraction of rows sampled to detect hot keys. It affects performance only, never the result.
BUSY_KEY_SAMPLE = 0.01
# Approximate number of values (rows times columns, both sides) sorted per shuffle join task.
VALUES_PER_TASK = 6_000_000


def broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum estimated size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


class Lookup:
    """A lookup table with one row per join key, materialized and sized once for reuse in joins.

    A table within the broadcast budget is broadcast in full. Otherwise only the entries for hot
    keys are broadcast, and the remaining rows use a shuffle join that is no longer skewed. Its
    partition count scales with the row count. All joins are null-safe.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]) -> None:
        self._on = list(on)
        self.table = materialize(table)
        self._budget = broadcast_budget(table.sparkSession)
        value_columns = [name for name in table.columns if name not in self._on]
        self._entries, total_bytes, self._value_bytes = self.table.agg(
            count("*"),
            F.sum(_estimate_row_bytes(table, table.columns)),
            F.max(_estimate_row_bytes(table, value_columns)),
        ).first()
        self.is_broadcast = (total_bytes or 0) <= self._budget

    def attach(self, df: DataFrame, layout: Bucketing | None = None) -> DataFrame:
        """Left join the lookup's value columns to ``df``; they are null for unmatched keys.

        If ``df`` is partitioned by ``layout``, rows shuffled by the join are repartitioned to it.
        """
        on = self._on
        if self.is_broadcast:
            return null_safe_join(df, broadcast(self.table), on, "left")
        sampled_df = df.select(*on).sample(fraction=BUSY_KEY_SAMPLE, seed=0)
        counts = materialize(sampled_df.groupBy(*on).agg(count("*").alias("_rows")))
        total = counts.agg(F.sum("_rows")).first()[0] or 1
        hot_keys_df = broadcast(self._busy_keys(counts, total))
        hot_lookup_df = broadcast(
            null_safe_join(self.table, hot_keys_df, on, "left_semi")
        )
        hot_rows_df = null_safe_join(df, hot_keys_df, on, "left_semi")
        remaining_df = null_safe_join(df, hot_keys_df, on, "left_anti")
        shuffled_df = self._shuffle_join(remaining_df, total / BUSY_KEY_SAMPLE)
        return null_safe_join(hot_rows_df, hot_lookup_df, on, "left").unionByName(
            layout.partition(shuffled_df) if layout else shuffled_df
        )

    def _shuffle_join(self, df: DataFrame, estimated_rows: float) -> DataFrame:
        on, table = self._on, self.table
        num_values = estimated_rows * len(df.columns) + self._entries * len(
            table.columns
        )
        if num_values <= VALUES_PER_TASK:
            return null_safe_join(df, table.hint("merge"), on, "left")
        num_partitions = max(
            math.ceil(num_values / VALUES_PER_TASK), get_task_slots(df.sparkSession)
        )
        # A null-safe join would reshuffle both sides. Use a struct key, whose nulls compare equal.
        key_columns = list(map(quoted, on))
        key_schema = (
            df.select(*key_columns)
            .union(table.select(*key_columns))
            .schema.toNullable()
        )
        join_key = struct(*key_columns).cast(key_schema)
        lookup_df = (
            table.withColumn("_right_key", join_key)
            .drop(*on)
            .repartition(num_partitions, "_right_key")
        )
        join_condition = join_key == col("_right_key")
        joined_df = df.repartition(num_partitions, join_key).join(
            lookup_df.hint("merge"), join_condition, "left"
        )
        return joined_df.drop("_right_key")

    def _busy_keys(self, counts: DataFrame, total: int) -> DataFrame:
        """Return hot keys, whose share of the rows is at least their entry's share of the budget.

        Row shares sum to 1, so the selected entries cannot exceed the broadcast budget in total.
        """
        entry_bytes = _estimate_row_bytes(counts, self._on) + self._value_bytes
        return counts.filter(col("_rows") * (self._budget / total) >= entry_bytes).drop(
            "_rows"
        )


def join_lookup(df: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join to a table with one row per key; see ``Lookup``."""
    return Lookup(table, on).attach(df)


def filter_by_membership(
    df: DataFrame, keys: DataFrame, *, negate: bool = False
) -> DataFrame:
    """Keep rows whose key is in ``keys`` (semi join), or is not if ``negate`` (anti join)."""
    flagged_df = join_lookup(
        df, keys.distinct().withColumn("_member", lit(True)), keys.columns
    )
    return flagged_df.filter(isnull("_member") if negate else "_member").drop("_member")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Equi-join with null matching null, keeping the key columns of the left side."""
    right_aliases = {name: f"_right_{name}" for name in on}
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in right_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_aliases), expr(join_condition), how
    )
    return joined_df.drop(*right_aliases.values())


def _estimate_row_bytes(df: DataFrame, columns: Sequence[str]) -> Column:
    """Estimate the bytes per row that ``columns`` occupy in a broadcast table."""
    size_exprs = ["16L"]
    for name in columns:
        data_type = df.schema[name].dataType
        column = quoted(name)
        if isinstance(data_type, AtomicType) and not isinstance(
            data_type, StringType | BinaryType
        ):
            size_exprs.append("8")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(f"24 + 8 * coalesce(array_size({column}), 0)")
        else:
            size_exprs.append(
                f"16 + coalesce(octet_length(CAST({column} AS STRING)), 0)"
            )
    return expr(" + ".join(size_exprs))
