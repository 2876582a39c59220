"""Helpers for passing input columns through an operator, splitting by size and skew-safe joins."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, octet_length, xxhash64

from footfall.operators.ordering import window_over_groups, exclusive_cumsum
from footfall.runtime import materialize

# Document rows are about 100 times wider than the rows that window slices usually hold.
DOCUMENTS_PER_SLICE = 25_000


class InputRows:
    """Wraps an input DataFrame, aliasing its columns to avoid collisions with intermediate ones."""

    def __init__(self, df: DataFrame) -> None:
        self._names = {f"_input_{i}": name for i, name in enumerate(df.columns)}
        self.frame = df.toDF(*self._names)

    def __getitem__(self, name: str) -> Column:
        """Return the first input column with this name."""
        return col(self._private(name))

    def changing(self, name: str, value: Column) -> DataFrame:
        """Return the input with the first column called ``name`` replaced by ``value``."""
        return self.frame.withColumn(self._private(name), value).toDF(
            *self._names.values()
        )

    def exposing(self, *names: str) -> DataFrame:
        """Return ``frame`` plus the given columns under their original names, for another operator."""
        return self.frame.withColumns({name: self[name] for name in names})

    def with_results(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the input columns under their original names, followed by the result columns.

        A result column replaces any input column of the same name.
        """
        passthrough_cols = [
            col(internal_name).alias(original_name)
            for internal_name, original_name in self._names.items()
            if original_name.lower() not in result_cols
        ]
        return df.select(*passthrough_cols, *result_cols)

    def _private(self, name: str) -> str:
        for internal_name, original_name in self._names.items():
            if original_name.lower() == name.lower():
                return internal_name
        raise ValueError(f"the input has no column {name}")


def split_item_blocks(items: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split items into blocks that exceed ``block_bytes`` by at most one item.

    Each block contains ``item_id``, renamed to ``item``, and ``text``.
    """
    rows = InputRows(items)
    item, text = rows["item_id"], rows["text"]
    size = octet_length(concat_ws(" ", item.cast("string"), text)) + 1
    sized_df = rows.frame.select(
        item.alias("item"), text.alias("text"), size.alias("size")
    )
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        return [sized_df]
    keyed_df = sized_df.withColumn("key", xxhash64("item", "text"))
    offsets_df = materialize(
        window_over_groups(keyed_df, [], ["key"], offset=exclusive_cumsum("size"))
    )
    block_id = floor(col("offset") / block_bytes)
    return [
        offsets_df.filter(block_id == i)
        for i in range(math.ceil(total_bytes / block_bytes))
    ]


def join_group_totals(
    df: DataFrame, totals_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping key, allowing skewed keys to be split across tasks.

    Adaptive query execution splits a skewed key only if both sides are read directly from a
    shuffle. The final aggregation would run in the join's own stage, so it is materialised first.
    """
    return df.join(materialize(totals_df), on, how)
