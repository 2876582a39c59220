"""Detect and prune redundant columns."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.types import IntegralType

from footfall.functions.sql import column_list_sql, quoted
from footfall.operators.reshape import aggregate_per_column
from footfall.schema import SPLITS

PROBE_ROW_COUNT = 500


def prune_names(
    names: Iterable[str], exact: Sequence[str] = (), containing: Sequence[str] = ()
) -> list[str]:
    """Filter out names that are listed in ``exact`` or include a substring from ``containing``."""
    return [
        name
        for name in names
        if name not in exact and not any(substring in name for substring in containing)
    ]


def find_constant_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find the columns with exactly one distinct non-null value in each split.

    Columns that already vary in the first rows of both splits cannot be constant and are excluded
    from the full scan. The rest have low cardinality, so grouping by them leaves few rows.
    """
    samples = [
        df.filter(col("split") == split).select(*columns).take(PROBE_ROW_COUNT)
        for split in SPLITS
    ]
    candidates = [
        column
        for index, column in enumerate(columns)
        if any(
            sample and len({row[index] for row in sample} - {None}) < 2
            for sample in samples
        )
    ] or columns[:1]
    stats_df = aggregate_per_column(
        df.groupBy("split", *candidates).agg(count("*").alias("_rows")),
        candidates,
        ["split"],
        constant_value="if(min({x}) = max({x}), CAST(min({x}) AS STRING), NULL)",
        null_rows="sum(if({x} IS NULL, _rows, 0))",
    )
    return stats_df.filter(isnotnull("constant_value"))


def find_duplicate_columns(
    df: DataFrame, columns: Sequence[str], key_columns: Sequence[str]
) -> dict[str, str]:
    """Map each duplicate column to the first column that equals it in every row.

    Only columns of the same type are compared, with all integer widths treated as one type. A
    column containing nulls never matches. One pass computes a checksum of each column's values and
    row keys. Only columns with equal checksums are then compared row by row, which avoids comparing
    every pair.
    """
    if not columns:
        return {}
    column_types = {}
    for column in columns:
        data_type = df.schema[column].dataType
        column_types[column] = (
            "bigint"
            if isinstance(data_type, IntegralType)
            else data_type.simpleString()
        )
    checksums = (
        df.selectExpr("*", f"xxhash64({column_list_sql(key_columns)}) AS _row")
        .selectExpr(
            *[
                f"if(count({quoted(column)}) = count(*), "
                f"bit_xor(xxhash64(_row, CAST({quoted(column)} AS {data_type}))), NULL)"
                for column, data_type in column_types.items()
            ]
        )
        .first()
    )
    columns_by_checksum = defaultdict(list)
    for (column, data_type), checksum in zip(
        column_types.items(), checksums, strict=True
    ):
        if checksum is not None:
            columns_by_checksum[data_type, checksum].append(column)

    duplicates, groups = {}, list(columns_by_checksum.values())
    while candidate_pairs := [
        (candidate, group[0]) for group in groups for candidate in group[1:]
    ]:
        matches = df.selectExpr(
            *[f"every({quoted(a)} = {quoted(b)})" for a, b in candidate_pairs]
        ).first()
        duplicates.update(
            pair
            for pair, is_equal in zip(candidate_pairs, matches, strict=True)
            if is_equal
        )
        groups = [
            [column for column in group[1:] if column not in duplicates]
            for group in groups
        ]
    return {column: duplicates[column] for column in columns if column in duplicates}
