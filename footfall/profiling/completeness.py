"""Completeness profiling: null counts, placeholder rates and nullity correlation."""

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from footfall.functions.measures import is_test, is_train
from footfall.functions.sql import nested_literal, quoted
from footfall.operators.reshape import unpivot_levels, aggregate_per_column
from footfall.schema import PLACEHOLDERS

# Totals columns that are 1 when set and null otherwise.
MARKER_FLAGS = ("bounces", "new_visits")


def missing_report(sessions: DataFrame) -> DataFrame:
    """Report the null count and percentage per split for each column that contains nulls."""
    counts = aggregate_per_column(
        sessions,
        sessions.columns,
        ["split"],
        nulls="count(*) - count({x})",
        sessions="count(*)",
    )
    agg_exprs = []
    for split, in_split in {"train": is_train(), "test": is_test()}.items():
        null_count = when(in_split, col("nulls"))
        agg_exprs += [
            zeroifnull(F.max(null_count)).alias(f"{split}_nulls"),
            F.max(100 * null_count / col("sessions")).alias(f"{split}_percent"),
        ]
    return (
        counts.groupBy("column_name")
        .agg(*agg_exprs)
        .filter("train_nulls + test_nulls > 0")
    )


def find_single_split_columns(sessions: DataFrame) -> DataFrame:
    """Find columns populated in only one split. A model cannot generalize from these."""
    return (
        aggregate_per_column(
            sessions, sessions.columns, ["split"], filled_rows="count({x})"
        )
        .filter("filled_rows > 0")
        .groupBy("column_name")
        .agg(
            F.max("split").alias("only_in"),
            F.sum("filled_rows").alias("filled_rows"),
            count("*").alias("splits"),
        )
        .filter("splits = 1")
        .drop("splits")
    )


def compute_nullity_correlation(sessions: DataFrame) -> DataFrame:
    """Compute the pairwise Pearson nullity correlation of partially null columns, per split.

    Sessions are aggregated by null pattern first, so only the patterns fan out to column pairs.
    """
    columns = sorted(sessions.columns)
    null_pattern = expr(
        f"array({', '.join(f'{quoted(column)} IS NULL' for column in columns)})"
    )
    column_pairs = [{"a": a, "b": b} for a, b in combinations(range(len(columns)), 2)]
    a_is_null = get("pattern", "a")
    b_is_null = get("pattern", "b")

    def count_rows(condition: Column) -> Column:
        # Use decimals: count products overflow 64 bits, and doubles risk catastrophic cancellation.
        return F.sum(when(condition, col("count")).otherwise(0)).cast("decimal(18, 0)")

    counts = (
        sessions.groupBy("split", null_pattern.alias("pattern"))
        .count()
        .select(
            "*", inline(nested_literal(column_pairs, "array<struct<a: int, b: int>>"))
        )
        .groupBy("split", "a", "b")
        .agg(
            count_rows(lit(True)).alias("n"),
            count_rows(a_is_null).alias("n_a"),
            count_rows(b_is_null).alias("n_b"),
            count_rows(a_is_null & b_is_null).alias("n_both"),
        )
        .filter("least(n_a, n_b) > 0 AND greatest(n_a, n_b) < n")
    )
    pearson = expr(
        "(n * n_both - n_a * n_b) / sqrt(n_a * (n - n_a)) / sqrt(n_b * (n - n_b))"
    )
    column_names = nested_literal(columns, "array<string>")
    return counts.select(
        "split",
        get(column_names, "a").alias("column_a"),
        get(column_names, "b").alias("column_b"),
        col("n_both").cast("bigint").alias("both_null"),
        greatest(least(pearson, lit(1.0)), lit(-1.0)).alias("correlation"),
    )


def compute_conditional_fill_rates(
    sessions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's fill rate, conditional on whether another column is null."""
    pattern_counts = sessions.groupBy(
        *[isnull(column).alias(column) for column in columns]
    ).count()
    pair_structs = [
        struct(
            lit(given).alias("given_column"),
            col(given).alias("given_is_null"),
            lit(other).alias("other_column"),
            col(other).alias("other_is_null"),
        )
        for given, other in permutations(columns, 2)
    ]
    non_null_count = when(col("other_is_null"), 0).otherwise(col("count"))
    return (
        pattern_counts.select("count", inline(array(*pair_structs)))
        .groupBy("given_column", "given_is_null", "other_column")
        .agg(
            F.sum("count").alias("sessions"),
            F.sum(non_null_count).alias("other_filled"),
        )
        .withColumn("filled_rate", col("other_filled") / col("sessions"))
    )


def compute_placeholder_rates(sessions: DataFrame) -> DataFrame:
    """Compute per-split rates of each placeholder by string column, and of each marker flag."""
    string_columns = [
        field.name
        for field in sessions.schema
        if isinstance(field.dataType, StringType)
    ]
    marker = col("level")
    is_flag_set = (marker == "1") & col("column_name").isin(*MARKER_FLAGS)
    split_sizes = sessions.groupBy("split").count()
    return (
        unpivot_levels(sessions, [*string_columns, *MARKER_FLAGS], ["split"])
        .filter(marker.isin(*PLACEHOLDERS) | is_flag_set)
        .groupBy("split", "column_name", marker.alias("marker"))
        .agg(count("*").alias("sessions"))
        .join(broadcast(split_sizes), "split")
        .withColumn("session_share", col("sessions") / col("count"))
        .drop("count")
    )
