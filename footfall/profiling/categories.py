"""Categorical column profiling: value counts, train/test drift, conversion rates and bucketing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from footfall.functions.measures import is_test, is_train
from footfall.functions.rules import first_matching_bucket, rule_input
from footfall.functions.sql import nested_literal
from footfall.operators.buckets import RULE_SET_COLUMNS, load_rules
from footfall.operators.reshape import unpivot_levels, explode_named_values
from footfall.runtime import materialize

DEVICE_PAIRS = (
    ("browser", "device_category"),
    ("browser", "operating_system"),
    ("operating_system", "device_category"),
    ("is_mobile", "device_category"),
)
# Number of salt buckets used to parallelize zero-filling of crosstab rows.
CROSSTAB_SALT_BUCKETS = 64


def session_and_order_count_exprs() -> list[Column]:
    """Return aggregates counting all sessions and those with an order, even at zero revenue."""
    return [
        count("*").alias("sessions"),
        count("transaction_revenue").alias("revenue_sessions"),
    ]


def count_values_by_split(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count train and test sessions for each non-null level."""
    return (
        unpivot_levels(sessions, columns, ["split"])
        .groupBy("column_name", "level")
        .agg(*_split_count_exprs())
        .withColumn("in_both", least("train_sessions", "test_sessions") > 0)
    )


def split_only_levels(sessions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure drift by counting the levels exclusive to each split and their sessions."""
    split_counts = {"train": col("train_sessions"), "test": col("test_sessions")}
    is_exclusive = isnotnull("level") & (least(*split_counts.values()) == 0)
    exclusive_sessions = F.sum(when(is_exclusive, col("sessions")).otherwise(0))
    return (
        unpivot_levels(sessions, columns, ["split"], keep_nulls=True)
        .groupBy("column_name", "level")
        .agg(*_split_count_exprs())
        .select("*", explode_named_values(split_counts, "split", "sessions"))
        .filter("sessions > 0")
        .groupBy("split", "column_name")
        .agg(
            count("level").alias("levels"),
            count_if(is_exclusive).alias("only_levels"),
            exclusive_sessions.alias("only_sessions"),
            (exclusive_sessions / F.sum("sessions")).alias("only_share"),
        )
    )


def compute_conversion_by_category(
    sessions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the fraction of sessions with an order for each non-null level."""
    return (
        unpivot_levels(sessions, columns, ["transaction_revenue"])
        .groupBy("column_name", "level")
        .agg(*session_and_order_count_exprs())
        .withColumn("conversion_rate", col("revenue_sessions") / col("sessions"))
    )


def build_crosstabs(
    sessions: DataFrame, column_pairs: Sequence[tuple[str, str]] = DEVICE_PAIRS
) -> DataFrame:
    """Build long-format crosstabs of session and order counts, zero-filling empty cells.

    Sessions are aggregated first. The full grid is built from the distinct levels with a join
    salted on ``level_a``, so a large crosstab is distributed across many tasks.
    """
    pair_keys = ["column_a", "column_b"]
    cell_structs = [
        struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            col(a).cast("string").alias("level_a"),
            col(b).cast("string").alias("level_b"),
        )
        for a, b in column_pairs
    ]
    counts = materialize(
        sessions.select("transaction_revenue", inline(array(*cell_structs)))
        .dropna(subset=["level_a", "level_b"])
        .groupBy(*pair_keys, "level_a", "level_b")
        .agg(*session_and_order_count_exprs())
    )
    row_levels = counts.select(*pair_keys, "level_a").distinct()
    column_levels = counts.select(*pair_keys, "level_b").distinct()
    grid = row_levels.withColumn(
        "band", pmod(F.hash("level_a"), lit(CROSSTAB_SALT_BUCKETS))
    ).join(
        column_levels.withColumn(
            "band", explode(sequence(lit(0), lit(CROSSTAB_SALT_BUCKETS - 1)))
        ),
        [*pair_keys, "band"],
    )
    return (
        grid.drop("band")
        .join(counts, [*pair_keys, "level_a", "level_b"], "left")
        .fillna(0)
    )


def audit_category_buckets(sessions: DataFrame, category_rules: DataFrame) -> DataFrame:
    """Report the bucket assigned to each raw level. Rules run once per level, not per session."""
    rules = load_rules(category_rules)
    rule_sources = [
        {"rule_set": name, "reads": column} for name, column in RULE_SET_COLUMNS.items()
    ]
    bucket_exprs = [
        when(col("rule_set") == name, first_matching_bucket(col("text"), rules[name]))
        for name in RULE_SET_COLUMNS
    ]
    columns = sorted(set(RULE_SET_COLUMNS.values()))
    return (
        unpivot_levels(sessions, columns, ["split", "transaction_revenue"])
        .groupBy("column_name", "level")
        .agg(*_split_count_exprs(), F.max("transaction_revenue").alias("max_revenue"))
        .withColumn("text", rule_input("level"))
        .select(
            "*",
            inline(
                nested_literal(
                    rule_sources, "array<struct<rule_set: string, reads: string>>"
                )
            ),
        )
        .filter("reads = column_name")
        .select(
            "rule_set",
            "level",
            coalesce(*bucket_exprs).alias("bucket_name"),
            "train_sessions",
            "test_sessions",
            "max_revenue",
        )
    )


def _split_count_exprs() -> list[Column]:
    return [
        count_if(is_train()).alias("train_sessions"),
        count_if(is_test()).alias("test_sessions"),
    ]
