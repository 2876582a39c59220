"""Tests for lookup joins above and below the broadcast threshold."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from footfall.operators.joins import (
    BROADCAST_BYTES_SETTING,
    Lookup,
    filter_by_membership,
)
from tests.comparing import assert_same_table


@pytest.fixture
def rows(spark):
    """Return rows whose join keys are 25% each hot, null, hot but unmatched, and unique."""
    key_expr = "CASE id % 4 WHEN 0 THEN '1' WHEN 1 THEN NULL WHEN 2 THEN 'absent' ELSE string(id) END"
    return spark.range(20_000).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def table(spark):
    return spark.range(10_000).selectExpr(
        "nullif(string(id), '0') AS key", "id + 1 AS value"
    )


@pytest.mark.parametrize(
    ("budget", "is_broadcast"), [(10**7, True), (2_000, False), (0, False)]
)
def test_all_join_strategies_match_null_safe_left_join(
    rows, table, settings, budget, is_broadcast
):
    settings(BROADCAST_BYTES_SETTING, budget)
    lookup = Lookup(table, ["key"])
    expected_df = rows.join(table, rows.key.eqNullSafe(table.key), "left").drop(
        table.key
    )
    assert lookup.is_broadcast == is_broadcast
    assert_same_table(lookup.attach(rows), expected_df)


def test_hot_keys_do_not_cause_partition_skew(rows, table, settings):
    settings(BROADCAST_BYTES_SETTING, 2_000)
    settings("spark.sql.adaptive.enabled", "false")
    joined_df = Lookup(table, ["key"]).attach(rows.repartition(16, "id"))
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.sum("value")
    )
    assert max(row.rows for row in partition_sizes_df.collect()) < 20_000 / 10


def test_key_length_counts_toward_broadcast_threshold(spark, settings):
    settings(BROADCAST_BYTES_SETTING, 2_000)
    assert Lookup(spark.range(5).selectExpr("string(id) AS key"), ["key"]).is_broadcast
    assert not Lookup(
        spark.range(5).selectExpr("repeat(id, 500) AS key"), ["key"]
    ).is_broadcast


def test_filter_by_membership_splits_rows_without_duplicating_them(spark, rows):
    keys_df = spark.createDataFrame(
        [("1",), ("1",), (None,), ("unused",)], "key string"
    )
    assert filter_by_membership(rows, keys_df).count() == 10_000
    unmatched_df = filter_by_membership(rows, keys_df, negate=True)
    assert_same_table(unmatched_df, rows.filter("id % 4 >= 2"))
