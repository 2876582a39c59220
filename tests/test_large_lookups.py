"""Tests that lookups too large to broadcast give correct results with bounded partition sizes."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from footfall.operators import joins
from footfall.operators.encoders import count_encode, fit_level_counts
from footfall.sources import bucketing

pytestmark = pytest.mark.usefixtures("tiny_broadcasts")


def get_rows_and_max_partition_size(df):
    rows = df.select("*", spark_partition_id()).collect()
    return Counter(row[:-1] for row in rows), max(
        Counter(row[-1] for row in rows).values()
    )


@pytest.mark.parametrize("size", [2_000, 6_000])
def test_shuffle_join_keeps_partition_size_bounded(spark, monkeypatch, size):
    monkeypatch.setattr(joins, "VALUES_PER_TASK", 600, raising=False)
    rows = [(None if i % 3 else "web", i // 4 or None, i // 2) for i in range(size)]
    lookup = {
        (site, number): value for site, number, value in rows if (number or 0) % 5 != 1
    }
    joined_df = joins.join_lookup(
        spark.createDataFrame(rows, "site string, number int, at int").repartition(40),
        spark.createDataFrame(
            [(*key, value) for key, value in lookup.items()],
            "site string, number bigint, found int",
        ),
        ["site", "number"],
    )
    actual, max_partition_size = get_rows_and_max_partition_size(joined_df)
    assert actual == Counter((*row, lookup.get(row[:2])) for row in rows)
    assert max_partition_size <= 200


@pytest.mark.parametrize("size", [1_000, 3_000])
def test_count_encode_keeps_partition_size_bounded(spark, monkeypatch, size):
    monkeypatch.setattr(bucketing, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(joins, "VALUES_PER_TASK", 3_000, raising=False)
    columns = ["common", "rare"]
    df = spark.range(size).selectExpr(
        "id", "nullif(id % 2, 0) AS common", "id div 4 AS rare"
    )
    encoded_df = count_encode(df, fit_level_counts(df, columns), columns, "id")
    actual, max_partition_size = get_rows_and_max_partition_size(encoded_df)
    assert actual == Counter((i, size // 2, 4) for i in range(size))
    assert max_partition_size <= 150
