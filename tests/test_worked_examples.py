"""Verify reports and features on small datasets against hand-calculated values."""

import math

import pytest
from pyspark.sql.functions import expr

from footfall.functions import clock
from footfall.operators import activity
from footfall.profiling.traffic import build_histograms
from footfall.queries import data_quality, folds, traffic
from tests import shop
from tests.comparing import index_by_key, records
from tests.shop import DAY, START_TIMESTAMP, session


def test_box_plot_statistics(spark, tmp_path):
    amounts = [1, 20, 22, 24, 30, 90, 0, None]
    rows = [
        session(i, browser="B", transaction_revenue=amount)
        for i, amount in enumerate(amounts)
    ]
    stats_df = traffic.revenue_box_stats(spark, shop.write_tables(tmp_path, rows))
    raw_stats = index_by_key(stats_df, "scale", "column_name", "level")[
        "raw", "browser", "B"
    ]
    # Q1 is 20.5 and Q3 is 28.5, so the 1.5 * IQR outlier fences are 8.5 and 40.5.
    assert list(raw_stats.values())[3:] == [6, 20.5, 23, 28.5, 20, 30, 2]


def test_histograms(spark):
    sessions_df = shop.sessions(
        spark, [session(i, hits=n) for i, n in enumerate([1, 2, 3, 3, 9])]
    )
    bins_df = build_histograms(
        sessions_df, ["hits"], equal_bins=4, fixed_bins=2, fixed_range=(2, 4)
    )
    assert sorted(bins_df.drop("split", "measure").collect()) == [
        ("equal", 0, 1, 3, 2),
        ("equal", 1, 3, 5, 2),
        ("equal", 2, 5, 7, 0),
        ("equal", 3, 7, 9, 1),
        ("fixed", 0, 2, 3, 1),
        ("fixed", 1, 3, 4, 2),
    ]


def test_fold_audit(spark, tmp_path):
    rows = [
        session(i, visitor_id, i, transaction_revenue=i // 6)
        for i, visitor_id in enumerate("abcdefa")
    ]
    rows += [
        session(7, "g", 7, split="test", bounces=1),
        session(8, "h", 8, split="test"),
    ]
    audit_df = folds.fold_audit(spark, shop.write_tables(tmp_path, rows))
    fold_stats = {
        row[:3]: (*row[3:6], row[6] - START_TIMESTAMP, row[7] - START_TIMESTAMP)
        for row in audit_df.collect()
    }
    assert fold_stats["group", 0, "valid"] == (3, 2, 1, 0, 6)
    assert fold_stats["group", 0, "train"] == (4, 4, 0, 1, 4)
    assert fold_stats["time", 0, "train"] == (2, 2, 0, 0, 1)
    assert fold_stats["time", 4, "valid"] == (1, 1, 1, 6, 6)
    assert fold_stats["time_augmented", 4, "train"] == (7, 6, 1, 0, 6)


def test_nullity_correlation(spark, tmp_path):
    values = [("x", "x", None), ("x", None, None), (None, None, "x"), (None, None, "x")]
    rows = [session(i, city=a, metro=b, slot=c) for i, (a, b, c) in enumerate(values)]
    correlations_df = data_quality.nullity_correlation(
        spark, shop.write_tables(tmp_path, rows)
    )
    assert sorted(correlations_df.drop("split").collect()) == [
        ("city", "metro", 2, pytest.approx(1 / math.sqrt(3))),
        ("city", "slot", 0, pytest.approx(-1)),
        ("metro", "slot", 1, pytest.approx(-1 / math.sqrt(3))),
    ]


def test_activity_windows_support_custom_columns(spark):
    orders_df = spark.createDataFrame(
        [(1, "c", 0, 10), (2, "c", DAY - 1, None), (3, "c", DAY, 5), (4, "d", DAY, 7)],
        "order_id long, customer string, placed long, amount long",
    )
    result_df = activity.activity_windows(
        orders_df,
        "past",
        [1],
        measures=["amount"],
        entity="customer",
        time="placed",
        key="order_id",
    )
    assert result_df.columns == ["order_id", "count_past1_visit", "amount_sum_past1"]
    assert sorted(result_df.collect()) == [(1, 0, 0), (2, 1, 10), (3, 1, 0), (4, 0, 0)]


def test_cyclic_month_encoding(spark):
    features = clock.cyclic_features(
        expr("TIMESTAMP_NTZ '2020-04-30 12:00:00'"), ["month"]
    )
    assert records(spark.range(1).withColumns(features)) == [
        {"id": 0, "month_sin": 1, "month_cos": 0}
    ]
