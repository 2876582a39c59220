"""Verify that sketch estimates are within their error bounds of the exact results."""

import math

import pytest
from pyspark.sql.functions import col, expr, lit, when

from footfall.profiling import sketches
from footfall.queries import estimates
from footfall.queries.shared_sql import UTC_TIMESTAMP, build_unpivot_sql
from footfall.schema import CATEGORY_COLUMNS, CHANNEL_AND_DEVICE_COLUMNS
from tests import shop
from tests.comparing import assert_same_table, index_by_key, run_sql


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, sorted_values, quantile):
    n = len(sorted_values)
    low = max(1, math.floor((quantile - 0.01) * n))
    high = min(n, math.ceil((quantile + 0.01) * n) + 1)
    assert sorted_values[low - 1] <= estimate <= sorted_values[high - 1]


def pair_with_exact_results(result_df, data_dir, sql, *keys):
    approx = index_by_key(result_df, *keys)
    exact = index_by_key(run_sql(data_dir, sql), *keys)
    assert approx.keys() == exact.keys()
    return [(approx[group], exact[group]) for group in exact]


def test_distinct_estimates_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT split, period, column_name, count(level) AS filled, count(DISTINCT level) AS exact
        FROM (
            SELECT *, unnest(['all', strftime({UTC_TIMESTAMP}, '%Y-%m')]) AS period
            FROM {build_unpivot_sql(["visitor_id", "session_id", *CATEGORY_COLUMNS])}
        ) GROUP BY ALL
    """
    result_df = estimates.approx_cardinality_report(spark, data_dir)
    for actual, expected in pair_with_exact_results(
        result_df, data_dir, sql, "split", "period", "column_name"
    ):
        assert actual["filled_rows"] == expected["filled"]
        assert actual["distinct_estimate"] == pytest.approx(expected["exact"], rel=0.05)


def test_distinct_estimates_above_sketch_size_ignore_duplicates_and_partitioning(spark):
    sessions_df = spark.range(150_000).selectExpr(
        "'train' AS split",
        f"{shop.START_TIMESTAMP} + id * 30 AS visit_start_time",
        "string(id % 100000) AS many",
        "'' AS blank",
        "string(NULL) AS nothing",
    )
    columns = ["many", "blank", "nothing"]
    report = sketches.approx_cardinality(sessions_df, columns).toArrow()
    report_by_key = index_by_key(report, "period", "column_name")
    actual = [report_by_key["all", column]["distinct_estimate"] for column in columns]
    assert actual == [pytest.approx(100_000, rel=0.03), 1, 0]

    duplicated_df = sessions_df.unionAll(sessions_df.sample(0.5, seed=1)).repartition(5)
    recomputed_df = sketches.approx_cardinality(duplicated_df, columns).drop(
        "filled_rows"
    )
    assert_same_table(recomputed_df, report.drop_columns("filled_rows"))


def test_revenue_quartiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT column_name, level, list_sort(list(transaction_revenue)) AS ascending
        FROM {build_unpivot_sql(CHANNEL_AND_DEVICE_COLUMNS)}
        WHERE level IS NOT NULL AND transaction_revenue > 0 GROUP BY ALL
    """
    result_df = estimates.approx_revenue_quartiles(spark, data_dir)
    for actual, expected in pair_with_exact_results(
        result_df, data_dir, sql, "column_name", "level"
    ):
        assert actual["sessions"] == len(expected["ascending"])
        assert actual["q1"] <= actual["median"] <= actual["q3"]
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_near_rank(actual[name], expected["ascending"], quantile)


def test_frequent_levels_match_exact_results(spark, data_dir):
    sql = f"""
        SELECT split, column_name, level,
            CAST(sum(count(*)) OVER (PARTITION BY split, column_name) AS BIGINT) AS split_sessions,
            count(*) AS sessions_estimate
        FROM {build_unpivot_sql(estimates.LONG_TAILED_COLUMNS)} GROUP BY split, column_name, level
        QUALIFY level IS NOT NULL AND 100 * sessions_estimate >= split_sessions
    """
    assert_same_table(
        estimates.approx_frequent_levels(spark, data_dir), run_sql(data_dir, sql)
    )


@pytest.mark.parametrize("is_frequent", ["id < 500", "id >= 49500", "id % 100 = 0"])
def test_detects_level_at_frequency_threshold_among_many_rare_levels(
    spark, is_frequent
):
    level = when(expr(is_frequent), "frequent").otherwise(col("id").cast("string"))
    sessions_df = spark.range(50_000).select(
        lit("test").alias("split"), level.alias("x")
    )
    actual = sketches.find_frequent_levels(sessions_df, ["x"]).collect()
    assert actual == [("test", "x", "frequent", 50_000, 500)]
