"""Verify that each query with reference SQL matches the DuckDB result."""

import pytest

from footfall.queries.catalog import discover_queries, get_reference_sql
from tests import shop
from tests.comparing import assert_same_table, run_sql

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

QUERIES_WITH_LOOKUPS = [
    "fill_missing_countries",
    "localize_sessions",
    "payer_sessions",
    "repair_geography",
    "revenue_box_stats",
    "session_key_audit",
    "stream_past_activity",
    "visitor_group_folds",
]
SENSITIVE_TO_EMPTY_SPLITS = [
    "fold_audit",
    "head_per_split",
    "measure_histograms",
    "missing_report",
    "payer_share",
    "repair_geography",
    "split_only_levels",
    "time_series_folds",
]
NEARLY_EMPTY_DATASETS = {
    "nothing": [],
    "no_train": [
        shop.session(key, at=key, split="test", bounces=1) for key in range(7)
    ],
    "five_train": [shop.session(key, str(key % 2), hits=700) for key in range(5)],
}


def check(spark, data_dir, query_name):
    query = QUERIES[query_name]
    assert_same_table(
        query(spark, data_dir), run_sql(data_dir, get_reference_sql(query))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_small_dataset(spark, small_data, name):
    check(spark, small_data, name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases(spark, odd_data, name):
    check(spark, odd_data, name)


@pytest.mark.usefixtures("tiny_broadcasts")
@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_matches_sql_when_lookups_exceed_broadcast_threshold(spark, odd_data, name):
    check(spark, odd_data, name)


@pytest.mark.parametrize("case", NEARLY_EMPTY_DATASETS)
@pytest.mark.parametrize("name", SENSITIVE_TO_EMPTY_SPLITS)
def test_matches_sql_on_nearly_empty_tables(spark, tmp_path, name, case):
    check(spark, shop.write_tables(tmp_path, NEARLY_EMPTY_DATASETS[case]), name)
