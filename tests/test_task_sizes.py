"""Verify that wide stages scale task count with row count, shuffle no wide state and stay correct."""

import re

import pytest

from footfall.queries.catalog import discover_queries, get_reference_sql
from footfall.sources import bucketing
from tests.comparing import assert_same_table, run_sql

QUERIES = discover_queries()
MAX_ROWS_PER_TASK = 100


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(bucketing, "ROWS_PER_BUCKET", MAX_ROWS_PER_TASK)


@pytest.fixture
def checked(spark, small_data, small_tasks):
    """Return a function that runs a query with small tasks and checks it against reference SQL."""

    def run_and_validate(name):
        result_df = QUERIES[name](spark, small_data)
        assert_same_table(
            result_df, run_sql(small_data, get_reference_sql(QUERIES[name]))
        )
        return result_df

    return run_and_validate


@pytest.fixture
def plan_of(capsys):
    def get_query_plan(df):
        df.select("*").explain()
        return capsys.readouterr().out

    return get_query_plan


def get_max_rows_per_task(df):
    task_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(row_count for _, row_count in task_counts_df.collect())


def test_fold_audit_partition_count_scales_with_row_count(checked, plan_of):
    shuffle_pattern = r"hashpartitioning\(visitor_id#\d+, (\d+)\), REPARTITION_BY_NUM"
    train_partitions, augmented_partitions = map(
        int, re.findall(shuffle_pattern, plan_of(checked("fold_audit")))
    )
    assert 1 < train_partitions < augmented_partitions
