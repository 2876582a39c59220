"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re
from functools import partial

import pytest

from footfall.operators import activity, session_stats
from footfall.queries.catalog import discover_queries
from footfall.sources.inputs import read_sessions

QUERIES = discover_queries()
# HotSpot does not JIT-compile methods above this bytecode size, however often they run.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain_query(name):
        QUERIES[name](spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    [
        "device_crosstabs",
        "flatten_feed_cells",
        "json_leaf_census",
        "revenue_by_category",
        "revenue_rank_curve",
        "time_series_folds",
    ],
)
def test_plan_has_no_unscalable_operators(plan_of, name):
    unscalable_ops = ["SinglePartition", "CartesianProduct", "NestedLoop", "EvalPython"]
    unscalable_ops += ["collect_list(", "percentile(", "median("]
    plan = plan_of(name)
    assert [op for op in unscalable_ops if op in plan] == []


@pytest.mark.parametrize("name", ["loyal_visitor_timelines"])
def test_visitor_windows_are_partitioned_by_slice(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize(
    "block",
    [
        session_stats.calendar_features,
        partial(activity.activity_windows, direction=activity.DIRECTIONS),
    ],
)
def test_wide_block_codegen_stays_within_jit_method_limit(
    spark, small_data, settings, capsys, block
):
    settings("spark.sql.adaptive.enabled", "false")
    block(read_sessions(spark, small_data)).explain("codegen")
    session_projection_pattern = r"maxMethodCodeSize:(\d+).*\n.*Project \[session_key#"
    method_sizes = re.findall(session_projection_pattern, capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
