"""Tests for ranking, range-sliced windows and rolling activity on skewed data."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lag, lead, row_number, spark_partition_id

from footfall.operators import activity, ordering
from tests import shop
from tests.comparing import assert_same_rows, assert_same_table, index_by_key, records
from tests.shop import DAY


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows where a third share one key and timestamp, and some keys are null."""
    return spark.range(30_000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 0 THEN string(hash(id) % 3000) END AS key",
        "if(id % 3 = 0, 0, hash(id, 1) % 50) AS at",
        "hash(id, 2) % 100 AS value",
    )


@pytest.fixture(params=["in the plan", "in tables", "in tables too large to broadcast"])
def cuts(request, monkeypatch):
    """Configure where slice boundaries are stored. Large tables need several levels of boundaries."""
    if request.param != "in the plan":
        monkeypatch.setattr(ordering, "PLANNED_CUTS", 4)
        monkeypatch.setattr(ordering, "FAN_OUT", 4)
    if "too large" in request.param:
        request.getfixturevalue("tiny_broadcasts")


def test_row_index_is_zero_based_and_contiguous_across_partitions(skewed, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    indexed_rows = records(ordering.with_row_index(skewed, [desc("at"), "id"], "place"))
    sorted_rows = sorted(indexed_rows, key=lambda row: (-row["at"], row["id"]))
    assert [row["place"] for row in sorted_rows] == list(range(30_000))


def test_range_slices_follow_sort_order_and_split_hot_key(skewed, cuts):
    sliced_df = ordering.assign_range_slices(skewed, ["key", "at", "id"])
    slice_ids = sliced_df.orderBy("key", "at", "id").toArrow()["_slice"].to_pylist()
    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < 30_000 / 20


def test_limits_inlined_boundaries_without_changing_window_results(
    spark, skewed, monkeypatch
):
    sessions_df = shop.sessions(spark, shop.generate_edge_case_sessions())
    expected = activity.activity_windows(sessions_df, "past", [3]).toArrow()
    monkeypatch.setattr(ordering, "PLANNED_CUTS", 30)
    assert_same_table(activity.activity_windows(sessions_df, "past", [3]), expected)

    sliced_df = ordering.assign_range_slices(skewed, ["at", "id"], rows_per_slice=20)
    assert sliced_df.select("_slice").distinct().count() > 1_400
    assert (
        10 < sliced_df._jdf.queryExecution().analyzed().toString().count('"id":') < 40
    )


def test_sliced_window_functions_match_native_windows(skewed, cuts):
    ordered_window = Window.partitionBy("key").orderBy("at", "id")
    group_window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "place": row_number().over(ordered_window).cast("bigint"),
            "before": lag("at").over(ordered_window),
            "after": lead("at").over(ordered_window),
            "least": F.min("value").over(group_window),
            "total": F.sum("value").over(group_window),
            "size": count("*").over(group_window),
        }
    )
    actual_df = ordering.window_over_groups(
        skewed,
        ["key"],
        ["at", "id"],
        place=ordering.row_number(),
        before=ordering.previous_value("at"),
        after=ordering.next_value("at"),
        least=ordering.group_min("value"),
        total=ordering.group_sum("value"),
        size=ordering.group_size(),
    )
    assert_same_table(actual_df, expected_df)


def test_window_boundaries_and_timestamp_ties(spark):
    visits = [
        (1, 0, 2, 1),
        (2, 3600, 4, None),
        (3, 3600, 6, 3),
        (4, DAY, 8, 4),
        (5, 180_000, 1, 1),
    ]
    rows = [
        shop.session(key, "A", offset, hits=hits, pageviews=pageviews)
        for key, offset, hits, pageviews in visits
    ]
    sessions_df = shop.sessions(spark, [*rows, shop.session(6, "B", hits=5)])

    past = activity.activity_windows(sessions_df, "past", [1]).collect()
    assert sorted(past) == [
        (1, 0, 0, 0, 0.0),
        (2, 1, 2, 1, 1.0),
        (3, 2, 6, 1, 3.0),
        (4, 2, 10, 3, 2.5),
        (5, 0, 0, 0, 0.0),
        (6, 0, 0, 0, 0.0),
    ]
    future = activity.activity_windows(sessions_df, "future", [1]).collect()
    assert [row.count_future1_visit for row in sorted(future)] == [2, 2, 1, 0, 0, 0]
    gaps = sorted(activity.visit_gaps(sessions_df).collect())
    assert [row.gap_previous for row in gaps] == [None, 3600, 0, 82_800, 93_600, None]
    assert [row.gap_previous_wrapped for row in gaps] == [
        None,
        3600,
        0,
        82_800,
        7200,
        None,
    ]


SECONDS_OF_DAY = {
    "one second": [43_200],
    "adjacent seconds": [0, 1, 2, 3, DAY - 2, DAY - 1],
    "a burst among others": [500] * 40 + list(range(480, 520)),
    "all day": range(DAY),
}


@pytest.mark.parametrize("direction", ["past", "future"])
@pytest.mark.parametrize("pattern", SECONDS_OF_DAY)
def test_activity_windows_match_brute_force_reference(spark, pattern, direction):
    choice = random.Random(pattern).choice
    rows = [
        shop.session(
            key,
            choice(["hot", "hot", "warm", str(choice(range(40)))]),
            choice(range(9)) * DAY + choice(SECONDS_OF_DAY[pattern]),
            hits=choice(range(1, 500)),
            pageviews=choice([None, 0, 3, 8]),
        )
        for key in range(900)
    ]

    def get_sort_key(row):
        return row["visit_start_time"], row["session_key"]

    def compute_expected_features(row):
        values = []
        for days in (1, 3):
            window_rows = [
                other
                for other in rows
                if other["visitor_id"] == row["visitor_id"]
                and (
                    get_sort_key(other) < get_sort_key(row)
                    if direction == "past"
                    else get_sort_key(other) > get_sort_key(row)
                )
                and abs(other["visit_start_time"] - row["visit_start_time"])
                < days * DAY
            ]
            hits, pageviews = (
                sum(other[name] or 0 for other in window_rows)
                for name in ("hits", "pageviews")
            )
            values += [len(window_rows), hits, pageviews, hits / (pageviews + 1)]
        names = activity.activity_column_names(direction, (1, 3))
        return {
            "session_key": row["session_key"],
            **dict(zip(names, values, strict=True)),
        }

    actual_df = activity.activity_windows(shop.sessions(spark, rows), direction, (1, 3))
    assert_same_rows(
        records(actual_df), [compute_expected_features(row) for row in rows]
    )


@pytest.mark.parametrize(
    "start", ["id * 37", "0"], ids=["spread out", "all in one second"]
)
@pytest.mark.parametrize(
    "operator",
    [
        activity.visit_gaps,
        activity.resequence_visits,
        lambda df: activity.activity_windows(df, "past"),
    ],
    ids=["gaps", "numbers", "activity"],
)
def test_single_visitor_is_distributed_across_partitions(
    spark, settings, operator, start
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sessions_df = spark.range(40_000).selectExpr(
        "id AS session_key",
        "if(id < 0, '', 'shared') AS visitor_id",
        f"if(id < 0, 1, {shop.START_TIMESTAMP}L + {start}) AS visit_start_time",
        *[f"id % 7 + 1 AS {name}" for name in ("visit_number", "hits", "pageviews")],
    )
    result = operator(sessions_df).withColumn("task", spark_partition_id()).toArrow()
    partition_sizes = index_by_key(
        result.group_by("task").aggregate([([], "count_all")]), "task"
    )
    assert max(row["count_all"] for row in partition_sizes.values()) < 40_000 * 0.3
