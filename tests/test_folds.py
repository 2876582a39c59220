"""Tests for the invariants of folds whose exact assignment is unspecified."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.operators import folds
from footfall.plans.preparation import build_augmented_training_set
from footfall.queries import folds as queries
from footfall.sources.inputs import read_sessions
from tests import by_hand, shop
from tests.comparing import assert_same_table, index_by_key


def get_fold_size_range(assignments):
    sizes = Counter(assignments)
    return max(sizes[fold] for fold in range(5)) - min(sizes[fold] for fold in range(5))


def assert_shuffled(fold_by_visitor):
    """Assert that fold offsets between visitors adjacent in ID order are roughly uniform."""
    ordered_folds = [fold_by_visitor[visitor] for visitor in sorted(fold_by_visitor)]
    offset_counts = Counter(
        (b - a) % 5 for a, b in zip(ordered_folds, ordered_folds[1:], strict=False)
    )
    assert all(
        0.17 < offset_counts[offset] / len(ordered_folds) < 0.23 for offset in range(5)
    )


def assert_balanced(visitors):
    sizes_by_fold = [
        [row["sessions"] for row in visitors.values() if row["fold"] == f]
        for f in range(5)
    ]
    assert sum(map(len, sizes_by_fold)) == len(visitors)
    min_fold_size = min(map(sum, sizes_by_fold))
    assert all(
        sum(sizes) - min_fold_size <= min(sizes) for sizes in sizes_by_fold if sizes
    )


@pytest.fixture(scope="module")
def train(medium_data):
    return [
        row
        for row in by_hand.read(medium_data, "web_sessions")
        if row["split"] == "train"
    ]


def test_shuffled_folds_are_balanced_and_independent_of_id_order(
    spark, medium_data, train
):
    visitors = index_by_key(
        queries.shuffled_visitor_folds(spark, medium_data), "visitor_id"
    )
    session_counts = {visitor: row["sessions"] for visitor, row in visitors.items()}
    assert session_counts == Counter(row["visitor_id"] for row in train)
    assert get_fold_size_range(row["fold"] for row in visitors.values()) <= 1
    assert_shuffled({visitor: row["fold"] for visitor, row in visitors.items()})


def test_stratified_folds_balance_payers_and_non_payers(spark, medium_data, train):
    rows = index_by_key(
        queries.stratified_visitor_folds(spark, medium_data), "session_key"
    )
    payers = {row["visitor_id"] for row in train if row["transaction_revenue"]}
    assert set(rows) == {row["session_key"] for row in train}

    fold_sets_by_visitor = defaultdict(set)
    for row in rows.values():
        assert row["is_payer"] == (row["visitor_id"] in payers)
        fold_sets_by_visitor[row["visitor_id"]].add(row["fold"])
    fold_by_visitor = {
        visitor: fold for visitor, (fold,) in fold_sets_by_visitor.items()
    }
    assert get_fold_size_range(fold_by_visitor[visitor] for visitor in payers) <= 1
    assert (
        get_fold_size_range(
            fold_by_visitor[visitor] for visitor in fold_by_visitor.keys() - payers
        )
        <= 1
    )
    assert_shuffled(fold_by_visitor)


def test_folds_depend_on_seed_but_not_partitioning(spark, odd_data):
    sessions_df = read_sessions(spark, odd_data)
    repartitioned_df = sessions_df.repartition(13, "hits").sortWithinPartitions(
        "visit_date"
    )
    for assign_folds in (
        lambda df: folds.visitor_folds(df, "stratified"),
        folds.size_balanced_folds,
    ):
        assert_same_table(assign_folds(repartitioned_df), assign_folds(sessions_df))
    assignments_by_seed = [
        set(folds.visitor_folds(sessions_df, "shuffled", seed=seed).collect())
        for seed in (1, 2)
    ]
    assert assignments_by_seed[0] != assignments_by_seed[1]


def test_size_balanced_folds_cover_bounced_test_sessions(spark, medium_data):
    visitors = index_by_key(
        queries.size_balanced_folds(spark, medium_data), "visitor_id"
    )
    sessions = by_hand.read(medium_data, "web_sessions")
    bounce_counts = Counter(
        row["visitor_id"]
        for row in sessions
        if row["split"] == "test" and row["bounces"]
    )
    assert {
        visitor: row["sessions"] for visitor, row in visitors.items()
    } == bounce_counts
    assert_balanced(visitors)


@pytest.mark.parametrize(
    "sizes", [[], [3], [90, 40, 7, 7, 7, 7, 5] + [2] * 9 + [1] * 30, [4] * 11]
)
def test_size_balanced_folds_handle_edge_case_session_counts(spark, sizes):
    rows = [(str(visitor),) for visitor, size in enumerate(sizes) for _ in range(size)]
    assignments_df = folds.size_balanced_folds(
        spark.createDataFrame(rows, "visitor_id string")
    )
    visitors = index_by_key(assignments_df, "visitor_id")
    assert len(visitors) == len(sizes)
    assert_balanced(visitors)


@given(
    st.lists(st.integers(0, 200), min_size=1, max_size=6),
    st.integers(1, 30),
    st.integers(1, 60),
)
def test_bulk_allocation_matches_sequential_greedy_allocation(loads, size, count):
    allocations = folds.balance_fold_loads(loads, size, count)
    greedy_loads = list(loads)
    for _ in range(count):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    bulk_loads = [
        load + size * allocation
        for load, allocation in zip(loads, allocations, strict=True)
    ]
    assert sorted(bulk_loads) == sorted(greedy_loads)


def test_time_folds_validate_on_latest_sessions(spark):
    sessions_df = shop.sessions(
        spark, [shop.session(key, at=key // 3) for key in range(14)]
    )
    assignments = (
        folds.with_time_folds(sessions_df)
        .orderBy("session_key")
        .select("fold")
        .collect()
    )
    assert [row.fold for row in assignments] == [-1] * 4 + [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
    ]


def test_augmentation_reports_bounced_sessions_with_revenue(spark, workspace):
    rows = [
        shop.session(key, bounces=1, transaction_revenue=revenue)
        for key, revenue in enumerate([None, 0, 9])
    ]
    build_augmented_training_set(workspace, shop.sessions(spark, rows))
    assert workspace.read_report("bounce_premise") == {
        "bounced_train_sessions": 3,
        "with_revenue": 1,
    }
