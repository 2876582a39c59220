"""Tests for selecting, storing, resuming and assembling feature blocks."""

from pathlib import Path

import pytest

from footfall.plans import features, preparation
from footfall.plans.blocks import FeatureBlock, assemble_blocks
from footfall.plans.spec import SESSION_RUN, VISITOR_RUN
from footfall.schema import UNINFORMATIVE_COLUMNS
from footfall.sources import bucketing, versions
from footfall.sources.inputs import Inputs, Table
from footfall.sources.workspace import Workspace
from tests import shop


def count_stored_versions(root: Path) -> dict[str, int]:
    return {
        block_dir.name: len(list(block_dir.glob("v*")))
        for block_dir in root.glob("features/*/*")
    }


@pytest.mark.parametrize(
    ("matrix", "spec", "blocks"),
    [
        (
            features.visitor_matrix,
            VISITOR_RUN,
            ["basic", {"name": "basic", "prefix": "again"}],
        ),
    ],
)
def test_bucketed_blocks_join_without_shuffle_or_sort(
    spark, odd_data, tmp_path, monkeypatch, matrix, spec, blocks
):
    monkeypatch.setattr(bucketing, "ROWS_PER_BUCKET", 130)
    for _ in ("built", "reopened"):
        workspace = Workspace(spark, str(tmp_path / "it's a folder"))
        df = matrix(
            workspace, Inputs(spark, odd_data), spec.updated({"blocks": blocks})
        ).frame
        assert all(
            hits for (hits,) in df.select(df.colRegex("`hits(_sum)?`")).collect()
        )
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") == len(blocks)
        assert plan.count("SelectedBucketsCount: 5 out of 5") == len(blocks) + 1
        assert "Exchange" not in plan and "Sort [" not in plan
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    ("blocks", "error", "message"),
    [
        (["absent"], ValueError, "unknown"),
        (["whole", "whole"], ValueError, "twice"),
        (["lossy"], versions.DataValidationError, "expected one row"),
    ],
)
def test_rejects_invalid_blocks(spark, workspace, blocks, error, message):
    spine = Table(spark.range(4), "four")
    block_registry = {
        "whole": FeatureBlock(lambda df: df.selectExpr("id", "1 AS x")),
        "lossy": FeatureBlock(lambda df: df.filter("id > 0")),
    }
    inputs = Inputs(spark, "", {"sessions": spine})
    spec = SESSION_RUN.updated({"blocks": blocks})
    with pytest.raises(error, match=message):
        assemble_blocks(
            workspace, "session", spine, ["id"], block_registry, inputs, spec
        )


@pytest.mark.parametrize(
    "changes",
    [
        {"colour": 1},
        {"trees": {"depth": 3}},
        {"trees": {"row_share": 0}},
        {"folds": {"method": "any"}},
        {"folds": {"method": "time"}},
        {"model": "any"},
    ],
)
def test_rejects_invalid_spec(changes):
    with pytest.raises((TypeError, ValueError)):
        SESSION_RUN.updated(changes)


def test_duplicate_visitor_features_are_kept_in_matrix_but_not_feature_list(
    spark, tmp_path, workspace
):
    rows = shop.generate_edge_case_sessions()
    rows = [{**row, "medium": row["browser"]} for row in rows]
    matrix = features.visitor_matrix(
        workspace, Inputs(spark, shop.write_tables(tmp_path, rows))
    )
    report = workspace.read_report("visitor_features")
    expected_duplicates = {
        f"medium_frequency_{name}" for name in ("min", "max", "mean")
    }
    assert expected_duplicates <= set(report["duplicates"])
    # Standard deviation is null for a single session, and features with nulls are not deduplicated.
    assert {"browser_frequency_min", "medium_frequency_std"} <= set(report["features"])
    assert sorted(matrix.frame.columns[4:]) == sorted(
        report["features"] + report["duplicates"]
    )
    assert len(matrix.frame.columns[4:]) == 154
    assert "hour_sin_local_mean" in workspace.read("features/visitor/cyclic").columns
    assert not any(
        substring in name
        for name in report["features"]
        for substring in VISITOR_RUN.drop_containing
    )


def test_clean_and_localize_write_full_tables_partitioned_by_split(
    spark, odd_data, workspace
):
    inputs = Inputs(spark, odd_data)
    source_columns = inputs["web_sessions"].frame.columns
    cleaned_df = preparation.clean_sessions(workspace, inputs).frame
    assert cleaned_df.columns == [
        name for name in source_columns if name not in UNINFORMATIVE_COLUMNS
    ]
    assert len(source_columns) - len(cleaned_df.columns) == 20

    localized_df = preparation.localize_sessions(workspace, inputs).frame
    assert localized_df.columns == [
        *source_columns,
        "search_term",
        "time_zone_id",
        "local_time",
    ]
    null_counts = dict(
        localized_df.filter("local_time IS NULL").groupBy("split").count().collect()
    )
    assert workspace.read_report("localize") == {
        f"{s}_without_local_time": n for s, n in null_counts.items()
    }
    for df in (cleaned_df, localized_df):
        assert {Path(file).parent.name for file in df.inputFiles()} == {
            "split=train",
            "split=test",
        }
