"""Verify that writes are atomic and cached output is reused unless it is stale."""

from pathlib import Path

import pytest

from footfall.runtime import materialize, new_scratch_path, get_shared_folder
from footfall.sources import versions
from footfall.sources.inputs import Inputs, Table
from footfall.sources.scores import read_score_file, write_score_file
from footfall.sources.workspace import Workspace
from tests import shop
from tests.comparing import assert_same_table


class CountingBuilder:
    def __init__(self):
        self.calls = 0

    def __call__(self, df):
        self.calls += 1
        return df.selectExpr(f"{self.calls} AS call"), {"call": self.calls}


def test_failed_write_preserves_previous_version(spark, folder):
    versions.write_table(spark.range(3), folder)
    with pytest.raises(Exception, match="stopped halfway"):
        versions.write_table(
            spark.range(9).filter("id < 8 OR raise_error('stopped halfway')"), folder
        )
    with pytest.raises(versions.DataValidationError):
        versions.write_table(
            spark.range(9), folder, check=versions.make_unique_key_check(["id"], 8)
        )
    assert versions.read_table(folder).count() == 3

    versions.write_table(spark.range(5), folder)
    assert versions.read_table(folder).count() == 5


def test_read_before_first_write_raises(folder):
    with pytest.raises(FileNotFoundError):
        versions.read_table(folder)


@pytest.mark.parametrize("rows", [0, 4])
def test_partitioned_table_preserves_schema(spark, folder, rows):
    df = spark.range(rows).selectExpr("concat('0', id % 2) AS split", "id")
    versions.write_table(df, folder, partition_by=["split"])
    assert_same_table(versions.read_table(folder), df)


def test_unique_key_check_rejects_duplicates_even_when_row_count_matches(spark):
    with pytest.raises(versions.DataValidationError):
        versions.make_unique_key_check(["id"], 4)(
            spark.range(4).selectExpr("least(id, 2) AS id")
        )


def test_stage_is_rebuilt_only_on_cache_miss_or_when_forced(spark, tmp_path):
    builder = CountingBuilder()

    def run_stage(fingerprint="first", settings=1, force=False):
        workspace = Workspace(spark, str(tmp_path), force=force)
        source = Table(spark.range(3), fingerprint)
        workspace.stage("numbers", builder, [source], settings=settings)
        build_id = workspace.stage(
            "numbers", builder, [source], settings=settings
        ).notes["call"]
        assert workspace.read("numbers").first().call == build_id
        return build_id

    assert [run_stage(), run_stage()] == [1, 1]
    assert [run_stage(fingerprint="second"), run_stage(settings=2), run_stage()] == [
        2,
        3,
        1,
    ]
    assert [run_stage(force=True), run_stage()] == [4, 4]


def test_input_fingerprint_changes_only_when_files_change(spark, tmp_path):
    def get_fingerprint():
        return Inputs(spark, str(tmp_path))["web_sessions"].fingerprint

    shop.write_tables(tmp_path, [shop.session(1)])
    original_fingerprint = get_fingerprint()
    assert get_fingerprint() == original_fingerprint
    shop.write_tables(tmp_path, [shop.session(1), shop.session(2)])
    assert get_fingerprint() != original_fingerprint


def test_scratch_data_uses_shared_storage(spark):
    assert new_scratch_path(spark).startswith(get_shared_folder(spark))
    assert new_scratch_path(spark) != new_scratch_path(spark)
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_score_file_preserves_ids_and_rejects_invalid_overwrites(spark, folder):
    ids = ["007", "7", "", ' a,"b" ', "fullVisitorId"]
    sessions_df = shop.sessions(
        spark, [shop.session(i, v, split="test") for i, v in enumerate(ids * 2)]
    )

    def write_scores(visitor_ids, score):
        rows = [("test", visitor_id, score) for visitor_id in visitor_ids] + [
            ("train", "8", score)
        ]
        scores_df = spark.createDataFrame(
            rows, "split string, visitor_id string, pred_log double"
        )
        write_score_file(scores_df, sessions_df, folder)

    write_scores(ids, 0.5)
    write_scores(ids, 1 / 3)
    for invalid_ids in (ids[1:], [*ids, "7"], [*ids, "stranger"]):
        with pytest.raises(versions.DataValidationError):
            write_scores(invalid_ids, 9.0)
    assert sorted(read_score_file(folder).collect()) == [
        (visitor_id, 1 / 3) for visitor_id in sorted(ids)
    ]
    part_files = Path(versions.get_current_version(folder).folder.path).glob("*.csv")
    assert {part_file.read_text().splitlines()[0] for part_file in part_files} == {
        "fullVisitorId,PredictedLogRevenue"
    }


def test_overwriting_run_preserves_other_runs(spark, workspace):
    def save_predictions(*rows):
        workspace.runs.save_all(shop.frame(spark, "visitor_predictions", list(rows)))

    save_predictions(
        *[("1", "test", "a", 1.0)] * 2,
        ("1", "test", "../b c*", 2.0),
        ("2", "test", "../b c*", 2.0),
    )
    save_predictions(("3", "test", "../b c*", 3.0))
    assert sorted(workspace.runs.read(["a", "../b c*", "never saved"]).collect()) == [
        ("test", "1", "a", 1.0),
        ("test", "3", "../b c*", 3.0),
    ]
