"""Tests for the CLI commands and their arguments."""

import json

import pyarrow.parquet as pq
import pytest

from footfall import cli
from footfall.sources.scores import read_score_file
from footfall.streaming.deliveries import DailyActivity
from tests import shop


@pytest.fixture
def run(spark, workspace, odd_data):
    def run_command(*arguments, data=odd_data):
        cli.main(
            [*map(str, arguments), "--data", data, "--workspace", workspace.root.path],
            spark,
        )

    return run_command


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (["clean"], "sessions/cleaned"),
        (["localize", "--force"], "sessions/localized"),
        (["merge"], "sessions/merged"),
        (["query", "payer_share"], "queries/payer_share"),
    ],
)
def test_command_writes_output_table(run, workspace, arguments, table):
    run(*arguments)
    assert workspace.read(table).count() > 0


def test_no_zero_bounces_flag_disables_bounce_rule(run, workspace):
    run("export-scores", "--name", "on")
    run("export-scores", "--name", "off", "--no-zero-bounces")
    with_rule, without_rule = (
        dict(read_score_file(workspace.root / f"runs/{name}/session_scores").collect())
        for name in ("on", "off")
    )
    assert with_rule != without_rule and all(
        with_rule[visitor] <= without_rule[visitor] + 1e-12 for visitor in without_rule
    )


def test_debug_run_with_custom_spec_can_be_blended(
    run, workspace, tmp_path, medium_data
):
    spec = {
        "blocks": ["basic"],
        "folds": {"method": "stratified", "count": 2},
        "trees": {"max_rounds": 5},
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    options = ["--name", "trial", "--debug", "--spec", tmp_path / "spec.json"]
    run("train", "visitor", *options, data=medium_data)
    assert workspace.read("sessions/debug").count() == 2_000
    assert len(workspace.read_report("runs/trial")["visitor"]["folds"]) == 2

    run("blend", "trial", "--name", "final", data=medium_data)
    assert workspace.read_report("runs/final")["visitors_left_out"] > 0


def test_stream_processes_available_landing_files(run, workspace, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(
        shop.table("session_feed", [shop.make_delivery(1)]), tmp_path / "in/a.parquet"
    )
    run("stream", "daily-activity", "--landing", tmp_path / "in")
    assert (
        DailyActivity(workspace.root / "streams/daily-activity")
        .result()
        .first()
        .sessions
        == 1
    )
