"""The command line: ``python -m footfall <command>``, or the same through ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from footfall.plans import (
    evolution,
    preparation,
    refresh,
    saved_models,
    scoring,
    training,
)
from footfall.plans.spec import SESSION_RUN, VISITOR_RUN, RunSpec
from footfall.queries.catalog import discover_queries
from footfall.runtime import build_session
from footfall.sources.exports import read_export_files
from footfall.sources.feed import FEED_SCHEMA
from footfall.sources.found_leaves import MAX_COLUMNS
from footfall.sources.inputs import Inputs
from footfall.sources.sections import Layout
from footfall.sources.workspace import Workspace
from footfall.streaming.deliveries import DailyActivity, SessionIngest
from footfall.streaming.jobs import read_parquet_stream
from footfall.streaming.sessions import (
    PastActivity,
    SessionEnrichmentJob,
    VisitorTotals,
)

Options = argparse.Namespace
Job = Callable[[Workspace, Inputs, Options], None]

MODELS = {
    "session": (training.run_session_model, SESSION_RUN),
    "stacked": (training.run_stacked_model, SESSION_RUN),
    "visitor": (training.run_visitor_model, VISITOR_RUN),
}
FEED_STREAMS = {"ingest": SessionIngest, "daily-activity": DailyActivity}
SESSION_STREAMS = {"visitor-totals": VisitorTotals, "past-activity": PastActivity}


def ingest(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Load raw CSV exports into one flat session table."""
    preparation.ingest_exports(
        workspace, _with_export_lines(inputs, options)["export_lines"]
    )


def load(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Add raw CSV exports to a wide table that has a typed column for every JSON leaf found."""
    lines = _with_export_lines(inputs, options)["export_lines"]
    evolution.load_exports(workspace, lines, options.name, options.max_columns)


def merge(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Upsert the raw feed into the workspace's copy of the sessions."""
    sessions = inputs["web_sessions"].frame
    deliveries = inputs["session_feed"].frame
    preparation.merge_feed(
        workspace, sessions, deliveries, _layout_from_options(options)
    )


def localize(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Store the sessions with their time zone and local time."""
    preparation.localize_sessions(workspace, inputs)


def clean(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Store the sessions with repaired places and without uninformative columns."""
    preparation.clean_sessions(workspace, inputs)


def store_features(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Store the sessions and the visitor features, for refresh-features to keep current."""
    spec = _read_spec(options.spec, VISITOR_RUN)
    refresh.store_features(workspace, inputs, spec, _layout_from_options(options))


def refresh_features(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Apply the raw feed to the stored visitor features."""
    refresh.refresh_features(workspace, inputs["session_feed"].frame)


def train(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Build features, cross-validate a model, and write its predictions, scores and report."""
    run, preset = MODELS[options.model]
    run(
        workspace,
        inputs,
        options.name,
        _read_spec(options.spec, preset),
        debug=options.debug,
    )


def store_model(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Train the visitor model, and store all that is needed to score with it later."""
    spec = _read_spec(options.spec, VISITOR_RUN)
    saved_models.store_visitor_model(workspace, inputs, options.name, spec)


def apply_model(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Score the visitors of raw CSV exports with a stored model, without training."""
    store = saved_models.stored_model(workspace, options.model)
    lines = _with_export_lines(inputs, options)["export_lines"]
    saved_models.score_export(workspace, store, lines, options.name)


def export_scores(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Turn saved session predictions into a score file."""
    sessions = inputs["web_sessions"].frame
    saved = inputs["session_predictions"].frame
    scoring.export_scores(
        workspace, sessions, saved, options.name, zero_bounces=options.zero_bounces
    )


def blend(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Blend the visitor predictions of runs into a score file."""
    if options.saved:
        runs = inputs["visitor_predictions"].frame
    else:
        runs = workspace.runs.read(options.runs)
    scoring.blend_runs(
        workspace, inputs["web_sessions"].frame, runs, options.name, options.runs
    )


def score_exports(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Go from raw CSV exports to the blended score file."""
    direct = _read_spec(options.direct_spec, VISITOR_RUN)
    stacked = _read_spec(options.stacked_spec, SESSION_RUN)
    scoring.score_exports(
        workspace, _with_export_lines(inputs, options), options.name, direct, stacked
    )


def stream(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Keep a table current from the Parquet files that land in a folder."""
    folder = workspace.root / f"streams/{options.job}"
    if options.job == "enrich":
        job = SessionEnrichmentJob(
            folder, inputs["web_sessions"].frame, inputs["place_zones"].frame
        )
    else:
        job = {**FEED_STREAMS, **SESSION_STREAMS}[options.job](
            folder, _layout_from_options(options)
        )
    schema = (
        FEED_SCHEMA
        if options.job in FEED_STREAMS
        else inputs["web_sessions"].frame.schema
    )
    arriving = read_parquet_stream(
        workspace.spark, options.landing, schema, options.files_per_batch
    )
    job.start(arriving, options.every).awaitTermination()


def query(workspace: Workspace, inputs: Inputs, options: Options) -> None:
    """Store the result of a ready-made query, and show its first rows."""
    result = discover_queries()[options.query](workspace.spark, inputs.data_dir)
    workspace.write(f"queries/{options.query}", result).show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "footfall", description="Session analytics and revenue models."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Job, *, named: bool = False, exports: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(run=job)
        sub.add_argument("--data", default=".", help="folder with the input tables")
        sub.add_argument(
            "--workspace", required=True, help="shared folder for all output"
        )
        sub.add_argument(
            "--force", action="store_true", help="rebuild stages that are stored"
        )
        if named:
            sub.add_argument(
                "--name", required=True, help="name under which the run is stored"
            )
        if exports:
            sub.add_argument(
                "--csv",
                nargs=2,
                metavar=("TRAIN", "TEST"),
                help="CSV exports with headers, read instead of the export_lines table",
            )
            sub.add_argument(
                "--multiline",
                action="store_true",
                help="let quoted CSV fields span lines",
            )
        return sub

    command(ingest, exports=True)
    _add_layout_arguments(command(merge))
    command(localize)
    command(clean)
    command(load, named=True, exports=True).add_argument(
        "--max-columns",
        type=int,
        default=MAX_COLUMNS,
        help="further leaves share one column",
    )

    sub = command(store_features)
    _add_layout_arguments(sub)
    sub.add_argument(
        "--spec", help="JSON file with the settings that differ from the preset"
    )
    command(refresh_features)

    sub = command(train, named=True)
    sub.add_argument("model", choices=MODELS)
    sub.add_argument(
        "--spec", help="JSON file with the settings that differ from the preset"
    )
    sub.add_argument(
        "--debug", action="store_true", help="use 1,000 sessions per split"
    )

    sub = command(store_model, named=True)
    sub.add_argument(
        "--spec", help="JSON file with the settings that differ from the preset"
    )

    sub = command(apply_model, named=True, exports=True)
    sub.add_argument("model", help="name under which store-model kept the model")

    sub = command(export_scores, named=True)
    sub.add_argument(
        "--zero-bounces", action=argparse.BooleanOptionalAction, default=True
    )

    sub = command(blend, named=True)
    sub.add_argument(
        "runs", nargs="+", help="names of runs that were trained in the workspace"
    )
    sub.add_argument(
        "--saved", action="store_true", help="take them from visitor_predictions"
    )

    sub = command(score_exports, named=True, exports=True)
    sub.add_argument("--direct-spec", help="JSON settings for the visitor model")
    sub.add_argument("--stacked-spec", help="JSON settings for the stacked model")

    sub = command(stream)
    _add_layout_arguments(sub)
    sub.add_argument("job", choices=[*FEED_STREAMS, *SESSION_STREAMS, "enrich"])
    sub.add_argument(
        "--landing", required=True, help="folder in which new files appear"
    )
    sub.add_argument("--files-per-batch", type=int, default=1_000)
    sub.add_argument(
        "--every", help="keep running, with a batch every so often, as in '5 minutes'"
    )

    command(query).add_argument(
        "query", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, on a new session unless one is given."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = spark or build_session()
    workspace = Workspace(spark, options.workspace, force=options.force)
    options.run(workspace, Inputs(spark, options.data), options)


def _read_spec(path: str | None, preset: RunSpec) -> RunSpec:
    return preset.updated(json.loads(Path(path).read_text())) if path else preset


def _layout_from_options(options: Options) -> Layout:
    return Layout(options.section_days, options.visitor_buckets)


def _add_layout_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--section-days", type=int, default=Layout.days)
    parser.add_argument("--visitor-buckets", type=int, default=Layout.visitor_buckets)


def _with_export_lines(inputs: Inputs, options: Options) -> Inputs:
    if options.csv is None:
        return inputs
    lines = read_export_files(inputs.spark, *options.csv, multiline=options.multiline)
    return inputs.replacing(export_lines=lines)
