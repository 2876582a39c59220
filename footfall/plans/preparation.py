"""Data preparation jobs for session tables: ingest, merge, localize and clean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from footfall.functions.measures import is_bounce, is_train
from footfall.operators.columns import find_duplicate_columns
from footfall.operators.folds import with_bounced_test_sessions
from footfall.operators.geography import repair_places
from footfall.operators.merging import merge_deliveries
from footfall.operators.selection import DEBUG_ROWS, head_per_split
from footfall.operators.timezones import localize
from footfall.runtime import materialize, spread
from footfall.schema import SESSION_KEY, SPLITS, UNINFORMATIVE_COLUMNS
from footfall.sources import feed, sections, versions
from footfall.sources.exports import REJECTED_COLUMNS, parse_export_lines
from footfall.sources.files import Folder
from footfall.sources.inputs import Inputs, Table
from footfall.sources.sections import Layout
from footfall.sources.workspace import Workspace

SPLIT_PARTITION_COLUMNS = ("split",)
MERGED_SESSIONS_PATH = "sessions/merged"


def ingest_exports(workspace: Workspace, lines: Table) -> Table:
    """Load export lines into one flat table, and quarantine the invalid ones with a reason."""

    def build(raw_df: DataFrame) -> DataFrame:
        parsed = materialize(parse_export_lines(spread(raw_df)))
        rejected_df = parsed.filter(isnotnull("reason")).select(*REJECTED_COLUMNS)
        workspace.write("quarantine/export_lines", rejected_df)
        parsed_count, rejected_count = parsed.select(
            F.count("*"), F.count("reason")
        ).first()
        workspace.write_report(
            "ingest",
            {
                "valid": parsed_count - rejected_count,
                "rejected": rejected_count,
                "skipped": raw_df.count() - parsed_count,
            },
        )
        return parsed.filter(isnull("reason")).drop("reason", "file_name", "line_text")

    return workspace.stage(
        "sessions/ingested", build, [lines], partition_by=SPLIT_PARTITION_COLUMNS
    )


def to_session_table(ingested: Table) -> Table:
    """Convert ingested lines to sessions keyed by line ID, defaulting ``is_mobile`` to false."""
    sessions = ingested.frame.withColumnRenamed("line_id", "session_key")
    return Table(sessions.fillna(False, ["is_mobile"]), ingested.fingerprint)


def validate_deliveries(
    workspace: Workspace, deliveries: DataFrame, layout: Layout = Layout()
) -> tuple[DataFrame, DataFrame]:
    """Quarantine invalid deliveries and return (valid flattened sessions, rejected deliveries)."""
    parsed = materialize(feed.parse_deliveries(spread(deliveries)))
    rejected_df = feed.rejected(parsed)
    _add_to_quarantine(
        workspace.root / "quarantine/deliveries", rejected_df, layout.by_delivery()
    )
    return feed.accepted(parsed), rejected_df


def merge_feed(
    workspace: Workspace,
    sessions: DataFrame,
    deliveries: DataFrame,
    layout: Layout = Layout(),
) -> DataFrame:
    """Upsert a feed into the workspace's copy of ``sessions``, creating it on the first merge.

    The copy is partitioned by split and period, and later merges rewrite only the affected periods.
    Rejected deliveries are quarantined and deduplicated across feeds.
    """
    valid_df, rejected_df = validate_deliveries(workspace, deliveries, layout)
    output_dir = workspace.root / MERGED_SESSIONS_PATH
    period_expr = layout.by_time()
    existing_df = sessions
    affected_sections = set()
    merge_no = 1
    if current_version := versions.find_latest_version(output_dir):
        periods = sections.touched_by(valid_df, period_expr)
        affected_sections = {
            f"{split}-{period}" for split in SPLITS for period in periods
        }
        existing_df = sections.read(output_dir, affected_sections)
        merge_no = current_version.facts["merge_no"] + 1
    upserted = merge_deliveries(existing_df, valid_df).withColumn(
        "merge_no", lit(merge_no)
    )
    sections.write(
        upserted,
        output_dir,
        f"split || '-' || {period_expr}",
        replacing=affected_sections,
        merge_no=merge_no,
    )

    outcome = when(col("merge_no") == merge_no, col("outcome")).otherwise("kept")
    merged = (
        workspace.read(MERGED_SESSIONS_PATH)
        .withColumn("outcome", outcome)
        .drop("merge_no")
    )
    outcome_counts = dict(merged.groupBy("outcome").count().collect())
    workspace.write_report(
        "merge",
        {
            "kept": 0,
            "updated": 0,
            "inserted": 0,
            **outcome_counts,
            "rejected": rejected_df.count(),
        },
    )
    return merged


def localize_sessions(workspace: Workspace, inputs: Inputs) -> Table:
    """Store sessions with ``local_time`` and report its null count per split."""
    localized = workspace.stage(
        "sessions/localized",
        localize,
        [inputs["web_sessions"], inputs["place_zones"]],
        partition_by=SPLIT_PARTITION_COLUMNS,
    )
    null_counts = (
        localized.frame.groupBy("split").agg(count_if(isnull("local_time"))).collect()
    )
    workspace.write_report(
        "localize",
        {f"{split}_without_local_time": count for split, count in sorted(null_counts)},
    )
    return localized


def clean_sessions(
    workspace: Workspace, inputs: Inputs, *, repair: bool = True
) -> Table:
    """Drop uninformative columns, optionally repair location fields, and store the result."""
    sessions = inputs["web_sessions"]

    def build(df: DataFrame, region_patches: DataFrame | None = None) -> DataFrame:
        pruned = df.drop(*UNINFORMATIVE_COLUMNS)
        return repair_places(pruned, region_patches) if repair else pruned

    def check_row_count(cleaned: DataFrame) -> None:
        input_count = sessions.frame.count()
        output_count = cleaned.count()
        if input_count != output_count:
            raise versions.DataValidationError(
                f"cleaning turned {input_count} sessions into {output_count}"
            )

    sources = [sessions, inputs["region_patches"]] if repair else [sessions]
    return workspace.stage(
        "sessions/cleaned",
        build,
        sources,
        partition_by=SPLIT_PARTITION_COLUMNS,
        check=check_row_count,
    )


def build_debug_inputs(workspace: Workspace, inputs: Inputs) -> Inputs:
    """Limit the inputs to the first sessions of each split for a quick debug run."""
    debug_sessions = workspace.stage(
        "sessions/debug",
        lambda sessions: head_per_split(sessions).drop("row_no"),
        [inputs["web_sessions"]],
        settings=DEBUG_ROWS,
        partition_by=SPLIT_PARTITION_COLUMNS,
    )
    return inputs.replacing(web_sessions=debug_sessions)


def drop_duplicate_columns(workspace: Workspace, sessions: DataFrame) -> dict[str, str]:
    """Store both splits without columns equal to an earlier one on train; return the duplicates."""
    duplicates = find_duplicate_columns(
        sessions.filter(is_train()), sessions.columns, SESSION_KEY
    )
    workspace.write(
        "sessions/distinct_columns", sessions.drop(*duplicates), SPLIT_PARTITION_COLUMNS
    )
    return duplicates


def build_augmented_training_set(
    workspace: Workspace, sessions: DataFrame
) -> DataFrame:
    """Add bounced test sessions to the train set and report how many train bounces have revenue."""
    train_bounces = sessions.filter(is_train() & is_bounce())
    bounce_counts = train_bounces.select(
        F.count("*").alias("bounced_train_sessions"),
        count_if(col("transaction_revenue") > 0).alias("with_revenue"),
    )
    workspace.write_report("bounce_premise", bounce_counts.first().asDict())
    return with_bounced_test_sessions(sessions)


def _add_to_quarantine(
    output_dir: Folder, rejected_df: DataFrame, section_expr: str
) -> None:
    if versions.find_latest_version(output_dir):
        existing_df = sections.read(
            output_dir, sections.touched_by(rejected_df, section_expr)
        )
        rejected_df = rejected_df.subtract(existing_df)
    sections.write(rejected_df, output_dir, section_expr)
