"""Session and visitor feature matrices and their feature block definitions."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from footfall.functions.measures import is_test, is_train, log_target
from footfall.models.topics import topic_features
from footfall.operators import activity, encoders, session_stats, visitor_stats
from footfall.operators.buckets import with_buckets
from footfall.operators.folds import visitor_folds, with_folds, with_time_folds
from footfall.operators.reshape import union_by_name
from footfall.operators.timezones import localize
from footfall.plans.blocks import FeatureBlock, assemble_blocks
from footfall.plans.preparation import SPLIT_PARTITION_COLUMNS, clean_sessions
from footfall.plans.spec import SESSION_RUN, VISITOR_RUN, FoldSettings, RunSpec
from footfall.runtime import memoize_per_frame, run_concurrently
from footfall.schema import (
    LABEL_ENCODED_COLUMNS,
    SESSION_KEY,
    TARGET_ENCODED_COLUMNS,
    VISITOR_KEY,
)
from footfall.sources.bucketing import Bucketing
from footfall.sources.inputs import Inputs, Table
from footfall.sources.workspace import Workspace

# These columns have many rare levels, so they are bucketed before building feature crosses.
BUCKETED_PAIR_COLUMNS = ("browser", "source")


def materialize_folds(
    workspace: Workspace, inputs: Inputs, settings: FoldSettings
) -> Table:
    """Assign each train visitor to a cross-validation fold and store the result."""
    return workspace.stage(
        "folds",
        lambda sessions: visitor_folds(
            sessions, settings.method, settings.count, settings.seed
        ),
        [inputs["web_sessions"]],
        settings=asdict(settings),
    )


def build_session_matrix(
    workspace: Workspace, inputs: Inputs, spec: RunSpec = SESSION_RUN
) -> Table:
    """Build one row per session with its key, split, visitor, ``fold``, ``target`` and features."""

    def build_labels() -> Table:
        return workspace.stage(
            "labels/session",
            partial(_build_session_labels, settings=spec.folds),
            [inputs["web_sessions"], materialize_folds(workspace, inputs, spec.folds)],
            bucketing=Bucketing.for_rows(
                SESSION_KEY, inputs["web_sessions"].frame.count()
            ),
        )

    spine, sessions = run_concurrently(
        workspace.spark,
        build_labels,
        lambda: clean_sessions(workspace, inputs, repair=spec.repair_places),
    )
    block_inputs = inputs.replacing(
        sessions=sessions, folds=materialize_folds(workspace, inputs, spec.folds)
    )
    blocks = get_session_blocks(spec.folds.count)
    return assemble_blocks(
        workspace, "session", spine, SESSION_KEY, blocks, block_inputs, spec
    )


def materialize_session_matrix(
    workspace: Workspace, inputs: Inputs, spec: RunSpec
) -> Table:
    """Materialize the session matrix so downstream jobs avoid repeating the block joins."""
    matrix = build_session_matrix(workspace, inputs, spec)
    return workspace.stage(
        "matrices/session",
        lambda df: (df, matrix.notes),
        [matrix],
        partition_by=SPLIT_PARTITION_COLUMNS,
    )


def visitor_matrix(
    workspace: Workspace, inputs: Inputs, spec: RunSpec = VISITOR_RUN
) -> Table:
    """Build one row per split and visitor with ``sessions``, ``target`` and features."""
    sessions = (
        clean_sessions(workspace, inputs)
        if spec.repair_places
        else inputs["web_sessions"]
    )
    spine = build_visitor_labels(workspace, inputs)
    block_inputs = inputs.replacing(sessions=sessions)
    return assemble_blocks(
        workspace,
        "visitor",
        spine,
        VISITOR_KEY,
        get_visitor_blocks(),
        block_inputs,
        spec,
    )


def build_visitor_labels(
    workspace: Workspace, inputs: Inputs, stage: str = "labels/visitor"
) -> Table:
    """Compute and store the ``sessions`` count and ``target`` per split and visitor."""
    return workspace.stage(
        stage,
        lambda sessions: visitor_stats.compute_visitor_targets(sessions).drop(
            "revenue"
        ),
        [inputs["web_sessions"]],
        bucketing=Bucketing.for_rows(VISITOR_KEY, inputs["web_sessions"].frame.count()),
    )


def get_session_blocks(num_folds: int) -> dict[str, FeatureBlock]:
    """Return the session feature blocks by name. Blocks over the same windows share one pass."""
    get_windows = memoize_per_frame(
        partial(activity.activity_windows, direction=activity.DIRECTIONS)
    )
    get_sequence = memoize_per_frame(activity.visit_sequence)

    def make_activity_block(direction: activity.Direction) -> FeatureBlock:
        columns = activity.activity_column_names(direction)
        return FeatureBlock(
            lambda sessions: get_windows(sessions).select("session_key", *columns)
        )

    def build_basic(sessions: DataFrame) -> DataFrame:
        return session_stats.build_basic_features(sessions).drop("split", "target")

    def build_visit_gaps(sessions: DataFrame) -> DataFrame:
        return get_sequence(sessions).select(
            "session_key", "gap_previous_wrapped", "gap_next_wrapped"
        )

    def build_visit_numbers(sessions: DataFrame) -> DataFrame:
        sequence_df = get_sequence(sessions)
        return sequence_df.select(
            "session_key", "visit_number_corrected", "visit_number_diff"
        )

    def build_pair_target_means(
        sessions: DataFrame, folds: DataFrame, rules: DataFrame
    ) -> DataFrame:
        bucketed = with_buckets(
            sessions, rules, {name: name for name in BUCKETED_PAIR_COLUMNS}
        )
        bucket_columns = {name: col(f"{name}_bucket") for name in BUCKETED_PAIR_COLUMNS}
        labeled = with_folds(
            bucketed.withColumns({**bucket_columns, "target": log_target()}), folds
        )
        pairs = encoders.pairwise_categories(TARGET_ENCODED_COLUMNS)
        return encoders.target_encode_out_of_fold(labeled, pairs, num_folds).drop(
            "fold"
        )

    build_label_codes = partial(encoders.label_encode, columns=LABEL_ENCODED_COLUMNS)
    return {
        "label_codes": FeatureBlock(build_label_codes, categorical=True),
        "basic": FeatureBlock(build_basic),
        "calendar_stats": FeatureBlock(session_stats.calendar_features),
        "past_activity": make_activity_block("past"),
        "future_activity": make_activity_block("future"),
        "visit_gaps": FeatureBlock(build_visit_gaps),
        "visit_numbers": FeatureBlock(build_visit_numbers),
        "pair_target_means": FeatureBlock(
            build_pair_target_means, ("sessions", "folds", "category_rules")
        ),
        "topics": FeatureBlock(lambda sessions: topic_features(sessions).drop("split")),
    }


def get_visitor_blocks() -> dict[str, FeatureBlock]:
    """Return the visitor feature blocks by name."""

    def build_basic(sessions: DataFrame) -> DataFrame:
        statistics = (
            *visitor_stats.NUMERIC_STATISTICS,
            *visitor_stats.SHAPE_STATISTICS,
        )
        activity_stats = visitor_stats.compute_activity_stats(sessions, statistics)
        return activity_stats.join(
            visitor_stats.compute_flag_stats(sessions).hint("merge"), list(VISITOR_KEY)
        )

    def build_cyclic(sessions: DataFrame, place_zones: DataFrame) -> DataFrame:
        is_localized = "local_time" in sessions.columns
        return visitor_stats.compute_cyclic_stats(
            sessions if is_localized else localize(sessions, place_zones)
        )

    # The time zone lookup is keyed on unrepaired locations, so "cyclic" reads the raw sessions.
    return {
        "basic": FeatureBlock(build_basic, from_own_rows=True),
        "frequency": FeatureBlock(visitor_stats.frequency_stats, omit_duplicates=True),
        "cyclic": FeatureBlock(
            build_cyclic,
            ("web_sessions", "place_zones"),
            omit_duplicates=True,
            from_own_rows=True,
        ),
    }


def _build_session_labels(
    sessions: DataFrame, folds: DataFrame, settings: FoldSettings
) -> DataFrame:
    """Add the target and a visitor or time-based fold (null if too few sessions for time folds)."""
    labels = sessions.select(
        "session_key", *VISITOR_KEY, "visit_start_time", log_target().alias("target")
    )
    if settings.method == "time":
        train_labels = with_time_folds(labels.filter(is_train()), settings.count)
        labels = union_by_name(
            [
                train_labels,
                labels if train_labels.isEmpty() else labels.filter(is_test()),
            ]
        )
    else:
        labels = with_folds(labels, folds)
    return labels.select("session_key", *VISITOR_KEY, "fold", "target")
