"""Load exports into a single wide table using JSON schema inference and schema evolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    zeroifnull,
)

from footfall.functions.measures import is_test, is_train
from footfall.operators.reshape import unpivot_levels, union_by_name
from footfall.runtime import materialize, create_local_df, spread
from footfall.schema import SPLITS
from footfall.sources import found_leaves, sections, versions
from footfall.sources.cells import dotted_path
from footfall.sources.exports import (
    REJECTED_COLUMNS,
    SCALAR_COLUMNS,
    parse_export_lines,
)
from footfall.sources.found_leaves import MAX_COLUMNS, OTHER_LEAVES, LeafField
from footfall.sources.inputs import Table
from footfall.sources.workspace import Workspace

WIDE_SESSIONS_PATH = "sessions/wide"
SECTION_EXPR = "split || '-' || load_no"


def load_exports(
    workspace: Workspace, lines: Table, load_name: str, max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Append a load's valid lines to the wide table and return the full table.

    Each JSON leaf becomes a typed column, null for rows that predate it. Beyond ``max_columns``,
    the rarest leaves overflow into the ``other_leaves`` variant column. Existing files are
    rewritten only if the load widens a column's type. Reloading the same input is a no-op, while
    new input under an existing ``load_name`` overwrites that load. Invalid lines are quarantined.
    """
    output_dir = workspace.root / WIDE_SESSIONS_PATH
    current_version = versions.find_latest_version(output_dir)
    loads = current_version.facts["loads"] if current_version else {}
    if lines.fingerprint in loads.values():
        return current_version.table
    loads = {**loads, load_name: lines.fingerprint}
    load_no = list(loads).index(load_name) + 1

    parsed = parse_export_lines(spread(lines.frame), keep_cells=True)
    validated = materialize(parsed.select(*REJECTED_COLUMNS, *SCALAR_COLUMNS, "cells"))
    rejected_df = validated.filter(isnotnull("reason")).select(*REJECTED_COLUMNS)
    workspace.write(f"quarantine/loads/{load_name}", rejected_df)
    valid_df = validated.filter(isnull("reason")).select(
        "line_id", "split", lit(load_no).alias("load_no"), *SCALAR_COLUMNS, "cells"
    )

    existing_leaves = _get_version_leaves(current_version) if current_version else []
    leaves, has_overflow = found_leaves.infer_leaf_fields(
        valid_df, existing_leaves, load_name, max_columns
    )
    wide_df = found_leaves.with_leaf_columns(valid_df, leaves)
    if has_overflow:
        wide_df = wide_df.join(
            found_leaves.other_leaves(valid_df, leaves, "line_id"), "line_id", "left"
        )
    else:
        wide_df = wide_df.withColumn(OTHER_LEAVES, lit(None).cast("variant"))

    replaced_sections = {f"{split}-{load_no}" for split in SPLITS}
    type_changes = [
        (old, new)
        for old, new in zip(existing_leaves, leaves, strict=False)
        if old.column_type != new.column_type
    ]
    if type_changes:
        existing_df = current_version.table.filter(col("load_no") != load_no)
        wide_df = union_by_name(
            [wide_df, found_leaves.widened(existing_df, type_changes)]
        )
        replaced_sections = sections.of_parts(current_version)
    sections.write(
        wide_df,
        output_dir,
        SECTION_EXPR,
        replacing=replaced_sections,
        loads=loads,
        leaves=leaves,
    )
    workspace.write_report(
        f"loads/{load_name}",
        {
            "added": [leaf.column for leaf in leaves[len(existing_leaves) :]],
            "widened": {new.column: new.column_type for _, new in type_changes},
            "has_other_leaves": has_overflow,
        },
    )
    return workspace.read(WIDE_SESSIONS_PATH)


def read_stored_leaves(workspace: Workspace) -> list[LeafField]:
    """Return the leaf fields stored as columns in the wide table."""
    return _get_version_leaves(
        versions.get_current_version(workspace.root / WIDE_SESSIONS_PATH)
    )


def describe_columns(df: DataFrame, leaves: Sequence[LeafField]) -> DataFrame:
    """Return each leaf field's path, column name, type, first load and value counts."""
    leaf_metadata = create_local_df(
        df.sparkSession,
        [(leaf.keys, leaf.column, leaf.column_type, leaf.added_by) for leaf in leaves],
        "keys array<string>, column_name string, column_type string, added_by string",
    )
    counts = (
        unpivot_levels(df, [leaf.column for leaf in leaves], ["split"])
        .groupBy("column_name")
        .agg(
            count_if(is_train()).alias("train_values"),
            count_if(is_test()).alias("test_values"),
            count_distinct("level").alias("distinct_values"),
        )
    )
    return leaf_metadata.join(counts, "column_name", "left").select(
        dotted_path(col("keys")).alias("leaf_path"),
        *leaf_metadata.columns[1:],
        *[zeroifnull(name).alias(name) for name in counts.columns[1:]],
    )


def _get_version_leaves(version: versions.Version) -> list[LeafField]:
    return [LeafField(*fields) for fields in version.facts["leaves"]]
