"""Infer typed columns from JSON leaf fields. Schema evolution only adds columns or widens types.

Input rows have a ``cells`` column that maps each cell's name to its JSON text.
"""

import re
from collections.abc import Collection, Iterable, Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    map_from_entries,
    struct,
    to_variant_object,
    try_element_at,
    when,
)

from footfall.functions.sql import quoted, string_literal
from footfall.runtime import create_local_df
from footfall.sources.cells import (
    MEMBERS,
    dotted_path,
    leaf_rows,
    read_objects,
    snake_case,
)

MAX_COLUMNS = 2_000
MAX_NAME_LENGTH = 100
OTHER_LEAVES = "other_leaves"
EXACT_NUMBERS = "exact_numbers"
# Infers the column type of one JSON value; nulls carry no type information.
VALUE_TYPE_SQL = """
    CASE regexp_extract(coalesce(schema_of_variant(value), 'VOID'), '^[A-Z]+', 0)
        WHEN 'VOID' THEN NULL WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'bigint'
        WHEN 'DECIMAL' THEN 'double' WHEN 'DOUBLE' THEN 'double' ELSE 'string'
    END
"""


class LeafField(NamedTuple):
    """A JSON leaf's key path (starting at the cell name), its column, and the load that added it.

    ``kind`` is the narrowest type that fits all its values, or None if only nulls have been seen.
    """

    keys: Sequence[str]
    column: str
    kind: str | None
    added_by: str

    @property
    def column_type(self) -> str:
        return self.kind or "string"


def find_common_type(data_types: Iterable[str | None]) -> str | None:
    """Return the narrowest type that can hold values of all the given types."""
    distinct_types = set(data_types) - {None}
    if len(distinct_types) > 1:
        return "double" if distinct_types == {"bigint", "double"} else "string"
    return min(distinct_types, default=None)


def infer_leaf_fields(
    df: DataFrame,
    known_leaves: Sequence[LeafField],
    load_id: str,
    max_columns: int = MAX_COLUMNS,
) -> tuple[list[LeafField], bool]:
    """Return the known leaves, widened as needed, followed by new leaves, most frequent first.

    Also return whether any leaves were omitted because of ``max_columns``, e.g. when a tracker uses
    ids as keys. Every distinct cell is scanned, but only the selected leaves reach the driver.
    """
    cells_df = (
        df.select(explode("cells").alias("cell", "text"))
        .groupBy("cell", "text")
        .count()
    )
    known_rows = [(leaf.keys, True) for leaf in known_leaves]
    known_df = create_local_df(
        df.sparkSession, known_rows, "keys array<string>, old boolean"
    )
    leaf_stats = (
        leaf_rows(cells_df, "cell", "text", "VARIANT")
        .groupBy("keys")
        .agg(
            collect_set(F.expr(VALUE_TYPE_SQL)).alias("kinds"),
            F.sum("count").alias("rows"),
        )
        .join(known_df, "keys", "left")
        .orderBy(desc("old"), desc("rows"), "keys")
        .take(max(max_columns, len(known_leaves)) + 1)
    )
    leaves = {tuple(leaf.keys): leaf for leaf in known_leaves}
    truncated = False
    used_names = {
        *df.columns,
        OTHER_LEAVES,
        EXACT_NUMBERS,
        *(leaf.column for leaf in known_leaves),
    }
    for keys, data_types, *_ in leaf_stats:
        if leaf := leaves.get(tuple(keys)):
            leaves[tuple(keys)] = leaf._replace(
                kind=find_common_type([leaf.kind, *data_types])
            )
        elif len(leaves) < max_columns:
            used_names.add(name := _make_unique_column_name(keys, used_names))
            leaves[tuple(keys)] = LeafField(
                keys, name, find_common_type(data_types), load_id
            )
        else:
            truncated = True
    return list(leaves.values()), truncated


def with_leaf_columns(df: DataFrame, leaves: Sequence[LeafField]) -> DataFrame:
    """Flatten ``cells`` into one column per leaf without a shuffle. Missing leaves become null.

    String columns store other types as text and arrays as JSON. ``exact_numbers`` preserves the
    text of the few numbers that do not round-trip through a double.
    """
    paths = {
        tuple(leaf.keys[:depth])
        for leaf in leaves
        for depth in range(1, len(leaf.keys))
    }
    object_columns = {path: f"_object_{i}" for i, path in enumerate(sorted(paths))}

    def member_sql(keys: Sequence[str]) -> str:
        return f"try_element_at({object_columns.get(tuple(keys[:-1]), 'cells')}, {string_literal(keys[-1])})"

    cell_exprs = {
        name: F.expr(member_sql(path))
        for path, name in object_columns.items()
        if len(path) == 1
    }
    parsed_df = read_objects(
        df.withColumns(cell_exprs), dict.fromkeys(cell_exprs, MEMBERS)
    )
    for depth in sorted({len(path) for path in paths} - {1}):
        parsed_df = parsed_df.selectExpr(
            "*",
            *[
                f"try_variant_get({member_sql(path)}, '$', '{MEMBERS}') AS {name}"
                for path, name in object_columns.items()
                if len(path) == depth
            ],
        )

    def leaf_string_sql(leaf: LeafField) -> str:
        expr = f"CAST({member_sql(leaf.keys)} AS STRING)"
        # Null out object values, which are represented by their own leaves.
        if object_column := object_columns.get(tuple(leaf.keys)):
            expr = f"if({object_column} IS NULL, {expr}, NULL)"
        else:
            expr = f"if(to_json({member_sql(leaf.keys)}) LIKE '{{%', NULL, {expr})"
        return f"{expr} AS {quoted(leaf.column)}"

    empty_map_sql = f"CAST(map() AS MAP<STRING, STRING>) AS {EXACT_NUMBERS}"
    base_columns = map(quoted, df.drop("cells").columns)
    return _cast_leaf_columns(
        parsed_df.selectExpr(
            *base_columns, empty_map_sql, *map(leaf_string_sql, leaves)
        ),
        leaves,
    )


def other_leaves(df: DataFrame, leaves: Sequence[LeafField], key: str) -> DataFrame:
    """Collect any leaves without a column into one variant object per ``key``, by dotted path."""
    known_df = create_local_df(
        df.sparkSession, [(leaf.keys,) for leaf in leaves], "keys array<string>"
    )
    cells_df = df.select(key, explode("cells").alias("cell", "text"))
    values_by_path = map_from_entries(
        collect_list(struct(dotted_path(col("keys")), "value"))
    )
    return (
        leaf_rows(cells_df, "cell", "text", "VARIANT")
        .join(broadcast(known_df), "keys", "anti")
        .groupBy(key)
        .agg(to_variant_object(values_by_path).alias(OTHER_LEAVES))
    )


def widened(
    stored_df: DataFrame, changes: Sequence[tuple[LeafField, LeafField]]
) -> DataFrame:
    """Widen the column of each (old, new) leaf pair, as if it had been loaded with the new type."""
    string_exprs = {old.column: _leaf_to_string(old) for old, _ in changes}
    unchanged_numbers = map_filter(
        EXACT_NUMBERS, lambda column, _: ~column.isin(*string_exprs)
    )
    string_df = stored_df.withColumns(
        {**string_exprs, EXACT_NUMBERS: unchanged_numbers}
    )
    return _cast_leaf_columns(string_df, [new for _, new in changes])


def _cast_leaf_columns(string_df: DataFrame, leaves: Sequence[LeafField]) -> DataFrame:
    """Cast string columns to their leaf types, saving lossy values' text in ``exact_numbers``."""
    entries = []
    for leaf in leaves:
        if leaf.kind == "double":
            text = col(leaf.column)
            entries += [
                lit(leaf.column),
                when(_format_number(text.cast("double")) != text, text),
            ]
    column_exprs = {
        leaf.column: col(leaf.column).cast(leaf.column_type) for leaf in leaves
    }
    if entries:
        lossy_values = map_filter(create_map(*entries), lambda _, text: isnotnull(text))
        column_exprs[EXACT_NUMBERS] = map_concat(EXACT_NUMBERS, lossy_values)
    return string_df.withColumns(column_exprs)


def _leaf_to_string(leaf: LeafField) -> Column:
    if leaf.kind != "double":
        return col(leaf.column).cast("string")
    exact_text = try_element_at(EXACT_NUMBERS, lit(leaf.column))
    return coalesce(exact_text, _format_number(col(leaf.column)))


def _format_number(number: Column) -> Column:
    int_value = number.try_cast("bigint")
    return when(int_value == number, int_value.cast("string")).otherwise(
        number.cast("string")
    )


def _make_unique_column_name(keys: Sequence[str], used_names: Collection[str]) -> str:
    """Build a lowercase, SQL-safe column name, adding a numeric suffix on collision."""
    words = re.findall("[a-z0-9]+", snake_case("_".join(keys)))
    base_name = "_".join(words)[:MAX_NAME_LENGTH]
    candidates = (
        f"{base_name}_{suffix}" if suffix > 1 else base_name for suffix in count(1)
    )
    return next(candidate for candidate in candidates if candidate not in used_names)
