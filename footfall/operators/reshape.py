"""Unpivot helpers that let many columns share a single scan and shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    posexplode,
    struct,
)

from footfall.functions.sql import array_of, nested_literal, quoted


def unpivot_levels(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    *,
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_columns``, ``column_name`` and a string ``level``."""
    exploded = df.select(
        *id_columns, posexplode(array_of(columns, "STRING")).alias("_index", "level")
    )
    if not keep_nulls:
        exploded = exploded.filter(isnotnull("level"))
    column_name = get(nested_literal(list(columns), "array<string>"), "_index")
    return exploded.select(*id_columns, column_name.alias("column_name"), "level")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_named_values(
    values: Mapping[str, Column], name_column: str, value_column: str
) -> Column:
    """Return a generator expression that emits one (name, value) row per entry of ``values``."""
    entries = [
        struct(lit(name).alias(name_column), column.alias(value_column))
        for name, column in values.items()
    ]
    return inline(array(*entries))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Aggregate each of ``columns``, returning one row per group and ``column_name``.

    Each aggregate is a SQL template with ``{x}`` as the column placeholder. All columns are
    aggregated in a single pass, and only the small aggregated result is unpivoted.
    """

    def build_struct_sql(column: str) -> str:
        fields = [
            f"{sql.format(x=quoted(column))} AS {name}"
            for name, sql in aggregates.items()
        ]
        return f"struct({', '.join(fields)})"

    wide_df = df.groupBy(*group_by).agg(
        expr(f"array({', '.join(map(build_struct_sql, columns))}) AS _all")
    )
    stats_by_column = map_from_arrays(
        nested_literal(list(columns), "array<string>"), "_all"
    )
    long_df = wide_df.select(
        *group_by, explode(stats_by_column).alias("column_name", "_one")
    )
    return long_df.select(*group_by, "column_name", "_one.*")
