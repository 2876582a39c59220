"""Helpers for expressions over many columns.

Wide projections are built as SQL strings, which takes one JVM call per column instead of one per
operator.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def column_list_sql(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted SQL identifiers."""
    return ", ".join(quoted(name) for name in names)


def array_of(names: Iterable[str], element_type: str) -> Column:
    """Combine the named columns into an array, casting each to ``element_type``."""
    elements = ", ".join(f"CAST({quoted(name)} AS {element_type})" for name in names)
    return expr(f"array({elements})")


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)
