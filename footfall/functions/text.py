"""String expressions for placeholder values and composite keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when


def is_unknown(column: str, placeholders: Sequence[str]) -> Column:
    """Return true where the column is null or one of the placeholders."""
    return coalesce(col(column).isin(*placeholders), lit(True))


def replace_unknown(
    column: str, placeholders: Sequence[str], fill_value: str
) -> Column:
    """Replace nulls and placeholders in the column with ``fill_value``."""
    return when(is_unknown(column, placeholders), fill_value).otherwise(col(column))


def composite_key(*columns: str) -> Column:
    """Concatenate columns with underscores, matching the tracker's id format."""
    return concat_ws("_", *columns)
