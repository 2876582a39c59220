"""Reassemble multiline CSV records from files whose blocks are read in parallel.

Whether a line feed ends a record depends on all preceding quotes, which is why Spark's
``multiLine`` option reads each file in a single task. However, two flags fully describe the quote
state transition of any span of text: whether it ends inside a quoted field when it starts outside
one (``opens``), and when it starts inside one (``stays``). Transitions compose, so they are
computed per line, per block, and then across a file's blocks to get each block's initial state.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lag,
    last,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from footfall.operators.joins import join_lookup
from footfall.runtime import materialize

# Only a quote at the start of a field opens a quoted field; stray quotes elsewhere are literal.
QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?>{QUOTED_PREFIX_PATTERN}"[^,]*+|[^,"][^,]*+|),)*+{QUOTED_PREFIX_PATTERN}\z'
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def merge_multiline_records(
    lines_df: DataFrame, file_key: Sequence[str], block_column: str
) -> DataFrame:
    """Merge ``line_text`` rows into one row per record. ``line_id`` must increase within a file.

    The ``file_key`` columns identify a file, and ``block_column`` orders its blocks. Each record
    has the ``file_key`` columns, the ``line_id`` of its first line, its ``line_count``, and its
    full ``line_text`` without a trailing carriage return. An unclosed quote consumes all lines up
    to the next quote or the end of the file.
    """
    line_text = col("line_text")
    block_key = [*file_key, block_column]
    block_window = Window.partitionBy(*block_key).orderBy("line_id")
    file_window = Window.partitionBy(*file_key).orderBy("line_id")
    flagged_df = lines_df.withColumns(
        {
            "opens": line_text.rlike(UNCLOSED_QUOTE_PATTERN),
            "stays": concat(lit('"'), line_text).rlike(UNCLOSED_QUOTE_PATTERN),
        }
    )
    blocks_df = (
        _compose_quote_transitions(flagged_df.drop("line_text"), block_window)
        .groupBy(*block_key)
        .agg(
            F.min("line_id").alias("line_id"),
            _last_line_value("opens"),
            _last_line_value("stays"),
        )
    )
    starts_open = lag("opens", 1, False).over(file_window).alias("starts_open")
    initial_states_df = _compose_quote_transitions(blocks_df, file_window).select(
        *block_key, starts_open
    )

    record_index = count_if(~col("is_open")).over(
        block_window.rowsBetween(CUMULATIVE_FRAME[0], -1)
    )
    fragments_df = materialize(
        _compose_quote_transitions(
            join_lookup(flagged_df, initial_states_df, block_key), block_window
        )
        .withColumn("is_open", expr("if(starts_open, stays, opens)"))
        .withColumns({"ended": record_index, "line_count": lit(1)})
        .groupBy(*block_key, "ended", expr("starts_open AND ended = 0 AS continues"))
        .agg(*_line_merge_exprs(), _last_line_value("is_open"))
    )
    # At most two fragments per block belong to records that span blocks; only those are reshuffled.
    spans_blocks = col("continues") | col("is_open")
    merged_df = (
        fragments_df.filter(spans_blocks)
        .withColumn(
            "begun",
            count_if(~col("continues")).over(
                file_window.rowsBetween(*CUMULATIVE_FRAME)
            ),
        )
        .groupBy(*file_key, "begun")
        .agg(*_line_merge_exprs())
        .drop("begun")
    )
    records_df = (
        fragments_df.filter(~spans_blocks)
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )
    return records_df.withColumn("line_text", regexp_replace(line_text, r"\r\z", ""))


def _compose_quote_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Replace ``opens`` and ``stays`` with the cumulative transition through the current row.

    Each row either preserves the quote state, toggles it, or resets it to a fixed value.
    """
    cumulative_window = window.rowsBetween(*CUMULATIVE_FRAME)
    opens = col("opens")
    stays = col("stays")
    flips = col("flips")
    reset_offset = last(when(opens == stays, opens.cast("int") + flips), True).over(
        cumulative_window
    )

    def ends_in_quotes(initial_state: int) -> Column:
        return (coalesce("settled", lit(initial_state)) + flips) % 2 == 1

    return (
        transitions_df.withColumn(
            "flips", count_if(opens & ~stays).over(cumulative_window)
        )
        .withColumn("settled", reset_offset)
        .withColumns({"opens": ends_in_quotes(0), "stays": ends_in_quotes(1)})
        .drop("flips", "settled")
    )


def _last_line_value(column: str) -> Column:
    return max_by(column, "line_id").alias(column)


def _line_merge_exprs() -> list[Column]:
    sorted_lines = sort_array(collect_list(struct("line_id", "line_text")))
    return [
        F.min("line_id").alias("line_id"),
        F.sum("line_count").cast("int").alias("line_count"),
        array_join(sorted_lines.line_text, "\n").alias("line_text"),
    ]
