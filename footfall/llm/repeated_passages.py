"""Deduplicate lines and paragraphs across a corpus, keeping only the earliest occurrence.

Texts are split into units, each unit is normalised and hashed, and the digests are grouped over the
whole corpus. Short units such as "Yes." repeat by chance, so each unit is hashed together with
enough neighbours to reach a minimum word count, once extending right and once extending left.
Whole lines, paragraphs and texts are also hashed alone, as boilerplate is often below that minimum.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    count,
    get,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from footfall.llm.batches import chunk_slices, limit_arrow_batch_size, run_start_mask
from footfall.llm.rows import InputRows, join_group_totals
from footfall.llm.spans import bind, replace_spans, prefix_scan
from footfall.llm.words import (
    GOLDEN,
    NOT_ALPHANUMERIC,
    WHITE_SPACE,
    TokenizedTexts,
    range_hashes,
)
from footfall.operators.joins import join_lookup
from footfall.runtime import spread

UNIT_TYPES = ("paragraph", "line", "sentence")
MAX_RANK = 2**63 - 1
OCCURRENCES_SCHEMA = (
    "digest bigint, rank bigint, text_key bigint, start int, end int, is_echo boolean"
)


@dataclass(frozen=True)
class PassageConfig:
    """Configuration for splitting texts into units, and the minimum word count per digest.

    A ``paragraph`` ends at a blank line and a ``line`` at a line break. Web text often has a whole
    paragraph on one line, with copied passages in the middle, so ``sentence`` also splits lines
    after ``.``, ``!`` or ``?`` and before a capitalised word.

    Units longer than ``wrap_words`` are split at content-defined boundaries, which depend only on
    the surrounding words. This guarantees that any verbatim duplicate of
    ``min_words + 2 * wrap_words`` words is found, wherever in a line it starts and ends.

    ``min_words`` applies to runs of units. Whole texts and paragraphs are matched at any length, as
    are whole lines unless the units are paragraphs. Raising ``min_line_words`` exempts short lines
    and paragraphs, which also exempts all those written in a script without spaces.
    """

    kind: str = "line"
    min_words: int = 25
    wrap_words: int | None = None
    min_line_words: int = 1

    def __post_init__(self) -> None:
        if self.kind not in UNIT_TYPES or self.min_words < 1:
            raise ValueError(
                f"kind must be one of {', '.join(UNIT_TYPES)}, and min_words at least 1"
            )


def deduplicate_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig(), rank: str = "doc_id"
) -> DataFrame:
    """Keep the first occurrence of each passage, ordered by integer column ``rank``, then offset.

    Units are compared by a 64-bit digest of their words, ignoring case, whitespace and ASCII
    punctuation. Every row is returned with these columns, replacing any of the same name:
    ``removed``, the spans as offsets into the original text, including trailing whitespace and
    merged where they overlap; ``n_removed_chars``; and ``deduplicated_text``.

    Null and empty texts have no spans and are unchanged; long texts are not truncated. Null ranks
    sort last. Rows with equal rank, such as duplicate rows, are not deduplicated against each
    other. An empty input returns an empty result.
    """
    rows = InputRows(limit_arrow_batch_size(docs))
    join_keys = ["rank", "text_key"]
    keyed_df = spread(rows.frame).withColumns(
        {
            "rank": coalesce(rows[rank].cast("bigint"), lit(MAX_RANK)),
            "text_key": xxhash64(rows["text"]),
        }
    )
    occurrences_df = keyed_df.select(*join_keys, rows["text"].alias("text")).mapInArrow(
        lambda batches: _find_occurrences(batches, config), OCCURRENCES_SCHEMA
    )
    duplicates_df = (
        occurrences_df.groupBy("digest")
        .agg(F.min("rank").alias("earliest"), count("*").alias("n"))
        .filter("n > 1")
    )
    spans = sort_array(collect_set(struct("start", "end")))
    removals_df = (
        join_group_totals(occurrences_df, duplicates_df.drop("n"), "digest")
        .filter("rank > earliest OR is_echo")
        .groupBy(*join_keys)
        .agg(bind(spans, _merge_overlapping_spans).alias("removed"))
    )
    n_removed_chars = aggregate(
        "removed", lit(0).cast("bigint"), lambda acc, s: acc + s.end - s.start
    )
    result_df = (
        join_lookup(keyed_df, removals_df, join_keys)
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("n_removed_chars", n_removed_chars)
        .withColumn("deduplicated_text", replace_spans(rows["text"], col("removed")))
    )
    return rows.with_results(
        result_df, "removed", "n_removed_chars", "deduplicated_text"
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans in a sorted array. Adjacent spans remain separate duplicates."""

    def merge(max_ends: Column) -> Column:
        first_spans = F.filter(
            spans, lambda s, i: (i == 0) | (s.start >= get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends, lambda end, i: coalesce(get(spans, i + 1).start >= end, lit(True))
        )
        return zip_with(first_spans, ends, lambda span, end: span.withField("end", end))

    return bind(prefix_scan(spans.end, greatest), merge)


def _find_occurrences(
    batches: Iterator[pa.RecordBatch], config: PassageConfig
) -> Iterator[pa.RecordBatch]:
    """Yield all passage occurrences as batches matching ``OCCURRENCES_SCHEMA``.

    ``is_echo`` marks a duplicate of an earlier passage in the same text.
    """
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"])
    ):
        words = TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC)
        hashes = TokenizedTexts(pc.utf8_lower(chunk["text"]), NOT_ALPHANUMERIC).hashes()
        first_words, offsets, line_breaks = _unit_starts(words, hashes, config)
        unit_bounds = np.append(first_words, len(hashes))
        unit_text_indices = np.searchsorted(words.bounds, first_words, "right") - 1
        start_units, stop_units = _passage_ranges(
            unit_bounds, unit_text_indices, line_breaks, config
        )
        text_indices = unit_text_indices[start_units]
        digests = range_hashes(
            hashes, unit_bounds[start_units], unit_bounds[stop_units]
        )
        is_repeat = np.ones(len(digests), bool)
        is_repeat[
            np.unique(
                digests + text_indices.view(np.uint64) * GOLDEN, return_index=True
            )[1]
        ] = False
        text_ends = words.text_bounds[text_indices + 1] - 1
        end_offsets = np.minimum(
            np.append(offsets, len(words.data))[stop_units], text_ends
        )
        start, end = words.code_points(
            np.stack([offsets[start_units], end_offsets]), text_indices
        )
        yield pa.record_batch(
            {
                "digest": digests.view(np.int64),
                "rank": chunk["rank"].take(text_indices),
                "text_key": chunk["text_key"].take(text_indices),
                "start": start,
                "end": end,
                "is_echo": is_repeat,
            }
        )


def _unit_starts(
    words: TokenizedTexts, lowercase_hashes: np.ndarray, config: PassageConfig
) -> tuple[np.ndarray, ...]:
    """Return each unit's first word index, start offset and number of preceding line breaks.

    The start offset includes any leading bullet or quote.
    """

    def find_offsets(characters: bytes) -> np.ndarray:
        lookup_table = bytes(code in characters for code in range(256))
        return np.flatnonzero(
            np.frombuffer(words.data.tobytes().translate(lookup_table), bool)
        )

    def count_before_each_word(positions: np.ndarray) -> np.ndarray:
        next_words = np.searchsorted(words.starts, positions)
        return np.bincount(next_words, minlength=len(words.starts) + 1)[:-1]

    newlines = find_offsets(b"\n")
    spaces = find_offsets(WHITE_SPACE)
    line_breaks = count_before_each_word(newlines)
    line_breaks[words.bounds[:-1][words.counts > 0]] = 2
    is_unit_start = line_breaks >= (2 if config.kind == "paragraph" else 1)
    if config.kind == "sentence":
        initials = words.data[words.starts]
        is_capitalised = (initials >= ord("A")) & (initials <= ord("Z"))
        is_capitalised |= words.hashes() != lowercase_hashes
        follows_separator = np.isin(
            words.data[words.starts - 1], list(WHITE_SPACE + b"\"'([")
        )
        is_unit_start |= (
            is_capitalised | (count_before_each_word(find_offsets(b".!?")) > 0)
        ) & follows_separator
    if config.wrap_words and len(is_unit_start) > config.wrap_words:
        # Split each window of wrap_words words that has no boundary at its minimum-hash word.
        windows = sliding_window_view(
            lowercase_hashes * ~is_unit_start, config.wrap_words
        )
        is_unit_start[windows.argmin(axis=1) + np.arange(len(windows))] = True
    first_words = np.flatnonzero(is_unit_start)

    def offset_after_last(positions: np.ndarray) -> np.ndarray:
        return np.append(0, positions + 1)[
            np.searchsorted(positions, words.starts[first_words])
        ]

    offsets = np.where(
        line_breaks[first_words] > 0,
        offset_after_last(newlines),
        offset_after_last(spaces),
    )
    offsets = np.maximum(offsets, np.append(0, words.ends)[first_words])
    return first_words, offsets, line_breaks[first_words]


def _passage_ranges(
    unit_bounds: np.ndarray,
    text_indices: np.ndarray,
    line_breaks: np.ndarray,
    config: PassageConfig,
) -> tuple[np.ndarray, ...]:
    """Return the ranges of units to hash, deduplicated and sorted.

    These are the shortest ranges starting or ending at each unit that reach ``min_words`` within
    one text, plus all whole texts, paragraphs and lines.
    """

    def segment_ranges(
        is_start: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.append(np.flatnonzero(is_start), len(text_indices))
        has_min_words = np.diff(unit_bounds[bounds]) >= min_words
        return bounds[:-1][has_min_words], bounds[1:][has_min_words]

    unit_indices = np.arange(len(text_indices))
    ranges = [
        (
            unit_indices,
            np.searchsorted(unit_bounds, unit_bounds[:-1] + config.min_words),
        ),
        (
            np.searchsorted(unit_bounds, unit_bounds[1:] - config.min_words, "right")
            - 1,
            unit_indices + 1,
        ),
        segment_ranges(run_start_mask(text_indices), 1),
        segment_ranges(line_breaks >= 2, config.min_line_words),
    ]
    if config.kind != "paragraph":
        ranges.append(segment_ranges(line_breaks >= 1, config.min_line_words))
    starts, stops = np.concatenate(ranges, axis=1)
    in_bounds = (starts >= 0) & (stops <= len(text_indices))
    range_keys = np.sort(starts[in_bounds] * len(unit_bounds) + stops[in_bounds])
    starts, stops = np.divmod(range_keys[run_start_mask(range_keys)], len(unit_bounds))
    in_same_text = text_indices[starts] == text_indices[stops - 1]
    return starts[in_same_text], stops[in_same_text]
