"""Group spelling variants using an exact similarity join on words at edit distance 1.

The join uses asymmetric chunks (Qin et al., 2011). One word contributes two disjoint chunks, its
halves, and the other its positional grams of the same sizes. A single edit affects at most one
chunk, so the other chunk matches a gram: the first at the same position, or the second shifted by
-1, 0 or 1 for a deletion, substitution or insertion. Grams at other positions cannot match and are
not generated.

The join keys are skewed: thousands of words can share a half such as "ation". Rather than pairing
them all, the join recursively splits the other half, which must contain the edit, until few words
share all chunks. Spark does the splitting while a bucket is too large for one task; after that it
continues within the task.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    inline,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from footfall.llm.batches import lengths_to_offsets, concat_ranges
from footfall.llm.rows import InputRows
from footfall.llm.words import as_code_points, range_hashes, mix64
from footfall.operators.joins import join_lookup
from footfall.runtime import materialize, repartition_if_small, get_task_slots

LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
# Target tile size in characters, and the per-entry overhead added to each word's length.
TILE_CHARS, ENTRY_CHARS = 1_000_000, 16
# Two chunks, plus one gram per chunk at each of three shifts.
ENTRIES_PER_WORD = 8
# Join a bucket once either side has at most this many entries, keeping the pair count linear.
SMALL_GROUP_SIZE = 3


def word_occurrences(
    docs: DataFrame, min_length: int = 7, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null and empty texts produce no rows, long texts are not truncated, and
    duplicate rows are not removed. Other columns are ignored.
    """
    rows = InputRows(docs)
    matches = regexp_extract_all(
        rows["text"], lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    # explode_outer stops the optimizer from inferring a filter that would evaluate the regex again.
    exploded = repartition_if_small(rows.frame).select(
        rows["doc_id"], explode_outer(matches)
    )
    lowercased = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return (
        exploded.toDF("doc_id", "word")
        .filter(isnotnull("word"))
        .withColumn("word", lowercased)
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, filtered by minimum length and count."""
    rows = InputRows(occurrences)
    long_words = rows.frame.filter(length(rows["word"]) >= max(min_length, 1))
    counts = long_words.groupBy(rows["word"].alias("word")).agg(count("*").alias("n"))
    return counts.filter(col("n") >= min_count)


def group_variants(
    words: DataFrame, ratio: float = 10, tile_chars: int = TILE_CHARS
) -> DataFrame:
    """Map each ``word`` and ``n`` from ``count_words`` to its canonical spelling.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point, and
    ``n_near`` is a word's neighbor count. ``form`` is its most frequent neighbor, with ties broken
    by code-point order, provided that neighbor's count ``form_n`` is at least ``ratio`` times
    ``n``; otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if
    it has no form. Words are compared in full whatever their length. Empty input returns no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "ratio must be above 1, or two words could be each other's form"
        )
    words = materialize(words.select("word", "n"))
    most_frequent = F.min(struct((-col("near_n")).alias("order"), "near", "near_n"))
    neighbor_stats = (
        find_one_edit_pairs(words, tile_chars)
        .groupBy("word")
        .agg(count("*").alias("n_near"), most_frequent.alias("best"))
    )
    form = when(col("best.near_n") >= ratio * col("n"), col("best"))
    word_forms = materialize(
        words.join(neighbor_stats, "word", "left").select(
            *("word", form.near.alias("form"), "n"),
            *(zeroifnull("n_near").alias("n_near"), form.near_n.alias("form_n")),
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, tile_chars: int = TILE_CHARS) -> DataFrame:
    """Return ``word``, ``near`` and ``near_n`` for all pairs at edit distance 1, in both orders.

    ``words`` is read several times, so materialize it if it is expensive to compute.
    """
    entry_size = length("word") + ENTRY_CHARS
    total_size = ENTRIES_PER_WORD * (words.agg(F.sum(entry_size)).first()[0] or 0)
    # A null shift marks a word's chunk entry; other shifts mark its gram entries, matched against
    # words of the given length. The edit lies in the range [low, high) of the chunked word.
    initial_entries = (
        words.select(
            "word", "n", explode(array(*map(lit, (None, -1, 0, 1)))).alias("shift")
        )
        .withColumn("length", length("word") - zeroifnull("shift"))
        .withColumns({"low": lit(0), "high": col("length")})
        .filter("length > 0")
    )
    entries = _split_skewed_entries(initial_entries, lit(True))
    while True:
        bucket_sizes = (
            entries.filter("high - low > 1")
            .groupBy("bucket")
            .agg(F.sum(entry_size).alias("size"))
        )
        skewed_buckets = materialize(bucket_sizes.filter(col("size") > tile_chars))
        if skewed_buckets.isEmpty():
            break
        entries = _split_skewed_entries(
            join_lookup(entries, skewed_buckets, ["bucket"]), isnotnull("size")
        )
    num_tiles = total_size // tile_chars + 1
    return (
        entries.select("word", "n", "shift", "low", "high", "bucket")
        .withColumn("tile", pmod("bucket", lit(num_tiles)))
        .repartition(max(get_task_slots(words.sparkSession), num_tiles // 64), "tile")
        .groupBy("tile")
        .applyInArrow(_join_tile, "word string, near string, near_n bigint")
    )


def _split_skewed_entries(entries: DataFrame, is_skewed: Column) -> DataFrame:
    """Split each skewed entry's range in half, and bucket entries by the text outside the range."""
    low = col("low")
    high = col("high")
    mid = shiftright(col("low") + col("high"), 1)

    def make_range(start: Column, end: Column) -> Column:
        return struct(start.alias("low"), end.alias("high"))

    halves = array(make_range(low, mid), make_range(mid, high))
    ranges = when(is_skewed & (high - low > 1), halves).otherwise(
        array(make_range(low, high))
    )
    chunks = left("word", low), right("word", col("length") - high)
    split_entries = entries.select("word", "n", "shift", "length", inline(ranges))
    return split_entries.withColumn("bucket", xxhash64("length", low, high, *chunks))


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops per pass."""
    links = word_forms.filter(isnotnull("form")).select(
        "word", col("form").alias("root")
    )
    while True:
        next_links = links.select(
            col("word").alias("root"), col("root").alias("further")
        )
        joined = materialize(links.join(next_links, "root", "left"))
        links = joined.select("word", coalesce("further", "root").alias("root"))
        if joined.filter(isnotnull("further")).isEmpty():
            return links


class _Entries(NamedTuple):
    rows: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    buckets: np.ndarray

    def taking(self, selector: np.ndarray) -> "_Entries":
        return _Entries(*[field[selector] for field in self])


def _join_tile(tile: pa.Table) -> pa.Table:
    code_points, offsets = as_code_points(tile["word"].combine_chunks())
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    word_rows = []
    neighbor_rows = []

    def common_prefix_lengths(
        left_starts: np.ndarray, right_starts: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Count the leading code points that match at each pair of offsets, up to ``limits``."""
        mismatches = np.flatnonzero(
            code_points[concat_ranges(left_starts, limits)]
            != code_points[concat_ranges(right_starts, limits)]
        )
        pair_offsets = lengths_to_offsets(limits)
        first_mismatch = np.append(mismatches, pair_offsets[-1])[
            np.searchsorted(mismatches, pair_offsets[:-1])
        ]
        return np.minimum(first_mismatch - pair_offsets[:-1], limits)

    for chunk_entries, gram_rows in _generate_candidates(tile, code_points, starts):
        chunk_rows = chunk_entries.rows
        pair_lengths = np.stack([lengths[chunk_rows], lengths[gram_rows]])
        prefix_len = common_prefix_lengths(
            starts[chunk_rows], starts[gram_rows], pair_lengths.min(axis=0)
        )
        # Both chunks can match despite an edit. To avoid duplicates, keep a pair only in the range
        # that contains its first mismatch.
        edit_pos = np.minimum(prefix_len, lengths[chunk_rows] - 1)
        suffix_len = pair_lengths.max(axis=0) - prefix_len - 1
        in_range = (
            (suffix_len >= 0)
            & (chunk_entries.lows <= edit_pos)
            & (edit_pos < chunk_entries.highs)
        )
        chunk_rows = chunk_rows[in_range]
        gram_rows = gram_rows[in_range]
        suffix_len = suffix_len[in_range]
        is_neighbor = (
            common_prefix_lengths(
                offsets[chunk_rows + 1] - suffix_len,
                offsets[gram_rows + 1] - suffix_len,
                suffix_len,
            )
            == suffix_len
        )
        word_rows.append(chunk_rows[is_neighbor])
        neighbor_rows.append(gram_rows[is_neighbor])
    neighbors = tile.select(["word", "n"]).take(np.concatenate(neighbor_rows))
    columns = [tile["word"].take(np.concatenate(word_rows)), *neighbors.columns]
    return pa.table(columns, ["word", "near", "near_n"])


def _generate_candidates(
    tile: pa.Table, code_points: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[_Entries, np.ndarray]]:
    """Yield chunk entries and the row indices of their matching grams, one split level at a time."""
    is_gram = tile["shift"].is_valid().to_numpy()
    shifts = tile["shift"].fill_null(0).to_numpy()
    lows, highs, buckets = (tile[name].to_numpy() for name in ("low", "high", "bucket"))
    entries = _Entries(np.arange(len(tile)), lows, highs, buckets.view(np.uint64))
    while len(entries.rows):
        entries = entries.taking(np.lexsort([is_gram[entries.rows], entries.buckets]))
        _, bucket_starts, sizes = np.unique(
            entries.buckets, return_index=True, return_counts=True
        )
        gram_counts = np.add.reduceat(
            is_gram[entries.rows], bucket_starts, dtype=np.int64
        )
        bucket_idx = np.repeat(np.arange(len(sizes)), sizes)
        is_skewed = (np.minimum(gram_counts, sizes - gram_counts) > SMALL_GROUP_SIZE)[
            bucket_idx
        ]
        is_skewed &= entries.highs - entries.lows > 1

        chunk_idx = np.flatnonzero(~is_skewed & ~is_gram[entries.rows])
        gram_idx = concat_ranges(
            (bucket_starts + sizes - gram_counts)[bucket_idx[chunk_idx]],
            gram_counts[bucket_idx[chunk_idx]],
        )
        yield entries.taking(
            np.repeat(chunk_idx, gram_counts[bucket_idx[chunk_idx]])
        ), entries.rows[gram_idx]

        rows, lows, highs, buckets = entries.taking(is_skewed)
        mids = (lows + highs) // 2
        shifted_starts = starts[rows] + shifts[rows]
        chunk_hashes = range_hashes(
            code_points,
            np.append(starts[rows] + lows, shifted_starts + mids),
            np.append(starts[rows] + mids, shifted_starts + highs),
        )
        entries = _Entries(
            np.tile(rows, 2),
            np.append(mids, lows),
            np.append(highs, mids),
            mix64(np.append(buckets, ~buckets)) + chunk_hashes,
        )
