"""Document fingerprints based on locally consistent parsing.

Texts are parsed bottom-up, as in Mehlhorn, Sundar and Uhrig (1997). Runs of equal symbols are
collapsed into one symbol. Deterministic coin tossing (Cole and Vishkin, 1986) then assigns each
symbol a small label that depends only on that symbol and the previous three, and a phrase starts at
every local maximum of the labels. Each phrase gets a name, which is a hash of its symbols, and the
names are parsed recursively until only one remains.

Parsing is position-independent. Equal substrings therefore parse identically at any offset, except
for a few boundary phrases per level, and share all their interior phrase hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    greatest,
    lit,
    when,
    zip_with,
)

from footfall.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    run_start_mask,
    make_text_udf,
)
from footfall.llm.rows import InputRows
from footfall.llm.words import GOLDEN, as_code_points, mix64

# Three rounds reduce 64-bit hashes to eight labels, so a phrase has fewer than 20 symbols.
COIN_TOSS_ROUNDS = 3
HASH_MULTIPLIERS = mix64(np.arange(1, 33, dtype=np.uint64)) | 1
# Parsing uses about 60 bytes per character; chunks of this size fit in the CPU caches.
PARSE_CHUNK_BYTES = 128 * 2**10
EMPTY_SLOT = -1
PHRASES_SCHEMA = "phrases array<struct<level: int, start: int, end: int, name: bigint>>"


class Phrases(NamedTuple):
    """Parallel arrays of each phrase's text index, parse level, offsets in the text, and hash."""

    owners: np.ndarray
    levels: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    names: np.ndarray


def add_fingerprints(
    docs: DataFrame, *, slots: int = 64, min_chars: int = 8
) -> DataFrame:
    """Add ``signature`` and ``fingerprint`` columns, replacing any existing ones.

    ``signature`` is the hash of the full text and identifies exact duplicates. ``fingerprint`` is a
    MinHash sketch of the signature and of all phrases of at least ``min_chars`` characters: they
    are hashed into ``slots`` slots, each of which keeps its minimum. Compare fingerprints with
    ``estimate_jaccard``. No shuffle is required.

    Equal texts, including duplicate rows, get equal results. Null is treated as empty text, which
    has signature 0 and only empty slots. Long texts are not truncated. Empty input returns an empty
    result.
    """
    if slots < 1:
        raise ValueError("a fingerprint needs at least one slot")

    def compute_fingerprints(texts: pa.Array) -> tuple:
        phrases, root_hashes = parse_phrases(texts, min_chars)
        non_empty = np.flatnonzero(root_hashes)
        hashes = mix64(np.append(phrases.names, root_hashes[non_empty]))
        text_indices = phrases.owners
        slot_indices = np.append(text_indices, non_empty) * slots + (
            (hashes >> 32) % slots
        ).view(np.int64)
        min_hashes = np.full(len(texts) * slots, EMPTY_SLOT, np.int32)
        np.minimum.at(
            min_hashes.view(np.uint32), slot_indices, hashes.astype(np.uint32) >> 1
        )
        return root_hashes.view(np.int64), to_list_array(
            min_hashes, np.arange(len(texts) + 1) * slots
        )

    rows = InputRows(limit_arrow_batch_size(docs))
    schema = "signature bigint, fingerprint array<int>"
    result_col = make_text_udf(compute_fingerprints, schema, PARSE_CHUNK_BYTES)(
        rows["text"]
    )
    fingerprinted = rows.frame.withColumn("found", result_col).select("*", "found.*")
    return rows.with_results(fingerprinted, "signature", "fingerprint")


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for equal texts, including two empty ones, and null if either fingerprint is null.
    """

    def compare_slots(left_slot: Column, right_slot: Column) -> Column:
        return when(
            greatest(left_slot, right_slot) != EMPTY_SLOT, left_slot == right_slot
        )

    comparisons = array_compact(zip_with(left, right, compare_slots))
    return 1 - array_size(array_remove(comparisons, True)) / greatest(
        array_size(comparisons), lit(1)
    )


def add_phrases(docs: DataFrame, *, min_chars: int = 64) -> DataFrame:
    """Add or replace a ``phrases`` column listing the phrases of at least ``min_chars`` characters.

    Each phrase has a 1-based ``level``, a ``start``, an ``end`` and a ``name`` (its hash). Phrases
    are sorted by start, then by descending length. Equal names identify equal substrings across
    documents and offsets. Null and empty texts have no phrases; other edge cases are handled as in
    ``add_fingerprints``.
    """

    def extract_phrases(texts: pa.Array) -> list:
        phrases, _ = parse_phrases(texts, min_chars)
        order = np.lexsort([-phrases.ends, phrases.starts, phrases.owners])
        text_indices, *int_fields, names = (field[order] for field in phrases)
        fields = [
            *(int_field.astype(np.int32) for int_field in int_fields),
            names.view(np.int64),
        ]
        structs = pa.StructArray.from_arrays(fields, ["level", "start", "end", "name"])
        return [
            to_list_array(
                structs, np.searchsorted(text_indices, np.arange(len(texts) + 1))
            )
        ]

    rows = InputRows(limit_arrow_batch_size(docs))
    phrases_col = make_text_udf(extract_phrases, PHRASES_SCHEMA, PARSE_CHUNK_BYTES)(
        rows["text"]
    ).phrases
    return rows.with_results(rows.frame.withColumn("phrases", phrases_col), "phrases")


def parse_phrases(texts: pa.Array, min_chars: int) -> tuple[Phrases, np.ndarray]:
    """Return phrases of at least ``min_chars`` characters and each text's root hash (0 if empty)."""
    code_points, text_offsets = as_code_points(texts)
    is_non_empty = np.diff(text_offsets) > 0
    names = code_points + np.uint64(1)
    char_offsets = np.arange(len(code_points) + 1)
    is_first = np.zeros(len(code_points), bool)
    is_first[text_offsets[:-1][is_non_empty]] = True

    phrase_batches = [(char_offsets[:0], char_offsets[:0], char_offsets[:0], names[:0])]
    level = 0
    while not is_first.all():
        level += 1
        for merge_step in (_collapse_runs, _group_into_phrases):
            bounds, names = merge_step(names, is_first)
            if len(bounds) == len(char_offsets):
                continue
            char_offsets = char_offsets[bounds]
            is_first = is_first[bounds[:-1]]
            new = np.flatnonzero(
                (np.diff(char_offsets) >= min_chars) & (np.diff(bounds) > 1)
            )
            phrase_batches.append(
                (
                    np.full(len(new), level),
                    char_offsets[new],
                    char_offsets[new + 1],
                    names[new],
                )
            )
    root_hashes = np.zeros(len(texts), np.uint64)
    root_hashes[is_non_empty] = names

    levels, starts, ends, names = map(np.concatenate, zip(*phrase_batches, strict=True))
    text_indices = np.searchsorted(text_offsets, starts, "right") - 1
    return (
        Phrases(
            text_indices,
            levels,
            starts - text_offsets[text_indices],
            ends - text_offsets[text_indices],
            names,
        ),
        root_hashes,
    )


def _collapse_runs(
    names: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundaries and hashes of runs of equal symbols. A single symbol keeps its hash."""
    bounds = np.append(np.flatnonzero(run_start_mask(names) | is_first), len(names))
    return bounds, names[bounds[:-1]] + (np.diff(bounds) - 1).view(np.uint64) * GOLDEN


def _group_into_phrases(
    names: np.ndarray, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return phrase boundaries and hashes for a sequence in which adjacent symbols differ."""
    labels = names
    for _ in range(COIN_TOSS_ROUNDS):
        labels = _deterministic_coin_toss(labels, is_first)
    is_phrase_start = is_first.copy()
    middle = labels[1:-1]
    is_phrase_start[1:-1] |= (
        (middle > labels[:-2]) & (middle > labels[2:]) & ~(is_first[:-2] | is_first[2:])
    )
    bounds = np.append(np.flatnonzero(is_phrase_start), len(names))
    starts, lengths = bounds[:-1], np.diff(bounds)
    positions = np.arange(len(names)) - np.repeat(starts, lengths)
    prefix_sums = np.cumsum(names * HASH_MULTIPLIERS.take(positions, mode="clip"))[
        bounds[1:] - 1
    ]
    hashes = mix64(np.diff(prefix_sums, prepend=np.uint64(0)))
    singletons = np.flatnonzero(lengths == 1)
    hashes[singletons] = names[starts[singletons]]
    return bounds, hashes


def _deterministic_coin_toss(labels: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Replace each label with the index and value of the lowest bit differing from its predecessor.

    Adjacent labels that differ remain different. A text's first label has no predecessor and uses
    bit 0.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[is_first] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit > 0)
