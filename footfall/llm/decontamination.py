"""Detect benchmark passages in training documents using one FM-index per shard.

A shard is a few megabytes of whole documents within a scan task, so the search shuffles no text
and duplicate documents cost no more than the same number of distinct rows. Words are compared by
exact string match rather than by hash.
"""

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
)

from footfall.llm.batches import (
    lengths_to_offsets,
    broadcast_with_code,
    chunk_slices,
    limit_arrow_batch_size,
    to_list_array,
    concat_ranges,
    make_text_udf,
)
from footfall.llm.fm_index import FMIndex
from footfall.llm.rows import InputRows, split_item_blocks
from footfall.llm.spans import replace_spans
from footfall.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from footfall.operators.joins import join_lookup
from footfall.operators.reshape import union_by_name
from footfall.runtime import materialize, spread

SHARD_BYTES = 3 * 2**20
BENCHMARK_BLOCK_BYTES = 16 * 2**20
SPANS = "array<struct<start: int, end: int, first_word: int, n_words: int>>"
FINDINGS = f"n_words bigint, n_hit bigint, items array<string>, spans {SPANS}"
HITS = (
    "row bigint, items array<string>, runs array<struct<first_word: int, n_words: int>>"
)
# FM-index symbols: the document separator, and the first id assigned to the shard's vocabulary.
BETWEEN_DOCUMENTS, FIRST_WORD = 1, 2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Flag the words of each document covered by a ``window``-word n-gram of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Text is split into words on non-alphanumeric ASCII
    characters, and A to Z are lower-cased. An item shorter than ``window`` is a single n-gram. The
    benchmark is broadcast in blocks of ``block_bytes`` plus at most one item. Each shard is indexed
    once: with multiple blocks, the indexes are materialized and reused for every block.

    Returns every row of ``docs``, including duplicates, with these columns added or overwritten:
    ``n_words``; ``n_hit``; ``items``, the sorted ids of the matched items, as strings; ``spans``,
    the merged runs of matched words; and ``contaminated``, whether at least ``min_hit_percent``
    percent of the words matched.

    Null and empty texts have no words in either input, and texts are never truncated. Item ids are
    deduplicated in ``items``; an item with a null id still matches but is not listed. An empty
    benchmark matches nothing, and an empty corpus gives an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    input_rows = InputRows(limit_arrow_batch_size(docs))
    df = spread(input_rows.frame)
    text = input_rows["text"]
    blocks = split_item_blocks(benchmark, block_bytes)
    if len(blocks) == 1:
        searched_df = _search_transient_indexes(df, text, blocks[0], window)
    else:
        searched_df = _search_stored_indexes(df, text, blocks, window)
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    flagged_df = searched_df.select(*df.columns, "found.*").withColumn(
        "contaminated", is_contaminated
    )
    return input_rows.with_results(
        flagged_df, "n_words", "n_hit", "items", "spans", "contaminated"
    )


def remove_passages(findings_df: DataFrame) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from ``text``.

    Texts without spans, including null and empty ones, are unchanged, and long texts are never
    truncated. All rows and all other columns are preserved, regardless of column name.
    """
    input_rows = InputRows(findings_df)
    return input_rows.changing(
        "text", replace_spans(input_rows["text"], input_rows["spans"])
    )


def _search_transient_indexes(
    df: DataFrame, text: Column, block: DataFrame, window: int
) -> DataFrame:
    """Add a ``found`` column with the ``FINDINGS`` for one block, using task-local indexes."""
    phrases_broadcast = _broadcast_phrases(block, window)

    def search_texts(texts: pa.Array) -> tuple:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        items, runs = _IndexShard(words).search(phrases_broadcast.value)
        return _build_findings(words, items, runs)

    return df.withColumn(
        "found", make_text_udf(search_texts, FINDINGS, SHARD_BYTES)(text)
    )


def _search_stored_indexes(
    df: DataFrame, text: Column, blocks: Sequence[DataFrame], window: int
) -> DataFrame:
    """Add a ``found`` column with the ``FINDINGS`` for all blocks.

    Each block is searched against the materialized indexes, and its hits are materialized in turn.
    """
    numbered_df = materialize(df.withColumn("row", monotonically_increasing_id()))
    indexes_df = materialize(
        numbered_df.select("row", text.alias("text")).mapInArrow(
            _build_indexes, "shard binary"
        )
    )

    def search_block(block: DataFrame) -> DataFrame:
        phrases_broadcast = _broadcast_phrases(block, window)
        hits_df = materialize(
            indexes_df.mapInArrow(
                lambda batches: _search_shards(batches, phrases_broadcast.value), HITS
            )
        )
        phrases_broadcast.unpersist()
        return hits_df

    def merge_hits(texts: pa.Array, items: pa.Array, runs: pa.Array) -> tuple:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        flat_runs = runs.flatten()
        text_starts = words.bounds[pc.list_parent_indices(runs).to_numpy()]
        run_starts = text_starts + flat_runs.field("first_word").to_numpy()
        merged_runs = _merge_runs(
            words.bounds, run_starts, flat_runs.field("n_words").to_numpy()
        )
        return _build_findings(words, items, merged_runs)

    def collect_distinct(name: str) -> Column:
        return array_distinct(flatten(collect_list(name))).alias(name)

    hit_columns = ("items", "runs")
    hits_df = (
        union_by_name(map(search_block, blocks))
        .groupBy("row")
        .agg(*map(collect_distinct, hit_columns))
    )
    hits_or_empty = [coalesce(name, array()) for name in hit_columns]
    findings = make_text_udf(merge_hits, FINDINGS, SHARD_BYTES)(text, *hits_or_empty)
    return join_lookup(numbered_df, hits_df, ["row"]).withColumn("found", findings)


def _build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"], SHARD_BYTES)
    ):
        shard = _IndexShard(TokenizedTexts(chunk["text"], NOT_ALPHANUMERIC))
        yield pa.record_batch(
            {"shard": [cloudpickle.dumps((chunk["row"].to_numpy(), shard))]}
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch], phrases: "_Phrases"
) -> Iterator[pa.RecordBatch]:
    for pickled_shard in (
        pickled_shard for batch in batches for pickled_shard in batch["shard"]
    ):
        row_ids, shard = pickle.loads(pickled_shard.as_py())
        items, runs = shard.search(phrases)
        result_batch = pa.record_batch({"row": row_ids, "items": items, "runs": runs})
        yield result_batch.filter(pc.greater(pc.list_value_length(runs), 0))


def _broadcast_phrases(block: DataFrame, window: int) -> Broadcast:
    items = block.select(col("item").cast("string"), "text").toArrow()
    return broadcast_with_code(block.sparkSession, _Phrases.of(items, window))


@dataclass(frozen=True)
class _Phrases:
    """Benchmark n-grams, stored as ranges of ``words``, which holds indices into ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window: int) -> "_Phrases":
        words = TokenizedTexts(block["text"].combine_chunks(), NOT_ALPHANUMERIC)
        encoded = words.spellings().dictionary_encode()
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        item_indices = np.repeat(
            np.arange(len(ngram_counts), dtype=np.int32), ngram_counts
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            concat_ranges(words.bounds[:-1], ngram_counts).astype(np.int32),
            np.minimum(words.counts, window).astype(np.int32)[item_indices],
            item_indices,
            block["item"].combine_chunks(),
        )


class _IndexShard:
    """Word-level FM-index over a shard of texts, searchable without the original text."""

    def __init__(self, words: TokenizedTexts) -> None:
        encoded = words.spellings().dictionary_encode()
        symbols = encoded.indices.to_numpy() + FIRST_WORD
        self._vocabulary = encoded.dictionary
        self._bounds = words.bounds
        self._index = FMIndex(np.insert(symbols, words.bounds[1:], BETWEEN_DOCUMENTS))

    def search(self, phrases: _Phrases) -> tuple[pa.Array, pa.Array]:
        """Return the matching item ids and the maximal runs of matched words for each text."""
        index, offsets = self._index, self._bounds
        shard_symbols = pc.add(
            pc.index_in(phrases.vocabulary, self._vocabulary), FIRST_WORD
        )
        query_symbols = shard_symbols.fill_null(-1).to_numpy()[phrases.words]
        first_rows, counts = index.search(
            query_symbols, phrases.starts, phrases.lengths
        )

        # Identical phrases match the same index rows, so deduplicate them before locating.
        matched = np.flatnonzero(counts)
        (first_rows, counts, lengths), unique_phrase_ids = np.unique(
            [first_rows[matched], counts[matched], phrases.lengths[matched]],
            axis=1,
            return_inverse=True,
        )
        hit_phrase_ids = np.repeat(np.arange(len(counts)), counts)
        positions = index.locate(concat_ranges(first_rows, counts))
        text_indices = (
            np.searchsorted(offsets + np.arange(len(offsets)), positions, "right") - 1
        )

        item_ids = phrases.item_ids.take(phrases.items[matched]).to_pylist()
        phrase_items = zip(unique_phrase_ids, item_ids, strict=True)
        items = _items_per_text(
            len(offsets) - 1, text_indices, hit_phrase_ids, phrase_items
        )
        return items, _merge_runs(
            offsets, positions - text_indices, lengths[hit_phrase_ids]
        )


def _merge_runs(
    offsets: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent word ranges within each text delimited by ``offsets``."""
    total_words = offsets[-1]
    text_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start_counts = np.bincount(starts, minlength=total_words + 1)
    is_hit = (
        np.cumsum(
            start_counts - np.bincount(starts + lengths, minlength=total_words + 1)
        )[:-1]
        > 0
    )
    continues_run = is_hit[:-1] & is_hit[1:] & (text_indices[:-1] == text_indices[1:])
    run_starts = np.flatnonzero(is_hit & ~np.append(False, continues_run))
    run_ends = np.flatnonzero(is_hit & ~np.append(continues_run, False))
    fields = np.array(
        [run_starts - offsets[text_indices[run_starts]], run_ends - run_starts + 1],
        np.int32,
    )
    runs = pa.StructArray.from_arrays(list(fields), ["first_word", "n_words"])
    return to_list_array(runs, np.searchsorted(run_starts, offsets))


def _build_findings(words: TokenizedTexts, items: pa.Array, runs: pa.Array) -> tuple:
    """Build the ``FINDINGS`` fields, converting word runs to spans with code point offsets."""
    run_offsets = runs.offsets.to_numpy()
    text_indices = pc.list_parent_indices(runs).to_numpy()
    first_word, n_words = (field.to_numpy() for field in runs.values.flatten())
    run_starts = words.bounds[text_indices] + first_word
    fields = {
        "start": words.code_points(words.starts[run_starts], text_indices),
        "end": words.code_points(words.ends[run_starts + n_words - 1], text_indices),
        "first_word": first_word,
        "n_words": n_words,
    }
    spans = to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), run_offsets
    )
    sorted_items = list(map(sorted, items.to_pylist()))
    return (
        words.counts,
        np.diff(lengths_to_offsets(n_words)[run_offsets]),
        sorted_items,
        spans,
    )


def _items_per_text(
    n_texts: int, owners: np.ndarray, phrase_ids: np.ndarray, phrase_items: zip
) -> pa.Array:
    items_by_phrase = {}
    for phrase_id, item_id in phrase_items:
        items_by_phrase.setdefault(phrase_id, set()).add(item_id)
    items_by_text = [set() for _ in range(n_texts)]
    for text_index, phrase_id in set(
        zip(owners.tolist(), phrase_ids.tolist(), strict=True)
    ):
        items_by_text[text_index] |= items_by_phrase[phrase_id]
    return pa.array(
        [list(items - {None}) for items in items_by_text], pa.list_(pa.string())
    )
