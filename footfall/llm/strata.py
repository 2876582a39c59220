"""Build and search one shard of a length-stratified inverted index.

A document's length affects its score only through an integer normaliser. Documents with the same
normaliser form a stratum, within which postings with equal term frequency have the same impact.
Each term's postings are therefore stored in runs, sorted by stratum and then by descending
frequency. A run references only its *grade*: a (stratum, frequency) pair whose impact is computed
once.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    run_start_mask,
)
from footfall.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

# Number of strata scored in a search's first batch. Each later batch is four times larger.
INITIAL_STRATA_BATCH = 16


class Postings(NamedTuple):
    """The postings arrays of a shard, stored as 32-bit integers."""

    term_documents: np.ndarray
    term_runs: np.ndarray
    run_grades: np.ndarray
    run_sizes: np.ndarray
    grade_strata: np.ndarray
    grade_frequencies: np.ndarray
    documents: np.ndarray


SHARD_SCHEMA = (
    "doc_ids array<bigint>, normalisers array<bigint>, terms binary, "
    + ", ".join(f"{name} binary" for name in Postings._fields)
)


def pack_shard(
    docs: pa.RecordBatch, normaliser: Callable[[int], int]
) -> dict[str, object] | None:
    """Build a ``SHARD_SCHEMA`` row from ``doc_id`` and ``text``; return None if there are no terms.

    Documents are indexed in ``doc_id`` order, so breaking ties by index or by id is equivalent.
    """
    docs = docs.sort_by("doc_id")
    tokens = TokenizedTexts(docs["text"], NOT_ALPHANUMERIC)
    if not len(tokens.starts):
        return None
    normalisers, strata = np.unique(
        list(map(normaliser, tokens.counts.tolist())), return_inverse=True
    )
    encoded = tokens.spellings().dictionary_encode()
    term_doc_keys = (
        encoded.indices.to_numpy().astype(np.int64) * len(docs) + tokens.owners()
    )
    unique_keys, frequencies = np.unique(term_doc_keys, return_counts=True)
    terms, doc_indices = np.divmod(unique_keys, len(docs))

    max_freq = frequencies.max()
    grade_keys, grades = np.unique(
        strata[doc_indices] * max_freq + max_freq - frequencies, return_inverse=True
    )
    order = np.argsort(terms * len(grade_keys) + grades, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(grades[order]))
    postings = Postings(
        term_documents=np.bincount(terms),
        term_runs=np.bincount(terms[run_starts]),
        run_grades=grades[order[run_starts]],
        run_sizes=np.diff(run_starts, append=len(order)),
        grade_strata=grade_keys // max_freq,
        grade_frequencies=max_freq - grade_keys % max_freq,
        documents=doc_indices[order],
    )
    vocabulary = to_list_array(
        encoded.dictionary.cast(pa.binary()), [0, len(encoded.dictionary)]
    )
    return {
        "doc_ids": docs["doc_id"].to_pylist(),
        "normalisers": normalisers,
        "terms": pc.binary_join(vocabulary, b" ")[0].as_py(),
        **{
            name: values.astype("<i4").tobytes()
            for name, values in postings._asdict().items()
        },
    }


def unpack_postings(row: pa.RecordBatch, name: str) -> np.ndarray:
    """Read the named ``Postings`` array from a ``SHARD_SCHEMA`` row."""
    return np.frombuffer(row[name][0].as_buffer(), "<i4")


def lookup_term_ids(row: pa.RecordBatch, query_terms: pa.Array) -> np.ndarray:
    """Return each term's id in a ``SHARD_SCHEMA`` row, or -1 if absent. Terms must be distinct."""
    query_indices = pc.index_in(
        pc.split_pattern(row["terms"], " ").flatten(), query_terms
    )
    term_ids = np.full(len(query_terms), -1)
    term_ids[query_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        query_indices.is_valid()
    ).to_numpy()
    return term_ids


class ShardSearcher:
    """Top-k search over one ``SHARD_SCHEMA`` row. ``visited`` counts the strata scored so far."""

    def __init__(
        self, row: pa.RecordBatch, impact_fn: Callable[..., np.ndarray]
    ) -> None:
        self.doc_ids = row["doc_ids"][0].as_py()
        self.visited = 0
        self._postings = postings = Postings(
            *[unpack_postings(row, name) for name in Postings._fields]
        )
        self._normalisers = row["normalisers"].flatten().to_numpy()
        self._first_runs = lengths_to_offsets(postings.term_runs)
        self._run_starts = lengths_to_offsets(postings.run_sizes)
        frequencies = postings.grade_frequencies.astype(np.int64)
        self._impacts = impact_fn(frequencies, self._normalisers[postings.grade_strata])

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, min_score: int
    ) -> list[tuple[int, int | None]]:
        """Return ``(score, doc_id)`` for the top ``k`` documents scoring at least ``min_score``.

        A stratum's score upper bound assumes every term has its highest frequency in that stratum.
        Strata are scored by descending upper bound, stopping once none can change the result.
        """
        postings = self._postings
        run_counts = postings.term_runs[terms]
        runs = concat_ranges(self._first_runs[terms], run_counts)
        grades = postings.run_grades[runs]
        strata = postings.grade_strata[grades]
        run_scores = np.repeat(weights, run_counts) * self._impacts[grades]
        is_max_freq = run_start_mask(strata)
        is_max_freq[lengths_to_offsets(run_counts)[:-1]] = True
        upper_bounds = _scatter_add(
            strata[is_max_freq], run_scores[is_max_freq], len(self._normalisers)
        )

        pending = np.argsort(-upper_bounds)
        batch_size = INITIAL_STRATA_BATCH
        scores, top_docs = np.zeros(len(self.doc_ids), np.int64), runs[:0]
        while len(pending := pending[upper_bounds[pending] >= min_score]):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending[:batch_size]] = True
            selected = np.flatnonzero(in_batch[strata])
            sizes = postings.run_sizes[runs[selected]]
            doc_indices = postings.documents[
                concat_ranges(self._run_starts[runs[selected]], sizes)
            ]
            np.add.at(scores, doc_indices, np.repeat(run_scores[selected], sizes))
            top_docs = np.flatnonzero(scores >= min_score)
            top_docs = top_docs[np.argsort(-scores[top_docs], kind="stable")[:k]]
            min_score = scores[top_docs[-1]] if len(top_docs) == k else min_score
            self.visited += min(batch_size, len(pending))
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
        return [(int(scores[i]), self.doc_ids[i]) for i in top_docs]


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    totals = np.zeros(size, np.int64)
    np.add.at(totals, indices, values)
    return totals
