"""Exact BM25 search over a persisted, length-stratified index.

The index is a table of shards, each containing a few megabytes of complete documents; see
``strata``. Neither indexing nor searching shuffles texts or postings, so very common terms and
large groups of duplicates do not cause skew. Queries are broadcast in bounded-size blocks, and each
task returns only its top-k documents per query.

Texts are split into terms on non-alphanumeric ASCII characters, with A-Z lowercased. Terms are
compared as strings and scores are integers, so results are exact.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, count_if, desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.llm.batches import (
    broadcast_with_code,
    chunk_slices,
    limit_arrow_batch_size,
    make_text_udf,
)
from footfall.llm.rows import InputRows, split_item_blocks
from footfall.llm.strata import (
    SHARD_SCHEMA,
    ShardSearcher,
    pack_shard,
    lookup_term_ids,
    unpack_postings,
)
from footfall.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from footfall.operators.ordering import top_k_per_group
from footfall.operators.reshape import union_by_name
from footfall.runtime import spread
from footfall.sources.files import Folder

SHARD_BYTES = 6 * 2**20
QUERY_BLOCK_BYTES = 4 * 2**20
FACTS_FILE = "index.json"
# Keep row groups small: each shard is several megabytes, and readers load a full row group.
LARGE_ROWS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": 2,
    "parquet.enable.dictionary": False,
    "parquet.statistics.truncate.length": 16,
}


@dataclass(frozen=True)
class BM25Params:
    """Integer BM25 parameters: ``saturation`` is k1 in tenths, ``length_weight`` is b in percent."""

    saturation: int = 8
    length_weight: int = 75

    def __post_init__(self) -> None:
        if self.saturation < 0 or not 0 <= self.length_weight <= 100:
            raise ValueError(
                "saturation cannot be negative, and length_weight is a percentage"
            )

    def normaliser(self, doc_length: int, documents: int, terms: int) -> int:
        """Return the length normalisation factor, which is 100 for an average-length document.

        ``documents`` and ``terms`` are the total counts for the corpus.
        """
        return (
            100
            - self.length_weight
            + self.length_weight * doc_length * documents // terms
        )

    def impact(self, frequency: np.ndarray, length_norm: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency score, in millionths of its upper bound."""
        return 10**9 * frequency // (1_000 * frequency + self.saturation * length_norm)

    @staticmethod
    def weight(holders: int, documents: int) -> int:
        """Return the IDF, in thousandths, of a term with document frequency ``holders``."""
        return math.floor(1_000 * math.log((2 * documents + 2) / (2 * holders + 1)))


@dataclass(frozen=True)
class SearchIndex:
    """Index shards, the number of documents with at least one term, and the BM25 parameters."""

    shards: DataFrame
    documents: int
    ranking: BM25Params


def write_index(
    docs: DataFrame, path: str, ranking: BM25Params = BM25Params()
) -> SearchIndex:
    """Build an inverted index of ``text`` by ``doc_id`` and write it to an unused directory.

    Null and empty texts have no terms and never match. Long texts are not truncated. Duplicate rows
    are indexed as separate documents. Other columns are ignored. Empty input gives an empty index.
    """
    spark = docs.sparkSession
    rows = InputRows(limit_arrow_batch_size(docs))
    doc_id_col = rows["doc_id"].cast("bigint").alias("doc_id")
    corpus = spread(rows.frame.select(doc_id_col, rows["text"].alias("text")))
    count_terms = make_text_udf(
        lambda texts: [TokenizedTexts(texts, NOT_ALPHANUMERIC).counts], "n bigint"
    )
    doc_lengths = corpus.select(count_terms("text").n.alias("n"))
    num_docs, total_terms = doc_lengths.agg(count_if(col("n") > 0), F.sum("n")).first()
    normaliser = partial(ranking.normaliser, documents=num_docs, terms=total_terms)
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"], SHARD_BYTES):
                if shard := pack_shard(batch[row_slice], normaliser):
                    yield pa.RecordBatch.from_pylist([shard], schema)

    corpus.mapInArrow(build_shards, SHARD_SCHEMA).write.options(**LARGE_ROWS).parquet(
        f"{path}/shards"
    )
    metadata = {"documents": num_docs, "ranking": asdict(ranking)}
    Folder(spark, path).write_text(FACTS_FILE, json.dumps(metadata))
    return read_index(spark, path)


def read_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load a complete index written by ``write_index``."""
    if (metadata_json := Folder(spark, path).read_text(FACTS_FILE)) is None:
        raise FileNotFoundError(f"{path} holds no finished index")
    metadata = json.loads(metadata_json)
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    return SearchIndex(
        limit_arrow_batch_size(shards),
        metadata["documents"],
        BM25Params(**metadata["ranking"]),
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each query.

    ``queries`` needs ``item_id`` and ``text`` columns; other columns are ignored. Each row is
    searched independently, even if its id is duplicated or null. A query with no terms, such as a
    null one, returns no results.

    Only positive scores are returned, and repeated query terms count once per occurrence. Ties are
    broken by ascending ``doc_id``, nulls last. Queries are broadcast in blocks of ``block_bytes``
    plus at most one query, with a separate pass over the index for each block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    return union_by_name(
        _search_block(index, block, k)
        for block in split_item_blocks(queries, block_bytes)
    )


def _search_block(index: SearchIndex, block: DataFrame, k: int) -> DataFrame:
    spark, ranking = block.sparkSession, index.ranking
    queries = block.select("item", "text").toArrow()
    words = TokenizedTexts(queries["text"].combine_chunks(), NOT_ALPHANUMERIC)
    dict_encoded = words.spellings().cast(pa.binary()).dictionary_encode()
    vocabulary_bc = broadcast_with_code(spark, dict_encoded.dictionary)

    idf = np.zeros(len(dict_encoded.dictionary), np.int64)
    doc_freqs = index.shards.select("terms", "term_documents").mapInArrow(
        lambda shards: _document_frequencies(shards, vocabulary_bc.value),
        "term bigint, holders bigint",
    )
    for term, doc_freq in doc_freqs.groupBy("term").sum("holders").collect():
        idf[term] = ranking.weight(doc_freq, index.documents)
    weighted_queries = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        terms, term_freqs = np.unique(
            dict_encoded.indices[start:end].to_numpy(), return_counts=True
        )
        has_weight = idf[terms] > 0
        weighted_queries.append(
            (terms[has_weight], (idf[terms] * term_freqs)[has_weight])
        )
    queries_bc = broadcast_with_code(spark, weighted_queries)

    hits = index.shards.mapInArrow(
        lambda shards: _search_top_k(
            shards, vocabulary_bc.value, queries_bc.value, ranking, k
        ),
        "query bigint, doc_id bigint, score bigint",
    )
    order = [desc("score"), asc_nulls_last("doc_id")]
    ranked = top_k_per_group(hits, ["query"], order, k, "rank")
    id_lookup = pa.table({"query": np.arange(len(queries)), "item_id": queries["item"]})
    with_item_ids = ranked.join(broadcast(spark.createDataFrame(id_lookup)), "query")
    return with_item_ids.select("item_id", "rank", "doc_id", "score")


def _document_frequencies(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Compute the document frequency of each vocabulary term across a partition's shards."""
    doc_freqs = np.zeros(len(vocabulary), np.int64)
    for row in _rows(batches):
        term_ids = lookup_term_ids(row, vocabulary)
        doc_freqs += unpack_postings(row, "term_documents")[term_ids] * (term_ids >= 0)
    present_terms = np.flatnonzero(doc_freqs)
    yield pa.record_batch({"term": present_terms, "holders": doc_freqs[present_terms]})


def _search_top_k(
    batches: Iterator[pa.RecordBatch],
    vocabulary: pa.Array,
    queries: list[tuple[np.ndarray, np.ndarray]],
    ranking: BM25Params,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` documents across a partition's shards.

    The k-th best score so far is used as the minimum score when searching the next shard.
    """
    top_hits = [[] for _ in queries]
    for row in _rows(batches):
        searcher = ShardSearcher(row, ranking.impact)
        term_ids = lookup_term_ids(row, vocabulary)
        for hits, (terms, weights) in zip(top_hits, queries, strict=True):
            in_shard = term_ids[terms] >= 0
            min_score = hits[-1][0] if len(hits) == k else 1
            hits += searcher.best(
                term_ids[terms][in_shard], weights[in_shard], k, min_score
            )
            hits[:] = sorted(
                hits, key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0)
            )[:k]
    records = [
        (query, doc_id, score)
        for query, hits in enumerate(top_hits)
        for score, doc_id in hits
    ]
    if records:
        columns = [
            pa.array(values, pa.int64()) for values in zip(*records, strict=True)
        ]
        yield pa.record_batch(columns, ["query", "doc_id", "score"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
