import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import lexical_search, queries, strata
from footfall.llm.lexical_search import BM25Params, read_index, search, write_index
from footfall.runtime import create_local_df
from tests.comparing import assert_same_table
from tests.llm import corpus


def tokenize_terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(docs, items, k, saturation=8, length_weight=75):
    doc_terms = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text, *_ in docs
        if tokenize_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    total_terms = sum(counts.total() for _, counts in doc_terms)
    ranked = Counter()
    for item_id, text in items:
        hits = []
        for doc_id, counts in doc_terms:
            length_norm = (
                100
                - length_weight
                + length_weight * counts.total() * len(doc_terms) // total_terms
            )
            score = sum(
                math.floor(
                    1_000
                    * math.log((2 * len(doc_terms) + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * counts[term]
                    // (1_000 * counts[term] + saturation * length_norm)
                )
                for term in tokenize_terms(text)
                if term in counts
            )
            hits += [(doc_id, score)] * (score > 0)
        hits.sort(key=lambda hit: (-hit[1], math.inf if hit[0] is None else hit[0]))
        ranked.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1)
        )
    return ranked


def generate_zipf_texts(seed, count, max_words):
    rng = random.Random(seed)
    words = [*corpus.prose(0, 400), "É", "é", "42", "The", "the"][::-1]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        ", ".join(rng.choices(words, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def docs():
    """Return documents of varying length, a third of them duplicates, plus edge-case rows."""
    texts = generate_zipf_texts(1, 400, 120) + ["one copy among many"] * 200
    random.Random(2).shuffle(texts)
    return [
        *zip(range(300, -300, -1), texts, strict=True),
        *corpus.make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def items():
    edge_cases = [
        None,
        "",
        "?!",
        "unheard",
        "copy copy ONE",
        corpus.generate_sentences(7_001, 4),
        "x" * 70_000,
    ]
    return [
        *enumerate(generate_zipf_texts(3, 30, 12) + edge_cases),
        (0, "many"),
        (None, corpus.generate_sentences(7_003, 4)),
    ]


def make_items_df(spark, items):
    return corpus.add_conflicting_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize(
    ("k", "ranking", "block_bytes"),
    [(10, BM25Params(), 10**6), (3, BM25Params(20, 100), 40_000)],
)
def test_search_matches_brute_force_bm25(
    spark, tmp_path, monkeypatch, docs, items, k, ranking, block_bytes
):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 5_000)
    write_index(
        corpus.add_conflicting_columns(corpus.documents(spark, docs)),
        str(tmp_path),
        ranking,
    )
    index = read_index(spark, str(tmp_path))
    actual = search(
        index, make_items_df(spark, items), k, block_bytes=block_bytes
    ).collect()
    expected = brute_force_bm25(
        docs, items, k, ranking.saturation, ranking.length_weight
    )
    assert Counter(map(tuple, actual)) == expected
    assert index.shards.count() > 24


def test_pruning_skips_most_strata_without_changing_results():
    texts = generate_zipf_texts(4, 1_500, 600)
    packed = strata.pack_shard(
        pa.record_batch({"doc_id": range(1_500), "text": texts}), int
    )
    shard = pa.RecordBatch.from_pylist([packed])
    query_terms = pa.array([word.encode() for word in corpus.prose(0, 2)])
    query = strata.lookup_term_ids(shard, query_terms), np.array([3_000, 2_000])
    pruned, exhaustive = (
        strata.ShardSearcher(shard, BM25Params().impact) for _ in range(2)
    )
    assert pruned.best(*query, 3, 1) == exhaustive.best(*query, 1_500, 1)[:3]
    assert pruned.visited < exhaustive.visited / 5


def test_empty_inputs_return_no_hits_and_incomplete_index_raises(
    spark, tmp_path, items
):
    for name, texts, query_items in [
        ("none", [], items),
        ("blank", [None, "?"], items),
        ("a", ["a"], []),
    ]:
        index = write_index(
            corpus.documents(spark, enumerate(texts)), str(tmp_path / name)
        )
        assert search(index, make_items_df(spark, query_items)).collect() == []
    with pytest.raises(FileNotFoundError):
        read_index(spark, str(tmp_path))


def test_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.BENCHMARK_MATCHES_SQL).to_arrow_table()
    assert_same_table(queries.benchmark_matches(spark, medium_data), expected)
