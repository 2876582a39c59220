import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import decontamination, queries
from footfall.llm.batches import lengths_to_offsets
from footfall.llm.decontamination import find_contamination, remove_passages
from footfall.llm.fm_index import FMIndex, suffix_array
from footfall.runtime import create_local_df
from tests.llm import corpus

BENCHMARK_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("n_words", "n_hit", "items", "contaminated")
SYMBOLS = st.sampled_from([1, 1, 1, 2, 5, 70_000])


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def make_reference_matcher(items):
    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[i : i + 13])] |= (
                set() if item_id is None else {str(item_id)}
            )
    lengths = set(map(len, ngram_index))

    def match_text(text):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if (ngram := tuple(words[i : i + length])) in ngram_index:
                    hit_positions.update(range(i, i + length))
                    matched_ids |= ngram_index[ngram]
        return (
            len(words),
            len(hit_positions),
            sorted(matched_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )

    return match_text


@given(
    st.lists(SYMBOLS, max_size=150), st.lists(st.lists(SYMBOLS, min_size=1, max_size=4))
)
def test_fm_index_matches_linear_scan(text, phrases):
    terminated = [*text, 0]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda i: terminated[i:]
    )
    index = FMIndex(np.array(text, np.int32))
    lengths = np.array(list(map(len, phrases)), np.int64)
    match_ranges = index.search(
        np.array(sum(phrases, []), np.int64), lengths_to_offsets(lengths)[:-1], lengths
    )
    for phrase, first, count in zip(phrases, *match_ranges, strict=True):
        expected = [
            pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_contamination_matches_reference_on_edge_cases(spark, block_bytes):
    passage = corpus.prose(1, 30)
    items = [
        *((2, " ".join(passage)), (10, " ".join(passage[10:25])), (10, "Zwölf Äpfel")),
        *((None, "nameless item"), (4, ""), (5, None), (6, "?"), (7, "solitary")),
    ]
    texts = [
        "😀 " + ", ".join(passage[2:28]).replace("a", "A") + "! tail",
        " ".join(passage[:12]),
        " ".join(passage[12:19]),
        "ZWöLF-Äpfel, zwölf äpfel; a nameless item",
        " ".join(["solitary", *corpus.prose(2, 19)]),
        " ".join(["solitary", *corpus.prose(2, 20)]),
        "solitary " * 500,
    ]
    docs_df = corpus.add_conflicting_columns(
        corpus.documents(spark, [*enumerate(texts), *corpus.make_edge_case_rows()])
    )
    benchmark_df = corpus.add_conflicting_columns(
        create_local_df(spark, items, BENCHMARK_SCHEMA)
    )
    result_df = find_contamination(docs_df, benchmark_df, block_bytes=block_bytes)

    rows = corpus.collect_dicts(result_df)
    matcher = make_reference_matcher(items)
    assert len(rows) == docs_df.count()
    assert [tuple(row[name] for name in RESULT_COLUMNS) for row in rows] == [
        matcher(r["text"]) for r in rows
    ]
    assert {row["doc_id"] for row in rows if row["contaminated"]} == {0, 3, 4, 6}
    corpus.assert_columns_preserved(rows, [*RESULT_COLUMNS, "spans"])
    cleaned = dict(
        remove_passages(result_df)
        .filter("doc_id < 4")
        .select("doc_id", "text")
        .collect()
    )
    assert cleaned == {0: "😀 ! tail", 1: texts[1], 2: texts[2], 3: ", zwölf äpfel; a "}


def test_multiple_blocks_reuse_indexes_and_match_single_block_result(
    spark, monkeypatch, tiny_broadcasts
):
    indexed_count = spark.sparkContext.accumulator(0)

    def spy_fm_index(symbols):
        indexed_count.add(len(symbols))
        return FMIndex(symbols)

    monkeypatch.setattr(decontamination, "FMIndex", spy_fm_index)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 700)
    passage = corpus.prose(1, 90)
    items = [(i, " ".join(passage[i : i + 20])) for i in range(0, 70, 10)]
    texts = [[*corpus.prose(i + 2, i % 5), *passage[i : 2 * i]] for i in range(80)]
    docs_df = corpus.documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = create_local_df(spark, items, BENCHMARK_SCHEMA)

    multi_block_rows = sorted(
        find_contamination(docs_df, benchmark_df, block_bytes=300).collect()
    )
    assert indexed_count.value == sum(len(words) + 1 for words in texts)
    assert multi_block_rows == sorted(
        find_contamination(docs_df, benchmark_df).collect()
    )
    matcher = make_reference_matcher(items)
    assert all(
        tuple(row[name] for name in RESULT_COLUMNS) == matcher(row.text)
        for row in multi_block_rows
    )
    assert any(
        len(row["items"]) > 3 and len(row.spans) == 1 for row in multi_block_rows
    )


def test_handles_empty_inputs(spark):
    docs_df = corpus.documents(spark, [(1, "a b")])
    benchmark_df = create_local_df(spark, [(1, "a")], BENCHMARK_SCHEMA)
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert find_contamination(docs_df, benchmark_df.limit(0)).select(
        *RESULT_COLUMNS
    ).first() == (2, 0, [], False)


def test_contamination_query_matches_reference(spark, medium_data):
    matcher = make_reference_matcher(
        tuple(row.values()) for row in corpus.read_rows(medium_data, "benchmark")
    )
    expected = []
    for row in corpus.read_rows(medium_data, "documents"):
        n_words, n_hit, items, contaminated = matcher(row["text"])
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        expected.append(
            (row["doc_id"], n_words, n_hit, len(items), digest, contaminated)
        )
    result = queries.benchmark_contamination(spark, medium_data).drop("spans").collect()
    assert sorted(result) == sorted(expected) and any(
        row.contaminated for row in result
    )
