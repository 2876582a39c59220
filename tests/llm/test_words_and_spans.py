import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from footfall.llm.batches import chunk_slices
from footfall.llm.spans import regex_match_spans, replace_spans
from footfall.llm.words import WHITE_SPACE, TokenizedTexts, shingle_sets
from footfall.runtime import create_local_df

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "b", "é", "😀", "\x00", "abcdefgh", " ", "\n", "\x0b", "\xa0"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


def words_of(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


@given(TEXTS)
def test_tokenization_returns_words_offsets_and_distinct_hashes(texts):
    words = TokenizedTexts(pa.array(["cut off", *texts], pa.string())[1:], WHITE_SPACE)
    expected = [word for text in texts for word in words_of(text)]
    assert words.spellings().to_pylist() == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )
    text_indices = words.owners()
    starts, ends = (
        words.code_points(offsets, text_indices)
        for offsets in (words.starts, words.ends)
    )
    substrings = [
        texts[i][a:b].encode().lower()
        for i, a, b in zip(text_indices, starts, ends, strict=True)
    ]
    assert substrings == expected


@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    words = TokenizedTexts(pa.array(texts, pa.string()), WHITE_SPACE)
    shingles, bounds = shingle_sets(words.hashes(), words.bounds, width)
    hashed = [
        set(shingles[a:b].tolist()) for a, b in zip(bounds, bounds[1:], strict=False)
    ]
    expected = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in map(words_of, texts)
    ]
    assert np.diff(bounds).tolist() == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_chunk_slices_limit_size_without_splitting_texts():
    texts = pa.array(["aaa", None, "b" * 50, "cc", "dd", "eeeeee"])
    assert [(chunk.start, chunk.stop) for chunk in chunk_slices(texts, 8)] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_matches_are_located_and_replaced_by_code_points(spark):
    texts = ["", "none", "1", "😀12 é﻿3", "﻿4﻿x56", " 7" * 3_000]
    match_spans = regex_match_spans(col("text"), "[0-9]+")
    replaced = replace_spans(col("text"), match_spans, lambda _: lit("#"))
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    for text, spans, result in df.select("text", match_spans, replaced).collect():
        assert list(map(tuple, spans)) == [
            (*m.span(), m[0]) for m in re.finditer("[0-9]+", text)
        ]
        assert result == re.sub("[0-9]+", "#", text)


def test_overlapping_spans_are_merged_into_one_replacement(spark):
    rows = [("0123456789", [(1, 6), (2, 3), (4, 7), (7, 8)])]
    df = create_local_df(
        spark, rows, "text string, spans array<struct<start: int, end: int>>"
    )
    replaced = replace_spans(col("text"), col("spans"), lambda _: lit("#"))
    assert df.select(replaced).first()[0] == "0##89"
