import os
import zlib
from pathlib import Path

import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from footfall.llm import encoding, queries, token_files
from footfall.llm.token_files import TokenFileLayout
from tests.llm import corpus

WORD_BPE_PATH = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE_PATH = WORD_BPE_PATH.with_name("byte_bpe_50k.json")
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0 .,!'sJİΣ7̌̇",
    "'ll",
    "word",
    "<|endoftext|>",
    "ᄀ",
    "ᅡ",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(str(WORD_BPE_PATH))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return encoding.Encoder(WORD_BPE_PATH)


@hypothesis.settings(max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(library, encoder, texts):
    assert encoder.works_by_words
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_encodes_words_beyond_cache_capacity(library, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 40)
    small_cache_encoder = encoding.Encoder(WORD_BPE_PATH)
    for seed in (1, 2, 1):
        text = corpus.generate_sentences(seed, 10)
        assert small_cache_encoder.encode(pa.array([text])).to_pylist() == [
            library(text)
        ]


def test_whitespace_preserving_tokenizer_round_trips():
    text = "Two  spaces,\n\na café. "
    (ids,) = encoding.Encoder(BYTE_BPE_PATH).encode(pa.array([text])).to_pylist()
    assert Tokenizer.from_file(str(BYTE_BPE_PATH)).decode(ids) == text


@pytest.mark.parametrize(
    ("name", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_all_token_ids_in_order_with_configured_layout(
    spark, tmp_path, library, settings, name, stored_as
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [
        *((i * 7 % 200, corpus.generate_sentences(i, 9)) for i in range(200)),
        *corpus.make_edge_case_rows(),
    ]
    docs = corpus.add_conflicting_columns(corpus.documents(spark, rows))
    path = str(tmp_path)
    layout = TokenFileLayout(name, row_group_rows=10)
    token_files.write_token_files(
        docs, path, WORD_BPE_PATH, end_id=2, metadata=["lang"], layout=layout
    )

    tie_breakers = dict(docs.selectExpr("text", "xxhash64(text)").collect())
    rows.sort(key=lambda row: (-1 if row[0] is None else row[0], tie_breakers[row[1]]))
    expected = [[*library(row[1]), 2] for row in rows]
    files = [pq.ParquetFile(file) for file in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert len(files) > 1
    assert [
        ids for file in files for ids in file.read()["token_ids"].to_pylist()
    ] == expected
    row_groups = [
        file.metadata.row_group(i) for file in files for i in range(file.num_row_groups)
    ]
    token_columns = [group.column(group.num_columns - 1) for group in row_groups]
    assert max(group.num_rows for group in row_groups) == 10
    assert all(
        column.has_offset_index and column.has_column_index for column in token_columns
    )
    assert stored_as in token_columns[0].encodings

    stream = sum(expected, [])
    for row in token_files.read_token_files(spark, path).collect():
        assert row.token_ids == stream[row.start : row.start + row.n_tokens]
    range_rows = (
        token_files.read_token_range(spark, path, 9_000, 30_000)
        .orderBy("start")
        .collect()
    )
    assert [token_id for row in range_rows for token_id in row.token_ids] == stream[
        9_000:30_000
    ]
    assert (
        token_files.read_token_range(
            spark, path, len(stream), len(stream) + 9
        ).collect()
        == []
    )


def test_empty_corpus_returns_no_rows_and_existing_output_raises(spark, tmp_path):
    docs = corpus.documents(spark, [])
    assert queries.write_and_verify_tokens(docs, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        queries.write_and_verify_tokens(docs, str(tmp_path))


def test_query_checksums_match_reference_tokenizer(spark, small_data, library):
    expected, start = [], 0
    for row in sorted(
        corpus.read_rows(small_data, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*library(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(queries.token_file_digests(spark, small_data).collect()) == expected
