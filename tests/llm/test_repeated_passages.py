import random
import re
import string
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from footfall.llm import queries
from footfall.llm.repeated_passages import PassageConfig, deduplicate_passages
from footfall.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tests.llm import corpus


def normalise_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()))


def reference_line_dedup(texts, min_words, min_line_words):
    """Sequentially deduplicate whole texts, lines and minimal line spans reaching ``min_words``."""
    seen = set()
    for text in texts:
        lines = text.splitlines(keepends=True)
        span_words = {
            (start, end): normalise_words("".join(lines[start:end]))
            for start in range(len(lines) + 1)
            for end in range(start, len(lines) + 1)
        }
        removed = set()
        for (start, end), passage in span_words.items():
            is_whole_unit = end - start == len(lines) or (
                end - start == 1 and len(passage) >= min_line_words
            )
            if is_whole_unit or len(passage) >= min_words > min(
                len(span_words[start + 1, end]), len(span_words[start, end - 1])
            ):
                removed.update(range(start, end) if passage in seen else [])
                seen.add(passage)
        yield "".join(line for i, line in enumerate(lines) if i not in removed)


def reference_sentence_split(text, wrap_words):
    """Return (first word index, character offset, preceding line breaks) for each unit."""
    positions = []
    unit_start_flags = []
    previous_end = 0
    for i, match in enumerate(
        re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)
    ):
        word = match.group()
        gap = text[previous_end : match.start()]
        breaks = gap.count("\n") if i else 2
        has_capital = (
            "A" <= word[0] <= "Z" or word.encode().lower() != word.lower().encode()
        )
        follows_separator = gap[-1:] in string.whitespace + "\"'(["
        unit_start_flags.append(
            breaks or (follows_separator and (has_capital or set(gap) & set(".!?")))
        )
        gap_offset = 1 + max(map(gap.rfind, "\n" if breaks else string.whitespace))
        positions.append((i, previous_end + gap_offset, breaks))
        previous_end = match.end()
    hashes = (
        TokenizedTexts(pa.array([text.lower()]), NOT_ALPHANUMERIC).hashes().tolist()
    )
    wrap_points = {
        min(range(i, i + wrap_words), key=hashes.__getitem__)
        for i in range(len(unit_start_flags) - wrap_words + 1)
        if not any(unit_start_flags[i : i + wrap_words])
    }
    return [
        position
        for i, position in enumerate(positions)
        if unit_start_flags[i] or i in wrap_points
    ]


def reference_sentence_dedup(texts, min_words=25, wrap_words=13):
    """Sequentially deduplicate passages, comparing their words instead of their digests."""
    seen = set()
    for text in texts:
        words = normalise_words(text)
        units = [
            *reference_sentence_split(text, wrap_words),
            (len(words), len(text), 2),
        ]
        offsets = {start: offset for start, offset, _ in units}
        passages = {(0, len(words))} if words else set()
        for min_breaks in (1, 2):
            passages.update(
                pairwise(start for start, _, breaks in units if breaks >= min_breaks)
            )
        for boundary in offsets:
            passages.update(
                [(boundary, end) for end in offsets if end >= boundary + min_words][:1]
            )
            passages.update(
                [
                    (start, boundary)
                    for start in offsets
                    if start <= boundary - min_words
                ][-1:]
            )
        removed = set()
        for start, end in sorted(passages):
            if words[start:end] in seen:
                removed.update(range(offsets[start], offsets[end]))
            seen.add(words[start:end])
        yield "".join(character for i, character in enumerate(text) if i not in removed)


def deduplicate_texts(spark, texts, config):
    result = deduplicate_passages(
        corpus.documents(spark, enumerate(texts)), config
    ).orderBy("doc_id")
    return [row.deduplicated_text for row in result.collect()]


@pytest.mark.parametrize(("min_words", "min_line_words"), [(1, 3), (7, 3), (7, 1)])
def test_line_dedup_matches_sequential_reference(spark, min_words, min_line_words):
    rng = random.Random(0)
    lines = [" ".join(corpus.prose(seed, 1 + seed % 9)) for seed in range(25)]
    formatters = [str, str.upper, "- {}!".format, "  {} \r".format, "😀 {}".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(lines)) for _ in range(rng.randint(1, 9))
        )
        for _ in range(60)
    ]
    config = PassageConfig("line", min_words, min_line_words=min_line_words)
    assert deduplicate_texts(spark, texts, config) == list(
        reference_line_dedup(texts, min_words, min_line_words)
    )


def test_query_deduplicates_short_lines_paragraphs_and_texts(spark, tmp_path):
    footer = "Made up for the test. All rights reserved."
    a, b, c = (corpus.generate_sentences(seed, 4) for seed in range(3))
    cases = [
        (f"{a}\n{footer}\nYes.\n\nHome\nAbout us",) * 2,
        (f"{b}\n{footer.upper()}\n{c}\nYes.", f"{b}\n{c}\n"),
        ("第一行没有空格\n这一行在别处也有",) * 2,
        ("这一行在别处也有\n最后一行", "最后一行"),
        ("Home\nAbout us\n\nWelcome", "Welcome"),
        ("Hello", "Hello"),
        ("hello!", ""),
        ("one two three\nfour\none two three", "one two three\nfour\n"),
    ]
    texts, expected = zip(*cases, strict=True)
    data_dir = corpus.write_tables(
        tmp_path, documents=corpus.documents(spark, enumerate(texts))
    )
    result = queries.passage_deduplication(spark, data_dir).orderBy("doc_id").collect()
    assert tuple(row.text for row in result) == expected


def test_query_matches_sequential_reference(spark, small_data):
    docs = sorted(
        (row["doc_id"], row["text"])
        for row in corpus.read_rows(small_data, "documents")
    )
    texts = [text or "" for _, text in docs]
    result = (
        queries.passage_deduplication(spark, small_data).orderBy("doc_id").collect()
    )
    assert (
        [row.text or "" for row in result]
        == list(reference_sentence_dedup(texts))
        != texts
    )


def test_paragraph_dedup_ignores_internal_line_breaks(spark):
    texts = ["a b\nc d\n\ne f", "x y\n \nA b c\nd.\n\n\nc d"]
    assert deduplicate_texts(spark, texts, PassageConfig("paragraph", 1)) == [
        texts[0],
        "x y\n \nc d",
    ]


def test_sentence_dedup_removes_passage_embedded_in_a_line(spark):
    passage = corpus.generate_sentences(1, 6, 9)
    contexts = [
        (corpus.generate_sentences(seed, 3)[:-1], " ".join(corpus.prose(seed + 9, 20)))
        for seed in (2, 3, 4)
    ]
    texts = [f"Yes. {before} {passage} {after}" for before, after in contexts]
    deduplicated = [f"Yes. {before} {after}" for before, after in contexts[1:]]
    assert deduplicate_texts(spark, texts, PassageConfig("sentence")) == [
        texts[0],
        *deduplicated,
    ]


def test_wrapping_detects_long_duplicates_without_punctuation(spark):
    passages = [corpus.prose(seed, 51) for seed in range(100)] * 2
    texts = [
        " ".join(
            [*corpus.prose(1_000 + i, i % 37), *passage, *corpus.prose(2_000 + i, 30)]
        )
        for i, passage in enumerate(passages)
    ]
    result = deduplicate_texts(spark, texts, PassageConfig("line", 25, wrap_words=13))
    assert result[:100] == texts[:100]
    removed_counts = [
        len(a.split()) - len(b.split())
        for a, b in zip(texts[100:], result[100:], strict=True)
    ]
    assert 25 <= min(removed_counts) <= max(removed_counts) <= 51


def test_handles_edge_cases_ties_and_custom_rank_column(spark, tiny_broadcasts):
    line = corpus.generate_sentences(1, 3)
    rows = [
        (1, line),
        (2, f"é\n{line}\nend"),
        (3, line),
        (3, line),
        (None, line),
        *corpus.make_edge_case_rows(),
    ]
    docs = corpus.add_conflicting_columns(corpus.documents(spark, rows)).withColumn(
        "age", -col("doc_id")
    )
    result = corpus.collect_dicts(
        deduplicate_passages(docs, PassageConfig("sentence"), rank="age")
    )
    assert len(result) == len(rows)
    assert {
        row["doc_id"]: row["removed"] for row in result if row["n_removed_chars"]
    } == {
        1: [{"start": 0, "end": len(line)}],
        2: [{"start": 2, "end": len(line) + 3}],
        None: [{"start": 0, "end": len(line)}],
    }
    assert all(
        row["deduplicated_text"] == row["text"] for row in result if not row["removed"]
    )
    corpus.assert_columns_preserved(result, ["removed"])
    assert deduplicate_passages(docs.limit(0)).collect() == []


def test_query_removes_long_duplicates_and_preserves_unique_text(spark, medium_data):
    def count_ngrams(texts, n):
        tokenized = (normalise_words(text) for text in texts)
        return Counter(
            hash(words[i : i + n])
            for words in tokenized
            for i in range(len(words) - n + 1)
        )

    original_texts = {
        row["doc_id"]: row["text"] for row in corpus.read_rows(medium_data, "documents")
    }
    result = queries.passage_deduplication(spark, medium_data).collect()
    original_ngrams = count_ngrams(original_texts.values(), 3)
    for row in result:
        text = original_texts[row.doc_id]
        for start, end in reversed(re.findall(r"(\d+):(\d+)", row.removed_spans)):
            removed_ngrams = count_ngrams([text[int(start) : int(end)]], 3)
            assert (
                sum(original_ngrams[ngram] == 1 for ngram in removed_ngrams)
                <= 0.1 * removed_ngrams.total()
            )
            text = text[: int(start)] + text[int(end) :]
        assert text == row.text

    ngram_counts = [
        count_ngrams(texts, 51)
        for texts in (original_texts.values(), (row.text for row in result))
    ]
    duplicates_before, duplicates_after = (
        counts.total() - len(counts) for counts in ngram_counts
    )
    assert duplicates_after < 0.01 * duplicates_before
