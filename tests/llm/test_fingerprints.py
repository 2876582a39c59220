import random
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.llm import fingerprints
from footfall.llm.fingerprints import add_fingerprints, add_phrases, estimate_jaccard
from footfall.llm.words import FIRST_MIXER, GOLDEN, SECOND_MIXER
from tests.llm import corpus


def mixed(value):
    value = (value ^ value >> 30) * int(FIRST_MIXER) % 2**64
    value = (value ^ value >> 27) * int(SECOND_MIXER) % 2**64
    return value ^ value >> 31


def reference_coin_tossing(labels):
    bits = [0, *[((a ^ b) & -(a ^ b)).bit_length() - 1 for a, b in pairwise(labels)]]
    return [
        2 * bit + (label >> bit & 1) for bit, label in zip(bits, labels, strict=True)
    ]


def reference_parse(text):
    """Return the (hash, start, end) of every phrase in ``text``, along with the root hash."""
    symbols, phrases = [(ord(char) + 1, i, i + 1) for i, char in enumerate(text)], set()
    while len(symbols) > 1:
        runs = [list(run) for _, run in groupby(symbols, lambda symbol: symbol[0])]
        symbols = [
            ((r[0][0] + (len(r) - 1) * int(GOLDEN)) % 2**64, r[0][1], r[-1][2])
            for r in runs
        ]
        phrases.update(symbols)
        labels = reference_coin_tossing(
            reference_coin_tossing(
                reference_coin_tossing([phrase_hash for phrase_hash, _, _ in symbols])
            )
        )
        peaks = [
            i
            for i in range(2, len(labels) - 1)
            if labels[i - 1] < labels[i] > labels[i + 1]
        ]
        blocks, symbols = [
            symbols[a:b] for a, b in pairwise([0, *peaks, len(symbols)])
        ], []
        for block in blocks:
            total = sum(
                child[0] * int(multiplier)
                for child, multiplier in zip(
                    block, fingerprints.HASH_MULTIPLIERS, strict=False
                )
            )
            phrase_hash = mixed(total % 2**64) if len(block) > 1 else block[0][0]
            symbols.append((phrase_hash, block[0][1], block[-1][2]))
        phrases.update(symbols)
    return {phrase for phrase in phrases if phrase[2] - phrase[1] > 1}, (
        symbols[0][0] if symbols else 0
    )


def parse_texts(*texts, min_chars=2):
    phrases, roots = fingerprints.parse_phrases(pa.array(texts, pa.string()), min_chars)
    phrases_by_text = [set() for _ in texts]
    for text_index, _, start, end, phrase_hash in zip(
        *[field.tolist() for field in phrases], strict=True
    ):
        phrases_by_text[text_index].add((phrase_hash, start, end))
    return list(zip(phrases_by_text, roots.tolist(), strict=True))


@given(st.lists(st.none() | st.text("ab\x00é😀", max_size=80), min_size=1, max_size=5))
def test_batch_parse_matches_per_text_reference(texts):
    assert parse_texts(*texts) == [reference_parse(text or "") for text in texts]


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é"])
def test_inner_phrases_of_substring_are_shift_invariant(alphabet):
    rng = random.Random(0)
    substring = "".join(rng.choices(alphabet, k=6_000))
    inner_phrases = []
    for offset in (0, 1, 2, 77, 1_001):
        padding = ["".join(rng.choices(alphabet, k=offset)) for _ in range(2)]
        ((phrases, _),) = parse_texts(substring.join(padding))
        shifted = {
            (phrase_hash, start - offset, end - offset)
            for phrase_hash, start, end in phrases
        }
        inner_phrases.append(
            {
                phrase
                for phrase in shifted
                if phrase[1] >= 1_500 and phrase[2] <= min(phrase[1] + 40, 4_500)
            }
        )
    assert len(inner_phrases[0]) > 500 and all(
        phrase_set == inner_phrases[0] for phrase_set in inner_phrases
    )


def test_estimate_jaccard_approximates_exact_phrase_similarity(spark):
    text = corpus.generate_sentences(1, 100)
    other = corpus.generate_sentences(2, 100)
    texts = [text, f"Moved along. {text}", text[:3_000] + other[3_000:], other]
    result_df = add_fingerprints(corpus.documents(spark, enumerate(texts)), slots=256)
    baseline = lit(result_df.filter("doc_id = 0").first().fingerprint)
    estimates = dict(
        result_df.select("doc_id", estimate_jaccard("fingerprint", baseline)).collect()
    )
    hash_sets = [
        {phrase_hash for phrase_hash, _, _ in phrases}
        for phrases, _ in parse_texts(*texts, min_chars=8)
    ]
    exact = {
        i: len(hashes & hash_sets[0]) / len(hashes | hash_sets[0])
        for i, hashes in enumerate(hash_sets)
    }
    assert estimates == pytest.approx(exact, abs=0.08)
    assert estimates[0] == 1 and estimates[1] > 0.9 and estimates[3] < 0.02


def test_add_phrases_locates_shared_passage(spark):
    passage = corpus.generate_sentences(1, 30)
    texts = [
        f"😀 {passage}",
        f"{corpus.generate_sentences(2, 7)} {passage} End.",
        None,
        "short",
    ]
    rows = (
        add_phrases(corpus.documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    left, right, *rest = (
        {p.name: row.text[p.start : p.end] for p in row.phrases} for row in rows
    )
    assert rest == [{}, {}] and len(left.keys() & right.keys()) > 10
    assert all(left[key] == right[key] in passage for key in left.keys() & right.keys())


def test_handles_edge_cases_and_multi_chunk_batches(spark):
    regular_rows = [(i, corpus.generate_sentences(i, 40)) for i in range(200)]
    docs_df = corpus.add_conflicting_columns(
        corpus.documents(spark, [*corpus.make_edge_case_rows(), *regular_rows])
    ).coalesce(1)
    rows = corpus.collect_dicts(
        add_fingerprints(docs_df.withColumn("fingerprint", lit(1)))
    )
    assert [row["signature"] % 2**64 for row in rows] == [
        parse_texts(r["text"])[0][1] for r in rows
    ]
    assert (
        len({(row["text"] or "", *row["fingerprint"]) for row in rows}) == len(rows) - 3
    )
    assert all((set(row["fingerprint"]) == {-1}) == (not row["text"]) for row in rows)
    corpus.assert_columns_preserved(rows, [])
    assert (
        add_fingerprints(docs_df.limit(0)).collect()
        == add_phrases(docs_df.limit(0)).collect()
        == []
    )
