import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from footfall.llm import spelling
from footfall.runtime import create_local_df
from tests.llm import corpus


def brute_force_variant_groups(counts, min_ratio=10):
    """Return the expected ``group_variants`` rows by enumerating all single-character edits."""
    alphabet = {*"".join(counts), ""}
    neighbours = {}
    parents = {}
    for word, n in counts.items():
        edits = product(range(len(word) + 1), alphabet, (0, 1))
        candidates = {
            word[:i] + letter + word[i + n_deleted :] for i, letter, n_deleted in edits
        }
        neighbours[word] = (candidates & counts.keys()) - {word}
        best = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        parents[word] = best if best and counts[best] >= min_ratio * n else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return {
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    }


def collect_variant_groups(spark, counts, **options):
    words = create_local_df(spark, counts.items(), "word string, n bigint")
    rows = spelling.group_variants(words, **options).collect()
    assert len(rows) == len(counts)
    return set(map(tuple, rows))


@pytest.mark.parametrize("tile_chars", [spelling.TILE_CHARS, 1_500])
def test_variant_groups_match_brute_force_on_dense_vocabulary(spark, tile_chars):
    """A small alphabet produces runs, ties and skewed chunks; a third of words share a long prefix."""
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abé😀", [4, 4, 1, 1], k=rng.randint(1, 9)))
        for _ in range(3_000)
    ]
    words += [f"{'stem' * 4}{word}" for word in words[:1_500]]
    counts = {word: rng.choice([2, 2, 3, 20, 30, 200, 2_000]) for word in words}
    expected = brute_force_variant_groups(counts)
    assert collect_variant_groups(spark, counts, tile_chars=tile_chars) == expected
    assert sum(parent not in (None, root) for _, parent, root, *_ in expected) > 50


def test_variant_chain_resolves_to_its_root(spark):
    counts = {"x" * (70_000 + step): 2 * 10**step for step in range(6)}
    assert {root for _, _, root, *_ in collect_variant_groups(spark, counts)} == {
        "x" * 70_005
    }


def test_skewed_chunk_is_spread_across_partitions(spark):
    words = spark.range(20_000).selectExpr(
        "concat('internationa', 100000 + id) AS word", "2L AS n"
    )
    pairs = spelling.find_one_edit_pairs(words, tile_chars=60_000)
    partition_sizes = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 20_000 * (4 * 9 + 1)
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_word_counts_handle_edge_case_rows(spark):
    text = (
        "Élégance ÉLÉGANCE élégance; Spelling spelling9spelling shorts shorts spellings"
    )
    rows = [(1, text), (1, text), (2, "x" * 70_000), *corpus.make_edge_case_rows()[:7]]
    docs = corpus.add_conflicting_columns(corpus.documents(spark, rows)).withColumn(
        "word", lit("theirs")
    )
    counts = spelling.count_words(spelling.word_occurrences(docs))
    seen_twice = ["Élégance", "ÉlÉgance", "élégance", "spellings", "x" * 70_000]
    assert dict(counts.collect()) == Counter(
        [*seen_twice, *seen_twice, *["spelling"] * 6]
    )
    empty_counts = spelling.count_words(spelling.word_occurrences(docs.limit(0)))
    assert spelling.group_variants(empty_counts).collect() == []
