import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import jaccard_join, queries, signature_tree
from footfall.llm.components import connected_components
from footfall.llm.jaccard_join import SimilarityConfig
from footfall.runtime import create_local_df
from tests.llm import corpus

# Limit each tree to a few sets so that most similar pairs span two trees.
SMALL_TREE_SIMILARITY = SimilarityConfig(block_weight=1_000)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    count = max(len(words) - width + 1, bool(words))
    return frozenset(hash(tuple(words[i : i + width])) for i in range(count))


def meets_jaccard_threshold(left, right, percent):
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right), 1):
        return False
    overlap = len(left & right)
    return 100 * overlap >= percent * (len(left) + len(right) - overlap)


def brute_force_groups(rows, width, percent):
    """Return each row's shingle set and the row indexes in its near-duplicate group."""
    sets = [shingles(row[1], width) for row in rows]
    groups = [frozenset([i]) for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if b not in groups[a] and meets_jaccard_threshold(sets[a], sets[b], percent):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    return sets, groups


def brute_force_components(rows, width, percent):
    return Counter(
        (
            row[0],
            len(shingle_set),
            min({rows[i][0] for i in group} - {None}, default=None),
        )
        for row, shingle_set, group in zip(
            rows, *brute_force_groups(rows, width, percent), strict=True
        )
    )


@pytest.fixture(scope="module")
def rows():
    """Build a chain of overlapping texts, random edits, exact duplicates and near-threshold pairs."""
    rng, chain, base, boundary = random.Random(0), *(
        corpus.prose(seed, 400) for seed in (1, 2, 3)
    )
    texts = [chain[i : i + 104] for i in range(0, 280, 10)]
    texts += [
        [f"x{rng.random()}" if rng.random() < 0.02 else w for w in base[:90]]
        for _ in range(60)
    ]
    texts += [
        boundary[:54],
        boundary[:44],
        boundary[100:155],
        boundary[100:144],
        ["Two", "words"],
        ["two\n", "WORDS"],
    ]
    texts += [corpus.prose(4, 30)] * 40
    rng.shuffle(texts)
    doc_rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    return [*doc_rows, (None, " ".join(boundary[:53])), *corpus.make_edge_case_rows()]


@given(
    st.lists(
        st.frozensets(st.integers(0, 7) | st.integers(0, 200), min_size=1), min_size=2
    ),
    st.sampled_from([30, 80, 100]),
)
def test_similar_leaves_matches_brute_force(sets, percent):
    tokens = np.array([token for token_set in sets for token in token_set])
    level = signature_tree.leaves(
        tokens, np.array(list(map(len, sets))), np.arange(len(sets))
    )
    expected_pairs = {
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], percent)
    }
    threshold = Fraction(percent, 100)
    split = len(sets) // 3 + 1
    assert (
        set(zip(*signature_tree.similar_leaves(level, level, threshold), strict=True))
        == expected_pairs
    )
    left_indexes, right_indexes, overlaps = signature_tree.similar_leaves(
        level[:split], level[split:], threshold
    )
    cross_pairs = {pair for pair in expected_pairs if pair[0] < split <= pair[1]}
    assert (
        set(zip(left_indexes, right_indexes + split, overlaps, strict=True))
        == cross_pairs
    )


def test_traversal_prunes_most_node_pairs(monkeypatch):
    pair_counts = []
    original_survivors = signature_tree._survivors

    def spy_survivors(left, left_indexes, *args):
        pair_counts.append(len(left_indexes))
        return original_survivors(left, left_indexes, *args)

    monkeypatch.setattr(signature_tree, "_survivors", spy_survivors)
    duplicate_sets = np.repeat(np.arange(10_000).reshape(500, 20), 2, axis=0)
    level = signature_tree.leaves(
        duplicate_sets.ravel(), np.full(1_000, 20), np.arange(1_000)
    )
    assert len(signature_tree.similar_leaves(level, level, Fraction(4, 5))[0]) == 500
    assert sum(pair_counts) < 4_000


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
    ]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )


def test_near_duplicate_groups_match_brute_force(spark, rows, tiny_broadcasts):
    docs_df = corpus.add_conflicting_columns(corpus.documents(spark, rows))
    groups_df = jaccard_join.near_duplicate_groups(docs_df, SMALL_TREE_SIMILARITY)
    assert Counter(map(tuple, groups_df.collect())) == brute_force_components(
        rows, 5, 80
    )


def test_finds_all_similar_pairs_of_distinct_sets(spark, rows):
    text_by_id = {row[0]: row[1] for row in rows if row[0] is not None}
    pairs_df, members_df = jaccard_join.similar_pairs(
        corpus.documents(spark, text_by_id.items()), SMALL_TREE_SIMILARITY
    )
    canonical_ids = {
        shingles(text_by_id[doc_id], 5): doc_id
        for doc_id in sorted(text_by_id, reverse=True)
    }
    assert sorted(pairs_df.collect()) == sorted(
        (*sorted([canonical_ids[a], canonical_ids[b]]), len(a & b) / len(a | b))
        for a, b in combinations(canonical_ids, 2)
        if meets_jaccard_threshold(a, b, 80)
    )
    expected = {
        doc_id: (
            canonical_ids[shingle_set] if (shingle_set := shingles(text, 5)) else doc_id
        )
        for doc_id, text in text_by_id.items()
    }
    assert dict(members_df.collect()) == expected


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows):
    docs_df = corpus.add_conflicting_columns(corpus.documents(spark, rows))
    deduplicated_rows = corpus.collect_dicts(jaccard_join.drop_near_duplicates(docs_df))
    groups = set(brute_force_groups(rows, 5, 80)[1])
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(min_ids)
    corpus.assert_columns_preserved(deduplicated_rows, [])


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    text = " ".join(corpus.prose(1, 100))
    row_counts = []
    original_traverse = jaccard_join._traverse

    def spy_traverse(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_traverse(df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "_traverse", spy_traverse)
    docs_df = corpus.documents(spark, [(i, f"{text} {i}") for i in range(1_000)])
    groups_df = jaccard_join.near_duplicate_groups(
        docs_df, SimilarityConfig(block_weight=10_000)
    )
    assert {row.component_id for row in groups_df.collect()} == {0}
    assert sum(row_counts) < 1_200


def test_handles_empty_input(spark):
    assert (
        jaccard_join.near_duplicate_groups(corpus.documents(spark, [])).collect() == []
    )


def test_near_duplicate_query_matches_brute_force(spark, medium_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_rows(medium_data, "documents")
    ]
    result = queries.near_duplicate_components(spark, medium_data).collect()
    assert Counter(map(tuple, result)) == brute_force_components(rows, 4, 85)
