import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.llm import mixing, queries
from footfall.llm.mixing import MixtureWeights, mix_sources, temperature_weights
from footfall.llm.timetable import schedule_blocks
from footfall.runtime import create_local_df
from tests.llm import corpus


def make_source_documents(spark, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return corpus.documents(
        spark,
        [
            (doc_id, f"text {doc_id}", "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


def generate_documents(spark, count, source_expr):
    return spark.range(count).selectExpr(
        "id AS doc_id", "'text' AS text", f"{source_expr} AS source"
    )


def assert_proportional_prefixes(order, weights):
    """Assert that each lane is less than one block from its weighted share in every prefix."""
    counts, total = Counter(), sum(weights.values())
    for prefix_len, lane in enumerate(order, start=1):
        counts[lane] += 1
        assert all(
            abs(counts[key] - Fraction(w * prefix_len, total)) < 1
            for key, w in weights.items()
        )


def get_block_order(rows, get_lane=lambda row: row["source"]):
    blocks = sorted({(row["slot"], get_lane(row)) for row in rows if row["selected"]})
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    return [lane for _, lane in blocks]


def reference_schedule(weights, block_counts):
    """Yield (lane, block, release, deadline, slot, selected) using earliest-deadline-first."""
    exact_weights = {lane: Fraction(str(weight)) for lane, weight in weights.items()}
    periods = {
        lane: sum(exact_weights.values()) / weight
        for lane, weight in exact_weights.items()
    }
    scheduled, slot, selected = dict.fromkeys(weights, 0), 0, True
    while scheduled:
        releases = {
            lane: math.floor(count * periods[lane]) for lane, count in scheduled.items()
        }
        slot = max(slot, min(releases.values()))
        ready = [lane for lane, release in releases.items() if release <= slot]
        deadline, lane = min(
            (math.ceil((scheduled[key] + 1) * periods[key]), key) for key in ready
        )
        if scheduled[lane] == block_counts[lane]:
            selected = False
            del scheduled[lane]
        else:
            yield lane, scheduled[lane], releases[lane], deadline, slot, selected
            scheduled[lane] += 1
        slot += 1


@given(st.lists(st.integers(1, 25), max_size=7))
def test_blocks_are_scheduled_between_release_and_deadline(shares):
    weights = dict(enumerate(shares))
    schedule = list(reference_schedule(weights, weights))
    assert [slot for *_, slot, selected in schedule if selected] == list(
        range(sum(shares))
    )
    assert all(
        release <= slot < deadline for _, _, release, deadline, slot, _ in schedule
    )
    assert_proportional_prefixes([lane for lane, *_ in schedule * 2], weights)


@pytest.mark.parametrize("stretch_slots", [2, 7, 100, None])
def test_parallel_schedule_matches_sequential_reference(spark, stretch_slots):
    rng = random.Random(stretch_slots)
    weights = {f"s{i}": round(rng.paretovariate(0.7), 3) for i in range(25)}
    total = sum(weights.values())
    block_counts = {
        lane: int(rng.uniform(500, 900) * w / total) + 1 for lane, w in weights.items()
    }
    lanes = [(lane, weight, block_counts[lane]) for lane, weight in weights.items()]
    lanes_df = create_local_df(
        spark, lanes, "lane string, weight double, blocks bigint"
    )
    actual = schedule_blocks(lanes_df, stretch_slots).orderBy("slot").collect()
    assert list(map(tuple, actual)) == list(reference_schedule(weights, block_counts))


def test_mixture_is_proportional_until_a_source_is_exhausted(spark):
    docs = make_source_documents(spark, hot=600, books=60, code=200, spam=5)
    targets = MixtureWeights({"hot": 0.5, "books": 0.3, "code": 0.2, "absent": 0.4})
    rows = corpus.collect_dicts(mix_sources(docs, targets, block_docs=2))
    assert sorted(row["doc_id"] for row in rows) == list(range(865))
    assert_proportional_prefixes(
        get_block_order(rows), {"hot": 5, "books": 3, "code": 2}
    )
    selected_counts = Counter(row["source"] for row in rows if row["selected"])
    assert selected_counts == {"hot": 102, "books": 60, "code": 40}
    scheduled = [row for row in rows if row["source"] != "spam"]
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in scheduled)
    assert len({row["position"] for row in scheduled}) == len(scheduled)

    repartitioned_df = mix_sources(docs.repartition(5), targets, block_docs=2).select(
        "doc_id", "position"
    )
    assert dict(repartitioned_df.collect()) == {
        row["doc_id"]: row["position"] for row in rows
    }


def test_small_sources_are_upsampled_and_unlisted_sources_share_a_weight(spark):
    docs = make_source_documents(spark, rare=9, a=50, b=50)
    rows = corpus.collect_dicts(
        mix_sources(docs, MixtureWeights({"rare": 1}, others=2), block_docs=1, epochs=3)
    )
    assert_proportional_prefixes(
        get_block_order(rows, lambda row: row["source"] == "rare"), {True: 1, False: 2}
    )
    assert Counter(Counter(row["doc_id"] for row in rows).values()) == {3: 9, 1: 100}


def test_temperature_weights_downsample_only_large_sources(spark):
    typical_sizes = dict.fromkeys("abcdefghijklmnop", 100)
    docs = make_source_documents(spark, hot=1_600, small=40, stray=1, **typical_sizes)
    targets = temperature_weights(docs)
    assert dict(targets.collect()) == {
        "hot": 100,
        "small": 10,
        "stray": 1,
        **dict.fromkeys(typical_sizes, 25),
    }
    selected_counts = dict(
        mix_sources(docs, targets)
        .filter("selected")
        .groupBy("source")
        .count()
        .collect()
    )
    assert selected_counts == pytest.approx(
        {"hot": 400, "small": 40, "stray": 1, **typical_sizes}, 0.04
    )


def test_long_tail_of_tiny_sources_does_not_downsample_large_sources(spark):
    docs = generate_documents(spark, 20_030, "string(if(id < 30, -1 - id, id % 20))")
    assert (
        mix_sources(docs, temperature_weights(docs)).filter("selected").count()
        == 20_030
    )


def test_many_small_sources_each_get_a_proportional_share(spark):
    docs = generate_documents(
        spark, 11_600, "if(id < 2000, concat('large', id % 5), string(id % 1200))"
    )
    rows = corpus.collect_dicts(mix_sources(docs, temperature_weights(docs)))
    assert all(row["selected"] for row in rows if row["doc_id"] >= 2_000)
    counts, total = Counter(), 5 * 14 + 1_200 * 2
    for slot, source in enumerate(get_block_order(rows)):
        weight = Fraction(14 if source.startswith("large") else 2, total)
        assert weight * slot - 1 < counts[source] < weight * (slot + 1)
        counts[source] += 1


def test_rare_source_is_fully_selected_in_a_large_corpus(spark):
    docs = generate_documents(spark, 100_003, "if(id < 3, 'rare', string(id % 4))")
    mixed_df = mix_sources(docs, temperature_weights(docs))
    selected_counts = dict(
        mixed_df.filter("selected").groupBy("source").count().collect()
    )
    assert selected_counts == {"rare": 3, **dict.fromkeys("0123", 25_000)}


def test_tiny_weight_gives_exact_releases_and_deadlines(spark):
    mixed_df = mix_sources(
        make_source_documents(spark, a=8, b=8),
        MixtureWeights({"a": 0.999_999, "b": 0.000_001}),
    )
    rows = mixed_df.filter("source = 'b'").collect()
    actual = {(row.weight, row.release, row.deadline) for row in rows}
    assert actual == {(1e-6, 0, 10**6), (1e-6, 10**6, 2 * 10**6)}


def test_edge_case_rows_get_unique_positions(spark):
    docs = corpus.add_conflicting_columns(
        corpus.documents(spark, corpus.make_edge_case_rows())
    )
    rows = corpus.collect_dicts(mix_sources(docs, temperature_weights(docs)))
    assert len({row["position"] for row in rows} - {None}) == len(
        corpus.make_edge_case_rows()
    )
    corpus.assert_columns_preserved(rows, mixing.OUTPUT_COLUMNS)
    assert (
        mix_sources(docs.limit(0), temperature_weights(docs.limit(0))).collect() == []
    )


def test_query_mixes_sources_proportionally(spark, medium_data):
    rows = corpus.collect_dicts(queries.source_mixture(spark, medium_data))
    assert len(rows) == len(corpus.read_rows(medium_data, "documents"))
    assert_proportional_prefixes(
        get_block_order(rows),
        {row["source"]: round(row["weight"] * 10**9) for row in rows},
    )
