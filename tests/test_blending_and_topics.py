"""Tests for the elastic-net blend and the co-occurrence topic model."""

import math
from collections import Counter

import numpy as np
import pytest
from footfall.queries import models
from tests import by_hand
from tests.comparing import index_by_key


def root_mean_square(values):
    return math.sqrt(np.mean(np.square(values)))


def test_topic_log_likelihood_exceeds_marginal_baseline(spark, medium_data):
    actual = index_by_key(
        models.cooccurrence_topics(spark, medium_data), "column_name", "level", "topic"
    )
    sessions = by_hand.read(medium_data, "web_sessions")
    pair_counts = Counter((row["browser"], row["operating_system"]) for row in sessions)
    pair_counts = {pair: n for pair, n in pair_counts.items() if None not in pair}

    def get_topic_weights(column, pair_index):
        levels = {pair[pair_index] for pair in pair_counts}
        return {
            x: np.array([actual[column, x, t]["weight"] for t in range(1, 6)])
            for x in levels
        }

    browser_weights = get_topic_weights("browser", 0)
    os_weights = get_topic_weights("operating_system", 1)
    assert len(actual) == 5 * (len(browser_weights) + len(os_weights))
    assert min(row["weight"] for row in actual.values()) >= 0
    assert np.allclose([weights.sum() for weights in browser_weights.values()], 1)
    assert np.allclose(sum(os_weights.values()), 1)

    os_counts = Counter()
    for (_, os_name), n in pair_counts.items():
        os_counts[os_name] += n
    topic_loglik = sum(
        n * math.log(browser_weights[b] @ os_weights[s])
        for (b, s), n in pair_counts.items()
    )
    baseline_loglik = sum(
        n * math.log(n / os_counts.total()) for n in os_counts.values()
    )
    assert (topic_loglik - baseline_loglik) / os_counts.total() > 0.1
