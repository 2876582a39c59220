"""Tests for gradient-boosted trees against a reference implementation and for self-consistency."""

import logging
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import expr
from footfall.models.stretches import TreeSettings
from footfall.models.vectors import MISSING_SENTINEL, FeatureLayout
from footfall.runtime import materialize

FEATURES = ["step", "slope", "gappy", "code", "noise", "flat"]
SMALL_TREE_SETTINGS = TreeSettings(
    max_depth=3, min_leaf_rows=20, learning_rate=0.3, max_rounds=20, patience=5
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return training rows whose target has step, linear, missing-value and categorical effects."""
    feature_exprs = {name: f"pmod(hash(id, '{name}'), 12)" for name in FEATURES}
    feature_exprs |= {"gappy": f"nullif({feature_exprs['gappy']} % 4, 2)", "flat": "1"}
    target_expr = (
        "if(step > 8, 4, 0) + slope / 4 + if(gappy IS NULL, 2, 0) + if(code % 3 = 1, 3, 0) "
        "+ pmod(hash(id), 1000) / 500"
    )
    return materialize(
        spark.range(0, 1_500, numPartitions=2)
        .selectExpr(
            "id",
            "int(id % 3) AS fold",
            *[f"{sql} AS {name}" for name, sql in feature_exprs.items()],
        )
        .selectExpr("*", f"{target_expr} AS target", "'train' AS split")
    )


def make_training_examples(df):
    _, feature_values = FeatureLayout(FEATURES).packed()
    is_validation = expr("fold = 0 AS is_valid")
    return materialize(
        df.select("id", feature_values.alias("values"), "target", is_validation)
    )


def fit_reference_tree(x, residual, train_mask, node_mask, depth, settings):
    """Fit a regression tree by exhaustive split search and return each row's leaf mean."""
    node_train_mask = node_mask & train_mask
    best_gain = 1e-9
    best_left_mask = None
    for column in x.T if depth else []:
        for left_mask in (column <= threshold for threshold in np.unique(column)):
            children = [
                residual[node_train_mask & left_mask],
                residual[node_train_mask & ~left_mask],
            ]
            if min(map(len, children)) >= settings.min_leaf_rows:
                split_sse = sum(child.var() * len(child) for child in children)
                gain = (
                    residual[node_train_mask].var() * node_train_mask.sum() - split_sse
                )
                if gain > best_gain:
                    best_gain, best_left_mask = gain, left_mask
    if best_left_mask is None:
        return node_mask * residual[node_train_mask].mean()
    child_masks = (node_mask & best_left_mask, node_mask & ~best_left_mask)
    return sum(
        fit_reference_tree(x, residual, train_mask, mask, depth - 1, settings)
        for mask in child_masks
    )


STUMP_SETTINGS = TreeSettings(
    learning_rate=1, max_depth=1, max_rounds=1, feature_share=1
)


def test_slots_are_stored_unpadded_and_padded_for_model_input(spark):
    visitors_df = spark.sql(
        "SELECT 7 AS x, explode(array(array(0D, 2.5D), NULL)) AS slots"
    )
    layout = FeatureLayout(["x", "pred_0", "pred_1", "pred_2"], slots=3)
    assert visitors_df.select(*layout.packed()).select(
        "numbers", layout.values(0)
    ).collect() == [
        ([7, 0, 2.5], [7, 0, 2.5, MISSING_SENTINEL]),
        ([7], [7, MISSING_SENTINEL, MISSING_SENTINEL, MISSING_SENTINEL]),
    ]
