"""Verify that shuffle count and width are minimized for rows with hundreds of features."""

from footfall.operators import encoders
from footfall.operators.joins import BROADCAST_BYTES_SETTING
from footfall.operators.predictions import compute_visitor_feature_means
from footfall.sources import bucketing
from tests.comparing import assert_same_table


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_target_encoding_above_broadcast_threshold_avoids_wide_shuffle(
    spark, settings, capsys
):
    cardinalities = {"a": 2, "b": 3, "c": 7, "d": 41, "e": 97}
    df = spark.range(600).selectExpr(
        "id AS session_key",
        "nullif(pmod(hash(id), 4), 3) AS fold",
        "double(id % 11) AS target",
        *[
            f"nullif(id % {cardinality}, 1) AS {name}"
            for name, cardinality in cardinalities.items()
        ],
    )
    pairs = encoders.pairwise_categories(list(cardinalities))
    settings(BROADCAST_BYTES_SETTING, 4_000)
    encoded_df = encoders.target_encode_out_of_fold(df, pairs, 3)
    final_stage_plan = get_query_plan(encoded_df, capsys).partition("Exchange")[0]
    assert "partial_max" in final_stage_plan and "Sort" not in final_stage_plan

    def build_target_mean_sql(a, b):
        window = f"OVER (PARTITION BY {a}, {b})"
        cases = [
            f"WHEN {n} THEN avg(if(fold != {n}, target, NULL)) {window}"
            for n in range(4)
        ]
        return f"CASE coalesce(fold, 3) {' '.join(cases)} END AS {a}__{b}_te"

    expected_df = df.selectExpr(
        "session_key", "fold", *[build_target_mean_sql(*pair) for pair in pairs]
    )
    assert_same_table(encoded_df, expected_df)


def test_session_matrix_bucket_can_be_sorted_in_memory():
    num_sessions, row_bytes = 60_000_000, 264 * 8
    layout = bucketing.Bucketing.for_rows(["session_key"], num_sessions)
    assert num_sessions * row_bytes / layout.buckets < 300e6


def test_feature_means_shuffle_partial_aggregates_only_for_hot_keys(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(bucketing, "ROWS_PER_BUCKET", 2_000)
    features_df = spark.range(9_000).selectExpr(
        "id AS session_key",
        "if(id % 2 = 0, 'train', 'test') AS split",
        "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN string(id div 7) END AS visitor_id",
        "nullif(id % 5, 0) AS x",
    )
    predictions_df = features_df.filter("x > 1").selectExpr(
        "session_key", "x / 2 AS pred"
    )
    means_df = compute_visitor_feature_means(features_df, ["x"], predictions_df)
    plan = get_query_plan(means_df, capsys)
    assert "partial_avg" in plan.partition("Exchange")[0] and "Union" in plan
    grouped = features_df.join(predictions_df, "session_key", "left").groupBy(
        "split", "visitor_id"
    )
    assert_same_table(means_df, grouped.avg("pred", "x").toDF(*means_df.columns))
