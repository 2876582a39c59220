"""Example-based tests for the feature operators."""

import math
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit

from footfall.functions import clock
from footfall.operators import columns, encoders, geography
from footfall.operators.distributions import (
    GROUP_VALUES_SETTING,
    STATISTICS,
    describe_groups,
    quantile,
    rank_values,
    select_rank,
)
from footfall.operators.predictions import PredictionSlots, average_fold_scores
from footfall.plans.preparation import drop_duplicate_columns
from footfall.queries import preparation
from tests import by_hand, shop
from tests.comparing import assert_same_table, index_by_key, records


def test_calendar_parts_follow_iso_weeks(spark):
    sunday_night = 1_609_718_399
    parts_df = spark.range(1).withColumns(
        clock.calendar_parts(clock.utc_timestamp(lit(sunday_night)))
    )
    assert parts_df.drop("id").first().asDict() == {
        "hour": 23,
        "day": 3,
        "month": 1,
        "year": 2021,
        "weekofyear": 53,
        "quarter": 1,
        "dayofyear": 3,
        "dayofweek": 6,
    }


def test_parse_compact_date_accepts_only_valid_yyyymmdd(spark):
    raw_dates = [20200229, 20210229, 20201301, 2020111, 202001011, 0, -2020101]
    dates = (
        spark.createDataFrame(raw_dates, "int")
        .select(clock.parse_compact_date("value"))
        .collect()
    )
    assert [row[0] for row in dates] == [date(2020, 2, 29)] + [None] * 6


def test_country_imputation_uses_mode_and_breaks_ties(spark):
    countries_by_city = {
        "Clear": ["X", "X", "Y"],
        "Tied": ["X", "Y"],
        "Gap": ["X", None],
        None: ["X", "Y", "Y"],
    }
    places = [
        (city, country)
        for city, countries in countries_by_city.items()
        for country in countries
    ]
    rows = [
        shop.session(
            key,
            city=city,
            region=city and "R",
            country=country,
            continent=f"{country} land",
        )
        for key, (city, country) in enumerate(places)
    ]
    sessions_df = shop.sessions(spark, rows)
    repaired_df = geography.repair_places(
        sessions_df, shop.frame(spark, "region_patches", [])
    )
    assert set(repaired_df.select("city", "country", "continent").collect()) == {
        ("Clear", "X", "X land"),
        ("Tied", "Y", "Y land"),
        ("Gap", "N/A", "None land"),
        ("N/A", "X", "X land"),
        ("N/A", "Y", "Y land"),
    }
    imputed_df = geography.fill_missing_countries(sessions_df)
    assert sorted(imputed_df.select("old_country", "new_country").collect()) == [
        ("N/A", "X"),
        ("X", "X"),
    ]


def test_high_cardinality_group_is_distributed_across_tasks(spark, settings):
    df = spark.range(30_001).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id % 50) END AS name",
        "if(id = 3, 1000000000000, hash(id) % 5000000) AS wide",
        "if(name IS NULL, NULL, exp(hash(id, 1) % 30) + id % 7) AS tied",
    )
    expected = describe_groups(
        df, ["name"], ["wide", "tied"], list(STATISTICS)
    ).toArrow()
    settings(GROUP_VALUES_SETTING, 1_000)
    distributed_df = describe_groups(df, ["name"], ["wide", "tied"], list(STATISTICS))
    assert_same_table(distributed_df, expected)
    assert "Union" in distributed_df._jdf.queryExecution().optimizedPlan().toString()


def test_select_rank_is_exact_for_every_rank(spark):
    values = [
        -math.inf,
        -1e300,
        0.0,
        1e-300,
        2e-300,
        1.0,
        math.nextafter(1, 2),
        7.0,
        math.inf,
    ]
    rows = [(rank, value, 2) for rank in range(1, 19) for value in values]
    counts_df = spark.createDataFrame(rows, "name int, _value double, _rows bigint")
    target_ranks_df = counts_df.groupBy("name").agg(
        *map(
            expr, ["max(name) AS _rank", "min(_value) AS _low", "max(_value) AS _high"]
        )
    )
    assert sorted(select_rank(counts_df, ["name"], target_ranks_df).collect()) == [
        (rank, values[(rank - 1) // 2], rank + rank % 2) for rank in range(1, 19)
    ]


def test_describe_groups_computes_all_statistics(spark):
    groups = {
        "mixed": [1, 2, 2, 9, None],
        "tie": [3, 0],
        "flat": [0.1] * 3,
        "one": [4],
        "none": [None],
    }
    rows = [
        (name, x if x is None else float(x)) for name, xs in groups.items() for x in xs
    ]
    df = spark.createDataFrame(rows, "name string, x double")
    stats_by_group = index_by_key(
        describe_groups(df, ["name"], ["x"], list(STATISTICS)), "name"
    )

    def get_stats(group, *names):
        return [stats_by_group[group][f"x_{name}"] for name in names]

    assert get_stats("mixed", *STATISTICS) == pytest.approx(
        [1, 9, 14, 3.5, 2, 3.696846, 1.097025, -0.705532, 2.449490, 2], abs=1e-6
    )
    assert get_stats("tie", "median", "mode", "geometric_mean", "skew", "kurtosis") == [
        1.5,
        0,
        0,
        0,
        -2,
    ]
    assert get_stats("flat", "mean", "std", "skew", "kurtosis") == [0.1, 0, None, None]
    assert get_stats("one", "median", "std", "skew") == [4, None, None]
    assert get_stats("none", *STATISTICS) == [None] * len(STATISTICS)


def test_computes_quantiles_for_group_spanning_many_slices(spark):
    df = spark.range(5_002).selectExpr(
        "id", "id < 0 AS all", "nullif(hash(id) / 7, hash(3L) / 7) AS x"
    )
    quartiles = [quantile(col("x"), probability) for probability in (0.25, 0.5, 0.75)]
    _, *actual = (
        rank_values(df, ["all"], "x", "id").groupBy("all").agg(*quartiles).first()
    )
    values = [row.x for row in df.dropna().collect()]
    assert actual == pytest.approx(statistics.quantiles(values, method="inclusive"))


def encode_out_of_fold(spark, rows, categories):
    schema = "session_key int, a string, b string, fold int, target double"
    df = spark.createDataFrame([(key, *row) for key, row in enumerate(rows)], schema)
    encoded_df = encoders.target_encode_out_of_fold(df, categories, folds=3)
    return [row[-1] for row in encoded_df.orderBy("session_key").collect()]


@pytest.mark.parametrize("own_target", [1.0, 1e17])
def test_out_of_fold_encoding_has_no_target_leakage(spark, own_target):
    train = [
        ("a", 0, own_target),
        ("a", 0, 3.0),
        ("a", 1, 5.0),
        ("a", 2, 7.0),
        (None, 1, 9.0),
    ]
    test = [("a", None, None), (None, None, None), ("", None, None)]
    means = encode_out_of_fold(
        spark, [(a, "", fold, y) for a, fold, y in train + test], [("a",)]
    )
    expected_other_means = [
        (own_target + 10) / 3,
        (own_target + 8) / 3,
        None,
        (own_target + 15) / 4,
        9,
        None,
    ]
    assert means[:2] == [6, 6]
    assert means[2:] == pytest.approx(expected_other_means)


def test_feature_cross_levels_do_not_collide(spark):
    rows = [
        ("a_b", "c", 0, 1.0),
        ("a", "b_c", 0, 2.0),
        ("a", None, 0, 3.0),
        (None, "a", 0, 4.0),
    ]
    means = encode_out_of_fold(
        spark, rows + [(a, b, None, None) for a, b, *_ in rows], [("a", "b")]
    )
    assert means[4:] == [1, 2, 3, 4]


def test_label_encoding_uses_code_point_order(spark):
    labels = ["", "10", "9", "Z", "a", "nan", None, "～", "\U0001f600"]
    df = spark.createDataFrame(list(enumerate(labels)), "session_key int, x string")
    encoded_rows = sorted(encoders.label_encode(df, ["x"]).collect())
    assert [row.x_code for row in encoded_rows] == [0, 1, 2, 3, 4, 5, 5, 6, 7]


def test_duplicate_columns_require_same_type_family_and_no_nulls(spark):
    column_exprs = {
        "wide": "id",
        "text": "string(id)",
        "narrow": "int(id)",
        "text_again": "string(id)",
        "narrow_again": "smallint(id)",
        "reversed": "99 - id",
        "nearly": "if(id = 50, 0, id)",
        "gappy": "nullif(id, 50)",
        "gappy_again": "nullif(id, 50)",
        "flag": "id < 100",
        "one": "1",
    }
    df = spark.range(100).selectExpr(
        "id", *[f"{sql} AS {name}" for name, sql in column_exprs.items()]
    )
    assert columns.find_duplicate_columns(df, list(column_exprs), ["id"]) == {
        "narrow": "wide",
        "text_again": "text",
        "narrow_again": "wide",
    }
    assert columns.find_duplicate_columns(df.limit(0), list(column_exprs), ["id"]) == {}


def test_checksum_collisions_are_not_reported_as_duplicates(spark):
    # With a constant key, every permutation of a column's values has the same checksum.
    df = spark.range(10).selectExpr("0 AS key", "id AS a", "9 - id AS b", "9 - id AS c")
    assert columns.find_duplicate_columns(df, ["a", "b", "c"], ["key"]) == {"c": "b"}


def test_duplicate_columns_query_matches_reference(spark, small_data):
    train_rows = [
        row
        for row in by_hand.read(small_data, "web_sessions")
        if row["split"] == "train"
    ]
    first_column_by_values, expected = {}, {}
    for name in train_rows[0]:
        values = [row[name] for row in train_rows]
        if (
            None not in values
            and first_column_by_values.setdefault(repr(values), name) != name
        ):
            expected[name] = first_column_by_values[repr(values)]
    assert expected
    assert dict(preparation.duplicate_columns(spark, small_data).collect()) == expected


def test_drops_duplicate_columns_from_both_splits(spark, workspace):
    rows = [shop.session(1, hits=2), shop.session(2, split="test", visit_id=5)]
    duplicates = drop_duplicate_columns(workspace, shop.sessions(spark, rows))
    assert duplicates == {"visit_start_time": "visit_id", "visit_number": "session_key"}
    output_rows = records(
        workspace.read("sessions/distinct_columns").orderBy("session_key")
    )
    assert output_rows == [
        {k: v for k, v in row.items() if k not in duplicates} for row in rows
    ]


def test_fold_scores_are_clipped_before_averaging(spark):
    predictions = [
        (1, "v", "test", 0, -1.0),
        (1, "v", "test", 3, 2.0),
        (1, "v", "test", 3, 2.0),
    ]
    (row,) = average_fold_scores(
        shop.frame(spark, "session_predictions", predictions)
    ).collect()
    assert tuple(row) == pytest.approx((1, 2, 1.0, math.e - 1))


def test_slot_count_equals_max_sessions_per_train_visitor(spark):
    preds = {
        ("train", "a"): [5, 0, 2],
        ("train", "b"): [1, 3],
        ("test", "a"): [1, 1, 4, 99],
    }
    rows = [
        (*visitor_key, float(pred))
        for visitor_key, values in preds.items()
        for pred in values
    ]
    schema = "session_key int, split string, visitor_id string, pred double"
    slots = PredictionSlots(
        spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], schema)
    )
    assert [slots.slots_filled_by(min_visitors) for min_visitors in (1, 2, 3)] == [
        3,
        2,
        0,
    ]

    summary = {
        row[:2]: (*row[2:-1], *row.slots)
        for row in slots.summary(listed_slots=3).collect()
    }
    assert summary["train", "b"] == pytest.approx(
        (2, *map(math.log, (3, 3, 8, 5)), 1, 1, 3)
    )
    assert summary["test", "a"] == pytest.approx(
        (4, *map(math.log, (3, 2, 20, 7)), 0, 1, 1, 4)
    )
