"""Profiling of JSON leaf fields in the raw feed, including those not declared in the schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    count_if,
    expr,
    isnull,
    md5,
    unhex,
    when,
)

from footfall.functions.measures import is_test, is_train
from footfall.operators.reshape import explode_named_values
from footfall.schema import TEST, TRAIN
from footfall.sources.cells import CELLS, dotted_path, leaf_rows


def extract_feed_leaves(feed: DataFrame) -> DataFrame:
    """Return ``delivery_id``, an unambiguous ``leaf_path`` and ``value`` for each JSON leaf."""
    leaves = leaf_rows(_extract_json_cells(feed).drop("split"), "cell", "text")
    return leaves.select(
        "delivery_id", dotted_path(col("keys")).alias("leaf_path"), "value"
    )


def profile_leaf_paths(feed: DataFrame) -> DataFrame:
    """Count the deliveries containing each leaf path per split, and those where it is null.

    Each distinct JSON cell is traversed once. Keys are joined with dots without escaping, and a
    delivery is counted once per path even if several of its leaves flatten to that path.
    """
    distinct_cells = (
        _extract_json_cells(feed)
        .groupBy("cell", "text")
        .agg(
            count_if(is_train()).alias("train_rows"),
            count_if(is_test()).alias("test_rows"),
        )
        .withColumn("digest", unhex(md5("text")))
    )
    return (
        leaf_rows(distinct_cells, "cell", "text")
        .groupBy(
            "digest",
            array_join("keys", ".").alias("leaf_path"),
            "train_rows",
            "test_rows",
        )
        .agg(bool_or(isnull("value")).alias("is_null"))
        .groupBy("leaf_path")
        .agg(
            F.sum("train_rows").alias("train_rows"),
            F.sum("test_rows").alias("test_rows"),
            expr("sum(if(is_null, train_rows + test_rows, 0)) AS null_rows"),
        )
        .withColumn(
            "only_in",
            when(col("test_rows") == 0, TRAIN).when(col("train_rows") == 0, TEST),
        )
    )


def _extract_json_cells(feed: DataFrame) -> DataFrame:
    deliveries = feed.select("delivery_id", "split", *CELLS).distinct()
    cells = explode_named_values({cell: col(cell) for cell in CELLS}, "cell", "text")
    return deliveries.select("delivery_id", "split", cells)
