"""Categorical encoders: label, frequency and out-of-fold target encoding.

All encoders follow the same pattern: unpivot to one row per input row and category, aggregate per
level, join the aggregates back, and pivot. Many categories therefore share one aggregation and one
join, and each may have any cardinality. Null is treated as a separate level.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import BooleanType

from footfall.functions.rules import NULL_LEVEL
from footfall.functions.sql import array_of, nested_literal, quoted
from footfall.operators.joins import Lookup, broadcast_budget, join_lookup
from footfall.operators.ordering import with_row_index
from footfall.operators.reshape import union_by_name
from footfall.runtime import materialize, spread
from footfall.sources.bucketing import Bucketing

# The columns whose values define a level: one for a plain category, two for a feature cross.
Category = tuple[str, ...]

# Number of lookup joins that fit in a single codegen method.
COLUMN_BATCH_SIZE = 8


def single_categories(columns: Sequence[str]) -> list[Category]:
    """Return one single-column category per column."""
    return [(column,) for column in columns]


def pairwise_categories(columns: Sequence[str]) -> list[Category]:
    """Return all column pairs. Values are kept separate to avoid concatenation collisions."""
    return list(combinations(columns, 2))


def feature_names(categories: Sequence[Category], suffix: str) -> list[str]:
    """Return the encoded column name for each category."""
    return [f"{'__'.join(category)}_{suffix}" for category in categories]


def cross_categories(
    frame: DataFrame, columns: Sequence[str], key: str = "session_key"
) -> DataFrame:
    """Build a string feature cross ``<a>__<b>`` for every pair of columns.

    Each value is serialized as a single-element JSON array, so nulls and separators are unambiguous
    and two crosses are equal exactly when both of their values are.
    """
    json_exprs = [
        f"to_json(array({quoted(column)})) AS {quoted(column)}" for column in columns
    ]
    cross_exprs = [
        f"{quoted(a)} || {quoted(b)} AS {quoted(f'{a}__{b}')}"
        for a, b in pairwise_categories(columns)
    ]
    return frame.selectExpr(quoted(key), *json_exprs).selectExpr(
        quoted(key), *cross_exprs
    )


def label_encode(
    frame: DataFrame, columns: Sequence[str], key: str = "session_key"
) -> DataFrame:
    """Return ``<column>_code``, the 0-based index of the column's level in string sort order."""

    def cast_to_string(column: str) -> str:
        string_expr = f"CAST({quoted(column)} AS STRING)"
        if isinstance(frame.schema[column].dataType, BooleanType):
            string_expr = f"CASE {quoted(column)} WHEN true THEN 'True' WHEN false THEN 'False' END"
        return f"coalesce({string_expr}, '{NULL_LEVEL}') AS {quoted(column)}"

    categories = single_categories(columns)
    level_keys = _level_key_columns(categories)
    strings_df = frame.selectExpr(quoted(key), *map(cast_to_string, columns))
    levels_df = with_row_index(
        _unpivot_categories(strings_df, categories).distinct(), level_keys, "_place"
    )
    offset_by_category = dict(levels_df.groupBy("_category").min("_place").collect())
    offsets = nested_literal(
        [offset_by_category.get(index) for index in range(len(columns))],
        "array<bigint>",
    )
    code = col("_place") - get(offsets, "_category")
    return _lookup_encodings(
        strings_df, key, categories, Lookup(levels_df, level_keys), code, "code"
    )


def frequency_encode(
    frame: DataFrame,
    columns: Sequence[str],
    key: str = "session_key",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each level's row count ``<column>_count`` and relative frequency ``<column>_share``.

    A null level has a count, but its share is null.
    """
    categories = single_categories(columns)
    count_lookup = Lookup(
        fit_level_counts(frame, columns), _level_key_columns(categories)
    )
    # Only one value per category is pivoted back, so a negative count marks a null level.
    signed_count = when(isnull("_level_0"), -col("count")).otherwise(col("count"))
    total_rows, features = frame.count(), []
    for column in columns:
        count_col = quoted(f"{column}_count")
        share_col = quoted(f"{column}_share")
        features.append(f"abs({count_col}) AS {count_col}")
        features.append(
            f"if({count_col} > 0, {count_col} / {total_rows}, NULL) AS {share_col}"
        )
    encoded_df = _lookup_encodings(
        frame, key, categories, count_lookup, signed_count, "count", keep
    )
    return encoded_df.selectExpr(*map(quoted, [key, *keep]), *features)


def fit_level_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows per level. The result can be stored and passed to ``count_encode``."""
    categories = single_categories(columns)
    return (
        _unpivot_categories(frame, categories)
        .groupBy(*_level_key_columns(categories))
        .count()
    )


def count_encode(
    frame: DataFrame,
    counts_df: DataFrame,
    columns: Sequence[str],
    key: str = "session_key",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Look up ``<column>_count`` from ``fit_level_counts`` on the same columns; 0 if unseen."""
    categories = single_categories(columns)
    lookup = Lookup(counts_df, _level_key_columns(categories))
    return _lookup_encodings(
        frame, key, categories, lookup, zeroifnull("count"), "count", keep
    )


def target_encode_out_of_fold(
    frame: DataFrame,
    categories: Sequence[Category],
    folds: int,
    key: str = "session_key",
) -> DataFrame:
    """Return ``<category>_te``, the level's unsmoothed mean ``target``, with the row's ``fold``.

    To prevent target leakage, a row with a fold is encoded from the other folds only. A row without
    one uses all folds. The mean is null if the folds used contain no row of that level.

    Levels are keyed by 64-bit hashes. The most frequent levels across all categories share one
    broadcast table and are looked up in batches. Only values with a rarer level go through a
    shuffle join, which therefore has no hot keys. They are co-partitioned with their rows before
    the pivot, so the wide feature rows are never shuffled.
    """
    columns = _category_columns(categories)
    hashes = array(*[xxhash64(quoted(column)) for column in columns]).alias("_hashes")
    # Rows without a fold get an out-of-range fold index, so no fold is held out for them.
    held_out_fold = coalesce("fold", lit(folds)).alias("fold")
    hashed_df = materialize(frame.select(key, held_out_fold, "target", hashes))
    column_indices = [
        nested_literal(
            [columns.index(category[position]) for category in categories], "array<int>"
        )
        for position in range(len(_level_key_columns(categories)) - 1)
    ]

    def hash_level(category: Column) -> Column:
        return xxhash64(
            category,
            *[get("_hashes", get(indices, category)) for indices in column_indices],
        )

    def out_of_fold_mean(fold: int) -> str:
        other_folds = [other for other in range(folds) if other != fold]
        sum_expr = " + ".join(
            f"sum(if(fold = {other}, target, 0D))" for other in other_folds
        )
        count_expr = " + ".join(f"count_if(fold = {other})" for other in other_folds)
        return f"try_divide({sum_expr}, {count_expr})"

    unpivoted_df = (
        spread(hashed_df)
        .withColumn(
            "_category",
            explode(nested_literal(list(range(len(categories))), "array<int>")),
        )
        .select(
            key,
            "fold",
            "target",
            "_category",
            hash_level(col("_category")).alias("_level"),
        )
    )
    means_df = materialize(
        unpivoted_df.groupBy("_level").agg(
            expr(
                f"array({', '.join(map(out_of_fold_mean, range(folds + 1)))}) AS _means"
            ),
            count("*").alias("_rows"),
        )
    )
    rare_threshold = _broadcast_count_threshold(means_df, folds)
    frequent_df = means_df.filter(col("_rows") > rare_threshold).drop("_rows")
    union_inputs = [
        hashed_df.drop("target").selectExpr(
            "*", "INT(NULL) AS _category", "DOUBLE(NULL) AS _rare"
        )
    ]
    if rare_threshold:
        union_inputs.append(
            unpivoted_df.join(broadcast(frequent_df), "_level", "anti")
            .join(
                means_df.filter(col("_rows") <= rare_threshold).hint("merge"), "_level"
            )
            .selectExpr(quoted(key), "fold", "_category", "_means[fold] AS _rare")
            .filter(isnotnull("_rare"))
        )

    # A batch of categories is identified by its first index (_strip). Input rows are exploded to
    # every batch, rare-level rows only to the batch that contains their category.
    batch_size = min(COLUMN_BATCH_SIZE, len(categories))
    batch_starts = list(range(0, len(categories), batch_size))
    rare_batch = array(col("_category") - col("_category") % batch_size)
    batches = when(
        isnull("_category"), nested_literal(batch_starts, "array<int>")
    ).otherwise(rare_batch)
    joined_df = Bucketing.for_rows([key], hashed_df.count()).partition(
        union_by_name(union_inputs)
    )
    joined_df = joined_df.withColumn("_strip", explode(batches))
    value_exprs = []
    for offset in range(batch_size):
        lookup_df = broadcast(frequent_df.toDF(f"_level_{offset}", f"_means_{offset}"))
        join_condition = hash_level(col("_strip") + offset) == col(f"_level_{offset}")
        joined_df = joined_df.join(lookup_df, join_condition, "left")
        value_exprs.append(
            f"if(_category = _strip + {offset}, _rare, _means_{offset}[fold]) _te_{offset}"
        )
    features = [
        expr(
            f"max(_te_{index % batch_size}) FILTER (WHERE _strip = {index - index % batch_size})"
        ).alias(name)
        for index, name in enumerate(feature_names(categories, "te"))
    ]
    encoded_df = joined_df.selectExpr(
        quoted(key), f"nullif(fold, {folds}) AS fold", "_strip", *value_exprs
    )
    return encoded_df.groupBy(key, "fold").agg(*features)


def fit_target_means(frame: DataFrame, categories: Sequence[Category]) -> DataFrame:
    """Average ``target`` per level. The result can be stored and passed to ``TargetEncoder``."""
    unpivoted_df = _unpivot_categories(frame, categories, ["target"])
    return unpivoted_df.groupBy(*_level_key_columns(categories)).agg(
        avg("target").alias("mean_target")
    )


class TargetEncoder:
    """Encodes new rows using the output of ``fit_target_means`` for the same categories."""

    def __init__(self, means_df: DataFrame, categories: Sequence[Category]) -> None:
        self._categories = categories
        self._means = Lookup(means_df, _level_key_columns(categories))

    def encode(
        self, frame: DataFrame, key: str = "session_key", keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``key``, ``keep`` and ``<category>_te``, which is null for unseen levels."""
        return _lookup_encodings(
            frame, key, self._categories, self._means, col("mean_target"), "te", keep
        )


def _broadcast_count_threshold(means_df: DataFrame, folds: int) -> int:
    """Return the ``_rows`` count above which levels fit the broadcast budget, or 0 if all fit."""
    remaining_capacity = broadcast_budget(means_df.sparkSession) // (
        48 + 8 * (folds + 1)
    )
    # Safe to collect: n unpivoted rows have fewer than sqrt(2n) distinct level counts.
    for row_count, num_levels in sorted(
        means_df.groupBy("_rows").count().collect(), reverse=True
    ):
        remaining_capacity -= num_levels
        if remaining_capacity < 0:
            return row_count
    return 0


def _category_columns(categories: Sequence[Category]) -> list[str]:
    return list(dict.fromkeys(column for category in categories for column in category))


def _level_key_columns(categories: Sequence[Category]) -> list[str]:
    arities = {len(category) for category in categories}
    if len(arities) != 1:
        raise ValueError(
            "categories that are encoded together must cross equally many columns"
        )
    return ["_category", *[f"_level_{position}" for position in range(arities.pop())]]


def _unpivot_categories(
    frame: DataFrame, categories: Sequence[Category], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and category: ``keep``, the category index and its values."""
    columns = _category_columns(categories)
    column_indices = [
        [columns.index(column) for column in category] for category in categories
    ]
    _, *level_columns = _level_key_columns(categories)
    return (
        frame.select(*keep, array_of(columns, "STRING").alias("_values"))
        .select(
            "*",
            posexplode(nested_literal(column_indices, "array<array<int>>")).alias(
                "_category", "_at"
            ),
        )
        .selectExpr(
            *map(quoted, keep),
            "_category",
            *[
                f"_values[_at[{position}]] AS {name}"
                for position, name in enumerate(level_columns)
            ],
        )
    )


def _lookup_encodings(
    frame: DataFrame,
    key: str,
    categories: Sequence[Category],
    lookup: Lookup,
    value: Column,
    suffix: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``key``, ``keep`` and, per category, the lookup's ``value`` for the row's level.

    A row is unpivoted and pivoted back within the same task. Only values whose level is not
    broadcast go through a shuffle join, in which case the rows are bucketed by key so that those
    values rejoin them in partitions of bounded size.
    """
    bucketing = (
        None if lookup.is_broadcast else Bucketing.for_rows([key], frame.count())
    )
    unpivoted_df = _unpivot_categories(
        bucketing.partition(frame) if bucketing else frame, categories, [key, *keep]
    )
    encoded_df = lookup.attach(unpivoted_df, bucketing).withColumn("_value", value)
    features = [
        expr(f"max(_value) FILTER (WHERE _category = {index}) AS {quoted(name)}")
        for index, name in enumerate(feature_names(categories, suffix))
    ]
    return encoded_df.groupBy(key, *keep).agg(*features)
