"""Deterministic cross-validation folds, independent of input row order and partitioning."""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from footfall.functions.measures import (
    is_bounce,
    is_test,
    is_train,
    log_target,
    total_revenue,
)
from footfall.operators.joins import filter_by_membership, join_lookup
from footfall.operators.ordering import with_row_index
from footfall.runtime import create_local_df
from footfall.schema import TRAIN, VISITOR_KEY
from footfall.sources.bucketing import Bucketing

NUM_FOLDS = 5
SEED = 71
FOLD_METHODS = ("group", "stratified", "shuffled", "size_balanced", "time")
# Sentinel fold for rows that are always used for training and never for validation.
TRAIN_ONLY_FOLD = -1


def visitor_folds(
    sessions: DataFrame, method: str = "group", folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return one row per train visitor with its ``fold``.

    ``group``, ``shuffled`` and ``stratified`` also add ``is_payer``. They sort the visitors and
    assign folds round-robin, so fold sizes differ by at most 1. ``group`` sorts by id and
    ``shuffled`` by a seeded hash. ``stratified`` shuffles payers and non-payers separately, which
    distributes both evenly.

    ``size_balanced`` balances the session count per fold instead. ``time`` applies the
    expanding-window folds of ``with_time_folds`` to each visitor's first session.
    """
    if method not in FOLD_METHODS:
        raise ValueError(f"unknown fold method {method!r}; choose from {FOLD_METHODS}")
    train_df = sessions.filter(is_train())
    if method == "size_balanced":
        return size_balanced_folds(train_df, folds)
    if method == "time":
        first_session = F.min(struct("visit_start_time", "session_key")).alias("first")
        first_sessions_df = (
            train_df.groupBy("visitor_id")
            .agg(first_session)
            .select("visitor_id", "first.*")
        )
        return with_time_folds(first_sessions_df, folds).select("visitor_id", "fold")
    shuffle_key = xxhash64(lit(seed), "visitor_id")
    sort_keys = {
        "group": [],
        "shuffled": [shuffle_key],
        "stratified": ["is_payer", shuffle_key],
    }[method]
    visitors_df = train_df.groupBy("visitor_id").agg(
        count("*").alias("sessions"), (total_revenue() > 0).alias("is_payer")
    )
    return assign_folds_round_robin(visitors_df, [*sort_keys, "visitor_id"], folds)


def assign_folds_round_robin(
    df: DataFrame, order: Sequence[Column | str], folds: int = NUM_FOLDS
) -> DataFrame:
    """Add ``fold`` by assigning rows round-robin in ``order``, which must have no ties."""
    return with_row_index(df, order, "fold").withColumn(
        "fold", (col("fold") % folds).cast("int")
    )


def with_folds(df: DataFrame, visitor_folds_df: DataFrame) -> DataFrame:
    """Add the visitor's ``fold`` to train sessions; it is null for test sessions."""
    joined_df = join_lookup(
        df, visitor_folds_df.select("visitor_id", "fold"), ["visitor_id"]
    )
    return joined_df.withColumn("fold", when(is_train(), col("fold")))


def visitors_with_folds(
    visitors_df: DataFrame, visitor_folds_df: DataFrame
) -> DataFrame:
    """Like ``with_folds``, for input with one row per split and visitor and thus no hot keys."""
    train_folds_df = visitor_folds_df.select(
        lit(TRAIN).alias("split"), "visitor_id", "fold"
    )
    return visitors_df.join(train_folds_df, list(VISITOR_KEY), "left")


def size_balanced_folds(sessions: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Return one row per visitor, with folds balanced to nearly equal session counts.

    Visitors are greedily assigned to the least-loaded fold, in descending order of session count.
    Visitors with equal counts are interchangeable, so only a histogram of the counts is collected,
    which has fewer than sqrt(2n) entries for n sessions.
    """
    visitors_df = with_row_index(
        sessions.groupBy("visitor_id").agg(count("*").alias("sessions")),
        [desc("sessions"), "visitor_id"],
        "_place",
    )
    loads, num_assigned, boundaries = [0] * folds, 0, []
    for num_sessions, num_visitors in sorted(
        visitors_df.groupBy("sessions").count().collect(), reverse=True
    ):
        allocations = balance_fold_loads(loads, num_sessions, num_visitors)
        loads = [
            load + num_sessions * allocated
            for load, allocated in zip(loads, allocations, strict=True)
        ]
        boundaries.append(
            (num_sessions, [num_assigned + end for end in accumulate(allocations)])
        )
        num_assigned += num_visitors
    boundaries_df = create_local_df(
        sessions.sparkSession, boundaries, "sessions bigint, _ends array<bigint>"
    )
    fold = size(F.filter("_ends", lambda end: end <= col("_place")))
    return join_lookup(visitors_df, boundaries_df, ["sessions"]).select(
        "visitor_id", "sessions", fold.alias("fold")
    )


def balance_fold_loads(
    loads: Sequence[int], item_size: int, num_items: int
) -> list[int]:
    """Return the item count per fold when each equal-sized item goes to the least-loaded fold."""

    def allocate_up_to(max_load: int) -> list[int]:
        return [max(0, (max_load - load) // item_size) for load in loads]

    load_limits = range(min(loads) + item_size * num_items + 1)
    allocations = allocate_up_to(
        bisect_right(
            load_limits, num_items, key=lambda limit: sum(allocate_up_to(limit))
        )
        - 1
    )
    for _ in range(num_items - sum(allocations)):
        allocations[
            min(
                range(len(loads)),
                key=lambda fold: loads[fold] + item_size * allocations[fold],
            )
        ] += 1
    return allocations


def with_time_folds(sessions: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold``, the expanding-window fold that uses the session for validation.

    The latest sessions form ``folds`` equal-sized blocks, and all earlier sessions get fold -1.
    Each fold trains on the sessions with a lower fold number. The result is empty if there are too
    few sessions to fill every block.
    """
    ordered_df = with_row_index(sessions, ["visit_start_time", "session_key"], "fold")
    total_rows = ordered_df.count()
    fold_size = total_rows // (folds + 1)
    folds_from_end = expr(f"({total_rows - 1} - fold) div {max(fold_size, 1)}")
    fold = greatest(folds - 1 - folds_from_end, lit(TRAIN_ONLY_FOLD)).cast("int")
    return ordered_df.filter(lit(fold_size > 0)).withColumn("fold", fold)


def explode_fold_roles(
    df: DataFrame, *, expanding: bool, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return one row per input row and fold that uses it, with ``fold_role`` 'valid' or 'train'.

    A row is validation data for its own fold and training data for all other folds, or only for
    later folds if ``expanding`` is set.
    """
    first_fold = greatest("_own", lit(0)) if expanding else lit(0)
    role = when(col("fold") == col("_own"), "valid").otherwise("train")
    return (
        df.withColumnRenamed("fold", "_own")
        .withColumn("fold", explode(sequence(first_fold, lit(folds - 1))))
        .withColumn("fold_role", role)
        .drop("_own")
    )


def with_bounced_test_sessions(sessions: DataFrame) -> DataFrame:
    """Return train sessions plus bounced test sessions, whose ``target`` is known to be 0."""
    augmented_df = sessions.filter(is_train() | is_bounce())
    return augmented_df.withColumn("target", coalesce(log_target(), lit(0.0)))


def bounce_only_keys(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of test sessions or visitors that only bounced and so have no revenue."""
    flagged_df = (
        sessions.filter(is_test())
        .groupBy(*keys)
        .agg(every(is_bounce()).alias("bounced"))
    )
    return flagged_df.filter("bounced").select(*keys)


def bounce_folds(
    sessions: DataFrame,
    keys: Sequence[str],
    method: str | None,
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return ``bounce_only_keys`` with a ``fold``, or ``TRAIN_ONLY_FOLD`` if ``method`` is None.

    ``keys`` must include the visitor id. Folds are assigned independently of the train visitors, so
    a visitor who appears in both splits may have two different folds.
    """
    bounce_keys_df = bounce_only_keys(sessions, keys)
    if method is None:
        return bounce_keys_df.withColumn("fold", lit(TRAIN_ONLY_FOLD))
    bounced_df = sessions.filter(is_test() & is_bounce())
    if "session_key" not in keys:
        bounced_df = filter_by_membership(bounced_df, bounce_keys_df)
    visitor_folds_df = visitor_folds(
        bounced_df.withColumn("split", lit(TRAIN)), method, folds, seed
    )
    return join_lookup(
        bounce_keys_df, visitor_folds_df.select("visitor_id", "fold"), ["visitor_id"]
    )


def audit_folds(sessions: DataFrame, folds: int = NUM_FOLDS) -> DataFrame:
    """Report session, visitor and payer counts and the time range per scheme, fold and role."""
    projected_df = sessions.select(
        "session_key",
        "split",
        "visitor_id",
        "visit_start_time",
        "bounces",
        "transaction_revenue",
    )
    session_aggs = [
        count("*").alias("sessions"),
        (total_revenue() > 0).alias("is_payer"),
        F.min("visit_start_time").alias("first_start"),
        F.max("visit_start_time").alias("last_start"),
    ]
    total_sessions = F.sum("sessions").alias("sessions")
    time_range_aggs = [
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
    ]

    def summarize_group_folds(df: DataFrame) -> DataFrame:
        visitors_df = assign_folds_round_robin(
            df.groupBy("visitor_id").agg(*session_aggs), ["visitor_id"], folds
        )
        return explode_fold_roles(visitors_df, expanding=False, folds=folds)

    def summarize_time_folds(df: DataFrame) -> DataFrame:
        fold_stats_df = (
            with_time_folds(df, folds).groupBy("visitor_id", "fold").agg(*session_aggs)
        )
        # Partition explicitly: Spark would size these tasks before the rows are exploded per fold.
        bucketing = Bucketing.for_rows(["visitor_id"], df.count())
        return (
            explode_fold_roles(
                bucketing.partition(fold_stats_df), expanding=True, folds=folds
            )
            .groupBy("visitor_id", "fold", "fold_role")
            .agg(total_sessions, F.max("is_payer").alias("is_payer"), *time_range_aggs)
        )

    group_df, time_df, augmented_df = (
        summary_df.withColumn("scheme", lit(scheme))
        for scheme, summary_df in {
            "group": summarize_group_folds(projected_df.filter(is_train())),
            "time": summarize_time_folds(projected_df.filter(is_train())),
            "time_augmented": summarize_time_folds(
                with_bounced_test_sessions(projected_df)
            ),
        }.items()
    )
    return (
        group_df.unionByName(time_df)
        .unionByName(augmented_df)
        .groupBy("scheme", "fold", "fold_role")
        .agg(
            total_sessions,
            count("*").alias("visitors"),
            count_if("is_payer").alias("payers"),
            *time_range_aggs,
        )
    )
