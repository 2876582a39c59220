"""Distributed gradient boosting over pre-binned rows, run in batches of rounds.

The binned blocks are cached at one byte per value. Each round zips them with the previous round's
co-located residuals, subtracts the last tree's predictions and caches the sample for the next tree.
Each level of that tree is then one Spark job that aggregates the sample's per-partition histograms.
Only histograms and error totals reach the driver, and their size is independent of the row count.
"""

import gc
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, islice, zip_longest
from typing import NamedTuple

import numpy as np
from pyspark import RDD, CPickleSerializer, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from footfall.models.bins import bin_edges, binned_blocks
from footfall.models.histograms import grow_tree, node_histograms, packed, summed
from footfall.models.trees import Node, Tree, leaf_finder, with_rows
from footfall.runtime import materialize_rdd

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Launching a task costs as much as scanning millions of bins, so partitions are large, and a table
# with at most UNDIVIDED_BINS binned values stays in a single partition.
BINS_PER_PARTITION = 128_000_000
UNDIVIDED_BINS = 16_000_000
# Approximate limit on the number of partition histograms merged by one task or the driver.
FAN_IN = 8
# Truncate the lineage periodically, as each task includes every round since the last checkpoint.
ROUNDS_PER_CHECKPOINT = 12
# The blocks are already bytes; caching them deserialized avoids decompression on every scan.
CACHE = StorageLevel.MEMORY_AND_DISK_DESER
GC_OBJECT_THRESHOLD = 20_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for tree growth and early stopping.

    Each tree samples ``row_share`` of the rows and ``feature_share`` of the features.
    Category levels with fewer than ``min_level_rows`` training rows are grouped together.
    Boosting stops after ``patience`` rounds without an improvement in validation error, and reports
    its errors every ``report_every`` rounds.
    """

    learning_rate: float = 0.1
    max_depth: int = 8
    min_leaf_rows: int = 100
    max_bins: int = 100
    row_share: float = 0.7
    feature_share: float = 0.5
    seed: int = 71
    max_rounds: int = 350
    patience: int = 50
    min_level_rows: int = 20
    report_every: int = 50

    def __post_init__(self) -> None:
        for name in ("learning_rate", "row_share", "feature_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(f"{name} must be above 0 and at most 1")
        count_fields = (
            "max_depth",
            "min_leaf_rows",
            "max_rounds",
            "patience",
            "min_level_rows",
        )
        for name in (*count_fields, "report_every"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if self.max_bins < 6:
            raise ValueError("max_bins must be at least 6")

    def can_split(self, num_rows: int) -> bool:
        """Return whether the rows can fill two leaves, and almost surely one after sampling."""
        expected_rows = num_rows * self.row_share
        lower_bound = expected_rows - 6 * math.sqrt(
            expected_rows * (1 - self.row_share)
        )
        return num_rows >= 2 * self.min_leaf_rows and lower_bound >= self.min_leaf_rows


class BoostingRound(NamedTuple):
    """A tree with its training row counts, and the squared errors after applying it."""

    tree: Tree
    train_error: float
    valid_error: float


class Booster:
    """Trains trees on a DataFrame with ``values``, ``residual`` and ``is_valid`` columns.

    The leading elements of ``values`` are the group indices of the categorical features, whose
    cardinalities are given by ``arities``. Call ``close`` afterwards to release the cached data.
    """

    def __init__(
        self,
        df: DataFrame,
        train_rows: int,
        width: int,
        max_residual: float,
        arities: Sequence[int],
        settings: TreeSettings,
    ) -> None:
        train_df = df.filter("NOT is_valid")
        n_bins = max([settings.max_bins, *arities])
        self._edges = bin_edges(
            train_df, train_rows, len(arities), settings.max_bins, settings.seed
        )
        blocks = binned_blocks(df, self._edges, n_bins)
        # Sort so that blocks recomputed after a cache loss still line up with their residuals.
        blocks = blocks.repartitionAndSortWithinPartitions(
            _num_partitions(train_rows * width), sum
        )
        self._blocks = _disable_batching(blocks).persist(CACHE)
        # Multiples of this unit sum exactly in floating point, so block order cannot affect a tree.
        unit = math.ulp(4 * train_rows * max_residual)
        self._boost = partial(_boost, settings, width, len(arities), n_bins, unit)
        self._trees: list[Tree] = []
        self._passes = _JobPasses(self._blocks)
        self._rounds = self._boost(self._passes, [])

    def grow(self, num_rounds: int) -> list[BoostingRound]:
        """Run the next ``num_rounds`` boosting rounds and return their results."""
        if self._blocks.getNumPartitions() > 1:
            results = list(islice(self._rounds, num_rounds))
        else:
            boost, earlier = self._boost, self._trees
            results = self._blocks.mapPartitions(
                lambda blocks: map(
                    tuple,
                    islice(boost(_SinglePartitionPasses(blocks), earlier), num_rounds),
                )
            ).collect()
        self._trees += [tree for tree, *_ in results]
        return [
            BoostingRound(list(map(self._unbinned, tree)), *errors)
            for tree, *errors in results
        ]

    def close(self) -> None:
        """Unpersist the cached blocks and their states."""
        self._passes.release()
        self._blocks.unpersist()

    def _unbinned(self, node: Node) -> Node:
        if node.threshold is None:
            return node
        return node._replace(threshold=float(self._edges[node.feature][node.threshold]))


class _JobPasses:
    """Caches per-block state and aggregates it with one Spark job per pass."""

    def __init__(self, blocks: RDD) -> None:
        self._blocks = blocks
        self._states = []
        self._rounds = 0
        self._depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))

    def advance(self, update_fn: Callable[[Iterable], Iterator]) -> None:
        if self._states:
            prev_rdd = self._states[-1]
            if self._rounds % ROUNDS_PER_CHECKPOINT == 0:
                prev_rdd = materialize_rdd(
                    _disable_batching(
                        prev_rdd.map(lambda state: {"left": state["left"]})
                    )
                )
            # A zip runs on the executor that caches the blocks. A union only requests host
            # locality, so other executors on that host would have to fetch them every round.
            paired_rdd = self._blocks.zip(prev_rdd)
        else:
            paired_rdd = self._blocks.map(lambda block: (block, None))
        self._states.append(
            _disable_batching(
                paired_rdd.mapPartitions(_wrap_worker_task(update_fn))
            ).persist(CACHE)
        )
        self._rounds += 1

    def add_up(self, aggregate_fn: Callable[[Iterable], tuple]) -> tuple:
        def aggregate_partition(states: Iterable) -> list[tuple]:
            histograms, metrics = aggregate_fn(states)
            return [([packed(histograms)], histograms.shape, metrics)]

        partials_rdd = self._states[-1].mapPartitions(
            _wrap_worker_task(aggregate_partition)
        )
        packed_histograms, shape, metrics = partials_rdd.treeReduce(
            _merge_pass_results, self._depth
        )
        self.release(keep=1)
        return summed(packed_histograms, shape), metrics

    def release(self, keep: int = 0) -> None:
        while len(self._states) > keep:
            self._states.pop(0).unpersist()


class _SinglePartitionPasses:
    """In-task version of ``_JobPasses`` for one small partition, which needs no reduce step."""

    def __init__(self, blocks: Iterable) -> None:
        self._blocks, self._states = list(blocks), []

    def advance(self, update_fn: Callable[[Iterable], Iterator]) -> None:
        self._states = list(update_fn(zip_longest(self._blocks, self._states)))

    def add_up(self, aggregate_fn: Callable[[Iterable], tuple]) -> tuple:
        return aggregate_fn(self._states)


def _boost(
    settings: TreeSettings,
    width: int,
    categorical: int,
    n_bins: int,
    unit: float,
    passes: "_JobPasses | _TaskPasses",
    earlier: Sequence[Tree],
) -> Iterator[BoostingRound]:
    """Yield the boosting rounds after the ``earlier`` trees, with bin indices as thresholds."""
    shape = math.ceil(width * settings.feature_share), n_bins
    tree_params = settings.max_depth, settings.min_leaf_rows, settings.learning_rate

    def scan(splits: Tree, wanted: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        return passes.add_up(partial(_aggregate_histograms, splits, wanted, shape))

    pending_trees, tree = earlier, None
    for round_idx in count(len(earlier)):
        seed = [settings.seed % 2**64, round_idx]
        features = np.sort(np.random.default_rng(seed).permutation(width)[: shape[0]])
        passes.advance(
            partial(
                _update_block_states,
                pending_trees,
                n_bins,
                features,
                settings.row_share,
                seed,
                unit,
            )
        )
        (root_histogram,), metrics = scan([], [1])
        if tree:
            valid_error, train_error, *leaf_counts = metrics.tolist()
            yield BoostingRound(with_rows(tree, leaf_counts), train_error, valid_error)
        num_categorical = np.count_nonzero(features < categorical)
        tree = [
            (
                node
                if node.feature is None
                else node._replace(feature=int(features[node.feature]))
            )
            for node in grow_tree(
                root_histogram,
                lambda *args: scan(*args)[0],
                num_categorical,
                *tree_params,
            )
        ]
        pending_trees = [tree]


def _update_block_states(
    trees: Sequence[Tree],
    n_bins: int,
    features: np.ndarray,
    row_share: float,
    seed: Sequence[int],
    unit: float,
    blocks_with_states: Iterable,
) -> Iterator:
    """Apply ``trees`` to each block and yield its new state.

    A state holds the updated residuals (``left``), the squared errors and the last tree's leaf
    counts (``tally``), and the training sample for the next tree (``sample``).
    """
    leaf_finders = [leaf_finder(tree, n_bins) for tree in trees]
    tree_values = [np.array([node.step or 0.0 for node in tree]) for tree in trees]
    for (key, (bins, residual, is_train)), state in blocks_with_states:
        residual = state["left"] if state else residual
        leaf_counts = []
        for find_leaves, node_values in zip(leaf_finders, tree_values, strict=True):
            leaves = find_leaves(bins)
            residual = residual - node_values.take(leaves)
            leaf_counts = np.bincount(leaves, is_train, len(node_values))
        rng = np.random.default_rng(np.random.SeedSequence(seed, spawn_key=key))
        sample_idx = np.flatnonzero(is_train & (rng.random(len(is_train)) < row_share))
        sample = (
            bins[features].take(sample_idx, axis=1),
            np.rint(residual[sample_idx] / unit) * unit,
        )
        metrics = np.append(np.bincount(is_train, residual**2, 2), leaf_counts)
        yield {"left": residual, "tally": metrics, "sample": sample}


def _aggregate_histograms(
    splits: Tree, wanted: Sequence[int], shape: tuple[int, int], states: Iterable
) -> tuple[np.ndarray, np.ndarray]:
    block_metrics = []

    def iter_samples() -> Iterator:
        for state in states:
            block_metrics.append(state["tally"])
            bins, residual = state["sample"]
            yield bins, residual + 1j

    return node_histograms(iter_samples(), splits, wanted, shape), sum(block_metrics)


def _merge_pass_results(one: tuple, other: tuple) -> tuple:
    """Merge two partial results of a pass. Histograms stay packed because most bins are empty."""
    packed_histograms = one[0] + other[0]
    shape = one[1]
    if len(packed_histograms) > FAN_IN:
        packed_histograms = [packed(summed(packed_histograms, shape))]
    return packed_histograms, shape, one[2] + other[2]


def _disable_batching(rdd: RDD) -> RDD:
    """Pickle records individually so ``zip`` needs no extra Python pass to align batch sizes."""
    return rdd._reserialize(CPickleSerializer())


def _wrap_worker_task(
    task: Callable[[Iterable], Iterable],
) -> Callable[[Iterable], Iterable]:
    def wrapper(partition: Iterable) -> Iterable:
        # Python workers run garbage collection after every task. That takes longer than a scan
        # unless the many objects created by imported modules are frozen.
        if len(gc.get_objects()) > GC_OBJECT_THRESHOLD:
            gc.freeze()
        return task(partition)

    return wrapper


def _num_partitions(total_bins: int) -> int:
    return (
        1
        if total_bins <= UNDIVIDED_BINS
        else max(2, math.ceil(total_bins / BINS_PER_PARTITION))
    )
