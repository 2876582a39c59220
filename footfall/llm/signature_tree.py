"""Signature trees over a bounded number of sets, and a similarity join by dual-tree traversal."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from footfall.llm.batches import run_start_mask

FAN_OUT = 4
# Bitmaps are intersected in batches of this many 64-bit words.
WORDS_AT_ONCE = 2**20


@dataclass(frozen=True)
class Level:
    """The nodes at one level of the tree. Each node summarises the sets in its subtree.

    ``bitmaps`` has a bit set for each token in the subtree that is shared by at least two sets.
    ``most_shared`` is the maximum number of such tokens in any one set of the subtree.
    """

    bitmaps: np.ndarray
    most_shared: np.ndarray
    min_size: np.ndarray
    max_size: np.ndarray
    min_group: np.ndarray
    max_group: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def __getitem__(self, nodes: slice) -> "Level":
        return Level(*(values[nodes] for values in vars(self).values()))

    def parents(self) -> "Level":
        first_children = np.arange(0, len(self), FAN_OUT)
        reducers = (
            np.bitwise_or,
            np.maximum,
            np.minimum,
            np.maximum,
            np.minimum,
            np.maximum,
        )
        field_reducers = zip(reducers, vars(self).values(), strict=True)
        return Level(
            *(
                reducer.reduceat(values, first_children)
                for reducer, values in field_reducers
            )
        )


def leaves(tokens: np.ndarray, sizes: np.ndarray, groups: np.ndarray) -> Level:
    """Build one leaf per set. Each shared token gets its own bit, so leaf overlaps are exact."""
    order = np.argsort(tokens)
    is_first = run_start_mask(tokens[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    bit_indices = np.cumsum(is_first[is_shared]) - 1
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    bitmaps = np.zeros((len(sizes), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    word_indices = set_indices * bitmaps.shape[1] + (bit_indices >> 6)
    np.add.at(
        bitmaps.reshape(-1),
        word_indices,
        np.uint64(1) << (bit_indices & 63).view(np.uint64),
    )
    return Level(
        bitmaps,
        np.bincount(set_indices, minlength=len(sizes)),
        sizes,
        sizes,
        groups,
        groups,
    )


def similar_leaves(
    left: Level, right: Level, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find pairs of leaves in different groups with Jaccard similarity of at least ``threshold``.

    Returns the left indices, right indices and overlaps. A self-join returns each pair once.
    Both trees are traversed together, and a node pair is pruned as soon as the upper bound on its
    overlap falls below the minimum required for sets of those sizes.
    """
    is_self_join = left is right
    levels = [(left, right)]
    while len(left) > 1 or len(right) > 1:
        left = left.parents()
        right = left if is_self_join else right.parents()
        levels.append((left, right))

    left_nodes = right_nodes = np.zeros(1, np.int32)
    left_child, right_child = np.indices((FAN_OUT, FAN_OUT), np.int32).reshape(2, -1)
    for left, right in reversed(levels):
        left_nodes = (FAN_OUT * left_nodes[:, None] + left_child).ravel()
        right_nodes = (FAN_OUT * right_nodes[:, None] + right_child).ravel()
        is_valid = (
            (left_nodes < len(left))
            & (right_nodes < len(right))
            & ((left_nodes <= right_nodes) | (not is_self_join))
        )
        left_nodes, right_nodes, overlaps = _survivors(
            left, left_nodes[is_valid], right, right_nodes[is_valid], threshold
        )
    return left_nodes, right_nodes, overlaps


def _survivors(
    left: Level, ones: np.ndarray, right: Level, others: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the node pairs whose subtrees may contain a match, with their overlap upper bounds.

    ``ones`` and ``others`` are paired node indices into ``left`` and ``right``, respectively.
    """
    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = -(
        -numerator
        * (left.min_size[ones] + right.min_size[others])
        // (numerator + denominator)
    )
    is_candidate = (
        (np.minimum(left.most_shared[ones], right.most_shared[others]) >= min_overlap)
        & (denominator * left.max_size[ones] >= numerator * right.min_size[others])
        & (denominator * right.max_size[others] >= numerator * left.min_size[ones])
        & (
            (left.min_group[ones] != right.max_group[others])
            | (left.max_group[ones] != right.min_group[others])
        )
    )
    ones = ones[is_candidate]
    others = others[is_candidate]
    min_overlap = min_overlap[is_candidate]
    overlaps = np.empty(len(ones), np.int64)
    batch_size = max(WORDS_AT_ONCE // left.bitmaps.shape[1], 1)
    for start in range(0, len(ones), batch_size):
        batch = slice(start, start + batch_size)
        intersection = left.bitmaps[ones[batch]] & right.bitmaps[others[batch]]
        overlaps[batch] = np.bitwise_count(intersection).sum(axis=1)
    has_min_overlap = overlaps >= min_overlap
    return ones[has_min_overlap], others[has_min_overlap], overlaps[has_min_overlap]
