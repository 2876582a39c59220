"""Exact Jaccard self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would have saturated bitmaps at all but its lowest levels.
Instead, shingle sets are sorted by their smallest hashes, which co-locates similar sets, and
partitioned into bounded-size blocks with one tree each. Two exact filters prune most of the work:

- Unique-shingle filter: a set with too many shingles that occur in no other text cannot match.
- Prefix filter: two matching sets must share a shingle that is among the rarest few of each. Pairs
  of trees with no such shingle are never compared.

Bucket sizes are not capped and similarities are not estimated. Shingles are compared by their
64-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    octet_length,
    sequence,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from footfall.llm.batches import (
    lengths_to_offsets,
    chunk_slices,
    limit_arrow_batch_size,
    to_list_array,
    run_start_mask,
    make_text_udf,
)
from footfall.llm.components import connected_components, local_connected_components
from footfall.llm.rows import InputRows, join_group_totals
from footfall.llm.signature_tree import leaves, similar_leaves
from footfall.llm.words import WHITE_SPACE, TokenizedTexts, shingle_sets
from footfall.operators.joins import join_lookup
from footfall.operators.ordering import window_over_groups, row_number, exclusive_cumsum
from footfall.runtime import materialize, spread, get_task_slots

TEXT_BYTES_PER_BUCKET = 16 * 2**20
# Fixed weight added to each set's shingle count, which bounds the number of leaves per tree.
LEAF_WEIGHT = 256
SETS = "size bigint, digest binary, signature array<bigint>, shingles array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words
    forms a single shingle. ``block_weight`` is the approximate number of shingles per tree and does
    not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    block_weight: int = 2**18

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, WHITE_SPACE)
        return shingle_sets(words.hashes(), words.bounds, self.width)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of matching documents. A
    text that is null or has no words has no shingles and matches nothing. Long texts are not
    truncated, and the threshold is inclusive. Rows are matched by text only, so a duplicate id does
    not merge groups. Rows with a null id match normally, and a group with only null ids gets a null
    ``component_id``. Other columns are ignored. Empty input returns an empty result.
    """
    members = _assign_groups(docs, similarity)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    return join_group_totals(members, groups.filter("n > 1"), "group", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("first", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate to one row per ``near_duplicate_groups`` group, preserving all columns.

    Keeps the row with the smallest id (nulls last), breaking ties by text hash. If that row is
    duplicated, one copy is kept. Rows without words belong to no group and are all kept.
    """
    members = _assign_groups(docs, similarity).filter("group IS NOT NULL")
    sort_key = struct(isnull("doc_id").alias("has_no_id"), "doc_id", "text_key")
    groups = members.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("n")
    )
    keep_flags = (
        join_group_totals(members, groups.filter("n > 1"), "group")
        .groupBy("doc_id", "text_key", (sort_key == col("first")).alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
        .drop("count")
    )
    rows = InputRows(docs)
    join_keys = ["doc_id", "text_key"]
    keyed = rows.frame.withColumns(
        {"doc_id": rows["doc_id"], "text_key": xxhash64(rows["text"])}
    )
    flagged = join_lookup(keyed, keep_flags, join_keys)
    deduplicated = flagged.filter("stays").dropDuplicates(join_keys)
    return rows.with_results(flagged.filter("stays IS NULL").unionByName(deduplicated))


def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and a document-to-set mapping.

    Each set is represented by its smallest ``doc_id``. The results have columns
    ``(left_id, right_id, jaccard)`` and ``(doc_id, representative_id)``. Edge cases are handled as
    in ``near_duplicate_groups``, which is much cheaper when near-duplicate groups are large and
    only group membership is needed.
    """
    sets = _build_shingle_sets(docs, similarity)
    nodes = _build_nodes(sets)
    edges = _traverse(
        _candidate_blocks(nodes.withColumn("root", col("node")), similarity), similarity
    )
    representatives = sets.groupBy("digest").agg(F.min("doc_id").alias("first"))
    ids = nodes.join(representatives, "digest").select("node", "first")
    pairs = edges.join(ids.toDF("one", "a"), "one").join(
        ids.toDF("other", "b"), "other"
    )
    membership = join_group_totals(sets, representatives, "digest", "left")
    return (
        pairs.selectExpr(
            "if(a < b, a, b) AS left_id", "if(a < b, b, a) AS right_id", "jaccard"
        ),
        membership.select(
            "doc_id", coalesce("first", "doc_id").alias("representative_id")
        ),
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``text_key``, ``size`` and ``group`` (null if it has no words).

    Each tree is self-joined first, which connects most of each near-duplicate group. The cross-tree
    join then covers only sets in different components, avoiding an all-pairs comparison within
    large groups.
    """
    sets = _build_shingle_sets(docs, similarity)
    nodes = _build_nodes(sets)
    # Overlap blocks by one eighth so that groups stay connected across block boundaries.
    blocks = sequence(_block_id(similarity, 1 / 8), _block_id(similarity))
    self_join_input = nodes.withColumn("block", explode(blocks)).withColumns(
        {"other_block": col("block"), "root": col("node")}
    )
    local_components = connected_components(
        _traverse(self_join_input, similarity, spanning=True)
    )
    grouped = _with_roots(nodes, local_components, "node")
    global_components = connected_components(
        _traverse(_candidate_blocks(grouped, similarity), similarity, spanning=True)
    )
    roots = _with_roots(
        grouped.select("digest", col("root").alias("near")), global_components, "near"
    )
    # An 8-byte root cannot collide with a 16-byte digest.
    group = coalesce(unhex(lpad(F.hex("root"), 16, "0")), "digest")
    members = sets.join(roots, "digest", "left")
    return materialize(
        members.select("doc_id", "text_key", "size", group.alias("group"))
    )


def _with_roots(df: DataFrame, components: DataFrame, node: str) -> DataFrame:
    joined = df.join(components.toDF(node, "root"), node, "left")
    return joined.withColumn("root", coalesce("root", node))


def _build_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the ``SETS`` columns for each row, keeping shingles only for sets that could match."""
    rows = InputRows(limit_arrow_batch_size(docs))
    texts = spread(
        rows.frame.select(rows["doc_id"].alias("doc_id"), rows["text"].alias("text"))
    )
    texts = texts.withColumn("text_key", xxhash64("text"))
    numerator, denominator = similarity.ratio.as_integer_ratio()

    def compute_sets(chunk: pa.Array, unique_counts: pa.Array) -> tuple:
        shingles, offsets = similarity.sets_of(chunk)
        shingles = shingles.view(np.int64)
        sizes = np.diff(offsets)
        doc_sets = np.split(shingles, offsets[1:-1])
        can_match = (
            denominator * (sizes - unique_counts.to_numpy()) >= numerator * sizes
        )
        return (
            sizes,
            [
                hashlib.sha256(doc_set).digest()[:16] if len(doc_set) else None
                for doc_set in doc_sets
            ],
            [
                doc_set[: 3 * is_candidate]
                for doc_set, is_candidate in zip(doc_sets, can_match, strict=True)
            ],
            to_list_array(
                shingles[np.repeat(can_match, sizes)],
                lengths_to_offsets(sizes * can_match),
            ),
        )

    with_counts = join_lookup(
        texts, _count_unique_shingles(texts, similarity), ["text_key"]
    )
    set_col = make_text_udf(compute_sets, SETS)("text", zeroifnull("private"))
    return materialize(
        with_counts.withColumn("own", set_col).select("doc_id", "text_key", "own.*")
    )


def _count_unique_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a lower bound, per ``text_key``, on the number of shingles found in no other text.

    Only a fixed fraction of the hash range is counted, enough to rule out texts that are mostly
    unique. Shingles are deduplicated within each chunk and packed by bucket before the shuffle.
    Hash collisions are safe: the colliding shingles just stop counting as unique.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
        get_task_slots(texts.sparkSession),
    )
    bucket_width = (
        int(min(1, 5 * (1 - similarity.ratio) / 2) * (2**64 - 1)) // num_buckets or 1
    )
    shared_sentinel = 0

    def deduplicate_shingles(
        shingles: np.ndarray, text_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(shingles)
        shingles = shingles[order]
        text_keys = text_keys[order]
        is_first = run_start_mask(shingles)
        owner_keys = text_keys[is_first]
        owner_keys[np.cumsum(is_first)[run_start_mask(text_keys) & ~is_first] - 1] = (
            shared_sentinel
        )
        return shingles[is_first], owner_keys

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            shingles, offsets = similarity.sets_of(chunk["text"])
            text_keys = np.repeat(chunk["text_key"].to_numpy(), np.diff(offsets))
            sampled = np.flatnonzero(shingles < bucket_width * num_buckets)
            shingles, text_keys = deduplicate_shingles(
                shingles[sampled], text_keys[sampled]
            )
            bucket_ids = (shingles // bucket_width).astype(np.int64)
            yield _pack_buckets(
                bucket_ids, shingles=shingles.astype(np.int32), owners=text_keys
            )

    def compute_partial_counts(bucket: pa.Table) -> pa.Table:
        _, text_keys = deduplicate_shingles(
            _flatten_to_numpy(bucket["shingles"]), _flatten_to_numpy(bucket["owners"])
        )
        keys, counts = np.unique(
            text_keys[text_keys != shared_sentinel], return_counts=True
        )
        return pa.table(
            _pack_buckets(keys % num_buckets, keys=keys, counts=counts.astype(np.int32))
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        keys, key_indices = np.unique(
            _flatten_to_numpy(bucket["keys"]), return_inverse=True
        )
        counts = np.bincount(key_indices, _flatten_to_numpy(bucket["counts"])).astype(
            np.int64
        )
        return pa.table({"text_key": keys, "private": counts})

    return (
        texts.select("text_key", "text")
        .mapInArrow(
            bucket_shingles, "bucket bigint, shingles array<int>, owners array<bigint>"
        )
        .groupBy("bucket")
        .applyInArrow(
            compute_partial_counts,
            "bucket bigint, keys array<bigint>, counts array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(sum_partial_counts, "text_key bigint, private bigint")
    )


def _build_nodes(sets: DataFrame) -> DataFrame:
    """Return distinct candidate sets with node ids and cumulative weights in signature order."""
    candidates = sets.filter("size(shingles) > 0").withColumn(
        "weight", col("size") + LEAF_WEIGHT
    )
    positions = window_over_groups(
        materialize(
            candidates.selectExpr(
                "signature", "hex(digest) AS name", "weight"
            ).distinct()
        ),
        [],
        ["signature", "name"],
        node=row_number(),
        offset=exclusive_cumsum("weight"),
    ).select(unhex("name").alias("digest"), "node", "weight", "offset")
    distinct_sets = candidates.select("digest", "size", "shingles").dropDuplicates(
        ["digest"]
    )
    return materialize(distinct_sets.join(positions, "digest"))


def _block_id(similarity: SimilarityConfig, shift: float = 0) -> Column:
    """Return the block containing a set's midpoint, so that a very large set gets its own block."""
    return floor((col("offset") + col("weight") / 2) / similarity.block_weight - shift)


def _candidate_blocks(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each node's ``block`` with each ``other_block`` that may contain a cross-root match.

    Among the nodes sharing a shingle, those in its most frequent root need not be compared with
    each other. They are sent only to blocks containing nodes from other roots, while the remaining
    nodes are sent to every block containing the shingle.
    """
    prefixes = materialize(_prefix_shingles(nodes, similarity))
    with_offsets = window_over_groups(
        prefixes, [], ["root", "node"], offset=exclusive_cumsum("weight")
    )
    postings = materialize(
        with_offsets.withColumn("block", _block_id(similarity))
    ).select("node", "root", "block", explode("prefix").alias("shingle"))
    root_counts = postings.groupBy("shingle", "root").count()
    top_roots = root_counts.groupBy("shingle").agg(
        F.max(struct("count", "root")).root.alias("leader")
    )
    flagged = join_group_totals(postings, top_roots, "shingle").withColumn(
        "outsider", expr("root != leader")
    )
    postings = materialize(flagged)
    join_flags = explode(array(lit(True), ~col("outsider"))).alias("outsider")
    target_blocks = postings.select(
        "shingle", col("block").alias("other_block"), join_flags
    ).distinct()
    block_pairs = postings.join(materialize(target_blocks), ["shingle", "outsider"])
    return nodes.join(
        block_pairs.select("node", "block", "other_block").distinct(), "node"
    )


def _prefix_shingles(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the prefix (rarest shingles) of each node that could still match another root.

    Only shingles shared by multiple roots can contribute to such a match. A match needs an overlap
    of at least ``threshold`` times the set's size, so any prefix that omits fewer shared shingles
    than that must contain part of the overlap.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    postings = nodes.select("node", "root", explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            (F.min("root") < F.max("root")).alias("is_bridge"),
        )
        .filter("is_bridge")
    )
    by_rarity = sort_array(collect_list(struct("holders", "shingle"))).shingle
    ranked = (
        join_group_totals(postings, shared_shingles, "shingle")
        .groupBy("node")
        .agg(by_rarity.alias("ranked"))
    )
    prefix_length = (
        f"size(ranked) - ({numerator} * size + {denominator - 1}) div {denominator} + 1"
    )
    return (
        ranked.join(nodes, "node")
        .filter(f"{prefix_length} > 0")
        .selectExpr(
            "node",
            "root",
            "weight",
            f"slice(ranked, 1, int({prefix_length})) AS prefix",
        )
    )


def _traverse(
    visits: DataFrame, similarity: SimilarityConfig, *, spanning: bool = False
) -> DataFrame:
    """Return the edges ``(one, other, jaccard)`` between roots for each candidate block pair.

    With ``spanning``, each block pair emits only ``(one, other)`` edges that form a spanning forest
    of its connected components.
    """

    def join_trees(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by(
            [(name, "ascending") for name in ("block", "root", "node")]
        )
        blocks, roots, sizes = (
            block_pair[name].to_numpy() for name in ("block", "root", "size")
        )
        leaf_level = leaves(_flatten_to_numpy(block_pair["shingles"]), sizes, roots)
        right_start = np.searchsorted(blocks, blocks[-1])
        trees = (
            (leaf_level[:right_start], leaf_level[right_start:])
            if right_start
            else (leaf_level, leaf_level)
        )
        if not right_start and block_pair["low"][0] != block_pair["high"][0]:
            trees = (leaf_level[:1], leaf_level[:1])
        left, right, overlaps = similar_leaves(*trees, similarity.ratio)
        right = right + right_start
        if not spanning:
            jaccard = overlaps / (sizes[left] + sizes[right] - overlaps)
            return pa.table(
                {"one": roots[left], "other": roots[right], "jaccard": jaccard}
            )
        root_ids, root_indices = np.unique(roots, return_inverse=True)
        component_ids = root_ids[
            local_connected_components(
                len(root_ids), root_indices[left], root_indices[right]
            )
        ]
        return pa.table(
            {
                "one": root_ids[root_ids != component_ids],
                "other": component_ids[root_ids != component_ids],
            }
        )

    low = least("block", "other_block")
    high = greatest("block", "other_block")
    block_pairs = visits.select(
        low.alias("low"),
        high.alias("high"),
        "block",
        "root",
        "node",
        "size",
        "shingles",
    ).groupBy("low", "high")
    schema = "one bigint, other bigint" + ("" if spanning else ", jaccard double")
    return block_pairs.applyInArrow(join_trees, schema)


def _pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack values into one row of lists per bucket, which shuffles much faster than a row each."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids[order])), len(order))
    list_columns = {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[order[offsets[:-1]]], **list_columns})


def _flatten_to_numpy(list_column: pa.ChunkedArray) -> np.ndarray:
    return list_column.combine_chunks().flatten().to_numpy()
