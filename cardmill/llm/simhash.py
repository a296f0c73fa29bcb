"""Near-duplicate detection with SimHash (Charikar, 2002) and sharded BK-trees.

The search shuffles only fingerprints, which are deduplicated first. Fingerprints that match on enough bit blocks
go to the same shard, and any two within the Hamming radius share at least one shard (Manku et al., 2007).
Each shard is indexed by one or more trees of bounded size, which its fingerprints then probe.
"""

import math
import operator
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmill.llm.bktree import BKTree
from cardmill.llm.text import (
    DOC_KEY_COLUMNS,
    filter_by_keys,
    shingle_to_text,
    doc_key_expressions,
    select_keyed_texts,
    lower_ascii,
    build_shingle_structs,
    extract_words,
)
from cardmill.operators.graph import connected_components
from cardmill.operators.joins import broadcast_if_small
from cardmill.operators.skew import repartition_for_parallelism
from cardmill.settings import BROADCAST_ROWS
from cardmill.workspace import materialize_as_table

SHINGLE_WORDS = 3
RADIUS = 3
# Target average tree size. A shard with more than twice this many fingerprints is split into several trees.
NODES_PER_TREE = 256


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `DOC_KEY_COLUMNS` and the 64-bit SimHash `fingerprint` of each document.

    A bit is set if it is set in more than half of the XXH64 hashes of the ASCII-lowercased word shingles.
    A text shorter than one shingle is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    id_columns = ["doc_id", *DOC_KEY_COLUMNS]
    tokenized = select_keyed_texts(docs).select(
        *id_columns, extract_words(lower_ascii(F.col("text"))).alias("words")
    )
    shingles = tokenized.select(
        *id_columns,
        F.explode_outer(build_shingle_structs("words", shingle_words)).alias("parts"),
    )
    shingle_text = shingle_to_text(F.col("parts"), shingle_words)
    hashed = shingles.select(
        *id_columns,
        F.when(F.isnull("parts"), 0).otherwise(F.xxhash64(shingle_text)).alias("hash"),
    )
    # Each sum packs two counters: the low 32 bits count `bit` and the high 32 bits count `bit + 32`.
    bit_sums = [
        F.expr(f"sum(hash >> {bit} & {1 << 32 | 1}) AS ones_{bit}") for bit in range(32)
    ]
    majority_bits = [
        f"shiftleft(bigint(2 * (ones_{bit % 32} >> {bit // 32 * 32} & {2**32 - 1}) > n_shingles), {bit})"
        for bit in range(64)
    ]
    bit_counts = hashed.groupBy(*id_columns).agg(
        F.count("*").alias("n_shingles"), *bit_sums
    )
    return bit_counts.select(
        *id_columns, F.expr(" | ".join(majority_bits)).alias("fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tree_nodes: int = NODES_PER_TREE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id`, the minimum id in the document's connected component.

    Documents are connected if their fingerprints are within Hamming distance `radius`. Rows with the same id and
    text are deduplicated. Texts with no words are matched like any other. `component_id` is null if every id in
    the component is null.
    """
    clustered = _cluster_fingerprints(docs, shingle_words, radius, tree_nodes)
    min_ids = clustered.groupBy("group").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("n_docs")
    )
    labelled = clustered.join(
        broadcast_if_small(min_ids.filter("n_docs > 1")), "group", "left"
    )
    return labelled.select(
        "doc_id", "fingerprint", F.coalesce("lowest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the row with the lowest id in each group of `find_near_duplicate_groups`, preserving all columns."""
    clustered = _cluster_fingerprints(docs, shingle_words, radius, NODES_PER_TREE)
    min_key = F.min(F.struct(F.isnull("doc_id"), *DOC_KEY_COLUMNS)).alias("first")
    representatives = filter_by_keys(
        docs, clustered.groupBy("group").agg(min_key).select("first.*"), keep=True
    )
    # Duplicate rows share a key, so they all pass the semi join and still need to be deduplicated.
    row_number = F.row_number().over(
        Window.partitionBy(*doc_key_expressions()).orderBy(*doc_key_expressions())
    )
    return (
        representatives.select(F.struct("*").alias("row"), row_number.alias("copy"))
        .filter("copy = 1")
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = RADIUS, tree_nodes: int = NODES_PER_TREE
) -> DataFrame:
    """Return edges that yield the same connected components as all pairs within Hamming distance `radius`.

    The input must have distinct `fingerprint` values. The trees are built on the executors. They are broadcast
    if their total node count is at most `spark.cardmill.broadcastRows`; otherwise they are joined to their
    shard's probes with a sort-merge join.
    """
    spark = fingerprints.sparkSession
    n_fingerprints = fingerprints.count()
    masks = build_shard_masks(radius, n_fingerprints / tree_nodes)
    shard_parts = _partition_into_shards(
        fingerprints, masks, n_fingerprints // tree_nodes + 1, tree_nodes
    )
    trees = shard_parts.mapInArrow(
        _build_trees, "shard long, tree long, nodes array<long>, slots array<long>"
    )
    probes = shard_parts.select(
        "shard", F.explode(F.sequence(F.lit(0), "part")).alias("tree"), "members"
    )
    can_broadcast = n_fingerprints * len(masks) <= BROADCAST_ROWS.of(spark)
    trees = F.broadcast(trees) if can_broadcast else trees.hint("merge")
    probes_with_trees = repartition_for_parallelism(probes, "shard", "tree").join(
        trees, ["shard", "tree"]
    )
    return probes_with_trees.mapInArrow(
        partial(_search_trees, radius), "fingerprint long, linked long"
    )


def build_block_masks(n_blocks: int) -> list[int]:
    """Return signed 64-bit masks that split a fingerprint into blocks of nearly equal width."""
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    return [
        ((1 << end) - (1 << start) + 2**63) % 2**64 - 2**63
        for start, end in pairwise(boundaries)
    ]


def build_shard_masks(radius: int, n_values: float) -> list[int]:
    """Return masks such that any two fingerprints within `radius` bits are equal under at least one of them.

    Larger corpora get more and wider masks, so that each mask can still distinguish `n_values` values.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"The radius must be between 0 and 31 bits, not {radius}.")
    required_bits = math.log2(max(n_values, 1))
    blocks_per_mask = next(
        (
            count
            for count in (1, 2, 3)
            if count * (64 // (radius + count)) >= required_bits
        ),
        4,
    )
    return [
        reduce(operator.or_, blocks)
        for blocks in combinations(
            build_block_masks(radius + blocks_per_mask), blocks_per_mask
        )
    ]


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, tree_nodes: int
) -> DataFrame:
    """Return the output of `compute_fingerprints` plus `group`, the minimum fingerprint in the connected component."""
    doc_fingerprints = materialize_as_table(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize_as_table(
        doc_fingerprints.select("fingerprint").distinct()
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, radius, tree_nodes)
    ).toDF("fingerprint", "group")
    return doc_fingerprints.join(components, "fingerprint", "left").withColumn(
        "group", F.coalesce("group", "fingerprint")
    )


def _partition_into_shards(
    fingerprints: DataFrame, masks: list[int], shards_per_mask: int, tree_nodes: int
) -> DataFrame:
    """Collect fingerprints into `members` by `shard` and `part`. Only oversized shards have parts other than 0."""
    fingerprint = F.col("fingerprint")
    shard_ids = [
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), shards_per_mask)
        + mask_index * shards_per_mask
        for mask_index, mask in enumerate(masks)
    ]
    members = fingerprints.select(
        "fingerprint", F.explode(F.array(*shard_ids)).alias("shard")
    )
    oversized_shards = (
        members.groupBy("shard")
        .agg(F.ceil(F.count("*") / tree_nodes).alias("n_parts"))
        .filter("n_parts > 2")
    )
    part = F.pmod(F.xxhash64(fingerprint), F.coalesce("n_parts", F.lit(1)))
    salted = members.join(
        broadcast_if_small(oversized_shards), "shard", "left"
    ).withColumn("part", part)
    grouped = repartition_for_parallelism(salted, "shard", "part").groupBy(
        "shard", "part"
    )
    return grouped.agg(F.sort_array(F.collect_list(fingerprint)).alias("members"))


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            BKTree.build(members.values.to_numpy()) for members in batch["members"]
        ]
        nodes, slots = (
            pa.array(arrays, pa.list_(pa.int64()))
            for arrays in zip(*trees, strict=True)
        )
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "tree": batch["part"],
                "nodes": nodes,
                "slots": slots,
            }
        )


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for row in zip(batch["members"], batch["nodes"], batch["slots"], strict=True):
            probes, nodes, slots = (cell.values.to_numpy() for cell in row)
            edges.append(
                _reduce_to_spanning_edges(*BKTree(nodes, slots).search(probes, radius))
            )
        yield pa.record_batch(list(np.hstack(edges)), names=["fingerprint", "linked"])


def _reduce_to_spanning_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Reduce matching pairs to one edge from each value to the minimum value in its connected component."""
    is_distinct = left != right
    values, endpoints = np.unique(
        np.stack([left[is_distinct], right[is_distinct]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(values))
    while ((labels := parents[endpoints])[0] != labels[1]).any():
        np.minimum.at(parents, labels.max(axis=0), labels.min(axis=0))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    is_non_root = parents != np.arange(len(values))
    return np.stack([values[is_non_root], values[parents[is_non_root]]])
