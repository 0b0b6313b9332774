"""Near-duplicate detection using a Jaccard similarity join on word shingles.

1. Documents with identical shingle sets are collapsed into one node with a MinHash sketch.
2. A chosen-path search connects nodes with similar sketches into candidate groups.
3. Candidates are verified by exact Jaccard similarity in tiles (block pairs) of bounded size. Each tile
   returns link counts and a spanning star per component, so no step emits all pairs in a group.
4. A group that needs several tiles is first compared with its pivot, the node with the most duplicates.
   Jaccard distance satisfies the triangle inequality, so nodes within half the maximum distance of the
   pivot (the *core*) are all linked to each other and need no pairwise verification.
5. In a group with many blocks, a node is compared only with blocks that share one of its sketch bands.
   The cost of a long chain of revisions therefore scales with its link count, not its length squared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from facetrank.graph.components import label_components
from facetrank.llm.batches import rows_to_batches, iter_rows, slice_batches
from facetrank.llm.chosen_path import (
    PathSearch,
    find_candidate_edges,
    hash_sketch_bands,
)
from facetrank.llm.frames import (
    null_to_empty,
    pack_columns,
    checkpoint_and_release_shuffles,
    unpack_columns,
)
from facetrank.llm.shingles import (
    label_adjacency_components,
    compute_shingle_sets,
    compute_jaccard_matrix,
    compute_minhash,
)
from facetrank.runtime.concurrency import get_parallelism

# Fixed per-node cost, added to the shingle count when sizing tiles.
_NODE_OVERHEAD = 256
_CANDIDATES_PER_TASK = 100_000
_BLOCKS_PER_MASK = 64
# Splitting blocks to increase parallelism raises the replication of a large group's texts by up to this factor.
_MAX_SPLIT_FACTOR = 4
_VERIFIED_SCHEMA = pa.schema(
    {"node": pa.int64(), "other": pa.int64(), "n_links": pa.int64()}
)


@dataclass(frozen=True)
class JoinSettings(PathSearch):
    """Settings for the Jaccard similarity join.

    A tile holds two blocks of up to `block_shingles` shingles each. Groups with at most `few_blocks`
    blocks skip band-based pruning of block pairs.
    """

    shingle_words: int = 5
    block_shingles: int = 2**19
    few_blocks: int = 8


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's `doc_id` and `n_links`, with the `class_id` and `class_size` of its cluster.

    Two rows are linked if the Jaccard similarity of their `text` shingles is at least the threshold.
    Clusters are the connected components, and `class_id` is the smallest `doc_id` in the cluster.
    Null texts and texts without words have no links, texts shorter than one shingle link only to
    their duplicates, and long texts are not truncated. Every row counts as a document, even if it is
    duplicated or its `doc_id` is non-unique or null. Other columns are ignored, and empty input
    produces empty output.
    """
    clusters = _assign_clusters(
        docs, settings, core_similarity=(1 + settings.threshold) / 2
    )
    return clusters.select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` per cluster, with all its columns. See `cluster_near_duplicates`."""
    # Link counts are not needed here, so nodes linked to the same pivot can skip pairwise comparison.
    clusters = _assign_clusters(docs, settings, core_similarity=settings.threshold)
    representatives = checkpoint_and_release_shuffles(
        clusters.where(F.col("key") == F.col("first")).groupBy("key").count()
    )
    retained_docs = pack_columns(docs, key=_row_key()).join(
        representatives, "key", "left_semi"
    )
    has_duplicate_keys = not representatives.where(F.col("count") > 1).isEmpty()
    return unpack_columns(
        retained_docs.dropDuplicates(["key"]) if has_duplicate_keys else retained_docs
    )


def _row_key() -> Column:
    """Build a key that sorts by `doc_id`, nulls last, and distinguishes different texts with the same id."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnumbered"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    )


def _assign_clusters(
    docs: DataFrame, settings: JoinSettings, core_similarity: float
) -> DataFrame:
    texts = docs.select(_row_key().alias("key"), null_to_empty("text").alias("text"))
    schema = f"{texts.select('key').schema.toDDL()}, digest binary, n_shingles int, sketch binary"
    doc_sketches = checkpoint_and_release_shuffles(
        texts.mapInArrow(partial(_sketch_texts, settings), schema)
    )
    by_shingle_set = doc_sketches.where(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "sketch"
    )
    nodes = by_shingle_set.agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    nodes = checkpoint_and_release_shuffles(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    sketches = nodes.select("node", "sketch")
    candidates = label_components(find_candidate_edges(sketches, settings))
    # There are usually few candidates, so avoid writing their tables to as many files as the full corpus.
    tasks = candidates.count() // _CANDIDATES_PER_TASK + 1
    candidates = checkpoint_and_release_shuffles(
        nodes.drop("sketch").join(candidates, "node").repartition(tasks)
    )
    settings = _balance_block_size(settings, candidates)
    candidate_texts = checkpoint_and_release_shuffles(
        candidates.join(texts, "key").select("label", "node", "text")
    )
    core_edges = _link_core_nodes(
        candidates, candidate_texts, settings, core_similarity, tasks
    )
    flagged_candidates = candidates.join(
        core_edges.select("node", F.lit(True).alias("in_core")), "node", "left"
    ).fillna(False)
    block_pairs = _assign_block_pairs(flagged_candidates, sketches, settings, tasks)
    verified_edges = checkpoint_and_release_shuffles(
        _verify_candidates(block_pairs, candidate_texts, settings)
        .union(core_edges)
        .repartition(tasks)
    )

    link_counts = verified_edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = checkpoint_and_release_shuffles(
        candidates.drop("label")
        .join(label_components(verified_edges), "node")
        .join(link_counts, "node")
        .coalesce(tasks)
    )
    cluster_stats = linked_nodes.groupBy("label").agg(
        F.min("key").alias("first"), F.sum("copies").alias("class_size")
    )
    clusters = linked_nodes.select("node", "label", "n_links").join(
        checkpoint_and_release_shuffles(cluster_stats.coalesce(tasks)), "label"
    )
    clusters_by_digest = (
        nodes.join(clusters, "node", "left")
        .where(F.isnotnull("label") | (F.col("copies") > 1))
        .select(
            "digest",
            F.coalesce("first", "key").alias("first"),
            F.coalesce("class_size", "copies").alias("class_size"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    doc_clusters = doc_sketches.select("key", "digest").join(
        clusters_by_digest, "digest", "left"
    )
    return doc_clusters.withColumn("first", F.coalesce("first", "key")).fillna(
        {"class_size": 1, "n_links": 0}
    )


def _node_cost(settings: JoinSettings) -> Column:
    return F.least(F.col("n_shingles") + _NODE_OVERHEAD, F.lit(settings.block_shingles))


def _count_blocks(settings: JoinSettings, condition: Column) -> Column:
    """Build an aggregate for the number of blocks needed to hold a group's nodes that match `condition`."""
    return F.ceil(
        F.sum(F.when(condition, _node_cost(settings)).otherwise(0))
        / settings.block_shingles
    )


def _balance_block_size(settings: JoinSettings, candidates: DataFrame) -> JoinSettings:
    """Reduce the block size if it exceeds the per-task workload, so large groups are spread across tasks."""
    cost_per_task = (
        candidates.agg(F.sum(_node_cost(settings))).first()[0] or 0
    ) // get_parallelism(candidates.sparkSession)
    min_block_size = max(settings.block_shingles // _MAX_SPLIT_FACTOR, 1)
    return replace(
        settings,
        block_shingles=min(max(cost_per_task, min_block_size), settings.block_shingles),
    )


def _link_core_nodes(
    candidates: DataFrame,
    candidate_texts: DataFrame,
    settings: JoinSettings,
    least: float,
    tasks: int,
) -> DataFrame:
    """Return edges and link counts within each multi-block group's core, without pairwise verification.

    The core contains the nodes whose similarity to the group's pivot is `least` or higher.
    """
    pivot = F.min_by("node", F.struct(-F.col("copies"), "key")).alias("node")
    groups = candidates.groupBy("label").agg(
        pivot, _count_blocks(settings, F.lit(True)).alias("blocks")
    )
    pivots = checkpoint_and_release_shuffles(
        groups.where(F.col("blocks") > 1).select("node").coalesce(tasks)
    )
    if pivots.isEmpty():
        return pivots.select("node", "node", "node").toDF(*_VERIFIED_SCHEMA.names)
    pivots = checkpoint_and_release_shuffles(
        candidate_texts.join(pivots, "node")
        .select("label", "node", "text")
        .distinct()
        .coalesce(tasks)
    )
    pivot_pairs = candidate_texts.join(
        pivots.toDF("label", "other", "other_text"), "label"
    ).sortWithinPartitions("other")
    similar_pairs = pivot_pairs.mapInArrow(
        partial(_filter_by_pivot_similarity, settings, least),
        "node bigint, other bigint",
    )
    core_nodes = checkpoint_and_release_shuffles(
        similar_pairs.distinct()
        .join(candidates.select("node", "copies"), "node")
        .coalesce(tasks)
    )
    core_sizes = checkpoint_and_release_shuffles(
        core_nodes.groupBy("other").agg(F.sum("copies").alias("total")).coalesce(tasks)
    )
    return core_nodes.join(core_sizes, "other").select(
        "node", "other", (F.col("total") - F.col("copies")).alias("n_links")
    )


def _assign_block_pairs(
    candidates: DataFrame, sketches: DataFrame, settings: JoinSettings, tasks: int
) -> DataFrame:
    """Assign each node a `block` within its group (core blocks last) and the `partners` blocks to compare it with."""
    in_core = F.col("in_core")
    n_outer_blocks = F.col("outer")
    n_core_blocks = F.col("inner")
    node_hash = F.xxhash64("node")
    count_exprs = [
        _count_blocks(settings, ~in_core).alias("outer"),
        _count_blocks(settings, in_core).alias("inner"),
    ]
    block_counts = checkpoint_and_release_shuffles(
        candidates.groupBy("label")
        .agg(*count_exprs)
        .where(n_outer_blocks > 0)
        .coalesce(tasks)
    )
    block = F.when(
        in_core, n_outer_blocks + F.pmod(node_hash, n_core_blocks)
    ).otherwise(F.pmod(node_hash, n_outer_blocks))
    node_blocks = candidates.join(block_counts, "label").withColumn("block", block)

    all_partners = F.sequence(
        F.lit(0),
        F.when(in_core, n_outer_blocks).otherwise(n_outer_blocks + n_core_blocks) - 1,
    )
    is_large_group = n_outer_blocks + n_core_blocks > settings.few_blocks
    block_pairs = node_blocks.where(~is_large_group).withColumn(
        "partners", all_partners
    )
    if block_counts.where(is_large_group).isEmpty():
        return block_pairs
    large_group_nodes = checkpoint_and_release_shuffles(
        node_blocks.where(is_large_group).join(sketches, "node")
    )
    return block_pairs.unionByName(
        large_group_nodes.drop("sketch").join(
            _find_candidate_blocks(large_group_nodes, settings), "node"
        )
    )


def _find_candidate_blocks(node_blocks: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return lists of the blocks that share a band with each `node`. Core nodes skip core blocks.

    Block sets are encoded as bitmasks to keep the join small even when a band appears in every block.
    """
    join_keys = ["label", "band", "in_core"]
    bands = node_blocks.withColumn("band", F.explode(hash_sketch_bands(settings)))
    bit_offset = (F.col("block") % _BLOCKS_PER_MASK).cast("int")
    block_bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    band_masks = checkpoint_and_release_shuffles(
        bands.groupBy(*join_keys, (F.col("block") - bit_offset).alias("base")).agg(
            F.bit_or(block_bit).alias("mask")
        )
    )

    partner_core_flags = F.when(F.col("in_core"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    band_matches = bands.withColumn("in_core", F.explode(partner_core_flags)).join(
        band_masks, join_keys
    )
    node_masks = band_matches.groupBy("node", "base").agg(
        F.bit_or("mask").alias("mask")
    )
    set_bit_offsets = F.filter(
        F.lit(list(range(_BLOCKS_PER_MASK))),
        lambda offset: F.bit_get("mask", offset) == 1,
    )
    return node_masks.select(
        "node",
        F.transform(set_bit_offsets, lambda offset: F.col("base") + offset).alias(
            "partners"
        ),
    )


def _verify_candidates(
    block_pairs: DataFrame, candidate_texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, using one tile per assigned block pair."""
    tile_keys = ["label", "row", "column"]
    tasks = get_parallelism(candidate_texts.sparkSession)
    # Distribute a group's tiles round-robin. Hash partitioning would put several of the largest in one task.
    tile_index = F.shiftright(F.col("column") * (F.col("column") + 1), 1) + F.col("row")
    tiles = (
        block_pairs.join(candidate_texts.drop("label"), "node")
        .withColumn("partner", F.explode("partners"))
        .withColumns(
            {
                "row": F.least("block", "partner"),
                "column": F.greatest("block", "partner"),
            }
        )
        .select(*tile_keys, "block", "node", "copies", "text")
        .repartitionById(
            tasks, F.pmod(F.hash("label") + tile_index, F.lit(tasks)).cast("int")
        )
        .sortWithinPartitions(*tile_keys, "block", "node")
    )
    return tiles.mapInArrow(
        partial(_verify_tiles, settings), from_arrow_schema(_VERIFIED_SCHEMA)
    )


def _sketch_texts(settings: JoinSettings, batches: Iterator[pa.RecordBatch]):
    for batch in slice_batches(batches, "text"):
        shingle_sets = list(compute_shingle_sets(batch["text"], settings.shingle_words))
        columns = {
            "digest": pa.array(
                [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
            ),
            "n_shingles": pa.array(map(len, shingle_sets), pa.int32()),
            "sketch": pa.array(
                [compute_minhash(shingles).tobytes() for shingles in shingle_sets]
            ),
        }
        yield pa.record_batch({"key": batch["key"], **columns})


def _filter_by_pivot_similarity(
    settings: JoinSettings, least: float, batches: Iterator[pa.RecordBatch]
):
    for batch in slice_batches(batches, "text"):
        for start, stop in pairwise(
            [*np.unique(batch["other"].to_numpy(), return_index=True)[1], len(batch)]
        ):
            group = batch.slice(start, stop - start)
            pivot_shingles, shingle_sets = (
                list(compute_shingle_sets(texts, settings.shingle_words))
                for texts in (group["other_text"][:1], group["text"])
            )
            yield group.select(["node", "other"]).filter(
                compute_jaccard_matrix(pivot_shingles, shingle_sets)[0] >= least
            )


def _verify_tiles(settings: JoinSettings, batches: Iterator[pa.RecordBatch]):
    def iter_shingled_rows() -> Iterator[tuple]:
        for batch in slice_batches(batches, "text"):
            yield from zip(
                iter_rows([batch.drop_columns("text")]),
                compute_shingle_sets(batch["text"], settings.shingle_words),
            )

    def iter_verified_edges() -> Iterator[tuple]:
        for (_, row, column), tile_records in groupby(
            iter_shingled_rows(), key=lambda record: record[0][:3]
        ):
            # Deduplicate nodes, since duplicate input rows produce the same node more than once.
            shingles_by_node = {
                fields[3:]: shingles for fields, shingles in tile_records
            }
            (blocks, nodes, copies), shingle_sets = np.array(
                list(shingles_by_node)
            ).T, list(shingles_by_node.values())
            row_slice = slice(0, (blocks == row).sum())
            column_slice = slice((blocks < column).sum(), None)
            if not (shingle_sets[row_slice] and shingle_sets[column_slice]):
                continue
            adjacency = np.zeros((len(nodes), len(nodes)), bool)
            adjacency[row_slice, column_slice] = (
                compute_jaccard_matrix(
                    shingle_sets[row_slice], shingle_sets[column_slice]
                )
                >= settings.threshold
            )
            adjacency |= adjacency.T
            np.fill_diagonal(adjacency, False)
            edges = np.column_stack(
                [
                    nodes,
                    nodes[label_adjacency_components(adjacency)],
                    np.einsum("ij,j->i", adjacency, copies),
                ]
            )
            yield from edges[edges[:, 2] > 0].tolist()

    return rows_to_batches(iter_verified_edges(), _VERIFIED_SCHEMA)
