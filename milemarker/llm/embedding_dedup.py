"""Near-duplicate embedding detection: compare within projection forest leaves, then group matches.

Matching pairs are never materialized as rows. Each task compares two blocks of vectors and emits
a link count per vector and a spanning forest of the links. A pair that shares several leaves is
counted only in the leaf with the smallest id, which tasks determine from each vector's leaf ids.
"""

from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.columns import make_struct
from milemarker.functions.dates import explode_range
from milemarker.llm.components import label_components, build_spanning_forest
from milemarker.llm.projection_forest import build_forest, normalize_vectors
from milemarker.llm.tables import ScratchStorage
from milemarker.operators.frames import union_all
from milemarker.operators.joins import salted_join

MIN_COSINE = 0.98
NUM_TREES = 8
LEAF_SIZE = 512
# A vector is shuffled once per leaf, so leaves are processed in passes of about this many trees.
TREES_PER_PASS = 2

_MIN_BIN_WIDTH = 0.04


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    trees: int = NUM_TREES,
    leaf_size: int = LEAF_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Group rows of ``vec_id``, ``embedding`` and ``label`` by cosine similarity.

    Two rows are linked if their label and vector length match and their similarity is at least
    ``min_cosine``. There are no false positives; a few links may be missed, and more ``trees``
    improve recall. Large, dense clusters get extra trees until recall reaches 90% even for pairs
    at the threshold. A row has no links if its label is null, or its vector is null, empty, zero
    or has a null or non-finite component. Exact duplicates are linked to each other.

    Returns one row per input row, even for null or duplicate ids, with ``vec_id``, ``n_links``
    (links to other rows), ``component_id`` (the smallest id in its connected component) and
    ``kept`` (whether that id is its own). Other columns are ignored regardless of their names,
    and empty input gives an empty result.
    """
    scratch = ScratchStorage(embeddings.sparkSession, "embeddings")
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    group_key = F.struct("label", F.size("embedding").alias("length"))
    digest = F.struct(
        *(F.xxhash64(F.lit(n), group_key, "embedding").alias(f"h{n}") for n in (0, 1))
    )
    hashed_rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, digest).alias("digest"),
        group_key.alias("family"),
        "embedding",
    )
    distinct_vectors = scratch.store(
        hashed_rows.filter(F.col("digest").isNotNull())
        .groupBy("digest", "family", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    # The projections of a pair at the threshold differ by about its distance, which spans two bins.
    bin_width = max(sqrt(2 - 2 * min_cosine) / 2, _MIN_BIN_WIDTH)
    leaves = build_forest(distinct_vectors, bin_width, trees, leaf_size, seed, scratch)
    assigned_vectors = scratch.store(
        distinct_vectors.join(_places(leaves, leaf_size), "node")
    )
    scratch.keep_only(assigned_vectors)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, min_cosine)

    def compare_leaves(leaf_filter: Column) -> DataFrame:
        tiles = (
            _tiles(assigned_vectors)
            .filter(leaf_filter)
            .groupBy("family", "leaf", "row_block", "column_block")
        )
        return scratch.store(
            tiles.applyInArrow(compare_tile, "high long, low long, n_links long")
        )

    num_passes = ceil(trees / TREES_PER_PASS)
    edges = union_all(
        compare_leaves(F.pmod("leaf", F.lit(num_passes)) == n)
        for n in range(num_passes)
    )

    link_counts = edges.groupBy(F.col("high").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    nodes = assigned_vectors.drop("family", "embedding", "places").join(
        link_counts, "node", "left"
    )
    components = label_components(
        nodes, edges.filter(F.col("high") != F.col("low")), scratch
    )
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    component_id = F.coalesce("component_id", "vec_id")
    row_digests = scratch.store(hashed_rows.select("vec_id", "digest"))
    return salted_join(row_digests, components, ["digest"], spread_by="vec_id").select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _places(leaves: DataFrame, leaf_size: int) -> DataFrame:
    """Assign each ``node`` a block in each of its leaves, collected in ``places``.

    Each entry has the ``leaf``, the ``block`` and the number of blocks to compare it with,
    ``partners``. Most leaves fit in one block. A dense cluster is split into many, so its all-pairs
    comparison is spread across tasks. Every tree yields roughly the same cluster, so to avoid
    repeated work, the largest group of a dense leaf's vectors that already shared an earlier dense
    leaf goes in the last blocks, which are not compared with each other.
    """
    is_dense = F.col("size") > leaf_size
    first_dense_leaf = F.min(F.when(is_dense, F.col("leaf"))).over(
        Window.partitionBy("node")
    )
    largest_overlaps = (
        leaves.filter(is_dense)
        .withColumn("met", first_dense_leaf)
        .filter(F.col("met") < F.col("leaf"))
        .groupBy("leaf", "met")
        .count()
        .groupBy("leaf")
        .agg(F.max(F.struct("count", "met")).alias("known"))
    )
    dense_members = salted_join(
        leaves.filter(is_dense), largest_overlaps, ["leaf"], spread_by="node"
    )
    members = union_all([dense_members, leaves.filter(~is_dense)]).withColumn(
        "met", first_dense_leaf
    )

    overlap_size = F.zeroifnull("known.count")
    in_overlap = F.col("met") == F.col("known.met")
    new_blocks, overlap_blocks = (
        F.ceil(n / leaf_size) for n in (F.col("size") - overlap_size, overlap_size)
    )
    node_hash = F.xxhash64("node")
    assignment = make_struct(
        leaf="leaf",
        block=F.when(
            in_overlap, new_blocks + F.pmod(node_hash, overlap_blocks)
        ).otherwise(F.pmod(node_hash, new_blocks)),
        partners=F.when(in_overlap, new_blocks).otherwise(new_blocks + overlap_blocks),
    )
    return members.groupBy("node").agg(F.collect_list(assignment).alias("places"))


def _tiles(placed: DataFrame) -> DataFrame:
    """Replicate each vector to each tile pairing its block with one of the first ``partners``."""
    return (
        placed.select("*", F.inline("places"))
        .withColumn("other", explode_range(F.lit(0), F.col("partners") - 1))
        .select(
            "family",
            "leaf",
            F.least("block", "other").alias("row_block"),
            F.greatest("block", "other").alias("column_block"),
            "block",
            "node",
            "copies",
            "embedding",
            F.filter(F.col("places.leaf"), lambda leaf: leaf < F.col("leaf")).alias(
                "earlier"
            ),
        )
    )


def _find_tile_edges(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return each linked node (``high``), its new link count and its component's min (``low``)."""
    block_ids, node_ids, copies = (
        tile[name].to_numpy() for name in ("block", "node", "copies")
    )
    row_block = tile["row_block"][0].as_py()
    column_block = tile["column_block"][0].as_py()
    rows = np.flatnonzero(block_ids == row_block)
    columns = np.flatnonzero(block_ids == column_block)
    unit_vectors = normalize_vectors(tile["embedding"].combine_chunks())
    adjacency = unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine
    if row_block == column_block:
        adjacency = np.triu(adjacency, 1)
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    rows = rows[row_mask]
    columns = columns[column_mask]
    adjacency = adjacency[row_mask][:, column_mask]
    adjacency &= ~_has_common_leaf(tile["earlier"].combine_chunks(), rows, columns)

    link_counts = np.zeros(len(tile), np.int64)
    link_counts[rows] += adjacency @ copies[columns]
    link_counts[columns] += copies[rows] @ adjacency
    left, right = np.nonzero(adjacency)
    node_order = np.argsort(node_ids)
    forest = build_spanning_forest(node_ids[rows[left]], node_ids[columns[right]])
    root_ids = node_ids.copy()
    root_ids[
        node_order[np.searchsorted(node_ids, forest["high"], sorter=node_order)]
    ] = forest["low"]
    return pa.table({"high": node_ids, "low": root_ids, "n_links": link_counts}).filter(
        link_counts > 0
    )


def _has_common_leaf(
    leaves: pa.ListArray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return a ``rows`` by ``columns`` boolean matrix of whether their leaf lists intersect."""
    leaves = leaves.take(np.concatenate([rows, columns]))
    distinct_leaves, leaf_idx = np.unique(
        leaves.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(leaves), len(distinct_leaves)), np.float32)
    membership[leaves.value_parent_indices().to_numpy(), leaf_idx] = 1
    return membership[: len(rows)] @ membership[len(rows) :].T > 0
