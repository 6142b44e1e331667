"""Tests for projection forest deduplication against brute-force pairwise comparison."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from milemarker.llm import embedding_dedup, projection_forest
from milemarker.llm.embedding_dedup import group_similar_embeddings
from milemarker.llm.projection_forest import build_forest
from milemarker.llm.tables import ScratchStorage
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import row_multiset, with_conflicting_columns
from tests.llm.graphs import connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def test_finds_links_with_high_recall_and_no_duplicates(spark):
    rng = np.random.default_rng(5)
    base_vectors = rng.standard_normal((500, 32))
    borderline = base_vectors + 0.19 * rng.standard_normal(base_vectors.shape)
    cluster = base_vectors[0] + 0.1 * rng.standard_normal((500, 32))
    vectors = np.vstack([base_vectors, borderline, cluster, base_vectors[:20]]).astype(
        np.float32
    )
    labels = np.arange(len(vectors)) % 2
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (unit @ unit.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit), dtype=bool)
    )
    components = connected_components(range(len(unit)), zip(*np.nonzero(adjacency)))
    rows = zip(range(len(unit)), vectors.tolist(), labels.tolist())

    groups = group_similar_embeddings(
        create_local_dataframe(spark, rows, VECTORS_SCHEMA), leaf_size=64
    )

    actual = groups.orderBy("vec_id").toPandas()
    expected_links = adjacency.sum(axis=1)
    assert (actual.n_links <= expected_links).all()
    assert actual.n_links.sum() >= 0.99 * expected_links.sum()
    assert actual.n_links[expected_links == 1].mean() >= 0.99
    assert (
        actual.component_id == [min(components[n]) for n in actual.vec_id]
    ).mean() >= 0.99


def test_single_task_and_distributed_splits_produce_same_leaves(spark):
    rng = np.random.default_rng(8)
    scattered = rng.standard_normal((400, 16))
    cluster = scattered[0] + 0.01 * rng.standard_normal((300, 16))
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(np.vstack([scattered, cluster]).tolist())
    ]
    vectors = create_local_dataframe(
        spark, rows, "node long, embedding array<float>, family int"
    )

    def collect_leaves(task_vectors):
        forest = build_forest(
            vectors, 0.1, 2, 32, 0, ScratchStorage(spark, "forest"), task_vectors
        )
        members = F.sort_array(F.collect_list("node")).alias("members")
        return row_multiset(
            forest.groupBy("leaf", "size").agg(members), "size", "members"
        )

    single_task_leaves = collect_leaves(task_vectors=1000)
    assert collect_leaves(task_vectors=200) == single_task_leaves
    assert all(size == len(members) for size, members in single_task_leaves)
    assert max(single_task_leaves)[0] >= len(cluster) and len(single_task_leaves) > 20


def make_dense_cluster(spark, size):
    """Create vectors with a pairwise cosine similarity of about 0.95.

    Only the first and last 1,000 vectors form pairs that reach the similarity threshold.
    """
    rng = np.random.default_rng(3)

    def rotate_randomly(vectors: np.ndarray, cosine: float) -> np.ndarray:
        orthogonal = rng.standard_normal(vectors.shape)
        orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal

    offsets = rng.standard_normal((size - 1000, 63))
    offsets /= np.linalg.norm(offsets, axis=1, keepdims=True)
    offsets = np.vstack(
        [offsets, rotate_randomly(offsets[:1000], (0.9801 - 0.95) / 0.05)]
    )
    rows = [
        (n, np.r_[np.sqrt(0.95), np.sqrt(0.05) * offset], 0)
        for n, offset in enumerate(offsets)
    ]
    return create_local_dataframe(
        spark, rows, "node long, embedding array<double>, family int"
    )


def count_colocated_pairs(leaves, size):
    partners = leaves.assign(node=leaves.node - (size - 1000))
    return leaves[leaves.node < 1000].merge(partners).node.nunique()


def test_dense_cluster_needs_fewer_comparisons_than_brute_force(spark):
    vectors = make_dense_cluster(spark, 30_000)

    leaves = build_forest(
        vectors, 0.1, 8, 512, 0, ScratchStorage(spark, "forest")
    ).toPandas()

    assert (leaves["size"] - 1).sum() < 0.4 * 30_000**2 and leaves["size"].max() <= 512
    assert count_colocated_pairs(leaves, 30_000) >= 900


def test_adds_trees_when_depth_reduces_recall(spark, monkeypatch):
    vectors = make_dense_cluster(spark, 3_000)

    def count_recalled_pairs():
        leaves = build_forest(
            vectors, 0.1, 3, 128, 0, ScratchStorage(spark, "forest")
        ).toPandas()
        assert leaves.groupby("leaf").size().max() <= 128
        return count_colocated_pairs(leaves, 3_000)

    assert count_recalled_pairs() >= 900
    monkeypatch.setattr(projection_forest, "MIN_RECALL", 0.0)
    assert count_recalled_pairs() < 850


def test_dense_cluster_is_compared_only_once_across_trees(spark, monkeypatch):
    cluster = 1 + 0.001 * np.random.default_rng(1).standard_normal((320, 8))
    rows = [(n, vector, 0) for n, vector in enumerate(cluster.tolist())]
    row_counts = []
    original_tiles = embedding_dedup._tiles

    def spy_tiles(leaves):
        row_counts.append(
            row_counts[0] if row_counts else original_tiles(leaves).count()
        )
        return original_tiles(leaves)

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    groups = group_similar_embeddings(
        create_local_dataframe(spark, rows, VECTORS_SCHEMA), leaf_size=32
    )
    assert row_multiset(groups, "n_links", "component_id") == {(319, 0): 320}
    assert row_counts[0] == 320 * 10


def test_handles_invalid_vectors_nulls_and_duplicate_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [-inf, 1.0],
    ]
    rows = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)),
        *((n, [1.0, 0.0], None) for n in (120, 121)),
        (None, None, None),
        (1, [1.0, 0.0], 1),
        *[(2, [3e30, 0.0], 1)] * 2,
        (3, [1.0, 0.2], 1),
        (None, [1.0, 0.4], 1),
        (5, [1.0, 0.0], 2),
        (6, [1.0, 0.0, 0.0], 1),
        (7, [-1.0, 0.0], 1),
    ]
    groups = group_similar_embeddings(
        with_conflicting_columns(create_local_dataframe(spark, rows, VECTORS_SCHEMA))
    )

    singletons = [(n, 0, n, True) for n in (*range(100, 114), 120, 121, None, 5, 6, 7)]
    connected = [
        (1, 3, 1, True),
        *[(2, 3, 1, False)] * 2,
        (3, 4, 1, False),
        (None, 1, 1, False),
    ]
    assert row_multiset(groups, *COLUMNS) == Counter(singletons + connected)


def test_empty_input_returns_no_groups(spark):
    assert (
        group_similar_embeddings(
            create_local_dataframe(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )
