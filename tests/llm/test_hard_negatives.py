"""Tests for hard-negative mining against a brute-force reference, using synthetic vectors."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from milemarker.llm import gnat
from milemarker.llm.gnat_index import GnatIndex
from milemarker.llm.hard_negatives import mine_hard_negatives
from milemarker.llm.tables import ScratchStorage
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import row_multiset, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_triplets(rows: list[tuple], anchor_every: int) -> Counter:
    """Compute the expected triplets by scoring all pairs with exact integer arithmetic."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    ]
    triplets = Counter()
    for anchor, anchor_vector, label in (
        row for row in valid_rows if row[0] % anchor_every == 0
    ):
        ranking = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, v)), n, c)
            for n, v, c in valid_rows
        )
        negatives = [(-s, n) for s, n, c in ranking if c != label]
        for pos_score, positive in [
            (-s, n) for s, n, c in ranking if c == label and n != anchor
        ][:5]:
            candidates = [
                (s, n)
                for s, n in negatives
                if 80 * pos_score <= 100 * s <= 100 * pos_score
            ]
            for rank, (neg_score, negative) in enumerate(candidates[:5], 1):
                triplets[anchor, positive, rank, negative, pos_score, neg_score] += 1
    return triplets


def make_clustered_vectors(count: int, dimensions: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))
    points = centres[rng.integers(12, size=count)] + rng.normal(
        0, 0.05, (count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize(
    "sizes", [{}, {"block_anchors": 50, "shard_values": 4000, "leaf_rows": 4}]
)
def test_triplets_match_brute_force_regardless_of_partitioning(spark, sizes):
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(400, 6) * rng.uniform(0.8, 1.2, (400, 1))
    rows = [
        (n, vector, int(rng.integers(3))) for n, vector in enumerate(vectors.tolist())
    ]
    rows += [(n, rows[0][1], n % 4) for n in range(400, 650)]
    edge_cases = [
        None,
        [],
        [0.0] * 6,
        [0.5],
        [1.0, None],
        [math.nan],
        [math.inf],
        [1e300],
        [-0.001] * 7,
    ]
    rows += [(1000 + 10 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [
        rows[10],
        rows[11],
        (None, rows[5][1], 0),
        (2000, rows[5][1], None),
        (-10, [1.0], 9),
    ]

    df = with_conflicting_columns(
        create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    ).withColumn("row", F.lit("extra"))
    triplets = mine_hard_negatives(df, F.col("vec_id") % 10 == 0, **sizes)

    expected = brute_force_triplets(rows, anchor_every=10)
    assert row_multiset(triplets, "*") == expected and len(expected) > 1000
    assert [dtype for _, dtype in triplets.dtypes] == ["bigint"] * 2 + ["int"] + [
        "bigint"
    ] * 3


@pytest.mark.parametrize("magnitude", [3, 300, 1 << 29])
def test_subtree_search_is_exact_for_any_score_range(magnitude):
    rng = np.random.default_rng(magnitude)
    vectors = rng.integers(-magnitude, magnitude, (500, 3))
    rows = gnat.LabeledVectors(rng.permutation(500), rng.integers(2, size=500), vectors)
    space = gnat.VectorSpace(3, 3 * magnitude**2)
    nodes = list(gnat.build(space, rows, space.lift(vectors[:2]), leaf_rows=3))
    scores = vectors[:40] @ vectors.T
    # Use actual scores as range bounds, where a rounding error would drop a row.
    lower_bounds = scores[:, [0, 1, 2, 3]]
    upper_bounds = scores[:, [0, 2, 1, 4]]

    queries = gnat.LabeledVectors(*(column[:40] for column in rows))
    actual = gnat.search(
        space, nodes, queries, lower_bounds, upper_bounds, 3, same_label=False
    )

    expected = []
    for query, range_idx in np.ndindex(lower_bounds.shape):
        mask = (rows.labels != rows.labels[query]) & (
            scores[query] >= lower_bounds[query, range_idx]
        )
        mask &= scores[query] <= upper_bounds[query, range_idx]
        top_k = sorted(zip(-scores[query, mask], rows.ids[mask]))[:3]
        expected += [(query, range_idx, -score, vec_id) for score, vec_id in top_k]
    assert list(zip(*actual)) == expected


@pytest.fixture(scope="module")
def index(spark):
    """Index twelve tight clusters and 600 duplicates of one vector, in shards of about 100 rows."""
    vectors = np.floor(256 * make_clustered_vectors(1200, 16)).astype(int).tolist()
    rows = [
        (n, 0, v, float(np.dot(v, v)))
        for n, v in enumerate(vectors + vectors[:1] * 600)
    ]
    schema = "vec_id long, label long, vector array<long>, squared_norm double"
    df = create_local_dataframe(spark, rows, schema)
    return GnatIndex.build(df, ScratchStorage(spark, "test"), shard_values=64 * 100)


@pytest.fixture
def queries(index):
    bounds = {"floors": 52_000, "ceilings": 66_000}
    return index.rows.filter("vec_id < 100").withColumns(
        {name: F.array(F.lit(score).cast("long")) for name, score in bounds.items()}
    )


def test_search_shuffles_queries_but_not_index(spark, index, queries, capsys):
    result = index.search(index.routed(queries), 1, same_label=True)
    result.explain()

    plan = capsys.readouterr().out
    assert (
        plan.count("Exchange hashpartitioning(shard") == 1 and "Bucketed: true" in plan
    )
    assert result.count() == 100
    assert spark.catalog.listTables(pattern="scratch_*") == []


def test_root_routing_prunes_distant_clusters(index, queries):
    assert index.routed(queries).count() < 100 * index.first_shards[-1] / 3
    assert index.rows.groupBy("shard").count().agg(F.max("count")).first()[0] < 140


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0)]])
def test_returns_no_triplets_without_anchors(spark, rows):
    df = create_local_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    assert mine_hard_negatives(df, F.col("vec_id") == 0).collect() == []
