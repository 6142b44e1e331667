"""Tests comparing SimHash groups, the Gray-order index and connected components with brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from milemarker.llm.components import EDGE_SCHEMA, find_component_roots
from milemarker.llm.gray_index import LEAF_SIZE, Bands, gray_rank, find_hamming_edges
from milemarker.llm.simhash import drop_near_duplicates, near_duplicate_groups
from milemarker.llm.tables import ScratchStorage
from milemarker.operators.frames import create_local_dataframe
from tests.llm.corpus import (
    row_multiset,
    make_docs_df,
    edge_case_docs,
    prose,
    tokenize_words,
)
from tests.llm.graphs import connected_components


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    words = tokenize_words(text)
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[n : n + 3]).encode(), 42) for n in shingle_starts
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def test_near_duplicate_groups_match_brute_force(spark):
    edited_docs = [
        (10 * n + k, f"{prose(n, 300)} {prose(k, k)}")
        for n in range(6)
        for k in range(8)
    ]
    docs = [*edited_docs, (70, "Two Words"), (71, "two\n\twords "), *edge_case_docs()]
    fingerprints = [fingerprint(text) for _, text in docs]
    indices = range(len(docs))
    edges = [
        (a, b)
        for a, b in combinations(indices, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    components = connected_components(indices, edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    groups_df = near_duplicate_groups(make_docs_df(spark, docs))

    assert row_multiset(groups_df, "doc_id", "fingerprint", "component_id") == Counter(
        (
            docs[n][0],
            fingerprints[n],
            min({docs[m][0] for m in components[n]} - {None}, default=None),
        )
        for n in indices
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 500)
    docs_df = make_docs_df(
        spark, [(2, text), (1, text.upper().replace("SS", "ß").replace("É", "é"))]
    )
    docs_df = docs_df.union(make_docs_df(spark, [(None, text), *edge_case_docs()]))

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [1, 900, None, 903, 903, -904, 905, 906]
    assert row_multiset(deduplicated_df, "doc_id", "row_key") == Counter(
        (n, "extra") for n in expected_ids
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ordered = [
        row.id for row in spark.range(64).orderBy(gray_rank(F.col("id"))).collect()
    ]
    assert {hamming_distance(a, b) for a, b in pairwise(ordered)} == {1}


@pytest.mark.parametrize(
    ("size", "n_bands"), [(0, 4), (10**8, 4), (10**9, 10), (10**11, 20), (10**12, 35)]
)
def test_expected_band_bucket_size_is_bounded_at_any_corpus_size(size, n_bands):
    bands = Bands.cheapest(3, leaves=size / LEAF_SIZE)
    assert size / 2**bands.width < 2 * LEAF_SIZE
    assert len(bands.masks()) == n_bands


@pytest.mark.parametrize("blocks", [4, 5, 6, 7])
def test_any_three_bit_flips_leave_at_least_one_band_unchanged(blocks):
    masks = Bands(3, blocks).masks()
    flips = (sum(1 << bit for bit in bits) for bits in combinations(range(64), 3))
    assert all(any(flipped & mask == 0 for mask in masks) for flipped in flips)


@pytest.mark.parametrize("bands", [Bands(3, 4), Bands(4, 5), Bands(3, 6)], ids=str)
def test_deep_index_preserves_connectivity_of_clustered_fingerprints(spark, bands):
    rng = random.Random(3)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
        for centre in [*centres * 6, *[centres[2]] * 400]
    }
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(a, b) <= bands.max_distance
    ]
    nodes_df = create_local_dataframe(
        spark, [(value,) for value in fingerprints], "node long"
    )

    edges = find_hamming_edges(
        nodes_df, bands, ScratchStorage(spark, "test"), leaf_size=13
    ).collect()

    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, expected_edges
    )


def test_finds_component_roots_in_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    edges = [
        *pairwise(range(-200, 0)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2500, n) for n in range(2000, 2400)),
        *(rng.sample(range(3000, 4000), 2) for _ in range(500)),
    ]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA
    )
    components = connected_components({node for edge in edges for node in edge}, edges)

    roots_df = find_component_roots(edges_df, ScratchStorage(spark, "test"))

    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert row_multiset(roots_df, "node", "root") == Counter(expected)
