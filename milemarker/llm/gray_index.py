"""A Hamming self-join on a tree of fingerprints in Gray code order (after Tang et al., 2015).

Fingerprints that are adjacent in Gray order share many bits. Each tree node covers a contiguous
range of them and stores their shared bits as a ``mask`` and a ``pattern``, so the whole range is
pruned as soon as the shared bits alone exceed the distance threshold.

When split into ``k`` blocks of bits, fingerprints within distance ``d`` match exactly in at least
``k - d`` blocks. Each combination of that many blocks is a *band*. There is one tree per band,
sorted with that band's bits first, and any mismatch within the band is pruned. The search stays
exact, while a leaf is compared only with leaves that share a band value. A larger corpus uses more
blocks, and hence wider bands, to keep candidate leaves few and the cost near linear; the resulting
links are the same.

Levels above the leaves are traversed with Spark joins; levels inside a leaf, within each task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import integer_divide
from milemarker.llm.components import EDGE_SCHEMA, build_spanning_forest
from milemarker.llm.tables import ScratchStorage
from milemarker.operators.ranking import add_row_position

LEAF_SIZE = 1024
UPPER_FAN_OUT = 16
LEAF_FAN_OUT = 4

_SIGN_BIT = -(1 << 63)


@dataclass(frozen=True)
class Bands:
    """Bit subsets such that fingerprints within ``max_distance`` match exactly on at least one."""

    max_distance: int
    blocks: int

    @classmethod
    def cheapest(cls, max_distance: int, leaves: float) -> "Bands":
        """Choose the bands that minimize expected leaf pairs, given the leaf count per tree."""
        if not 0 <= max_distance < 64:
            raise ValueError("the distance must lie between 0 and 63 bits")

        def estimate_pairs_per_leaf(bands: Bands) -> float:
            return comb(bands.blocks, max_distance) * (1 + leaves / 2**bands.width)

        candidates = (
            cls(max_distance, num_blocks) for num_blocks in range(max_distance + 1, 65)
        )
        return min(candidates, key=estimate_pairs_per_leaf)

    @property
    def width(self) -> int:
        """The number of bits in a band."""
        return self._block_bits * (self.blocks - self.max_distance)

    def masks(self) -> list[int]:
        """Return the unsigned bit mask of each band."""
        block_bits = self._block_bits
        first_block_mask = ((1 << block_bits) - 1) << (64 - block_bits)
        return [
            sum(first_block_mask >> block_bits * block for block in band)
            for band in self._choices()
        ]

    def leading(self, fingerprint: Column) -> Column:
        """Return an array of one permuted fingerprint per band, with that band's blocks first."""
        block_bits = self._block_bits

        def permute_blocks(band: tuple[int, ...]) -> Column:
            permuted = fingerprint.bitwiseAND((1 << 64 % self.blocks) - 1)
            other_blocks = (block for block in range(self.blocks) if block not in band)
            for position, block in enumerate([*band, *other_blocks], 1):
                value = F.shiftrightunsigned(
                    F.shiftleft(fingerprint, block_bits * block), 64 - block_bits
                )
                permuted = permuted.bitwiseOR(
                    F.shiftleft(value, 64 - block_bits * position)
                )
            return permuted

        return F.array(*map(permute_blocks, self._choices()))

    @property
    def _block_bits(self) -> int:
        return 64 // self.blocks

    def _choices(self) -> Iterator[tuple[int, ...]]:
        return combinations(range(self.blocks), self.blocks - self.max_distance)


def find_hamming_edges(
    fingerprints: DataFrame,
    bands: Bands,
    scratch: ScratchStorage,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return edges connecting distinct ``node`` values within the Hamming distance threshold.

    Each pair of leaves yields a spanning forest, not all of its matching pairs.
    """
    leaves = scratch.store(_build_leaves(fingerprints, bands, leaf_size))
    pairs = _find_candidate_leaf_pairs(leaves, bands.max_distance)
    for side in ("left", "right"):
        members = leaves.selectExpr(
            "band", f"leaf AS {side}", f"members AS {side}_members"
        )
        pairs = pairs.join(members, ["band", side])
    return pairs.mapInArrow(partial(_search_leaves, bands), EDGE_SCHEMA)


def gray_rank(bits: Column) -> Column:
    """Return a 64-bit pattern's index in the reflected Gray code, to be interpreted as unsigned."""
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    return F.aggregate(
        shifts,
        bits,
        lambda acc, shift: acc.bitwiseXOR(_shift_right_unsigned(acc, shift)),
    )


def _shift_right_unsigned(bits: Column, shift: Column) -> Column:
    return F.call_function("shiftrightunsigned", bits, shift)


def _build_leaves(fingerprints: DataFrame, bands: Bands, leaf_size: int) -> DataFrame:
    """Split each band's Gray-ordered fingerprints into equal-sized leaves, regardless of skew."""
    per_band = F.posexplode(bands.leading(F.col("node"))).alias("band", "bits")
    rank = gray_rank(F.col("bits")).bitwiseXOR(F.lit(_SIGN_BIT)).alias("rank")
    entries = fingerprints.select("node", per_band).select("node", "band", rank)
    leaf_id = integer_divide(F.col("position") - 1, leaf_size).alias("leaf")
    band_rank = F.shiftright("rank", 64 - bands.width)
    return (
        add_row_position(entries, ["rank"], within=["band"])
        .groupBy("band", leaf_id)
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "node")))["node"].alias(
                "members"
            ),
            F.bit_and("node").alias("set_in_all"),
            F.bit_or("node").alias("set_in_any"),
            F.min(band_rank).alias("first"),
            F.max(band_rank).alias("last"),
        )
    )


def _build_upper_nodes(leaves: DataFrame, leaves_per_node: int, side: str) -> DataFrame:
    """Aggregate leaves into one tree level, with each node's shared bits and band value range."""
    node_summary = F.struct(
        F.bitwise_not(F.bit_and("set_in_all").bitwiseXOR(F.bit_or("set_in_any"))).alias(
            "mask"
        ),
        F.bit_and("set_in_all").alias("pattern"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    node_id = integer_divide(F.col("leaf"), leaves_per_node).alias(side)
    return leaves.groupBy("band", node_id).agg(node_summary.alias(f"{side}_shared"))


def _find_candidate_leaf_pairs(leaves: DataFrame, max_distance: int) -> DataFrame:
    """Traverse each band's tree from the root to find the leaf pairs that may contain a match."""
    max_leaf_id = leaves.agg(F.max("leaf")).first()[0] or 0
    leaves_per_node = 1
    while leaves_per_node <= max_leaf_id:
        leaves_per_node *= UPPER_FAN_OUT
    left = F.col("left_shared")
    right = F.col("right_shared")
    differing_bits = (
        left.pattern.bitwiseXOR(right.pattern)
        .bitwiseAND(left.mask)
        .bitwiseAND(right.mask)
    )
    may_match = (F.bit_count(differing_bits) <= max_distance) & (
        left.last >= right.first
    )

    pairs = leaves.filter(F.col("leaf") == 0).selectExpr(
        "band", "leaf AS left", "leaf AS right"
    )
    while leaves_per_node > 1:
        leaves_per_node //= UPPER_FAN_OUT
        for side in ("left", "right"):
            first_child = F.col(side) * UPPER_FAN_OUT
            children = F.explode(
                F.sequence(first_child, first_child + UPPER_FAN_OUT - 1)
            )
            pairs = pairs.withColumn(side, children)
            pairs = pairs.join(
                _build_upper_nodes(leaves, leaves_per_node, side), ["band", side]
            )
        pairs = pairs.filter((F.col("left") <= F.col("right")) & may_match)
        pairs = pairs.select("band", "left", "right")
    return pairs


def _search_leaves(
    bands: Bands, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    band_masks = np.array(bands.masks(), np.uint64)
    max_distance = bands.max_distance
    for batch in batches:
        for band, left, right in zip(
            batch["band"], batch["left_members"], batch["right_members"]
        ):
            band_mask = band_masks[band.as_py()]
            queries = left.values.to_numpy()
            members = right.values.to_numpy()
            levels = _factor_shared_bits(members.view(np.uint64))
            query_idx, member_idx = _find_matches(
                levels, queries.view(np.uint64), band_mask, max_distance
            )
            yield pa.record_batch(
                build_spanning_forest(queries[query_idx], members[member_idx])
            )


def _factor_shared_bits(
    fingerprints: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return masks and patterns by level, root first; each bit goes to the top node sharing it."""
    levels = []
    set_in_all = set_in_any = fingerprints
    while len(set_in_all) > 1:
        mask = ~(set_in_all ^ set_in_any)
        pattern = set_in_all
        group_starts = np.arange(0, len(pattern), LEAF_FAN_OUT)
        set_in_all = np.bitwise_and.reduceat(set_in_all, group_starts)
        set_in_any = np.bitwise_or.reduceat(set_in_any, group_starts)
        varies_in_parent = np.repeat(set_in_all ^ set_in_any, LEAF_FAN_OUT)[: len(mask)]
        levels.append((mask & varies_in_parent, pattern))
    return [(~(set_in_all ^ set_in_any), set_in_all), *reversed(levels)]


def _find_matches(
    levels: list[tuple[np.ndarray, np.ndarray]],
    queries: np.ndarray,
    band_mask: np.uint64,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, member) indices of all matches, accumulating distance level by level."""
    query_idx = np.arange(len(queries))
    node_idx = np.zeros_like(query_idx)
    distance = np.zeros(len(queries), np.uint8)
    for mask, pattern in levels:
        children = node_idx[:, None] * LEAF_FAN_OUT + np.arange(LEAF_FAN_OUT)
        parent_idx, child_idx = np.nonzero(children < len(mask))
        query_idx = query_idx[parent_idx]
        node_idx = children[parent_idx, child_idx]
        differing_bits = (queries[query_idx] ^ pattern[node_idx]) & mask[node_idx]
        distance = distance[parent_idx] + np.bitwise_count(differing_bits)
        may_match = (distance <= max_distance) & (differing_bits & band_mask == 0)
        query_idx = query_idx[may_match]
        node_idx = node_idx[may_match]
        distance = distance[may_match]
    return query_idx, node_idx
