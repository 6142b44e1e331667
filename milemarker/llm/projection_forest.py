"""A forest of random-projection spill trees.

Each tree level projects the vectors onto a random direction, bins the projections and splits every
large branch in two. Vectors in the narrow bin at the split point *spill* into both children, so
close pairs are rarely separated by one tree and almost never by all of them. The split point
minimises spill relative to balance, which avoids dense clusters. A low-variance branch with no
cheap split uses whichever of its next few directions has the widest spread. A branch that is a
single dense cluster has no acceptable split in any of them and becomes a leaf, whatever its size.

The lower a branch's variance, the more likely its split separates a close pair, and this risk
compounds with depth. Each branch therefore tracks the probability that a close pair is still in it
(``together``), estimated from its own histograms. Trees are built in rounds, and vectors that are
too likely to have missed a neighbour in all rounds so far go through another round. This keeps
recall from degrading as a cluster grows.

Large branches are split one level at a time, using histograms aggregated over all tasks. A branch
that fits in one task is split down to its leaves locally by the same rule, which avoids a shuffle
for each remaining level.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import integer_divide
from milemarker.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    owners,
    to_binary_array,
)
from milemarker.llm.tables import ScratchStorage
from milemarker.operators.frames import union_all
from milemarker.operators.joins import salted_join

# A vector gets more trees until a pair exactly at the threshold shares a leaf with this probability.
MIN_RECALL = 0.91
# Projection directions per tree. A branch that is still large after the last one becomes a leaf.
MAX_DEPTH = 48
NUM_CANDIDATE_DIRECTIONS = 6
# Maximum ratio of spilled vectors to vectors on the smaller side of a split.
MAX_SPLIT_COST = 0.6
# A split at or below this cost is accepted without trying further directions.
LOW_SPLIT_COST = 0.4
# Fraction added to the spill of every split, so that splitting off a few outliers is never free.
BASE_SPILL = 0.02
# Branches of up to this many vectors are split within one task, at about 100 bytes per vector.
VECTORS_PER_TASK = 250_000
MIN_TASKS = 64

_LEAF_SCHEMA = "node long, branch long, number long, size long, together double"
_SPLIT_SCHEMA = pa.schema(
    {"direction": pa.int32(), "cut": pa.int32(), "spared": pa.float64()}
)
_VECTOR_BATCH_SIZE = 2048
# Pairs at the threshold that a split separates, per spilled vector. A normal difference of two bins
# gives 0.8 in a high-variance branch; in a low-variance one, pairs concentrate at the split and give this.
_SEPARATED_PER_SPILLED = 0.95


class _Split(NamedTuple):
    """The direction and bin to split at, if any, and the fraction of close pairs preserved."""

    direction: int | None = None
    cut: int | None = None
    spared: float = 1.0


def normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    """Convert finite, non-zero vectors of equal dimension to a matrix of L2-normalized rows."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def build_forest(
    vectors: DataFrame,
    strip: float,
    trees: int,
    leaf_size: int,
    seed: int,
    scratch: ScratchStorage,
    task_vectors: int = VECTORS_PER_TASK,
) -> DataFrame:
    """Return every ``leaf`` containing each ``node``, with its ``size``; trees are per ``family``.

    ``strip`` is the spill bin width in standard deviations of unrelated vectors' projections,
    and a close pair is at most two bins apart. ``trees`` is the number of trees per round.
    ``task_vectors`` only controls where a split is computed: the leaves are the same at any value.
    """
    round_leaves = []
    pending = vectors.withColumn("missed", F.lit(1.0))
    while True:
        tree_ids = range(len(round_leaves) * trees, (len(round_leaves) + 1) * trees)
        round_scratch = ScratchStorage(vectors.sparkSession, "grove")
        leaves = scratch.store(
            _build_trees(
                pending, strip, tree_ids, leaf_size, seed, round_scratch, task_vectors
            )
        )
        round_scratch.keep_only()
        round_leaves.append(leaves.drop("together"))
        if leaves.filter(
            F.pow(1 - F.col("together"), trees) > 1 - MIN_RECALL
        ).isEmpty():
            return union_all(round_leaves)
        pending = scratch.store(_filter_low_recall_vectors(pending, leaves, trees))
        if pending.isEmpty():
            return union_all(round_leaves)


def _filter_low_recall_vectors(
    vectors: DataFrame, leaves: DataFrame, trees: int
) -> DataFrame:
    """Return the vectors still too likely to have ``missed`` a neighbour after these leaves."""
    miss_probabilities = leaves.groupBy("node").agg(
        F.pow(1 - F.avg("together"), trees).alias("missed_here")
    )
    return (
        vectors.join(miss_probabilities, "node")
        .withColumn("missed", F.col("missed") * F.col("missed_here"))
        .filter(F.col("missed") > 1 - MIN_RECALL)
        .select("node", "family", "embedding", "missed")
    )


def _build_trees(
    vectors: DataFrame,
    strip: float,
    trees: range,
    leaf_size: int,
    seed: int,
    scratch: ScratchStorage,
    task_vectors: int,
) -> DataFrame:
    """Build the trees with the given ids and return their leaf assignments."""
    hashed = vectors.select("node", F.xxhash64("family").alias("family"), "embedding")
    schema = "node long, family long, tree long, strips binary"
    projected = hashed.mapInArrow(partial(_project_vectors, strip, trees, seed), schema)
    roots = projected.select(
        "node", F.xxhash64("family", "tree").alias("branch"), "strips"
    )
    rows = _split_large_branches(
        scratch.store(roots), max(task_vectors, leaf_size), scratch
    )

    def build_task_subtrees(branches: pa.Table) -> pa.Table:
        return _build_subtrees(branches, leaf_size)

    dense = rows.filter(F.col("size").isNotNull())
    small = rows.filter(F.col("size").isNull())
    num_tasks = max(MIN_TASKS, small.count() // task_vectors)
    bucketed = small.drop("size").withColumn("task", F.pmod("branch", F.lit(num_tasks)))
    subtrees = bucketed.groupBy("task").applyInArrow(build_task_subtrees, _LEAF_SCHEMA)
    leaves = subtrees.select(
        "node", F.xxhash64("branch", "number").alias("leaf"), "size", "together"
    )
    return leaves.union(dense.select("node", "branch", "size", "together"))


def _find_best_split(histograms: Iterable[np.ndarray]) -> _Split:
    """Return the lowest-cost acceptable split, if any, given a bin histogram per direction."""
    best_cost, best_split = MAX_SPLIT_COST, _Split()
    for direction, histogram in enumerate(histograms):
        size = histogram.sum()
        cumulative = histogram.cumsum()
        smaller_side = np.minimum(cumulative - histogram, size - cumulative)
        with np.errstate(divide="ignore"):
            cost = (histogram + BASE_SPILL * size) / smaller_side
        split_bin = int(cost.argmin())
        if cost[split_bin] <= best_cost:
            recall = 1 - _SEPARATED_PER_SPILLED * float(histogram[split_bin] / size)
            best_cost = cost[split_bin]
            best_split = _Split(direction, split_bin, recall)
        if best_cost <= LOW_SPLIT_COST:
            break
    return best_split


def _split_large_branches(
    level: DataFrame, max_size: int, scratch: ScratchStorage
) -> DataFrame:
    """Split the stored roots until each branch has at most ``max_size`` vectors or is unsplittable.

    Rows of unsplittable branches have ``size`` set. In the rest, ``strips`` starts at the next
    unused direction.
    """
    direction = F.col("direction")
    split_bin = F.col("cut")
    vector_bin = F.conv(F.hex(F.substring("strips", direction + 1, 1)), 16, 10).cast(
        "int"
    )
    padded = F.concat("strips", F.lit(bytes(NUM_CANDIDATE_DIRECTIONS)))
    remaining_bins = F.substring(padded, direction + 2, MAX_DEPTH)
    sides = F.array_compact(
        F.array(F.when(vector_bin <= split_bin, 0), F.when(vector_bin >= split_bin, 1))
    )
    is_split = split_bin.isNotNull()
    rows = level.withColumns({"size": F.lit(None).cast("long"), "together": F.lit(1.0)})
    while True:
        splits = scratch.store(
            _compute_splits(rows.filter(F.col("size").isNull()), vector_bin, max_size)
        )
        if splits.isEmpty():
            return rows
        joined = scratch.store(salted_join(rows, splits, ["branch"], spread_by="node"))
        scratch.discard(level)
        level = joined
        rows = level.withColumn("side", F.explode_outer(sides)).select(
            "node",
            F.when(is_split, F.xxhash64("branch", "side"))
            .otherwise(F.col("branch"))
            .alias("branch"),
            F.when(is_split, remaining_bins).otherwise(F.col("strips")).alias("strips"),
            F.when(~is_split, F.coalesce("size", "vectors")).alias("size"),
            (F.col("together") * F.coalesce("spared", F.lit(1.0))).alias("together"),
        )


def _compute_splits(active_rows: DataFrame, strip: Column, max_size: int) -> DataFrame:
    """Return the best split for each ``branch`` with more than ``max_size`` ``vectors``."""

    def choose_split(counts: pa.Table) -> pa.Table:
        histograms = np.zeros((NUM_CANDIDATE_DIRECTIONS, 256))
        histograms[counts["direction"], counts["strip"]] = counts["count"]
        best_split = pa.Table.from_pylist(
            [_find_best_split(histograms)._asdict()], _SPLIT_SCHEMA
        )
        for name in ("branch", "vectors"):
            best_split = best_split.append_column(name, counts[name].slice(0, 1))
        return best_split

    candidates = active_rows.withColumn(
        "direction", F.explode(F.lit(list(range(NUM_CANDIDATE_DIRECTIONS))))
    )
    counts = candidates.groupBy("branch", "direction", strip.alias("strip")).count()
    branch_size = integer_divide(
        F.sum("count").over(Window.partitionBy("branch")), NUM_CANDIDATE_DIRECTIONS
    )
    large_branches = counts.withColumn("vectors", branch_size).filter(
        F.col("vectors") > max_size
    )
    schema = "direction int, cut int, spared double, branch long, vectors long"
    return large_branches.groupBy("branch").applyInArrow(choose_split, schema)


def _build_subtrees(rows: pa.Table, leaf_size: int) -> pa.Table:
    """Recursively split complete branches into leaves, numbered in depth-first order."""
    rows = rows.sort_by("branch")
    branch_ids = rows["branch"].to_numpy()
    bins = flatten_bytes(rows["strips"].combine_chunks())[0].reshape(-1, MAX_DEPTH)

    def split_branch(
        indices: np.ndarray, depth: int, recall: float
    ) -> Iterator[tuple[np.ndarray, float]]:
        candidate_bins = bins[indices, depth : depth + NUM_CANDIDATE_DIRECTIONS].T
        histograms = (
            map(np.bincount, candidate_bins) if len(indices) > leaf_size else []
        )
        direction, split_bin, split_recall = _find_best_split(histograms)
        if split_bin is None:
            yield indices, recall
        else:
            for mask in (
                candidate_bins[direction] <= split_bin,
                candidate_bins[direction] >= split_bin,
            ):
                yield from split_branch(
                    indices[mask], depth + direction + 1, recall * split_recall
                )

    branches = np.split(
        np.arange(len(rows)), np.flatnonzero(branch_ids[1:] != branch_ids[:-1]) + 1
    )
    leaves, recalls = zip(
        *(leaf for indices in branches for leaf in split_branch(indices, 0, 1.0))
    )
    sizes = np.array([len(leaf) for leaf in leaves])
    leaf_ids = owners(lengths_to_offsets(sizes))
    leaf_rows = rows.select(["node", "branch", "together"]).take(np.concatenate(leaves))
    return pa.table(
        {
            "node": leaf_rows["node"],
            "branch": leaf_rows["branch"],
            "number": leaf_ids,
            "size": sizes[leaf_ids],
            "together": leaf_rows["together"].to_numpy() * np.take(recalls, leaf_ids),
        }
    )


def _project_vectors(
    strip: float, trees: range, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Quantize projections to one byte per vector, tree and level; splitting needs only these bins."""
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rng = np.random.default_rng([seed, dim, trees.start])
            directions = rng.standard_normal((dim, len(trees) * MAX_DEPTH)) / strip
            for chunk in pa.table(batch.filter(dims == dim)).to_batches(
                _VECTOR_BATCH_SIZE
            ):
                projections = normalize_vectors(chunk["embedding"]) @ directions
                bins = np.rint(projections + 128).clip(0, 255).astype(np.uint8)
                offsets = np.arange(0, bins.size + 1, MAX_DEPTH)
                yield pa.record_batch(
                    {
                        "node": np.repeat(chunk["node"], len(trees)),
                        "family": np.repeat(chunk["family"], len(trees)),
                        "tree": np.tile(trees, len(chunk)),
                        "strips": to_binary_array(bins.ravel(), offsets).cast(
                            pa.binary()
                        ),
                    }
                )
