"""A distributed GNAT index over a table of any size.

The root has a bounded number of split points, so it can be broadcast to every task. The rows
nearest to a split point form a *cell*. Each cell is hash-partitioned into *shards* of bounded size,
which also handles skew from duplicates, and each shard's subtree is built by one task and stored.
A search prunes cells at the root and routes each query only to the shards of the remaining cells.
Subtrees are bucketed by shard, so repeated searches shuffle the queries but never the index.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milemarker.llm import gnat
from milemarker.llm.tables import ScratchStorage

VALUES_PER_SHARD = 1 << 21
ROWS_PER_LEAF = 512
ROOT_DEGREES = (gnat.DEGREE, 256)

# Shards are sized as if vectors had at least this many dimensions.
_MIN_DIMENSIONS = 64
_QUERY_BATCH_SIZE = 1024
# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "number"), pa.int32())
    | dict.fromkeys(("splits", "lows", "highs"), pa.list_(pa.float64()))
    | dict.fromkeys(("children", *gnat.LabeledVectors._fields), pa.list_(pa.int64()))
)
_HIT_SCHEMA = pa.schema(
    dict.fromkeys(("row", "window", "score", "found_id"), pa.int64())
)


@dataclass(frozen=True)
class GnatIndex:
    """A sharded GNAT and its indexed ``rows``, each tagged with its ``shard``."""

    rows: DataFrame
    space: gnat.VectorSpace
    root: Broadcast
    first_shards: list[int]
    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        scratch: ScratchStorage,
        shard_values: int = VALUES_PER_SHARD,
        leaf_rows: int = ROWS_PER_LEAF,
    ) -> "GnatIndex | None":
        """Index rows of ``vec_id``, ``label``, an integer ``vector`` and its ``squared_norm``.

        Each row gets a unique id in the ``row`` column. Returns ``None`` for empty input.
        """
        stored_vectors = scratch.store(
            vectors.withColumn("row", F.monotonically_increasing_id())
        )
        num_rows, dimensions, max_squared_norm = stored_vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max("squared_norm")
        ).first()
        if not num_rows:
            return None
        space = gnat.VectorSpace(dimensions, int(max_squared_norm * (1 + 1e-9)) + 1)
        rows_per_shard = max(shard_values // max(dimensions, _MIN_DIMENSIONS), 1)
        splits = _select_root_splits(
            stored_vectors,
            space,
            int(np.clip(num_rows // rows_per_shard, *ROOT_DEGREES)),
        )

        @F.arrow_udf("long")
        def find_nearest_split(column: pa.Array) -> pa.Array:
            points = space.lift(_to_matrix(column, space.dimensions))
            return pa.array(gnat.pairwise_distances(points, splits).argmin(axis=1))

        with_cells = scratch.store(
            stored_vectors.withColumn("cell", find_nearest_split("vector").cast("int"))
        )
        scratch.discard(stored_vectors)
        cell_sizes = dict(with_cells.groupBy("cell").count().collect())
        shard_counts = [
            math.ceil(cell_sizes.get(cell, 0) / rows_per_shard)
            for cell in range(len(splits))
        ]
        first_shards = list(accumulate(shard_counts, initial=0))
        shard_offset = F.pmod(F.hash("row"), F.get(F.lit(shard_counts), "cell"))
        rows = with_cells.withColumn(
            "shard", F.get(F.lit(first_shards), "cell") + shard_offset
        )

        def build_subtree(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
            nodes = enumerate(
                gnat.build(space, _to_labeled_vectors(shard, space), splits, leaf_rows)
            )
            records = [
                {"shard": key[0].as_py(), "number": n, **node} for n, node in nodes
            ]
            return pa.Table.from_pylist(records, _NODE_SCHEMA)

        num_buckets = _num_buckets(first_shards)
        by_shard = rows.repartition(num_buckets, "shard").groupBy("shard")
        subtrees = by_shard.applyInArrow(build_subtree, from_arrow_schema(_NODE_SCHEMA))
        nodes = scratch.store_bucketed(subtrees, num_buckets, "shard")
        root = vectors.sparkSession.sparkContext.broadcast(
            _compute_root_ranges(nodes, splits, first_shards)
        )
        return cls(rows, space, root, first_shards, nodes)

    def routed(self, queries: DataFrame) -> DataFrame:
        """Replicate each query to every ``shard`` whose cell cannot be pruned at the root."""
        space = self.space
        root = self.root
        first_shards = self.first_shards

        @F.arrow_udf("array<long>")
        def find_candidate_cells(
            vectors: pa.Array, floors: pa.Array, ceilings: pa.Array
        ) -> pa.Array:
            query_matrix = _to_matrix(vectors, space.dimensions)
            reachable = space.reachable(
                root.value, query_matrix, *_windows(floors, ceilings, space)
            )
            return pa.array(map(np.flatnonzero, reachable), pa.list_(pa.int64()))

        start_shard, end_shard = (
            F.lit(first_shards)[F.col("cell") + offset] for offset in (0, 1)
        )
        with_cells = queries.withColumn(
            "cell", F.explode(find_candidate_cells("vector", "floors", "ceilings"))
        )
        return with_cells.withColumn(
            "shard", F.explode(F.sequence(start_shard, end_shard - 1))
        )

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per query and score window, across the query's shards.

        Queries are indexed rows with arrays of score ``floors`` and ``ceilings``. The result has
        the query's ``row``, the 0-based ``window``, and each ``found_id``, ``score`` and ``rank``.
        """
        space = self.space

        def search_shard(nodes: pa.Table, shard_queries: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_shard(space, nodes, shard_queries, k, same_label), _HIT_SCHEMA
            )

        projected = queries.select(
            "shard", "row", "vec_id", "label", "vector", "floors", "ceilings"
        )
        queries_by_shard = projected.repartition(
            _num_buckets(self.first_shards), "shard"
        ).groupBy("shard")
        cogrouped = self.nodes.groupBy("shard").cogroup(queries_by_shard)
        hits = cogrouped.applyInArrow(search_shard, from_arrow_schema(_HIT_SCHEMA))
        rank_window = Window.partitionBy("row", "window").orderBy(
            F.desc("score"), "found_id"
        )
        ranked = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked.where(F.col("rank") <= k)


def _num_buckets(first_shards: list[int]) -> int:
    return min(first_shards[-1], _MAX_BUCKETS)


def _select_root_splits(
    rows: DataFrame, space: gnat.VectorSpace, degree: int
) -> np.ndarray:
    hash_ordered = rows.orderBy(F.xxhash64("vec_id")).select("vector")
    sample = [
        row.vector for row in hash_ordered.take(gnat.CANDIDATES_PER_SPLIT * degree)
    ]
    vectors = _to_matrix(pa.array(sample, pa.list_(pa.int64())), space.dimensions)
    return gnat.select_farthest_points(space.lift(vectors), degree)


def _compute_root_ranges(
    nodes: DataFrame, splits: np.ndarray, first_shards: list[int]
) -> dict[str, np.ndarray]:
    """Aggregate shard distance ranges by cell. Empty cells get an empty range, so never match."""
    cell = (
        F.size(
            F.filter(
                F.lit(first_shards), lambda start_shard: start_shard <= F.col("shard")
            )
        )
        - 1
    )
    ranges = (
        nodes.where(F.col("number") == 0)
        .select(cell.alias("cell"), F.posexplode(F.arrays_zip("lows", "highs")))
        .groupBy("pos", "cell")
        .agg(F.min("col.lows"), F.max("col.highs"))
    )
    lows, highs = (
        np.full((len(splits), len(splits)), bound) for bound in (np.inf, -np.inf)
    )
    for split, cell, low, high in ranges.collect():
        lows[split, cell], highs[split, cell] = low, high
    return {"splits": splits, "lows": lows, "highs": highs}


def _search_shard(
    space: gnat.VectorSpace,
    node_table: pa.Table,
    query_table: pa.Table,
    k: int,
    same_label: bool,
) -> Iterator[pa.RecordBatch]:
    nodes = [
        {
            name: field.values.to_numpy()
            for name, field in node.items()
            if field.is_valid
        }
        for node in node_table.sort_by("number")
        .drop_columns(["shard", "number"])
        .to_struct_array()
    ]
    for start in range(0, len(query_table), _QUERY_BATCH_SIZE):
        batch = query_table.slice(start, _QUERY_BATCH_SIZE)
        queries = _to_labeled_vectors(batch, space)
        windows = _windows(batch["floors"], batch["ceilings"], space)
        query_idx, *hit_columns = gnat.search(
            space, nodes, queries, *windows, k, same_label
        )
        yield pa.record_batch(
            [batch["row"].to_numpy()[query_idx], *hit_columns], schema=_HIT_SCHEMA
        )


def _to_labeled_vectors(
    table: pa.Table, space: gnat.VectorSpace
) -> gnat.LabeledVectors:
    ids, labels = (table[name].to_numpy() for name in ("vec_id", "label"))
    return gnat.LabeledVectors(
        ids, labels, _to_matrix(table["vector"], space.dimensions)
    )


def _windows(
    floors: pa.Array, ceilings: pa.Array, space: gnat.VectorSpace
) -> tuple[np.ndarray, ...]:
    """Convert floors and ceilings to matrices, padded with empty score windows."""
    width = int(np.max(pc.list_value_length(floors).to_numpy(), initial=1))
    return _to_matrix(floors, width, fill=space.top_score), _to_matrix(ceilings, width)


def _to_matrix(lists: pa.Array, width: int, fill: int = 0) -> np.ndarray:
    matrix = np.full((len(lists), width), fill, np.int64)
    has_value = np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(lists).to_numpy()
    return matrix
