"""Hard negative mining: find rows with a different label that score close to a positive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.llm.gnat_index import ROWS_PER_LEAF, VALUES_PER_SHARD, GnatIndex
from milemarker.llm.tables import ScratchStorage
from milemarker.operators.frames import create_local_dataframe, union_all

QUANTIZATION_SCALE = 256
NUM_POSITIVES = 5
NUM_NEGATIVES = 5
PERCENT_OF_POSITIVE = (80, 100)
ANCHORS_PER_BLOCK = 8192

_MAX_SQUARED_NORM = 2.0**62
_TRIPLET_SCHEMA = (
    "anchor_id long, positive_id long, rank int, negative_id long, "
    "positive_score long, negative_score long"
)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    percent_of_positive: tuple[int, int] = PERCENT_OF_POSITIVE,
    scale: int = QUANTIZATION_SCALE,
    block_anchors: int = ANCHORS_PER_BLOCK,
    shard_values: int = VALUES_PER_SHARD,
    leaf_rows: int = ROWS_PER_LEAF,
) -> DataFrame:
    """Mine training triplets from rows of an integer ``vec_id`` and ``label`` and an ``embedding``.

    Each component is quantized to ``floor(scale * x)``, and a row's score is its inner product with
    the anchor. Rows are ranked by descending score, then ascending id. An anchor's positives are
    the top ``num_positives`` other rows with the same label. Each positive is paired with the top
    ``num_negatives`` rows of any other label that score within the inclusive
    ``percent_of_positive`` range of its score, with a 1-based ``rank``. A positive that scores
    below 0 therefore gets no negatives. The search is exact.

    Anchors are processed in blocks, which bounds the shuffle size for any number of anchors. The
    last three parameters only tune performance and never change the result.

    A row is excluded if its id, label, embedding or any component is null, a component is not
    finite, or its scores could overflow 64 bits. Shorter embeddings, including empty ones, are
    zero-padded. Duplicate rows count separately, but no row is a positive for its own id. Other
    columns, regardless of their names, are read only by ``is_anchor``. The result is empty if there
    are no anchors.
    """
    spark = embeddings.sparkSession
    scratch = ScratchStorage(spark, "negatives")
    vectors = _quantize_embeddings(embeddings, is_anchor, scale)
    index = GnatIndex.build(vectors, scratch, shard_values, leaf_rows)
    triplet_blocks = []
    if index is not None:
        anchors = scratch.store(index.rows.filter("is_anchor"))
        num_blocks = math.ceil(anchors.count() / block_anchors)
        for block_idx in range(num_blocks):
            block = scratch.store(
                anchors.filter(F.pmod(F.xxhash64("row"), num_blocks) == block_idx)
            )
            positive_pairs = scratch.store(_find_positives(index, block, num_positives))
            triplets = _build_triplets(
                index, block, positive_pairs, num_negatives, percent_of_positive
            )
            triplet_blocks.append(scratch.store(triplets))
    scratch.keep_only(*triplet_blocks)
    return union_all(
        [create_local_dataframe(spark, [], _TRIPLET_SCHEMA), *triplet_blocks]
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null, infinite and oversized components fail this check, as does NaN, which Spark sorts last.
    quantized = F.transform(
        scaled, lambda x: F.when(x * x <= _MAX_SQUARED_NORM, F.floor(x))
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        embeddings.select(
            F.col("vec_id").cast("long"),
            F.col("label").cast("long"),
            quantized.alias("vector"),
            is_anchor.alias("is_anchor"),
        )
        .dropna(subset=["vec_id", "label"])
        .withColumn("squared_norm", squared_norm)
        .filter(F.col("squared_norm") <= _MAX_SQUARED_NORM)
    )


def _find_positives(index: GnatIndex, anchors: DataFrame, k: int) -> DataFrame:
    """Find each anchor's top ``k`` positives, using its own shard's k-th score to prune cells."""
    max_score = F.lit(index.space.top_score).cast("long")

    def with_score_window(df: DataFrame, floor: Column) -> DataFrame:
        return df.withColumns(
            {"floors": F.array(floor), "ceilings": F.array(max_score)}
        )

    local_hits = index.search(
        with_score_window(anchors, -max_score), k, same_label=True
    )
    kth_scores = local_hits.filter(F.col("rank") == k).select("row", "score")
    queries = with_score_window(
        anchors.join(kth_scores, "row", "left"), F.coalesce("score", -max_score)
    )
    return index.search(index.routed(queries), k, same_label=True).select(
        "row",
        (F.col("rank") - 1).alias("window"),
        F.col("found_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )


def _build_triplets(
    index: GnatIndex,
    anchors: DataFrame,
    positive_pairs: DataFrame,
    k: int,
    percent_range: tuple[int, int],
) -> DataFrame:
    min_score, max_score = (
        F.col("positive_score").cast("decimal(19,0)") * pct / 100
        for pct in percent_range
    )

    def collect_bounds(bound: Column) -> Column:
        indexed_bound = F.struct("window", bound.cast("long").alias("end"))
        return F.sort_array(F.collect_list(indexed_bound))["end"]

    windows = positive_pairs.groupBy("row").agg(
        collect_bounds(F.ceil(min_score)).alias("floors"),
        collect_bounds(F.floor(max_score)).alias("ceilings"),
    )
    negatives = index.search(
        index.routed(anchors.join(windows, "row")), k, same_label=False
    )
    pairs_with_ids = positive_pairs.join(anchors.select("row", "vec_id"), "row")
    return negatives.join(pairs_with_ids, ["row", "window"]).select(
        F.col("vec_id").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("found_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
