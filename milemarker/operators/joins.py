"""Row-level joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import total

ROWS_PER_SHARD = 100_000
MAX_SHARDS = 16_384
MAX_HOT_KEYS = 20_000
BROADCAST_BYTES = 32 << 20

# Conservative per-row estimate for the non-key columns and hash table overhead.
_ROW_OVERHEAD_BYTES = 400


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    census: DataFrame | None = None,
    weight: str | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
    expands: bool = False,
    large: bool = False,
) -> DataFrame:
    """Join facts to a table with few rows per key, salting hot keys to split them across tasks.

    The result equals ``facts.join(dimension, on, how)`` for inner, left, semi and anti joins.
    Adaptive query execution splits a skewed join only when neither side was just aggregated, which
    rules out most joins here. Instead, fact rows with a hot key are hashed into shards by the id
    column ``spread_by``, and only that key's dimension rows are replicated to each shard. Fact
    rows with a null join key never match, so they are spread across all partitions.

    Key frequencies are computed from ``census`` if given: a cheaper DataFrame with roughly the
    same key distribution as the facts, where an optional ``weight`` column gives the number of
    fact rows each row represents. It affects only partition balance, never the result.

    Set ``expands`` when the output is far larger than the input. Based on input size, Spark would
    use too few tasks, or broadcast the facts and buffer all matches of a dimension row at once.

    Set ``large`` when the dimension is a stored table that grows with the data, such as the users;
    see ``never_broadcast`` for the reason.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied dimension rows")
    join_keys = list(on)
    row_count = F.count("*") if weight is None else F.sum(weight)
    key_counts = (
        (facts if census is None else census)
        .groupBy(*join_keys)
        .agg(row_count.alias("count"))
    )
    hot_keys = F.broadcast(_find_hot_keys(key_counts, join_keys, rows_per_shard))
    num_shards = F.coalesce("_shards", F.lit(1))
    # The partition id spreads duplicate rows and, unlike a random salt, is stable across retries.
    row_hash = F.xxhash64(spread_by, F.spark_partition_id())
    has_null_key = reduce(or_, (F.col(key).isNull() for key in join_keys))

    salt = F.when(has_null_key, row_hash).otherwise(F.pmod(row_hash, num_shards))
    salted_facts = facts.join(hot_keys, join_keys, "left").select(
        *facts.columns, salt.alias("_shard")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("_shard")
    replicated_dim = dimension.join(hot_keys, join_keys, "left").select(
        *dimension.columns, all_salts
    )
    salted_keys = [*join_keys, "_shard"]
    if expands:
        num_partitions = int(
            facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted_facts = salted_facts.repartition(num_partitions, *salted_keys).hint(
            "merge"
        )
        replicated_dim = replicated_dim.repartition(num_partitions, *salted_keys)
    if large:
        replicated_dim = never_broadcast(replicated_dim)
    return salted_facts.join(replicated_dim, salted_keys, how).drop("_shard")


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a table that grows with the data so that its next join is a sort-merge join.

    Spark estimates table size from compressed files, so millions of ids look like a few megabytes.
    If broadcast, they would use hundreds of megabytes on the driver and on every executor, and
    could not spill to disk.
    """
    return rows.hint("merge")


def estimate_table_bytes(key: str) -> Column:
    """Return an aggregate that estimates the size in bytes of a narrow table with a string key.

    Pass the result to ``size_aware_join``.
    """
    return total(F.octet_length(key) + _ROW_OVERHEAD_BYTES)


def size_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    dimension_bytes: int,
    *,
    spread_by: str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left join a dimension with one row per key, choosing the join strategy by its size.

    A dimension of up to ``BROADCAST_BYTES`` is broadcast, which avoids shuffling the facts. A
    larger one uses ``salted_join``. The result is the same either way.
    """
    if dimension_bytes <= BROADCAST_BYTES:
        joined_df = facts.join(F.broadcast(dimension), list(on), "left")
    else:
        joined_df = salted_join(
            facts, dimension, on, spread_by=spread_by, census=census, large=True
        )
    return joined_df.select(
        *facts.columns, *(name for name in dimension.columns if name not in on)
    )


def _find_hot_keys(
    key_counts: DataFrame, join_keys: list[str], rows_per_shard: int
) -> DataFrame:
    """Return the hot keys and the number of shards each needs.

    The limit makes the result safe to broadcast. A key cut off by the limit is joined without
    salting, and holds at most ``1 / MAX_HOT_KEYS`` of the rows.
    """
    hot_keys = key_counts.filter(F.col("count") > rows_per_shard)
    num_shards = F.least(F.ceil(F.col("count") / rows_per_shard), F.lit(MAX_SHARDS))
    top_keys = hot_keys.orderBy(F.desc("count"), *join_keys).limit(MAX_HOT_KEYS)
    return top_keys.select(*join_keys, num_shards.alias("_shards"))
