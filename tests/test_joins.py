"""Tests that the salted join matches a plain join and distributes hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from milemarker.operators import joins
from milemarker.operators.frames import create_local_dataframe
from milemarker.operators.joins import salted_join
from milemarker.operators.journeys import paths_per_block
from milemarker.sources.storage import materialize
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third with key 0, a third null, and the rest over 50 keys."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id") % 50)
    return spark.range(3000, numPartitions=3).withColumn("key", key)


@pytest.fixture
def dimension(spark):
    """Return a dimension table with two rows for each of the first 20 keys."""
    return spark.range(40, numPartitions=2).select(
        (F.col("id") % 20).alias("key"), F.hex("id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, dimension, how):
    joined_df = salted_join(
        facts, dimension, ["key"], spread_by="id", how=how, rows_per_shard=10
    )
    expected_df = facts.join(dimension, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df.collect(), expected_df.collect())


def test_keys_missing_from_hot_keys_or_key_counts_still_match(
    facts, dimension, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    key_sample_df = facts.filter(F.col("key") > 10)
    joined_df = salted_join(
        facts,
        dimension,
        ["key"],
        spread_by="id",
        census=key_sample_df,
        rows_per_shard=1,
    )
    assert_same_rows(
        joined_df.collect(), facts.join(dimension, "key", "left").collect()
    )


def test_hot_key_and_null_key_are_distributed_across_all_partitions(facts, dimension):
    joined_df = salted_join(
        facts, dimension, ["key"], spread_by="id", rows_per_shard=20
    )
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    partitions_per_key = dict(partition_counts_df.collect())
    assert partitions_per_key[0] == partitions_per_key[None] == 3
    assert partitions_per_key[1] == 1


def test_weighted_key_counts_determine_which_keys_are_salted(spark, facts, dimension):
    key_counts_df = create_local_dataframe(
        spark, [(0, 1000), (1, 20)], "key long, rows long"
    )
    options = {"census": key_counts_df, "weight": "rows", "rows_per_shard": 20}
    joined_df = salted_join(facts, dimension, ["key"], spread_by="id", **options)
    partition_counts_df = (
        joined_df.select("key", F.spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
    )
    partitions_per_key = dict(partition_counts_df.collect())
    assert (partitions_per_key[0], partitions_per_key[1]) == (3, 1)


def test_paths_per_block_counts_overlapping_ranges(spark):
    path_ranges = [("a", 3, 4), ("a", 3, 31), ("a", 3, 39), ("a", 3, 52), ("b", 53, 60)]
    counts_df = paths_per_block(
        create_local_dataframe(
            spark, path_ranges, "user_id string, first long, last long"
        ),
        10,
    )
    expected_user_a = [
        ("a", block, num_paths) for block, num_paths in enumerate([4, 3, 3, 3, 1, 1])
    ]
    assert_same_rows(counts_df.collect(), [*expected_user_a, ("b", 5, 1), ("b", 6, 1)])


def test_duplicate_rows_are_distributed_across_partitions(spark, dimension):
    duplicates_df = spark.range(3000, numPartitions=30).withColumns(
        {"id": F.lit(7), "key": F.lit(0)}
    )
    joined_df = salted_join(
        materialize(duplicates_df),
        dimension,
        ["key"],
        spread_by="id",
        rows_per_shard=20,
    )
    assert joined_df.count() == 2 * 3000
    assert joined_df.select(F.spark_partition_id()).distinct().count() == 3


def test_salted_join_rejects_full_outer_join(facts, dimension):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, dimension, ["key"], spread_by="id", how="full")
