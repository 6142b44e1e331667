"""Tests for bounded sampling and scratch storage of intermediate tables."""

from pyspark.sql import functions as F

from milemarker.concurrency import map_concurrently
from milemarker.llm.tables import ScratchStorage, bounded_sample


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    def collect_sample(num_rows: int, num_partitions: int) -> list:
        df = spark.range(num_rows, numPartitions=num_partitions)
        return bounded_sample(df, F.xxhash64("id"), 50).collect()

    assert len(collect_sample(30, 2)) == 30
    assert len(
        capped_sample := collect_sample(9000, 2)
    ) == 50 and capped_sample == collect_sample(9000, 7)


def test_concurrent_stores_restore_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    map_concurrently(
        spark,
        ScratchStorage(spark, "test").store,
        [spark.range(10**n) for n in range(6)],
    )
    assert spark.conf.get(config_key) == original_value
