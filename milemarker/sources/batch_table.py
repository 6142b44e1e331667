"""Exactly-once appends to plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milemarker.sources import storage


@dataclass(frozen=True)
class BatchTable:
    """An append-only table partitioned by batch ID.

    Writes are idempotent: replaying a batch overwrites its partition instead of adding duplicates.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to its partition."""
        writer = df.select(*self.schema.names).write.partitionBy(*self.partition_by)
        writer.parquet(
            storage.join_path(self.path, f"batch={batch_id}"), mode="overwrite"
        )

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those before ``before_batch``. Empty until the first write."""
        paths = [self.path] if storage.exists(self.spark, self.path) else []
        schema_with_batch = StructType([*self.schema]).add("batch", "long")
        df = self.spark.read.schema(schema_with_batch).parquet(*paths)
        if before_batch is not None:
            df = df.filter(F.col("batch") < before_batch)
        return df.select(*self.schema.names)
