"""Upserts and deletes on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milemarker.sources import storage

_PARTITION_PREFIX = "merge_number="


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each merge writes only its changed rows to a numbered partition, and reads keep the latest
    row per key. Every ``snapshot_every``-th merge writes a full snapshot instead, which bounds
    how much a read scans. Partitions older than the latest snapshot are never read again and
    may be expired by the storage retention policy.

    A partition becomes visible only once Spark has committed it, so an interrupted merge has no
    effect. Merges are idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    snapshot_every: int = 16

    def has_been_written(self) -> bool:
        """Return whether any merge has been committed."""
        return self._committed_merges() > 0

    def read(self) -> DataFrame:
        """Read the current rows. Empty until the first merge."""
        return self._newest(self._changes(self._committed_merges()))

    def merge(self, df: DataFrame, delete_when: Column | None = None) -> None:
        """Upsert ``df`` (one row per key), deleting the keys of rows that match ``delete_when``."""
        merge_number = self._committed_merges()
        is_deleted = F.lit(False) if delete_when is None else delete_when
        changes_df = df.select(*self._columns(), is_deleted.alias("deleted"))
        if merge_number > 0 and merge_number % self.snapshot_every == 0:
            incoming_df = changes_df.withColumn("merge_number", F.lit(merge_number))
            snapshot_df = self._newest(
                self._changes(merge_number).unionByName(incoming_df)
            )
            changes_df = snapshot_df.withColumn("deleted", F.lit(False))
        writer = changes_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self._folder(merge_number), mode="overwrite")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folder(self, merge_number: int) -> str:
        return storage.join_path(self.path, f"{_PARTITION_PREFIX}{merge_number}")

    def _committed_merges(self) -> int:
        names = storage.list_folder(self.spark, self.path)
        merge_numbers = [
            int(name.removeprefix(_PARTITION_PREFIX))
            for name in names
            if name.startswith(_PARTITION_PREFIX)
        ]
        last_merge = max(merge_numbers, default=0)
        is_committed = storage.exists(
            self.spark, storage.join_path(self._folder(last_merge), "_SUCCESS")
        )
        return last_merge + 1 if is_committed else last_merge

    def _changes(self, merge_count: int) -> DataFrame:
        """Read the latest snapshot and subsequent changes from the first ``merge_count`` merges."""
        snapshot_number = (
            max(merge_count - 1, 0) // self.snapshot_every * self.snapshot_every
        )
        reader = self.spark.read.schema(
            f"{self.schema}, deleted boolean, merge_number int"
        )
        if merge_count:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._folder, range(snapshot_number, merge_count)))

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        row_struct = F.struct(*self._columns(), "deleted")
        latest_df = changes_df.groupBy(*self.key).agg(
            F.max_by(row_struct, "merge_number").alias("row")
        )
        return latest_df.select("row.*").filter(~F.col("deleted")).drop("deleted")
