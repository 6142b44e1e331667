"""Base class for streaming jobs: checkpoints, triggers and idempotent sinks."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milemarker.sources.keyed_table import KeyedTable
from milemarker.sources.storage import join_path
from milemarker.streaming.feeds import deduplicate_within_partitions

# Defaults; values set on the session take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in the ``output`` directory.

    With a trigger ``interval`` such as ``"5 minutes"``, it runs until stopped. Without one, it
    processes the available data and exits, which suits scheduled runs.

    ``state_partitions`` defaults to the session's shuffle partition count and cannot change after
    the first run, so choose it based on the expected eventual state size.

    Deduplication state never expires, so duplicates are dropped no matter how late they arrive.
    """

    spark: SparkSession
    output: str
    interval: str | None = None
    state_partitions: int | None = None

    # Input tables of ``start``, in order: streaming (``feeds``) first, then static (``fixed``).
    feeds: ClassVar[tuple[str, ...]]
    fixed: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def start(self, *inputs: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, or resume them from their checkpoints."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's currently stored output."""

    def run(self, *inputs: DataFrame) -> None:
        """Start the job and await termination; if one query fails, stop the others and raise."""
        active_queries = self.start(*inputs)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def _path(self, name: str) -> str:
        return join_path(self.output, name)

    def _keyed_table(
        self, name: str, schema: str, key_columns: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self._path(name), schema, key_columns)

    def _first_copies(self, df: DataFrame, *key_columns: str) -> DataFrame:
        """Deduplicate the stream on ``key_columns`` (default: all columns)."""
        return deduplicate_within_partitions(df).dropDuplicates(
            list(key_columns or df.columns)
        )

    def _append(self, df: DataFrame, name: str) -> StreamingQuery:
        """Append the stream to a Parquet table, exactly once thanks to the file sink's log."""
        writer = df.writeStream.format("parquet").option("path", self._path(name))
        return self._launch(writer, name)

    def _upsert(
        self, aggregated_df: DataFrame, table: KeyedTable, name: str
    ) -> StreamingQuery:
        """Upsert each micro-batch's updated rows from a streaming aggregation into the table."""
        writer = aggregated_df.writeStream.outputMode("update")
        return self._launch(
            writer.foreachBatch(lambda batch_df, _: table.merge(batch_df)), name
        )

    def _for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None], name: str
    ) -> StreamingQuery:
        """Call an idempotent handler with each micro-batch's new or updated rows and batch ID.

        The batch is materialized to Parquet first, so streaming state is updated only once even if
        the handler rereads the rows, and Spark has size statistics for joins with large tables.
        """
        path = join_path(self.output, "current_batch", name)

        def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.write.parquet(path, mode="overwrite")
            handler(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)

        return self._launch(
            df.writeStream.outputMode("update").foreachBatch(materialize_and_handle),
            name,
        )

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = join_path(self.output, "checkpoints", name)
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_CONF.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with _temporary_conf(self.spark, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings so that a query can copy them at startup."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
