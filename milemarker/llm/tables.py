"""Helpers for reading a corpus, building row keys and materializing intermediate tables."""

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.sources import storage

ROW_KEY_SCHEMA = "row_key struct<doc_id: long, text_hash: long>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = threading.Lock()
_saved_settings: dict[SparkSession, list[str]] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(storage.join_path(folder, f"{name}.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(docs["text"], F.lit("")).alias("text")


def valid_utf8_text(docs: DataFrame) -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(text_or_empty(docs)).alias("text")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(docs["doc_id"].cast("long"), text_or_empty(docs))


def row_key(docs: DataFrame) -> Column:
    """Return a join key that identifies a document even if its id is null or not unique."""
    doc_id = docs["doc_id"].cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty(docs)).alias("text_hash")).alias(
        "row_key"
    )


def bounded_sample(df: DataFrame, sample_hash: Column, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by ``sample_hash``.

    The input is first filtered to about twice that size. Otherwise, every task would send up to
    ``max_rows`` rows to the global limit.
    """
    modulus = max(df.count() // (2 * max_rows), 1)
    return (
        df.filter(F.pmod(sample_hash, modulus) == 0)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. The last concurrent caller to exit restores the original value."""
    with _cleanup_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())


class ScratchStorage:
    """Manages a job's intermediate tables in a new folder on shared storage.

    Storing a table truncates its lineage, so losing an executor only reruns its active tasks, and
    makes any task-generated ids stable. The upstream shuffle files are never read again, so Spark
    is configured to delete them immediately.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = storage.new_scratch_path(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = storage.join_path(self._folder, uuid.uuid4().hex)
        with _shuffle_cleanup_enabled(self._spark):
            df.write.parquet(path, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def store_bucketed(self, df: DataFrame, num_buckets: int, key: str) -> DataFrame:
        """Like ``store``, but bucket by ``key`` so that grouping on it needs no shuffle."""
        table_name = f"scratch_{uuid.uuid4().hex}"
        path = storage.join_path(self._folder, table_name)
        with _shuffle_cleanup_enabled(self._spark):
            writer = df.write.bucketBy(num_buckets, key)
            writer.saveAsTable(table_name, "parquet", path=path, compression="zstd")
        table = self._spark.table(table_name)
        # The DataFrame retains the bucket spec, and dropping an external table keeps its files.
        self._spark.sql(f"DROP TABLE {table_name}")
        self._paths[table] = path
        return table

    def discard(self, table: DataFrame) -> None:
        """Delete a table stored by this instance. It must not be read afterwards."""
        file_system, hadoop_path = storage.resolve_hadoop_path(
            self._spark, self._paths.pop(table)
        )
        file_system.delete(hadoop_path, True)

    def keep_only(self, *tables_to_keep: DataFrame) -> None:
        """Delete all stored tables except the given ones."""
        for table in self._paths.keys() - set(tables_to_keep):
            self.discard(table)
