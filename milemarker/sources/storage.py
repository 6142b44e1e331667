"""Path, checkpoint and small-file utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milemarker.errors import ConfigurationError


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder on shared storage"
            )
        folder = tempfile.mkdtemp(prefix="milemarker-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for output with no explicit destination."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to shared storage so it runs once and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Like ``materialize``, but use Parquet to get size statistics and column pruning."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(schema or rows.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash that changes when a file at or under ``paths`` is added, removed or rewritten.

    Reads only file metadata, not file contents.
    """
    files_df = spark.read.format("binaryFile").load(list(paths))
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.concat_ws("-", F.count("*"), F.hex(digest))).first()[0]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a SQL query or a journal entry."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path
