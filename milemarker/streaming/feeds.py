"""Streaming file sources (feeds): directories that receive Parquet extracts of a table."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from milemarker.sources.schemas import TABLES

FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the files under ``path``, oldest first, using the table's declared schema.

    Each micro-batch reads at most ``files_per_batch`` files.
    """
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        # By default, Spark ignores files more than a week older than the newest file.
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(TABLES[table_name]).options(**options).parquet(path)


def deduplicate_within_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` (default: all) and drop duplicate rows within each Arrow record batch.

    Unlike the batch version, streaming ``dropDuplicates`` does no partial aggregation before the
    shuffle, so a heavily duplicated row would overload one task. Call this first to limit the skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    selected_df = df.select(*columns) if columns else df
    return selected_df.mapInArrow(deduplicate_batches, selected_df.schema)
