"""Helpers for creating, combining and formatting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_summaries(dfs: Iterable[DataFrame], on: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that have different columns and at most one row each per ``on`` key."""
    unioned_df = union_all(dfs)
    aggregates = [
        F.max(name).alias(name) for name in unioned_df.columns if name not in on
    ]
    return unioned_df.groupBy(*on).agg(*aggregates)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, for consumers that do no further arithmetic."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model weights.

    The rows are serialized with Arrow, so reading the DataFrame needs no Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )
