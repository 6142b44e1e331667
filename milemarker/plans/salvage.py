"""Recover the valid records from a malformed CSV delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from milemarker.operators.frames import union_all
from milemarker.sources.csv_parsing import LOADED, POSITION
from milemarker.sources.delivery import parse_csv_tables
from milemarker.sources.schemas import SOURCE_TABLES
from milemarker.sources.warehouse import Warehouse

QUARANTINE_FOLDER = "csv_quarantine"


def salvage_csv_delivery(
    spark: SparkSession,
    source: str,
    output: str,
    tables: Sequence[str] | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Load the valid records of a malformed CSV delivery and quarantine the invalid ones.

    Each of ``tables`` (all by default) is overwritten in ``output`` with its valid records, with
    their declared types and source position. Invalid records overwrite the ``csv_quarantine``
    table, with their position, status, error and raw text. A missing file or an incorrect header
    still fails the job before anything is written.

    Returns one audit row per stored record: its record number, starting line number, first field
    as ``row_id``, ``status`` and, if it was loaded, the total length of its string columns.
    """
    parsed_tables = parse_csv_tables(
        spark, source, tables or SOURCE_TABLES, range_bytes
    )
    is_valid = F.col("status") == LOADED
    valid_tables = {
        name: df.filter(is_valid).select("values.*", *POSITION)
        for name, df in parsed_tables.items()
    }
    quarantine_df = union_all(
        df.filter(~is_valid).select(F.lit(name).alias("table_name"), "*").drop("values")
        for name, df in parsed_tables.items()
    )
    target = Warehouse(spark, output)
    target.replace({**valid_tables, QUARANTINE_FOLDER: quarantine_df})

    loaded_dfs = (
        target.read_stored(name).withColumns(_loaded_row_audit_columns(name))
        for name in valid_tables
    )
    audit_columns = (
        "table_name",
        "record_number",
        "line_number",
        "row_id",
        "status",
        "text_chars",
    )
    rejected_df = target.read_stored(QUARANTINE_FOLDER).withColumn(
        "text_chars", F.lit(None).cast("long")
    )
    return union_all(df.select(*audit_columns) for df in (*loaded_dfs, rejected_df))


def _loaded_row_audit_columns(name: str) -> dict[str, Column]:
    schema = SOURCE_TABLES[name]
    string_columns = [field.name for field in schema if field.dataType == StringType()]
    return {
        "table_name": F.lit(name),
        "row_id": F.col(schema.names[0]),
        "status": F.lit(LOADED),
        "text_chars": F.length(F.concat_ws("", *string_columns)).cast("long"),
    }
