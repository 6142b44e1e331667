"""Shared result schema for data quality checks.

Each check first produces one row with ``checked_rows`` and ``failed_rows``. ``add_check_status``
then converts those counts into a check result.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import rounded_ratio, total

FAIL_RATE_PLACES = 6


def count_failures(
    df: DataFrame, fail_condition: Column, weight: str | None = None
) -> DataFrame:
    """Count checked and failed rows; ``weight`` names the count column of pre-aggregated input."""
    row_weight = F.lit(1) if weight is None else F.col(weight)
    return df.agg(
        total(row_weight).alias("checked_rows"),
        total(F.when(fail_condition, row_weight)).alias("failed_rows"),
    )


def add_check_status(
    counts: DataFrame, name: str | None = None, tolerance: float = 0.0
) -> DataFrame:
    """Add the fail rate and a status: ``pass`` if it is at most ``tolerance``, else ``warn``."""
    label_cols = [
        column
        for column in counts.columns
        if column not in ("checked_rows", "failed_rows")
    ]
    if name is not None:
        label_cols.insert(0, F.lit(name).alias("check_name"))
    max_failed_rows = F.col("checked_rows") * F.lit(Decimal(str(tolerance)))
    fail_rate = rounded_ratio("failed_rows", "checked_rows", FAIL_RATE_PLACES)
    return counts.select(
        *label_cols,
        F.when(F.col("failed_rows") <= max_failed_rows, "pass")
        .otherwise("warn")
        .alias("check_status"),
        "checked_rows",
        "failed_rows",
        F.coalesce(fail_rate, F.lit(0.0)).alias("fail_rate"),
    )
