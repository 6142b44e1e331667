"""Delete the rows of erased accounts and null out foreign keys that reference those rows.

An account is erased when its id is absent from the users table. The erased user ids and the keys
of their rows are small relative to the tables, so they are materialized and sized first. The tables
are then processed without a shuffle, unless one of those key sets is too large to broadcast.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import total
from milemarker.functions.columns import as_indicator
from milemarker.operators.joins import (
    estimate_table_bytes,
    never_broadcast,
    size_aware_join,
)
from milemarker.sources.schemas import TABLES, get_key_column
from milemarker.sources.storage import materialize_as_parquet

# Foreign key column -> referenced table. Does not apply where the column is the primary key.
LINK_TARGETS = {
    "vehicle_id": "vehicles",
    "touchpoint_id": "touchpoints",
    "attributed_touchpoint_id": "touchpoints",
    "converted_order_id": "app_orders",
}


def get_link_columns(table: str) -> dict[str, str]:
    """Map each of the table's foreign key columns to the table it references."""
    return {
        name: LINK_TARGETS[name]
        for name in TABLES[table].names[1:]
        if name in LINK_TARGETS
    }


def find_erased_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the distinct user ids missing from ``users``, ignoring null (signed-out) ids."""
    user_ids = df.select("user_id").dropna().distinct()
    return user_ids.join(never_broadcast(users), "user_id", "left_anti")


def find_keys_to_erase(table: str, df: DataFrame, users: DataFrame) -> DataFrame:
    """Return the primary keys of the table's rows that belong to erased accounts."""
    flagged_df = _flag_matches(df, "user_id", find_erased_users(df, users), census=df)
    return (
        flagged_df.filter(_is_flagged("user_id"))
        .select(get_key_column(table))
        .distinct()
    )


def add_erasure_flags(
    df: DataFrame, users: DataFrame, keys_to_erase: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag rows of erased accounts, and foreign keys listed in ``keys_to_erase`` (by column)."""
    flagged_df = df
    for column, keys_df in {
        "user_id": find_erased_users(df, users),
        **keys_to_erase,
    }.items():
        flagged_df = _flag_matches(flagged_df, column, keys_df, census=df)
    return flagged_df


def erasure_counts(table: str, flagged_df: DataFrame) -> DataFrame:
    """Count the users, rows and foreign key values that ``purge_erased_rows`` removes.

    The result is a single row that contains no user identifiers.
    """
    is_erased = _is_flagged("user_id")
    cleared_links = sum(
        (
            as_indicator(~is_erased & _is_flagged(link))
            for link in get_link_columns(table)
        ),
        F.lit(0),
    )
    return flagged_df.agg(
        F.count_distinct(F.when(is_erased, F.col("user_id"))).alias("erased_users"),
        F.count_if(is_erased).alias("deleted_rows"),
        total(cleared_links).alias("cleared_links"),
    )


def purge_erased_rows(table: str, flagged_df: DataFrame) -> DataFrame:
    """Drop the rows of erased accounts and null out foreign keys that reference deleted rows.

    Foreign keys that were already orphaned are left unchanged.
    """
    link_columns = get_link_columns(table)
    cleared_links = {
        link: F.when(~_is_flagged(link), F.col(link)) for link in link_columns
    }
    flag_columns = map(_flag_column_name, ["user_id", *link_columns])
    return (
        flagged_df.filter(~_is_flagged("user_id"))
        .withColumns(cleared_links)
        .drop(*flag_columns)
    )


def remaining_counts(table: str, df: DataFrame) -> DataFrame:
    """Return a single row with the table's row count and non-null foreign key count."""
    link_count = sum(
        (F.count(link) for link in get_link_columns(table)), F.lit(0).cast("long")
    )
    return df.agg(
        F.count("*").alias("remaining_rows"), link_count.alias("remaining_links")
    )


def _flag_matches(
    df: DataFrame, column: str, keys_df: DataFrame, census: DataFrame
) -> DataFrame:
    materialized_keys = materialize_as_parquet(keys_df.toDF(column))
    (size_bytes,) = materialized_keys.agg(estimate_table_bytes(column)).first()
    flags_df = materialized_keys.withColumn(_flag_column_name(column), F.lit(True))
    return size_aware_join(
        df, flags_df, [column], size_bytes, spread_by=df.columns[0], census=census
    )


def _flag_column_name(column: str) -> str:
    return f"_erased_{column}"


def _is_flagged(column: str) -> Column:
    return F.col(_flag_column_name(column)).isNotNull()
