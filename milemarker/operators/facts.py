"""Deduplication of redelivered rows in the three fact tables, and per-user aggregations.

Filter before calling a ``deduplicate_*`` function, and pass the columns needed besides the id; if
none are passed, all are kept. Duplicates are exact copies, so a hash aggregation on those columns
removes them, whereas picking one row per id would sort the table on both sides of the shuffle.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.predicates import (
    is_delivered,
    is_event,
    is_high_pressure,
    is_paid,
)
from milemarker.operators.joins import never_broadcast


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Remove duplicate events."""
    return _deduplicate(events, "event_id", columns)


def deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Remove duplicate orders."""
    return _deduplicate(orders, "order_id", columns)


def deduplicate_touches(touchpoints: DataFrame, *columns: str) -> DataFrame:
    """Remove duplicate touchpoints."""
    return _deduplicate(touchpoints, "touchpoint_id", columns)


def paid_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated paid orders with their user, date, revenue and any extra ``columns``."""
    paid_df = orders.filter(is_paid())
    return deduplicate_orders(
        paid_df, "user_id", "order_timestamp", "gross_revenue", *columns
    )


def daily_paid_orders(orders: DataFrame) -> DataFrame:
    """Count paid ``orders`` and sum their ``gross_revenue`` per user and ``day``."""
    return (
        paid_orders(orders)
        .groupBy("user_id", F.col("order_timestamp").alias("day"))
        .agg(
            F.count("*").alias("orders"), F.sum("gross_revenue").alias("gross_revenue")
        )
    )


def filter_dated_touches(touchpoints: DataFrame) -> DataFrame:
    """Keep touchpoints with a non-null ``touchpoint_time``."""
    return touchpoints.filter(F.col("touchpoint_time").isNotNull())


def filter_attributable_touches(touchpoints: DataFrame) -> DataFrame:
    """Keep touchpoints eligible for attribution: those delivered on a known date."""
    return filter_dated_touches(touchpoints).filter(is_delivered())


def high_pressure_contacts() -> Column:
    """Return an aggregate expression that counts distinct high-pressure touchpoints."""
    high_pressure_id = F.when(is_high_pressure(), F.col("touchpoint_id"))
    return F.count_distinct(high_pressure_id).alias("high_pressure_contacts")


def pressure_histogram(touchpoints: DataFrame, *group_columns: Column) -> DataFrame:
    """Return the ``count`` of contacted users per group and number of ``high_pressure_contacts``.

    Metrics built on this exact plan reuse its shuffles when they run in the same query.
    """
    per_user = touchpoints.groupBy(*group_columns, "user_id").agg(
        high_pressure_contacts()
    )
    return per_user.groupBy(*per_user.drop("user_id").columns).count()


def flag_users(df: DataFrame, flag_column: str) -> DataFrame:
    """Return one row per distinct user in ``df``, with ``flag_column`` set to 1."""
    return df.select("user_id").distinct().withColumn(flag_column, F.lit(1))


def collect_days_per_user(
    df: DataFrame, date_column: str, output_column: str
) -> DataFrame:
    """Collect each user's distinct dates. The sets stay small, with at most one entry per day."""
    return df.groupBy("user_id").agg(F.collect_set(date_column).alias(output_column))


def collect_event_days(events: DataFrame, **event_names: str) -> DataFrame:
    """Collect each user's distinct event dates, with one column per ``column=event_name`` pair."""
    day_sets = [
        F.collect_set(F.when(is_event(name), F.col("event_timestamp"))).alias(column)
        for column, name in event_names.items()
    ]
    return (
        events.filter(is_event(*event_names.values())).groupBy("user_id").agg(*day_sets)
    )


def attach(users: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Left join summaries that have one row per user; all the joins share one partitioning."""
    hinted_dfs = map(never_broadcast, summaries)
    return reduce(
        lambda left, right: left.join(right, "user_id", "left"), hinted_dfs, users
    )


def latest(df: DataFrame, date_column: str) -> Column:
    """Return the maximum of a date column as a scalar subquery."""
    return df.agg(F.max(date_column)).scalar()


def _deduplicate(df: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    return (df.select(key, *columns) if columns else df).distinct()
