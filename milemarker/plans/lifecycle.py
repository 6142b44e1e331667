"""Activation, funnel and retention jobs."""

from pyspark.sql import DataFrame, SparkSession

from milemarker.operators import activity, funnel, retention, stages
from milemarker.sources.storage import new_scratch_path
from milemarker.sources.warehouse import Warehouse
from milemarker.vocabulary import ACTIVE_EVENTS


def lifecycle_flags(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each owner's seven lifecycle milestone flags, for drill-down and audience building."""
    return _lifecycle_flags(Warehouse(spark, warehouse)).select(
        "user_id", *funnel.MILESTONES
    )


def lifecycle_stage_history(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write each owner's lifecycle stage history, since accounts store only the latest stage."""
    tables = Warehouse(spark, warehouse)
    history = stages.stage_history(
        tables.users, tables.vehicles, tables.subscriptions, tables.events
    )
    target = Warehouse(spark, output or new_scratch_path(spark, "stages"))
    return target.write("lifecycle_stage_history", history)


def lifecycle_funnel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the owners who reach each funnel stage, from registration to renewal."""
    return funnel.lifecycle_funnel(_lifecycle_flags(Warehouse(spark, warehouse)))


def funnel_by_segment(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate the funnel by cohort, acquisition channel and city tier, with all subtotals."""
    return funnel.funnel_by_segment(_lifecycle_flags(Warehouse(spark, warehouse)))


def ordered_funnel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count owners who complete the funnel steps in chronological order, with step durations."""
    tables = Warehouse(spark, warehouse)
    return funnel.ordered_funnel(
        tables.users, tables.events, tables.touchpoints, tables.orders
    )


def service_active_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the share of owners using a service within 30 days of signup (north star metric)."""
    tables = Warehouse(spark, warehouse)
    return activity.service_active_rate(tables.users, tables.events)


def rolling_active_users(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute rolling DAU, WAU and MAU for each day, with new and returning owner counts."""
    tables = Warehouse(spark, warehouse)
    return activity.rolling_active_users(tables.users, tables.events)


def events_in_window(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the activity events in each owner's first 30 days, the input to retention metrics."""
    tables = Warehouse(spark, warehouse)
    return activity.events_in_window(
        tables.events,
        tables.users,
        "register_date",
        ACTIVE_EVENTS,
        0,
        activity.ACTIVATION_DAYS,
    )


def sequence_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign consecutive sequence numbers to events, ordered by user and date."""
    return activity.sequence_events(Warehouse(spark, warehouse).events)


def cohort_sizes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count owners by registration month."""
    return retention.cohort_sizes(Warehouse(spark, warehouse).users)


def cohort_retention(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute weekly retention for the first four weeks of each monthly cohort."""
    tables = Warehouse(spark, warehouse)
    return retention.cohort_retention(tables.users, tables.events)


def mean_retention(spark: SparkSession, warehouse: str) -> DataFrame:
    """Average each week's retention across cohorts."""
    return retention.mean_retention(cohort_retention(spark, warehouse))


def retention_matrix(spark: SparkSession, warehouse: str) -> DataFrame:
    """Pivot retention into a cohort-by-week matrix for a heat map."""
    return retention.retention_matrix(cohort_retention(spark, warehouse))


def _lifecycle_flags(tables: Warehouse) -> DataFrame:
    return funnel.lifecycle_flags(
        tables.users,
        tables.events,
        tables.touchpoints,
        tables.orders,
        tables.subscriptions,
    )
