"""Experiment assignment and analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from milemarker.operators import bootstrap, experiments, incrementality
from milemarker.operators.frames import cast_decimals_to_double
from milemarker.sources.storage import new_scratch_path, materialize
from milemarker.sources.warehouse import Warehouse


def assign_variants(
    spark: SparkSession, warehouse: str, experiment_id: str = "autumn_journeys"
) -> DataFrame:
    """Assign each owner to an experiment arm that is stable across reruns and as owners are added."""
    return experiments.assign_variants(Warehouse(spark, warehouse).users, experiment_id)


def sample_ratio_mismatch(spark: SparkSession, warehouse: str) -> DataFrame:
    """Test whether any arm's size differs significantly from its planned allocation."""
    return experiments.sample_ratio_mismatch(Warehouse(spark, warehouse).assignments)


def experiment_user_metrics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute outcome metrics for each assigned owner, as input to downstream statistical tests."""
    return cast_decimals_to_double(_user_metrics(Warehouse(spark, warehouse)))


def experiment_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Summarize reach, intent, conversion, revenue, auto-renewal and unsubscribes by arm."""
    user_metrics = _user_metrics(Warehouse(spark, warehouse))
    return cast_decimals_to_double(experiments.experiment_summary(user_metrics))


def experiment_lift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Test the significance of treatment lift over control in 30-day paid conversion."""
    tables = Warehouse(spark, warehouse)
    return experiments.experiment_lift(tables.assignments, tables.orders)


def experiment_segment_lift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the lift within each lifecycle stage, city tier and acquisition channel."""
    tables = Warehouse(spark, warehouse)
    return experiments.experiment_segment_lift(
        tables.assignments, tables.users, tables.orders
    )


def experiment_guardrails(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check whether treatment increases unsubscribes, contact pressure or dealer response time."""
    tables = Warehouse(spark, warehouse)
    return experiments.experiment_guardrails(
        tables.assignments, tables.touchpoints, tables.events, tables.leads
    )


def holdout_incrementality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each arm's incremental effect and cost relative to the holdout baseline."""
    tables = Warehouse(spark, warehouse)
    return incrementality.holdout_incrementality(
        tables.assignments, tables.touchpoints, tables.orders
    )


def time_to_first_purchase(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate each arm's conversion curve, accounting for right-censored follow-up."""
    tables = Warehouse(spark, warehouse)
    return incrementality.time_to_first_purchase(tables.assignments, tables.orders)


def revenue_lift_bootstrap(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write bootstrap samples of revenue lift per owner and return the confidence interval."""
    tables = Warehouse(spark, warehouse)
    histogram = materialize(
        bootstrap.revenue_histogram(tables.assignments, tables.orders)
    )
    target = Warehouse(spark, output or new_scratch_path(spark, "bootstrap"))
    lifts = target.write("resampled_lifts", bootstrap.resampled_lifts(histogram))
    return bootstrap.bootstrap_interval(histogram, lifts)


def _user_metrics(tables: Warehouse) -> DataFrame:
    return experiments.experiment_user_metrics(
        tables.assignments,
        tables.touchpoints,
        tables.events,
        tables.orders,
        tables.subscriptions,
    )
