"""Incrementality over the holdout baseline, and time to conversion, per experiment arm."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import safe_divide, total
from milemarker.functions.dates import first_on_or_after
from milemarker.functions.predicates import is_paid
from milemarker.operators.experiments import sums_after_assignment
from milemarker.operators.facts import (
    attach,
    filter_dated_touches,
    collect_days_per_user,
    deduplicate_touches,
    latest,
    paid_orders,
)
from milemarker.vocabulary import HOLDOUT


def holdout_incrementality(
    assignments: DataFrame, touchpoints: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute incremental buyers, revenue, margin and cost over a holdout scaled to each arm."""
    sales = paid_orders(orders, "gross_margin")
    purchases = sums_after_assignment(
        assignments, sales, "order_timestamp", ["gross_revenue", "gross_margin"]
    )
    touches = deduplicate_touches(
        filter_dated_touches(touchpoints),
        "user_id",
        "touchpoint_time",
        "touchpoint_cost",
    )
    contact_costs = sums_after_assignment(
        assignments, touches, "touchpoint_time", ["touchpoint_cost"]
    )
    arm_totals = (
        attach(assignments, purchases, contact_costs)
        .groupBy("variant")
        .agg(
            F.count("*").alias("assigned_users"),
            F.count("gross_revenue").alias("buyers"),
            total("gross_revenue").alias("revenue"),
            total("gross_margin").alias("margin"),
            total("touchpoint_cost").alias("cost"),
        )
    )
    incremental_totals = arm_totals.select(
        "variant",
        "assigned_users",
        *(_incremental_total(name) for name in ("buyers", "revenue", "margin", "cost")),
    )
    cost = F.col("incremental_cost")
    roi = F.when(cost > 0, safe_divide(F.col("incremental_revenue") - cost, cost))
    return incremental_totals.filter(F.col("variant") != HOLDOUT).withColumn(
        "incremental_roi", roi
    )


def time_to_first_purchase(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier conversion curves per arm.

    Users who have not purchased by the latest order date are right-censored at that date, rather
    than treated as never converting.
    """
    paid_days = collect_days_per_user(
        orders.filter(is_paid()), "order_timestamp", "paid_days"
    )
    observed_users = (
        attach(assignments, paid_days)
        .withColumn("last_day", latest(orders, "order_timestamp"))
        .filter(F.col("assigned_at") <= F.col("last_day"))
        .withColumn("bought_on", first_on_or_after("paid_days", "assigned_at"))
    )
    duration = F.datediff(F.coalesce("bought_on", "last_day"), "assigned_at")
    daily_outcomes = observed_users.groupBy(
        "variant", duration.alias("days_since_assignment")
    ).agg(
        F.count("bought_on").alias("converted"),
        F.count_if(F.col("bought_on").isNull()).alias("censored"),
    )
    arm_window = Window.partitionBy("variant")
    at_risk = F.sum(F.col("converted") + F.col("censored")).over(
        arm_window.orderBy(F.desc("days_since_assignment"))
    )
    survival_table = daily_outcomes.select(
        "variant",
        "days_since_assignment",
        at_risk.alias("at_risk"),
        "converted",
        "censored",
    )
    survival = F.product(1 - safe_divide("converted", "at_risk")).over(
        arm_window.orderBy("days_since_assignment")
    )
    return survival_table.withColumn("cumulative_conversion", 1 - survival)


def _incremental_total(metric: str) -> Column:
    """Return an arm's total minus its user count times the holdout mean. Expects one row per arm.

    The division comes last, so an increment of exactly 0 is not affected by floating-point error.
    """

    def get_holdout_value(name: str) -> Column:
        return F.max(F.when(F.col("variant") == HOLDOUT, F.col(name))).over(
            Window.partitionBy()
        )

    arm_users = F.col("assigned_users").cast("decimal(19,0)")
    holdout_users = get_holdout_value("assigned_users").cast("decimal(19,0)")
    scaled_increment = (
        F.col(metric) * holdout_users - get_holdout_value(metric) * arm_users
    )
    return safe_divide(scaled_increment, holdout_users).alias(f"incremental_{metric}")
