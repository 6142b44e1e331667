"""Data quality gate that a delivery must pass before it is published.

Unlike the routine quality checks, it has zero tolerance and counts raw rows as delivered.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarker.operators import integrity, quality
from milemarker.operators.checks import count_failures
from milemarker.operators.frames import union_all

GATED_TABLES = (
    "app_users",
    "vehicles",
    "experiment_assignments",
    "touchpoints",
    "app_events",
    "app_orders",
)

# Minimum row counts for a complete delivery; there is no upper bound.
VOLUME_BOUNDS = {
    "touchpoints": (501, None),
    "app_events": (3001, None),
    "app_orders": (81, None),
}


def acceptance_gate(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate ``GATED_TABLES``, returning ``violations`` and ``passed`` for each ``rule``."""
    users, vehicles, assignments, touchpoints, events, orders = map(
        tables.get, GATED_TABLES
    )
    has_negative_value = quality.has_negative_amount() | (F.col("gross_margin") < 0)
    out_of_bounds_arms = quality.arms_out_of_bounds(quality.ARM_PERCENT_BOUNDS)
    counts_by_rule = {
        "unique_user_id": integrity.unique_key(users, ["user_id"]),
        "unique_vehicle_owner": integrity.unique_key(vehicles, ["user_id"]),
        "event_user_known": integrity.known_parent(events, "user_id", users),
        "touch_user_known": integrity.known_parent(touchpoints, "user_id", users),
        "order_user_known": integrity.known_parent(orders, "user_id", users),
        "order_touch_known": integrity.known_parent(
            orders, "attributed_touchpoint_id", touchpoints
        ),
        "event_after_registration": quality.event_time_after_registration(
            events, users
        ),
        "order_after_touch": quality.order_time_after_touchpoint(orders, touchpoints),
        "money_non_negative": count_failures(orders, has_negative_value),
        "variant_shares": assignments.agg(out_of_bounds_arms.alias("failed_rows")),
        "minimum_volume": integrity.row_count_bounds(tables, VOLUME_BOUNDS),
    }
    rule_results = union_all(
        counts.agg(F.lit(rule).alias("rule"), F.sum("failed_rows").alias("violations"))
        for rule, counts in counts_by_rule.items()
    )
    return rule_results.withColumn("passed", F.col("violations") == 0)
