"""Data quality rules, applied as aggregate checks and as a row-level quarantine.

Each check counts its input rows as given. The caller decides whether to deduplicate first, using
``prepare_events_for_checks`` and ``prepare_orders_for_checks``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import total
from milemarker.functions.columns import as_indicator, make_struct, explode_structs
from milemarker.functions.predicates import OVER_CONTACTED_THRESHOLD
from milemarker.operators.checks import add_check_status, count_failures
from milemarker.operators.facts import (
    attach,
    filter_dated_touches,
    deduplicate_events,
    deduplicate_orders,
    deduplicate_touches,
    pressure_histogram,
    flag_users,
)
from milemarker.operators.frames import union_all
from milemarker.operators.joins import salted_join
from milemarker.vocabulary import CONTROL, HOLDOUT, TREATMENT

# Maximum fraction of failing rows that a check allows.
TOLERANCE = 0.001
PRESSURE_TOLERANCE = 0.08

# Expected (min, max) percentage of assignments in each experiment arm.
ARM_PERCENT_BOUNDS = {CONTROL: (36, 50), TREATMENT: (36, 50), HOLDOUT: (8, 20)}


def prepare_events_for_checks(events: DataFrame) -> DataFrame:
    """Deduplicate events and select the columns the checks need."""
    return deduplicate_events(events, "user_id", "event_timestamp")


def prepare_orders_for_checks(orders: DataFrame) -> DataFrame:
    """Deduplicate orders and select the columns the checks need."""
    return deduplicate_orders(
        orders,
        "attributed_touchpoint_id",
        "order_timestamp",
        "gross_revenue",
        "unit_cost",
    )


def users_have_vehicle(
    users: DataFrame, vehicles: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count the users who own no vehicle."""
    flagged_users = attach(users, flag_users(vehicles, "owns_vehicle"))
    return add_check_status(
        count_failures(flagged_users, F.col("owns_vehicle").isNull()),
        "users_have_vehicle",
        tolerance,
    )


def event_time_after_registration(
    events: DataFrame, users: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count the events dated before their user registered; events of unknown users pass."""
    daily_events = attach(events.groupBy("user_id", "event_timestamp").count(), users)
    precedes_registration = F.col("event_timestamp") < F.col("register_date")
    return add_check_status(
        count_failures(daily_events, precedes_registration, "count"),
        "event_time_after_registration",
        tolerance,
    )


def orders_have_valid_touchpoint(
    orders: DataFrame, touchpoints: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count the orders whose attributed touchpoint is null, unknown or has no date."""
    counts = count_failures(
        _count_orders_by_touch(orders, touchpoints),
        F.col("touchpoint_time").isNull(),
        "count",
    )
    return add_check_status(counts, "orders_have_valid_touchpoint", tolerance)


def order_time_after_touchpoint(
    orders: DataFrame, touchpoints: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Count the orders dated before their attributed touchpoint."""
    counts = count_failures(
        _count_orders_by_touch(orders, touchpoints), _order_precedes_touch(), "count"
    )
    return add_check_status(counts, "order_time_after_touchpoint", tolerance)


def revenue_non_negative(orders: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Count the orders with a negative revenue or cost."""
    return add_check_status(
        count_failures(orders, has_negative_amount()), "revenue_non_negative", tolerance
    )


def experiment_variant_balance(
    assignments: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Report a single failure if any arm is below its minimum share of assignments.

    That failure is measured against all assignments, so the check passes at the default tolerance
    with 1,000 or more users. Set the tolerance to 0 to get a warning at any sample size.
    """
    min_only_bounds = {
        arm: (min_percent, 100) for arm, (min_percent, _) in ARM_PERCENT_BOUNDS.items()
    }
    counts = assignments.agg(
        F.count("*").alias("checked_rows"),
        as_indicator(arms_out_of_bounds(min_only_bounds) > 0)
        .cast("long")
        .alias("failed_rows"),
    )
    return add_check_status(counts, "experiment_variant_balance", tolerance)


def high_pressure_contact_guardrail(
    touchpoints: DataFrame, tolerance: float = PRESSURE_TOLERANCE
) -> DataFrame:
    """Count the over-contacted users among those with a touchpoint."""
    is_over_contacted = F.col("high_pressure_contacts") >= OVER_CONTACTED_THRESHOLD
    counts = count_failures(pressure_histogram(touchpoints), is_over_contacted, "count")
    return add_check_status(counts, "high_pressure_contact_guardrail", tolerance)


def quality_checks(
    users: DataFrame,
    vehicles: DataFrame,
    assignments: DataFrame,
    touchpoints: DataFrame,
    events: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Run all seven data quality checks, deduplicating redelivered events and orders first."""
    return union_all(
        [
            users_have_vehicle(users, vehicles),
            event_time_after_registration(prepare_events_for_checks(events), users),
            _order_checks(prepare_orders_for_checks(orders), touchpoints),
            experiment_variant_balance(assignments),
            high_pressure_contact_guardrail(touchpoints),
        ]
    )


def order_defects(
    orders: DataFrame, users: DataFrame, products: DataFrame, touchpoints: DataFrame
) -> DataFrame:
    """Deduplicate orders and add their validation failure ``reasons``; null for valid orders."""
    known_products = products.select("product_id", F.lit(True).alias("known_product"))
    known_users = users.select("user_id", F.lit(True).alias("known_user"))
    enriched_orders = deduplicate_orders(
        orders.join(known_products, "product_id", "left")
    )
    for lookup_df in (known_users, _touch_days(touchpoints)):
        join_keys = lookup_df.columns[:1]
        enriched_orders = salted_join(
            enriched_orders,
            lookup_df,
            join_keys,
            spread_by="order_id",
            census=orders,
            large=True,
        )

    has_attributed_touch = F.col("attributed_touchpoint_id").isNotNull()
    failure_conditions = {
        "unknown_user": F.col("known_user").isNull(),
        "unknown_product": F.col("known_product").isNull(),
        "invalid_touch": has_attributed_touch & F.col("touchpoint_time").isNull(),
        "before_touch": _order_precedes_touch(),
        "negative_amount": has_negative_amount(),
    }
    reasons = F.concat_ws(
        ",",
        *(F.when(condition, reason) for reason, condition in failure_conditions.items())
    )
    return enriched_orders.select(
        *orders.columns, F.nullif(reasons, F.lit("")).alias("reasons")
    )


def has_negative_amount() -> Column:
    """Return a predicate matching orders with a negative revenue or cost."""
    return F.least("gross_revenue", "unit_cost") < 0


def arms_out_of_bounds(percent_bounds: Mapping[str, tuple[int, int]]) -> Column:
    """Return an aggregate expression counting the arms whose assignment share is out of bounds."""
    total_count = F.count("*")
    return sum(
        as_indicator(
            ~(F.count_if(F.col("variant") == arm) * 100).between(
                total_count * low, total_count * high
            )
        )
        for arm, (low, high) in percent_bounds.items()
    )


def _order_precedes_touch() -> Column:
    return F.col("order_timestamp") < F.col("touchpoint_time")


def _touch_days(touchpoints: DataFrame) -> DataFrame:
    touches = deduplicate_touches(filter_dated_touches(touchpoints), "touchpoint_time")
    return touches.withColumnRenamed("touchpoint_id", "attributed_touchpoint_id")


def _order_checks(orders: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Run the three order checks with a shared join and aggregation."""
    failure_conditions = {
        "orders_have_valid_touchpoint": F.col("touchpoint_time").isNull(),
        "order_time_after_touchpoint": _order_precedes_touch(),
        "revenue_non_negative": F.col("negative"),
    }
    check_counts = explode_structs(
        make_struct(
            check_name=F.lit(name),
            checked_rows=total("count"),
            failed_rows=total(F.when(condition, F.col("count"))),
        )
        for name, condition in failure_conditions.items()
    )
    order_counts = _count_orders_by_touch(
        orders, touchpoints, has_negative_amount().alias("negative")
    )
    return add_check_status(order_counts.select(check_counts), tolerance=TOLERANCE)


def _count_orders_by_touch(
    orders: DataFrame, touchpoints: DataFrame, *group_cols: Column
) -> DataFrame:
    """Count orders per attributed touchpoint and order date, then join the touchpoint's date."""
    order_counts = orders.groupBy(
        "attributed_touchpoint_id", "order_timestamp", *group_cols
    ).count()
    return order_counts.join(
        _touch_days(touchpoints), "attributed_touchpoint_id", "left"
    )
