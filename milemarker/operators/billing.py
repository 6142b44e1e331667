"""Reconcile paid subscription orders with the billing periods they started."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.columns import case_when, make_struct
from milemarker.operators.facts import latest, paid_orders
from milemarker.operators.frames import union_all
from milemarker.operators.joins import salted_join
from milemarker.operators.ranking import add_row_position

BILLING_LAG_DAYS = 14

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def billing_reconciliation(
    orders: DataFrame,
    products: DataFrame,
    subscriptions: DataFrame,
    max_lag_days: int = BILLING_LAG_DAYS,
) -> DataFrame:
    """Return each paid subscription order with its billing period, if any, and ``match_status``.

    Orders are matched FIFO by date and id. Each gets the earliest unmatched period for the same
    user and product that starts within ``max_lag_days`` after it. An unmatched order is ``pending``
    until the billing data reaches the end of that window, and ``missing`` afterwards.

    Orders and periods are assigned row numbers and matched as daily ranges, so the sequential
    step is bounded by the number of days regardless of how many orders a fleet places.
    """
    subscription_orders = orders.join(
        products.filter("subscription_months > 0"), "product_id", "left_semi"
    )
    order_day_keys = [*_USER_PRODUCT_KEYS, "order_timestamp"]
    ranked_orders = add_row_position(
        paid_orders(subscription_orders, "product_id"), [*order_day_keys, "order_id"]
    )
    period_sort_keys = [*_USER_PRODUCT_KEYS, "start_date", "subscription_id"]
    ranked_periods = add_row_position(
        subscriptions.select(*period_sort_keys), period_sort_keys
    )

    allocated = salted_join(
        ranked_orders,
        _allocate_periods_by_day(ranked_orders, ranked_periods, max_lag_days),
        order_day_keys,
        spread_by="order_id",
    )
    period_position = F.col("start") + F.col("position") - F.col("first_order")
    matched = salted_join(
        allocated.withColumn(
            "period", F.when(period_position < F.col("stop"), period_position)
        ),
        ranked_periods.select(
            F.col("position").alias("period"), "subscription_id", "start_date"
        ),
        ["period"],
        spread_by="order_id",
    )
    status = case_when(
        [
            (F.col("subscription_id").isNotNull(), "matched"),
            (
                F.datediff(latest(subscriptions, "start_date"), "order_timestamp")
                < max_lag_days,
                "pending",
            ),
        ],
        default="missing",
    )
    return matched.select(
        "order_id",
        *_USER_PRODUCT_KEYS,
        "gross_revenue",
        "subscription_id",
        F.datediff("start_date", "order_timestamp").alias("lag_days"),
        status.alias("match_status"),
    )


def _allocate_periods_by_day(
    ranked_orders: DataFrame, ranked_periods: DataFrame, max_lag_days: int
) -> DataFrame:
    """Allocate a ``[start, stop)`` range of period positions per user, product and order day."""
    daily_orders = ranked_orders.groupBy(*_USER_PRODUCT_KEYS, "order_timestamp").agg(
        F.min("position").alias("first_order"), F.count("*").alias("orders")
    )
    daily_periods = ranked_periods.groupBy(
        *_USER_PRODUCT_KEYS, F.col("start_date").alias("order_timestamp")
    ).agg(F.min("position").alias("earliest"), F.max("position").alias("last"))
    window = Window.partitionBy(*_USER_PRODUCT_KEYS).orderBy(
        F.unix_date("order_timestamp")
    )
    window = window.rangeBetween(0, max_lag_days)
    eligible_bounds = {
        "earliest": F.min("earliest").over(window),
        "last": F.max("last").over(window),
    }
    candidate_ranges = (
        union_all([daily_orders, daily_periods]).withColumns(eligible_bounds).dropna()
    )

    def allocate_day(acc: Column, day: Column) -> Column:
        start = F.greatest(day.earliest, F.try_element_at(acc, F.lit(-1)).stop)
        stop = F.least(start + day.orders, day.last + 1)
        return F.array_append(acc, _allocation_struct(day, start, stop))

    day_struct = F.struct(
        "order_timestamp", "first_order", "orders", "earliest", "last"
    )
    empty_allocations = F.array().cast(
        "array<struct<order_timestamp: date, first_order: long, start: long, stop: long>>"
    )
    return (
        candidate_ranges.groupBy(*_USER_PRODUCT_KEYS)
        .agg(F.sort_array(F.collect_list(day_struct)).alias("days"))
        .select(
            *_USER_PRODUCT_KEYS,
            F.inline(F.aggregate("days", empty_allocations, allocate_day)),
        )
    )


def _allocation_struct(day: Column, start: Column, stop: Column) -> Column:
    return make_struct(
        order_timestamp=day.order_timestamp,
        first_order=day.first_order,
        start=start,
        stop=stop,
    )
