"""Subscription terms, renewal rates and daily subscriber counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import safe_divide
from milemarker.functions.columns import (
    as_indicator,
    null_as_false,
    make_struct,
    explode_structs,
)
from milemarker.functions.dates import explode_range, year_month, within_days
from milemarker.functions.predicates import in_stage
from milemarker.operators.facts import deduplicate_orders, latest
from milemarker.operators.joins import salted_join

# A new period counts as a renewal if it starts within this many days before or after an expiry.
RENEWAL_GRACE_DAYS = 30

_USER_PRODUCT_KEYS = ["user_id", "product_id"]


def subscription_terms(
    orders: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the contract period of each subscription order, using calendar months."""
    subscription_products = products.filter(F.col("subscription_months") > 0)
    subscription_orders = orders.join(
        subscription_products.select("product_id", "subscription_months"), "product_id"
    )
    renewal_due_users = users.filter(in_stage("renewal_due")).select(
        "user_id", "lifecycle_stage"
    )
    deduplicated_orders = deduplicate_orders(
        subscription_orders,
        "user_id",
        "product_id",
        "order_timestamp",
        "subscription_months",
    )
    orders_with_stage = salted_join(
        deduplicated_orders,
        renewal_due_users,
        ["user_id"],
        spread_by="order_id",
        census=orders,
        large=True,
    )
    return orders_with_stage.select(
        "order_id",
        "user_id",
        "product_id",
        F.col("order_timestamp").alias("start_date"),
        F.add_months("order_timestamp", "subscription_months").alias("expiry_date"),
        F.coalesce("lifecycle_stage", F.lit("new_purchase")).alias("renewal_window"),
    )


def renewal_labels(
    subscriptions: DataFrame, grace_days: int = RENEWAL_GRACE_DAYS
) -> DataFrame:
    """Return the periods that expire after they start, with a 0/1 ``renewed`` label.

    Billing does not link a renewal to the previous period, so any later period for the same user
    and product that starts within ``grace_days`` of the expiry counts. ``renewed`` is null if the
    grace period has not elapsed as of the latest start date in the table.
    """
    start_dates = subscriptions.groupBy(*_USER_PRODUCT_KEYS).agg(
        F.collect_set("start_date").alias("starts")
    )
    valid_periods = subscriptions.filter(F.col("expiry_date") > F.col("start_date"))
    has_renewal = F.exists(
        "starts",
        lambda start: (start > F.col("start_date"))
        & within_days(start, "expiry_date", -grace_days, grace_days),
    )
    grace_elapsed = (
        F.datediff(latest(subscriptions, "start_date"), "expiry_date") >= grace_days
    )
    return salted_join(
        valid_periods, start_dates, _USER_PRODUCT_KEYS, spread_by="subscription_id"
    ).select(
        *subscriptions.columns,
        F.when(grace_elapsed, as_indicator(has_renewal)).alias("renewed")
    )


def subscription_renewals(subscriptions: DataFrame) -> DataFrame:
    """Compute renewal rates of labelled periods by product, expiry month and auto-renew setting."""
    return (
        renewal_labels(subscriptions)
        .groupBy(
            "product_id",
            year_month("expiry_date").alias("expiry_month"),
            "auto_renew_flag",
        )
        .agg(
            F.count("renewed").alias("due_periods"),
            F.sum("renewed").alias("renewed_periods"),
        )
        .filter(F.col("due_periods") > 0)
        .withColumn("renewal_rate", safe_divide("renewed_periods", "due_periods"))
    )


def daily_subscriber_base(subscriptions: DataFrame) -> DataFrame:
    """Count distinct subscribers per product and day, with daily gains and losses.

    Avoids exploding periods into one row per day. A user is gained when their active period count
    rises above 0 and lost when it returns to 0. The subscriber count is the cumulative sum of
    gains minus losses.
    """
    start = F.col("start_date")
    expiry = F.col("expiry_date")
    period_deltas = [
        make_struct(base_date=start, opened=F.lit(1)),
        make_struct(base_date=expiry, opened=F.lit(-1)),
    ]
    active_period_counts = (
        subscriptions.filter(~null_as_false(expiry <= start))
        .select(*_USER_PRODUCT_KEYS, explode_structs(period_deltas))
        .filter(F.col("base_date").isNotNull())
        .groupBy(*_USER_PRODUCT_KEYS, "base_date")
        .agg(F.sum("opened").alias("opened"))
        .withColumn(
            "open",
            F.sum("opened").over(
                Window.partitionBy(_USER_PRODUCT_KEYS).orderBy("base_date")
            ),
        )
    )
    is_active = F.col("open") > 0
    was_active = F.col("open") > F.col("opened")
    daily_changes = active_period_counts.groupBy("product_id", "base_date").agg(
        F.count_if(is_active & ~was_active).alias("gained"),
        F.count_if(was_active & ~is_active).alias("lost"),
    )
    date_spine = (
        subscriptions.groupBy("product_id")
        .agg(F.min(start).alias("first_day"))
        .withColumn("last_day", latest(subscriptions, "start_date"))
        .select("product_id", explode_range("first_day", "last_day").alias("base_date"))
    )
    filled_changes = date_spine.join(
        daily_changes, ["product_id", "base_date"], "left"
    ).fillna(0)
    cumulative_window = Window.partitionBy("product_id").orderBy("base_date")
    subscribers = (
        F.sum(F.col("gained") - F.col("lost"))
        .over(cumulative_window)
        .alias("subscribers")
    )
    return filled_changes.select(
        "product_id", "base_date", subscribers, "gained", "lost"
    )
