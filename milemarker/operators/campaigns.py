"""Campaign budget pacing and creative performance metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import safe_divide
from milemarker.functions.dates import explode_range
from milemarker.functions.predicates import is_event
from milemarker.operators.facts import (
    filter_dated_touches,
    deduplicate_touches,
    paid_orders,
)
from milemarker.vocabulary import CLICK, EXPOSURE, INTENT


def campaign_budget_pacing(
    campaigns: DataFrame, touchpoints: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute daily spend and paid revenue per campaign against a linearly paced budget."""
    join_keys = ["campaign_id", "pacing_date"]
    daily_spend = (
        deduplicate_touches(
            filter_dated_touches(touchpoints),
            "campaign_id",
            "touchpoint_time",
            "touchpoint_cost",
        )
        .groupBy("campaign_id", F.col("touchpoint_time").alias("pacing_date"))
        .agg(F.sum("touchpoint_cost").alias("spend"))
    )
    daily_revenue = (
        paid_orders(orders, "campaign_id")
        .groupBy("campaign_id", F.col("order_timestamp").alias("pacing_date"))
        .agg(F.sum("gross_revenue").alias("paid_revenue"))
    )
    campaign_days = (
        campaigns.withColumn("pacing_date", explode_range("start_date", "end_date"))
        .join(daily_spend, join_keys, "left")
        .join(daily_revenue, join_keys, "left")
        .fillna(0, ["spend", "paid_revenue"])
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("pacing_date")
    cumulative_spend = F.sum("spend").over(cumulative_window)
    elapsed_days = F.datediff("pacing_date", "start_date") + 1
    duration_days = F.datediff("end_date", "start_date") + 1
    return campaign_days.select(
        *join_keys,
        "spend",
        "paid_revenue",
        cumulative_spend.alias("cumulative_spend"),
        F.sum("paid_revenue").over(cumulative_window).alias("cumulative_revenue"),
        safe_divide(F.col("budget") * elapsed_days, duration_days).alias(
            "planned_spend"
        ),
        (cumulative_spend > F.col("budget")).alias("over_budget"),
    )


def content_performance(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    """Count each creative's exposures and the exposed users who clicked or showed intent."""
    creative_keys = ["campaign_id", "content_id"]
    user_engagement = (
        events.filter(is_event(EXPOSURE, CLICK, INTENT))
        .groupBy(*creative_keys, "user_id")
        .agg(
            F.count_distinct(F.when(is_event(EXPOSURE), F.col("event_id"))).alias(
                "views"
            ),
            F.bool_or(is_event(CLICK)).alias("clicked"),
            F.bool_or(is_event(INTENT)).alias("intent"),
        )
    )
    is_exposed = F.col("user_id").isNotNull() & (F.col("views") > 0)
    metrics = {
        "exposures": F.sum("views"),
        "exposed_users": F.count_if(is_exposed),
        "clicked_users": F.count_if(is_exposed & F.col("clicked")),
        "intent_users": F.count_if(is_exposed & F.col("intent")),
    }
    creative_metrics = user_engagement.groupBy(*creative_keys).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    creatives = campaigns.select(
        "campaign_id", F.posexplode("content_items").alias("index", "item")
    ).select("campaign_id", (F.col("index") + 1).alias("position"), "item.*")
    return (
        creatives.join(creative_metrics, creative_keys, "left")
        .select("campaign_id", "position", "content_id", "content_type", *metrics)
        .fillna(0, list(metrics))
        .withColumn("click_rate", safe_divide("clicked_users", "exposed_users"))
    )
