"""Contact fatigue: owner response rates by number of recent contacts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import safe_divide
from milemarker.functions.dates import within_days
from milemarker.functions.predicates import is_event
from milemarker.operators.channels import touchpoint_outcomes
from milemarker.operators.contact_policy import CAP_DAYS
from milemarker.operators.facts import attach, filter_attributable_touches
from milemarker.operators.joins import salted_join
from milemarker.operators.journeys import add_journey_position
from milemarker.vocabulary import ORGANIC, UNSUBSCRIBE


def contact_fatigue(
    touchpoints: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    lookback_days: int = CAP_DAYS,
) -> DataFrame:
    """Aggregate clicks, purchases and unsubscribes per channel and number of ``prior_contacts``.

    A contact is a delivered, dated, non-organic touchpoint. Its prior contacts are the user's
    earlier ones, on any channel, in the ``lookback_days`` ending on its date. A user's first
    unsubscribe is attributed to their last contact in the ``lookback_days`` ending on the
    unsubscribe date.
    """
    outbound_touches = filter_attributable_touches(touchpoints).filter(
        F.col("channel") != ORGANIC
    )
    outcomes = touchpoint_outcomes(
        outbound_touches, events, orders, keep=["touchpoint_time"]
    )
    user_day_keys = ["user_id", "touchpoint_time"]
    contacts = add_journey_position(
        outcomes.select("touchpoint_id", *user_day_keys, "channel", "clicked", "paid")
    )
    first_unsubscribes = (
        events.filter(is_event(UNSUBSCRIBE))
        .groupBy("user_id")
        .agg(F.min("event_timestamp").alias("left_on"))
    )
    daily_positions = contacts.groupBy(*user_day_keys).agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    user_window = Window.partitionBy("user_id")
    lookback_window = user_window.orderBy(F.unix_date("touchpoint_time")).rangeBetween(
        1 - lookback_days, 0
    )
    precedes_unsubscribe = within_days(
        "left_on", "touchpoint_time", 0, lookback_days - 1
    )
    boundary_positions = attach(daily_positions, first_unsubscribes).select(
        *user_day_keys,
        F.min("first").over(lookback_window).alias("first_recent"),
        F.max(F.when(precedes_unsubscribe, F.col("last")))
        .over(user_window)
        .alias("last_straw"),
    )
    position = F.col("position")
    counts = (
        salted_join(
            contacts, boundary_positions, user_day_keys, spread_by="touchpoint_id"
        )
        .groupBy("channel", (position - F.col("first_recent")).alias("prior_contacts"))
        .agg(
            F.count("*").alias("contacts"),
            F.sum("clicked").alias("clicked_contacts"),
            F.sum("paid").alias("paid_contacts"),
            F.count_if(position == F.col("last_straw")).alias("unsubscribes"),
        )
    )
    return counts.withColumns(
        {
            "click_rate": safe_divide("clicked_contacts", "contacts"),
            "paid_rate": safe_divide("paid_contacts", "contacts"),
            "unsubscribe_rate": safe_divide("unsubscribes", "contacts"),
        }
    )
