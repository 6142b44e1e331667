"""Contact policy rules: audience suppression and frequency capping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.columns import null_as_false
from milemarker.functions.predicates import (
    OVER_CONTACTED_THRESHOLD,
    is_event,
    is_high_pressure,
    is_opted_out,
)
from milemarker.operators.facts import attach, filter_dated_touches, deduplicate_touches
from milemarker.operators.frames import union_all
from milemarker.vocabulary import ORGANIC, UNSUBSCRIBE

# Frequency cap: at most CAP_CONTACTS contacts per user in any rolling window of CAP_DAYS days.
CAP_CONTACTS = 3
CAP_DAYS = 7


def contact_signals(events: DataFrame, touchpoints: DataFrame) -> DataFrame:
    """Compute ``unsubscribed_on`` and the ``high_pressure_contacts`` count for users with either.

    Accepts batch or streaming DataFrames.
    """
    unsubscribes = events.filter(is_event(UNSUBSCRIBE)).select(
        "user_id", "event_timestamp"
    )
    high_pressure_touches = deduplicate_touches(
        touchpoints.filter(is_high_pressure()), "user_id"
    )
    return (
        union_all([unsubscribes, high_pressure_touches])
        .groupBy("user_id")
        .agg(
            F.min("event_timestamp").alias("unsubscribed_on"),
            F.count("touchpoint_id").alias("high_pressure_contacts"),
        )
    )


def contact_status(users: DataFrame) -> DataFrame:
    """Add a flag per suppression reason, plus ``suppressed``, to users with contact signals."""
    reason_flags = {
        "opted_out": null_as_false(is_opted_out()),
        "unsubscribed": F.col("unsubscribed_on").isNotNull(),
        "over_contacted": F.col("high_pressure_contacts") >= OVER_CONTACTED_THRESHOLD,
    }
    return (
        users.fillna(0, ["high_pressure_contacts"])
        .withColumns(reason_flags)
        .withColumn("suppressed", F.greatest(*reason_flags))
    )


def suppress_audience(
    candidates: DataFrame, events: DataFrame, touchpoints: DataFrame
) -> DataFrame:
    """Filter out candidates who have opted out, unsubscribed or been over-contacted.

    ``candidates`` must contain ``user_id`` and ``marketing_consent``. The result also includes
    each user's ``high_pressure_contacts`` count.
    """
    candidates = candidates.drop("high_pressure_contacts")
    flagged = contact_status(attach(candidates, contact_signals(events, touchpoints)))
    return flagged.filter(~F.col("suppressed")).select(
        *candidates.columns, "high_pressure_contacts"
    )


def apply_frequency_cap(
    touchpoints: DataFrame, contacts: int = CAP_CONTACTS, days: int = CAP_DAYS
) -> DataFrame:
    """Replay dated, non-organic touches in order and flag those the frequency cap would allow.

    Blocked touches do not count towards the cap, so the replay is sequential per user. Only the
    first ``contacts`` touches of a day can be allowed; the rest are always blocked. Spark applies
    that limit before the shuffle, so each user's collected array is bounded by the date range.
    """
    outbound_touches = filter_dated_touches(touchpoints).filter(
        F.col("channel") != ORGANIC
    )
    touches = deduplicate_touches(outbound_touches, "user_id", "touchpoint_time")
    user_day_window = Window.partitionBy("user_id", "touchpoint_time").orderBy(
        "touchpoint_id"
    )
    sorted_touches = F.sort_array(
        F.collect_list(F.struct("touchpoint_time", "touchpoint_id"))
    )
    allowed = (
        touches.withColumn("turn", F.row_number().over(user_day_window))
        .filter(F.col("turn") <= contacts)
        .groupBy("user_id")
        .agg(sorted_touches.alias("queue"))
        .select(F.inline(_allowed_touches(F.col("queue"), contacts, days)))
        .select("touchpoint_id", "allowed_before")
    )
    return touches.join(allowed, "touchpoint_id", "left").select(
        *touches.columns,
        F.coalesce("allowed_before", F.lit(contacts)).alias("allowed_before"),
        F.col("allowed_before").isNotNull().alias("allowed"),
    )


def _allowed_touches(sorted_touches: Column, contacts: int, days: int) -> Column:
    """Return one user's allowed touches, newest first, each with its ``allowed_before`` count."""

    def add_if_allowed(acc: Column, touch: Column) -> Column:
        latest_allowed = F.slice(acc, 1, contacts)
        cutoff_date = F.date_sub(touch.touchpoint_time, days)
        recent_count = F.size(
            F.filter(latest_allowed, lambda prior: prior.touchpoint_time > cutoff_date)
        )
        new_entry = F.array(touch.withField("allowed_before", recent_count))
        return F.when(recent_count < contacts, F.concat(new_entry, acc)).otherwise(acc)

    empty_touches = F.array().cast(
        "array<struct<touchpoint_time: date, touchpoint_id: string, allowed_before: int>>"
    )
    return F.aggregate(sorted_touches, empty_touches, add_if_allowed)
