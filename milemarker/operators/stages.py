"""Lifecycle stage history (SCD Type 2) per owner, derived from purchases, renewals and logins.

Rows are generated only for days with a change. Each fact increments a counter on its first
effective day and decrements it the day after its last, so running sums over an owner's change
dates determine the stage. Deltas are first aggregated per owner and day, which limits even the
most active account to one row per calendar day.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import total
from milemarker.functions.columns import case_when, make_struct, explode_structs
from milemarker.functions.predicates import RENEWAL_DUE_DAYS, is_event
from milemarker.operators.facts import deduplicate_events, latest
from milemarker.operators.frames import union_all
from milemarker.vocabulary import LOGIN

_COUNTERS = ("registered", "established", "new_vehicles", "renewals_due", "logins")


@dataclass(frozen=True)
class StageRules:
    """Daily stage thresholds. The first matching rule applies; the default is ``active_owner``.

    ``new_owner``: the owner purchased a vehicle 0 to ``new_owner_days`` days ago.
    ``renewal_due``: for any product, the latest expiry among subscription periods already started
    is 0 to ``renewal_days`` days away.
    ``dormant``: the owner registered at least ``dormancy_days`` days ago and logged in at most
    ``dormant_logins`` times in the last ``dormancy_days`` days, including the current day.
    """

    new_owner_days: int = 90
    renewal_days: int = RENEWAL_DUE_DAYS
    dormancy_days: int = 30
    dormant_logins: int = 1


def stage_history(
    users: DataFrame,
    vehicles: DataFrame,
    subscriptions: DataFrame,
    events: DataFrame,
    rules: StageRules = StageRules(),
) -> DataFrame:
    """Return one row per owner and contiguous interval in a ``stage``, with the ``previous_stage``.

    Intervals cover every day from the owner's registration through the latest registration date of
    any user. ``valid_from`` and ``valid_to`` are inclusive. Facts predating registration count.
    """
    deltas = union_all(
        [
            _open_interval_deltas(users, F.col("register_date"), "registered"),
            _open_interval_deltas(
                users, F.date_add("register_date", rules.dormancy_days), "established"
            ),
            _new_vehicle_deltas(vehicles, rules),
            _renewal_due_deltas(subscriptions, rules),
            _recent_login_deltas(events, rules),
        ]
    )
    as_of_date = latest(users, "register_date")
    daily_deltas = (
        deltas.filter(
            F.col("user_id").isNotNull() & (F.col("valid_from") <= as_of_date)
        )
        .groupBy("user_id", "valid_from")
        .agg(*(total(name).alias(name) for name in _COUNTERS))
    )
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    stage = case_when(
        [
            (F.col("new_vehicles") > 0, "new_owner"),
            (F.col("renewals_due") > 0, "renewal_due"),
            (
                (F.col("established") > 0) & (F.col("logins") <= rules.dormant_logins),
                "dormant",
            ),
        ],
        default="active_owner",
    )
    valid_to = F.coalesce(
        F.date_sub(F.lead("valid_from").over(user_window), 1), as_of_date
    )
    return (
        daily_deltas.withColumns(
            {name: F.sum(name).over(user_window) for name in _COUNTERS}
        )
        .filter(F.col("registered") > 0)
        .withColumn("stage", stage)
        .withColumn("previous_stage", F.lag("stage").over(user_window))
        .filter(~F.col("stage").eqNullSafe(F.col("previous_stage")))
        .select(
            "user_id",
            "valid_from",
            valid_to.alias("valid_to"),
            "stage",
            "previous_stage",
        )
    )


def _new_vehicle_deltas(vehicles: DataFrame, rules: StageRules) -> DataFrame:
    purchase_date = F.col("purchase_date")
    return _closed_interval_deltas(
        vehicles,
        purchase_date,
        F.date_add(purchase_date, rules.new_owner_days),
        "new_vehicles",
    )


def _renewal_due_deltas(subscriptions: DataFrame, rules: StageRules) -> DataFrame:
    """Return ``renewals_due`` deltas; a product's latest expiry applies until the next period starts."""
    periods = (
        subscriptions.dropna(subset=["product_id", "start_date", "expiry_date"])
        .groupBy("user_id", "product_id", "start_date")
        .agg(F.max("expiry_date").alias("expiry_date"))
    )
    subscription_window = Window.partitionBy("user_id", "product_id").orderBy(
        "start_date"
    )
    effective_periods = periods.withColumns(
        {
            "expiry_date": F.max("expiry_date").over(subscription_window),
            "next_start": F.lead("start_date").over(subscription_window),
        }
    )
    due_start = F.greatest("start_date", F.date_sub("expiry_date", rules.renewal_days))
    due_end = F.least("expiry_date", F.date_sub("next_start", 1))
    return _closed_interval_deltas(
        effective_periods, due_start, due_end, "renewals_due"
    )


def _recent_login_deltas(events: DataFrame, rules: StageRules) -> DataFrame:
    logins = events.filter(is_event(LOGIN) & F.col("user_id").isNotNull())
    login_date = F.col("event_timestamp")
    daily_logins = (
        deduplicate_events(logins, "user_id", "event_timestamp")
        .groupBy("user_id", login_date)
        .count()
    )
    return _closed_interval_deltas(
        daily_logins,
        login_date,
        F.date_add(login_date, rules.dormancy_days - 1),
        "logins",
        F.col("count"),
    )


def _open_interval_deltas(df: DataFrame, start_date: Column, counter: str) -> DataFrame:
    return df.select("user_id", start_date.alias("valid_from"), F.lit(1).alias(counter))


def _closed_interval_deltas(
    df: DataFrame,
    start_date: Column,
    end_date: Column,
    counter: str,
    amount: Column | int = 1,
) -> DataFrame:
    """Emit an increment on ``start_date`` and a decrement after ``end_date``; skip empty intervals."""
    increment = make_struct(valid_from=start_date, **{counter: F.lit(amount)})
    decrement = make_struct(
        valid_from=F.date_add(end_date, 1), **{counter: -F.lit(amount)}
    )
    return df.filter(start_date <= end_date).select(
        "user_id", explode_structs([increment, decrement])
    )
