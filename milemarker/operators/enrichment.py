"""Derived columns that are absent from the raw exports and shared by several jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.columns import case_when, as_indicator
from milemarker.functions.predicates import (
    RENEWAL_DUE_DAYS,
    is_event,
    is_high_pressure,
    is_placed,
    is_reached,
    is_renewal_due,
)
from milemarker.operators.facts import attach, deduplicate_touches
from milemarker.operators.frames import union_all
from milemarker.operators.joins import salted_join, never_broadcast
from milemarker.vocabulary import INTENT

# Inclusive upper bound in days for each age bucket; older vehicles go in the open-ended bucket.
AGE_BUCKETS = {"0-30d": 30, "31-90d": 90, "91-180d": 180, "181-365d": 365}
OPEN_AGE_BUCKET = "366d+"
WARRANTY_MONTHS = 36
DAYS_PER_WARRANTY_MONTH = 30


def vehicle_age_bucket(age_days: Column) -> Column:
    """Map a vehicle's age to its bucket label; vehicles bought after registration count as new."""
    bounded_cases = [
        (age_days <= max_days, label) for label, max_days in AGE_BUCKETS.items()
    ]
    return case_when([*bounded_cases, (age_days.isNotNull(), OPEN_AGE_BUCKET)])


def warranty_remaining(age_days: Column, term_months: int = WARRANTY_MONTHS) -> Column:
    """Return the remaining warranty in whole months, clamped at 0, or null if the age is null."""
    remaining_months = term_months - F.floor(age_days / DAYS_PER_WARRANTY_MONTH)
    return F.when(remaining_months < 0, 0).otherwise(remaining_months).cast("int")


def vehicle_age_and_warranty(vehicles: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each vehicle's age, age bucket and remaining warranty as of owner registration."""
    registrations = users.select("user_id", "register_date")
    joined = salted_join(
        vehicles, registrations, ["user_id"], spread_by="vehicle_id", large=True
    )
    return joined.select("vehicle_id", "user_id", *_age_columns())


def user_profile(
    users: DataFrame,
    vehicles: DataFrame,
    user_features: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Build one wide row per owner with an account, vehicle, usage snapshot and experiment arm.

    For fleet owners, only the vehicle with the smallest id is used, so they carry the same weight
    as any other owner in models and audiences.
    """
    return (
        users.join(never_broadcast(_select_primary_vehicle(vehicles)), "user_id")
        .join(never_broadcast(user_features), "user_id")
        .join(never_broadcast(assignments), "user_id")
        .select("*", *_age_columns())
    )


def incomplete_profiles(
    users: DataFrame,
    vehicles: DataFrame,
    user_features: DataFrame,
    assignments: DataFrame,
) -> DataFrame:
    """Return the owners excluded from ``user_profile``, with nulls for missing attributes."""
    snapshots = user_features.withColumn("has_snapshot", F.lit(True))
    profiles = attach(users, _select_primary_vehicle(vehicles), snapshots, assignments)
    incomplete = profiles.filter(
        "vehicle_id IS NULL OR has_snapshot IS NULL OR variant IS NULL"
    )
    return incomplete.drop("has_snapshot").select("*", *_age_columns())


def high_pressure_flag(touchpoints: DataFrame) -> DataFrame:
    """Deduplicate touches and add a 0/1 flag for calls or text messages late in a contact plan."""
    touches = deduplicate_touches(touchpoints, "user_id", "channel", "touchpoint_rank")
    return touches.withColumn(
        "is_high_pressure_contact", as_indicator(is_high_pressure())
    )


def renewal_window(user_features: DataFrame, days: int = RENEWAL_DUE_DAYS) -> DataFrame:
    """Label each owner as ``due_soon`` (including overdue) or ``not_due``."""
    label = F.when(is_renewal_due(days), "due_soon").otherwise("not_due")
    return user_features.select(
        "user_id", "renewal_due_days", label.alias("renewal_window")
    )


def call_outcome(calls: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """Classify each call's outcome, in priority order: order, intent, reached, unreached."""
    order_responses = orders.filter(is_placed()).select(
        F.col("attributed_touchpoint_id").alias("touchpoint_id"),
        F.lit(True).alias("ordered"),
    )
    intent_responses = events.filter(is_event(INTENT)).select(
        "touchpoint_id", F.lit(True).alias("interested")
    )
    responses = (
        union_all([order_responses, intent_responses])
        .groupBy("touchpoint_id")
        .agg(
            F.bool_or("ordered").alias("ordered"),
            F.bool_or("interested").alias("interested"),
        )
    )
    outcome = case_when(
        [
            (F.col("ordered"), "converted"),
            (F.col("interested"), "interested"),
            (is_reached(), "refused"),
        ],
        default="unreached",
    )
    calls_with_responses = salted_join(
        calls, responses, ["touchpoint_id"], spread_by="contact_id"
    )
    return calls_with_responses.select(
        "contact_id", "touchpoint_id", outcome.alias("contact_outcome")
    )


def _age_columns() -> list[Column]:
    age_days = F.datediff("register_date", "purchase_date")
    return [
        age_days.alias("vehicle_age_days"),
        vehicle_age_bucket(age_days).alias("vehicle_age_bucket"),
        warranty_remaining(age_days).alias("warranty_remaining_months"),
    ]


def _select_primary_vehicle(vehicles: DataFrame) -> DataFrame:
    attribute_cols = [
        name for name in vehicles.columns if name not in ("vehicle_id", "user_id")
    ]
    return (
        vehicles.groupBy("user_id")
        .agg(F.min(F.struct("vehicle_id", *attribute_cols)).alias("vehicle"))
        .select("user_id", "vehicle.*")
    )
