"""Feature engineering for the purchase models, with one row per owner."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import total
from milemarker.functions.predicates import is_delivered, is_event, is_high_pressure
from milemarker.operators.experiments import CONVERTED, conversion_label
from milemarker.operators.facts import (
    attach,
    filter_dated_touches,
    deduplicate_touches,
    daily_paid_orders,
)
from milemarker.operators.joins import salted_join
from milemarker.sources.schemas import TABLES
from milemarker.vocabulary import CALL_CENTER, DEALER_LEAD, FEATURE_USE, LOGIN

# The model's input columns, in the order of its feature vector.
PROFILE_NUMERIC_FEATURES = (
    "has_advanced_driver_assist",
    "trips_30d",
    "app_sessions_30d",
    "remote_commands_30d",
    "driving_score",
    "energy_efficiency_score",
    "service_due_days",
    "warranty_remaining_months",
    "renewal_due_days",
    "product_affinity_score",
    "churn_risk_score",
)
TOUCH_COUNT_FEATURES = (
    "touchpoints_14d",
    "delivered_calls",
    "dealer_lead_touches",
    "high_pressure_contacts",
)
NUMERIC_FEATURES = PROFILE_NUMERIC_FEATURES + TOUCH_COUNT_FEATURES
CATEGORICAL_FEATURES = (
    "city_tier",
    "acquisition_channel",
    "lifecycle_stage",
    "marketing_consent",
    "model_segment",
    "energy_type",
    "vehicle_age_bucket",
)

# All columns of the usage snapshot except its primary key.
SNAPSHOT_NUMERIC_FEATURES = tuple(TABLES["user_features"].names[1:])

RECENT_TOUCH_DAYS = 14
RECENT_EVENT_DAYS = 30

_TOUCH_COUNT_INPUT_COLUMNS = (
    "user_id",
    "channel",
    "touchpoint_status",
    "touchpoint_rank",
)


def touch_features(touchpoints: DataFrame) -> DataFrame:
    """Compute ``TOUCH_COUNT_FEATURES`` over all dates for each user with a touchpoint.

    Despite its name, ``touchpoints_14d`` has no date filter here, so these counts leak touchpoints
    from the label window. ``touch_features_before_assignment`` avoids this leakage.
    """
    return (
        deduplicate_touches(touchpoints, *_TOUCH_COUNT_INPUT_COLUMNS)
        .groupBy("user_id")
        .agg(*_touch_counts())
    )


def touch_features_before_assignment(
    assignments: DataFrame, touchpoints: DataFrame
) -> DataFrame:
    """Compute ``TOUCH_COUNT_FEATURES`` as of assignment, for users with an earlier touchpoint."""
    daily_counts = (
        deduplicate_touches(
            filter_dated_touches(touchpoints),
            *_TOUCH_COUNT_INPUT_COLUMNS,
            "touchpoint_time"
        )
        .groupBy("user_id", F.col("touchpoint_time").alias("day"))
        .agg(*_touch_counts())
    )
    recent_feature, *lifetime_features = TOUCH_COUNT_FEATURES
    return (
        _filter_before_assignment(daily_counts, assignments)
        .groupBy("user_id")
        .agg(
            _sum_recent(recent_feature, RECENT_TOUCH_DAYS),
            *(F.sum(name).alias(name) for name in lifetime_features)
        )
    )


def model_features(
    profile: DataFrame,
    orders: DataFrame,
    touch_counts: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the label and the categorical and numeric features for each owner in ``user_profile``.

    Null profile values are preserved. ``keep`` lists additional profile columns to pass through.
    """
    features_df = attach(conversion_label(profile, orders), touch_counts).fillna(
        0, TOUCH_COUNT_FEATURES
    )
    return features_df.select(
        "user_id", CONVERTED, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES, *keep
    )


def scoring_features(profile: DataFrame, touch_counts: DataFrame) -> DataFrame:
    """Build unlabeled model features, with each row's null feature count in ``missing_inputs``."""
    feature_columns = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
    null_count = sum(F.col(name).isNull().cast("int") for name in feature_columns)
    features_df = attach(profile, touch_counts).fillna(0, TOUCH_COUNT_FEATURES)
    return features_df.select(
        "user_id", *feature_columns, null_count.alias("missing_inputs")
    )


def point_in_time_features(
    assignments: DataFrame, touchpoints: DataFrame, events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build behavioural features using only data available before each user's assignment date.

    Events must also have been received by then. Late-arriving events are excluded whatever their
    event date, because they would not have been available at scoring time.
    """
    prior_purchases = (
        _filter_before_assignment(daily_paid_orders(orders), assignments)
        .groupBy("user_id")
        .agg(F.sum("orders").alias("prior_paid_orders"))
    )
    features_df = attach(
        conversion_label(assignments, orders),
        touch_features_before_assignment(assignments, touchpoints),
        _usage_before_assignment(assignments, events),
        prior_purchases,
    )
    count_columns = (*TOUCH_COUNT_FEATURES, "logins_30d", "feature_uses_30d")
    return features_df.fillna(0, (*count_columns, "prior_paid_orders")).select(
        "user_id", *count_columns, "days_since_event", "prior_paid_orders", CONVERTED
    )


def _usage_before_assignment(assignments: DataFrame, events: DataFrame) -> DataFrame:
    assignment_dates = assignments.select("user_id", "assigned_at")
    available_date = F.greatest("event_timestamp", F.to_date("received_at"))
    days_before = F.datediff("assigned_at", "event_timestamp")
    is_recent_usage = is_event(LOGIN, FEATURE_USE) & (days_before <= RECENT_EVENT_DAYS)
    return (
        salted_join(
            events,
            assignment_dates,
            ["user_id"],
            spread_by="event_id",
            how="inner",
            large=True,
        )
        .filter(available_date < F.col("assigned_at"))
        .select(
            "user_id",
            days_before.alias("days_before"),
            F.when(is_recent_usage, F.col("event_id")).alias("event_id"),
            F.when(is_recent_usage, F.col("event_name")).alias("event_name"),
        )
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count_if(is_event(LOGIN)).alias("logins_30d"),
            F.count_if(is_event(FEATURE_USE)).alias("feature_uses_30d"),
            F.min("days_before").alias("days_since_event"),
        )
    )


def _touch_counts() -> list[Column]:
    counts = (
        F.count("*"),
        F.count_if(is_delivered(CALL_CENTER)),
        F.count_if(is_delivered(DEALER_LEAD)),
        F.count_if(is_high_pressure()),
    )
    return [count.alias(name) for name, count in zip(TOUCH_COUNT_FEATURES, counts)]


def _filter_before_assignment(daily_df: DataFrame, assignments: DataFrame) -> DataFrame:
    """Keep rows whose ``day`` precedes the user's assignment date, and add ``days_before``."""
    return (
        daily_df.join(assignments.select("user_id", "assigned_at"), "user_id")
        .withColumn("days_before", F.datediff("assigned_at", "day"))
        .filter(F.col("days_before") > 0)
    )


def _sum_recent(count_column: str, lookback_days: int) -> Column:
    return total(
        F.when(F.col("days_before") <= lookback_days, F.col(count_column))
    ).alias(count_column)
