"""Experiment variant assignment, outcome metrics and significance tests."""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import (
    MONEY_PLACES,
    RATE_PLACES,
    safe_divide,
    rounded_ratio,
    total,
)
from milemarker.functions.columns import (
    case_when,
    as_indicator,
    null_as_false,
    hash_bucket,
)
from milemarker.functions.dates import any_within_days, within_days
from milemarker.functions.predicates import (
    PRESSURED_THRESHOLD,
    is_delivered,
    is_event,
    is_high_pressure,
    is_paid,
    meets_lead_sla,
)
from milemarker.functions.statistics import (
    Z_95,
    Z_999,
    rate_variance,
    two_sided_p_value,
)
from milemarker.operators.facts import (
    attach,
    collect_days_per_user,
    collect_event_days,
    high_pressure_contacts,
    paid_orders,
    flag_users,
)
from milemarker.operators.frames import create_local_dataframe, union_all
from milemarker.vocabulary import CONTROL, HOLDOUT, INTENT, TREATMENT, UNSUBSCRIBE

# The planned share of each arm, and the outcome windows in days after assignment.
ARM_SHARES = {CONTROL: 0.43, TREATMENT: 0.43, HOLDOUT: 0.14}
CONVERSION_DAYS = 30
INTENT_DAYS = 14

CONVERTED = "converted_next_30d"
SEGMENT_DIMENSIONS = ("lifecycle_stage", "city_tier", "acquisition_channel")

_ASSIGNMENT_BUCKETS = 1_000_000


def assign_variants(
    users: DataFrame, experiment_id: str, shares: Mapping[str, float] = ARM_SHARES
) -> DataFrame:
    """Assign each user to an arm deterministically by hashing the user and experiment ids."""
    _validate_shares(shares)
    upper_bounds = (
        round(share * _ASSIGNMENT_BUCKETS) for share in accumulate(shares.values())
    )
    variant = case_when(
        (F.col("bucket") < bound, arm) for arm, bound in zip(shares, upper_bounds)
    )
    bucketed_df = users.withColumn(
        "bucket", hash_bucket("user_id", experiment_id, _ASSIGNMENT_BUCKETS)
    )
    return bucketed_df.select(
        "user_id", F.lit(experiment_id).alias("experiment_id"), variant.alias("variant")
    )


def sample_ratio_mismatch(
    assignments: DataFrame, shares: Mapping[str, float] = ARM_SHARES
) -> DataFrame:
    """Test each arm's size against its planned share.

    A mismatch means that assignment or logging lost users selectively, which invalidates every
    comparison between the arms. An arm that was never planned is always a mismatch.
    """
    _validate_shares(shares)
    planned_df = create_local_dataframe(
        assignments.sparkSession, shares.items(), "variant string, share double"
    )
    arm_counts = (
        union_all([assignments.groupBy("variant").count(), planned_df])
        .groupBy("variant")
        .agg(
            total("count").alias("assigned_users"),
            total("share").alias("planned_share"),
        )
    )
    total_users = F.sum("assigned_users").over(Window.partitionBy())
    planned = F.col("planned_share")
    observed = safe_divide("assigned_users", total_users)
    z_score = safe_divide(
        observed - planned, F.sqrt(rate_variance(planned, total_users))
    )
    zero_variance_mismatch = F.col("z_score").isNull() & (
        F.col("observed_share") != planned
    )
    return (
        arm_counts.withColumns({"observed_share": observed, "z_score": z_score})
        .withColumn(
            "mismatch",
            null_as_false(zero_variance_mismatch | (F.abs("z_score") > Z_999)),
        )
        .orderBy("variant")
    )


def conversion_label(
    assignments: DataFrame, orders: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Add ``converted_next_30d``: 1 if the user has a paid order 0 to ``days`` days after assignment."""
    paid_days = collect_days_per_user(
        orders.filter(is_paid()), "order_timestamp", "paid_days"
    )
    converted = as_indicator(any_within_days("paid_days", "assigned_at", 0, days))
    return attach(assignments, paid_days).select(
        *assignments.columns, converted.alias(CONVERTED)
    )


def sums_after_assignment(
    assignments: DataFrame,
    facts: DataFrame,
    date_column: str,
    amount_columns: Sequence[str],
    days: int = CONVERSION_DAYS,
) -> DataFrame:
    """Sum ``amount_columns`` per user over the ``days`` after assignment.

    Users with no fact rows in that window are omitted.
    """
    sums = [F.sum(name).alias(name) for name in amount_columns]
    return (
        facts.groupBy("user_id", date_column)
        .agg(*sums)
        .join(assignments.select("user_id", "assigned_at"), "user_id")
        .filter(within_days(date_column, "assigned_at", 0, days))
        .groupBy("user_id")
        .agg(*sums)
    )


def revenue_after_assignment(assignments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``paid_order_30d`` and ``revenue_30d``, both 0 without a purchase in the window."""
    purchases = sums_after_assignment(
        assignments, paid_orders(orders), "order_timestamp", ["gross_revenue"]
    )
    return attach(assignments, purchases).select(
        *assignments.columns,
        as_indicator(F.col("gross_revenue").isNotNull()).alias("paid_order_30d"),
        F.coalesce("gross_revenue", F.lit(0)).alias("revenue_30d"),
    )


def experiment_user_metrics(
    assignments: DataFrame,
    touchpoints: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    subscriptions: DataFrame,
) -> DataFrame:
    """Compute outcome metrics for each assigned user.

    Reach, auto-renewal and unsubscribes are not restricted to a date window.
    """
    is_auto_renewing = (F.col("auto_renew_flag") == 1) & F.col("renewal_window").isin(
        "renewal_due", "new_purchase"
    )
    outcomes = attach(
        revenue_after_assignment(assignments, orders),
        flag_users(touchpoints.filter(is_delivered()), "reached"),
        collect_event_days(events, intents=INTENT, unsubscribes=UNSUBSCRIBE),
        flag_users(subscriptions.filter(is_auto_renewing), "auto_renew_enabled"),
    )
    return outcomes.fillna(0, ["reached", "auto_renew_enabled"]).select(
        "user_id",
        "variant",
        "reached",
        as_indicator(any_within_days("intents", "assigned_at", 0, INTENT_DAYS)).alias(
            "intent_14d"
        ),
        "paid_order_30d",
        "revenue_30d",
        "auto_renew_enabled",
        as_indicator(F.size("unsubscribes") > 0).alias("push_unsubscribed"),
    )


def experiment_summary(user_metrics: DataFrame) -> DataFrame:
    """Aggregate ``experiment_user_metrics`` per arm.

    Rates are intent-to-treat: the denominator is all assigned users, reached or not.
    """
    assigned_users = F.count("*")
    arm_metrics = user_metrics.groupBy("variant").agg(
        assigned_users.alias("assigned_users"),
        F.sum("reached").alias("reached_users"),
        rounded_ratio(F.sum("reached"), assigned_users).alias("reach_rate"),
        F.sum("intent_14d").alias("intent_14d_users"),
        rounded_ratio(F.sum("intent_14d"), assigned_users).alias("intent_14d_rate"),
        F.sum("paid_order_30d").alias("paid_order_30d_users"),
        rounded_ratio(F.sum("paid_order_30d"), assigned_users).alias(
            "paid_order_30d_rate"
        ),
        total("revenue_30d").alias("revenue_30d"),
        rounded_ratio(total("revenue_30d"), assigned_users, MONEY_PLACES).alias(
            "revenue_per_assigned_user"
        ),
        F.sum("auto_renew_enabled").alias("auto_renew_users"),
        rounded_ratio(F.sum("auto_renew_enabled"), assigned_users).alias(
            "auto_renew_rate"
        ),
        F.sum("push_unsubscribed").alias("push_unsubscribed_users"),
        rounded_ratio(F.sum("push_unsubscribed"), assigned_users).alias(
            "push_unsubscribe_rate"
        ),
    )
    arms_by_exposure = (HOLDOUT, CONTROL, TREATMENT)
    sort_key = case_when(
        (
            (F.col("variant") == arm, index)
            for index, arm in enumerate(arms_by_exposure)
        ),
        default=len(arms_by_exposure),
    )
    return arm_metrics.orderBy(sort_key, "variant")


def compare_arms(
    users: DataFrame,
    outcome_column: str,
    by: Sequence[str] = (),
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Run a two-proportion z-test on a 0/1 outcome between two arms, for each ``by`` group.

    The z-score uses the pooled standard error, as the null hypothesis implies; the 95% confidence
    interval uses the unpooled one. Metrics that depend on the rate of an empty arm are null.
    """
    in_control = F.col("variant") == control
    in_treatment = F.col("variant") == treatment
    has_outcome = F.col(outcome_column) == 1
    counts = users.groupBy(*by).agg(
        F.count_if(in_control).alias("control_users"),
        F.count_if(in_treatment).alias("treatment_users"),
        F.count_if(in_control & has_outcome).alias("control_conversions"),
        F.count_if(in_treatment & has_outcome).alias("treatment_conversions"),
    )
    control_users = F.col("control_users")
    treatment_users = F.col("treatment_users")
    control_rate = safe_divide("control_conversions", control_users)
    treatment_rate = safe_divide("treatment_conversions", treatment_users)
    pooled_rate = safe_divide(
        F.col("control_conversions") + F.col("treatment_conversions"),
        control_users + treatment_users,
    )
    lift = treatment_rate - control_rate
    std_error = F.sqrt(
        rate_variance(control_rate, control_users)
        + rate_variance(treatment_rate, treatment_users)
    )
    pooled_std_error = F.sqrt(
        rate_variance(pooled_rate, control_users)
        + rate_variance(pooled_rate, treatment_users)
    )
    zero_if_defined = F.when(lift.isNotNull(), 0.0)
    return counts.withColumns(
        {
            "control_rate": control_rate,
            "treatment_rate": treatment_rate,
            "absolute_lift": lift,
            "relative_lift": F.coalesce(
                safe_divide(lift, control_rate), zero_if_defined
            ),
            "ci_low": lift - Z_95 * std_error,
            "ci_high": lift + Z_95 * std_error,
            "z_score": F.coalesce(safe_divide(lift, pooled_std_error), zero_if_defined),
        }
    )


def experiment_lift(
    assignments: DataFrame,
    orders: DataFrame,
    control: str = CONTROL,
    treatment: str = TREATMENT,
) -> DataFrame:
    """Compute treatment's paid conversion lift over control, with a 95% CI and p-value."""
    comparison = compare_arms(
        conversion_label(assignments, orders), CONVERTED, (), control, treatment
    )
    return comparison.withColumn(
        "p_value", F.round(two_sided_p_value(F.col("z_score")), RATE_PLACES)
    )


def experiment_segment_lift(
    assignments: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Compute the conversion lift for each segment of each user dimension in ``dimensions``."""
    labeled_df = conversion_label(filter_compared_arms(assignments), orders).join(
        users, "user_id"
    )
    user_segments = labeled_df.unpivot(
        ["variant", CONVERTED], list(dimensions), "dimension", "segment"
    )
    return compare_arms(user_segments, CONVERTED, by=["dimension", "segment"]).drop(
        "control_conversions", "treatment_conversions", "relative_lift", "z_score"
    )


def experiment_guardrails(
    assignments: DataFrame, touchpoints: DataFrame, events: DataFrame, leads: DataFrame
) -> DataFrame:
    """Test if treatment significantly raises unsubscribes, contact pressure or lead SLA misses."""
    high_pressure_users = (
        touchpoints.filter(is_high_pressure())
        .groupBy("user_id")
        .agg(high_pressure_contacts())
        .filter(F.col("high_pressure_contacts") >= PRESSURED_THRESHOLD)
    )
    affected_by_guardrail = {
        "push_unsubscribe": events.filter(is_event(UNSUBSCRIBE)),
        "high_pressure": high_pressure_users,
        "lead_sla_miss": leads.filter(~null_as_false(meets_lead_sla())),
    }
    comparisons = union_all(
        compare_arms(
            attach(assignments, flag_users(df, "affected")), "affected"
        ).withColumn("guardrail", F.lit(name))
        for name, df in affected_by_guardrail.items()
    )
    return comparisons.select(
        "guardrail",
        F.col("control_conversions").alias("control_affected"),
        F.col("treatment_conversions").alias("treatment_affected"),
        "control_rate",
        "treatment_rate",
        "z_score",
        null_as_false(F.col("z_score") > Z_95).alias("breached"),
    )


def filter_compared_arms(assignments: DataFrame) -> DataFrame:
    """Keep only the control and treatment assignments."""
    return assignments.filter(F.col("variant").isin(CONTROL, TREATMENT))


def _validate_shares(shares: Mapping[str, float]) -> None:
    if min(shares.values()) < 0 or not math.isclose(sum(shares.values()), 1):
        raise ValueError("arm shares must be non-negative and add up to 1")
