"""Report tests for five owners with activity on window boundaries and hand-calculated results."""

import pytest

from milemarker.plans import credit, experimentation, lifecycle
from tests.builders import (
    assignment,
    event,
    money,
    order,
    subscription_period,
    touch,
    collect_tuples,
    user,
    write_warehouse,
)


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    owners = [
        ("a", 0, "treatment"),
        ("b", 9, "control"),
        ("c", 30, "treatment"),
        ("d", 31, "control"),
        ("e", 40, "holdout"),
    ]
    touchpoints = [
        ("t1", "a", "app_card", 1, 1, "delivered", 1),
        ("t2", "a", "push", 1, 2, "delivered", 1),
        ("t3", "a", "sms", 4, 3, "delivered", 2),
        ("t4", "a", "call_center", 19, 4, "delivered", 10),
        ("t5", "b", "push", 10, 1, "delivered", 1),
        ("t6", "c", "app_card", 31, 1, "delivered", 1),
        ("t7", "c", "push", 32, 2, "delivered", 1),
        ("t8", "d", "sms", 32, 1, "failed", 2),
        ("t9", "c", "organic", 62, 3, "delivered", 0),
    ]
    auto_renew_fields = {"subscription_status": "active", "auto_renew_flag": 1}
    return write_warehouse(
        tmp_path_factory.mktemp("example"),
        app_users=[
            user(name, registration_day) for name, registration_day, _ in owners
        ],
        experiment_assignments=[
            assignment(name, variant, offset) for name, offset, variant in owners
        ],
        touchpoints=[
            touch(
                *args,
                touchpoint_rank=rank,
                touchpoint_status=status,
                touchpoint_cost=money(cost)
            )
            for *args, rank, status, cost in touchpoints
        ],
        app_events=[
            event("e1", "a", "content_click", 1, touchpoint_id="t1"),
            event("e2", "a", "content_click", 2, touchpoint_id="t1"),
            event("e3", "a", "app_login", 7),
            event("e4", "a", "purchase_intent", 14, touchpoint_id="t3"),
            event("e5", "a", "feature_use", 30),
            event("e6", "b", "app_login", 9),
            event("e7", "b", "feature_use", 9 + 6),
            event("e8", "b", "purchase_intent", 9 + 15, touchpoint_id="t5"),
            event("e9", "c", "app_login", 30 + 8),
            event("e10", "c", "feature_use", 30 + 31),
            event("e11", "d", "app_login", 31 + 7),
            event("e12", "d", "push_unsubscribe", 31 + 59),
        ],
        app_orders=[
            order("o1", "a", 19, 100, attributed_touchpoint_id="t4"),
            order(
                "o2",
                "b",
                25,
                50,
                attributed_touchpoint_id="t5",
                order_status="refunded",
            ),
            order("o3", "c", 30 + 31, 200, attributed_touchpoint_id="t7"),
        ],
        subscriptions=[
            subscription_period(
                "s1", "a", 0, 365, renewal_window="due_soon", **auto_renew_fields
            ),
            subscription_period(
                "s2", "c", 61, 426, renewal_window="new_purchase", **auto_renew_fields
            ),
        ],
    )


def test_each_funnel_stage_requires_all_previous_stages(spark, example):
    funnel = lifecycle.lifecycle_funnel(spark, example).collect()
    assert [row.users for row in funnel] == [5, 3, 2, 2, 2, 2, 1, 1]
    assert [row.step_conversion_rate for row in funnel] == [
        None,
        0.6,
        0.6667,
        1,
        1,
        1,
        0.5,
        1,
    ]


def test_service_active_rate_includes_day_30_and_excludes_day_31_and_logins(
    spark, example
):
    assert collect_tuples(lifecycle.service_active_rate(spark, example)) == [
        (5, 2, 0.4)
    ]


def test_retention_is_indexed_to_first_window_with_activity(spark, example):
    assert collect_tuples(lifecycle.cohort_retention(spark, example)) == [
        ("2025-01", "W1_D0_6", 3, 2, 0.6667, 1),
        ("2025-01", "W2_D7_13", 3, 2, 0.6667, 1),
        ("2025-01", "W3_D14_20", 3, 2, 0.6667, 1),
        ("2025-01", "W4_D21_30", 3, 1, 0.3333, 0.5),
        ("2025-02", "W2_D7_13", 2, 1, 0.5, 1),
    ]


def test_experiment_outcomes_count_only_inside_their_windows(spark, example):
    summary_df = experimentation.experiment_summary(spark, example)
    count_columns = [name for name in summary_df.columns if name.endswith("_users")]
    assert collect_tuples(summary_df, "variant", *count_columns, "revenue_30d") == [
        ("holdout", 1, 0, 0, 0, 0, 0, 0),
        ("control", 2, 1, 0, 0, 0, 1, 0),
        ("treatment", 2, 2, 1, 1, 1, 0, 100),
    ]


def test_lift_when_control_has_no_conversions(spark, example):
    lift = experimentation.experiment_lift(spark, example).first()
    assert (lift.absolute_lift, lift.relative_lift, lift.p_value) == (0.5, 0, 0.2482)
    assert (lift.ci_low, lift.ci_high) == pytest.approx((-0.193, 1.193), abs=1e-4)


def test_channel_credit_for_each_attribution_model(spark, example):
    assert collect_tuples(credit.attribution_models(spark, example)) == [
        ("first_touch", "app_card", 300, 2, 150),
        ("last_touch", "push", 200, 1, 100),
        ("last_touch", "call_center", 100, 1, 100),
        ("linear", "app_card", 125, 0.75, 62.5),
        ("linear", "push", 125, 0.75, 62.5),
        ("linear", "call_center", 25, 0.25, 25),
        ("linear", "sms", 25, 0.25, 25),
        ("position_based", "app_card", 140, 0.9, 70),
        ("position_based", "push", 110, 0.6, 55),
        ("position_based", "call_center", 40, 0.4, 40),
        ("position_based", "sms", 10, 0.1, 10),
    ]
