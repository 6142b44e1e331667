"""Edge-case tests for rankings, matrices and individual checks, using hand-computed results."""

from functools import partial

import pytest

from milemarker.plans import (
    commerce,
    credit,
    data_quality,
    lifecycle,
    modeling,
)
from tests.builders import (
    assignment,
    day,
    event,
    money,
    order,
    subscription_period,
    touch,
    collect_tuples,
    user,
    write_warehouse,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes the given rows to a temporary warehouse."""
    return partial(write_warehouse, tmp_path)


def test_milestone_windows_end_on_days_seven_and_thirty(spark, stored):
    warehouse = stored(
        app_users=[user("a", city_tier="T1"), user("b", city_tier="T1"), user("c")],
        app_events=[
            event("1", "a", "app_login", 7),
            event("2", "a", "feature_use", 30),
            event("3", "a", "purchase_intent", 200),
            event("4", "b", "app_login", 8),
            event("5", "b", "feature_use", 31),
            event("6", "c", "app_login", 0),
            event("7", "c", "feature_use", -1),
        ],
        touchpoints=[
            touch("t", "a", "sms", 1),
            touch("u", "b", "sms", 1, touchpoint_status=None),
        ],
        app_orders=[
            order("o", "a", 2, 10),
            order("p", "b", 2, 10, order_status="refunded"),
        ],
        subscriptions=[
            subscription_period(
                "s", "a", 0, 30, subscription_status="active", renewal_window="due_soon"
            ),
            subscription_period(
                "t", "b", 0, 30, subscription_status="active", renewal_window="not_due"
            ),
        ],
    )
    assert sorted(collect_tuples(lifecycle.lifecycle_flags(spark, warehouse))) == [
        ("a", 1, 1, 1, 1, 1, 1, 1),
        ("b", 0, 0, 0, 0, 1, 0, 0),
        ("c", 1, 0, 0, 0, 0, 0, 0),
    ]
    by_tier_df = lifecycle.funnel_by_segment(spark, warehouse).filter("rolled_up >= 6")
    assert_same_rows(
        collect_tuples(
            by_tier_df,
            "rolled_up",
            "city_tier",
            "registered",
            "d7_login",
            "order_created",
        ),
        [(6, "T1", 2, 1, 1), (6, None, 1, 1, 0), (7, None, 3, 2, 1)],
    )


def test_mean_retention_includes_only_cohorts_active_in_window(spark, stored):
    login_days = {"a": (6, 7, 21), "b": (0, 14, 30, 31), "c": (106, 120, 131)}
    warehouse = stored(
        app_users=[
            user("a"),
            user("b"),
            user("idle"),
            user("idle too"),
            user("c", 100),
        ],
        app_events=[
            event(f"{user_id}{n}", user_id, "app_login", n)
            for user_id in login_days
            for n in login_days[user_id]
        ],
    )
    matrix = sorted(collect_tuples(lifecycle.retention_matrix(spark, warehouse)))
    assert [row[1:] for row in matrix] == [
        (0.5, 0.25, 0.25, 0.5),
        (1.0, None, 1.0, None),
    ]
    assert sorted(collect_tuples(lifecycle.mean_retention(spark, warehouse))) == [
        ("W1_D0_6", 2, 0.75),
        ("W2_D7_13", 1, 0.25),
        ("W3_D14_20", 2, 0.625),
        ("W4_D21_30", 1, 0.5),
    ]


def test_revenue_rankings_break_ties_by_name_and_limit_to_top_ten(spark, stored):
    product_defaults = {
        "list_price": money(1),
        "unit_cost": money(1),
        "subscription_months": 0,
    }
    products = [
        {
            "product_id": key,
            "product_category": key,
            "product_name": key,
            "is_bundle": False,
        }
        for key in ("care", "audio")
    ]
    care_orders = [
        order(f"o{n}", "a", 0, n, product_id="care", order_channel=f"c{n}")
        for n in range(11)
    ]
    warehouse = stored(
        products=[product | product_defaults for product in products],
        app_orders=[
            *care_orders,
            *[order("tie", "a", 0, 55, product_id="audio")] * 2,
            order("refund", "a", 0, 99, product_id="care", order_status="refunded"),
            order("stray", "a", 0, 99, product_id="unknown"),
        ],
    )
    categories = collect_tuples(commerce.category_revenue(spark, warehouse))
    assert categories == [(1, "audio", 55), (2, "care", 55)]
    top_products = collect_tuples(
        commerce.top_product_rows(spark, warehouse), "position", "order_channel"
    )
    assert top_products == [
        (1, None),
        *((position, f"c{12 - position}") for position in range(2, 11)),
    ]


def test_attribution_models_individually_and_in_matrix(spark, stored):
    touch_path = [
        ("push", 0),
        ("sms", 1),
        ("sms", 2),
        ("call_center", 5),
        ("app_card", 6),
    ]
    warehouse = stored(
        touchpoints=[
            touch(f"t{offset}", "a", channel, offset) for channel, offset in touch_path
        ],
        app_orders=[order("o", "a", 5, 100)],
    )

    def get_revenue_by_channel(plan):
        return dict(
            collect_tuples(plan(spark, warehouse), "channel", "attributed_revenue")
        )

    assert get_revenue_by_channel(credit.first_touch_attribution) == {"push": 100}
    assert get_revenue_by_channel(credit.last_touch_attribution) == {"call_center": 100}
    assert get_revenue_by_channel(credit.position_attribution) == {
        "push": 40,
        "sms": 20,
        "call_center": 40,
    }
    assert collect_tuples(credit.attribution_matrix(spark, warehouse)) == [
        (1, "call_center", 0, 100, 25, 40),
        (2, "push", 100, 0, 25, 40),
        (3, "sms", 0, 0, 50, 20),
    ]


def test_individual_checks_allow_same_day_records_and_zero_amounts(spark, stored):
    high_pressure_contacts = [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", None)]
    warehouse = stored(
        app_users=[user("a"), user("b")],
        app_events=[
            event("on the day", "a", "app_login", 0),
            *[event("the day before", "a", "app_login", -1)] * 2,
            event("erased", "gone", "app_login", -1),
            event("signed out", None, "app_login", -1),
        ],
        touchpoints=[
            touch(f"{user_id}{n}", user_id, "sms", n, touchpoint_rank=3)
            for user_id, n in high_pressure_contacts
        ],
        app_orders=[
            order(
                "same day", "a", 2, 0, attributed_touchpoint_id="a2", unit_cost=money(0)
            ),
            order("too early", "a", 1, -0.01, attributed_touchpoint_id="a2"),
            order(
                "undated",
                "b",
                1,
                1,
                attributed_touchpoint_id="bNone",
                unit_cost=money(-0.01),
            ),
            order("unknown", "b", 1, 1, attributed_touchpoint_id="lost"),
            order("walk-in", "b", 1, 1),
        ],
    )
    for check, expected_counts in {
        data_quality.event_time_after_registration: (4, 1),
        data_quality.orders_have_valid_touchpoint: (5, 3),
        data_quality.order_time_after_touchpoint: (5, 1),
        data_quality.revenue_non_negative: (5, 2),
        data_quality.high_pressure_contact_guardrail: (2, 1),
    }.items():
        assert collect_tuples(check(spark, warehouse))[0][:4] == (
            check.__name__,
            "warn",
            *expected_counts,
        )
    assert sorted(collect_tuples(data_quality.orphan_rows(spark, warehouse))) == [
        ("app_events", "user_id", "erased", "gone"),
        ("app_orders", "attributed_touchpoint_id", "unknown", "lost"),
    ]


def test_auc_counts_ties_as_half_and_decile_size_rounds_up(spark, stored):
    scores = dict(zip("abcdefghijk", [0.9, 0.8, 0.8, *[0.5] * 7, 0.1]))
    warehouse = stored(
        experiment_assignments=[assignment(user_id, "control") for user_id in scores],
        user_features=[
            {"user_id": user_id, "product_affinity_score": score}
            for user_id, score in scores.items()
        ],
        app_orders=[
            order("1", "a", 0, 1),
            order("2", "c", 30, 1),
            order("3", "k", 31, 1),
        ],
    )
    assert_same_rows(
        collect_tuples(modeling.roc_auc(spark, warehouse)), [(2, 9, 17.5 / 18)]
    )
    lift = collect_tuples(modeling.decile_lift(spark, warehouse))
    assert_same_rows(lift, [(11, 2, 2 / 11, 0.5, 0.0, 2.75)])
