"""Tests for operators with windows, stages and rules that differ from the plan defaults."""

from milemarker.operators import (
    experiments,
    subscriptions,
)
from tests.builders import (
    assignment,
    day,
    order,
    subscription_period,
    touch,
    collect_tuples,
)


def test_conversion_label_with_shorter_window(table):
    assignments_df = table(
        "experiment_assignments", [assignment(user_id, "control") for user_id in "ab"]
    )
    orders_df = table("app_orders", [order("o1", "a", 7, 1), order("o2", "b", 8, 1)])
    labelled_df = experiments.conversion_label(assignments_df, orders_df, days=7)
    assert dict(collect_tuples(labelled_df, "user_id", experiments.CONVERTED)) == {
        "a": 1,
        "b": 0,
    }


def test_renewal_labels_with_shorter_grace_period(table):
    periods = [
        subscription_period("prompt", "a", 0, 30),
        subscription_period("slow", "b", 0, 30),
        subscription_period("a again", "a", 33, None),
        subscription_period("b again", "b", 34, None),
    ]
    labelled_df = subscriptions.renewal_labels(
        table("subscriptions", periods), grace_days=3
    )
    assert dict(collect_tuples(labelled_df, "subscription_id", "renewed")) == {
        "prompt": 1,
        "slow": 0,
    }
