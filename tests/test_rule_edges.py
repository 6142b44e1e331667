"""Boundary-value tests for the operational reports, with hand-calculated expected results."""

import math

import pytest

from milemarker.plans import (
    data_quality,
    experimentation,
    lifecycle,
    owners,
)
from tests.builders import (
    assignment,
    day,
    event,
    money,
    order,
    touch,
    collect_tuples,
    user,
    write_warehouse,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan against a warehouse built from the given rows."""
    return lambda plan, **tables: plan(spark, write_warehouse(tmp_path, **tables))


@pytest.mark.parametrize(
    ("arms", "stray_arms", "surplus"),
    [
        ((36, 50, 8, 6), 0, 1),
        ((35, 51, 7, 7), 3, 0),
        ((50, 35, 15, 0), 1, 1),
        ((44, 36, 20, 0), 0, 1),
        ((51, 28, 21, 0), 3, 1),
    ],
)
def test_acceptance_gate_counts_violations_at_rule_boundaries(
    run, arms, stray_arms, surplus
):
    def pad_rows(rows: list[dict], valid_row: dict, size: int) -> list[dict]:
        return rows + [valid_row] * (size + surplus - len(rows))

    def make_order(
        offset: int,
        revenue: float = 0,
        user_id: str = "u",
        touch_id: str | None = "t",
        **overrides,
    ) -> dict:
        order_id = f"{offset}{revenue}{user_id}{touch_id}{overrides}"
        return order(
            order_id,
            user_id,
            offset,
            revenue,
            attributed_touchpoint_id=touch_id,
            **overrides,
        )

    variant_sizes = zip(("control", "treatment", "holdout", "other"), arms)
    events = [
        event("early", "u", "app_login", 4),
        *[event("nobody's", None, "app_login", 0)] * 2,
    ]
    orders = [
        make_order(4),
        make_order(5, -0.01),
        make_order(5, gross_margin=money(-0.01)),
    ]
    orders += [
        make_order(5, unit_cost=money(-0.01)),
        make_order(0, touch_id=None),
        make_order(5, user_id="x", touch_id="?"),
    ]
    result_df = run(
        data_quality.acceptance_gate,
        app_users=[user("u", 5)],
        vehicles=[{"vehicle_id": f"v{n}", "user_id": "u"} for n in range(3)],
        experiment_assignments=[
            assignment(f"{v}{n}", v) for v, size in variant_sizes for n in range(size)
        ],
        touchpoints=pad_rows(
            [touch("stranger's", "x", "sms", 5)], touch("t", "u", "sms", 5), 500
        ),
        app_events=pad_rows(events, event("on the day", "u", "app_login", 5), 3000),
        app_orders=pad_rows(orders, make_order(5), 80),
    )
    violations = {
        "unique_user_id": 0,
        "unique_vehicle_owner": 2,
        "event_user_known": 2,
        "touch_user_known": 1,
        "order_user_known": 1,
        "order_touch_known": 2,
        "event_after_registration": 1,
        "order_after_touch": 1,
        "money_non_negative": 3,
        "variant_shares": stray_arms,
        "minimum_volume": 0 if surplus else 3,
    }
    assert_same_rows(
        result_df.collect(), [(rule, n, n == 0) for rule, n in violations.items()]
    )


def test_segment_lift_counts_orders_from_day_0_to_30(run):
    order_days = {
        "c1": -1,
        "c2": 31,
        "c3": 30,
        "c4": None,
        "t1": 0,
        "t2": 30,
        "lone": 1,
        "h": 1,
    }
    variant_by_prefix = {
        "c": "control",
        "t": "treatment",
        "l": "treatment",
        "h": "holdout",
    }
    lift_df = run(
        experimentation.experiment_segment_lift,
        app_users=[
            user(name, city_tier=None if name == "lone" else "T1")
            for name in order_days
        ],
        experiment_assignments=[
            assignment(name, variant_by_prefix[name[0]])
            for name in [*order_days, "ceased"]
        ],
        app_orders=[
            order(name, name, offset, 1)
            for name, offset in order_days.items()
            if offset is not None
        ],
    )
    margin = 1.96 * math.sqrt(0.25 * 0.75 / 4)
    assert_same_rows(
        lift_df.filter("dimension = 'city_tier'").drop("dimension").collect(),
        [
            ("T1", 4, 2, 0.25, 1.0, 0.75, 0.75 - margin, 0.75 + margin),
            (None, 0, 1, None, 1.0, None, None, None),
        ],
    )


def test_events_are_sequenced_by_user_date_name_and_id(run):
    sorted_events = [
        event("z", "U", "feature_use", 9),
        event("y", "a", "feature_use", 0),
        event("x", "a", "App_Login", 1),
        event("10", "a", "app_login", 1),
        event("9", "a", "app_login", 1),
        event("0", None, "app_login", 0),
    ]
    sequenced_df = run(lifecycle.sequence_events, app_events=sorted_events[::-1] * 2)
    assert sorted(collect_tuples(sequenced_df, "sequence_id", "event_id")) == [
        (f"E0000000{n}", row["event_id"]) for n, row in enumerate(sorted_events, 1)
    ]


def test_vehicle_age_bucket_and_warranty_change_on_boundary_days(run):
    expected = [
        (-1, "0-30d", 37),
        (29, "0-30d", 36),
        (30, "0-30d", 35),
        (31, "31-90d", 35),
        (90, "31-90d", 33),
        (91, "91-180d", 33),
        (180, "91-180d", 30),
        (181, "181-365d", 30),
        (365, "181-365d", 24),
        (366, "366d+", 24),
        (1079, "366d+", 1),
        (1080, "366d+", 0),
        (2000, "366d+", 0),
    ]
    purchases = [
        *(("u", day(-age)) for age, *_ in expected),
        ("u", None),
        ("erased", day(0)),
    ]
    vehicles = [
        {"vehicle_id": str(n), "user_id": owner, "purchase_date": purchase_date}
        for n, (owner, purchase_date) in enumerate(purchases)
    ]
    ages_df = run(
        owners.vehicle_age_and_warranty, app_users=[user("u")], vehicles=vehicles
    )
    assert_same_rows(
        ages_df.drop("vehicle_id", "user_id").collect(), expected + [(None,) * 3] * 2
    )
