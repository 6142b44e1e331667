"""Lifecycle stage history tests with hand-calculated results. The last registration is day 400."""

from milemarker.operators.stages import StageRules, stage_history
from tests.builders import BASE_DATE, day, event, subscription_period, user


def test_stages_start_and_end_on_boundary_days(table):
    users = [user(name) for name in ("buyer", "renewer", "visitor", "fleet")]
    vehicles = [_vehicle("buyer", -10), _vehicle("fleet", 50), _vehicle("fleet", 141)]
    vehicles += [_vehicle("visitor", None), _vehicle("erased", 0)]
    periods = [
        subscription_period("lapses", "renewer", 0, 100),
        subscription_period("renewed early", "renewer", 150, 250),
        subscription_period("renewal", "renewer", 230, 450),
        subscription_period("shorter than the running one", "renewer", 240, 260),
        subscription_period("open-ended", "renewer", 300, None),
        subscription_period("other product", "renewer", 300, 310, product_id="P002"),
        subscription_period("ends before it starts", "visitor", 200, 190),
        subscription_period("hidden by a new vehicle", "fleet", 0, 240),
    ]
    logins = [
        *[event("copy", "buyer", "app_login", 100)] * 2,
        event("other spelling", "buyer", "App_Login", 100),
        event("first", "visitor", "app_login", 100),
        event("29 days later", "visitor", "app_login", 129),
        event("30 days later", "visitor", "app_login", 159),
        event("twice", "visitor", "app_login", 300),
        event("in a day", "visitor", "app_login", 300),
    ]
    assert _runs(table, users, vehicles, periods, logins) == {
        "buyer": [(0, 80, "new_owner"), (81, 400, "dormant")],
        "renewer": [
            (0, 29, "active_owner"),
            (30, 39, "dormant"),
            (40, 100, "renewal_due"),
            (101, 189, "dormant"),
            (190, 229, "renewal_due"),
            (230, 299, "dormant"),
            (300, 310, "renewal_due"),
            (311, 389, "dormant"),
            (390, 400, "renewal_due"),
        ],
        "visitor": [
            (0, 29, "active_owner"),
            (30, 128, "dormant"),
            (129, 129, "active_owner"),
            (130, 299, "dormant"),
            (300, 329, "active_owner"),
            (330, 400, "dormant"),
        ],
        "fleet": [
            (0, 29, "active_owner"),
            (30, 49, "dormant"),
            (50, 231, "new_owner"),
            (232, 240, "renewal_due"),
            (241, 400, "dormant"),
        ],
        "latest": [(400, 400, "active_owner")],
    }


def test_stage_rules_are_configurable(table):
    rules = StageRules(
        new_owner_days=2, renewal_days=1, dormancy_days=5, dormant_logins=0
    )
    source_rows = (
        [_vehicle("u", 0)],
        [subscription_period("s", "u", 0, 20)],
        [event("e", "u", "app_login", 10)],
    )
    assert _runs(table, [user("u")], *source_rows, rules)["u"] == [
        (0, 2, "new_owner"),
        (3, 4, "active_owner"),
        (5, 9, "dormant"),
        (10, 14, "active_owner"),
        (15, 18, "dormant"),
        (19, 20, "renewal_due"),
        (21, 400, "dormant"),
    ]


def _vehicle(user_id: str, purchase_day: int | None) -> dict:
    return {
        "vehicle_id": f"{user_id} {purchase_day}",
        "user_id": user_id,
        "purchase_date": day(purchase_day),
    }


def _runs(table, users, vehicles, periods, events, *rules) -> dict[str, list[tuple]]:
    history_df = stage_history(
        table("app_users", [*users, user("latest", 400)]),
        table("vehicles", vehicles),
        table("subscriptions", periods),
        table("app_events", events),
        *rules,
    )
    intervals_by_user = {}
    for user_id, start_date, end_date, stage, previous_stage in sorted(
        history_df.collect()
    ):
        intervals = intervals_by_user.setdefault(user_id, [])
        assert previous_stage == (intervals[-1][2] if intervals else None)
        intervals.append(
            ((start_date - BASE_DATE).days, (end_date - BASE_DATE).days, stage)
        )
    return intervals_by_user
