"""Seeded random test data that covers the edge cases the schemas allow.

All names, notes and markers are synthetic. The data is skewed: one user and one touchpoint each
account for a third of the fact rows. Dates come from a small set to produce many ties, and every
nullable column contains nulls.
"""

import random
from decimal import Decimal

from milemarker import vocabulary
from tests.builders import (
    assignment,
    day,
    event,
    money,
    order,
    subscription_period,
    touch,
    user,
)

NUM_OWNERS = 90
NUM_TOUCHES = 420
NUM_ORDERS = 150

# Days on and around the boundaries of the 7, 14, 30 and 60 day windows.
DAY_OFFSETS = (
    0,
    1,
    6,
    7,
    8,
    13,
    14,
    15,
    20,
    21,
    29,
    30,
    31,
    37,
    44,
    45,
    59,
    60,
    61,
    75,
    90,
    91,
    130,
)


class _RandomDataGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def maybe(self, value):
        return None if self.random() < 0.12 else value

    def coded(self, values, *invalid_values):
        return self.maybe(self.choice([*values, *values, *invalid_values]))

    def day(self) -> int:
        return self.choice(DAY_OFFSETS)

    def reference(self, prefix: str, count: int) -> str:
        """Return the hot key with probability 1/3, otherwise a random, possibly orphaned, foreign key."""
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(count + count // 10 + 1)}"

    def owner(self) -> str:
        return self.reference("u", NUM_OWNERS)

    def touch(self) -> str | None:
        return self.maybe(self.reference("t", NUM_TOUCHES))

    def product(self) -> str:
        return f"P00{self.randint(1, 9)}"

    def campaign(self) -> str:
        return f"CA0{self.randint(1, 7)}"

    def amount(self) -> float:
        return self.pick(
            0, -12.5, 358.39, 0.01, *(self.uniform(1, 900) for _ in range(4))
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = [
            *rows,
            *self.choices(rows, k=len(rows) // 5),
            *[rows[1]] * (len(rows) // 3),
        ]
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates


def generate_messy_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    user_ids = [f"u{index}" for index in range(NUM_OWNERS)]
    variants = (*vocabulary.VARIANTS, "control", "treatment", "pilot")
    return {
        "app_users": [_random_user(rng, user_id) for user_id in user_ids],
        "vehicles": [_random_vehicle(rng, index) for index in range(3 * NUM_OWNERS)],
        "user_features": [
            _random_snapshot(rng, user_id) for user_id in [*user_ids[:-3], "erased"]
        ],
        "experiment_assignments": [
            assignment(user_id, rng.choice(variants), rng.day())
            for user_id in [*user_ids[:-6], "erased"]
        ],
        "products": [_random_product(rng, index) for index in range(1, 8)],
        "campaigns": [_random_campaign(rng, index) for index in range(1, 7)],
        "touchpoints": rng.with_copies(
            [_random_touch(rng, index) for index in range(NUM_TOUCHES)]
        ),
        "app_events": rng.with_copies(
            [_random_event(rng, index) for index in range(2500)]
        ),
        "app_orders": rng.with_copies(
            [_random_order(rng, index) for index in range(NUM_ORDERS)]
        ),
        "subscriptions": [
            _random_subscription_period(rng, index) for index in range(300)
        ],
        "call_center_contacts": [_random_call(rng, index) for index in range(80)],
        "dealer_leads": [_random_lead(rng, index) for index in range(60)],
    }


def _random_user(rng: _RandomDataGenerator, user_id: str) -> dict:
    return user(
        user_id,
        rng.pick(0, 0, 1, 30, 31, 60, 200),
        city_tier=rng.coded(["T1", "T2"]),
        acquisition_channel=rng.coded(
            ["referral", "unknown", "车展", "Store", "🚗", "ｚ"]
        ),
        lifecycle_stage=rng.coded(vocabulary.LIFECYCLE_STAGES, "Dormant"),
        marketing_consent=rng.coded(vocabulary.CONSENT_LEVELS),
    )


def _random_vehicle(rng: _RandomDataGenerator, index: int) -> dict:
    purchase_day = rng.pick(1, -30, -31, -90, -180, -365, -366, -1080, -1200)
    return {
        "vehicle_id": f"v{index}",
        "user_id": rng.owner(),
        "model_segment": rng.coded(["van", "coupe"]),
        "energy_type": rng.coded(vocabulary.ENERGY_TYPES, "ev"),
        "purchase_date": rng.maybe(day(purchase_day)),
        "has_advanced_driver_assist": rng.coded([0, 1]),
    }


def _random_snapshot(rng: _RandomDataGenerator, user_id: str) -> dict:
    return {
        "user_id": user_id,
        "trips_30d": rng.maybe(rng.randrange(60)),
        "app_sessions_30d": rng.maybe(rng.randrange(4)),
        "remote_commands_30d": None,
        "driving_score": rng.maybe(rng.uniform(40, 100)),
        "energy_efficiency_score": rng.maybe(70.1),
        "service_due_days": rng.coded([-3, 45, 46, 200, 300]),
        "renewal_due_days": rng.coded([-3, 60, 61, 200, 300, 310]),
        "product_affinity_score": rng.coded([0.5, 0.5, 0.4, 0.45, 0.55, rng.random()]),
        "churn_risk_score": rng.maybe(rng.random()),
    }


def _random_product(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "product_id": f"P00{index}",
        "product_category": rng.pick("cover", "Cover", "media"),
        "product_name": rng.pick('the "long", haul', "整车"),
        "list_price": money(rng.pick(0, 10.05, 99.99, 648)),
        "unit_cost": money(rng.pick(5, 61.4)),
        "subscription_months": rng.pick(0, 1, 12),
        "is_bundle": rng.pick(True, False),
    }


def _random_campaign(rng: _RandomDataGenerator, index: int) -> dict:
    channels = ("app_card", "push", "email", "call_center", "sms", "organic")
    creatives = [
        None,
        [],
        [
            {"content_id": "C2"},
            {"content_id": "C1", "content_type": "ZQ-INTERNAL draft"},
        ],
        [{"content_id": None}, {"content_id": "C3"}, {"content_id": "C3"}],
    ]
    return {
        "campaign_id": f"CA0{index}",
        "campaign_name": f"campaign {index}",
        "primary_product_id": rng.product(),
        "start_date": day(7 * index),
        "end_date": day(100 - 10 * index),
        "primary_channel": channels[index - 1],
        "budget": money((None, 0, 25.5)[index % 3]),
        "targeting_rule": rng.maybe("first line\nsecond line"),
        "content_items": creatives[index % 4],
    }


def _random_touch(rng: _RandomDataGenerator, index: int) -> dict:
    return touch(
        f"t{index}",
        rng.owner(),
        rng.pick(*vocabulary.CHANNELS, "sms", "SMS"),
        rng.maybe(rng.day()),
        campaign_id=rng.campaign(),
        touchpoint_rank=rng.coded([1, 2, 3, 4]),
        touchpoint_status=rng.coded(["delivered"] * 3 + ["failed"], "Delivered"),
        touchpoint_cost=money(rng.coded([0, 0.05, 6.5])),
    )


def _random_event(rng: _RandomDataGenerator, index: int) -> dict:
    frequent_events = [
        name for name in vocabulary.EVENT_NAMES if name != vocabulary.UNSUBSCRIBE
    ]
    return event(
        f"e{index}",
        rng.maybe(rng.owner()),
        rng.choice(
            [
                *frequent_events * 6,
                vocabulary.UNSUBSCRIBE,
                "App_Login",
                "feature_use ",
                "解锁",
            ]
        ),
        rng.day(),
        delay=rng.pick(0, 0, 0, 0, 1, 7, 8, 90, -2),
        vehicle_id=rng.maybe(rng.reference("v", 3 * NUM_OWNERS)),
        content_id=rng.coded(["C1", "C2", "C3"]),
        campaign_id=rng.maybe(rng.campaign()),
        channel=rng.coded(["push", "organic"]),
        touchpoint_id=rng.touch(),
    )


def _random_order(rng: _RandomDataGenerator, index: int) -> dict:
    return order(
        f"o{index}",
        rng.owner(),
        rng.day(),
        rng.amount(),
        product_id=rng.product(),
        campaign_id=rng.maybe(rng.campaign()),
        attributed_touchpoint_id=rng.touch(),
        order_channel=rng.coded(["push", "sms"]),
        order_status=rng.pick(
            "paid", "paid", "paid", "paid", "refunded", "pending", "PAID"
        ),
        unit_cost=money(rng.maybe(rng.amount())),
        gross_margin=money(rng.maybe(rng.amount())),
        discount_rate=rng.coded(
            [Decimal("0.5"), Decimal("0.125"), Decimal("1.5"), Decimal(0)]
        ),
    )


def _random_subscription_period(rng: _RandomDataGenerator, index: int) -> dict:
    start_day = rng.day()
    return subscription_period(
        f"s{index}",
        rng.owner(),
        start_day,
        rng.maybe(start_day + rng.pick(-5, 0, 1, 30, 30, 60, 90)),
        product_id=rng.pick("P001", "P001", "P002", "P009"),
        renewal_window=rng.coded(
            ["new_purchase", "renewal_due", "due_soon", "not_due"]
        ),
        subscription_status=rng.coded(vocabulary.SUBSCRIPTION_STATUSES, "cancelled"),
        auto_renew_flag=rng.coded([0, 1]),
    )


def _random_call(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "contact_id": f"c{index}",
        "touchpoint_id": rng.touch(),
        "user_id": rng.owner(),
        "campaign_id": rng.maybe(rng.campaign()),
        "contact_timestamp": day(rng.day()),
        "contact_status": rng.coded(vocabulary.CALL_STATUSES, "voicemail"),
        "talk_seconds": rng.maybe(rng.randrange(600)),
        "agent_note": rng.coded(
            ["zq-internal", "see\nframe_no=0 内部专用", ' a "b", c\\ ']
        ),
    }


def _random_lead(rng: _RandomDataGenerator, index: int) -> dict:
    return {
        "lead_id": f"l{index}",
        "touchpoint_id": rng.touch(),
        "user_id": rng.owner(),
        "lead_type": rng.coded(["routine_service", "warning_light"]),
        "created_at": day(rng.day()),
        "sla_hours": rng.coded([0.7, 24.0, 24.1, 200.5]),
        "converted_order_id": rng.maybe(rng.reference("o", NUM_ORDERS)),
    }
