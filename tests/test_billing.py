"""Tests comparing billing reconciliation with a sequential FIFO reference implementation."""

import random

from milemarker.plans import commerce
from tests.builders import order, subscription_period, collect_tuples, write_warehouse

PRODUCTS = [
    {"product_id": "P001", "subscription_months": 12},
    {"product_id": "P002", "subscription_months": 0},
]


def test_each_order_matches_earliest_unmatched_period(spark, tmp_path):
    rng = random.Random(3)
    user_ids = ["fleet"] * 20 + [f"u{n}" for n in range(30)]
    orders = [
        order(f"o{n}", rng.choice(user_ids), rng.randrange(90), 5) for n in range(400)
    ]
    periods = [
        subscription_period(f"s{n}", rng.choice(user_ids), rng.randrange(90), None)
        for n in range(300)
    ]
    excluded_orders = [
        order("one-off", "fleet", 1, 5, product_id="P002"),
        order("refund", "fleet", 1, 5, order_status="refunded"),
    ]
    unmatched_periods = sorted(
        (row["start_date"], row["subscription_id"], row["user_id"]) for row in periods
    )
    billed_through = unmatched_periods[-1][0]
    expected = []
    order_queue = sorted(
        (row["order_timestamp"], row["order_id"], row["user_id"]) for row in orders
    )
    for order_date, order_id, user_id in order_queue:
        matched_period = next(
            (
                p
                for p in unmatched_periods
                if p[2] == user_id and 0 <= (p[0] - order_date).days <= 14
            ),
            None,
        )
        if matched_period:
            unmatched_periods.remove(matched_period)
            expected.append(
                (
                    order_id,
                    matched_period[1],
                    (matched_period[0] - order_date).days,
                    "matched",
                )
            )
        else:
            is_pending = (billed_through - order_date).days < 14
            expected.append(
                (order_id, None, None, "pending" if is_pending else "missing")
            )
    warehouse = write_warehouse(
        tmp_path,
        products=PRODUCTS,
        app_orders=orders * 2 + excluded_orders,
        subscriptions=periods,
    )

    result_df = commerce.billing_reconciliation(spark, warehouse, warehouse)

    columns = ("order_id", "subscription_id", "lag_days", "match_status")
    assert sorted(collect_tuples(result_df, *columns)) == sorted(expected)
    unbilled_df = spark.read.parquet(f"{warehouse}/unbilled_orders.parquet")
    assert set(collect_tuples(unbilled_df, *columns)) == {
        row for row in expected if row[3] == "missing"
    }


def test_orders_are_marked_missing_when_there_are_no_subscriptions(spark, tmp_path):
    warehouse = write_warehouse(
        tmp_path, products=PRODUCTS, app_orders=[order("o", "u", 0, 5)]
    )
    result_df = commerce.billing_reconciliation(spark, warehouse)
    assert collect_tuples(result_df) == [("o", "u", "P001", 5, None, None, "missing")]
