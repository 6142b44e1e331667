"""Tests comparing cross-sell recommendations with hand-computed results."""

from milemarker.plans import commerce
from tests.builders import order, subscription_period, user, write_warehouse
from tests.comparison import assert_same_rows


def test_recommends_top_three_by_confidence_and_breaks_ties_by_product_id(
    spark, tmp_path
):
    products_by_user = {
        "all": "ABCDE",
        "two": "AE",
        "one": "AA?",
        "other": "B",
        "erased": "AB",
    }
    orders = [
        order(f"{user_id}{n}", user_id, 0, 5, product_id=product)
        for user_id, products in products_by_user.items()
        for n, product in enumerate(products)
    ]
    unpaid_orders = [
        order(status, "none", 0, 5, product_id="A", order_status=status)
        for status in ("refunded", "PAID")
    ]
    warehouse = write_warehouse(
        tmp_path,
        app_users=[user(user_id) for user_id in ("all", "two", "one", "other", "none")],
        products=[{"product_id": product} for product in "ABCDEF"],
        app_orders=orders * 2 + unpaid_orders,
        subscriptions=[
            subscription_period(
                "s", "other", 0, 1, product_id="C", subscription_status="expired"
            )
        ],
    )

    result_df = commerce.cross_sell_recommendations(spark, warehouse)

    # Support counts across the four customers: A = 3; B, C and E = 2; D = 1.
    expected = [
        ("one", 1, "E", "A", 2, 2 / 3, 4 / 3),
        ("one", 2, "B", "A", 1, 1 / 3, 2 / 3),
        ("one", 3, "C", "A", 1, 1 / 3, 2 / 3),
        ("two", 1, "B", "E", 1, 0.5, 1.0),
        ("two", 2, "C", "E", 1, 0.5, 1.0),
        ("two", 3, "D", "E", 1, 0.5, 2.0),
        ("other", 1, "A", "B", 1, 0.5, 2 / 3),
        ("other", 2, "D", "B", 1, 0.5, 2.0),
        ("other", 3, "E", "B", 1, 0.5, 1.0),
    ]
    assert_same_rows(result_df.collect(), expected)
