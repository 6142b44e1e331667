"""Product, revenue and subscription jobs."""

from pyspark.sql import DataFrame, SparkSession

from milemarker.operators import billing, cross_sell, revenue, subscriptions
from milemarker.operators.frames import cast_decimals_to_double
from milemarker.sources.storage import new_scratch_path, materialize
from milemarker.sources.warehouse import Warehouse


def product_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Aggregate sales, cost and margin by product and order channel."""
    return cast_decimals_to_double(
        _compute_product_revenue(Warehouse(spark, warehouse))
    )


def category_revenue(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rank product categories by paid revenue."""
    return cast_decimals_to_double(
        revenue.category_revenue(_compute_product_revenue(Warehouse(spark, warehouse)))
    )


def top_product_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the ten highest-earning combinations of product and order channel."""
    return cast_decimals_to_double(
        revenue.top_product_rows(_compute_product_revenue(Warehouse(spark, warehouse)))
    )


def order_economics(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute each order's value at catalogue prices and its difference from the booked amount."""
    tables = Warehouse(spark, warehouse)
    return cast_decimals_to_double(
        revenue.order_economics(tables.orders, tables.products)
    )


def cohort_payback(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute cumulative margin per owner, net of contact cost, by cohort and month."""
    tables = Warehouse(spark, warehouse)
    return cast_decimals_to_double(
        revenue.cohort_payback(tables.users, tables.touchpoints, tables.orders)
    )


def cross_sell_recommendations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recommend the top three products for each customer based on basket co-occurrence."""
    tables = Warehouse(spark, warehouse)
    return cross_sell.recommend_products(
        cross_sell.customer_baskets(
            tables.users, tables.products, tables.orders, tables.subscriptions
        )
    )


def subscription_terms(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the contract period of each subscription order."""
    tables = Warehouse(spark, warehouse)
    return subscriptions.subscription_terms(
        tables.orders, tables.products, tables.users
    )


def billing_reconciliation(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Match subscription orders to billing periods and write the unbilled orders."""
    tables = Warehouse(spark, warehouse)
    reconciled_orders = materialize(
        billing.billing_reconciliation(
            tables.orders, tables.products, tables.subscriptions
        )
    )
    target = Warehouse(spark, output or new_scratch_path(spark, "billing"))
    target.write(
        "unbilled_orders", reconciled_orders.filter("match_status = 'missing'")
    )
    return cast_decimals_to_double(reconciled_orders)


def subscription_renewals(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute renewal rates by product, expiry month and auto-renew setting."""
    return subscriptions.subscription_renewals(
        Warehouse(spark, warehouse).subscriptions
    )


def daily_subscriber_base(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count subscribers per product and day, with daily gains and losses."""
    return subscriptions.daily_subscriber_base(
        Warehouse(spark, warehouse).subscriptions
    )


def _compute_product_revenue(tables: Warehouse) -> DataFrame:
    return revenue.product_revenue(tables.orders, tables.products)
