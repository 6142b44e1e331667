"""Market basket analysis and cross-sell recommendations.

A customer's *basket* is the set of products they hold, so its size is bounded by the catalogue.
Customers with identical baskets get identical recommendations, so rules and recommendations are
computed once per distinct basket and only the final results are joined back to customers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.predicates import is_paid
from milemarker.operators.joins import salted_join
from milemarker.sources.storage import materialize_as_parquet

NUM_RECOMMENDATIONS = 3

_ANTECEDENT_COLUMN = "because_product_id"
_RULE_COLUMNS = (_ANTECEDENT_COLUMN, "shared_holders", "confidence", "lift")


def customer_baskets(
    users: DataFrame, products: DataFrame, orders: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Build a sorted ``basket`` of the products each user has ever paid for or subscribed to.

    Unknown users and products are excluded. Subscriptions count regardless of status.
    """
    user_product_cols = ["user_id", "product_id"]
    user_products = (
        orders.filter(is_paid())
        .select(user_product_cols)
        .union(subscriptions.select(user_product_cols))
    )
    return (
        user_products.join(products, "product_id", "left_semi")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
        .join(users, "user_id", "left_semi")
    )


def association_rules(baskets: DataFrame) -> DataFrame:
    """Compute ``because_product_id`` -> ``product_id`` rules from each ``basket``'s ``count``.

    ``confidence`` is the fraction of the antecedent's holders who also hold the consequent.
    ``lift`` is the confidence divided by the fraction of all customers who hold the consequent.
    """
    cooccurrences = (
        baskets.withColumn(_ANTECEDENT_COLUMN, F.explode("basket"))
        .withColumn("product_id", F.explode("basket"))
        .groupBy(_ANTECEDENT_COLUMN, "product_id")
        .agg(F.sum("count").alias("shared_holders"))
    )
    # A product's highest co-occurrence count is with itself, which equals its total holder count.
    antecedent_count, consequent_count = (
        F.max("shared_holders").over(Window.partitionBy(key))
        for key in (_ANTECEDENT_COLUMN, "product_id")
    )
    confidence = F.col("shared_holders") / antecedent_count
    lift = confidence * baskets.agg(F.sum("count")).scalar() / consequent_count
    rules = cooccurrences.withColumns({"confidence": confidence, "lift": lift})
    return rules.filter(F.col(_ANTECEDENT_COLUMN) != F.col("product_id"))


def recommend_products(
    customers: DataFrame, top_n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Recommend up to ``top_n`` products not already held, for each row of ``customer_baskets``.

    Products are ranked by their highest-confidence rule with an antecedent in the basket; those
    without one are not recommended. Ties between rules and between products are broken by the
    smallest product id.
    """
    customers = materialize_as_parquet(customers)
    baskets = materialize_as_parquet(customers.groupBy("basket").count())
    basket_items = baskets.select(
        "basket", F.explode("basket").alias(_ANTECEDENT_COLUMN)
    )
    candidate_rules = salted_join(
        basket_items,
        association_rules(baskets),
        [_ANTECEDENT_COLUMN],
        spread_by="basket",
        how="inner",
    )
    best_rule = F.min_by(
        F.struct(*_RULE_COLUMNS), F.struct(-F.col("confidence"), _ANTECEDENT_COLUMN)
    )
    confidence_window = Window.partitionBy("basket").orderBy(
        F.desc("rule.confidence"), "product_id"
    )
    top_products = (
        candidate_rules.filter(~F.array_contains("basket", F.col("product_id")))
        .groupBy("basket", "product_id")
        .agg(best_rule.alias("rule"))
        .withColumn("position", F.row_number().over(confidence_window))
        .filter(F.col("position") <= top_n)
    )
    skew_options = {"census": baskets, "weight": "count"}
    recommendations = salted_join(
        customers,
        top_products,
        ["basket"],
        spread_by="user_id",
        how="inner",
        **skew_options
    )
    return recommendations.select("user_id", "position", "product_id", "rule.*")
