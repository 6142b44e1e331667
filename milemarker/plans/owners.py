"""Owner-level attributes, labels and input features for the purchase model."""

from pyspark.sql import DataFrame, SparkSession

from milemarker.operators import enrichment, experiments, features
from milemarker.sources.warehouse import Warehouse


def vehicle_age_and_warranty(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each vehicle's age and remaining warranty as of its owner's registration date."""
    tables = Warehouse(spark, warehouse)
    return enrichment.vehicle_age_and_warranty(tables.vehicles, tables.users)


def renewal_window(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flag whether each owner's renewal is due soon."""
    return enrichment.renewal_window(Warehouse(spark, warehouse).user_features)


def user_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build one wide row per owner: account, primary vehicle, usage snapshot and experiment arm."""
    tables = Warehouse(spark, warehouse)
    return enrichment.user_profile(
        tables.users, tables.vehicles, tables.user_features, tables.assignments
    )


def conversion_label(spark: SparkSession, warehouse: str) -> DataFrame:
    """Label each assigned owner by whether they paid for an order within 30 days."""
    tables = Warehouse(spark, warehouse)
    labelled_df = experiments.conversion_label(tables.assignments, tables.orders)
    return labelled_df.select("user_id", experiments.CONVERTED)


def touch_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return contact, call, referral and contact-pressure features for owners with touchpoints."""
    return features.touch_features(Warehouse(spark, warehouse).touchpoints)


def model_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the purchase model's input per owner: label, 7 categorical and 15 numeric features."""
    return features.model_features(
        user_profile(spark, warehouse),
        Warehouse(spark, warehouse).orders,
        touch_features(spark, warehouse),
    )


def point_in_time_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build each assigned owner's features from data known before assignment, to avoid leakage."""
    tables = Warehouse(spark, warehouse)
    return features.point_in_time_features(
        tables.assignments, tables.touchpoints, tables.events, tables.orders
    )
