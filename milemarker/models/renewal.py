"""Renewal propensity model for subscription periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milemarker.models.encoding import fit_fill_values
from milemarker.models.logistic import fit_logistic
from milemarker.operators.features import SNAPSHOT_NUMERIC_FEATURES
from milemarker.operators.joins import salted_join
from milemarker.operators.subscriptions import renewal_labels
from milemarker.sources.storage import materialize

# The flag is categorical so that missing values get their own level. Billing status and window
# labels are excluded: they are set after the outcome and would cause target leakage.
PERIOD_CATEGORIES = ("product_id", "auto_renew_flag")


def renewal_propensity(subscriptions: DataFrame, user_features: DataFrame) -> DataFrame:
    """Predict a calibrated ``renewal_score`` for every period, training on known outcomes."""
    enriched_periods = salted_join(
        renewal_labels(subscriptions),
        user_features,
        ["user_id"],
        spread_by="subscription_id",
        census=subscriptions,
        large=True,
    )
    periods = materialize(
        enriched_periods.select(
            "subscription_id", "renewed", *PERIOD_CATEGORIES, *SNAPSHOT_NUMERIC_FEATURES
        )
    )
    has_label = F.col("renewed").isNotNull()
    _, scored = fit_logistic(
        periods,
        "renewed",
        SNAPSHOT_NUMERIC_FEATURES,
        PERIOD_CATEGORIES,
        balanced=False,
        training=has_label,
        fills=fit_fill_values(periods.filter(has_label), SNAPSHOT_NUMERIC_FEATURES),
    )
    return scored.select(
        "subscription_id", "renewed", F.col("score").alias("renewal_score")
    )
