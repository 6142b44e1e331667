"""Feature drift between each registration cohort and the user base the models were trained on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milemarker.functions.arithmetic import integer_divide
from milemarker.functions.columns import as_indicator, make_struct, explode_structs
from milemarker.operators.features import SNAPSHOT_NUMERIC_FEATURES
from milemarker.operators.ranking import order_statistics
from milemarker.operators.retention import cohort_month
from milemarker.sources.storage import materialize

BINS = 10
MIN_BIN_SHARE = 0.0001
DRIFT_THRESHOLD = 0.1

_MISSING_BIN = BINS


def feature_drift(
    users: DataFrame,
    user_features: DataFrame,
    features: Sequence[str] = SNAPSHOT_NUMERIC_FEATURES,
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and cohort, relative to all users.

    Each feature is binned by its exact deciles over all users, with an extra bin for nulls.
    """
    population = materialize(
        users.join(user_features, "user_id").select(cohort_month(), *features)
    )
    bin_edges = order_statistics(
        population,
        features,
        lambda n: [integer_divide(k * n + BINS - 1, BINS) for k in range(1, BINS)],
    )
    binned = population.select(
        "cohort_month",
        explode_structs(
            make_struct(
                feature_name=F.lit(f), bin=_bin_index(F.col(f), bin_edges.get(f, []))
            )
            for f in features
        ),
    )
    bin_cols = [f"bin_{i}" for i in range(_MISSING_BIN + 1)]
    histograms = binned.groupBy("feature_name", "cohort_month").agg(
        F.count("*").alias("users"),
        *(F.count_if(F.col("bin") == i).alias(name) for i, name in enumerate(bin_cols)),
    )
    psi = sum(map(_psi_term, bin_cols)).alias("stability_index")
    return histograms.select("feature_name", "cohort_month", "users", psi).withColumn(
        "drifted", F.col("stability_index") > DRIFT_THRESHOLD
    )


def _bin_index(value: Column, bin_edges: Sequence[float]) -> Column:
    return F.when(value.isNull(), _MISSING_BIN).otherwise(
        sum(as_indicator(value > edge) for edge in bin_edges)
    )


def _psi_term(bin_count: str) -> Column:
    """Return one bin's contribution to the PSI.

    Both shares are clipped to ``MIN_BIN_SHARE``, so a bin that is empty for all users contributes 0.
    """
    feature_window = Window.partitionBy("feature_name")
    min_share = F.lit(MIN_BIN_SHARE)
    expected = F.greatest(
        F.sum(bin_count).over(feature_window) / F.sum("users").over(feature_window),
        min_share,
    )
    actual = F.greatest(F.col(bin_count) / F.col("users"), min_share)
    return (actual - expected) * F.log(actual / expected)
