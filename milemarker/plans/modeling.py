"""Feature preparation, model training and evaluation jobs."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.models import (
    drift,
    encoding,
    evaluation,
    propensity,
    renewal,
    segments,
    uplift,
)
from milemarker.models.levels import Levels
from milemarker.models.store import load_model, save_model
from milemarker.operators import enrichment, features
from milemarker.operators.experiments import CONVERTED, conversion_label
from milemarker.plans import owners
from milemarker.sources.exports import export_json
from milemarker.sources.storage import new_scratch_path, join_path, materialize
from milemarker.sources.warehouse import Warehouse

METRICS_EXPORT = "model_metrics"
NEW_OWNER_SCORES = "new_owner_scores"


def impute_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Impute missing numeric features with the median and categorical ones with ``unknown``."""
    features_df = _materialized_features(spark, warehouse)
    fill_values = encoding.fit_fill_values(features_df, features.NUMERIC_FEATURES)
    return encoding.impute_features(
        features_df, fill_values, features.CATEGORICAL_FEATURES
    )


def one_hot_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """One-hot encode each owner's categorical features."""
    profile = owners.user_profile(spark, warehouse)
    features_df = materialize(profile.select("user_id", *features.CATEGORICAL_FEATURES))
    return encoding.one_hot_features(features_df, _fit_category_levels(features_df))


def standardize_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return each owner's standardized feature vector, as used by the model."""
    features_df = _materialized_features(spark, warehouse)
    scaler_params = encoding.fit_scaler_params(features_df, features.NUMERIC_FEATURES)
    return encoding.standardize_features(
        features_df, scaler_params, _fit_category_levels(features_df)
    ).select("user_id", "features")


def stratified_split(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split owners deterministically into 70/30 train/test sets, stratified by conversion."""
    labels = _labelled_profile(spark, warehouse).select("user_id", CONVERTED)
    return evaluation.stratified_split(labels, CONVERTED)


def propensity_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit the purchase model on all owners and return their in-sample propensity scores."""
    _, scored_df = propensity.fit_and_score(_materialized_features(spark, warehouse))
    return scored_df.select("user_id", CONVERTED, "score")


def propensity_coefficients(spark: SparkSession, warehouse: str) -> DataFrame:
    """Fit the purchase model and return its coefficients and scaling parameters."""
    model = propensity.fit_propensity(_materialized_features(spark, warehouse))
    return propensity.propensity_coefficients(model)


def train_propensity_model(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    *,
    model_input: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the purchase model on held-out owners and write the ``model_metrics`` record.

    Pass the warehouse's precomputed ``model_features`` as ``model_input`` to reuse them.
    """
    if model_input is None:
        model_input = owners.model_features(spark, warehouse)
    metrics = propensity.model_metrics(model_input)
    now = datetime.datetime.now(datetime.timezone.utc).isoformat(timespec="seconds")
    timestamped_metrics = metrics.withColumn("generated_at", F.lit(now))
    path = export_json(
        timestamped_metrics, output or new_scratch_path(spark, "model"), METRICS_EXPORT
    )
    return spark.read.json(path, metrics.schema)


def fit_purchase_model(spark: SparkSession, warehouse: str, model: str) -> DataFrame:
    """Fit the purchase model on all labelled owners, save it, and return its coefficients."""
    fitted_model = propensity.fit_propensity(_materialized_features(spark, warehouse))
    save_model(fitted_model, model)
    return propensity.propensity_coefficients(fitted_model)


def apply_purchase_model(
    spark: SparkSession, warehouse: str, model: str, output: str
) -> DataFrame:
    """Use a saved model to score owners missing an experiment arm, vehicle or usage snapshot."""
    fitted_model = load_model(spark, model)
    tables = Warehouse(spark, warehouse)
    profiles = enrichment.incomplete_profiles(
        tables.users, tables.vehicles, tables.user_features, tables.assignments
    )
    features_df = features.scoring_features(
        profiles, owners.touch_features(spark, warehouse)
    )
    scores = propensity.propensity_scores(fitted_model, features_df)
    columns = ("user_id", "missing_inputs", "score")
    return Warehouse(spark, output).write(NEW_OWNER_SCORES, scores.select(*columns))


def score_new_owners(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Fit and save the purchase model, then score the owners not in its training set."""
    output = output or new_scratch_path(spark, "scores")
    model_path = join_path(output, "purchase_model")
    fit_purchase_model(spark, warehouse, model_path)
    return apply_purchase_model(spark, warehouse, model_path, output)


def score_calibration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the calibrated conversion rate for each purchase score bin."""
    return propensity.score_calibration(owners.model_features(spark, warehouse))


def roc_auc(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the ROC AUC of the upstream affinity score as a predictor of conversion."""
    return evaluation.roc_auc(
        _affinity_outcomes(Warehouse(spark, warehouse)), CONVERTED
    )


def decile_lift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the conversion lift of the top affinity score decile over the overall rate."""
    return evaluation.decile_lift(
        _affinity_outcomes(Warehouse(spark, warehouse)), CONVERTED
    )


def out_of_time_backtest(spark: SparkSession, warehouse: str) -> DataFrame:
    """Backtest the purchase model on recent months, training only on data available beforehand."""
    tables = Warehouse(spark, warehouse)
    touch_counts = features.touch_features_before_assignment(
        tables.assignments, tables.touchpoints
    )
    profile = owners.user_profile(spark, warehouse)
    features_df = features.model_features(
        profile, tables.orders, touch_counts, keep=["assigned_at"]
    )
    return propensity.out_of_time_backtest(materialize(features_df), tables.orders)


def uplift_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimate the treatment effect on each owner's purchase probability."""
    return uplift.uplift_scores(_labelled_profile(spark, warehouse))


def renewal_propensity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Predict the renewal probability of each subscription period."""
    tables = Warehouse(spark, warehouse)
    return renewal.renewal_propensity(tables.subscriptions, tables.user_features)


def owner_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign each owner to one of four behavioural segments."""
    return segments.owner_segments(Warehouse(spark, warehouse).user_features)


def feature_drift(spark: SparkSession, warehouse: str) -> DataFrame:
    """Measure how each cohort's feature distributions drift from the overall population."""
    tables = Warehouse(spark, warehouse)
    return drift.feature_drift(tables.users, tables.user_features)


def _materialized_features(spark: SparkSession, warehouse: str) -> DataFrame:
    return materialize(owners.model_features(spark, warehouse))


def _fit_category_levels(df: DataFrame) -> Levels:
    return Levels.fit(
        df, features.CATEGORICAL_FEATURES, first_index=len(features.NUMERIC_FEATURES)
    )


def _labelled_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    profile = owners.user_profile(spark, warehouse)
    return conversion_label(profile, Warehouse(spark, warehouse).orders)


def _affinity_outcomes(tables: Warehouse) -> DataFrame:
    scores = tables.user_features.select(
        "user_id", F.col("product_affinity_score").alias("score")
    )
    return conversion_label(tables.assignments, tables.orders).join(scores, "user_id")
