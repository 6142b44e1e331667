"""Imputation, one-hot encoding and standardization of model features.

A feature vector holds the imputed numeric columns followed by one 0/1 indicator per category
level. Spark ML's built-in transformers are similar, but they collect the levels to the driver,
approximate the median and scale by the sample standard deviation.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from milemarker.concurrency import run_concurrently
from milemarker.functions.columns import make_struct
from milemarker.models.levels import Levels, indicator_name, category_level
from milemarker.operators.ranking import medians


class ScalerParams(NamedTuple):
    """A numeric column's fill value, and its mean and population stddev after imputation."""

    fill: float
    mean: float = 0.0
    deviation: float = 0.0

    def standardized(self, name: str) -> Column:
        """Impute and scale the column to zero mean and unit variance, or 0 if it was constant."""
        if not self.deviation:
            return F.lit(0.0)
        return (_impute_column(name, self.fill) - self.mean) / self.deviation


def fit_fill_values(df: DataFrame, numeric_cols: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, or 0 if it has no non-null values."""
    column_medians = medians(df, numeric_cols)
    return {name: column_medians.get(name, 0.0) for name in numeric_cols}


def fit_scaler_params(
    df: DataFrame,
    numeric_cols: Sequence[str],
    is_training: Column | bool = True,
    fill_values: Mapping[str, float] | None = None,
) -> dict[str, ScalerParams]:
    """Fit scaler parameters for each numeric column on the rows matching ``is_training``.

    Fill values default to the median over all rows. Non-null values are aggregated concurrently
    with the median computation. Imputed values are constant per column, so their contribution is
    then added in closed form.
    """
    training_df = df.filter(F.lit(is_training)).select(
        *(F.col(name).cast("double") for name in numeric_cols)
    )
    summary = (
        training_df.unpivot([], None, "name", "value")
        .groupBy("name")
        .agg(
            (F.count("value") / F.count("*")).alias("share"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )
    resolved_fill_values, summary_rows = run_concurrently(
        df.sparkSession,
        lambda: fill_values or fit_fill_values(df, numeric_cols),
        summary.collect,
    )
    stats_by_column = {row.name: row for row in summary_rows if row.share}
    return {
        name: _compute_scaler_params(
            resolved_fill_values[name], stats_by_column.get(name)
        )
        for name in numeric_cols
    }


def impute_features(
    df: DataFrame, fill_values: Mapping[str, float], categorical_cols: Sequence[str]
) -> DataFrame:
    """Replace missing numeric values with ``fill_values`` and missing categories with ``unknown``."""
    imputed_cols = {
        name: _impute_column(name, fill_value)
        for name, fill_value in fill_values.items()
    }
    return df.withColumns(
        imputed_cols | {name: category_level(name) for name in categorical_cols}
    )


def one_hot_features(df: DataFrame, levels: Levels) -> DataFrame:
    """Return the active indicator's name and vector index, if any, per user and categorical column."""
    indicator = F.struct("source_column", indicator_name(), "feature_index")
    with_indicators = levels.stored().attach(df, indicator, "_indicators")
    return with_indicators.select("user_id", F.inline(F.array_compact("_indicators")))


def standardize_features(
    df: DataFrame, scaler_params: Mapping[str, ScalerParams], levels: Levels
) -> DataFrame:
    """Add a ``features`` array of all inputs, including indicators, at zero mean and unit variance.

    A scaled indicator takes one of two values. The array of these pairs is about the size of one
    output row, and is the only data that every task needs in full.
    """

    def scale_indicator(value: int) -> Column:
        return F.coalesce(F.try_divide(value - F.col("mean"), "deviation"), F.lit(0.0))

    def select_scaled_value(pair: Column) -> Column:
        return F.when(F.array_contains("_set", pair["index"]), pair["on"]).otherwise(
            pair["off"]
        )

    levels = levels.stored()
    pair = make_struct(
        index="feature_index", off=scale_indicator(0), on=scale_indicator(1)
    )
    pairs = levels.table.agg(F.sort_array(F.collect_list(pair))).scalar()
    numeric_features = F.array(
        *(params.standardized(name) for name, params in scaler_params.items())
    )
    return (
        levels.attach(df, "feature_index", "_set")
        .withColumn("_pairs", pairs)
        .select(
            *df.columns,
            F.concat(
                numeric_features, F.transform("_pairs", select_scaled_value)
            ).alias("features")
        )
    )


def _impute_column(name: str, fill_value: float) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(fill_value))


def _compute_scaler_params(fill_value: float, stats: Row | None) -> ScalerParams:
    if stats is None:
        return ScalerParams(fill_value, fill_value)
    if stats.least == stats.greatest and (
        stats.share == 1 or stats.least == fill_value
    ):
        return ScalerParams(fill_value, stats.least)
    delta = fill_value - stats.mean
    null_fraction = 1 - stats.share
    variance = stats.share * (stats.variance + null_fraction * delta * delta)
    return ScalerParams(
        fill_value, stats.mean + null_fraction * delta, math.sqrt(variance)
    )
