"""Tests for the purchase propensity model against a reference solution and on held-out data."""

import datetime
import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from milemarker.models import encoding
from milemarker.models.levels import Levels
from milemarker.operators import joins
from milemarker.operators.experiments import CONVERTED
from milemarker.operators.features import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    TOUCH_COUNT_FEATURES,
)
from milemarker.operators.frames import create_local_dataframe
from milemarker.plans import modeling, owners
from milemarker.sources.storage import materialize
from tests.builders import collect_tuples
from tests.textbook_model import TextbookModel, auc, decile_rates, encode


@pytest.fixture(scope="module")
def features(spark, messy_warehouse):
    return materialize(owners.model_features(spark, messy_warehouse))


@pytest.fixture(scope="module")
def textbook(features) -> tuple[pd.DataFrame, TextbookModel]:
    features_pdf = features.toPandas().set_index("user_id").sort_index()
    encoded_pdf = encode(features_pdf, learned_from=features_pdf)
    return encoded_pdf, TextbookModel.fit(encoded_pdf, features_pdf[CONVERTED])


def test_feature_vectors_are_scaled_by_population_stddev(
    spark, messy_warehouse, textbook
):
    encoded_pdf, model = textbook
    vectors = sorted(modeling.standardize_features(spark, messy_warehouse).collect())
    expected = model.design(encoded_pdf)[:, :-1]
    np.testing.assert_allclose([row.features for row in vectors], expected, atol=1e-10)


def test_scores_match_reference_model(spark, messy_warehouse, textbook):
    encoded_pdf, model = textbook
    scores = sorted(modeling.propensity_scores(spark, messy_warehouse).collect())
    assert [row.user_id for row in scores] == list(encoded_pdf.index)
    np.testing.assert_allclose(
        [row.score for row in scores], model.score(encoded_pdf), atol=1e-5
    )


def test_coefficients_match_reference_model(spark, messy_warehouse, textbook):
    encoded_pdf, model = textbook
    result_pdf = modeling.propensity_coefficients(spark, messy_warehouse).toPandas()
    assert list(result_pdf.feature_name) == [*encoded_pdf.columns, "intercept"]
    np.testing.assert_allclose(result_pdf.coefficient, model.weights, atol=1e-4)
    np.testing.assert_allclose(
        result_pdf.feature_mean, [*model.means, np.nan], atol=1e-10
    )
    np.testing.assert_allclose(
        result_pdf.feature_stddev, [*model.deviations, np.nan], atol=1e-10
    )
    assert list(result_pdf.coefficient[result_pdf.feature_stddev == 0]) == [0, 0]


def test_unseen_category_sets_no_one_hot_indicator(spark):
    schema = "user_id string, trips int, tier string"
    train_df = create_local_dataframe(
        spark, [("x", 4, "T1"), ("y", None, None)], schema
    )
    scaler_params = encoding.fit_scaler_params(train_df, ["trips"])
    levels = Levels.fit(train_df, ["tier"], 1)
    test_df = create_local_dataframe(spark, [("a", None, "T9"), ("b", 1, None)], schema)
    scaled_df = encoding.standardize_features(test_df, scaler_params, levels).orderBy(
        "user_id"
    )
    assert collect_tuples(scaled_df, "features") == [([0, -1, -1],), ([0, -1, 1],)]
    assert collect_tuples(encoding.one_hot_features(test_df, levels)) == [
        ("b", "tier", "tier_unknown", 2)
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_only_high_cardinality_feature_uses_shuffle_join(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    columns = dict.fromkeys(CATEGORICAL_FEATURES, F.col("id") % 3) | {
        "model_segment": F.col("id") % 500
    }
    df = materialize(
        spark.range(1000).withColumns(columns).withColumnRenamed("id", "user_id")
    )
    indicators_df = encoding.one_hot_features(df, Levels.fit(df, CATEGORICAL_FEATURES))

    indicators_df.explain()
    plan_text = capsys.readouterr().out
    for name in set(CATEGORICAL_FEATURES) - {"model_segment"}:
        assert re.search(rf"BroadcastHashJoin \[concat\({name}", plan_text)
    assert plan_text.count("SortMergeJoin") == 1
    assert all(
        "model_segment" in key
        for key in re.findall(r"hashpartitioning\((.*)", plan_text)
    )
    single_user_df = indicators_df.where("user_id = 499")
    assert sorted(collect_tuples(single_user_df, "feature_index")) == [
        (i,) for i in (1, 4, 7, 10, 456, 513, 516)
    ]


def test_training_materializes_features_twice_and_scores_once(
    spark, messy_warehouse, monkeypatch
):
    materialized_columns, sc = [], spark.sparkContext
    df_class = type(spark.range(0))
    original_fit = LogisticRegression.fit

    def spy_on(method, get_df):
        return lambda self, *args: materialized_columns.append(
            get_df(self).columns
        ) or method(self, *args)

    def fit_in_separate_job_group(*args):
        sc.setLocalProperty("spark.jobGroup.id", "optimiser")
        model = original_fit(*args)
        sc.setLocalProperty("spark.jobGroup.id", "training")
        return model

    monkeypatch.setattr(
        df_class, "checkpoint", spy_on(df_class.checkpoint, lambda df: df)
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", spy_on(DataFrameWriter.parquet, _get_writer_df)
    )
    monkeypatch.setattr(LogisticRegression, "fit", fit_in_separate_job_group)
    sc.setLocalProperty("spark.jobGroup.id", "training")
    try:
        modeling.train_propensity_model(spark, messy_warehouse)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert sum("trips_30d" in columns for columns in materialized_columns) == 2
    assert sum("score" in columns for columns in materialized_columns) == 1
    # Optimiser jobs (one per iteration) are excluded because their count depends on the data.
    assert 40 < len(sc.statusTracker().getJobIdsForGroup("training")) <= 62


@pytest.fixture(scope="module")
def held_out(spark, medium_warehouse) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """Return the training set, test set and test scores from a model fitted on the training set."""
    features_pdf = owners.model_features(spark, medium_warehouse).toPandas()
    features_pdf = features_pdf.merge(
        modeling.stratified_split(spark, medium_warehouse).toPandas()
    )
    train, test = (
        features_pdf[features_pdf.split == split_name]
        for split_name in ("train", "test")
    )
    model = TextbookModel.fit(
        encode(train, learned_from=features_pdf), train[CONVERTED]
    )
    return train, test, model.score(encode(test, learned_from=features_pdf))


def test_calibration_corrects_for_class_balancing(spark, medium_warehouse, held_out):
    train, test, scores = held_out
    base_rate = train[CONVERTED].mean()
    odds = scores / (1 - scores) * base_rate / (1 - base_rate)
    ranked_pdf = test.assign(chance=odds / (1 + odds)).sort_values(
        "chance", ascending=False
    )
    expected = ranked_pdf.groupby(10 * np.arange(len(test)) // len(test))[
        ["chance", CONVERTED]
    ]

    result_pdf = modeling.score_calibration(spark, medium_warehouse).toPandas()
    rates = result_pdf[["predicted_rate", "observed_rate"]]
    np.testing.assert_allclose(rates, expected.mean(), atol=1e-5)
    assert rates.predicted_rate.mean() == pytest.approx(
        rates.observed_rate.mean(), abs=0.02
    )


def test_backtest_trains_only_on_data_available_before_each_month(
    spark, medium_warehouse
):
    point_in_time_df = owners.point_in_time_features(spark, medium_warehouse).select(
        "user_id", *TOUCH_COUNT_FEATURES
    )
    dates_df = owners.user_profile(spark, medium_warehouse).select(
        "user_id", "assigned_at"
    )
    features_df = owners.model_features(spark, medium_warehouse).drop(
        *TOUCH_COUNT_FEATURES
    )
    features_pdf = (
        features_df.join(point_in_time_df, "user_id")
        .join(dates_df, "user_id")
        .toPandas()
    )
    assigned_at = pd.to_datetime(features_pdf.assigned_at)

    results = sorted(modeling.out_of_time_backtest(spark, medium_warehouse).collect())
    assert [row.test_month for row in results] == ["2024-06", "2024-07", "2024-08"]
    for result in results:
        train = features_pdf[
            (pd.Timestamp(result.test_month) - assigned_at).dt.days > 30
        ]
        test = features_pdf[assigned_at.dt.strftime("%Y-%m") == result.test_month]
        model = TextbookModel.fit(encode(train, learned_from=train), train[CONVERTED])
        scores = model.score(encode(test, learned_from=train))
        labels = test[CONVERTED]
        lift = decile_rates(test, scores)[0] / labels.mean()
        expected = (len(train), len(test), labels.sum(), auc(scores, labels), lift)
        assert result[1:] == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize(
    "plan",
    [
        modeling.standardize_features,
        modeling.stratified_split,
        modeling.propensity_scores,
        modeling.out_of_time_backtest,
        modeling.uplift_scores,
        modeling.renewal_propensity,
        modeling.owner_segments,
    ],
)
def test_empty_warehouse_returns_no_rows(spark, empty_warehouse, plan):
    assert plan(spark, empty_warehouse).collect() == []


def _get_writer_df(writer: DataFrameWriter):
    return writer._df


def _make_labelled_df(spark, num_users: int, num_converted: int):
    rows = [(str(i), int(i < num_converted)) for i in range(num_users)]
    return create_local_dataframe(spark, rows, f"user_id string, {CONVERTED} int")
