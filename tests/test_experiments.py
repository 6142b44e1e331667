"""Tests for variant assignment, significance testing and bootstrap resampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from milemarker.operators import bootstrap, experiments, incrementality
from milemarker.operators.frames import create_local_dataframe
from milemarker.plans import experimentation
from tests.builders import assignment, money, order, touch, collect_tuples

ARMS = ("control", "treatment")
HISTOGRAM_SCHEMA = "variant string, amount long, users long"


def test_assignments_match_planned_shares_and_are_independent_across_experiments(spark):
    users_df = spark.range(30_000).select(
        F.format_string("U%09d", "id").alias("user_id")
    )
    spring_arms, autumn_arms = (
        dict(
            collect_tuples(
                experiments.assign_variants(users_df, name), "user_id", "variant"
            )
        )
        for name in ("spring", "autumn")
    )
    joint_counts = Counter(
        (spring_arms[user_id], autumn_arms[user_id]) for user_id in spring_arms
    )
    for (spring_arm, autumn_arm), count in joint_counts.items():
        share = experiments.ARM_SHARES[spring_arm] * experiments.ARM_SHARES[autumn_arm]
        assert abs(count - 30_000 * share) < 4 * math.sqrt(30_000 * share * (1 - share))
    assert len(joint_counts) == 9


def test_arm_shares_must_sum_to_one(table):
    with pytest.raises(ValueError, match="add up"):
        experiments.assign_variants(
            table("app_users"), "trial", {"control": 0.5, "treatment": 0.4}
        )


def test_sample_ratio_mismatch_detects_users_missing_from_one_arm(spark):
    users_df = spark.range(100_000).select(F.col("id").cast("string").alias("user_id"))
    assigned_df = experiments.assign_variants(users_df, "trial")
    assert set(
        collect_tuples(experiments.sample_ratio_mismatch(assigned_df), "mismatch")
    ) == {(False,)}
    incomplete_df = assigned_df.where(
        (F.col("variant") != "holdout") | ~F.col("user_id").endswith("7")
    )
    assert dict(
        collect_tuples(
            experiments.sample_ratio_mismatch(incomplete_df), "variant", "mismatch"
        )
    )["holdout"]


def test_two_proportion_z_test_on_known_counts(spark):
    outcomes = [("control", int(i < 164)) for i in range(1297)]
    outcomes += [("treatment", int(i < 267)) for i in range(1273)]
    users_df = create_local_dataframe(spark, outcomes, "variant string, won int")
    result = experiments.compare_arms(users_df, "won").first()
    assert (result.absolute_lift, result.relative_lift) == pytest.approx(
        (0.0833, 0.6587), abs=1e-4
    )
    assert (result.ci_low, result.ci_high) == pytest.approx(
        (0.054531, 0.112059), abs=1e-6
    )
    assert result.z_score == pytest.approx(5.651, abs=1e-3)


def test_comparison_metrics_are_null_when_an_arm_is_empty(table):
    assignments_df = table("experiment_assignments", [assignment("a", "control")])
    lift_df = experiments.experiment_lift(assignments_df, table("app_orders"))
    assert collect_tuples(lift_df) == [(1, 0, 0, 0, 0.0, *[None] * 7)]


def test_roi_is_null_when_incremental_cost_is_zero(table):
    user_arms = [
        (f"{arm}{i}", arm) for arm in ("holdout", "control") for i in range(49)
    ]
    assignments_df = table(
        "experiment_assignments", [assignment(*user_arm) for user_arm in user_arms]
    )
    contacted_ids = ("holdout0", "control0")
    touchpoints_df = table(
        "touchpoints",
        [
            touch(user_id, user_id, "sms", 1, touchpoint_cost=money(1))
            for user_id in contacted_ids
        ],
    )
    orders_df = table("app_orders", [order("o", "control0", 3, 80)])
    result_df = incrementality.holdout_incrementality(
        assignments_df, touchpoints_df, orders_df
    )
    assert collect_tuples(result_df) == [("control", 49, 1, 80, 0, 0, None)]


def test_bootstrap_matches_normal_approximation(spark, medium_warehouse, tmp_path):
    users_pdf = experimentation.experiment_user_metrics(
        spark, medium_warehouse
    ).toPandas()
    control, treatment = (
        users_pdf.revenue_30d[users_pdf.variant == arm] for arm in ARMS
    )
    lift = treatment.mean() - control.mean()
    std_error = math.sqrt(
        np.var(control) / len(control) + np.var(treatment) / len(treatment)
    )

    result = experimentation.revenue_lift_bootstrap(
        spark, medium_warehouse, str(tmp_path)
    ).first()
    assert (result.control_users, result.treatment_users) == (
        len(control),
        len(treatment),
    )
    assert result.revenue_lift == pytest.approx(lift)
    assert result.std_error == pytest.approx(std_error, rel=0.1)
    assert result.ci_low == pytest.approx(lift - 1.96 * std_error, abs=0.4 * std_error)
    assert result.ci_high == pytest.approx(lift + 1.96 * std_error, abs=0.4 * std_error)
    assert spark.read.parquet(str(tmp_path / "resampled_lifts.parquet")).count() == 1000


def test_resamples_depend_on_seed_but_not_row_order(spark):
    rows = [(arm, amount, amount % 7 + 1) for arm in ARMS for amount in range(40)]

    def collect_lifts(histogram_rows: list[tuple], seed: int) -> list[tuple]:
        histogram_df = create_local_dataframe(spark, histogram_rows, HISTOGRAM_SCHEMA)
        return sorted(
            collect_tuples(
                bootstrap.resampled_lifts(histogram_df, 20, seed, shard_size=4)
            )
        )

    baseline = collect_lifts(rows, seed=1)
    assert baseline == collect_lifts(rows[::-1], seed=1)
    assert baseline != collect_lifts(rows, seed=2)


def test_sharded_bootstrap_bounds_shard_size_and_resamples_full_arms(spark):
    rows = [("control", 0, 1), *(("treatment", amount, 2) for amount in range(95))]
    histogram_df = create_local_dataframe(spark, rows, HISTOGRAM_SCHEMA)
    shard_sizes = Counter(
        collect_tuples(bootstrap.shard_histogram(histogram_df, 10), "variant", "shard")
    )
    assert (len(shard_sizes), max(shard_sizes.values())) == (11, 10)
    lifts = (
        bootstrap.resampled_lifts(histogram_df, shard_size=10).toPandas().revenue_lift
    )
    assert lifts.mean() == pytest.approx(47, abs=0.3)
    assert lifts.std() == pytest.approx(np.std(range(95)) / math.sqrt(190), rel=0.1)


def test_bootstrap_reports_only_counts_when_an_arm_is_empty(spark):
    histogram_df = create_local_dataframe(
        spark, [("control", 0, 5), ("control", 30, 2)], HISTOGRAM_SCHEMA
    )
    interval_df = bootstrap.bootstrap_interval(
        histogram_df, bootstrap.resampled_lifts(histogram_df, 10)
    )
    assert collect_tuples(interval_df) == [(7, 0, None, None, None, None)]
