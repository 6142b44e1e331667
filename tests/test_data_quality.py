"""Tests for data quality check thresholds, failure reporting and persisted outputs."""

import pytest

from milemarker.errors import DeliveryRejectedError
from milemarker.operators import quality
from milemarker.operators.checks import add_check_status
from milemarker.operators.frames import create_local_dataframe
from milemarker.plans import data_quality
from milemarker.sources.warehouse import Warehouse
from tests.builders import (
    assignment,
    event,
    order,
    touch,
    collect_tuples,
    user,
    write_warehouse,
)
from tests.comparison import assert_same_rows


def test_check_status_uses_unrounded_fail_rate(spark):
    row_counts = [(1000, 1), (999_999_999, 1_000_000), (0, 0)]
    results_df = add_check_status(
        create_local_dataframe(
            spark, row_counts, "checked_rows long, failed_rows long"
        ),
        "c",
        0.001,
    )
    assert collect_tuples(results_df, "check_status", "fail_rate") == [
        ("pass", 0.001),
        ("warn", 0.001),
        ("pass", 0),
    ]


def test_standalone_balance_check_warns_on_large_single_arm_experiment(spark, tmp_path):
    assignments = [assignment(f"u{i}", "control") for i in range(5000)]
    warehouse = write_warehouse(tmp_path, experiment_assignments=assignments)
    result_df = data_quality.experiment_variant_balance(spark, warehouse)
    assert collect_tuples(result_df, "check_status") == [("warn",)]


def test_large_unbalanced_experiment_warns_only_with_zero_tolerance(table):
    single_arm_df = table(
        "experiment_assignments", [assignment(f"u{i}", "control") for i in range(1000)]
    )
    lenient_df, strict_df = (
        quality.experiment_variant_balance(single_arm_df, tolerance)
        for tolerance in (0.001, 0)
    )
    assert collect_tuples(lenient_df, "check_status", "failed_rows") == [("pass", 1)]
    assert collect_tuples(strict_df, "check_status", "failed_rows") == [("warn", 1)]


@pytest.mark.parametrize(
    ("plan", "checks"),
    [
        (data_quality.unique_keys, 13),
        (data_quality.foreign_keys, 14),
        (data_quality.accepted_values, 10),
        (data_quality.forbidden_terms, 36),
    ],
)
def test_empty_tables_return_passing_row_per_check(
    spark, empty_warehouse, plan, checks
):
    results = collect_tuples(
        plan(spark, empty_warehouse), "check_status", "checked_rows", "fail_rate"
    )
    assert results == [("pass", 0, 0)] * checks


def test_valid_delivery_at_minimum_volume_is_accepted(spark, tmp_path):
    variants = ["control"] * 50 + ["treatment"] * 36 + ["holdout"] * 14
    user_ids = [f"u{i}" for i in range(len(variants))]
    warehouse = write_warehouse(
        tmp_path,
        app_users=map(user, user_ids),
        vehicles=[{"vehicle_id": user_id, "user_id": user_id} for user_id in user_ids],
        experiment_assignments=map(assignment, user_ids, variants),
        touchpoints=[touch(f"t{i}", "u0", "push", 1) for i in range(501)],
        app_events=[event(f"e{i}", "u0", "app_login", 0) for i in range(3001)],
        app_orders=[
            order(f"o{i}", "u0", 1, 0, attributed_touchpoint_id="t0") for i in range(81)
        ],
    )
    assert (
        collect_tuples(data_quality.enforce_acceptance(spark, warehouse), "passed")
        == [(True,)] * 11
    )


def test_rejected_delivery_reports_violated_rules(spark, empty_warehouse):
    with pytest.raises(DeliveryRejectedError, match="minimum_volume") as exc_info:
        data_quality.enforce_acceptance(spark, empty_warehouse)
    assert exc_info.value.violations == {"minimum_volume": 3}


def test_quarantine_rerun_writes_each_order_unchanged_to_exactly_one_table(
    spark, small_warehouse, messy_warehouse, tmp_path
):
    for warehouse in (small_warehouse, messy_warehouse):
        data_quality.order_quarantine(spark, warehouse, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / f"{name}_orders.parquet"))
        for name in ("accepted", "quarantined")
    )
    output_df = accepted_df.union(quarantined_df.drop("reasons"))
    source_df = Warehouse(spark, messy_warehouse).orders.distinct()
    assert_same_rows(output_df.collect(), source_df.collect())
