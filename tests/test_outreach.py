"""Tests for audience exports, the renewal audience merge and frequency capping."""

import csv
from pathlib import Path

import pytest

from milemarker.operators import contact_policy
from milemarker.plans import modeling, outreach
from tests.builders import (
    day,
    event,
    subscription_period,
    touch,
    collect_tuples,
    user,
    write_warehouse,
)


@pytest.fixture(scope="module")
def best_first(spark, medium_warehouse):
    scores = modeling.propensity_scores(spark, medium_warehouse).collect()
    return sorted(scores, key=lambda row: (-row.score, row.user_id))


def test_audience_export_contains_top_scores_in_descending_order(
    spark, medium_warehouse, best_first, tmp_path
):
    audience_df = outreach.export_high_value_audience(
        spark, medium_warehouse, str(tmp_path)
    )
    records = _read_export(tmp_path / "high_value_audience.csv")
    assert list(records[0]) == audience_df.columns
    assert [record["user_id"] for record in records] == [
        row.user_id for row in best_first[:500]
    ]
    scores = [float(record["predicted_conversion_score"]) for record in records]
    assert scores == pytest.approx([row.score for row in best_first[:500]], abs=6e-5)


def test_guarded_audience_applies_suppression_before_size_limit(
    spark, medium_warehouse, best_first, tmp_path
):
    eligible_rows = outreach.suppress_audience(spark, medium_warehouse).collect()
    eligible_ids = {row.user_id for row in eligible_rows}
    expected = [row.user_id for row in best_first if row.user_id in eligible_ids][:60]
    assert expected != [row.user_id for row in best_first[:60]]

    outreach.guarded_audience(spark, medium_warehouse, str(tmp_path), size=60)
    assert [
        record["user_id"] for record in _read_export(tmp_path / "guarded_audience.csv")
    ] == expected


def test_renewal_audience_merge_updates_table_and_is_idempotent(spark, tmp_path):
    warehouse = write_warehouse(
        tmp_path / "warehouse",
        app_users=map(user, ["stays", "renews", "joins", "lapses", "leaves"]),
        app_events=[event("e", "leaves", "push_unsubscribe", 100)],
        subscriptions=[
            subscription_period("s1", "stays", 0, 100),
            subscription_period("s2", "renews", 0, 99),
            subscription_period("s3", "renews", 100, 130),
            subscription_period("s4", "joins", 0, 160),
            subscription_period("s5", "lapses", 0, 70),
            subscription_period("s6", "leaves", 0, 110),
        ],
    )
    output_dir = str(tmp_path / "output")
    expected_expiry_dates = {"stays": day(100), "renews": day(130), "joins": day(160)}

    def run_merge() -> dict[str, str]:
        changes_df = outreach.renewal_audience_merge(spark, warehouse, output_dir)
        target_df = outreach.renewal_audience_table(spark, output_dir).read()
        assert (
            dict(collect_tuples(target_df, "user_id", "expiry_date"))
            == expected_expiry_dates
        )
        return dict(collect_tuples(changes_df, "user_id", "action"))

    assert run_merge() == {
        "stays": "keep",
        "renews": "update",
        "joins": "insert",
        "lapses": "delete",
        "leaves": "delete",
    }
    assert run_merge() == dict.fromkeys(expected_expiry_dates, "keep")


def test_blocked_touchpoints_do_not_count_toward_frequency_cap(table):
    day_offsets = [0, 0, 0, 0, 6, 7, 7, 8, 13, 14]
    sms_touchpoints = [
        touch(f"t{i}", "u", "sms", offset) for i, offset in enumerate(day_offsets)
    ]
    touchpoints_df = table("touchpoints", sms_touchpoints)
    decisions = sorted(contact_policy.apply_frequency_cap(touchpoints_df).collect())
    assert [row.allowed_before for row in decisions] == [0, 1, 2, 3, 3, 0, 1, 2, 3, 1]
    strict_decisions = sorted(
        contact_policy.apply_frequency_cap(touchpoints_df, contacts=1, days=2).collect()
    )
    assert [row.touchpoint_id for row in strict_decisions if row.allowed] == [
        "t0",
        "t4",
        "t7",
        "t8",
    ]


def _read_export(export_dir: Path) -> list[dict[str, str]]:
    (part_file,) = export_dir.glob("part-*")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))
