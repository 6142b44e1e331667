"""Tests for streaming jobs with late data, redelivery, restarts and micro-batch replay."""

import os
from collections import Counter
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from milemarker.sources.batch_table import BatchTable
from milemarker.streaming.activity import DailyActivity, ServiceActiveRate, UserActivity
from milemarker.streaming.event_load import EventLoader
from milemarker.streaming.experiment_monitor import ExperimentMonitor
from milemarker.streaming.feeds import read_feed, deduplicate_within_partitions
from milemarker.streaming.job import STATE_STORE_CONF, StreamJob
from milemarker.streaming.responses import TouchResponses
from milemarker.streaming.suppression import SuppressionList
from tests.builders import (
    arrow_table,
    assignment,
    day,
    event,
    order,
    touch,
    collect_tuples,
    user,
)
from tests.comparison import assert_same_rows


class StreamJobHarness:
    """Runs a job on extracts that a test adds to its feeds, resuming from the checkpoint."""

    def __init__(
        self, spark, folder: Path, job_factory: Callable[..., StreamJob], *static_dfs
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.fixed = static_dfs
        self.job = job_factory(spark, str(folder / "output"))
        for name in self.job.feeds:
            (folder / name).mkdir()

    def run(self, **extracts: list[dict]) -> list[tuple]:
        for name, rows in extracts.items():
            file_index = len(list((self.folder / name).iterdir()))
            pq.write_table(
                arrow_table(name, rows), self.folder / name / f"{file_index}.parquet"
            )
        feeds = [
            read_feed(self.spark, str(self.folder / name), name)
            for name in self.job.feeds
        ]
        self.job.run(*feeds, *self.fixed)
        return sorted(collect_tuples(self.job.read()))

    def last_changes(self, table_name: str) -> list[dict]:
        """Return the rows written by the latest merge into the given output table."""
        merge_dirs = (self.folder / "output" / table_name).iterdir()
        return pq.read_table(
            max(merge_dirs, key=lambda path: int(path.name.split("=")[1]))
        ).to_pylist()

    def crash_after_writing(self, **extracts: list[dict]) -> None:
        """Fail between a micro-batch's writes and its commit, so that the next run replays it."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            def process_and_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise RuntimeError("power cut")

            return original_foreach_batch(writer, process_and_fail)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="power cut"):
                self.run(**extracts)


def test_deduplicates_hot_key_to_one_row_per_partition(spark):
    skewed_df = spark.range(3000, numPartitions=2).select(
        (F.col("id") % 2 * F.col("id")).alias("key")
    )
    key_counts = Counter(
        row.key for row in deduplicate_within_partitions(skewed_df).collect()
    )
    assert key_counts == {0: 2, **dict.fromkeys(range(1, 3000, 2), 1)}


def test_each_event_is_stored_unchanged_or_quarantined_exactly_once(
    spark, table, tmp_path
):
    on_time = event("e1", "a", "app_login", 0, content_id="C1", touchpoint_id="t1")
    months_late = event("e2", "a", "feature_use", 0, delay=200)
    missing_user = event("e3", None, "app_login", 0, delay=1)
    future_dated = event("e4", "a", "app_login", 9, delay=-1)
    harness = StreamJobHarness(spark, tmp_path, EventLoader)

    assert harness.run() == []
    harness.crash_after_writing(app_events=[on_time, on_time, missing_user])
    summary = harness.run(app_events=[on_time, missing_user, months_late, future_dated])

    assert summary == [(day(0), 2, 1, 1), (day(9), 0, 1, 0)]
    expected_df = table("app_events", [on_time, months_late])
    assert_same_rows(harness.job.stored.read().collect(), expected_df.collect())
    assert all(
        f"event_timestamp={day(0)}" in path
        for path in harness.job.stored.read().inputFiles()
    )
    reasons = sorted(
        collect_tuples(harness.job.quarantine.read(), "event_id", "reason")
    )
    assert reasons == [("e3", "missing_user"), ("e4", "dated_after_arrival")]


def test_writes_one_file_per_day_without_range_partitioning(
    spark, tmp_path, monkeypatch, capsys
):
    original_write = BatchTable.write

    def explain_and_write(batch_table, df, batch_id):
        df.explain()
        original_write(batch_table, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", explain_and_write)
    harness = StreamJobHarness(spark, tmp_path, EventLoader)

    summary = harness.run(
        app_events=[event(f"e{n}", "a", "app_login", n % 2) for n in range(60)]
    )

    assert summary == [(day(0), 30, 0, 0), (day(1), 30, 0, 0)]
    assert len(harness.job.stored.read().inputFiles()) == 2
    assert "rangepartitioning" not in capsys.readouterr().out


def test_out_of_order_event_is_counted_without_replacing_latest_event(spark, tmp_path):
    login = event("e2", "a", "app_login", 5)
    harness = StreamJobHarness(spark, tmp_path, UserActivity)
    harness.run(
        app_events=[
            login,
            event("e3", "a", "feature_use", 5),
            event("e4", "b", "other", 1),
        ]
    )
    late_event = event("e9", "a", "push_unsubscribe", 1, delay=90)
    harness.crash_after_writing(
        app_events=[login, late_event, event("e5", None, "app_login", 6)]
    )
    assert harness.run() == [
        ("a", day(1), day(5), 3, 1, 1, "feature_use", True),
        ("b", day(1), day(1), 1, 0, 0, "other", False),
    ]


def test_daily_counts_are_exact_and_clock_skew_does_not_mark_events_late(
    spark, tmp_path
):
    on_time = event("a", "a", "app_login", 0)
    too_late = event("e2", "c", "app_login", 0, delay=8)
    harness = StreamJobHarness(spark, tmp_path, DailyActivity)
    harness.run(
        app_events=[on_time, too_late, event("e3", "a", "app_login", 900, delay=-900)]
    )
    counts = harness.run(
        app_events=[
            on_time,
            too_late,
            event("e4", "a", "app_login", 0, delay=1),
            event("e5", "b", "app_login", 0, delay=7),
            event("e6", None, "app_login", 0),
            event("e7", "a", "App_Login", 0, delay=30),
        ]
    )
    assert counts == [
        (day(0), "App_Login", 0, 0, 1),
        (day(0), "app_login", 4, 2, 1),
        (day(900), "app_login", 1, 1, 0),
    ]
    assert sorted(collect_tuples(harness.job.late_events(), "event_id")) == [
        ("e2",),
        ("e7",),
    ]


def test_service_active_owner_is_counted_once_regardless_of_event_delay(
    spark, table, tmp_path
):
    users_df = table("app_users", [user("a", 0), user("b", 0), user("c", 40)])
    harness = StreamJobHarness(spark, tmp_path, ServiceActiveRate, users_df)
    assert harness.run() == [("2025-01", 2, 0, 0), ("2025-02", 1, 0, 0)]
    harness.crash_after_writing(
        app_events=[event("e1", "a", "feature_use", 30, delay=300)]
    )
    rates = harness.run(
        app_events=[
            event("e2", "a", "order_create", 3),
            event("e3", "b", "feature_use", 31),
            event("e4", "c", "app_login", 41),
            event("e5", "stranger", "feature_use", 1),
        ]
    )
    assert rates == [("2025-01", 2, 1, 0.5), ("2025-02", 1, 0, 0)]

    harness.run(
        app_events=[
            event("e6", "c", "feature_use", 40),
            event("e7", "a", "feature_use", 0),
        ]
    )
    assert [
        row["cohort_month"] for row in harness.last_changes("service_active_rate")
    ] == ["2025-02"]


def test_response_joins_touchpoint_in_either_arrival_order_across_restarts(
    spark, tmp_path
):
    early_touch = touch("t1", "a", "push", 0)
    early_click = event("e1", "someone else", "content_click", 14, touchpoint_id="t2")
    harness = StreamJobHarness(spark, tmp_path, TouchResponses)
    assert harness.run(touchpoints=[early_touch], app_events=[early_click]) == []
    harness.crash_after_writing(
        touchpoints=[
            early_touch,
            touch("t2", "b", "sms", 0),
            touch("t3", "b", "sms", 0, touchpoint_status="failed"),
            touch("t4", "b", "sms", None),
        ],
        app_events=[
            early_click,
            event("e2", "a", "purchase_intent", 0, delay=400, touchpoint_id="t1"),
            event("e3", "a", "content_click", 15, touchpoint_id="t1"),
            event("e4", "a", "content_click", -1, touchpoint_id="t1"),
            event("e5", "b", "content_click", 1, touchpoint_id="t3"),
            event("e6", "b", "content_click", 1, touchpoint_id="t4"),
            event("e7", "a", "content_exposure", 1, touchpoint_id="t1"),
            event(
                "e8",
                "a",
                "content_click",
                1,
                touchpoint_id="t1",
                event_timestamp=date.max,
            ),
        ],
    )
    assert harness.run() == [
        ("e1", "t2", "content_click", "b", "CA01", "sms", 14),
        ("e2", "t1", "purchase_intent", "a", "CA01", "push", 0),
    ]


def test_late_arriving_older_order_backdates_conversion(spark, table, tmp_path):
    assignments = [
        assignment("a", "control"),
        assignment("b", "control"),
        assignment("c", "holdout"),
    ]
    harness = StreamJobHarness(
        spark, tmp_path, ExperimentMonitor, table("experiment_assignments", assignments)
    )
    redelivered_order = order("o1", "a", 20, 100)
    harness.run(
        app_orders=[
            redelivered_order,
            order("o2", "b", 31, 7),
            order("o3", "unassigned", 1, 7),
        ]
    )
    harness.crash_after_writing(
        app_orders=[
            redelivered_order,
            order("o4", "a", 3, 50),
            order("o5", "a", 20, -10),
        ]
    )
    curves = {row[:2]: row[2:] for row in harness.run()}
    assert len(curves) == 2 * 31
    assert curves["control", 2] == (2, 0, 0, 0)
    assert curves["control", 3] == curves["control", 19] == (2, 1, 0.5, 50)
    assert curves["control", 30] == (2, 1, 0.5, 140)
    assert curves["holdout", 30] == (1, 0, 0, 0)

    harness.run(app_orders=[redelivered_order, order("o6", "b", 29, 1)])
    changed_rows = harness.last_changes("experiment_monitor")
    assert [(row["converted_users"], row["revenue"]) for row in changed_rows] == [
        (2, 141)
    ] * 2


def test_contact_pressure_below_threshold_persists_across_restarts(
    spark, table, tmp_path
):
    def make_pressure_touch(touch_id: str, owner: str) -> dict:
        return touch(
            touch_id, owner, "sms", None, touchpoint_rank=3, touchpoint_status="failed"
        )

    opted_out = user("silent", marketing_consent="opt_out")
    owners = [opted_out, user("pressed"), user("spared"), user("gone")]
    harness = StreamJobHarness(
        spark, tmp_path, SuppressionList, table("app_users", owners)
    )
    initial_touches = [
        make_pressure_touch(f"{owner}{n}", owner)
        for owner in ("pressed", "spared")
        for n in (1, 2)
    ]
    unsubscribe = event("e1", "gone", "push_unsubscribe", 9)
    suppressed = harness.run(touchpoints=initial_touches, app_events=[unsubscribe])
    assert suppressed == [
        ("gone", False, True, False, day(9)),
        ("silent", True, False, False, None),
    ]

    harness.crash_after_writing(
        touchpoints=[*initial_touches, make_pressure_touch("pressed3", "pressed")],
        app_events=[
            event("e2", "gone", "push_unsubscribe", 2, delay=60),
            event("e3", "stranger", "push_unsubscribe", 2),
        ],
    )
    assert harness.run() == [
        ("gone", False, True, False, day(2)),
        ("pressed", False, False, True, None),
        ("silent", True, False, False, None),
    ]


def test_unsubscribe_arriving_before_user_record_still_suppresses_user(
    spark, table, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, SuppressionList, table("app_users"))
    assert harness.run(app_events=[event("e", "new", "push_unsubscribe", 0)]) == []
    harness.fixed = [table("app_users", [user("new")])]
    assert harness.run() == [("new", False, True, False, day(0))]


def test_extract_with_old_modification_time_is_not_skipped(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, UserActivity)
    harness.run(app_events=[event("e1", "a", "app_login", 0)])
    delayed_path = tmp_path / "app_events" / "delayed.parquet"
    pq.write_table(
        arrow_table("app_events", [event("e2", "b", "app_login", 0)]), delayed_path
    )
    one_year_ago = delayed_path.stat().st_mtime - 365 * 24 * 3600
    os.utime(delayed_path, (one_year_ago, one_year_ago))
    assert [row[0] for row in harness.run()] == ["a", "b"]


def test_job_with_trigger_interval_stays_active_and_restores_session_conf(
    spark, tmp_path
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    job = UserActivity(spark, str(tmp_path / "output"), interval="100 milliseconds")
    (query,) = job.start(read_feed(spark, str(feed_dir), "app_events"))
    try:
        extract_path = tmp_path / "extract.parquet"
        pq.write_table(
            arrow_table("app_events", [event("e", "a", "app_login", 0)]), extract_path
        )
        (feed_dir / extract_path.name).hardlink_to(extract_path)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_tuples(job.read(), "user_id", "logins") == [("a", 1)]
    assert not STATE_STORE_CONF.keys() & spark.conf.getAll.keys()
    assert list((tmp_path / "output").rglob("*.changelog"))
