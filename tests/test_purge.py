"""Tests for purging erased accounts' data from the warehouse."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milemarker.errors import TableError
from milemarker.operators import erasure, joins
from milemarker.plans.purge import AUDIT_FOLDER, PURGE_ORDER, purge_erased_owners
from milemarker.sources.warehouse import Warehouse
from tests.builders import event, order, touch, collect_tuples, user, write_warehouse
from tests.comparison import assert_same_rows

# Only user "kept" still has an account. Every ID belonging to an erased account contains "gone".
ROWS = {
    "app_users": [user("kept")],
    "vehicles": [
        {"vehicle_id": "v1", "user_id": "kept"},
        {"vehicle_id": "v-gone", "user_id": "gone"},
    ],
    "touchpoints": [
        touch("t1", "kept", "sms", 0),
        *[touch("t-gone", "gone", "sms", 0)] * 2,
    ],
    "app_events": [
        event("e1", "kept", "app_login", 0, vehicle_id="v1", touchpoint_id="t-gone"),
        *[
            event(
                "e2", None, "app_login", 0, vehicle_id="v-gone", touchpoint_id="nowhere"
            )
        ]
        * 2,
        event("e-gone", "gone", "app_login", 0, touchpoint_id="t-gone"),
        event("e-gone-too", "gone too", "app_login", 0, touchpoint_id="t1"),
    ],
    "app_orders": [
        order("o1", "kept", 0, 5, attributed_touchpoint_id="t-gone"),
        order("o-gone", "gone", 0, 5),
    ],
    "dealer_leads": [
        {
            "lead_id": "l1",
            "user_id": "kept",
            "touchpoint_id": "t1",
            "converted_order_id": "o-gone",
        }
    ],
}
EXPECTED_COUNTS = dict.fromkeys(PURGE_ORDER, (0, 0, 0, 0, 0)) | {
    "vehicles": (1, 1, 0, 1, 0),
    "touchpoints": (1, 2, 0, 1, 0),
    "app_events": (2, 2, 3, 3, 3),
    "app_orders": (1, 1, 1, 1, 0),
    "dealer_leads": (0, 0, 1, 1, 1),
}
EXPECTED_REMAINING_EVENTS = [
    ("e1", "v1", None),
    ("e2", None, "nowhere"),
    ("e2", None, "nowhere"),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, write_warehouse(tmp_path, **ROWS))


def test_purge_resumes_after_failed_write_and_removes_all_erased_ids(
    warehouse, monkeypatch
):
    original_write = Warehouse.write

    def fail_on_orders(self, name, rows):
        failing_df = rows.withColumn(
            "order_channel", F.raise_error("disk full").cast("string")
        )
        return original_write(self, name, failing_df if name == "app_orders" else rows)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(Warehouse, "write", fail_on_orders)
        _run_purge(warehouse)
    with pytest.raises(TableError, match="has not finished"):
        warehouse.read("app_orders")

    assert _run_purge(warehouse) == EXPECTED_COUNTS
    remaining_events = collect_tuples(
        warehouse.events, "event_id", "vehicle_id", "touchpoint_id"
    )
    assert_same_rows(remaining_events, EXPECTED_REMAINING_EVENTS)
    for file in filter(Path.is_file, Path(warehouse.folder).rglob("*")):
        contents = (
            pq.read_table(file).to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        assert "gone" not in str(contents), file
    (audit_file,) = Path(warehouse.folder, AUDIT_FOLDER).glob("*/part-*")
    audit_records = [
        tuple(json.loads(line).values()) for line in audit_file.read_text().splitlines()
    ]
    assert {
        name: tuple(counts) for name, *counts, _ in audit_records
    } == EXPECTED_COUNTS

    files_before_rerun = warehouse.events.inputFiles()
    assert _run_purge(warehouse) == {
        name: (0, 0, 0, *counts[3:]) for name, counts in EXPECTED_COUNTS.items()
    }
    assert warehouse.events.inputFiles() == files_before_rerun
    assert len(list(Path(warehouse.folder, AUDIT_FOLDER).iterdir())) == 2


def test_late_arriving_rows_fail_purge_and_are_removed_on_retry(warehouse, table):
    assert _run_purge(warehouse, "dealer_leads") == {
        "dealer_leads": EXPECTED_COUNTS["dealer_leads"]
    }
    warehouse.write(
        "dealer_leads", table("dealer_leads", [{"lead_id": "l2", "user_id": "gone"}])
    )
    with pytest.raises(TableError, match="dealer_leads.*erased"):
        _run_purge(warehouse, "dealer_leads")
    assert _run_purge(warehouse, "dealer_leads") == {"dealer_leads": (1, 1, 0, 0, 0)}


def test_partial_purge_restarts_when_more_accounts_are_erased(warehouse, table):
    _run_purge(warehouse, "dealer_leads")
    warehouse.write("app_users", table("app_users", [user("newcomer")]))
    assert _run_purge(warehouse, "dealer_leads") == {"dealer_leads": (1, 1, 0, 0, 0)}


@pytest.mark.usefixtures("without_broadcasts")
def test_purge_removes_same_rows_when_keys_are_too_large_to_broadcast(
    warehouse, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    keys_to_erase = {
        foreign_key: erasure.find_keys_to_erase(
            parent_table, warehouse.read(parent_table), warehouse.users
        )
        for foreign_key, parent_table in erasure.get_link_columns("app_events").items()
    }
    flagged_df = erasure.add_erasure_flags(
        warehouse.events, warehouse.users, keys_to_erase
    )
    remaining_df = erasure.purge_erased_rows("app_events", flagged_df)
    assert remaining_df.columns == warehouse.events.columns
    assert_same_rows(
        collect_tuples(remaining_df, "event_id", "vehicle_id", "touchpoint_id"),
        EXPECTED_REMAINING_EVENTS,
    )


def test_users_table_is_not_broadcast_even_when_small(warehouse, capsys):
    erased_users_df = erasure.find_erased_users(warehouse.events, warehouse.users)
    assert sorted(erased_users_df.collect()) == [("gone",), ("gone too",)]
    erased_users_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def _run_purge(warehouse: Warehouse, stop_after: str | None = None) -> dict[str, tuple]:
    counts_df = purge_erased_owners(warehouse.spark, warehouse.folder, stop_after)
    return {row.table_name: row[1:] for row in counts_df.collect()}
