"""Tests for parallel reads of a single CSV file and malformed-file recovery. All records are synthetic."""

import csv
import datetime
import io
import random
import re
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from milemarker.errors import TableError
from milemarker.plans.salvage import QUARANTINE_FOLDER, salvage_csv_delivery
from milemarker.sources.schemas import TABLES
from milemarker.sources.warehouse import Warehouse
from tests.builders import collect_tuples

USERS_HEADER = ",".join(TABLES["app_users"].names)


def test_salvage_loads_valid_records_and_overwrites_previous_run(spark, tmp_path):
    def run_salvage(*lines: str) -> list[tuple]:
        source_dir = _write_source_csvs(tmp_path, "\n".join([USERS_HEADER, *lines]))
        report_df = salvage_csv_delivery(
            spark, source_dir, output.folder, ["app_users"], range_bytes=50
        )
        return sorted(collect_tuples(report_df.drop("table_name")))

    output = Warehouse(spark, str(tmp_path / "output"))
    lines = [
        'u1,2025-01-01,T1,"two\nlines",,',
        "u2,2025-02-30,,,,",
        'u3,2025-01-03,,,,"cut',
    ]
    assert run_salvage(*lines) == [
        (1, 2, "u1", "loaded", 13),
        (2, 4, "u2", "bad_value", None),
        (3, 5, "u3", "unclosed_quote", None),
    ]
    assert collect_tuples(output.users) == [
        ("u1", datetime.date(2025, 1, 1), "T1", "two\nlines", None, None)
    ]
    assert sorted(
        collect_tuples(output.read_stored(QUARANTINE_FOLDER), "raw_text", "problem")
    ) == [
        (lines[1], "register_date cannot hold 2025-02-30"),
        (lines[2], "unclosed quote"),
    ]
    assert run_salvage("u9,2025-01-09,,,,") == [(1, 2, "u9", "loaded", 2)]


@pytest.mark.parametrize(
    ("table", "text"), [("vehicles", USERS_HEADER), ("app_users", "a,b\n")]
)
def test_salvage_raises_on_missing_file_or_invalid_header(spark, tmp_path, table, text):
    with pytest.raises(TableError, match=table):
        salvage_csv_delivery(
            spark, _write_source_csvs(tmp_path, text), str(tmp_path / "output"), [table]
        )
    assert not (tmp_path / "output").exists()


def _write_source_csvs(source_dir: Path, users_csv: str) -> str:
    (source_dir / "app_users.csv").write_text(users_csv)
    return str(source_dir)
