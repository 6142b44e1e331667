"""Tests for KeyedTable merges and shared folder resolution."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from milemarker.errors import ConfigurationError
from milemarker.operators.frames import create_local_dataframe
from milemarker.sources.keyed_table import KeyedTable
from milemarker.sources.storage import get_shared_folder

SCHEMA = "name string, value int"


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["name"], snapshot_every=3
    )


def test_merge_upserts_and_deletes_by_key_across_snapshots(keyed):
    merges = [
        {"a": 1, "b": 2},
        {"b": None, "c": 3},
        {},
        {"a": 4},
        {"a": 4},
        {"b": 5},
        {"c": None},
    ]
    assert not keyed.has_been_written() and keyed.read().collect() == []
    expected = {}
    for changes in merges:
        _merge(keyed, changes)
        expected = {
            name: value for name, value in (expected | changes).items() if value
        }
        assert sorted(keyed.read().collect()) == sorted(expected.items())
    assert all("merge_number=6" in path for path in keyed.read().inputFiles())


def test_uncommitted_merge_is_ignored_then_overwritten(keyed):
    _merge(keyed, {"a": 1})
    uncommitted_dir = Path(keyed.path) / "merge_number=1"
    uncommitted_dir.mkdir()
    uncommitted_data = {
        "name": ["a"],
        "value": pa.array([99], pa.int32()),
        "deleted": [False],
    }
    pq.write_table(pa.table(uncommitted_data), uncommitted_dir / "part-0.parquet")
    assert dict(keyed.read().collect()) == {"a": 1}
    _merge(keyed, {"b": 2})
    assert dict(keyed.read().collect()) == {"a": 1, "b": 2}


def test_uses_configured_shared_folder():
    session = _mock_session("yarn", configured="hdfs:///shared")
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_only_local_session_falls_back_to_temporary_folder():
    assert Path(get_shared_folder(_mock_session("local[2]"))).is_dir()
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(_mock_session("yarn"))


def _merge(table: KeyedTable, changes: dict[str, int | None]) -> None:
    changes_df = create_local_dataframe(table.spark, changes.items(), SCHEMA)
    table.merge(changes_df, delete_when=F.col("value").isNull())


def _mock_session(master: str, configured: str | None = None) -> Mock:
    session = Mock()
    session.conf.get.return_value = configured
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session
