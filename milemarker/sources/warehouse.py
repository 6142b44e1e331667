"""Read and write the warehouse, a folder of named Parquet tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.concurrency import map_concurrently
from milemarker.errors import TableError
from milemarker.sources import storage
from milemarker.sources.schemas import CHECKS_TABLE, STORED_TABLES, TABLES

# Cluster rows by common filter columns so Parquet statistics can prune most row groups.
_SORT_COLUMNS = {
    "app_events": ("event_name", "event_timestamp"),
    "touchpoints": ("touchpoint_status", "channel", "touchpoint_time"),
    "app_orders": ("order_status", "order_timestamp"),
}

# Status markers are stored for each table and for the overall load.
_LOAD = "load"
_WRITING = "writing"
_WRITTEN = "written"
_OUTDATED = "outdated"


def _file_sort_key(name: str) -> Column:
    """Build a single 64-bit sort key that clusters rows by category, then orders them by date.

    Spark can radix sort a single numeric key in linear time. Sorting by multiple columns needs a
    comparison sort, whose per-row cost grows with partition size.
    """
    *category_columns, date_column = _SORT_COLUMNS[name]
    day_number = F.zeroifnull(F.unix_date(date_column).cast("long") + (1 << 31))
    return F.shiftleft(F.hash(*category_columns).cast("long"), 32).bitwiseOR(day_number)


def _table_property(name: str) -> property:
    return property(
        lambda warehouse: warehouse.read(name), doc=f"The ``{name}`` table."
    )


@dataclass(frozen=True)
class Warehouse:
    """Tables stored as ``<folder>/<name>.parquet`` and read with their declared schemas."""

    spark: SparkSession
    folder: str

    users = _table_property("app_users")
    vehicles = _table_property("vehicles")
    user_features = _table_property("user_features")
    assignments = _table_property("experiment_assignments")
    products = _table_property("products")
    campaigns = _table_property("campaigns")
    touchpoints = _table_property("touchpoints")
    events = _table_property("app_events")
    orders = _table_property("app_orders")
    subscriptions = _table_property("subscriptions")
    calls = _table_property("call_center_contacts")
    leads = _table_property("dealer_leads")

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return storage.join_path(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a declared table, raising ``TableError`` if it is unknown, missing or incomplete."""
        if name not in STORED_TABLES:
            raise TableError(name, "no such table is declared")
        self._require_whole(name)
        return self.spark.read.schema(STORED_TABLES[name]).parquet(self.path(name))

    def read_stored(self, name: str) -> DataFrame:
        """Like ``read``, but allow undeclared tables and infer the schema from the files."""
        self._require_whole(name)
        return self.spark.read.parquet(self.path(name))

    def is_whole(self, name: str) -> bool:
        """Return whether the table's last write completed."""
        return self._status(name) == _WRITTEN

    def read_all(self, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
        """Read multiple tables into a dict keyed by table name."""
        return {name: self.read(name) for name in names}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return it as read back from storage."""
        if name in _SORT_COLUMNS:
            df = df.sortWithinPartitions(_file_sort_key(name))
        self._set_status(name, _WRITING)
        df.write.mode("overwrite").parquet(self.path(name))
        self._set_status(name, _WRITTEN)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the tables in a single load and invalidate the stored data quality checks.

        ``read`` raises for every table until all writes have completed. An interrupted load
        therefore fails later reads instead of exposing a mix of old and new tables.
        """
        self._set_status(_LOAD, _WRITING)
        self._set_status(CHECKS_TABLE, _OUTDATED)
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        self._set_status(_LOAD, _WRITTEN)

    def load(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the tables with ``replace`` and refresh the session's temporary views."""
        try:
            self.replace(tables)
        finally:
            self.register_views()

    def register_views(self) -> None:
        """Register each stored table as a temporary view of the same name.

        Views of declared tables that are unavailable in this warehouse are dropped, so a query
        never reads a stale view from a previously registered warehouse.
        """
        for name in STORED_TABLES:
            try:
                self.read(name).createOrReplaceTempView(name)
            except TableError:
                self.spark.catalog.dropTempView(name)

    def _require_whole(self, name: str) -> None:
        if not self.is_whole(_LOAD):
            raise TableError(name, f"the last load into {self.folder} has not finished")
        status = self._status(name)
        if status == _OUTDATED:
            raise TableError(name, f"missing from {self.folder} since its last load")
        if status != _WRITTEN:
            raise TableError(name, f"its last write to {self.folder} has not finished")
        if not storage.exists(self.spark, self.path(name)):
            raise TableError(name, f"missing from {self.folder}")

    def _status(self, name: str) -> str:
        """Read the status marker, which distinguishes an interrupted write from an empty table."""
        try:
            return storage.read_text(
                self.spark, storage.join_path(self.folder, "_status", name)
            )
        except FileNotFoundError:
            return _WRITTEN

    def _set_status(self, name: str, status: str) -> None:
        storage.write_text(
            self.spark, storage.join_path(self.folder, "_status", name), status
        )
