"""Purge all data belonging to erased accounts from the warehouse."""

import datetime
import json
from dataclasses import asdict, dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.concurrency import map_concurrently
from milemarker.errors import ConfigurationError, TableError
from milemarker.operators import erasure
from milemarker.operators.frames import create_local_dataframe
from milemarker.sources import storage
from milemarker.sources.exports import export_json
from milemarker.sources.warehouse import Warehouse

# Purge child tables before the parents they reference. The parent keys to erase can then still be
# looked up after a restart, so no list of erased IDs has to be persisted in the warehouse.
PURGE_ORDER = (
    "dealer_leads",
    "call_center_contacts",
    "app_events",
    "app_orders",
    "touchpoints",
    "vehicles",
    "subscriptions",
    "experiment_assignments",
    "user_features",
)
AUDIT_FOLDER = "purge_audit"

_JOURNAL_FOLDER = "_purge_journal"
_COUNTS_SCHEMA = (
    "table_name string, erased_users long, deleted_rows long, cleared_links long, "
    "remaining_rows long, remaining_links long"
)


def purge_erased_owners(
    spark: SparkSession, warehouse: str, stop_after: str | None = None
) -> DataFrame:
    """Delete the rows of users who no longer have an account and null out foreign keys to them.

    Tables are overwritten one at a time, and unaffected tables are not rewritten. An interrupted
    purge resumes on the next run, even mid-table, and produces the same tables and counts. The
    stored tables are then verified, raising ``TableError`` if an erased user remains. Once every
    table is purged, the counts are added to the ``purge_audit`` folder.

    Returns the counts for each table purged so far.
    """
    if stop_after not in (None, *PURGE_ORDER):
        raise ConfigurationError(f"{stop_after} is not among {', '.join(PURGE_ORDER)}")
    tables = Warehouse(spark, warehouse)
    journal = _PurgeJournal(spark, storage.join_path(warehouse, _JOURNAL_FOLDER))
    progress = _resume_or_start_purge(tables, journal)

    @cache
    def get_keys_to_erase(name: str) -> DataFrame:
        return storage.materialize_as_parquet(
            erasure.find_keys_to_erase(name, tables.read(name), tables.users)
        )

    for name in PURGE_ORDER:
        if name not in progress.counts:
            keys_by_column = {
                column: get_keys_to_erase(parent)
                for column, parent in erasure.get_link_columns(name).items()
            }
            flagged_df = erasure.add_erasure_flags(
                tables.read_stored(name), tables.users, keys_by_column
            )
            _purge_table(tables, name, flagged_df, progress, journal)
        if name == stop_after:
            break

    try:
        remaining_counts = map_concurrently(
            spark, lambda name: _verify_purged_table(tables, name), progress.counts
        )
    except TableError:
        # Rows were written during the purge. Reset progress so the next run rechecks every table.
        journal.append(_PurgeProgress(progress.accounts))
        raise
    rows = [
        (name, *purged, *remaining)
        for (name, purged), remaining in zip(progress.counts.items(), remaining_counts)
    ]
    counts_df = create_local_dataframe(spark, rows, _COUNTS_SCHEMA)
    if len(rows) == len(PURGE_ORDER):
        audit_df = counts_df.withColumn(
            "started_at", F.lit(progress.started_at)
        ).coalesce(1)
        export_json(
            audit_df, storage.join_path(warehouse, AUDIT_FOLDER), progress.started_at
        )
        progress.finished = True
        journal.append(progress)
    return counts_df


def _utc_timestamp() -> str:
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")


@dataclass
class _PurgeProgress:
    """Checkpoint state of a purge against one version of the accounts table.

    ``accounts`` is the fingerprint of that version. ``staged`` holds the name of the table being
    replaced and the staging path of its new rows.
    """

    accounts: str
    started_at: str = field(default_factory=_utc_timestamp)
    counts: dict[str, list[int]] = field(default_factory=dict)
    staged: list[str] | None = None
    finished: bool = False


@dataclass(frozen=True)
class _PurgeJournal:
    """Append-only log of numbered progress entries. Partially written entries are skipped."""

    spark: SparkSession
    folder: str

    def latest(self) -> _PurgeProgress | None:
        for file_name in reversed(storage.list_folder(self.spark, self.folder)):
            entry = storage.read_text(
                self.spark, storage.join_path(self.folder, file_name)
            )
            if entry.endswith("\n"):
                return _PurgeProgress(**json.loads(entry))
        return None

    def append(self, progress: _PurgeProgress) -> None:
        sequence_number = len(storage.list_folder(self.spark, self.folder))
        path = storage.join_path(self.folder, f"{sequence_number:08d}.json")
        storage.write_text(self.spark, path, json.dumps(asdict(progress)) + "\n")


def _resume_or_start_purge(tables: Warehouse, journal: _PurgeJournal) -> _PurgeProgress:
    """Resume an unfinished purge, recovering any partially written table, or start a new one.

    If the accounts have changed, the purge restarts, because tables that were already purged may
    contain newly erased users.
    """
    accounts_fingerprint = storage.fingerprint(tables.spark, [tables.path("app_users")])
    progress = journal.latest()
    if progress is None or progress.finished:
        return _PurgeProgress(accounts_fingerprint)
    accounts_unchanged = progress.accounts == accounts_fingerprint
    if progress.staged and (
        accounts_unchanged or not tables.is_whole(progress.staged[0])
    ):
        _publish(tables, progress, journal)
    return progress if accounts_unchanged else _PurgeProgress(accounts_fingerprint)


def _purge_table(
    tables: Warehouse,
    name: str,
    flagged_df: DataFrame,
    progress: _PurgeProgress,
    journal: _PurgeJournal,
) -> None:
    progress.counts[name] = list(erasure.erasure_counts(name, flagged_df).first())
    if not any(progress.counts[name]):
        journal.append(progress)
        return
    staging_path = storage.new_scratch_path(tables.spark, "purge")
    erasure.purge_erased_rows(name, flagged_df).write.parquet(staging_path)
    progress.staged = [name, staging_path]
    journal.append(progress)
    _publish(tables, progress, journal)
    file_system, hadoop_path = storage.resolve_hadoop_path(tables.spark, staging_path)
    file_system.delete(hadoop_path, True)


def _publish(
    tables: Warehouse, progress: _PurgeProgress, journal: _PurgeJournal
) -> None:
    name, staging_path = progress.staged
    tables.write(name, tables.spark.read.parquet(staging_path))
    progress.staged = None
    journal.append(progress)


def _verify_purged_table(tables: Warehouse, name: str) -> tuple[int, int]:
    """Check that the table has no erased users and return its remaining row and link counts."""
    df = tables.read(name)
    if erased_user_count := erasure.find_erased_users(df, tables.users).count():
        raise TableError(
            name, f"still holds rows of {erased_user_count} erased accounts"
        )
    return tuple(erasure.remaining_counts(name, df).first())
