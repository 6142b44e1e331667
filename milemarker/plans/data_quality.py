"""Data quality checks for the warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.concurrency import map_concurrently
from milemarker.errors import DeliveryRejectedError, TableError
from milemarker.operators import acceptance, integrity, quality, screening
from milemarker.operators.frames import union_all
from milemarker.operators.quality import (
    prepare_events_for_checks,
    prepare_orders_for_checks,
)
from milemarker.plans import expectations
from milemarker.sources.delivery import flat_tables
from milemarker.sources.exports import export_csv, read_csv
from milemarker.sources.schemas import CHECKS_TABLE
from milemarker.sources.storage import new_scratch_path, join_path, materialize
from milemarker.sources.warehouse import Warehouse


def standing_checks(tables: Warehouse, use_stored: bool = False) -> DataFrame:
    """Return the results of the seven standard quality checks for the current tables.

    With ``use_stored``, read the stored results instead of recomputing them. This avoids a scan of
    the event log, but raises ``TableError`` unless they were written to the warehouse after its
    last load.
    """
    if use_stored:
        return tables.read(CHECKS_TABLE)
    return quality.quality_checks(
        tables.users,
        tables.vehicles,
        tables.assignments,
        tables.touchpoints,
        tables.events,
        tables.orders,
    )


def quality_checks(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Run the seven standard checks and write the results to the ``data_quality_checks`` table."""
    target = Warehouse(spark, output or new_scratch_path(spark, "checks"))
    return target.write(CHECKS_TABLE, standing_checks(Warehouse(spark, warehouse)))


def users_have_vehicle(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check that every owner has a vehicle."""
    tables = Warehouse(spark, warehouse)
    return quality.users_have_vehicle(tables.users, tables.vehicles)


def event_time_after_registration(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check that no event precedes its owner's registration."""
    tables = Warehouse(spark, warehouse)
    return quality.event_time_after_registration(
        prepare_events_for_checks(tables.events), tables.users
    )


def orders_have_valid_touchpoint(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check that every order references an existing touchpoint with a non-null date."""
    tables = Warehouse(spark, warehouse)
    return quality.orders_have_valid_touchpoint(
        prepare_orders_for_checks(tables.orders), tables.touchpoints
    )


def order_time_after_touchpoint(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check that no order precedes its attributed touchpoint."""
    tables = Warehouse(spark, warehouse)
    return quality.order_time_after_touchpoint(
        prepare_orders_for_checks(tables.orders), tables.touchpoints
    )


def revenue_non_negative(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check that no order has a negative revenue or cost."""
    return quality.revenue_non_negative(
        prepare_orders_for_checks(Warehouse(spark, warehouse).orders)
    )


def experiment_variant_balance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check that no experiment arm is much smaller than planned, regardless of sample size."""
    return quality.experiment_variant_balance(
        Warehouse(spark, warehouse).assignments, tolerance=0
    )


def high_pressure_contact_guardrail(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check that only a small share of contacted owners are over-contacted."""
    return quality.high_pressure_contact_guardrail(
        Warehouse(spark, warehouse).touchpoints
    )


def acceptance_gate(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count violations of the eleven rules that a delivery must pass before it is published."""
    return acceptance.acceptance_gate(
        Warehouse(spark, warehouse).read_all(acceptance.GATED_TABLES)
    )


def enforce_acceptance(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the acceptance gate and raise ``DeliveryRejectedError`` listing any failed rules."""
    results = materialize(acceptance_gate(spark, warehouse))
    failed_rules = dict(
        results.filter(~F.col("passed")).select("rule", "violations").collect()
    )
    if failed_rules:
        raise DeliveryRejectedError(failed_rules)
    return results


def table_row_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the rows in each table."""
    return integrity.table_row_counts(Warehouse(spark, warehouse).read_all())


def row_count_bounds(spark: SparkSession, warehouse: str) -> DataFrame:
    """Check that each fact table has the minimum row count expected of a complete delivery."""
    bounds = acceptance.VOLUME_BOUNDS
    return integrity.row_count_bounds(
        Warehouse(spark, warehouse).read_all(bounds), bounds
    )


def unique_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count duplicates in each table's primary key and in ``vehicles.user_id``."""
    tables = Warehouse(spark, warehouse)
    return union_all(
        integrity.unique_key(tables.read(table), [column], f"{table}.{column}")
        for table, column in expectations.UNIQUE_COLUMNS
    )


def foreign_keys(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the orphan rows for each foreign key."""
    keys = expectations.FOREIGN_KEYS
    return integrity.foreign_keys(
        _read_foreign_key_tables(Warehouse(spark, warehouse), keys), keys
    )


def orphan_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the events, touchpoints and orders whose user or attributed touchpoint is missing."""
    keys = expectations.ESSENTIAL_KEYS
    return integrity.orphan_rows(
        _read_foreign_key_tables(Warehouse(spark, warehouse), keys), keys
    )


def accepted_values(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find unexpected values in the categorical columns that the analyses filter on."""
    tables = Warehouse(spark, warehouse)
    return union_all(
        integrity.accepted_values(
            tables.read(table), column, values, f"{table}.{column}"
        )
        for (table, column), values in expectations.ACCEPTED_VALUES.items()
    )


def forbidden_terms(
    spark: SparkSession,
    warehouse: str,
    terms: Sequence[str] = expectations.FORBIDDEN_TERMS,
) -> DataFrame:
    """Scan all tables for rows that contain a confidential term."""
    return integrity.forbidden_terms(Warehouse(spark, warehouse).read_all(), terms)


def screened_export(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    terms: Sequence[str] = expectations.REDACTED_TERMS,
) -> DataFrame:
    """Export all tables for external use, redacting every value that contains one of ``terms``.

    Only the ``export`` subdirectory is meant to be shared; ``audit`` records what was redacted.
    The exported files are read back, and ``TableError`` is raised if they still contain a term.
    """
    output = output or new_scratch_path(spark, "export")
    tables = flat_tables(Warehouse(spark, warehouse).read_all())

    def export_table(name: str) -> DataFrame:
        redacted_df = screening.mask_terms(tables[name], terms)
        path = export_csv(redacted_df, join_path(output, "export"), name)
        return read_csv(spark, path, redacted_df.schema)

    exported_tables = dict(zip(tables, map_concurrently(spark, export_table, tables)))
    audit = Warehouse(spark, join_path(output, "audit"))
    audit.write("term_hits", screening.find_term_matches(tables, terms))
    summary = materialize(screening.screening_summary(exported_tables, terms))
    if leak := summary.filter("leaked_values > 0").first():
        raise TableError(
            leak.table_name, f"{leak.column_name} was exported with a forbidden term"
        )
    return summary.drop("leaked_values")


def order_quarantine(
    spark: SparkSession, warehouse: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined orders to separate tables and return each order's destination."""
    tables = Warehouse(spark, warehouse)
    checked_orders = materialize(
        quality.order_defects(
            tables.orders, tables.users, tables.products, tables.touchpoints
        )
    )
    is_valid = F.col("reasons").isNull()
    target = Warehouse(spark, output or new_scratch_path(spark, "quarantine"))
    orders_by_destination = {
        "accepted": target.write(
            "accepted_orders", checked_orders.filter(is_valid).drop("reasons")
        ),
        "quarantined": target.write(
            "quarantined_orders", checked_orders.filter(~is_valid)
        ),
    }
    routed_orders = union_all(
        df.withColumn("destination", F.lit(name))
        for name, df in orders_by_destination.items()
    )
    return routed_orders.select("order_id", "destination", "reasons")


def _read_foreign_key_tables(
    tables: Warehouse, keys: Sequence[integrity.ForeignKey]
) -> dict[str, DataFrame]:
    return tables.read_all({name for key in keys for name in (key.table, key.parent)})
