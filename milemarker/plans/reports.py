"""Export the report suite and run ad hoc SQL queries."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milemarker.concurrency import map_concurrently
from milemarker.operators import operations, revenue, summary
from milemarker.operators.frames import union_all, cast_decimals_to_double
from milemarker.operators.ranking import sort_and_number
from milemarker.plans import credit, experimentation, lifecycle, marketing
from milemarker.plans.data_quality import standing_checks
from milemarker.sources.exports import export_csv, export_json, line_order, read_csv
from milemarker.sources.storage import new_scratch_path, materialize, read_text
from milemarker.sources.warehouse import Warehouse

# Key columns of each exported report.
REPORT_KEYS = {
    "lifecycle": ("stage",),
    "retention": ("cohort_month", "activity_window"),
    "product_revenue": revenue.PRODUCT_ROW,
    "channel_funnel": ("channel",),
    "experiment": ("variant",),
    "attribution": ("attribution_model", "channel"),
    "operations": ("domain", "metric", "segment"),
}

SUMMARY_RECORDS = ("service_active_rate", "experiment_lift", "headline_kpis")

EXAMPLE_QUERY = Path(__file__).with_name("examples") / "revenue_by_acquisition.sql"


def headline_kpis(
    spark: SparkSession, warehouse: str, stored_checks: bool = False
) -> DataFrame:
    """Return the executive summary KPIs as a single row."""
    tables = Warehouse(spark, warehouse)
    return _build_headline_kpis(
        _headline_inputs(tables, standing_checks(tables, stored_checks))
    )


def export_reports(
    tables: Warehouse, output: str, checks: DataFrame
) -> dict[str, DataFrame]:
    """Write the seven reports as CSV and three summary records as JSON.

    Each analysis is materialized once, before any export is overwritten, so a failed analysis
    leaves the previous reports intact. Returns the reports as read back from their files.
    """
    spark = tables.spark
    analyses = {
        **_headline_inputs(tables, checks),
        "retention": lifecycle.cohort_retention(spark, tables.folder),
        "experiment": experimentation.experiment_summary(spark, tables.folder),
        "attribution": credit.attribution_models(spark, tables.folder),
    }
    calls, leads = tables.calls, tables.leads
    results = dict(
        zip(analyses, map_concurrently(spark, materialize, analyses.values()))
    )
    results["operations"] = materialize(
        operations.operations_scorecard(
            calls, leads, results["checks"], tables.touchpoints
        )
    )

    def export_report(name: str) -> DataFrame:
        report_df = cast_decimals_to_double(results[name])
        return read_csv(spark, export_csv(report_df, output, name), report_df.schema)

    summaries = dict(
        zip(
            SUMMARY_RECORDS,
            [results["north_star"], results["lift"], _build_headline_kpis(results)],
        )
    )
    map_concurrently(
        spark, lambda name: export_json(summaries[name], output, name), summaries
    )
    return dict(zip(REPORT_KEYS, map_concurrently(spark, export_report, REPORT_KEYS)))


def run_analyses(
    spark: SparkSession,
    warehouse: str,
    output: str | None = None,
    stored_checks: bool = False,
) -> DataFrame:
    """Export the full report suite and return its metrics in long format, one value per row."""
    tables = Warehouse(spark, warehouse)
    output = output or new_scratch_path(spark, "reports")
    reports = export_reports(tables, output, standing_checks(tables, stored_checks))
    return union_all(_unpivot_report(name, df) for name, df in reports.items())


def run_sql(spark: SparkSession, warehouse: str, query: str) -> DataFrame:
    """Register the warehouse tables as temporary views and run a Spark SQL query against them."""
    Warehouse(spark, warehouse).register_views()
    return spark.sql(query)


def run_sql_file(
    spark: SparkSession,
    warehouse: str,
    sql_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the query in a SQL file and export the result as a CSV named after the file.

    Defaults to the bundled ``EXAMPLE_QUERY`` if no file is given.
    """
    path = sql_file or f"file:{EXAMPLE_QUERY}"
    result_df = materialize(run_sql(spark, warehouse, read_text(spark, path)))
    export_csv(result_df, output or new_scratch_path(spark, "sql"), Path(path).stem)
    return result_df


def _headline_inputs(tables: Warehouse, checks: DataFrame) -> dict[str, DataFrame]:
    spark, warehouse = tables.spark, tables.folder
    return {
        "checks": checks,
        "lifecycle": lifecycle.lifecycle_funnel(spark, warehouse),
        "channel_funnel": marketing.channel_funnel(spark, warehouse),
        "north_star": lifecycle.service_active_rate(spark, warehouse),
        "product_revenue": revenue.product_revenue(tables.orders, tables.products),
        "lift": experimentation.experiment_lift(spark, warehouse),
    }


def _build_headline_kpis(results: Mapping[str, DataFrame]) -> DataFrame:
    kpis_df = summary.headline_kpis(
        north_star=results["north_star"],
        funnel=results["lifecycle"],
        product_rows=results["product_revenue"],
        channels=results["channel_funnel"],
        lift=results["lift"],
        checks=results["checks"],
    )
    return cast_decimals_to_double(kpis_df)


def _unpivot_report(name: str, report_df: DataFrame) -> DataFrame:
    """Unpivot an exported report to long format, keeping each row's position in its file."""
    key_columns = REPORT_KEYS[name]
    metrics = [column for column in report_df.columns if column not in key_columns]
    wide_df = sort_and_number(
        report_df.withColumn("line", line_order()), ["line"]
    ).select(
        F.lit(name).alias("report"),
        F.col("position").alias("row_position"),
        F.array_join(F.array(*key_columns), "|", null_replacement="").alias("row_key"),
        *(F.col(metric).cast("double") for metric in metrics),
    )
    return wide_df.unpivot(
        ["report", "row_position", "row_key"], metrics, "metric", "value"
    )
