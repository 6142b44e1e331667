"""Command-line interface. Exit status 1 indicates a data or configuration error."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from milemarker.errors import ConfigurationError, MilemarkerError
from milemarker.operators.audiences import AUDIENCE_SIZE
from milemarker.plans import (
    data_quality,
    modeling,
    outreach,
    refresh,
    reports,
    service_levels,
)
from milemarker.plans.catalog import discover_plans
from milemarker.plans.purge import PURGE_ORDER, purge_erased_owners
from milemarker.plans.salvage import salvage_csv_delivery
from milemarker.session import create_session
from milemarker.sources.exports import export_csv
from milemarker.sources.storage import join_path, materialize
from milemarker.sources.warehouse import Warehouse
from milemarker.streaming.activity import DailyActivity, ServiceActiveRate, UserActivity
from milemarker.streaming.event_load import EventLoader
from milemarker.streaming.experiment_monitor import ExperimentMonitor
from milemarker.streaming.feeds import read_feed
from milemarker.streaming.responses import TouchResponses
from milemarker.streaming.suppression import SuppressionList

STREAM_JOBS = {
    "event_load": EventLoader,
    "user_activity": UserActivity,
    "daily_activity": DailyActivity,
    "service_active_rate": ServiceActiveRate,
    "touch_responses": TouchResponses,
    "experiment_monitor": ExperimentMonitor,
    "suppression_list": SuppressionList,
}

_PATH_HELP = {
    "source": "folder with the CSV delivery",
    "warehouse": "folder with the Parquet tables",
    "feeds": "folder with one subfolder of arriving Parquet extracts per table",
    "model": "folder with the stored purchase model",
    "output": "folder to write to",
}
_TERM_HELP = "text that must not leave the company; give it once for each term"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print the first rows of its result and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    job, master, num_rows = (options.pop(name) for name in ("job", "master", "show"))
    if job is None:
        for name, plan in discover_plans().items():
            print(f"{name:32} {_get_job_summary(plan)}")
        return 0
    try:
        job(create_session(master), **options).show(num_rows, truncate=False)
    except (MilemarkerError, AnalysisException, FileNotFoundError) as error:
        print(f"milemarker: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milemarker", description="Growth analytics for a vehicle-owner app."
    )
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    parser.add_argument(
        "--show", type=int, default=30, metavar="ROWS", help="rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[..., DataFrame], *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_job_summary(job), description=_get_job_summary(job)
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_HELP[option]
            )
        return subparser

    add_command("load", refresh.build_warehouse, "source", "warehouse")
    add_command("gate", data_quality.enforce_acceptance, "warehouse")
    add_command("check", data_quality.quality_checks, "warehouse", "output")
    add_command("analyze", reports.run_analyses, "warehouse", "output")
    add_command("train", modeling.train_propensity_model, "warehouse", "output")
    add_command("fit", modeling.fit_purchase_model, "warehouse", "model")
    add_command("score", modeling.apply_purchase_model, "warehouse", "model", "output")
    add_command("send-lists", outreach.campaign_send_lists, "warehouse", "output")
    add_command("scorecard", _load_scorecard, "warehouse")

    salvage_parser = add_command("salvage", salvage_csv_delivery, "source", "output")
    salvage_parser.add_argument(
        "--table", dest="tables", action="append", help="by default all tables"
    )

    purge_parser = add_command("purge", purge_erased_owners, "warehouse")
    purge_parser.add_argument(
        "--stop-after", choices=PURGE_ORDER, help="end the run after this table"
    )

    export_parser = add_command(
        "export", data_quality.screened_export, "warehouse", "output"
    )
    export_parser.add_argument(
        "--term", dest="terms", action="append", required=True, help=_TERM_HELP
    )

    audience_parser = add_command("audience", _export_audience, "warehouse", "output")
    audience_parser.add_argument(
        "--size", type=int, default=AUDIENCE_SIZE, help="owners to export"
    )
    audience_parser.add_argument(
        "--guarded", action="store_true", help="leave out suppressed owners"
    )

    refresh_parser = add_command("refresh", refresh.full_refresh, "source", "output")
    refresh_parser.add_argument(
        "--stop-after", choices=refresh.STAGES, help="end the run after this stage"
    )

    sql_parser = add_command("sql", reports.run_sql_file, "warehouse", "output")
    sql_parser.add_argument("sql_file", help="UTF-8 file with one Spark SQL query")

    query_parser = add_command("query", _run_analysis, "warehouse")
    query_parser.add_argument(
        "name", choices=discover_plans(), metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--output", help="folder for the result as CSV and for anything it stores"
    )
    query_parser.add_argument("--term", dest="terms", action="append", help=_TERM_HELP)
    query_parser.add_argument(
        "--experiment-id", help="the experiment whose arms are to be assigned"
    )
    query_parser.add_argument(
        "--stored-checks", action="store_true", help="read, not rerun, the checks"
    )

    stream_parser = add_command("stream", _run_stream, "feeds", "warehouse", "output")
    stream_parser.add_argument("name", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--interval", help='keep running at this pace, such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--state-partitions", type=int, help="fixed by the job's first run"
    )

    subparsers.add_parser(
        "list", help="List the analyses that query can run."
    ).set_defaults(job=None)
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _load_scorecard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Show the operations scorecard using the check results stored in the warehouse."""
    return service_levels.operations_scorecard(spark, warehouse, stored_checks=True)


def _export_audience(
    spark: SparkSession, warehouse: str, output: str, size: int, guarded: bool
) -> DataFrame:
    """Export the owners with the highest purchase scores, with an offer for each."""
    plan = outreach.guarded_audience if guarded else outreach.export_high_value_audience
    return plan(spark, warehouse, output, size)


def _run_analysis(
    spark: SparkSession,
    name: str,
    warehouse: str,
    output: str | None,
    **plan_options: object,
) -> DataFrame:
    """Run one analysis by name."""
    plan = discover_plans()[name]
    parameters = inspect.signature(plan).parameters
    plan_kwargs = {option: value for option, value in plan_options.items() if value}
    if unknown_options := plan_kwargs.keys() - parameters.keys():
        raise ConfigurationError(
            f"{name} takes no {' or '.join(sorted(unknown_options))}"
        )
    if output is None:
        return plan(spark, warehouse, **plan_kwargs)
    if "output" in parameters:
        plan_kwargs["output"] = output
    result_df = materialize(plan(spark, warehouse, **plan_kwargs))
    export_csv(result_df, output, name)
    return result_df


def _run_stream(
    spark: SparkSession,
    name: str,
    feeds: str,
    warehouse: str,
    output: str,
    **job_options: object,
) -> DataFrame:
    """Run a streaming job to update its tables from its feeds."""
    job = STREAM_JOBS[name](spark, output, **job_options)
    streams = [read_feed(spark, join_path(feeds, table), table) for table in job.feeds]
    job.run(*streams, *Warehouse(spark, warehouse).read_all(job.fixed).values())
    return job.read()
