"""Tests for the command-line interface and ad hoc SQL queries."""

import pyarrow.parquet as pq
import pytest

from milemarker import cli
from milemarker.plans import reports
from tests.builders import arrow_table, event, collect_tuples, user, write_warehouse
from tests.comparison import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)


def test_list_describes_every_analysis(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "lifecycle_funnel",
        "attribution_models",
        "uplift_scores",
    } <= descriptions.keys()


def test_query_prints_and_exports_its_result(tmp_path, capsys):
    warehouse = write_warehouse(
        tmp_path / "warehouse", app_users=[user("a"), user("b")]
    )
    path_args = ["--warehouse", warehouse, "--output", str(tmp_path)]
    assert cli.main(["query", "cohort_sizes", *path_args]) == 0
    assert "2025-01" in capsys.readouterr().out
    assert _read_export_lines(tmp_path / "cohort_sizes.csv") == {
        "cohort_month,cohort_users",
        "2025-01,2",
    }


def test_query_accepts_term_and_experiment_id_options(tmp_path, capsys):
    warehouse = write_warehouse(
        tmp_path / "warehouse", app_users=[user("project-heron")]
    )
    path_args = ["--warehouse", warehouse, "--output", str(tmp_path)]
    assert (
        cli.main(
            ["query", "forbidden_terms", "--term", "heron", "--term", "x", *path_args]
        )
        == 0
    )
    actual = {
        line
        for line in _read_export_lines(tmp_path / "forbidden_terms.csv")
        if "app_users" in line
    }
    assert actual == {"app_users,heron,warn,1,1,1.0", "app_users,x,pass,1,0,0.0"}
    assert (
        cli.main(["query", "assign_variants", "--experiment-id", "spring", *path_args])
        == 0
    )
    assert "spring" in capsys.readouterr().out
    assert cli.main(["query", "cohort_sizes", "--term", "heron", *path_args]) == 1


def test_failed_quality_gate_returns_nonzero_exit_code(empty_warehouse, capsys):
    assert cli.main(["gate", "--warehouse", empty_warehouse]) == 1
    assert "minimum_volume" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "load --source {0} --warehouse {0}",
        "refresh --source {0} --output {0}",
        "check --warehouse {0} --output {0}",
        "analyze --warehouse {0} --output {0}",
        "train --warehouse {0} --output {0}",
        "audience --warehouse {0} --output {0} --size 5 --guarded",
    ],
)
def test_missing_table_is_reported_by_name(tmp_path, capsys, command):
    assert cli.main([arg.format(tmp_path) for arg in command.split()]) == 1
    assert "table app_users: missing" in capsys.readouterr().err


def test_sql_command_exports_null_as_empty_field(tmp_path):
    warehouse = write_warehouse(
        tmp_path / "warehouse", app_users=[user("车主"), user("other")]
    )
    query_path = tmp_path / "tiers.sql"
    query_path.write_text(
        "-- One owner.\nSELECT user_id, city_tier FROM app_users WHERE user_id = '车主';\n",
        encoding="utf-8-sig",
    )
    assert (
        cli.main(
            [
                "sql",
                str(query_path),
                "--warehouse",
                warehouse,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert _read_export_lines(tmp_path / "tiers.csv") == {"user_id,city_tier", "车主,"}


@pytest.mark.parametrize(
    ("query", "lines"),
    [
        ("SELECT city_tier AS `a.b` FROM app_users", {"a.b", '""'}),
        (
            "SELECT user_id, array(1, 2) AS pair FROM app_users",
            {"user_id,pair", 'a,"[1,2]"'},
        ),
        ("SELECT user_id, NULL AS note FROM app_users", {"user_id,note", "a,"}),
        (
            "SELECT 1 AS n, 2 AS N, 3 AS n_2, make_interval(0, 1) AS `a``b`",
            {"n,N_3,n_2,a`b", "1,2,3,1 months"},
        ),
        (
            "SELECT a.user_id, b.user_id FROM app_users a JOIN app_users b",
            {"user_id,user_id_2", "a,a"},
        ),
    ],
)
def test_export_handles_nulls_duplicate_column_names_and_non_csv_types(
    spark, tmp_path, query, lines
):
    warehouse = write_warehouse(tmp_path / "warehouse", app_users=[user("a")])
    (tmp_path / "query.sql").write_text(query)
    reports.run_sql_file(spark, warehouse, str(tmp_path / "query.sql"), str(tmp_path))
    assert _read_export_lines(tmp_path / "query.csv") == lines


def test_example_query_matches_duckdb(spark, messy_warehouse):
    query = reports.EXAMPLE_QUERY.read_text(encoding="utf-8")
    assert_matches_sql(
        reports.run_sql_file(spark, messy_warehouse), messy_warehouse, query
    )


def test_run_sql_reads_from_given_warehouse(spark, messy_warehouse, empty_warehouse):
    count_query = "SELECT count(*) AS users FROM app_users"
    first_df = reports.run_sql(spark, messy_warehouse, count_query)
    second_df = reports.run_sql(spark, empty_warehouse, count_query)
    assert collect_tuples(first_df) + collect_tuples(second_df) == [(90,), (0,)]


def test_stream_processes_available_files_and_exits(tmp_path, capsys):
    warehouse = write_warehouse(
        tmp_path / "warehouse", app_users=[user("a"), user("b")]
    )
    feed_dir = tmp_path / "feeds" / "app_events"
    feed_dir.mkdir(parents=True)
    events_table = arrow_table("app_events", [event("e", "a", "feature_use", 1)])
    pq.write_table(events_table, feed_dir / "1.parquet")
    path_args = [
        "--feeds",
        str(feed_dir.parent),
        "--warehouse",
        warehouse,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(["stream", "service_active_rate", *path_args]) == 0
    assert "|0.5" in capsys.readouterr().out


def _read_export_lines(export_dir) -> set[str]:
    part_files = export_dir.glob("part-*")
    return {
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    }
