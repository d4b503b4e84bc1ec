"""Tests for the command-line interface."""

from datetime import date

import pytest

from blotter.cli import build_parser, main
from blotter.plans.catalog import JOBS
from blotter.sources.store import TableStore


def test_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in (*JOBS, "follow_inbox", "run_sql"))


def test_options_are_parsed_using_job_parameter_types():
    parse_args = build_parser().parse_args
    backtest_args = parse_args(
        [
            "forecast_backtest",
            "raw",
            "--base-month",
            "201501",
            "--coefficient",
            "0.5",
            "--weights",
            '{"Theft": 1}',
        ]
    )
    assert (backtest_args.base_month, backtest_args.target_month) == (201501, 201607)
    assert (backtest_args.coefficient, backtest_args.weights) == (0.5, {"Theft": 1})
    build_args = parse_args(
        ["build_warehouse", "raw", "--forces", "river", "city", "--as-of", "2017-01-31"]
    )
    assert (build_args.forces, build_args.as_of, build_args.output_dir) == (
        ["river", "city"],
        date(2017, 1, 31),
        None,
    )
    with pytest.raises(SystemExit):
        parse_args(["build_warehouse", "raw", "--as-of", "yesterday"])


def test_job_publishes_prints_and_saves_result(spark, messy, tmp_path, capsys):
    output_args = [
        "--output-dir",
        str(tmp_path / "tables"),
        "--save",
        str(tmp_path / "result"),
    ]
    main(["dim_date", messy, "--as-of", "2012-03-15", *output_args])
    assert "201203" in capsys.readouterr().out
    assert TableStore(spark, tmp_path / "tables").read("dim_date").count() == 3
    assert spark.read.parquet(str(tmp_path / "result")).count() == 3


def test_stored_tables_can_be_queried_in_sql(spark, messy_warehouse, capsys):
    query = "SELECT DISTINCT borough_name FROM fact_crime JOIN dim_borough USING (borough_id)"
    main(["run_sql", messy_warehouse, query])
    assert "Alder Vale" in capsys.readouterr().out


def test_validation_failure_exits_with_message_instead_of_traceback(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="Nothing was published. city_street is missing"
    ):
        main(["build_warehouse", str(tmp_path)])
