"""Tests for the command-line interface."""

import re
from datetime import date
from pathlib import Path

import pytest

from tagtide import cli
from tagtide.jobs import JOBS
from tests.support import add_file, data_files, question_row, collect_sorted


def test_cli_options_are_passed_as_job_parameters(spark, data_dir, work_dir, tmp_path):
    add_file(data_dir, "stored_questions", [question_row(1, "2026-05-04")])
    output_path = str(tmp_path / "result")
    options = ["--data-dir", data_dir, "--work-dir", work_dir, "--as-of", "2026-05-04"]
    args = cli.build_parser().parse_args(
        ["daily_lake_export", *options, "--output", output_path]
    )
    cli.run(spark, args)
    assert collect_sorted(spark.read.parquet(output_path), "id", "jour") == [
        (1, date(2026, 5, 4))
    ]
    assert data_files(work_dir)


def test_run_without_output_path_prints_result(spark, data_dir, capsys):
    add_file(data_dir, "lake_questions", [question_row(1, "2026-05-04")])
    cli.run(
        spark, cli.build_parser().parse_args(["python_by_day", "--data-dir", data_dir])
    )
    assert "2026-05-04" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [[], ["no_such_job"], ["python_by_day"], ["daily_ingest_run", "--data-dir", "in"]],
)
def test_parser_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(arguments)


def test_help_and_readme_list_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", readme))
    assert set(JOBS) <= set(cli.build_parser().format_help().split())
