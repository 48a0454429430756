"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tests.datasets import time_at, log_line, request
from tests.helpers import row_counts, write_lines
from trailmart import cli


@pytest.mark.parametrize("job", [*cli.JOBS, cli.query], ids=lambda job: job.__name__)
def test_command_help_includes_docstring_summary(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_readme_command_list_matches_cli():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    table = readme.split("| Purpose | Commands |")[1].split("\n\n")[0]
    commands = {job.__name__.replace("_", "-") for job in (*cli.JOBS, cli.query)}
    assert set(re.findall("`(.+?)`", table)) == commands


def test_options_are_parsed_using_parameter_types():
    command = "refresh-daily-pv --star-table a --summary-table b --work-folder c --partitions x y"
    assert cli.build_parser().parse_args(command.split()).partitions == ["x", "y"]

    command = (
        "stream-visits --source a --visit-table b --checkpoint c --every-seconds 5"
    )
    options = cli.build_parser().parse_args(command.split())
    assert (options.every_seconds, options.gap_minutes, options.files_per_batch) == (
        5,
        30,
        None,
    )


def test_options_are_passed_to_job(spark, tmp_path):
    lines = [log_line(request(time=time_at(minutes=minutes))) for minutes in (0, 40)]
    log_path = write_lines(tmp_path / "web.log", lines)
    path_args = f"--logs {log_path} --visit-table {tmp_path}/visits --quarantine {tmp_path}/rejected"
    cli.main(f"raw-log-to-visits {path_args} --gap-minutes 45".split())
    visits_df = spark.read.parquet(f"{tmp_path}/visits")
    assert row_counts(visits_df, "steplength", "timelength") == {(2, "40m0s"): 1}


def test_query_result_is_printed_or_written_to_parquet(
    spark, tmp_path, empty_dataset, capsys
):
    command = ["query", "--name", "count_requests", "--dataset", empty_dataset]
    cli.main(command)
    assert "cnt" in capsys.readouterr().out
    cli.main([*command, "--output", f"{tmp_path}/count"])
    assert row_counts(spark.read.parquet(f"{tmp_path}/count")) == {(0,): 1}
