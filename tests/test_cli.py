"""Tests for CLI argument parsing and job help text."""

import pytest

from cartcast import cli
from cartcast.sources.csv_log import write_csv


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = cli.build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)

    return run_command


def test_list_and_numeric_arguments_are_passed_to_job(awkward_dir, capsys, run):
    run("compare_models", awkward_dir, "--models", "tuned", "constant")
    assert "constant" in capsys.readouterr().out
    run("log_prefix", awkward_dir, "--size", 3)
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines())
        == 1 + 3
    )


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for name, job in cli.JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out
