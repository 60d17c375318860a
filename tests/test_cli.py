"""Test the command-line interface."""

from datetime import date

import pytest

from shelfcast import cli
from shelfcast.queries.catalog import ANALYSES
from shelfcast.sources.inputs import read_history


def test_parser_converts_option_types_and_omits_defaults():
    args = "tune --history h --models m --cutoff 2015-11-30 --n-candidates 5".split()
    assert vars(cli.build_parser().parse_args(args)) == {
        "command": "tune",
        "history": "h",
        "models": "m",
        "cutoff": date(2015, 11, 30),
        "n_candidates": 5,
    }


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_reports_missing_required_options(command, capsys):
    with pytest.raises(SystemExit):
        cli.main([command])
    assert "the following arguments are required: --" in capsys.readouterr().err


def test_list_prints_all_analyses(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        ANALYSES
    )


def test_analyse_prints_and_saves_result(spark, awkward_folder, tmp_path, capsys):
    output_path = str(tmp_path / "years")
    cli.main(
        [
            "analyse",
            "--name",
            "days_per_year",
            "--folder",
            awkward_folder,
            "--output",
            output_path,
        ]
    )
    assert (
        "2015" in capsys.readouterr().out
        and spark.read.parquet(output_path).count() == 1
    )


def test_exported_files_are_valid_training_input(spark, small_folder, tmp_path):
    panel_path = f"{small_folder}/daily_panel.parquet"
    cli.main(
        [
            "export-csv",
            "--panel",
            panel_path,
            "--output",
            str(tmp_path),
            "--cutoff",
            "2013-01-31",
        ]
    )
    january_df = (
        read_history(spark, panel_path).filter("date <= '2013-01-31'").distinct()
    )
    assert (
        read_history(spark, str(tmp_path / "training.csv")).count()
        == january_df.count()
        > 0
    )
