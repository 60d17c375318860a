"""Command-line interface. Each command runs a job function whose parameters become its options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.plans import encoders, forecasting, ingest, research, retraining
from shelfcast.queries.catalog import ANALYSES, analyse
from shelfcast.session import build_session
from shelfcast.streaming import watch
from shelfcast.workspace import scratch_scope

COMMANDS = {
    "database-totals": ingest.database_totals,
    "build-panel": ingest.build_panel,
    "export-csv": ingest.export_csv_splits,
    "merge-reports": ingest.merge_reports,
    "clean": research.clean_stage,
    "explore": research.explore,
    "pivot-items": research.pivot_items,
    "features": research.feature_stage,
    "preselect": research.preselect_stage,
    "research": research.run_stages,
    "try-models": research.try_models,
    "fit-encoders": encoders.fit_encoders,
    "apply-encoders": encoders.apply_encoders,
    "retrain": retraining.retrain,
    "train-missing": retraining.train_missing,
    "train-holdout": retraining.train_with_holdout,
    "tune": retraining.tune,
    "search-scores": retraining.search_scores,
    "merge-and-retrain": retraining.merge_and_retrain,
    "evaluate": forecasting.evaluate,
    "forecast": forecasting.forecast_files,
    "roll-forward": forecasting.roll_forward,
    "retrain-and-forecast": forecasting.retrain_and_forecast,
    "watch-panel": watch.watch_panel,
    "watch-store-totals": watch.watch_store_totals,
    "watch-stock-breaks": watch.watch_stock_breaks,
    "watch-late-reports": watch.watch_late_reports,
    "watch-next-day": watch.watch_next_day,
    "watch-forecast-errors": watch.watch_forecast_errors,
    "watch-forecast-files": watch.watch_forecast_files,
    "analyse": analyse,
}

# Parameters of other types, such as a learner, keep their defaults on the command line.
_TYPE_PARSERS = {str: str, int: int, date: date.fromisoformat}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
        option = f"--{name.replace('_', '-')}"
        if param_type is bool:
            flag_action = argparse.BooleanOptionalAction
            parser.add_argument(option, action=flag_action, default=parameter.default)
        elif param_type in _TYPE_PARSERS:
            default = parameter.default
            required = default is parameter.empty
            parser.add_argument(
                option,
                type=_TYPE_PARSERS[param_type],
                required=required,
                default=argparse.SUPPRESS,
                metavar="YYYY-MM-DD" if param_type is date else None,
                help=None if required or default is None else f"default: {default}",
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(prog="shelfcast")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made analyses.")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=_get_docstring_summary(job), description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print a preview of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "list":
        for name, analysis in sorted(ANALYSES.items()):
            print(f"{name:30} {_get_docstring_summary(analysis)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result = COMMANDS[command](spark, **options)
        if isinstance(result, DataFrame):
            result.show(truncate=40)
        else:
            print("Done:", ", ".join(result) or "nothing was left to do")
