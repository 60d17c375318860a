"""Tests for the streaming jobs.

Jobs restart after each file delivery, so every test also covers checkpoint recovery.
"""

import itertools
from collections import defaultdict
from datetime import datetime, time
from pathlib import Path

import pytest

from shelfcast.operators import scoring
from shelfcast.sources.parquet import read_table
from shelfcast.sources.revised_table import VersionedTable
from shelfcast.sources.schemas import CALENDAR, FORECAST_LOG, MODELS, SALES_REPORTS
from shelfcast.streaming import watch
from shelfcast.streaming.forecasts import FileForecasts
from tests.support import (
    make_calendar_row,
    date_at_offset,
    write_input_file,
    make_model_row,
    write_table,
    make_series_rows,
    make_stump_nodes,
    collect_sorted_tuples,
)


class LandingDirectory:
    """A streaming source directory that receives Parquet files."""

    def __init__(self, folder, schema=SALES_REPORTS):
        folder.mkdir()
        self.path = str(folder)
        self.schema = schema
        self.numbers = itertools.count()

    def deliver(self, *rows):
        temp_file = Path(write_table(f"{self.path}/.draft", list(rows), self.schema))
        temp_file.rename(temp_file.with_name(f"{next(self.numbers)}.parquet"))
        return self.path


@pytest.fixture
def inbox(tmp_path):
    return LandingDirectory(tmp_path / "reports")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def calendar(tmp_path):
    return write_table(
        tmp_path / "calendar.parquet",
        [make_calendar_row(date_at_offset(n)) for n in range(17)],
        CALENDAR,
    )


def report(report_id, day_offset, sales, price=None, store="S", item="I", delay=0):
    return {
        "report_id": report_id,
        "received_at": datetime.combine(
            date_at_offset(day_offset + delay), time(23, 59)
        ),
        "store_id": store,
        "item_id": item,
        "date": date_at_offset(day_offset),
        "sales": sales,
        "sell_price": price,
    }


def test_job_without_input_returns_empty_result(spark, inbox, output):
    assert watch.watch_store_totals(spark, inbox.path, output).isEmpty()
    assert watch.watch_store_totals(
        spark, inbox.deliver(report(1, 0, None)), output
    ).isEmpty()
    assert (
        watch.watch_store_totals(spark, inbox.deliver(report(2, 0, 4)), output).count()
        == 1
    )


@pytest.mark.parametrize("stops_after", ["winners", "totals"])
def test_batch_retry_after_partial_failure_is_idempotent(
    spark, inbox, output, monkeypatch, stops_after
):
    inbox.deliver(report(1, 0, 5), report(2, 0, 2, item="J"), report(3, 30, 1))
    watch.watch_store_totals(spark, inbox.path, output)
    inbox.deliver(report(4, 0, 0), report(1, 0, 5))
    original_replace = VersionedTable.replace

    def replace_then_fail(table, df, revision):
        original_replace(table, df, revision)
        if table.path.endswith(stops_after):
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(VersionedTable, "replace", replace_then_fail)
        watch.watch_store_totals(spark, inbox.path, output)
    totals_df = watch.watch_store_totals(spark, inbox.path, output)
    assert collect_sorted_tuples(totals_df) == [
        ("S", date_at_offset(0), 2, 2, 1),
        ("S", date_at_offset(30), 1, 1, 0),
    ]


def test_late_corrections_merge_and_shorten_zero_sales_runs(spark, inbox, output):
    def run_stock_breaks(*reports):
        result_df = watch.watch_stock_breaks(spark, inbox.deliver(*reports), output)
        return collect_sorted_tuples(
            result_df, "zero_run", "zero_since", "stock_break_15"
        )

    sales = [3, *[0] * 14, 2, *[0] * 9]
    assert run_stock_breaks(
        *(report(n, n, units) for n, units in enumerate(sales))
    ) == [(9, date_at_offset(16), 0)]
    assert run_stock_breaks(report(100, 15, 0)) == [(24, date_at_offset(1), 1)]
    assert run_stock_breaks(report(101, 0, 0)) == [(25, date_at_offset(0), 1)]
    assert run_stock_breaks(report(102, 24, -1)) == [(0, None, 0)]


@pytest.fixture
def periods_read(monkeypatch):
    """Map each table name to the stored periods read since the mapping was last cleared."""
    periods_by_table = defaultdict(set)
    original_read = VersionedTable.read

    def read_spy(table, periods=None):
        requested_periods = set(table.periods() if periods is None else periods)
        periods_by_table[Path(table.path).name] |= requested_periods & set(
            table.periods()
        )
        return original_read(table, periods)

    monkeypatch.setattr(VersionedTable, "read", read_spy)
    return periods_by_table


def test_batch_uses_only_affected_models_and_model_update_refreshes_all_series(
    spark, inbox, calendar, output, tmp_path, monkeypatch
):
    def run_forecasts(base):
        rows = [make_model_row([], base=base, store=store) for store in "ST"]
        models_path = write_table(tmp_path / f"models-{base}.parquet", rows, MODELS)
        result_df = watch.watch_next_day(
            spark, inbox.path, calendar, models_path, output
        )
        return collect_sorted_tuples(result_df, "store_id", "date", "prediction")

    def forecast_spy(series, models, *args, **kwargs):
        store_ids_per_call.append(collect_sorted_tuples(models, "store_id"))
        return original_forecast(series, models, *args, **kwargs)

    store_days = itertools.product("ST", range(15))
    inbox.deliver(
        *(
            report(n, day_offset, 1, 2.0, store)
            for n, (store, day_offset) in enumerate(store_days)
        )
    )
    run_forecasts(1.0)
    store_ids_per_call = []
    original_forecast = scoring.forecast_from_origins
    monkeypatch.setattr(scoring, "forecast_from_origins", forecast_spy)

    inbox.deliver(report(99, 15, 1, 2.0))
    assert run_forecasts(1.0) == [
        ("S", date_at_offset(16), 1),
        ("T", date_at_offset(15), 1),
    ] and store_ids_per_call == [[("S",)]]
    assert run_forecasts(7.0) == [
        ("S", date_at_offset(16), 7),
        ("T", date_at_offset(15), 7),
    ]


def test_redelivered_report_is_counted_once(spark, inbox, output):
    late_report = report(1, 0, 5, delay=300)
    watch.watch_late_reports(
        spark, inbox.deliver(late_report, report(2, 300, None)), output
    )
    inbox.deliver(late_report, report(3, 299, 5, delay=1))
    assert collect_sorted_tuples(
        watch.watch_late_reports(spark, inbox.path, output)
    ) == [(date_at_offset(300), 3, 1, 1, 300)]


def test_forecasts_update_on_series_reports_and_prices_from_other_stores(
    spark, inbox, calendar, output, tmp_path
):
    nodes = make_stump_nodes("sell_price_lag_1", 2, 10.0, 20.0) + make_stump_nodes(
        "sales_lag_15", 1, 0.0, 5.0, tree=1
    )
    models_path = write_table(
        tmp_path / "models.parquet", [make_model_row(nodes)], MODELS
    )

    def run_forecasts(*reports):
        result_df = watch.watch_next_day(
            spark, inbox.deliver(*reports), calendar, models_path, output
        )
        return collect_sorted_tuples(result_df, "date", "prediction")

    unpriced_reports = [report(n, n, 1) for n in range(15)]
    assert run_forecasts(*unpriced_reports, report(20, 90, 1, 3.0, store="T")) == [
        (date_at_offset(15), 20)
    ]
    assert run_forecasts(report(21, 99, 1, 1.0, store="T")) == [
        (date_at_offset(15), 10)
    ]
    assert run_forecasts(report(22, 0, 9)) == [(date_at_offset(15), 15)]
    assert run_forecasts(report(23, 16, 1)) == []


def test_error_metrics_update_on_corrections_and_newer_forecasts(
    spark, inbox, output, tmp_path
):
    forecast_log = LandingDirectory(tmp_path / "log", FORECAST_LOG)

    def make_forecast_row(hour, prediction):
        time_fields = {
            "date": date_at_offset(0),
            "issued_at": datetime(2015, 1, 1, hour),
        }
        return {"series": "S_I", **time_fields, "step": 1, "prediction": prediction}

    def run_error_metrics():
        result_df = watch.watch_forecast_errors(
            spark, inbox.path, forecast_log.path, output
        )
        return collect_sorted_tuples(result_df, "n_pairs", "mae", "bias")

    forecast_log.deliver(make_forecast_row(2, 7.9))
    assert run_error_metrics() == []
    inbox.deliver(report(1, 0, 5))
    assert run_error_metrics() == [(1, 2.0, 2.0)]
    forecast_log.deliver(
        make_forecast_row(1, 99.0),
        make_forecast_row(3, 1.2),
        make_forecast_row(4, float("nan")),
    )
    assert run_error_metrics() == [(1, 4.0, -4.0)]
    inbox.deliver(report(2, 0, 1))
    assert run_error_metrics() == [(1, 0.0, 0.0)]


def test_every_input_file_is_forecast_exactly_once(
    spark, output, tmp_path, monkeypatch
):
    models_path = write_table(
        tmp_path / "m.parquet",
        [make_model_row(make_stump_nodes("sales_lag_1", 5, 1.0, 9.0))],
        MODELS,
    )
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    job_args = (spark, str(input_dir), models_path, output)
    assert watch.watch_forecast_files(*job_args).isEmpty()

    # The last line is synthetic test data and is deliberately malformed.
    write_input_file(input_dir / "a [1].csv", make_series_rows([2] * 16), "broken")
    watch.watch_forecast_files(*job_args)
    write_input_file(input_dir / "b.csv", make_series_rows([8] * 16))
    original_process = FileForecasts.process

    def process_then_fail(job, batch_df, revision):
        original_process(job, batch_df, revision)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(FileForecasts, "process", process_then_fail)
        watch.watch_forecast_files(*job_args)
    forecast_df = watch.watch_forecast_files(*job_args)

    assert collect_sorted_tuples(forecast_df, "file_name", "prediction") == [
        ("a [1].csv", 1),
        ("b.csv", 9),
    ]
    quarantine_df = read_table(spark, f"{output}/quarantine")
    assert collect_sorted_tuples(quarantine_df, "file_name", "line_no") == [
        ("a [1].csv", 18)
    ]
