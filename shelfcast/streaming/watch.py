"""Path-based streaming entry points. Each drains its backlog or, with ``every``, keeps running."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.model_store import load_models
from shelfcast.sources.parquet import read_table
from shelfcast.sources.schemas import CALENDAR, FORECAST_LOG, SALES_REPORTS
from shelfcast.streaming.forecasts import (
    FileForecasts,
    ForecastErrors,
    NextDayForecasts,
)
from shelfcast.streaming.inputs import path_stream, table_stream
from shelfcast.streaming.job import StreamJob
from shelfcast.streaming.reports import (
    LateReports,
    PanelUpsert,
    StockBreakWatch,
    StoreTotals,
)


def _run_on_reports(job: StreamJob, reports: str, every: str | None) -> DataFrame:
    return job.run(table_stream(job.spark, reports, SALES_REPORTS), every)


def watch_panel(
    spark: SparkSession,
    reports: str,
    calendar: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Upsert sales reports into the daily panel as files land in ``reports``."""
    job = PanelUpsert(spark, output, read_table(spark, calendar, CALENDAR))
    return _run_on_reports(job, reports, every)


def watch_store_totals(
    spark: SparkSession, reports: str, output: str, every: str | None = None
) -> DataFrame:
    """Maintain daily sales totals per store."""
    return _run_on_reports(StoreTotals(spark, output), reports, every)


def watch_stock_breaks(
    spark: SparkSession, reports: str, output: str, every: str | None = None
) -> DataFrame:
    """Track each series' current streak of zero-sales days."""
    return _run_on_reports(StockBreakWatch(spark, output), reports, every)


def watch_late_reports(
    spark: SparkSession, reports: str, output: str, every: str | None = None
) -> DataFrame:
    """Count late and invalid reports by arrival date."""
    return _run_on_reports(LateReports(spark, output), reports, every)


def watch_next_day(
    spark: SparkSession,
    reports: str,
    calendar: str,
    models: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Refresh each series' next-day forecast as its reports arrive."""
    calendar_df = read_table(spark, calendar, CALENDAR)
    models_df = load_models(spark, models)
    return _run_on_reports(
        NextDayForecasts(spark, output, calendar_df, models_df), reports, every
    )


def watch_forecast_errors(
    spark: SparkSession,
    reports: str,
    forecasts: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Update each store's daily forecast error as reports and forecasts arrive."""
    combined_stream = ForecastErrors.combine(
        table_stream(spark, reports, SALES_REPORTS),
        table_stream(spark, forecasts, FORECAST_LOG),
    )
    return ForecastErrors(spark, output).run(combined_stream, every)


def watch_forecast_files(
    spark: SparkSession, inbox: str, models: str, output: str, every: str | None = None
) -> DataFrame:
    """Forecast every input file that lands in ``inbox``, exactly once."""
    job = FileForecasts(spark, output, inbox, load_models(spark, models))
    return job.run(path_stream(spark, inbox), every)
