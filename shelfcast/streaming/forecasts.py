"""Streaming jobs that update forecasts and errors as reports, forecasts and input files arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    inline,
    lit,
    transform,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from shelfcast.columns import ROW_KEY, SERIES_KEY
from shelfcast.functions import errors
from shelfcast.operators import input_lines, scoring
from shelfcast.operators.cleaning import price_counts, usual_prices
from shelfcast.operators.distribution import salted_join_to_series, filter_by_keys
from shelfcast.operators.forecast_log import (
    join_forecasts,
    newest_forecasts,
    get_valid_forecasts,
)
from shelfcast.operators.rows import get_latest_by_key
from shelfcast.operators.sales_reports import REPORTED, winning_reports
from shelfcast.plans.ingest import accept_lines
from shelfcast.sources.model_store import compute_store_version
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.schemas import FORECAST_LOG
from shelfcast.sources.text_lines import read_lines
from shelfcast.streaming.job import StreamJob, revise, upsert
from shelfcast.streaming.reports import ReportJob
from shelfcast.workspace import materialize, run_concurrently, scratch_scope


class NextDayForecasts(ReportJob):
    """Maintains each series' forecast for the day after its latest report.

    The state holds the last 15 days per series and weekly price counts per item. Each micro-batch
    scores the series it contains, plus any series with a missing price whose item's usual (modal)
    price changed in that batch. All series are rescored on startup if the models have changed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, calendar: DataFrame, models: DataFrame
    ):
        super().__init__(spark, folder)
        self.calendar = calendar
        self.models = models
        self.version = compute_store_version(models)
        self.prices = self.table("price_counts", "week")
        self.usual = self.table("usual_prices")
        self.recent = self.state("recent_days")
        self.forecasts = self.state("forecasts")

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        if self.forecasts.revision() >= 0 and self.forecasts.label() != self.version:
            with scratch_scope(self.spark):
                self._score(self.recent.read(), self.forecasts.revision())
        return super().start(stream, every)

    def process(self, batch_df: DataFrame, revision: int) -> None:
        keys_df = self.reported_series(batch_df)
        daily_df = self.winners.read(self.take_in(batch_df, revision))
        run_concurrently(
            self.spark,
            lambda: self._update_prices(
                daily_df, keys_df.select("item_id").distinct(), revision
            ),
            lambda: revise(
                self.recent, keys_df, self._recent_days(daily_df, keys_df), revision
            ),
        )
        to_score_df = filter_by_keys(
            self.recent.read(self.recent.periods_of(keys_df)), keys_df
        )
        repriced_df = (
            self.usual.read().filter(col("moved_in") == revision).select("item_id")
        )
        if not repriced_df.isEmpty():
            has_missing_price = exists("days", lambda day: day["sell_price"].isNull())
            stale_df = filter_by_keys(
                self.recent.read().filter(has_missing_price), repriced_df
            )
            to_score_df = to_score_df.unionByName(
                stale_df.join(keys_df, SERIES_KEY, "left_anti")
            )
        self._score(materialize(to_score_df), revision)

    def result(self) -> DataFrame:
        return self.forecasts.read().select(*ROW_KEY, "prediction")

    def _recent_days(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if self.recent.revision() >= 0:
            state_df = self.recent.read(self.recent.periods_of(keys_df))
            df = df.unionByName(state_df.select(*SERIES_KEY, inline("days")))
        series_df = scoring.pack_series(
            winning_reports(filter_by_keys(df, keys_df)), REPORTED
        )
        return series_df.withColumn("days", scoring.recent_days())

    def _update_prices(
        self, daily_df: DataFrame, items_df: DataFrame, revision: int
    ) -> None:
        """Recount the affected weeks; ``moved_in`` is the revision that changed a usual price."""
        weekly_df = price_counts(
            daily_df.withColumn("week", trunc("date", "week")), ["week"]
        )
        self.prices.replace(weekly_df, revision)
        grouped = filter_by_keys(self.prices.read(), items_df).groupBy(
            "item_id", "sell_price"
        )
        current_df = usual_prices(grouped.agg(F.sum("n_rows").alias("n_rows")))
        df = self.usual.with_stored(current_df.withColumn("moved_in", lit(revision)))
        df = df.groupBy("item_id", "usual_price").agg(
            F.min("moved_in").alias("moved_in")
        )
        self.usual.replace(get_latest_by_key(df, ["item_id"], ["moved_in"]), revision)

    def _score(self, series_df: DataFrame, revision: int) -> None:
        def impute_price(day: Column) -> Column:
            return day.withField(
                "sell_price", coalesce(day["sell_price"], "usual_price")
            )

        keys_df = series_df.select(*SERIES_KEY)
        input_df = salted_join_to_series(
            series_df, self.usual.read().drop("moved_in"), ["item_id"]
        )
        input_df = input_df.select(
            *SERIES_KEY, transform("days", impute_price).alias("days")
        )
        models_df = filter_by_keys(self.models, keys_df)
        forecasts_df = scoring.forecast_following_day(
            input_df, self.calendar, models_df
        )
        revise(self.forecasts, keys_df, forecasts_df, revision, self.version)


class ForecastErrors(ReportJob):
    """Maintains daily forecast error per store as corrections and newer forecasts arrive."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.forecasts = self.table("forecasts", "date")
        self.errors = self.table("errors", "date")

    @staticmethod
    def combine(reports_df: DataFrame, forecasts_df: DataFrame) -> DataFrame:
        """Union the two streams so that they resume in sync from a single checkpoint."""
        return reports_df.unionByName(forecasts_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, revision: int) -> None:
        forecasts_df = get_valid_forecasts(batch_df.select(*FORECAST_LOG))
        reported_weeks, forecast_weeks = run_concurrently(
            self.spark,
            lambda: self.take_in(batch_df, revision),
            lambda: upsert(self.forecasts, forecasts_df, newest_forecasts, revision),
        )
        weeks = {*reported_weeks, *forecast_weeks}
        joined_df = join_forecasts(self.winners.read(weeks), self.forecasts.read(weeks))
        store_errors_df = joined_df.groupBy("store_id", "date").agg(
            count("*").alias("n_pairs"),
            errors.mae().alias("mae"),
            errors.bias().alias("bias"),
        )
        self.errors.replace(store_errors_df, revision)

    def result(self) -> DataFrame:
        return self.errors.read()


class LineForecasts(StreamJob):
    """Runs a separate recursive forecast per input file; a batch must hold all of a file's lines.

    Each batch adds its own partition to ``forecast`` and ``quarantine``; a replay overwrites it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, models: DataFrame, separator: str = ";"
    ):
        super().__init__(spark, folder)
        self.models = models
        self.separator = separator

    def process(self, batch_df: DataFrame, revision: int) -> None:
        valid_df = accept_lines(
            batch_df, f"{self.folder}/quarantine/batch={revision}", self.separator
        )
        file_key = ["file_name"]
        daily_df = input_lines.clean_lines(
            input_lines.deduplicate_lines(valid_df, file_key), file_key
        )
        models_df = filter_by_keys(self.models, valid_df.select("store_id").distinct())
        forecasts_df = scoring.forecast_recursive(daily_df, models_df, within=file_key)
        write_table(
            forecasts_df.drop("sales"), f"{self.folder}/forecast/batch={revision}"
        )

    def result(self) -> DataFrame:
        return read_table(self.spark, f"{self.folder}/forecast").drop("batch")


class FileForecasts(LineForecasts):
    """Forecasts each text file that lands in ``inbox``. Files must land atomically, e.g. by rename.

    The job consumes the inbox's ``path_stream``, so large files are still split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        inbox: str,
        models: DataFrame,
        separator: str = ";",
    ):
        super().__init__(spark, folder, models, separator)
        self.inbox = inbox

    def process(self, batch_df: DataFrame, revision: int) -> None:
        paths = [path for (path,) in batch_df.collect()]
        super().process(read_lines(self.spark, self.inbox, paths), revision)
