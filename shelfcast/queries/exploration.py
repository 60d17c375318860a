"""Exploratory analyses of demand and prices."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.columns import ALL, FIRST_EVENT_COLUMNS
from shelfcast.operators import exploration, prices, promotions, rows, series, sketches
from shelfcast.operators.cleaning import fill_events, fill_prices
from shelfcast.plans.research import explore, pivot_items
from shelfcast.queries.data_folder import load, prepare_table_path
from shelfcast.workspace import new_scratch_path


def _load_days(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return rows.deduplicate_days(load(spark, folder, "daily_panel"), columns)


def _to_report_schema(name: str, df: DataFrame) -> DataFrame:
    def resolve_column(*columns: str) -> Column:
        return next(
            (df[column] for column in columns if column in df.columns), lit(ALL)
        )

    return df.select(
        lit(name).alias("report"),
        resolve_column("variable", "store_id").alias("scope"),
        resolve_column("value", "date", name).cast("string").alias("bucket"),
        resolve_column("item_id").alias("item_id"),
        resolve_column("n_rows", "total_sales", "mean_price", "mean_sales")
        .cast("double")
        .alias("value"),
    )


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the exploration job and union its output tables into a common schema."""
    panel_path = prepare_table_path(spark, folder, "daily_panel")
    output_path = new_scratch_path(spark, "exploration")
    reports = explore(spark, panel_path, output_path)
    return rows.union_all([_to_report_schema(name, df) for name, df in reports.items()])


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per date across all stores."""
    return exploration.sales_trend(_load_days(spark, folder, "sales"))


def sales_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return total sales per item and date."""
    return exploration.sales_trend(_load_days(spark, folder, "sales"), by=["item_id"])


def price_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean price per item and date, after imputing missing prices."""
    return exploration.price_trend(fill_prices(_load_days(spark, folder, "sell_price")))


def monthly_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean sales per item and month."""
    return exploration.mean_sales_by(
        _load_days(spark, folder, "sales", "month"), "month"
    )


def weekday_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean sales per item and weekday."""
    return exploration.mean_sales_by(
        _load_days(spark, folder, "sales", "weekday"), "weekday"
    )


def event_name_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean sales per item and event, including non-event days."""
    daily_df = fill_events(_load_days(spark, folder, "sales", "event_name_1"))
    return exploration.mean_sales_by(daily_df, "event_name_1")


def event_type_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean sales per item and event type, including non-event days."""
    daily_df = fill_events(_load_days(spark, folder, "sales", "event_type_1"))
    return exploration.mean_sales_by(daily_df, "event_type_1")


def item_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's monthly and weekday seasonal indices, relative to its overall mean."""
    return exploration.item_seasonality(
        _load_days(spark, folder, "sales", *exploration.SEASONALITY_COLUMNS)
    )


def event_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's sales lift over non-event days, by event and event type."""
    return exploration.event_effects(
        _load_days(spark, folder, "sales", *FIRST_EVENT_COLUMNS)
    )


def pivot_top_items(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the daily sales of the ten best-selling items into one column per item."""
    return exploration.pivot_top_items(_load_days(spark, folder, "sales"))


def pivot_item_means(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot mean prices by date and mean sales by season and event, with ten items per sheet."""
    panel_path = prepare_table_path(spark, folder, "daily_panel")
    output_path = new_scratch_path(spark, "item-sheets")
    return pivot_items(spark, panel_path, output_path)["sheets"]


def sales_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly sales to chain, state, store, category, department and item level."""
    columns = ["sales", "year", "month", *exploration.HIERARCHY_LEVELS]
    return exploration.sales_hierarchy(_load_days(spark, folder, *columns))


def sales_long_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Rank items by sales volume and compute their cumulative share of sales."""
    return exploration.sales_long_tail(_load_days(spark, folder, "sales"))


def approx_selling_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of series with sales per department and period."""
    return sketches.approx_selling_series(load(spark, folder, "daily_panel"))


def series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every series with its label, date range and total sales."""
    return series.series_catalog(_load_days(spark, folder, "sales"))


def best_series_history(
    spark: SparkSession,
    folder: str,
    store_id: str | None = None,
    item_id: str | None = None,
) -> DataFrame:
    """Return the daily history of the best-selling series, or of the given store or item."""
    return series.series_history(
        _load_days(spark, folder, "sales", "sell_price"), store_id, item_id
    )


def earliest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows for the panel's earliest date, which advancing its window would drop."""
    return rows.keep_earliest_day(_load_days(spark, folder, "sales", "sell_price"))


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 100 rows of each series."""
    latest_df = rows.latest_rows(_load_days(spark, folder, "sales", "sell_price"))
    return latest_df.select(
        "store_id", "item_id", "date", "recency", "sales", "sell_price"
    )


def new_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each series' launch delay and days since its last sale."""
    return series.product_lifetimes(load(spark, folder, "daily_panel"))


def stock_break_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return stockout periods: runs of at least three consecutive zero-sales rows."""
    return series.stock_break_spells(_load_days(spark, folder, "sales"))


def intermittency_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand intermittency and variability metrics for each series."""
    return series.intermittency_profile(_load_days(spark, folder, "sales"))


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change in weekly shelf price."""
    return prices.price_changes(load(spark, folder, "sell_prices"))


def promotion_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Detect promotions as temporary price drops, excluding permanent price changes."""
    return prices.promotion_calendar(load(spark, folder, "sell_prices"))


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each promotion's daily sales uplift relative to the preceding four weeks."""
    wide_df = load(spark, folder, "sales_wide")
    calendar_df = load(spark, folder, "calendar_days")
    return promotions.promotion_uplift(
        promotion_calendar(spark, folder), wide_df, calendar_df
    )


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each item's price elasticity from within-store price variation."""
    return prices.price_elasticity(_load_days(spark, folder, "sales", "sell_price"))
