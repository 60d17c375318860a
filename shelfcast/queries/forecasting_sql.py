"""SQL equivalents of the analyses in ``forecasting``."""

from shelfcast.queries.shared_sql import (
    CLEANED,
    CUTOFF,
    DAYS,
    VALID_LINES,
    ISSUED_FORECASTS,
    NEWEST_FORECASTS,
    expand_template,
    fill_prices_sql,
    forecast_following_day_sql,
    forecast_recursive_sql,
    score_rows_sql,
    add_history_sql,
)


def _build_scored_days_sql(cleaned_sql: str, condition: str = "true") -> str:
    history_sql = add_history_sql(cleaned_sql)
    return score_rows_sql(
        f"SELECT * FROM ({history_sql}) WHERE sales IS NOT NULL AND {condition}"
    )


_PERCENTAGE_ERROR = "abs(sales - prediction) / greatest(abs(sales), pow(2, -52))"

SCORE_SERIES = f"""
SELECT store_id, item_id, date, sales, model_value, prediction FROM ({_build_scored_days_sql(CLEANED)})
"""

HOLDOUT_ERRORS = f"""
SELECT store_id, item_id, count(*) AS n_rows, avg(abs(sales - prediction)) AS mae,
       avg({_PERCENTAGE_ERROR}) AS mape, avg(abs(sales - past_sales[1])) AS naive_mae,
       mae < naive_mae AS beats_naive
FROM ({_build_scored_days_sql(CLEANED, f"date > {CUTOFF}")}) GROUP BY store_id, item_id
"""

EVALUATE_NEXT_DAY = f"""
WITH scorable AS ({_build_scored_days_sql(fill_prices_sql(f"SELECT * FROM ({DAYS}) WHERE date > {CUTOFF}"))})
SELECT store_id, item_id, date, sales, prediction, avg(abs(sales - prediction)) OVER () AS mae
FROM scorable WHERE date = (SELECT min(date) FROM scorable)
"""

FORECAST_NEXT_DAY = f"""
SELECT * FROM ({forecast_following_day_sql(CLEANED)})
WHERE date = (SELECT max(date) + 1 FROM daily_panel)
"""

_RECENT = fill_prices_sql(f"SELECT * FROM ({DAYS}) WHERE date >= DATE '2015-12-09'")

FORECAST_RECURSIVE = f"""
SELECT store_id, item_id, date, step, sales, prediction
FROM ({forecast_recursive_sql(_RECENT, "pos = 16")})
"""

_DEDUPLICATED_LINES = f"""
SELECT * FROM ({VALID_LINES})
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, date ORDER BY file_name DESC, line_no DESC) = 1
"""

FORECAST_FROM_FILES = f"""
SELECT store_id, item_id, date, step, prediction
FROM ({forecast_recursive_sql(fill_prices_sql(_DEDUPLICATED_LINES), "pos = 16")})
"""

FORECAST_INTO_PANEL = f"""
SELECT store_id, item_id, date, event_name_1, month, sell_price, wday, weekday,
       coalesce(prediction, sales) AS sales, step, step IS NOT NULL AS predicted
FROM ({_DEDUPLICATED_LINES}) LEFT JOIN ({FORECAST_FROM_FILES}) USING (store_id, item_id, date)
QUALIFY dense_rank() OVER (ORDER BY date) > 8
"""

_MONTH_STARTS = f"""
SELECT *, date = min(date) OVER (PARTITION BY store_id, item_id, date_trunc('month', date))
    AS starts_month
FROM ({CLEANED})
"""

BACKTEST_RECURSIVE = f"""
SELECT date_trunc('month', origin)::DATE AS origin_month, step, count(*) AS n_forecasts,
       avg(abs(sales - prediction)) AS mae, avg(prediction - sales) AS bias
FROM ({forecast_recursive_sql(_MONTH_STARTS, "starts_month")}) WHERE sales IS NOT NULL GROUP BY ALL
"""

_NODES = "SELECT series, unnest(nodes, recursive := true) FROM series_models"

MODEL_TABLES = f"""
SELECT store_id, item_id, base, count(DISTINCT tree) AS n_trees,
       count(node) - count(feature) AS n_leaves, count(DISTINCT feature) AS n_features,
       len(encodings) AS n_encodings
FROM series_models LEFT JOIN ({_NODES}) USING (series) GROUP BY ALL
"""

MODEL_FEATURE_USAGE = f"""
SELECT feature, count(*) AS n_splits, count(*) FILTER (node = 1) AS n_root_splits,
       count(DISTINCT series) AS n_models,
       row_number() OVER (ORDER BY count(*) DESC, feature) - 1 AS ranking
FROM ({_NODES}) WHERE feature IS NOT NULL GROUP BY feature
"""

LATEST_FORECASTS = f"""
SELECT series, date, series[:9] AS store_id, nullif(series[11:], '') AS item_id,
       count(*) OVER same_day AS n_issued, step, prediction
FROM ({ISSUED_FORECASTS}) WINDOW same_day AS (PARTITION BY series, date)
QUALIFY issued_at = max(issued_at) OVER same_day
"""

_LABELLED_DAYS = (
    f"SELECT *, store_id || '_' || item_id AS series, 'all' AS total FROM ({DAYS})"
)

APPLY_PREDICTIONS = f"""
SELECT store_id, item_id, date, coalesce(prediction, sales) AS sales,
       prediction IS NOT NULL AS predicted
FROM ({_LABELLED_DAYS}) LEFT JOIN ({NEWEST_FORECASTS}) USING (series, date)
WHERE date > (SELECT min(date) FROM daily_panel)
"""

ERRORS_BY_HORIZON = f"""
SELECT step, count(*) AS n_forecasts, avg(abs(sales - prediction)) AS mae,
       avg(prediction - sales) AS bias, avg({_PERCENTAGE_ERROR}) AS mape,
       avg({_PERCENTAGE_ERROR}) FILTER (sales <> 0) AS mape_selling
FROM ({_LABELLED_DAYS}) JOIN ({ISSUED_FORECASTS}) USING (series, date)
WHERE sales IS NOT NULL GROUP BY step
"""

_LEVEL = """
SELECT '@' AS level, coalesce(@, 'unknown') AS member, date, count(*) AS n_series,
       sum(prediction)::BIGINT AS forecast, sum(sales)::BIGINT AS actual,
       sum(abs(sales - prediction))::BIGINT AS abs_error
FROM pairs GROUP BY ALL
"""

FORECAST_HIERARCHY = f"""
WITH pairs AS (
    SELECT * FROM ({_LABELLED_DAYS}) JOIN ({NEWEST_FORECASTS}) USING (series, date)
    WHERE sales IS NOT NULL)
{expand_template(_LEVEL, "total store_id dept_id item_id")}
"""
