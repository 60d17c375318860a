"""Reference SQL for the ``replays`` queries."""

from shelfcast.queries.shared_sql import (
    SERIES_WINDOW,
    VALID_LINES,
    NEWEST_FORECASTS,
    LATEST_REPORTS,
    expand_template,
    fill_prices_sql,
    forecast_following_day_sql,
    forecast_recursive_sql,
)

STREAM_PANEL_UPSERT = f"""
SELECT r.*, d, wm_yr_wk, year, month, wday, weekday,
       event_name_1, event_type_1, event_name_2, event_type_2
FROM ({LATEST_REPORTS}) r LEFT JOIN calendar_days c ON c.date::DATE = r.date
"""

STREAM_SALES_TREND = f"""
SELECT store_id, date, sum(sales)::BIGINT AS total_sales, count(*) AS n_items,
       count(*) FILTER (sales = 0) AS n_zero
FROM ({LATEST_REPORTS}) GROUP BY ALL
"""

STREAM_STOCK_BREAKS = f"""
SELECT store_id, item_id, max(date) AS last_date, count(*) FILTER (in_run) AS zero_run,
       min(date) FILTER (in_run) AS zero_since,
       {expand_template("(zero_run >= @)::INT AS stock_break_@", "3 7 15", ", ")}
FROM (SELECT *, bool_and(sales = 0) OVER ({SERIES_WINDOW} DESC) AS in_run FROM ({LATEST_REPORTS}))
GROUP BY store_id, item_id
"""

STREAM_LATE_REPORTS = """
SELECT received_day, count(*) AS n_reports, count(*) FILTER (unusable) AS n_unusable,
       count(*) FILTER (NOT unusable AND received_day - date > 1) AS n_late,
       max(received_day - date) FILTER (NOT unusable) AS max_delay
FROM (SELECT DISTINCT report_id, received_at::DATE AS received_day, date,
             store_id IS NULL OR item_id IS NULL OR date IS NULL OR sales IS NULL AS unusable
      FROM sales_feed)
GROUP BY received_day
"""

STREAM_NEXT_DAY_FORECAST = forecast_following_day_sql(fill_prices_sql(LATEST_REPORTS))

STREAM_FORECAST_ERRORS = f"""
SELECT store_id, r.date, count(*) AS n_pairs, avg(abs(sales - prediction)) AS mae,
       avg(prediction - sales) AS bias
FROM ({LATEST_REPORTS}) r
JOIN ({NEWEST_FORECASTS}) f ON f.series = store_id || '_' || item_id AND f.date = r.date
GROUP BY ALL
"""

_DEDUPLICATED_LINES = f"""
SELECT * FROM ({VALID_LINES})
QUALIFY row_number() OVER (
    PARTITION BY file_name, store_id, item_id, date ORDER BY line_no DESC) = 1
"""

_STEPS = forecast_recursive_sql(
    fill_prices_sql(_DEDUPLICATED_LINES, "file_name, item_id"),
    "pos = 16",
    "file_name, store_id, item_id",
)

STREAM_FORECAST_FILES = f"""
SELECT file_name, store_id, item_id, date, step, prediction FROM ({_STEPS})
"""
