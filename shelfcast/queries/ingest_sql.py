"""Reference SQL for the ``ingest`` queries."""

from shelfcast.queries.shared_sql import (
    CUTOFF,
    DAYS,
    VALID_LINES,
    WEEKLY_PRICES,
    LATEST_REPORTS,
)

UNPIVOT_SALES = """
SELECT item_id, store_id, dept_id, cat_id, state_id, d, sales
FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_[0-9]+$')))
"""

_DISTINCT_CELLS = f"SELECT DISTINCT * FROM ({UNPIVOT_SALES})"

BUILD_PANEL = f"""
SELECT c.date::DATE AS date, state_id, store_id, dept_id, cat_id, item_id, wm_yr_wk, d, sales,
       sell_price, year, month, wday, weekday,
       event_name_1, event_type_1, event_name_2, event_type_2,
       CASE WHEN c.date::DATE <= {CUTOFF} THEN 'training'
            WHEN c.date IS NOT NULL THEN 'validation' END AS split
FROM ({_DISTINCT_CELLS})
LEFT JOIN calendar_days c USING (d)
LEFT JOIN ({WEEKLY_PRICES}) USING (store_id, item_id, wm_yr_wk)
"""

JOIN_CALENDAR = (
    f"SELECT store_id, item_id, d, sales, date, wm_yr_wk FROM ({BUILD_PANEL})"
)

JOIN_PRICES = (
    f"SELECT store_id, item_id, d, sales, wm_yr_wk, sell_price FROM ({BUILD_PANEL})"
)

WEEKDAY_SALES_FROM_RAW = f"""
SELECT item_id, weekday, count(sales) AS n_values, avg(sales) AS mean_sales
FROM ({BUILD_PANEL}) WHERE split = 'training' GROUP BY ALL
"""

VALIDATE_RAW_TABLES = f"""
WITH cells AS ({_DISTINCT_CELLS}),
series AS (SELECT DISTINCT store_id, item_id FROM sales_wide),
keyed AS (
    SELECT * FROM sell_prices
    WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND wm_yr_wk IS NOT NULL)
SELECT 'repeated_series' AS check_name, count(*) - (SELECT count(*) FROM series) AS n_found
FROM sales_wide
UNION ALL SELECT 'null_sales', count(*) FROM cells WHERE sales IS NULL
UNION ALL SELECT 'negative_sales', count(*) FROM cells WHERE sales < 0
UNION ALL SELECT 'day_not_in_calendar', count(DISTINCT d)
    FROM cells ANTI JOIN calendar_days USING (d)
UNION ALL SELECT 'price_null_key', count(*) - (SELECT count(*) FROM keyed) FROM sell_prices
UNION ALL SELECT 'price_repeated_key', count(*) - count(DISTINCT (store_id, item_id, wm_yr_wk))
    FROM keyed
UNION ALL SELECT 'price_unknown_series', count(*)
    FROM keyed ANTI JOIN series USING (store_id, item_id)
UNION ALL SELECT 'price_unknown_week', count(*) FROM keyed ANTI JOIN calendar_days USING (wm_yr_wk)
UNION ALL SELECT 'price_unusable', count(*)
    FROM keyed WHERE sell_price IS NULL OR isnan(sell_price) OR sell_price <= 0
UNION ALL SELECT 'series_never_priced', count(*)
    FROM series ANTI JOIN keyed USING (store_id, item_id)
"""

SORTED_PREVIEW = f"""
SELECT row_number() OVER (ORDER BY store_id, item_id, wm_yr_wk, d, date) AS row_no,
       store_id, item_id, wm_yr_wk, d, sell_price
FROM ({DAYS}) QUALIFY row_no <= 10
"""

SPLIT_TO_CSV_FILES = f"""
SELECT date, nullif(store_id, '') AS store_id, nullif(item_id, '') AS item_id,
       nullif(event_name_1, '') AS event_name_1, month, sell_price, wday,
       nullif(weekday, '') AS weekday, sales,
       if(date <= {CUTOFF}, 'training', 'validation') AS split
FROM ({DAYS}) WHERE date <= DATE '2015-12-31'
"""

TEMPORAL_SPLIT = f"""
SELECT count(*) AS n_rows, count(DISTINCT (store_id, item_id)) AS n_series,
       min(date) AS first_date, max(date) AS last_date, sum(sales)::BIGINT AS total_sales, split
FROM ({SPLIT_TO_CSV_FILES}) GROUP BY split
"""

READ_FORECAST_FILES = VALID_LINES

UPSERT_PANEL = f"""
SELECT store_id, item_id, date,
       if(report_id IS NULL, p.sales, r.sales) AS sales,
       if(report_id IS NULL, p.sell_price, r.sell_price) AS sell_price, report_id,
       CASE WHEN report_id IS NULL THEN 'kept' WHEN p.d IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM ({DAYS}) p FULL JOIN ({LATEST_REPORTS}) r USING (store_id, item_id, date)
"""
