"""Reference SQL for the ``quality`` queries."""

from shelfcast.queries.shared_sql import (
    SERIES_WINDOW,
    CATEGORIES,
    CLEANED,
    CUTOFF,
    DAYS,
    STORED_ROWS,
    expand_template,
    fill_prices_sql,
)

_COLUMNS = """
date state_id store_id dept_id cat_id item_id wm_yr_wk d sales sell_price year month wday weekday
event_name_1 event_type_1 event_name_2 event_type_2
"""

_PROFILE = """
SELECT '@' AS column_name,
       CASE typeof(min(@)) WHEN 'DATE' THEN 'date' WHEN 'VARCHAR' THEN 'text'
            ELSE 'number' END AS kind,
       count(*) AS n_rows, count(@) AS n_values, count(*) - count(@) AS n_nulls,
       count(DISTINCT @) AS n_distinct
FROM stored
"""

PROFILE_COLUMNS = (
    f"WITH stored AS ({STORED_ROWS}) {expand_template(_PROFILE, _COLUMNS)}"
)

NULL_COUNTS = f"SELECT column_name, n_nulls FROM ({PROFILE_COLUMNS})"

DUPLICATE_COUNT = f"""
SELECT store_id, sum(n)::BIGINT AS n_rows, sum(n - 1)::BIGINT AS n_repeats,
       count(*) FILTER (n > 1) AS n_repeated
FROM (SELECT * EXCLUDE (date), count(*) AS n FROM ({STORED_ROWS}) GROUP BY ALL) GROUP BY ALL
"""

_FREQUENCIES = """
SELECT '@' AS variable, @::VARCHAR AS value, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM daily_panel) AS frequency
FROM daily_panel GROUP BY @
"""

CATEGORY_FREQUENCIES = expand_template(
    _FREQUENCIES, f"store_id item_id {CATEGORIES} event_name_2 event_type_2"
)

EVENT_CROSSTAB = """
WITH both_events AS (
    SELECT event_name_1, event_name_2 FROM daily_panel
    WHERE event_name_1 IS NOT NULL AND event_name_2 IS NOT NULL)
SELECT event_name_1, event_name_2, count(b.event_name_1) AS n_rows
FROM (SELECT event_name_1,
             unnest((SELECT list(DISTINCT event_name_2) FROM both_events)) AS event_name_2
      FROM (SELECT DISTINCT event_name_1 FROM both_events))
LEFT JOIN both_events b USING (event_name_1, event_name_2) GROUP BY ALL
"""

DAYS_PER_YEAR = """
SELECT year, count(DISTINCT d) AS n_days, min(date) AS first_date, max(date) AS last_date
FROM daily_panel GROUP BY year
"""

MISSING_DATES = f"""
SELECT date, date IN (SELECT date FROM daily_panel) AS in_validation
FROM (SELECT DATE '2015-01-01' + n::INT AS date FROM range(365) t(n))
WHERE date NOT IN (SELECT date FROM daily_panel WHERE date <= {CUTOFF})
"""

SERIES_DATE_GAPS = f"""
SELECT store_id, item_id, date + 1 AS gap_start, next - 1 AS gap_end, next - date - 1 AS n_days
FROM (SELECT *, lead(date) OVER ({SERIES_WINDOW}) AS next FROM ({DAYS})) WHERE next - date > 1
"""

_SUMMARY = """
SELECT '@' AS column_name, count(@) AS n_values, avg(@) AS mean, stddev_samp(@) AS std,
       min(@)::DOUBLE AS min_value, quantile_cont(@::DOUBLE, 0.25) AS q25,
       quantile_cont(@::DOUBLE, 0.5) AS median, quantile_cont(@::DOUBLE, 0.75) AS q75,
       max(@)::DOUBLE AS max_value
FROM stored
"""

NUMERIC_SUMMARY = f"WITH stored AS ({STORED_ROWS}) {expand_template(_SUMMARY, 'wm_yr_wk sales sell_price')}"

_NULL_PRICES = """
SELECT '@' AS grouped_by, @::VARCHAR AS group_value, count(*) AS n_rows,
       count(*) - count(sell_price) AS n_null_prices
FROM stored WHERE @ IS NOT NULL GROUP BY @
"""

NULL_PRICES_BY_GROUP = (
    f"WITH stored AS ({STORED_ROWS}) {expand_template(_NULL_PRICES, 'item_id sales')}"
)

PRICE_LEVELS = f"""
SELECT item_id, sell_price, count(*) AS n_rows, count(*) FILTER (was_null) AS n_filled
FROM ({fill_prices_sql(f"SELECT *, sell_price IS NULL AS was_null FROM ({DAYS})")})
WHERE sell_price IS NOT NULL GROUP BY ALL
"""

_OUTLIERS = """
SELECT '@' AS variable, store_id, item_id, date, @::DOUBLE AS value,
       (SELECT avg(@) - 4 * stddev_pop(@) FROM cleaned) AS lower_limit,
       (SELECT avg(@) + 4 * stddev_pop(@) FROM cleaned) AS upper_limit
FROM cleaned WHERE (SELECT min(@) < max(@) FROM cleaned)
"""

SIGMA_OUTLIERS = f"""
WITH cleaned AS ({CLEANED})
SELECT * FROM ({expand_template(_OUTLIERS, "sales sell_price")})
WHERE value < lower_limit OR value > upper_limit
"""

OUTLIER_COUNTS = f"""
SELECT variable, value, count(*) AS n_rows, count(DISTINCT (store_id, item_id)) AS n_series
FROM ({SIGMA_OUTLIERS}) GROUP BY ALL
"""

CLEAN_PANEL = f"""
SELECT date, store_id, item_id, event_name_1, month, sell_price, wday, weekday, sales
FROM ({CLEANED})
"""

QUALITY_STAGE = f"""
SELECT date, store_id, item_id, wm_yr_wk, d, sales, sell_price, year::VARCHAR AS year,
       month::VARCHAR AS month, wday::VARCHAR AS wday, weekday, event_name_1, event_type_1
FROM ({CLEANED})
"""
