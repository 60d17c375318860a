"""SQL equivalents of the analyses in ``exploration``."""

from shelfcast.queries.ingest_sql import BUILD_PANEL
from shelfcast.queries.shared_sql import (
    SERIES_WINDOW,
    CATEGORIES,
    CLEANED,
    DAYS,
    WEEKLY_PRICES,
    expand_template,
    fill_events_sql,
    numbers,
)

_COUNTS = "SELECT 'counts', '@', @::VARCHAR, 'all', count(*) FROM days GROUP BY @"
_MEANS = (
    "SELECT '@', 'all', @::VARCHAR, item_id, avg(sales) FROM days GROUP BY @, item_id"
)

EDA_REPORT = f"""
WITH days AS ({CLEANED})
SELECT 'price_trend' AS report, 'all' AS scope, date::VARCHAR AS bucket, item_id,
       avg(sell_price) AS value
FROM days GROUP BY date, item_id
UNION ALL SELECT 'sales_trend', 'all', date::VARCHAR, 'all', sum(sales) FROM days GROUP BY date
UNION ALL SELECT 'sales_by_item', 'all', date::VARCHAR, item_id, sum(sales)
    FROM days GROUP BY date, item_id
UNION ALL SELECT 'store_sales_trend', store_id, date::VARCHAR, 'all', sum(sales)
    FROM days GROUP BY date, store_id
UNION ALL SELECT 'store_sales_by_item', store_id, date::VARCHAR, item_id, sum(sales)
    FROM days GROUP BY date, store_id, item_id
UNION ALL {expand_template(_COUNTS, f"store_id {CATEGORIES}")}
UNION ALL {expand_template(_MEANS, "month weekday event_name_1 event_type_1")}
"""

PIVOT_ITEM_MEANS = f"""
WITH items AS (
    SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS n
    FROM (SELECT DISTINCT item_id FROM daily_panel)),
legend AS (SELECT *, min(item_id) OVER (PARTITION BY n // 10) AS first_item FROM items)
SELECT report, (n // 10)::INT AS sheet, bucket, first_item,
       {expand_template("max(value) FILTER (n % 10 + 1 = @) AS item_@", numbers(1, 10), ", ")}
FROM ({EDA_REPORT}) JOIN legend USING (item_id)
WHERE report IN ('price_trend', 'month', 'weekday', 'event_name_1', 'event_type_1')
GROUP BY ALL
"""

SALES_TREND = (
    f"SELECT date, sum(sales)::BIGINT AS total_sales FROM ({DAYS}) GROUP BY ALL"
)

SALES_BY_ITEM = f"""
SELECT item_id, date, sum(sales)::BIGINT AS total_sales FROM ({DAYS}) GROUP BY ALL
"""

PRICE_TREND = (
    f"SELECT item_id, date, avg(sell_price) AS mean_price FROM ({CLEANED}) GROUP BY ALL"
)

_MEAN_SALES = f"""
SELECT item_id, @, count(sales) AS n_values, avg(sales) AS mean_sales
FROM ({fill_events_sql(DAYS)}) GROUP BY ALL
"""

MONTHLY_SEASONALITY = expand_template(_MEAN_SALES, "month")
WEEKDAY_SEASONALITY = expand_template(_MEAN_SALES, "weekday")
EVENT_NAME_EFFECT = expand_template(_MEAN_SALES, "event_name_1")
EVENT_TYPE_EFFECT = expand_template(_MEAN_SALES, "event_type_1")

_SEASON = """
SELECT item_id, '@' AS season, @::VARCHAR AS bucket, count(*) AS n_rows, avg(sales) AS mean_sales,
       avg(sales) / nullif(min(overall), 0) AS seasonal_index
FROM days GROUP BY item_id, @
"""

ITEM_SEASONALITY = f"""
WITH days AS (
    SELECT *, avg(sales) OVER (PARTITION BY item_id) AS overall
    FROM ({DAYS}) WHERE sales IS NOT NULL)
{expand_template(_SEASON, "month weekday")}
"""

_EVENT = """
SELECT item_id, '@' AS variable, @ AS event, count(*) AS n_rows, avg(sales) AS mean_sales
FROM days WHERE sales IS NOT NULL GROUP BY item_id, @
"""

EVENT_EFFECTS = f"""
WITH days AS ({fill_events_sql(DAYS)}), means AS ({expand_template(_EVENT, "event_name_1 event_type_1")})
SELECT m.*, m.mean_sales / nullif(o.mean_sales, 0) AS lift
FROM means m LEFT JOIN (SELECT * FROM means WHERE event = 'No_event') o USING (item_id, variable)
"""

_ITEM_TOTALS = f"""
SELECT item_id, coalesce(sum(sales), 0)::BIGINT AS total_sales FROM ({DAYS}) GROUP BY ALL
"""

SALES_LONG_TAIL = f"""
SELECT item_id, total_sales, row_number() OVER w - 1 AS ranking,
       total_sales / nullif(sum(total_sales) OVER (), 0) AS share,
       sum(total_sales) OVER w / nullif(sum(total_sales) OVER (), 0) AS cumulative_share
FROM ({_ITEM_TOTALS}) WINDOW w AS (ORDER BY total_sales DESC, item_id)
"""

_ITEM_COLUMN = "(sum(sales) FILTER (ranking + 1 = @))::BIGINT AS item_@"

PIVOT_TOP_ITEMS = f"""
SELECT date, {expand_template(_ITEM_COLUMN, numbers(1, 10), ", ")}
FROM ({DAYS}) JOIN ({SALES_LONG_TAIL}) USING (item_id) GROUP BY date
"""

_LEVEL = """
SELECT '@' AS level, coalesce(@, 'unknown') AS member, year, month,
       coalesce(sum(sales), 0)::BIGINT AS total_sales,
       count(DISTINCT (store_id, item_id)) AS n_series
FROM days GROUP BY ALL
"""

SALES_HIERARCHY = f"""
WITH days AS (SELECT *, 'all' AS total FROM ({DAYS}))
{expand_template(_LEVEL, "total state_id store_id cat_id dept_id item_id")}
"""

SERIES_CATALOG = f"""
SELECT store_id, item_id, store_id || '_' || item_id AS series, min(date) AS first_date,
       max(date) AS last_date, count(*) AS n_days, sum(sales)::BIGINT AS total_sales
FROM ({DAYS}) GROUP BY store_id, item_id
"""

BEST_SERIES_HISTORY = f"""
SELECT store_id, item_id, date, sales, sell_price
FROM ({DAYS})
SEMI JOIN (SELECT * FROM ({SERIES_CATALOG})
           ORDER BY coalesce(total_sales, 0) DESC, store_id, item_id LIMIT 1)
USING (store_id, item_id)
"""

EARLIEST_DAY = f"""
SELECT store_id, item_id, date, sales, sell_price
FROM ({DAYS}) WHERE date = (SELECT min(date) FROM daily_panel)
"""

LATEST_ROWS = f"""
SELECT store_id, item_id, date, row_number() OVER ({SERIES_WINDOW} DESC) AS recency, sales, sell_price
FROM ({DAYS}) QUALIFY recency <= 100
"""

NEW_PRODUCTS = """
SELECT *, first_sale - min(first_sale) OVER (PARTITION BY store_id) AS days_after_store,
       first_sale - min(first_sale) OVER (PARTITION BY item_id) AS days_after_item,
       max(last_sale) OVER (PARTITION BY store_id) - last_sale AS days_silent
FROM (SELECT store_id, item_id, min(date) AS first_sale, max(date) AS last_sale
      FROM daily_panel WHERE sales > 0 GROUP BY ALL)
"""

STOCK_BREAK_SPELLS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER ({SERIES_WINDOW}) AS pos, row_number() OVER ({SERIES_WINDOW} DESC) AS recency
    FROM ({DAYS})),
zeros AS (SELECT *, pos - row_number() OVER ({SERIES_WINDOW}) AS run FROM numbered WHERE sales = 0)
SELECT store_id, item_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows,
       CASE WHEN count(*) >= 15 THEN 15 WHEN count(*) >= 7 THEN 7 ELSE 3 END AS severity,
       min(pos) = 1 AS at_start, min(recency) = 1 AS at_end
FROM zeros GROUP BY store_id, item_id, run HAVING count(*) >= 3
"""

INTERMITTENCY_PROFILE = f"""
SELECT store_id, item_id, count(sales) AS n_days, count(*) FILTER (sales > 0) AS n_selling,
       count(*) FILTER (sales = 0) / nullif(n_days, 0) AS zero_share,
       n_days / nullif(n_selling, 0) AS mean_interval,
       avg(sales) FILTER (sales > 0) AS mean_size,
       stddev_pop(sales) FILTER (sales > 0) / mean_size AS size_cv
FROM ({DAYS}) GROUP BY store_id, item_id
"""

_PRICED_WEEKS = f"""
FROM ({WEEKLY_PRICES}) WHERE sell_price IS NOT NULL
WINDOW w AS (PARTITION BY store_id, item_id ORDER BY wm_yr_wk)
"""

PRICE_CHANGES = f"""
SELECT *, new_price / nullif(old_price, 0) AS price_ratio
FROM (SELECT store_id, item_id, wm_yr_wk, lag(wm_yr_wk) OVER w AS previous_week,
             lag(sell_price) OVER w AS old_price, sell_price AS new_price {_PRICED_WEEKS})
WHERE new_price <> old_price
"""

PROMOTION_CALENDAR = f"""
WITH weeks AS (
    SELECT *, row_number() OVER w AS pos,
           max(sell_price) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS high_before,
           max(sell_price) OVER (w ROWS BETWEEN 1 FOLLOWING AND 4 FOLLOWING) AS high_after
    {_PRICED_WEEKS}),
promoted AS (
    SELECT *, pos - row_number() OVER (PARTITION BY store_id, item_id ORDER BY pos) AS run
    FROM weeks WHERE sell_price < high_before AND sell_price < high_after)
SELECT store_id, item_id, min(wm_yr_wk) AS first_week, max(wm_yr_wk) AS last_week,
       count(*) AS n_weeks, min(sell_price) AS promo_price,
       max(least(high_before, high_after)) AS regular_price
FROM promoted GROUP BY store_id, item_id, run
"""

PROMOTION_UPLIFT = f"""
WITH promotions AS (
    SELECT * EXCLUDE (n_weeks), (
        SELECT min(date::DATE) FROM calendar_days WHERE wm_yr_wk BETWEEN first_week AND last_week
    ) AS start_date
    FROM ({PROMOTION_CALENDAR}) SEMI JOIN sales_wide USING (store_id, item_id)),
days AS (
    SELECT store_id, item_id, date, wm_yr_wk, sales, EXISTS (
        SELECT 1 FROM promotions p
        WHERE p.store_id = b.store_id AND p.item_id = b.item_id
          AND wm_yr_wk BETWEEN first_week AND last_week) AS promoted
    FROM ({BUILD_PANEL}) b WHERE date IS NOT NULL AND sales IS NOT NULL),
pairs AS (
    SELECT promotions.*, sales, wm_yr_wk BETWEEN first_week AND last_week AS is_inside,
           NOT promoted AND start_date - date BETWEEN 1 AND 28 AS is_base
    FROM promotions LEFT JOIN days USING (store_id, item_id)),
totals AS (
    SELECT * EXCLUDE (sales, is_inside, is_base),
           count(*) FILTER (is_inside) AS promo_days,
           coalesce(sum(sales) FILTER (is_inside), 0)::BIGINT AS promo_units,
           count(*) FILTER (is_base) AS base_days,
           coalesce(sum(sales) FILTER (is_base), 0)::BIGINT AS base_units
    FROM pairs GROUP BY ALL)
SELECT *, if(promo_days > 0 AND base_units > 0,
             promo_units / promo_days / (base_units / base_days), NULL) AS uplift
FROM totals
"""

PRICE_ELASTICITY = f"""
WITH centred AS (
    SELECT store_id, item_id, ln(sales) - avg(ln(sales)) OVER s AS y,
           ln(sell_price) - avg(ln(sell_price)) OVER s AS x,
           min(sell_price) OVER s < max(sell_price) OVER s AS moved
    FROM ({DAYS}) WHERE sales > 0 AND sell_price > 0 AND isfinite(sell_price)
    WINDOW s AS (PARTITION BY store_id, item_id))
SELECT item_id, count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
       if(bool_or(moved), sum(x * y) / sum(x * x), NULL) AS elasticity
FROM centred GROUP BY item_id
"""
