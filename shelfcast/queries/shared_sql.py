"""Shared fragments for the ``*_sql`` modules, which implement the queries in DuckDB SQL.

The statements are reference implementations for testing the Spark jobs. They are written for
clarity, share no code with those jobs, and expect each table as a view of the same name.
"""

_PRICE = "if(isnan(sell_price), NULL, sell_price) AS sell_price"

STORED_ROWS = f"SELECT * REPLACE ({_PRICE}) FROM daily_panel"
DAYS = f"SELECT DISTINCT * FROM ({STORED_ROWS})"

SERIES_WINDOW = "PARTITION BY store_id, item_id ORDER BY date"
CUTOFF = "DATE '2015-11-30'"

WEEKLY_PRICES = f"""
SELECT store_id, item_id, wm_yr_wk, {_PRICE}
FROM sell_prices
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND wm_yr_wk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, wm_yr_wk ORDER BY "index" DESC) = 1
"""

LATEST_REPORTS = f"""
SELECT store_id, item_id, date, report_id, sales, {_PRICE}
FROM sales_feed
WHERE store_id IS NOT NULL AND item_id IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, date ORDER BY report_id DESC) = 1
"""

ISSUED_FORECASTS = """
SELECT DISTINCT series, date, issued_at, step, trunc(prediction)::BIGINT AS prediction
FROM forecast_log WHERE isfinite(prediction)
"""

NEWEST_FORECASTS = f"""
SELECT * FROM ({ISSUED_FORECASTS})
QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY issued_at DESC) = 1
"""

_FIELD = '("(?:[^"]|"")*"|[^";]*)'

VALID_LINES = f"""
WITH split AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line || ';', '{_FIELD};', 1),
        lambda x: nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')) AS f
    FROM forecast_lines
    WHERE line_no <> 1 AND regexp_full_match(line, '{_FIELD}(;{_FIELD}){{8}}'))
SELECT file_name, line_no, TRY_CAST(f[1] AS DATE) AS date, f[2] AS store_id, f[3] AS item_id,
       f[4] AS event_name_1, TRY_CAST(f[5] AS INT) AS month, TRY_CAST(f[6] AS DOUBLE) AS sell_price,
       TRY_CAST(f[7] AS INT) AS wday, f[8] AS weekday, TRY_CAST(f[9] AS BIGINT) AS sales
FROM split
WHERE TRY_CAST(f[1] AS DATE)::VARCHAR = f[1] AND length(f[1]) = 10
  AND f[2] IS NOT NULL AND f[3] IS NOT NULL
  AND regexp_full_match(coalesce(f[5], '0'), '-?[0-9]{{1,9}}')
  AND regexp_full_match(coalesce(f[6], '0'), '-?[0-9]{{1,9}}([.][0-9]+)?')
  AND regexp_full_match(coalesce(f[7], '0'), '-?[0-9]{{1,9}}')
  AND regexp_full_match(coalesce(f[9], '0'), '-?[0-9]{{1,9}}')
"""


def fill_prices_sql(source_sql: str, group_key: str = "item_id") -> str:
    """Build SQL that imputes null prices with the most frequent price per ``group_key``."""
    return f"""
    WITH unfilled AS ({source_sql}),
    usual AS (
        SELECT {group_key}, sell_price AS usual_price FROM unfilled WHERE sell_price IS NOT NULL
        GROUP BY {group_key}, sell_price
        QUALIFY row_number() OVER (PARTITION BY {group_key} ORDER BY count(*) DESC, sell_price) = 1)
    SELECT * EXCLUDE (usual_price) REPLACE (coalesce(sell_price, usual_price) AS sell_price)
    FROM unfilled LEFT JOIN usual USING ({group_key})
    """


def fill_events_sql(source_sql: str) -> str:
    """Build SQL that fills nulls in the first event's name and type with ``No_event``."""
    return f"""
    SELECT * REPLACE (coalesce(event_name_1, 'No_event') AS event_name_1,
                      coalesce(event_type_1, 'No_event') AS event_type_1)
    FROM ({source_sql})
    """


def expand_template(template: str, values: str, separator: str = " UNION ALL ") -> str:
    """Substitute each whitespace-separated value for ``@`` in ``template`` and join the results."""
    return separator.join(template.replace("@", value) for value in values.split())


def numbers(first: int, last: int) -> str:
    """Return an inclusive integer range as a space-separated string for ``expand_template``."""
    return " ".join(map(str, range(first, last + 1)))


CLEANED = fill_events_sql(fill_prices_sql(DAYS))
CATEGORIES = "year month wday weekday event_name_1 event_type_1"


def add_history_sql(source_sql: str, series_key: str = "store_id, item_id") -> str:
    """Build SQL that adds row number ``pos`` and lagged sales and prices, most recent first."""
    return f"""
    SELECT *, row_number() OVER w AS pos,
           [{expand_template("lag(sales, @) OVER w", numbers(1, 15), ", ")}] AS past_sales,
           [{expand_template("lag(sell_price, @) OVER w", numbers(1, 7), ", ")}] AS past_prices
    FROM ({source_sql}) WINDOW w AS (PARTITION BY {series_key} ORDER BY date)
    """


def score_rows_sql(source_sql: str) -> str:
    """Build SQL that adds ``model_value`` and ``prediction`` to ``add_history_sql`` rows.

    Rows with incomplete lags or no model are dropped.
    """
    return f"""
    WITH RECURSIVE asked AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id FROM ({source_sql})
        WHERE list_count(past_sales) = 15 AND list_count(past_prices) = 7),
    nodes AS MATERIALIZED (
        SELECT * EXCLUDE (encodings), TRY_CAST(regexp_extract(feature, '[0-9]+') AS INT) AS k,
               list_filter(encodings, lambda e: e.variable || '_te' = feature) AS encodings
        FROM (SELECT store_id, item_id, base, encodings, unnest(nodes, recursive := true)
              FROM series_models)),
    turns AS MATERIALIZED (
        SELECT id, tree, node, 2 * node::BIGINT + if(CASE
            WHEN starts_with(feature, 'event_name_1_')
                THEN (feature = 'event_name_1_' || coalesce(event_name_1, 'No_event'))::INT
            WHEN feature LIKE 'sales_lag%' THEN past_sales[k]
            WHEN feature LIKE 'sell_price_lag%' THEN past_prices[k]
            WHEN feature LIKE 'sales_minm%' THEN list_min(past_sales[:k])
            WHEN feature LIKE 'sales_mm%' THEN list_sum(past_sales[:k])::DOUBLE / k
            WHEN feature LIKE 'sales_maxm%' THEN list_max(past_sales[:k])
            WHEN feature LIKE 'stock_break%' THEN (list_distinct(past_sales[:k]) = [0])::INT
            ELSE coalesce(list_filter(encodings, lambda e: e.category = CASE feature
                WHEN 'month_te' THEN month::VARCHAR WHEN 'wday_te' THEN wday::VARCHAR
                ELSE weekday END)[1].value, base)
            END <= threshold, 0, 1) AS child
        FROM asked JOIN nodes USING (store_id, item_id) WHERE feature IS NOT NULL),
    walk AS (
        SELECT id, tree, node::BIGINT AS node
        FROM asked JOIN nodes USING (store_id, item_id) WHERE node = 1
        UNION ALL
        SELECT id, tree, child FROM walk JOIN turns USING (id, tree, node)),
    visited AS MATERIALIZED (SELECT store_id, item_id, walk.* FROM walk JOIN asked USING (id)),
    sums AS (
        SELECT id, sum(value) AS total
        FROM visited JOIN nodes USING (store_id, item_id, tree, node)
        WHERE feature IS NULL GROUP BY id)
    SELECT asked.* EXCLUDE (id), base + coalesce(total, 0) AS model_value,
           trunc(base + coalesce(total, 0))::BIGINT AS prediction
    FROM asked JOIN series_models USING (store_id, item_id) LEFT JOIN sums USING (id)
    """


def forecast_recursive_sql(
    source_sql: str, origin_predicate: str, series_key: str = "store_id, item_id"
) -> str:
    """Build SQL for an eight-step recursive forecast from each row matching the predicate."""
    first_step_sql = (
        f"SELECT *, date AS origin, 1 AS step FROM history WHERE {origin_predicate}"
    )
    step_ctes = [f"step_1 AS MATERIALIZED ({score_rows_sql(first_step_sql)})"]
    for step in range(2, 9):
        next_step_sql = f"""
        SELECT h.* REPLACE (list_prepend(p.prediction, p.past_sales[:14]) AS past_sales),
               p.origin, {step} AS step
        FROM (SELECT * REPLACE (pos + 1 AS pos) FROM step_{step - 1}) p
        JOIN history h USING ({series_key}, pos)
        """
        step_ctes.append(
            f"step_{step} AS MATERIALIZED ({score_rows_sql(next_step_sql)})"
        )
    return f"""
    WITH history AS MATERIALIZED ({add_history_sql(source_sql, series_key)}), {", ".join(step_ctes)}
    {expand_template("SELECT * FROM step_@", numbers(1, 8), " UNION ALL BY NAME ")}
    """


def forecast_following_day_sql(source_sql: str) -> str:
    """Build SQL that forecasts the day after each series' latest date."""
    with_next_day_sql = f"""
    WITH known AS (SELECT store_id, item_id, date, sales, sell_price FROM ({source_sql}))
    SELECT *, false AS is_next FROM known
    UNION ALL BY NAME
    SELECT store_id, item_id, last + 1 AS date, month, wday, weekday, event_name_1, true AS is_next
    FROM (SELECT store_id, item_id, max(date) AS last FROM known GROUP BY ALL)
    JOIN calendar_days c ON c.date::DATE = last + 1
    """
    scoring_input_sql = (
        f"SELECT * FROM ({add_history_sql(with_next_day_sql)}) WHERE is_next"
    )
    return f"SELECT store_id, item_id, date, prediction FROM ({score_rows_sql(scoring_input_sql)})"
