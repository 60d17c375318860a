"""SQL equivalents of the analyses in ``features``."""

from shelfcast.queries.shared_sql import (
    SERIES_WINDOW,
    CATEGORIES,
    CLEANED,
    CUTOFF,
    DAYS,
    expand_template,
    fill_events_sql,
    numbers,
)

_PRECEDING_FRAME = "(w ROWS BETWEEN @ PRECEDING AND 1 PRECEDING)"
_SALES_LAGS = expand_template(
    "lag(sales, @) OVER w AS sales_lag_@", numbers(1, 15), ", "
)
_PRICE_LAGS = expand_template(
    "lag(sell_price, @) OVER w AS sell_price_lag_@", numbers(1, 7), ", "
)
_ROLLING = ", ".join(
    expand_template(
        f"if(count(sales) OVER {_PRECEDING_FRAME} = @, {function}(sales) OVER {_PRECEDING_FRAME}, NULL)"
        f" AS sales_{name}_@",
        numbers(2, 15),
        ", ",
    )
    for name, function in (("minm", "min"), ("mm", "avg"), ("maxm", "max"))
)
_STOCK_BREAK_FLAG = "(count(*) FILTER (sales = 0) OVER (w ROWS (@ - 1) PRECEDING) = @)::INT AS stock_break_@"
_LAGGED_STOCK_BREAK_FLAG = f"(count(*) FILTER (sales = 0) OVER {_PRECEDING_FRAME} = @)::INT AS stock_break_@_lag_1"

STOCK_BREAK_FLAGS = f"""
SELECT store_id, item_id, date, sales, {expand_template(_STOCK_BREAK_FLAG, "3 7 15", ", ")}
FROM ({DAYS}) WINDOW w AS ({SERIES_WINDOW})
"""

LAG_FEATURES = f"""
SELECT store_id, item_id, date, {_SALES_LAGS}, {_PRICE_LAGS} FROM ({DAYS}) WINDOW w AS ({SERIES_WINDOW})
"""

ROLLING_FEATURES = f"""
SELECT store_id, item_id, date, {_ROLLING} FROM ({DAYS}) WINDOW w AS ({SERIES_WINDOW})
"""

FEATURE_MATRIX = f"""
SELECT * FROM (
    SELECT store_id || '_' || item_id AS series, date, store_id, item_id, event_name_1, month,
           wday, weekday, sales, {_PRICE_LAGS}, {expand_template(_LAGGED_STOCK_BREAK_FLAG, "3 7 15", ", ")},
           {_SALES_LAGS}, {_ROLLING}
    FROM ({CLEANED}) WINDOW w AS ({SERIES_WINDOW}))
WHERE COLUMNS(*) IS NOT NULL
"""

_COVERAGE_COLUMNS = "n_warm_up n_no_price n_null_target n_null_history n_usable"

FEATURE_COVERAGE = f"""
SELECT store_id, item_id, count(*) AS n_rows,
       {expand_template("count(*) FILTER (fate = '@') AS @", _COVERAGE_COLUMNS, ", ")}
FROM (
    SELECT *, CASE
        WHEN row_number() OVER w <= 15 THEN 'n_warm_up'
        WHEN count(sell_price) OVER (PARTITION BY item_id) = 0 THEN 'n_no_price'
        WHEN sales IS NULL THEN 'n_null_target'
        WHEN count(sales) OVER (w ROWS 15 PRECEDING) < 16 THEN 'n_null_history'
        ELSE 'n_usable' END AS fate
    FROM ({DAYS}) WINDOW w AS ({SERIES_WINDOW}))
GROUP BY store_id, item_id
"""

_CATEGORY_CELLS = """
SELECT store_id, item_id, date, sales, '@' AS variable, @::VARCHAR AS category FROM days
"""

ONE_HOT_ENCODE = f"""
WITH days AS ({fill_events_sql(DAYS)}), cells AS ({expand_template(_CATEGORY_CELLS, CATEGORIES)}),
vocabulary AS (SELECT DISTINCT variable, category AS entry FROM cells WHERE date <= {CUTOFF})
SELECT store_id, item_id, date,
       coalesce(string_agg((entry = category)::INT, ''
           ORDER BY list_position({CATEGORIES.split()}, variable), entry), '') AS one_hot,
       6 - count(*) FILTER (entry = category) AS n_unseen
FROM cells LEFT JOIN vocabulary USING (variable) WHERE date > {CUTOFF}
GROUP BY store_id, item_id, date
"""

_SMOOTHED_MEAN = "prior + (mean_sales - prior) / (1 + exp(-(n - 100) / 10))"

TARGET_ENCODE = f"""
WITH days AS (SELECT * REPLACE (if(date <= {CUTOFF}, sales, NULL) AS sales) FROM ({fill_events_sql(DAYS)}))
SELECT variable, category, count(sales) AS n, avg(sales) AS mean_sales, min(overall) AS prior,
       coalesce({_SMOOTHED_MEAN}, prior) AS value
FROM (SELECT *, (SELECT avg(sales) FROM days) AS overall
      FROM ({expand_template(_CATEGORY_CELLS, CATEGORIES)}))
GROUP BY variable, category
"""

_SERIES_ENCODING = f"""
LEFT JOIN (
    SELECT store_id, item_id, @, {_SMOOTHED_MEAN} AS @_value
    FROM (SELECT store_id, item_id, @, count(*) AS n, avg(sales) AS mean_sales
          FROM fitting GROUP BY ALL)
    JOIN series USING (store_id, item_id)) USING (store_id, item_id, @)
"""

ENCODE_FIT_APPLY = f"""
WITH days AS ({fill_events_sql(DAYS)}),
fitting AS (SELECT * FROM days WHERE date <= {CUTOFF} AND sales IS NOT NULL),
series AS (
    SELECT store_id, item_id, avg(sales) AS prior, list_sort(list(DISTINCT event_name_1)) AS events
    FROM fitting GROUP BY ALL)
SELECT store_id, item_id, date,
       {expand_template("coalesce(@_value, prior) AS @_te", "month wday weekday", ", ")},
       array_to_string(list_transform(events, lambda e: (e = event_name_1)::INT), '')
           AS event_one_hot
FROM days JOIN series USING (store_id, item_id)
{expand_template(_SERIES_ENCODING, "month wday weekday", " ")}
WHERE date > {CUTOFF}
"""

_NUMBERED = f"""
SELECT store_id, item_id, date, sales, row_number() OVER ({SERIES_WINDOW}) - 1 AS pos,
       count(*) OVER (PARTITION BY store_id, item_id) AS n
FROM ({DAYS}) WHERE sales IS NOT NULL
"""

_FOLD_ROWS = f"""
SELECT *, n - 8 * (5 - fold) AS start FROM (SELECT *, unnest(range(5)) AS fold FROM ({_NUMBERED}))
"""

TIME_SERIES_FOLDS = f"""
SELECT store_id, item_id, fold, count(*) FILTER (pos < start) AS n_train, min(date) AS train_start,
       max(date) FILTER (pos < start) AS train_end, min(date) FILTER (pos >= start) AS test_start,
       max(date) AS test_end
FROM ({_FOLD_ROWS}) WHERE n > 40 AND pos < start + 8 GROUP BY ALL
"""

BASELINE_FOLD_ERRORS = f"""
WITH tested AS (
    SELECT store_id, item_id, sales, lag(sales) OVER w::DOUBLE AS last,
           lag(sales, 7) OVER w::DOUBLE AS weekly,
           avg(sales) OVER (w ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS recent_mean,
           avg(sales) FILTER (pos < start) OVER w AS training_mean
    FROM ({_FOLD_ROWS}) WHERE n > 55
    WINDOW w AS (PARTITION BY store_id, item_id, fold ORDER BY date)
    QUALIFY pos >= start AND pos < start + 8)
SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY cv_mae, rule) - 1 AS ranking
FROM (SELECT store_id, item_id, rule, avg(abs(sales - trunc(prediction))) AS cv_mae
      FROM tested UNPIVOT (prediction FOR rule IN (last, weekly, recent_mean, training_mean))
      GROUP BY ALL)
"""

PRICE_FEATURES = f"""
WITH known AS (
    SELECT store_id, item_id, date,
           if(isfinite(sell_price) AND sell_price > 0, sell_price, NULL) AS price
    FROM ({DAYS})),
compared AS (
    SELECT *, price <> lag(price IGNORE NULLS) OVER w AS changed,
           max(price) OVER (w RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
               AS regular_price
    FROM known WINDOW w AS ({SERIES_WINDOW}))
SELECT store_id, item_id, date, regular_price, price / regular_price AS price_ratio,
       (price < regular_price)::INT AS on_promotion,
       (date - max(if(changed, date, NULL)) OVER ({SERIES_WINDOW}))::INT AS days_since_change,
       price / avg(price) OVER (PARTITION BY item_id, date) AS chain_ratio
FROM compared
"""
