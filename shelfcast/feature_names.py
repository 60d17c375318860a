"""Feature column names shared by training and scoring."""

from shelfcast.columns import EVENT_COLUMN

# Lookback of each group of history features, in rows.
SALES_LAGS = 15
PRICE_LAGS = 7
STOCKOUT_LENGTHS = (3, 7, 15)

# Column name abbreviations for the rolling minimum, mean and maximum.
ROLLING_STATISTICS = ("minm", "mm", "maxm")

# Number of rows a series needs before all of its history features are available.
WARM_UP_ROWS = SALES_LAGS

EVENT_PREFIX = f"{EVENT_COLUMN}_"


def lag_names(variable: str, n_lags: int) -> list[str]:
    """Return the column names for lags 1 to ``n_lags``."""
    return [f"{variable}_lag_{lag}" for lag in range(1, n_lags + 1)]


def rolling_names(variable: str, statistic: str, max_window: int) -> list[str]:
    """Return the column names for a rolling statistic over the prior 2 to ``max_window`` rows."""
    return [f"{variable}_{statistic}_{window}" for window in range(2, max_window + 1)]


def stockout_name(length: int) -> str:
    """Return the name of the stockout flag for ``length`` rows without sales."""
    return f"stock_break_{length}"


def target_encoding_name(variable: str) -> str:
    """Return the name of a categorical variable's target-encoded column."""
    return f"{variable}_te"


LAGGED_STOCKOUT_FEATURES = [
    lag_names(stockout_name(length), 1)[0] for length in STOCKOUT_LENGTHS
]

HISTORY_FEATURES = [
    *lag_names("sell_price", PRICE_LAGS),
    *LAGGED_STOCKOUT_FEATURES,
    *lag_names("sales", SALES_LAGS),
    *(
        name
        for stat in ROLLING_STATISTICS
        for name in rolling_names("sales", stat, SALES_LAGS)
    ),
]
