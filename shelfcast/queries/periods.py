"""Date boundaries for the built-in queries. The last month of history is held out."""

from datetime import date

TRAINING_END = date(2015, 11, 30)
VALIDATION_END = date(2015, 12, 31)

# Start of the 15-day lookback window for forecasting the last eight days of the year.
FORECAST_HISTORY_START = date(2015, 12, 9)
