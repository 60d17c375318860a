"""Window specs and functions partitioned by series.

After deduplication a series has at most one row per calendar day, so window partitions stay small
however large a store, an item or the whole table grows. Frames are measured in rows, not days.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number, when

from shelfcast.columns import SERIES_KEY


def series_window() -> WindowSpec:
    """Return an unordered window partitioned by the series key."""
    return Window.partitionBy(*SERIES_KEY)


def ordered_series_window(order: str = "date") -> WindowSpec:
    """Return the series window sorted by the ``order`` time column."""
    return series_window().orderBy(order)


def series_row_number() -> Column:
    """Number the rows of each series from earliest to latest, starting at 1."""
    return row_number().over(ordered_series_window())


def recency() -> Column:
    """Number the rows of each series from latest to earliest, starting at 1."""
    return row_number().over(series_window().orderBy(desc("date")))


def run_id(condition: Column, order: str = "date") -> Column:
    """Return an id shared by consecutive rows where ``condition`` is true; null ends a run."""
    window = ordered_series_window(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(when(condition, 0).otherwise(1)).over(window)
