"""Row-level expressions for id, numeric and categorical columns."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    inline,
    lit,
    nullif,
    struct,
    substr,
    substring,
)

STORE_ID_WIDTH = 9


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so Spark resolves it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where none of the columns is null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(column) < float("inf")


def truncate_to_units(column: str) -> Column:
    """Truncate toward zero. Negative values are kept because they represent refunds."""
    return F.col(column).cast("long")


def series_label() -> Column:
    """Build the display name of a series from its store and item ids."""
    return concat("store_id", lit("_"), "item_id")


def split_series_label(
    label_col: str, store_id_width: int = STORE_ID_WIDTH
) -> list[Column]:
    """Extract ``store_id`` and ``item_id`` by position, since both contain underscores."""
    item_id = substr(label_col, lit(store_id_width + 2))
    return [
        substring(label_col, 1, store_id_width).alias("store_id"),
        nullif(item_id, lit("")).alias("item_id"),
    ]


def stack_columns(
    columns: Mapping[str, Column], name_col: str, value_col: str
) -> Column:
    """Build a generator that unpivots columns into ``(name_col, value_col)`` rows; keeps nulls."""
    pairs = [
        struct(lit(key).alias(name_col), col.alias(value_col))
        for key, col in columns.items()
    ]
    return inline(array(*pairs))


def double_array(columns: Iterable[str]) -> Column:
    """Pack numeric columns into one array of doubles, which transfers to Python twice as fast."""
    return expr(
        f"array({', '.join(f'double({quote_identifier(name)})' for name in columns)})"
    )


def cast_to_strings(columns: Iterable[str]) -> dict[str, Column]:
    """Cast each column to string for use as a category. Numbers are not padded."""
    return {name: F.col(quote_identifier(name)).cast("string") for name in columns}
