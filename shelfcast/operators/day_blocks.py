"""Encode each series' dates as bitmaps, 64 days per row, for queries that only need dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    date_add,
    date_sub,
    getbit,
    lit,
    pmod,
    sequence,
    transform,
    unix_date,
)

from shelfcast.columns import SERIES_KEY

DAYS_PER_BLOCK = 64


def build_day_bitmaps(days: DataFrame) -> DataFrame:
    """Build a ``present`` bitmap per series and block, where bit n marks day ``block_start + n``.

    Bitwise OR is idempotent, so Spark collapses an upstream ``deduplicate_days`` into this
    aggregation, and no downstream step sorts or shuffles daily rows.
    """
    offset = pmod(unix_date("date"), lit(DAYS_PER_BLOCK))
    day_mask = call_function("shiftleft", lit(1).cast("long"), offset)
    blocks = days.groupBy(*SERIES_KEY, date_sub("date", offset).alias("block_start"))
    return blocks.agg(bit_or(day_mask).alias("present"))


def bitmap_to_dates(bitmap: Column) -> Column:
    """Decode a bitmap in a ``build_day_bitmaps`` row into a sorted array of dates."""
    offsets = sequence(lit(0), lit(DAYS_PER_BLOCK - 1))
    set_bit_offsets = F.filter(offsets, lambda offset: getbit(bitmap, offset) == 1)
    return transform(set_bit_offsets, lambda offset: date_add("block_start", offset))
