"""Global ranks and running totals that avoid sorting a whole table in a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, spark_partition_id, zeroifnull

from shelfcast.columns import SERIES_KEY
from shelfcast.workspace import materialize


def add_running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running sum for each entry in ``totals``, per ``within`` group.

    ``order`` must be unique. The rows are range-partitioned; each partition is summed independently
    and offset by the totals of the preceding partitions, which takes only one row per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_key = [*within, "_range"]
    offset_window = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partitioned.groupBy(*range_key).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    offsets = offsets.withColumns(
        {name: zeroifnull(F.sum(name).over(offset_window)) for name in totals}
    )
    running_window = (
        Window.partitionBy(*range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, range_key)
        .withColumns(
            {
                name: col(name) + F.sum(totals[name]).over(running_window)
                for name in totals
            }
        )
        .drop("_range")
    )


def rank_by(
    df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``ranking``. Each group must be small, such as features or candidates."""
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn("ranking", row_number - 1)


def get_top_n(df: DataFrame, order: Sequence[Column | str], n_rows: int) -> DataFrame:
    """Return the top ``n_rows`` rows with their ``ranking``. Scales to tables of any size."""
    return rank_by(df.orderBy(*order).limit(n_rows), order)


def rank_features(
    scores: DataFrame, n_selected: int, within: Sequence[str] = ()
) -> DataFrame:
    """Rank features by descending importance and flag the top ``n_selected`` as ``selected``."""
    ranked = rank_by(scores, [desc("importance"), "feature"], within)
    return ranked.withColumn("selected", col("ranking") < n_selected)


def sorted_preview(
    panel: DataFrame, order: Sequence[str], n_rows: int = 10
) -> DataFrame:
    """Return the first distinct rows sorted by series and ``order``, with a one-based ``row_no``.

    They can only come from the first ``n_rows`` series, so no other rows are shuffled.
    """
    first_series = (
        panel.select(*SERIES_KEY).distinct().orderBy(*SERIES_KEY).limit(n_rows)
    )
    candidates = panel.join(broadcast(first_series), SERIES_KEY, "left_semi").distinct()
    first_rows = get_top_n(candidates, [*SERIES_KEY, *order], n_rows)
    return first_rows.select((col("ranking") + 1).alias("row_no"), *panel.columns)
