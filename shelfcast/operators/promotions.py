"""Sales uplift from promotions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count_if,
    datediff,
    exists,
    explode,
    struct,
    when,
)

from shelfcast.columns import SERIES_KEY
from shelfcast.operators.prices import WEEK
from shelfcast.operators.raw_tables import join_calendar, unpivot_with
from shelfcast.workspace import materialize


def promotion_uplift(
    promotions: DataFrame,
    wide_sales: DataFrame,
    calendar: DataFrame,
    n_base_days: int = 28,
) -> DataFrame:
    """Compute the ratio of each promotion's mean daily sales to its baseline.

    The baseline is the mean over the non-promoted days in the ``n_base_days`` before it starts.
    ``promotions`` is a promotion calendar; series missing from ``wide_sales`` are excluded.
    Promotions are joined before unpivoting, so the daily rows are summed without being shuffled.
    """
    # Hint sort-merge joins: both sides grow with the series count and Spark underestimates them.
    matched = promotions.join(
        wide_sales.select(*SERIES_KEY).hint("merge"), SERIES_KEY, "left_semi"
    )
    dated_promos = materialize(_with_start_dates(matched, calendar))
    periods = collect_list(struct("first_week", "last_week", "start_date")).alias(
        "spells"
    )
    days = join_calendar(
        unpivot_with(wide_sales, dated_promos.groupBy(*SERIES_KEY).agg(periods)),
        calendar,
    )

    def in_promotion(period: Column) -> Column:
        return col(WEEK).between(period["first_week"], period["last_week"])

    def in_baseline(period: Column) -> Column:
        return datediff(period["start_date"], "date").between(1, n_base_days)

    is_promoted = col("promoted")
    matching_periods = when(is_promoted, F.filter("spells", in_promotion)).otherwise(
        F.filter("spells", in_baseline)
    )
    aggregations = {
        "promo_days": count_if(is_promoted),
        "promo_units": F.sum(when(is_promoted, col("sales"))),
        "base_days": count_if(~is_promoted),
        "base_units": F.sum(when(~is_promoted, col("sales"))),
    }
    totals = (
        days.dropna(subset=["date", "sales"])
        .withColumn("promoted", exists("spells", in_promotion))
        .withColumn("first_week", explode(matching_periods["first_week"]))
        .groupBy(*SERIES_KEY, "first_week")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    promo_days, promo_units, base_days, base_units = map(col, aggregations)
    uplift = (promo_units / promo_days) / (base_units / base_days)
    return (
        dated_promos.drop("n_weeks")
        .join(totals.hint("merge"), [*SERIES_KEY, "first_week"], "left")
        .fillna(0, list(aggregations))
        .withColumn("uplift", when((promo_days > 0) & (base_units > 0), uplift))
    )


def _with_start_dates(promotions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the earliest calendar date in each promotion's weeks; the calendar may lack some weeks."""
    weeks = calendar.groupBy(WEEK).agg(F.min("date").alias("date"))
    all_weeks = weeks.agg(collect_list(struct(WEEK, "date"))).scalar()
    first_week = col("first_week")
    last_week = col("last_week")
    promo_weeks = F.filter(
        "weeks", lambda week: week[WEEK].between(first_week, last_week)
    )
    return (
        promotions.withColumn("weeks", all_weeks)
        .withColumn("start_date", array_min(promo_weeks["date"]))
        .drop("weeks")
    )
