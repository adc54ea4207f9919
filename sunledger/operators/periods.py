"""Fill in the periods missing from an aggregated time series.

The input has one row per key and period. Null rows are inserted after each row up to the key's next
period, so window size is bounded by the number of calendar periods, not the number of readings.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    month,
    sequence,
    when,
    year,
)


def fill_days(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Add null rows for missing days between each key's first and last ``reading_date``."""
    return _fill_periods(totals, keys, "reading_date", datediff, date_add)


def fill_months(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Add null rows for missing months between each key's first and last ``month_start``."""

    def month_diff(end: Column, start: Column) -> Column:
        return (year(end) - year(start)) * 12 + month(end) - month(start)

    return _fill_periods(totals, keys, "month_start", month_diff, add_months)


def fill_years(totals: DataFrame, keys: list[str]) -> DataFrame:
    """Add null rows for missing years between each key's first and last ``year``."""
    return _fill_periods(totals, keys, "year", lambda a, b: a - b, lambda a, b: a + b)


def _fill_periods(
    totals: DataFrame,
    keys: list[str],
    period_col: str,
    diff_fn: Callable[[Column, Column], Column],
    add_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    n_missing = coalesce(diff_fn(col("following"), col(period_col)) - 1, lit(0))
    value_cols = [name for name in totals.columns if name not in (*keys, period_col)]
    return (
        totals.withColumn("following", next_period)
        .withColumn("step", explode(sequence(lit(0), n_missing)))
        .select(
            *keys,
            add_fn(col(period_col), col("step")).alias(period_col),
            *(when(col("step") == 0, col(name)).alias(name) for name in value_cols),
        )
    )
