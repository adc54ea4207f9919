"""Daily, monthly and yearly energy totals, and the views derived from them."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    dayofmonth,
    desc,
    explode,
    lag,
    lit,
    month,
    row_number,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from sunledger.conventions import FULL_DAY_MIN_READINGS, SERIES_KEYS, SLOTS_PER_HOUR
from sunledger.functions import clock
from sunledger.functions.arrays import collect_map
from sunledger.functions.numbers import safe_divide, stable_sum, sum_as_mwh, sum_of_mwh
from sunledger.operators.packing import ensure_packed
from sunledger.operators.periods import fill_months, fill_years


def daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings to ``n_readings, kwh, max_kwh`` per series and ``reading_date``."""
    return readings.groupBy(*SERIES_KEYS, clock.day_of("ts").alias("reading_date")).agg(
        count("*").alias("n_readings"),
        stable_sum("kwh").alias("kwh"),
        F.max("kwh").alias("max_kwh"),
    )


def filter_full_days(daily: DataFrame) -> DataFrame:
    """Keep the days with enough readings to be comparable."""
    return daily.filter(col("n_readings") >= FULL_DAY_MIN_READINGS)


def daily_energy(readings: DataFrame) -> DataFrame:
    """Compute ``n_readings``, ``kwh`` and ``peak_kw`` per series and day."""
    peak_kw = (col("max_kwh") * SLOTS_PER_HOUR).alias("peak_kw")
    return daily_totals(readings).select(
        *SERIES_KEYS, "reading_date", "n_readings", "kwh", peak_kw
    )


def with_month_to_date(daily: DataFrame) -> DataFrame:
    """Add the month-to-date energy to each day. The input must contain whole months."""
    month_window = Window.partitionBy(*SERIES_KEYS, clock.month_of("reading_date"))
    return daily.withColumn(
        "month_to_date_kwh", F.sum("kwh").over(month_window.orderBy("reading_date"))
    )


def observed_months(readings: DataFrame) -> DataFrame:
    """Compute ``n_readings, mwh`` per series and ``month_start``, for months with readings."""
    return readings.groupBy(
        *SERIES_KEYS, clock.month_of("ts").alias("month_start")
    ).agg(count("*").alias("n_readings"), sum_as_mwh("kwh").alias("mwh"))


def monthly_totals(readings: DataFrame) -> DataFrame:
    """Compute ``n_readings, mwh`` for every month in each series' range; empty months are 0."""
    return fill_months(observed_months(readings), SERIES_KEYS).fillna(
        0, ["n_readings", "mwh"]
    )


def yearly_totals(monthly: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_totals` by ``year``."""
    return monthly.groupBy(*SERIES_KEYS, year("month_start").alias("year")).agg(
        F.sum("n_readings").alias("n_readings"), sum_of_mwh("mwh").alias("mwh")
    )


def monthly_energy(readings: DataFrame) -> DataFrame:
    """Compute MWh per series and month, with outage months shown as 0."""
    return monthly_totals(readings).drop("n_readings")


def annual_energy(readings: DataFrame) -> DataFrame:
    """Compute MWh per series and year, with outage years shown as 0."""
    return yearly_totals(monthly_totals(readings)).drop("n_readings")


def monthly_by_year(monthly: DataFrame) -> DataFrame:
    """Return twelve rows per series and year; months outside the series' range are null, not 0."""
    return (
        monthly.groupBy(*SERIES_KEYS, year("month_start").alias("year"))
        .agg(collect_map(month("month_start"), "mwh").alias("by_month"))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .select(
            *SERIES_KEYS,
            "year",
            "month",
            try_element_at("by_month", "month").alias("mwh"),
        )
    )


def rolling_annual_energy(monthly: DataFrame) -> DataFrame:
    """Compute the trailing 12-month energy for each row of :func:`monthly_totals`."""
    trailing_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("month_start").rowsBetween(-11, 0)
    )
    return monthly.select(
        *SERIES_KEYS,
        "month_start",
        F.sum("mwh").over(trailing_window).alias("mwh_12m"),
        count_if(col("n_readings") > 0)
        .over(trailing_window)
        .alias("n_months_with_data"),
        (count("*").over(trailing_window) == 12).alias("is_full_window"),
    )


def year_to_date_energy(readings: DataFrame, today: date) -> DataFrame:
    """Compute each year's year-to-date energy and its year-over-year change.

    The period runs from 1 January up to, but excluding, the month and day of ``today``.
    """
    in_period = month("ts") * 100 + dayofmonth("ts") < today.month * 100 + today.day
    ytd_kwh = when(in_period, col("kwh"))
    yearly = readings.groupBy(*SERIES_KEYS, year("ts").alias("year")).agg(
        count(ytd_kwh).alias("n_readings"), sum_as_mwh(ytd_kwh).alias("mwh")
    )
    yoy_change = col("mwh") - col("previous_mwh")
    return (
        fill_years(yearly, SERIES_KEYS)
        .fillna(0, ["n_readings"])
        .withColumn(
            "previous_mwh",
            lag("mwh").over(Window.partitionBy(*SERIES_KEYS).orderBy("year")),
        )
        .withColumn("change_pct", safe_divide(100 * yoy_change, "previous_mwh"))
    )


def peak_power(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the highest daily peaks per series and year, in kW. The earlier timestamp wins ties."""
    max_kwh = array_max("kwh")
    peak_ts = col("ts") + clock.slots(array_position("kwh", max_kwh) - 1)
    sort_key = struct(
        (-max_kwh).alias("negated"), peak_ts.alias("ts"), max_kwh.alias("kwh")
    )
    daily_peaks = (
        ensure_packed(readings)
        .groupBy(*SERIES_KEYS, clock.day_of("ts"))
        .agg(F.min(sort_key).alias("peak"))
        .select(*SERIES_KEYS, year("peak.ts").alias("year"), "peak.ts", "peak.kwh")
    )
    rank_window = Window.partitionBy(*SERIES_KEYS, "year").orderBy(desc("kwh"), "ts")
    return (
        daily_peaks.withColumn("peak_rank", row_number().over(rank_window))
        .filter(col("peak_rank") <= top_n)
        .select(
            *SERIES_KEYS,
            "year",
            "peak_rank",
            "ts",
            (col("kwh") * SLOTS_PER_HOUR).alias("kw"),
        )
    )
