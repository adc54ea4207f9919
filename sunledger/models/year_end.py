"""Year-end energy forecasts per series, using only data available on the forecast date.

The model regresses a series' log daily energy on the log of a fixed seasonal curve. The slope is
the series' seasonal amplitude. A short history cannot identify that slope, so it is shrunk towards
the pooled estimate to date for the fleet's series of the same kind. The bounds are the regression's
prediction interval, based on the fleet's monthly residual variance.

All steps after the daily aggregation process about one row per series and month.
"""

import math
from collections.abc import Callable
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    cos,
    count,
    count_if,
    datediff,
    dayofyear,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    make_date,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    year,
)

from sunledger.conventions import FULL_DAY_MIN_READINGS, KWH_PER_MWH, SERIES_KEYS
from sunledger.functions import clock, evaluate_once
from sunledger.functions.arrays import array_sum
from sunledger.functions.numbers import sum_as_mwh
from sunledger.sources.folders import materialize

# A forecast requires at least MIN_FULL_DAYS complete days in the preceding RECENT_DAYS.
MIN_FULL_DAYS, RECENT_DAYS = 14, 28
# Minimum percentage of the year's remaining days that must be complete to report actuals.
MIN_FULL_PERCENT = 90

# Day of year on which mid-latitude irradiance peaks, and the peak's relative excess over the mean.
PEAK_DAY, AMPLITUDE = 172, 0.7
MONTH_DAYS = 30
# Half-life of the exponential decay applied to each month's weight.
HALF_LIFE_DAYS = 270
# Weight of the prior on a series' slope, equivalent to about five spring months of data.
SEASONAL_AMPLITUDE_PRIOR = 1.0
# Prior standard deviation of the monthly log residuals, and the prior's weight in months.
SCATTER_PRIOR, SCATTER_PRIOR_MONTHS = 0.2, 10
# Noise that does not average out over months, e.g. a cloudy year, a failed PV string, a new tenant.
PERSISTENT_NOISE = 0.1

_FORECAST_KEYS = [*SERIES_KEYS, "forecast_date"]


def year_end_forecast(
    readings: DataFrame, today: date, coverage: float = 0.8
) -> DataFrame:
    """Forecast each series' rest-of-year MWh as of ``today`` and each earlier month start.

    ``rest_mwh`` assumes no missing data. ``low_mwh`` and ``high_mwh`` bound its prediction interval
    at the given ``coverage``. ``actual_mwh`` is the observed energy, extrapolated from complete
    days, or null if too few were complete. A series with no energy so far is forecast as zero.
    """
    daily = materialize(
        readings.groupBy(*SERIES_KEYS, clock.day_of("ts").alias("day")).agg(
            (count("*") >= FULL_DAY_MIN_READINGS).alias("is_full"),
            F.sum("kwh").alias("kwh"),
        )
    )
    stats = materialize(
        _compute_as_of_stats(
            _aggregate_months(daily, today), _get_forecast_dates(daily, today)
        )
    )
    precision = col("season_spread") + SEASONAL_AMPLITUDE_PRIOR
    slope = (
        col("joint_spread") + SEASONAL_AMPLITUDE_PRIOR * col("fleet_swing")
    ) / precision

    def sum_over_remaining_days(term: Callable[[Column], Column]) -> Column:
        """Sum ``term`` over the remaining days' mean-centred log seasonal factors."""
        days = sequence(dayofyear("forecast_date"), dayofyear(_year_end()))
        return array_sum(
            transform(days, lambda day: term(_log_seasonal_factor(day) - col("season")))
        )

    fits = stats.join(_estimate_fleet_priors(stats), ["kind", "forecast_date"]).select(
        "*",
        evaluate_once(
            n_typical_days=sum_over_remaining_days(lambda offset: exp(slope * offset)),
            moment=sum_over_remaining_days(lambda offset: offset * exp(slope * offset)),
        ),
    )
    mean_offset = try_divide("moment", "n_typical_days")
    variance_factor = (
        1 / col("weight")
        + mean_offset**2 / precision
        + MONTH_DAYS / _n_remaining_days()
    )
    std_error = sqrt(col("variance") * variance_factor + PERSISTENT_NOISE**2)
    margin = NormalDist().inv_cdf((1 + coverage) / 2) * std_error

    def predict_remaining_mwh(log_shift: Column | int) -> Column:
        kwh = exp(col("level") + log_shift) * col("n_typical_days")
        return coalesce(kwh / KWH_PER_MWH, lit(0.0))

    return fits.select(
        *_FORECAST_KEYS,
        "to_date_mwh",
        predict_remaining_mwh(0).alias("rest_mwh"),
        predict_remaining_mwh(-margin).alias("low_mwh"),
        predict_remaining_mwh(margin).alias("high_mwh"),
        "actual_mwh",
    )


def _log_seasonal_factor(day_of_year: Column) -> Column:
    return log1p(AMPLITUDE * cos((day_of_year - PEAK_DAY) * (math.tau / 365.25)))


def _year_end() -> Column:
    return make_date(year("forecast_date"), lit(12), lit(31))


def _n_remaining_days() -> Column:
    return datediff(_year_end(), "forecast_date") + 1


def _get_forecast_dates(daily: DataFrame, today: date) -> DataFrame:
    next_date = least(add_months(clock.month_of("day"), 1), lit(today))
    return (
        daily.filter("is_full")
        .withColumn(
            "forecast_date", explode(array_distinct(array(next_date, lit(today))))
        )
        .filter(datediff("forecast_date", "day").between(1, RECENT_DAYS))
        .groupBy(*_FORECAST_KEYS)
        .count()
        .filter(col("count") >= MIN_FULL_DAYS)
        .select(*_FORECAST_KEYS)
    )


def _aggregate_months(daily: DataFrame, today: date) -> DataFrame:
    """Aggregate by month, splitting at ``today`` so that no period spans a forecast date."""
    period_start = greatest(clock.month_of("day"), when(col("day") >= today, today))
    is_full = col("is_full")
    return daily.groupBy(*SERIES_KEYS, period_start.alias("since")).agg(
        F.sum("kwh").alias("kwh"),
        count_if(is_full).alias("n_full"),
        F.sum(when(is_full, col("kwh"))).alias("full_kwh"),
        avg(when(is_full, _log_seasonal_factor(dayofyear("day")))).alias("season"),
    )


def _compute_as_of_stats(monthly: DataFrame, forecast_dates: DataFrame) -> DataFrame:
    """Compute each forecast's year-to-date total, actuals and weighted moments of earlier months.

    The lookback covers the forecast year and the previous year.
    """
    age_days = datediff("forecast_date", "since")
    is_forecast_year = year("since") == col("year")
    level = log(try_divide("full_kwh", "n_full"))
    season = col("season")
    decay = F.pow(0.5, age_days / HALF_LIFE_DAYS)
    weight = when(
        (age_days > 0) & level.isNotNull(), decay * col("n_full") / MONTH_DAYS
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def weighted_comoment(x: Column, y: Column) -> Column:
        return F.sum(weight * x * y) - F.sum(weight) * weighted_mean(x) * weighted_mean(
            y
        )

    def sum_over_horizon(name: str) -> Column:
        return F.sum(when(age_days <= 0, col(name)))

    has_actuals = (
        100 * sum_over_horizon("n_full") >= MIN_FULL_PERCENT * _n_remaining_days()
    )
    actual_kwh = (
        try_divide(sum_over_horizon("full_kwh"), sum_over_horizon("n_full"))
        * _n_remaining_days()
    )
    ytd_kwh = when((age_days > 0) & is_forecast_year, col("kwh")).otherwise(0.0)
    return (
        monthly.withColumn("year", explode(sequence(year("since"), year("since") + 1)))
        .join(
            forecast_dates.withColumn("year", year("forecast_date")),
            [*SERIES_KEYS, "year"],
        )
        .groupBy(*_FORECAST_KEYS)
        .agg(
            sum_as_mwh(ytd_kwh).alias("to_date_mwh"),
            when(has_actuals, actual_kwh / KWH_PER_MWH).alias("actual_mwh"),
            count(weight).alias("n_months"),
            F.sum(weight).alias("weight"),
            weighted_mean(level).alias("level"),
            weighted_mean(season).alias("season"),
            weighted_comoment(level, level).alias("level_spread"),
            weighted_comoment(level, season).alias("joint_spread"),
            weighted_comoment(season, season).alias("season_spread"),
        )
    )


def _estimate_fleet_priors(stats: DataFrame) -> DataFrame:
    """Estimate the pooled slope (``fleet_swing``) and monthly ``variance`` per kind and date.

    Each estimate uses only the forecasts up to and including its date.
    """
    moment_cols = ["level_spread", "joint_spread", "season_spread"]
    pooled = stats.groupBy("kind", "forecast_date").agg(
        *(coalesce(F.sum(name), lit(0.0)).alias(name) for name in moment_cols),
        F.sum(greatest(col("n_months") - 1, lit(0))).alias("n_free"),
    )
    cumulative_window = Window.partitionBy("kind").orderBy("forecast_date")
    ss_yy, ss_xy, ss_xx, dof = (
        F.sum(name).over(cumulative_window) for name in (*moment_cols, "n_free")
    )
    slope = (ss_xy + SEASONAL_AMPLITUDE_PRIOR) / (ss_xx + SEASONAL_AMPLITUDE_PRIOR)
    residual_ss = ss_yy - 2 * slope * ss_xy + slope**2 * ss_xx
    prior_ss = SCATTER_PRIOR_MONTHS * SCATTER_PRIOR**2
    variance = (residual_ss + prior_ss) / (dof + SCATTER_PRIOR_MONTHS)
    return pooled.select(
        "kind", "forecast_date", slope.alias("fleet_swing"), variance.alias("variance")
    )
