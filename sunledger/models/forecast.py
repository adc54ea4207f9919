"""Day-ahead hourly power forecasts, backtested over the history of each series.

A rolling mean over recent weeks gives the seasonal daily profile. Because weather tends to persist,
the profile is scaled partway towards the previous day's energy relative to the rolling mean.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lag,
    lit,
    posexplode,
    row_number,
)

from sunledger.conventions import SERIES_KEYS
from sunledger.functions.arrays import array_sum
from sunledger.functions.numbers import clamp, safe_divide
from sunledger.operators.energy import filter_full_days
from sunledger.operators.profiles import power_curves

MIN_HISTORY_DAYS = 7
SEASON_DAYS = 21
WEATHER_PERSISTENCE = 0.6
# Cap on the ratio of daily energy to its rolling mean. Higher ratios are spikes, not weather.
MAX_LEVEL = 3.0


def day_ahead_forecast(readings: DataFrame) -> DataFrame:
    """Return actual, baseline (previous full day) and forecast power per full day and hour."""
    history_window = Window.partitionBy(*SERIES_KEYS, "hour").orderBy("reading_date")
    rolling_window = history_window.rowsBetween(-SEASON_DAYS, -1)
    prev_day_ratio = safe_divide(
        lag("day_kwh").over(history_window), avg("day_kwh").over(rolling_window)
    )
    deviation = coalesce(clamp("last_level", 0.0, MAX_LEVEL) - 1, lit(0.0))
    forecast = greatest("usual_kw", lit(0.0)) * (1 + WEATHER_PERSISTENCE * deviation)
    return (
        filter_full_days(power_curves(readings))
        .withColumn("day_kwh", array_sum("curve"))
        .select("*", posexplode("curve").alias("hour", "actual_kw"))
        .fillna(0.0, ["actual_kw"])
        .withColumns(
            {
                "baseline_kw": lag("actual_kw").over(history_window),
                "usual_kw": avg("actual_kw").over(rolling_window),
                "last_level": prev_day_ratio,
                "n_earlier": row_number().over(history_window) - 1,
            }
        )
        .filter(col("n_earlier") >= MIN_HISTORY_DAYS)
        .withColumn("forecast_kw", forecast)
        .select(
            *SERIES_KEYS,
            "reading_date",
            "hour",
            "actual_kw",
            "baseline_kw",
            "forecast_kw"
        )
    )
