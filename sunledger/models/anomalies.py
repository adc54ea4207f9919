"""Detect production anomalies and rank plant days for operator review.

A plant's baseline curve is its median power per hour over recent weeks, so a persistent fault is
flagged at its onset. A day's expected curve is the baseline scaled by each hour's relative
brightness, estimated from irradiance data and from other plants at the same location, whichever are
available. The score is the absolute energy deviation between the actual and expected curves, as a
multiple of the plant's typical deviation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    median,
    percentile,
    posexplode,
    transform,
    when,
)

from sunledger.conventions import PRODUCTION
from sunledger.functions import clock
from sunledger.functions.arrays import aggregate_by_index, array_sum
from sunledger.functions.numbers import clamp, safe_divide
from sunledger.operators.cleaning import filter_by_kind
from sunledger.operators.energy import filter_full_days
from sunledger.operators.ordering import with_row_number
from sunledger.operators.profiles import power_curves
from sunledger.sources.folders import materialize

# Baseline window frame in full days. The short lookahead gives new plants a baseline.
BASELINE_WINDOW_DAYS = (-21, 3)
# Upper bound on an hour's brightness relative to its baseline.
MAX_BRIGHTNESS = 4.0
# Irradiance data carries the same weight as this many neighbouring plants.
IRRADIANCE_WEIGHT = 3.0
# Without irradiance data, power is attributed to weather if it lies between this fraction of the
# plant's baseline and this multiple of its bright-day power.
WEATHER_RANGE = (0.25, 1.25)
# Noise floor for even the most stable plant, as a fraction of a baseline day's energy.
MIN_NOISE_LEVEL = 0.05
ANOMALY_SCORE_THRESHOLD = 4.0


def production_anomalies(
    readings: DataFrame, samples: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the ``score``, ``finding`` and fleet-wide rank for each full day of each plant."""
    curves = filter_full_days(power_curves(filter_by_kind(readings, PRODUCTION)))
    curves_with_location = curves.join(
        sites.select("site_id", "location_id"), "site_id", "left"
    )
    hourly_df = materialize(
        _with_baselines(_align_hourly_irradiance(curves_with_location, samples))
    )
    daily_df = materialize(_score_days(_with_expected_power(hourly_df))).withColumn(
        "kind", lit(PRODUCTION)
    )
    order_by = [desc("score"), "site_id", "reading_date"]
    return with_row_number(daily_df, "attention_rank", ["kind"], order_by).drop("kind")


def _centroid_hour(curve_col: str) -> Column:
    """Return the energy-weighted mean hour of a curve."""
    return safe_divide(
        array_sum(transform(curve_col, lambda value, hour: value * hour)),
        array_sum(curve_col),
    )


def _align_hourly_irradiance(daily_df: DataFrame, samples: DataFrame) -> DataFrame:
    """Return one row per measured hour with its power ``kw`` and time-aligned irradiance ``sun``.

    Meters and irradiance files use different clocks. The offset is estimated over a week centred on
    each day, so it tracks clock changes such as daylight saving time.
    """
    irradiance_curves = (
        samples.withColumn("hour", F.hour("ts"))
        .groupBy("location_id", clock.day_of("ts").alias("reading_date"))
        .agg(aggregate_by_index("avg(kwh_m2)", "hour", 24).alias("sky"))
    )
    week_window = (
        Window.partitionBy("site_id").orderBy("reading_date").rowsBetween(-3, 3)
    )
    offset = F.round(percentile("day_offset", 0.5).over(week_window)).cast("int")
    return (
        daily_df.join(irradiance_curves, ["location_id", "reading_date"], "left")
        .withColumn("day_offset", _centroid_hour("curve") - _centroid_hour("sky"))
        .withColumn("offset", offset)
        .select("*", posexplode("curve").alias("hour", "kw"))
        .filter(col("kw").isNotNull())
        .select(
            "site_id",
            "location_id",
            "reading_date",
            "hour",
            "kw",
            (col("kwh") > 0).alias("has_output"),
            get("sky", col("hour") - col("offset")).alias("sun"),
        )
    )


def _with_baselines(hourly_df: DataFrame) -> DataFrame:
    """Add ``normal_kw, bright_kw`` and relative brightness from irradiance and plant output."""
    site_hour_window = Window.partitionBy("site_id", "hour").orderBy("reading_date")
    rolling_window = site_hour_window.rowsBetween(*BASELINE_WINDOW_DAYS)
    unbounded_window = site_hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def baseline(name: str) -> Column:
        producing_median = percentile(when(col("has_output"), col(name)), 0.5)
        return coalesce(
            producing_median.over(rolling_window),
            producing_median.over(unbounded_window),
        )

    def relative_brightness(name: str) -> Column:
        return clamp(safe_divide(name, f"normal_{name}"), 0.0, MAX_BRIGHTNESS)

    return (
        hourly_df.withColumns(
            {"normal_kw": baseline("kw"), "normal_sun": baseline("sun")}
        )
        .withColumn("bright_kw", percentile("kw", 0.9).over(unbounded_window))
        .withColumn("by_sun", relative_brightness("sun"))
        .withColumn("by_output", when(col("has_output"), relative_brightness("kw")))
        .drop("sun", "normal_sun")
    )


def _with_expected_power(hourly_df: DataFrame) -> DataFrame:
    """Add ``expected_kw``, excluding each plant's own output from its location's aggregate."""
    join_keys = ["location_id", "reading_date", "hour"]
    location_totals = hourly_df.groupBy(*join_keys).agg(
        F.sum("by_output").alias("votes"), count("by_output").alias("n_votes")
    )
    zero = lit(0.0)
    own_weight = col("by_output").isNotNull().cast("int")
    irradiance_weight = col("by_sun").isNotNull().cast("int") * IRRADIANCE_WEIGHT
    peer_sum = coalesce(col("votes") - coalesce("by_output", zero), zero)
    peer_count = coalesce(col("n_votes") - own_weight, zero)
    brightness = safe_divide(
        peer_sum + irradiance_weight * coalesce("by_sun", zero),
        peer_count + irradiance_weight,
    )
    expected = coalesce("normal_kw", zero) * coalesce(brightness, lit(1.0))
    lower_bound = when(brightness.isNull(), expected * WEATHER_RANGE[0]).otherwise(
        expected
    )
    upper_bound = greatest(expected, col("bright_kw") * WEATHER_RANGE[1])
    has_irradiance = col("by_sun").isNotNull()
    expected = when(has_irradiance, expected).otherwise(
        clamp("kw", lower_bound, upper_bound)
    )
    return hourly_df.join(location_totals, join_keys, "left").withColumns(
        {"expected_kw": expected, "is_informed": has_irradiance}
    )


def _score_days(hourly_df: DataFrame) -> DataFrame:
    daily_df = hourly_df.groupBy("site_id", "reading_date").agg(
        F.sum("kw").alias("actual_kwh"),
        F.sum("expected_kw").alias("expected_kwh"),
        F.sum(F.abs(col("kw") - col("expected_kw"))).alias("deviation_kwh"),
        F.sum("normal_kw").alias("normal_kwh"),
        bool_or("is_informed").alias("is_informed"),
    )
    # Days without irradiance data use a different expected curve, so normalise them separately.
    cohort_window = Window.partitionBy("site_id", "is_informed")
    deviation = safe_divide("deviation_kwh", greatest("normal_kwh", "expected_kwh"))
    typical_deviation = median(deviation).over(cohort_window) + MIN_NOISE_LEVEL
    # Always flag days without output, even if the plant is noisy or has no baseline.
    has_no_output = col("actual_kwh") <= 0
    score = greatest(
        deviation / typical_deviation,
        when(has_no_output, ANOMALY_SCORE_THRESHOLD).otherwise(0.0),
    )
    net_deviation_ratio = safe_divide(
        col("actual_kwh") - col("expected_kwh"), "deviation_kwh"
    )
    finding = (
        when(col("score") < ANOMALY_SCORE_THRESHOLD, "normal")
        .when(has_no_output, "no_output")
        .when(net_deviation_ratio < -0.5, "low_output")
        .when(net_deviation_ratio > 0.5, "excess_output")
        .otherwise("odd_shape")
    )
    return daily_df.withColumn("score", F.round(score, 6)).select(
        "site_id",
        "reading_date",
        "actual_kwh",
        "expected_kwh",
        "score",
        finding.alias("finding"),
    )
