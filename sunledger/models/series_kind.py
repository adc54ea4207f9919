"""Classify series as gross production or surplus using only their daily curves.

Production spans the daylight hours. Surplus starts later, ends earlier and drops to zero on
overcast days, because the building's own load is subtracted first.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    avg,
    coalesce,
    col,
    cos,
    count,
    dayofyear,
    exp,
    least,
    lit,
    median,
    percentile,
    sqrt,
    tan,
    when,
)

from sunledger.conventions import INJECTION, KINDS, PRODUCTION, SERIES_KEYS
from sunledger.functions import clock
from sunledger.functions.numbers import clamp
from sunledger.models.folds import cross_fitted_score, assign_fold
from sunledger.operators.energy import filter_full_days
from sunledger.sources.folders import materialize

MIN_DAYS = 7
LATITUDE = 46.5
AXIAL_TILT = 23.44

FEATURE_COLUMNS = ("usual_cover", "dull_day_cover", "dawn_to_dusk_share", "onset")
# Daylight coverage above which a day's output counts as lasting from dawn to dusk.
DAWN_TO_DUSK_THRESHOLD = 0.93
# Regularization that keeps a feature with no variance in a small fleet from dominating the model.
MIN_VARIANCE = 1e-3


def _daylight_fraction(day: Column, latitude: float) -> Column:
    """Return the fraction of the day with daylight, using the sunrise equation."""
    declination = -math.radians(AXIAL_TILT) * cos(
        (dayofyear(day) + 10) * (2 * math.pi / 365)
    )
    cos_hour_angle = -math.tan(math.radians(latitude)) * tan(declination)
    return acos(clamp(cos_hour_angle, -1.0, 0.99)) / math.pi


def extract_curve_features(
    readings: DataFrame, latitude: float = LATITUDE
) -> DataFrame:
    """Return ``n_days`` and scale-invariant ``FEATURE_COLUMNS`` per series with enough full days.

    A day's coverage (the ``*_cover`` columns) is the fraction of daylight slots with a positive
    reading. Its ``onset`` is the square root of its smallest positive reading over its largest.
    """
    positive_kwh = when(col("kwh") > 0, col("kwh"))
    daily_stats = readings.groupBy(*SERIES_KEYS, clock.day_of("ts").alias("day")).agg(
        count("*").alias("n_readings"),
        count(positive_kwh).alias("n_positive"),
        sqrt(F.min(positive_kwh) / F.max(positive_kwh)).alias("onset"),
    )
    daylight_slots = col("n_readings") * _daylight_fraction(col("day"), latitude)
    coverage = when(
        col("n_positive") > 0, least(col("n_positive") / daylight_slots, lit(1.0))
    )
    return (
        filter_full_days(daily_stats)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_days"),
            median(coverage).alias("usual_cover"),
            percentile(coverage, 0.2).alias("dull_day_cover"),
            avg((coverage > DAWN_TO_DUSK_THRESHOLD).cast("int")).alias(
                "dawn_to_dusk_share"
            ),
            coalesce(median("onset"), lit(1.0)).alias("onset"),
        )
        .filter(col("n_days") >= MIN_DAYS)
        .fillna(0.0)
    )


def _fit_lda(products: np.ndarray) -> np.ndarray | None:
    """Fit the log-odds of production by linear discriminant analysis.

    Return ``None`` unless both classes are present.
    """
    prior = products[0, -1]
    if not 0 < prior < 1:
        return None
    production_mean = products[1:-1, -1] / prior
    injection_mean = (products[1:-1, 0] - products[1:-1, -1]) / (1 - prior)
    mean_products = prior * np.outer(production_mean, production_mean) + (
        1 - prior
    ) * np.outer(injection_mean, injection_mean)
    pooled_covariance = (
        products[1:-1, 1:-1]
        - mean_products
        + MIN_VARIANCE * np.eye(len(FEATURE_COLUMNS))
    )
    weights = np.linalg.solve(pooled_covariance, production_mean - injection_mean)
    intercept = (
        math.log(prior / (1 - prior)) - weights @ (production_mean + injection_mean) / 2
    )
    return np.r_[intercept, weights]


def classify_series_kind(readings: DataFrame, latitude: float = LATITUDE) -> DataFrame:
    """Predict the probability that each series is production, training only on other sites."""
    series_features = materialize(
        extract_curve_features(readings.filter(col("kind").isin(*KINDS)), latitude)
        .withColumn("label", (col("kind") == PRODUCTION).cast("double"))
        .withColumn("weight", lit(1.0))
        .withColumn("fold", assign_fold(col("site_id")))
    )
    log_odds = coalesce(
        cross_fitted_score(series_features, FEATURE_COLUMNS, _fit_lda), lit(0.0)
    )
    predicted_kind = when(col("p_production") >= 0.5, PRODUCTION).otherwise(INJECTION)
    return series_features.withColumn("p_production", 1 / (1 + exp(-log_odds))).select(
        *SERIES_KEYS, "n_days", "p_production", predicted_kind.alias("predicted_kind")
    )
