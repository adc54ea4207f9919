"""Estimate gross production from metered surplus, training on buildings that meter both."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    cos,
    count,
    dayofyear,
    get,
    greatest,
    lit,
    log,
    median,
    sqrt,
    when,
)

from sunledger.conventions import INJECTION, PRODUCTION
from sunledger.functions.numbers import clamp, is_finite, safe_divide
from sunledger.models.folds import cross_fitted_score, assign_fold
from sunledger.operators.catalog import with_location
from sunledger.operators.cleaning import filter_by_kind
from sunledger.operators.energy import daily_totals, filter_full_days
from sunledger.operators.irradiance import daily_irradiance
from sunledger.sources.folders import materialize

FEATURE_COLUMNS = ("sun", "winter_sun", "surplus", "usual_surplus")
RIDGE_PENALTY = 0.01

# Training days are stratified by log yield, with YIELD_STEPS strata per unit. Strata are weighted
# by a Gaussian kernel centred on the median stratum, with the bandwidth measured in strata.
YIELD_STEPS = 8
YIELD_KERNEL_BANDWIDTH = 2.5


def _get_single_building_days(
    readings: DataFrame, samples: DataFrame, sites: DataFrame, installations: DataFrame
) -> DataFrame:
    """Return the full injection days of single-building installations with a known capacity."""
    site_ids = get("buildings", 0)["site_ids"]
    kwp = col("brief.kwp")
    is_eligible = (array_size("buildings") == 1) & is_finite(kwp) & (kwp > 0)
    eligible_installations = installations.filter(is_eligible).select(
        "installation_id",
        kwp,
        site_ids[INJECTION].alias("site_id"),
        site_ids[PRODUCTION].alias("production_site"),
    )
    days = materialize(filter_full_days(daily_totals(readings)))
    injection = filter_by_kind(days, INJECTION).select("site_id", "reading_date", "kwh")
    production = filter_by_kind(days, PRODUCTION).select(
        "site_id", "reading_date", "kwh"
    )
    return (
        with_location(eligible_installations, sites)
        .join(injection.withColumnRenamed("kwh", "injection_kwh"), "site_id")
        .join(daily_irradiance(samples), ["location_id", "reading_date"])
        .join(
            production.toDF("production_site", "reading_date", "measured_kwh"),
            ["production_site", "reading_date"],
            "left",
        )
    )


def _with_features(days: DataFrame) -> DataFrame:
    """Add ``FEATURE_COLUMNS`` and ``label``, all per kWp, plus the training weight and fold."""
    sun = col("sun")
    surplus = greatest(safe_divide("injection_kwh", "kwp"), lit(0.0))
    production = safe_divide("measured_kwh", "kwp")
    installation_window = Window.partitionBy("installation_id")
    surplus_per_sun = median(safe_divide(surplus, sun)).over(installation_window)
    # Downweight days where surplus exceeds production, since one of the two meters must be wrong.
    consistency = coalesce(
        clamp(safe_divide(production, surplus), 0.0, 1.0) ** 8, lit(1.0)
    )
    return days.withColumns(
        {
            "winter_sun": sun * cos(dayofyear("reading_date") * (2 * math.pi / 365)),
            "surplus": surplus,
            "usual_surplus": sun * coalesce(surplus_per_sun, lit(0.0)),
            "label": production,
            # Prevent installations with long histories from dominating the fit.
            "weight": consistency / sqrt(count("*").over(installation_window)),
            # Installations that reference the same production meter share a fold.
            "fold": assign_fold(coalesce("production_site", "installation_id")),
        }
    )


def _yield_stratum() -> Column:
    """Bucket days by log yield. Days with no production or irradiance get the lowest stratum."""
    log_yield = coalesce(
        clamp(log(safe_divide("label", "sun")), -20.0, 20.0), lit(-20.0)
    )
    return F.round(log_yield * YIELD_STEPS).cast("int")


def _compute_stratum_weights(strata: np.ndarray, weights: np.ndarray) -> np.ndarray:
    median_stratum = strata[np.cumsum(weights).searchsorted(weights.sum() / 2)]
    return np.exp(-(((strata - median_stratum) / YIELD_KERNEL_BANDWIDTH) ** 2) / 2)


def _fit_ridge_regression(products: np.ndarray) -> np.ndarray | None:
    """Fit a ridge regression that shrinks to yield per unit of irradiance when data is scarce."""
    if not np.isfinite(products).all():
        return None
    penalty_factors = [
        0.0 if term == "sun" else RIDGE_PENALTY
        for term in ("intercept", *FEATURE_COLUMNS)
    ]
    penalty = np.diag(penalty_factors * products.diagonal()[:-1])
    return np.linalg.lstsq(products[:-1, :-1] + penalty, products[:-1, -1])[0]


def estimate_gross_production(
    readings: DataFrame, samples: DataFrame, sites: DataFrame, installations: DataFrame
) -> DataFrame:
    """Return estimated daily production, floored at the surplus, and any measured production."""
    days = materialize(
        _with_features(
            _get_single_building_days(readings, samples, sites, installations)
        )
    )
    fit_args = _fit_ridge_regression, _yield_stratum(), _compute_stratum_weights
    estimate = col("kwp") * cross_fitted_score(days, FEATURE_COLUMNS, *fit_args)
    return days.select(
        "installation_id",
        "reading_date",
        "injection_kwh",
        "measured_kwh",
        greatest(when(is_finite(estimate), estimate), "injection_kwh").alias(
            "estimated_kwh"
        ),
    )
