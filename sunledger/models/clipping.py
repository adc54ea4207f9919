"""Detect days with inverter clipping and estimate the energy lost."""

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    exists,
    hour,
    lit,
    minute,
    sort_array,
    struct,
    transform,
)

from sunledger.conventions import SERIES_KEYS, SLOTS_PER_HOUR
from sunledger.functions import clock, evaluate_once
from sunledger.functions.numbers import integer_divide
from sunledger.operators.ordering import order_statistic
from sunledger.sources.folders import materialize

# A plateau is PLATEAU_SLOTS consecutive midday readings at or above this ratio of the daily peak.
PLATEAU_THRESHOLD_RATIO = 0.99
PLATEAU_SLOTS = 4
NOON_HOURS = (10, 15)

# A daily peak counts as the plant's limit, rather than curtailment, if at most this percentage of
# the series' positive readings exceeds EXCEEDANCE_FACTOR times the peak.
MAX_EXCEEDANCE_PERCENT = 2
EXCEEDANCE_FACTOR = 1.1

# Exclude readings below this fraction of the peak from the fit: dawn and dusk are not sinusoidal.
SHOULDER_SHARE = 0.15
FIT_ITERATIONS = 25

_Z_GRID = np.linspace(-8, 8, 321)
# Mean excess function of the standard normal distribution: E[Z - z | Z > z].
_MEAN_EXCESS = np.array(
    [2 * NormalDist().pdf(z) / math.erfc(z / 2**0.5) - z for z in _Z_GRID]
)


def detect_clipped_days(readings: DataFrame) -> DataFrame:
    """Return the extent and ``lost_kwh`` per series and day with a midday plateau at the limit."""
    positive_readings = materialize(readings.filter(col("kwh") > 0))
    upper_quantiles = order_statistic(
        positive_readings,
        SERIES_KEYS,
        "kwh",
        lambda n: [n - integer_divide(n * MAX_EXCEEDANCE_PERCENT, 100)],
    )

    def is_plateau_start(ts: Column) -> Column:
        next_slots = (ts + clock.slots(offset) for offset in range(1, PLATEAU_SLOTS))
        return array_size(array_except(array(*next_slots), "at_noon")) == 0

    near_peak_ts = F.filter(
        "curve", lambda point: point.kwh >= PLATEAU_THRESHOLD_RATIO * col("peak")
    ).ts
    clipped_days = (
        positive_readings.groupBy(
            *SERIES_KEYS, clock.day_of("ts").alias("reading_date")
        )
        .agg(
            F.max("kwh").alias("peak"),
            sort_array(collect_list(struct("ts", "kwh"))).alias("curve"),
        )
        .select("*", evaluate_once(flat=near_peak_ts))
        .select("*", evaluate_once(at_noon=F.filter("flat", _is_around_noon)))
        .filter(exists("at_noon", is_plateau_start))
        .join(materialize(upper_quantiles), SERIES_KEYS)
        .filter(col("statistic") <= EXCEEDANCE_FACTOR * col("peak"))
        .select(
            *SERIES_KEYS,
            "reading_date",
            (col("peak") * SLOTS_PER_HOUR).alias("limit_kw"),
            array_size("flat").cast("bigint").alias("n_flat"),
            array_min("flat").alias("first_ts"),
            array_max("flat").alias("last_ts"),
            transform("curve.ts", lambda ts: hour(ts) + minute(ts) / 60).alias("hours"),
            col("curve.kwh").alias("kwh"),
        )
    )
    schema = clipped_days.drop("hours", "kwh").withColumn("lost_kwh", lit(0.0)).schema
    return clipped_days.mapInArrow(_with_losses, schema)


def _is_around_noon(ts: Column) -> Column:
    return hour(ts).between(*NOON_HOURS)


def _with_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hours, kwh = (batch[name].flatten().to_numpy() for name in ("hours", "kwh"))
        lost_kwh = estimate_losses(batch["kwh"].value_lengths().to_numpy(), hours, kwh)
        yield batch.drop_columns(["hours", "kwh"]).append_column(
            "lost_kwh", pa.array(lost_kwh)
        )


def estimate_losses(
    counts: np.ndarray, hours: np.ndarray, kwh: np.ndarray
) -> np.ndarray:
    """Estimate each day's clipping loss from the concatenated positive readings of all days.

    Output is modelled as a sinusoid of the time of day (solar elevation) with multiplicative noise
    (clouds). Clipped readings are right-censored: the true output was at least the limit. The
    censored regression is fitted by expectation-maximization, which alternates between imputing
    clipped readings with their conditional expectation and refitting the sinusoid and the noise.
    """
    day_index = np.repeat(np.arange(len(counts)), counts)
    day_offsets = np.cumsum(counts) - counts

    def sum_by_day(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, day_offsets)

    peak = np.maximum.reduceat(kwh, day_offsets)
    normalized = kwh / peak[day_index]
    is_censored = normalized >= PLATEAU_THRESHOLD_RATIO
    fit_mask = normalized >= SHOULDER_SHARE
    angle = hours * (2 * np.pi / 24)
    design = np.column_stack([np.ones_like(angle), np.cos(angle), np.sin(angle)])

    imputed = normalized
    censored_variance = np.zeros_like(normalized)
    weight = fit_mask * np.where(is_censored, 0.02, 1.0)
    for _ in range(FIT_ITERATIONS):
        weighted = design * weight[:, None]
        gram = sum_by_day(weighted[:, :, None] * design[:, None, :]) + 1e-6 * np.eye(3)
        coefficients = np.linalg.solve(
            gram, sum_by_day(weighted * imputed[:, None])[:, :, None]
        )[:, :, 0]
        expected = np.maximum(
            (design * coefficients[day_index]).sum(axis=1), SHOULDER_SHARE
        )
        weight = fit_mask / expected**2
        sum_squares = sum_by_day(
            weight * ((imputed - expected) ** 2 + censored_variance)
        )
        sigma = (
            expected
            * np.sqrt(sum_squares / sum_by_day(fit_mask * 1.0) + 1e-8)[day_index]
        )
        z = (normalized - expected) / sigma
        excess = np.maximum(np.interp(z, _Z_GRID, _MEAN_EXCESS), -z)
        imputed = normalized + is_censored * sigma * excess
        censored_variance = (
            is_censored * sigma**2 * np.clip(1 - (excess + z) * excess, 0, 1)
        )
    return peak * sum_by_day(np.minimum(imputed - normalized, 1.0))
