"""Impute a meter's 15-minute readings from its own history, other meters and irradiance.

Three signals act as weather proxies for a slot: the site's other meter, the meters of other sites
at the same location, and irradiance. Each is compared with its mean for that month and time of day.
A ridge regression is fitted per series on these signals and the series' own baseline (its mean for
the month and time of day). Any feature may be missing, so there is one regression per missingness
pattern, trained on all slots that have at least the required features.

Slots remain packed and are grouped into tiles, each holding one month of data for a subset of a
location's sites. Features are much larger than the readings, so they are computed within each tile,
once for training and once for prediction, and are never shuffled or persisted. Only aggregates and
model weights are exchanged between tiles.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    convert_timezone,
    count,
    dayofmonth,
    explode,
    hour,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.conventions import (
    PRODUCTION,
    SEASONS,
    SERIES_KEYS,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
)
from sunledger.functions import clock, evaluate_once
from sunledger.operators.packing import PACK_SLOTS
from sunledger.session import repartition_into_small_tasks
from sunledger.sources.folders import materialize

# Default time zone of meter timestamps. Irradiance timestamps are in UTC.
METER_ZONE = "Europe/Zurich"
FULL_SUN_WM2 = 1000

# Minimum number of readings for a series' baseline at a given month and time of day.
MIN_BASELINE_READINGS = 3
MIN_TRAINING_SLOTS = 2 * SLOTS_PER_DAY
RIDGE_PENALTY = 0.002
# Smoothing term added to both parts of a signal ratio. Signals are fractions of full output.
TWILIGHT_THRESHOLD = 0.02
# Shares are summed in fixed point so that a series' own contribution can be subtracted exactly.
_FIXED_POINT_SCALE = 1_000_000
# Locations with more sites than this are split into multiple tiles.
TILE_SITES = 32

# The baseline, plus three features per signal: value, mean and the baseline scaled by their ratio.
_N_FEATURES = 10
_PRODUCT_INDICES = np.triu_indices(_N_FEATURES + 1)
_SHARE_FIELDS = ("n", "now", "mean")
# Each month is stored as a grid with one cell per day and time of day.
_DAYS_PER_TILE = 31
_CELLS_PER_TILE = _DAYS_PER_TILE * SLOTS_PER_DAY

_MONTH_KEYS = ["location_id", "month_start"]
_TILE_KEYS = [*_MONTH_KEYS, "part"]
_KEY_TYPES = (pa.string(), pa.date32(), pa.int64(), pa.string(), pa.string())
_KEY_FIELDS = dict(zip([*_TILE_KEYS, *SERIES_KEYS], _KEY_TYPES))
_LONGS = pa.list_(pa.int64())
_DOUBLES = pa.list_(pa.float64())
_STATS_SCHEMA = pa.schema(
    _KEY_FIELDS
    | {"patterns": _LONGS, "counts": _LONGS, "products": _DOUBLES}
    | {"slot_counts": _LONGS, "slot_sums": _DOUBLES}
)
_MODEL_SCHEMA = pa.schema(
    _KEY_FIELDS | {"patterns": _LONGS, "weights": _DOUBLES, "last_resort": _DOUBLES}
)


class _TileSeries(NamedTuple):
    """A single series within a tile. Values are indexed by cell, with NaN where missing."""

    key: dict
    # Each slot's index in the tile's flattened packs (places) and in the month grid (cells).
    places: np.ndarray
    cells: np.ndarray
    known: np.ndarray
    shares: np.ndarray


def estimate_slots(
    slots: DataFrame, samples: DataFrame, sites: DataFrame, meter_zone: str = METER_ZONE
) -> DataFrame:
    """Add an ``estimate`` array to each pack, with a finite, non-negative value for every slot.

    ``slots`` must have ``site_id, kind, ts, kwh``, ``full_kwh`` (the series' output on a sunny
    day), ``is_measured`` and ``is_held_out``. Values in unmeasured packs are only placeholders that
    mark the slots. Held-out readings are excluded from all estimates for their own series, but
    still serve as weather signals for other series.
    """
    site_locations = sites.select("site_id", "location_id")
    tile_counts = site_locations.groupBy("location_id").agg(
        ceil(count("*") / TILE_SITES).alias("n_parts")
    )
    # A site without a location has no neighbours, so it is assigned its own tiles.
    part = coalesce(pmod(xxhash64("site_id"), "n_parts"), xxhash64("site_id"))
    tiled_packs = slots.join(
        materialize(site_locations.join(tile_counts, "location_id")), "site_id", "left"
    )
    tiled_packs = tiled_packs.withColumns(
        {"month_start": clock.month_of("ts"), "part": part}
    )

    shares = _aggregate_location_shares(tiled_packs.where(col("n_parts") > 1))
    monthly_signals = _normalize_irradiance(samples, meter_zone).unionByName(
        shares, allowMissingColumns=True
    )
    exploded_parts = explode(sequence(lit(0), col("n_parts") - 1))
    weather = materialize(monthly_signals.join(tile_counts, "location_id")).withColumn(
        "part", exploded_parts
    )

    models = (
        _group_packs_by_tile(tiled_packs)
        .cogroup(_group_by_tile(weather))
        .applyInArrow(_compute_sufficient_stats, from_arrow_schema(_STATS_SCHEMA))
        .groupBy(*SERIES_KEYS)
        .applyInArrow(_fit_models, from_arrow_schema(_MODEL_SCHEMA))
    )
    schema = slots.withColumn("estimate", col("kwh")).schema
    return (
        _group_packs_by_tile(tiled_packs)
        .cogroup(_group_by_tile(weather.unionByName(models, allowMissingColumns=True)))
        .applyInArrow(_predict_tile, schema)
    )


def _group_packs_by_tile(tiled_packs: DataFrame) -> GroupedData:
    cell = (dayofmonth("ts") - 1) * SLOTS_PER_DAY + clock.slot_of_day("ts")
    return _group_by_tile(
        repartition_into_small_tasks(
            tiled_packs.drop("n_parts"), *_TILE_KEYS
        ).withColumn("cell", cell)
    )


def _group_by_tile(df: DataFrame) -> GroupedData:
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup share lineage.
    return df.toDF(*df.columns).groupBy(*_TILE_KEYS)


def _normalize_irradiance(samples: DataFrame, meter_zone: str) -> DataFrame:
    """Return ``sun``, hourly irradiance as a fraction of full sun, per location and local month."""
    local_ts = convert_timezone(lit("UTC"), lit(meter_zone), "ts")
    hour_of_month = (dayofmonth("local") - 1) * 24 + hour("local")
    local_samples = samples.select(
        "location_id", "irr_wm2", evaluate_once(local=local_ts)
    ).select(
        "location_id",
        clock.month_of("local").alias("month_start"),
        hour_of_month.alias("hour"),
        "irr_wm2",
    )
    return (
        repartition_into_small_tasks(local_samples, *_MONTH_KEYS)
        .groupBy(*_MONTH_KEYS, "hour")
        .agg(avg(col("irr_wm2") / FULL_SUN_WM2).alias("share"))
        .groupBy(*_MONTH_KEYS)
        .agg(collect_list(struct("hour", "share")).alias("sun"))
    )


def _aggregate_location_shares(tiled_packs: DataFrame) -> DataFrame:
    """Return ``shares``, the per-cell sums across all tiles, for each location and month."""

    def sum_tile_shares(packs: pa.Table) -> pa.Table:
        totals = sum(
            np.nan_to_num(series.shares) for series in _iter_tile_series(packs)
        )
        cells = np.flatnonzero(totals[0])
        key_columns = {
            name: pa.repeat(packs[name][0], len(cells)) for name in _MONTH_KEYS
        }
        return pa.table(
            key_columns | {"cell": cells} | dict(zip(_SHARE_FIELDS, totals[:, cells]))
        )

    schema = "location_id string, month_start date, cell long, n double, now double, mean double"
    return (
        _group_packs_by_tile(tiled_packs)
        .applyInArrow(sum_tile_shares, schema)
        .groupBy(*_MONTH_KEYS, "cell")
        .agg(*(F.sum(name).alias(name) for name in _SHARE_FIELDS))
        .groupBy(*_MONTH_KEYS)
        .agg(collect_list(struct("cell", *_SHARE_FIELDS)).alias("shares"))
    )


def _flatten_column(table: pa.Table, name: str) -> pa.Array:
    """Flatten a list column into a single array."""
    return table[name].combine_chunks().flatten()


def _scatter_to_grid(entries: pa.StructArray, size: int) -> np.ndarray:
    """Scatter struct fields into a NaN-filled grid, using the first field as the column index."""
    indices, *fields = (
        field.to_numpy(zero_copy_only=False) for field in entries.flatten()
    )
    grid = np.full((len(fields), size), np.nan)
    grid[:, indices] = fields
    return grid


def _safe_divide(
    dividend: np.ndarray, divisor: np.ndarray, min_divisor: int = 1
) -> np.ndarray:
    return dividend / np.where(divisor >= min_divisor, divisor, np.nan)


def _mean_by_time_of_day(values: np.ndarray, min_count: int = 1) -> np.ndarray:
    days = values.reshape(_DAYS_PER_TILE, SLOTS_PER_DAY)
    return np.tile(
        _safe_divide(np.nansum(days, axis=0), (~np.isnan(days)).sum(axis=0), min_count),
        _DAYS_PER_TILE,
    )


def _coalesce_finite(*choices: np.ndarray) -> np.ndarray:
    return np.select([np.isfinite(choice) for choice in choices], choices, 0.0)


def _nan_to_zero(values: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), 0.0, values)


def _iter_tile_series(packs: pa.Table) -> Iterator[_TileSeries]:
    """Yield each series in a tile with its training targets and its shares of full output.

    Days with zero production are masked, as they are uninformative about both weather and plant.
    """
    values = _flatten_column(packs, "kwh").to_numpy(zero_copy_only=False)
    first_cells, is_measured, is_held_out, full_kwh = (
        packs[name].to_numpy()
        for name in ("cell", "is_measured", "is_held_out", "full_kwh")
    )
    site, kind = (
        packs[name].combine_chunks().dictionary_encode("encode") for name in SERIES_KEYS
    )
    series_ids = (
        site.indices.to_numpy() * len(kind.dictionary) + kind.indices.to_numpy()
    )
    for series_id in np.unique(series_ids):
        rows = np.flatnonzero(series_ids == series_id)
        key = {name: packs[name][rows[0]].as_py() for name in _KEY_FIELDS}
        positions = (rows[:, None] * PACK_SLOTS + np.arange(PACK_SLOTS)).ravel()
        positions = positions[~np.isnan(values[positions])]
        pack_index, slot_offset = np.divmod(positions, PACK_SLOTS)
        cells = first_cells[pack_index] + slot_offset

        observed, full_output = np.full((2, _CELLS_PER_TILE), np.nan)
        observed[cells] = np.where(
            is_measured[pack_index], np.maximum(values[positions], 0.0), np.nan
        )
        full_output[cells] = full_kwh[pack_index]
        if key["kind"] == PRODUCTION:
            days = observed.reshape(_DAYS_PER_TILE, SLOTS_PER_DAY)
            days[~(days > 0).any(axis=1)] = np.nan
        targets = observed.copy()
        targets[cells[is_held_out[pack_index]]] = np.nan
        shares = np.trunc(
            _FIXED_POINT_SCALE
            * (
                np.stack([full_output, observed, _mean_by_time_of_day(observed)])
                / full_output
            )
        )
        shares[np.isinf(shares)] = np.nan
        shares[:, np.isnan(observed) | np.isnan(full_output)] = 0
        yield _TileSeries(key, positions, cells, targets, shares)


def _iter_series_features(
    packs: pa.Table, weather: pa.Table
) -> Iterator[tuple[_TileSeries, np.ndarray]]:
    """Yield each series in a tile with its feature matrix of shape ``(n_features, n_slots)``."""
    tile_series = list(_iter_tile_series(packs))
    sums_by_site = defaultdict(float)
    for series in tile_series:
        sums_by_site[series.key["site_id"]] += np.nan_to_num(series.shares)
    # Location sums are only precomputed for locations that span multiple tiles.
    totals = _flatten_column(weather, "shares")
    location_sums = (
        _scatter_to_grid(totals, _CELLS_PER_TILE)
        if len(totals)
        else sum(sums_by_site.values())
    )
    irradiance = np.repeat(
        _scatter_to_grid(_flatten_column(weather, "sun"), _DAYS_PER_TILE * 24),
        SLOTS_PER_HOUR,
    )
    irradiance_signal = np.stack([irradiance, _mean_by_time_of_day(irradiance)])

    def mean_excluding(total: np.ndarray, excluded: np.ndarray) -> np.ndarray:
        return _safe_divide(total[1:] - excluded[1:], total[0] - excluded[0])

    for series in tile_series:
        site_sums = sums_by_site[series.key["site_id"]]
        baseline = _mean_by_time_of_day(series.known, MIN_BASELINE_READINGS)[
            series.cells
        ]
        features = [baseline]
        for signal in (
            mean_excluding(site_sums, series.shares),
            mean_excluding(location_sums, site_sums),
            irradiance_signal,
        ):
            current, mean = signal[:, series.cells]
            scaled = (
                baseline * (current + TWILIGHT_THRESHOLD) / (mean + TWILIGHT_THRESHOLD)
            )
            features += [current, np.where(np.isnan(scaled), np.nan, mean), scaled]
        yield series, np.stack(features)


def _feature_bitmasks(features: np.ndarray) -> np.ndarray:
    """Return a bitmask of the non-missing features for each slot."""
    return (1 << np.arange(_N_FEATURES)) @ ~np.isnan(features)


def _compute_sufficient_stats(packs: pa.Table, weather: pa.Table) -> pa.Table:
    """Compute cross-product sums per pattern and time-of-day sums for each series in a tile."""
    sums = []
    for series, features in _iter_series_features(packs, weather):
        targets, slot_patterns = series.known[series.cells], _feature_bitmasks(features)
        terms, patterns = np.vstack([_nan_to_zero(features), targets]), np.unique(
            slot_patterns
        )
        training_sets = [
            terms[:, (slot_patterns == pattern) & ~np.isnan(targets)]
            for pattern in patterns
        ]
        days = series.known.reshape(_DAYS_PER_TILE, SLOTS_PER_DAY)
        sums.append(
            {
                **series.key,
                "patterns": patterns,
                "counts": [matrix.shape[1] for matrix in training_sets],
                "products": np.concatenate(
                    [(matrix @ matrix.T)[_PRODUCT_INDICES] for matrix in training_sets]
                ),
                "slot_counts": (~np.isnan(days)).sum(axis=0),
                "slot_sums": np.nansum(days, axis=0),
            }
        )
    return pa.Table.from_pylist(sums, _STATS_SCHEMA)


def _fit_models(sums: pa.Table) -> pa.Table:
    """Fit a series' models on all of its months and return one row of parameters per month.

    A pattern with too little training data falls back to its largest feature subset with enough.
    The final fallback is the series' time-of-day mean for the season, or else for the whole year.
    """
    patterns, counts = (
        _flatten_column(sums, name).to_numpy() for name in ("patterns", "counts")
    )
    products = _flatten_column(sums, "products").to_numpy().reshape(len(patterns), -1)
    nan_weights = np.full(_N_FEATURES, np.nan)

    @cache
    def fit_pattern(pattern: int) -> np.ndarray:
        subset_masks = {
            int(subset): patterns & subset == subset
            for subset in set(patterns & pattern)
            if subset
        }
        trainable = [
            subset
            for subset in sorted(subset_masks)
            if counts @ subset_masks[subset] >= MIN_TRAINING_SLOTS
        ]
        if not trainable:
            return nan_weights
        subset = max(trainable, key=int.bit_count)
        moments = np.zeros((_N_FEATURES + 1, _N_FEATURES + 1))
        moments[_PRODUCT_INDICES] = products[subset_masks[subset]].sum(axis=0)
        if not np.isfinite(moments).all():
            return nan_weights
        active_features = [
            i for i in range(_N_FEATURES) if subset >> i & 1 and moments[i, i] > 0
        ]
        upper = moments[np.ix_(active_features, active_features)]
        weights = np.zeros(_N_FEATURES)
        normal_matrix = (
            upper + upper.T - (1 - RIDGE_PENALTY) * np.diag(upper.diagonal())
        )
        weights[active_features] = np.linalg.solve(
            normal_matrix, moments[active_features, -1]
        )
        return weights

    models = sums.select([*_KEY_FIELDS, "patterns"]).to_pylist()
    months = [model["month_start"].month for model in models]
    slot_sums, slot_counts = (
        _flatten_column(sums, name).to_numpy().reshape(-1, SLOTS_PER_DAY)
        for name in ("slot_sums", "slot_counts")
    )
    annual_mean = _safe_divide(slot_sums.sum(axis=0), slot_counts.sum(axis=0))
    for model, month in zip(models, months):
        season_mask = np.isin(
            months, next(season for season in SEASONS.values() if month in season)
        )
        seasonal_mean = _safe_divide(
            slot_sums[season_mask].sum(axis=0), slot_counts[season_mask].sum(axis=0)
        )
        model["last_resort"] = _coalesce_finite(seasonal_mean, annual_mean)
        model["weights"] = np.concatenate(list(map(fit_pattern, model["patterns"])))
    return pa.Table.from_pylist(models, _MODEL_SCHEMA)


def _predict_tile(packs: pa.Table, context: pa.Table) -> pa.Table:
    """Add estimates to a tile's packs. ``context`` holds its weather data and per-series models."""
    models = {
        (row["site_id"], row["kind"]): row
        for row in context.select(_MODEL_SCHEMA.names).to_pylist()
    }
    values = np.full(packs.num_rows * PACK_SLOTS, np.nan)
    for series, features in _iter_series_features(packs, context):
        model = models[series.key["site_id"], series.key["kind"]]
        weights = np.reshape(model["weights"], (-1, _N_FEATURES))
        slot_weights = weights[
            np.searchsorted(model["patterns"], _feature_bitmasks(features))
        ]
        predictions = (_nan_to_zero(features) * slot_weights.T).sum(axis=0)
        fallback = np.take(model["last_resort"], series.cells % SLOTS_PER_DAY)
        values[series.places] = np.maximum(
            _coalesce_finite(predictions, features[0], fallback), 0.0
        )
    offsets = pa.array(np.arange(packs.num_rows + 1) * PACK_SLOTS, pa.int32())
    estimates = pa.ListArray.from_arrays(
        offsets, pa.array(values, mask=np.isnan(values))
    )
    return packs.drop_columns([*_TILE_KEYS, "cell"]).append_column(
        "estimate", estimates
    )
