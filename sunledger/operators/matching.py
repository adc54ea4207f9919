"""Find the exact top-N site matches for unidentified meter data without a full cross join."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    array_min,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from sunledger.conventions import INJECTION, KINDS, PRODUCTION, SERIES_KEYS
from sunledger.functions import clock
from sunledger.operators.catalog import get_referenced_series, with_location
from sunledger.operators.cleaning import filter_by_kind
from sunledger.operators.energy import daily_totals, filter_full_days
from sunledger.operators.ordering import with_row_number
from sunledger.session import repartition_for_parallelism
from sunledger.sources.folders import materialize

MIN_SHARED_DAYS = 7
CORRELATION_DECIMALS = 6
SERIES_PER_TILE = 256

_MATCH_COLUMNS = ["site_id", "production_site_id", "n_days", "correlation", "score"]
_MATCH_SCHEMA = "site_id string, production_site_id string, n_days bigint, correlation double, score double"


def _top_n_per_group(
    df: DataFrame, keys: list[str], order_by: list, top_n: int
) -> DataFrame:
    """Return the top rows per group with ``match_rank``; Spark limits them before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("match_rank", rank).where(col("match_rank") <= top_n)


def match_by_outages(
    orphans: DataFrame, candidates: DataFrame, top_n: int = 3
) -> DataFrame:
    """Rank series for each orphan ``file_name`` by the Jaccard similarity of their outage dates.

    Both inputs contain outages. To keep a grid-wide outage from joining every orphan to every
    series, each series' outages are sorted by descending frequency, and the series is matched on
    the last one it shares with an orphan. Among series with the same prefix up to that outage,
    those with the fewest total outages score at least as well as the rest, so only the best
    ``top_n`` per prefix are joined.
    """
    gap = struct(
        clock.day_of("gap_start").alias("start"), clock.day_of("gap_end").alias("end")
    )
    orphan_gaps = orphans.select("file_name", gap.alias("gap"))
    series_gaps = candidates.select(*SERIES_KEYS, gap.alias("gap"))
    gap_counts = (
        series_gaps.groupBy("gap")
        .count()
        .join(orphan_gaps.select("gap").distinct(), "gap")
    )

    # An outage spans at least two days, so each array grows by at most 183 elements per year.
    shared_gaps = collect_list(when(col("count").isNotNull(), struct("count", "gap")))
    series = materialize(
        series_gaps.join(gap_counts, "gap", "left")
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_gaps"),
            sort_array(shared_gaps, asc=False)["gap"].alias("gaps"),
        )
    )
    prefixes = series.select("*", posexplode("gaps").alias("index", "gap")).select(
        *SERIES_KEYS,
        "n_gaps",
        "gap",
        F.slice("gaps", 1, col("index") + 1).alias("so_far"),
    )
    top_per_prefix = _top_n_per_group(
        prefixes, ["so_far"], ["n_gaps", *SERIES_KEYS], top_n
    )
    candidate_pairs = (
        orphan_gaps.join(top_per_prefix, "gap")
        .select("file_name", *SERIES_KEYS)
        .distinct()
    )

    gaps_by_orphan = orphan_gaps.groupBy("file_name").agg(
        collect_list("gap").alias("own")
    )
    union_size = array_size("own") + col("n_gaps") - col("n_shared")
    scored = (
        candidate_pairs.join(series, SERIES_KEYS)
        .join(gaps_by_orphan, "file_name")
        .withColumn(
            "n_shared", array_size(array_intersect("own", "gaps")).cast("bigint")
        )
        .withColumn("similarity", col("n_shared") / union_size)
    )
    ranked = _top_n_per_group(
        scored, ["file_name"], [desc("similarity"), *SERIES_KEYS], top_n
    )
    return ranked.select(
        "file_name", "match_rank", *SERIES_KEYS, "n_shared", "similarity"
    )


def match_by_daily_energy(
    readings: DataFrame,
    sites: DataFrame,
    installations: DataFrame,
    top_n: int = 3,
    tile_size: int = SERIES_PER_TILE,
) -> DataFrame:
    """Rank same-location plants by correlation with each injection meter of no known building.

    Each location's meters and plants are sorted by first day and split into groups of
    ``tile_size``. Each task compares one meter group with one plant group whose date range overlaps
    it, and emits only the ``top_n`` plants per meter.
    """
    assigned_meters = (
        filter_by_kind(get_referenced_series(installations), INJECTION)
        .select(*SERIES_KEYS)
        .distinct()
    )
    daily_entry = struct(unix_date("reading_date").alias("day"), "kwh")
    histories = (
        filter_full_days(daily_totals(readings.where(col("kind").isin(*KINDS))))
        .groupBy(*SERIES_KEYS)
        .agg(sort_array(collect_list(daily_entry)).alias("history"))
        .where(array_size("history") >= MIN_SHARED_DAYS)
        .join(assigned_meters, SERIES_KEYS, "left_anti")
        .select(
            *SERIES_KEYS,
            col("history.day").alias("days"),
            col("history.kwh").alias("kwh"),
        )
    )
    range_cols = {"first_day": array_min("days"), "last_day": array_max("days")}
    enriched = materialize(with_location(histories.withColumns(range_cols), sites))
    ranked = with_row_number(
        enriched, "position", ["location_id", "kind"], ["first_day", "site_id"]
    )
    series = materialize(ranked.withColumn("group", ceil(col("position") / tile_size)))

    group_keys = ["location_id", "kind", "group"]
    group_ranges = series.groupBy(*group_keys).agg(
        F.min("first_day"), F.max("last_day")
    )
    meters, plants = (
        filter_by_kind(group_ranges, kind)
        .drop("kind")
        .toDF("location_id", side, f"{side}_from", f"{side}_to")
        for kind, side in ((INJECTION, "meter_group"), (PRODUCTION, "plant_group"))
    )
    overlap_start = greatest("meter_group_from", "plant_group_from")
    group_by_kind = create_map(
        lit(INJECTION), "meter_group", lit(PRODUCTION), "plant_group"
    )
    tiled = (
        meters.join(plants, "location_id")
        .where(
            least("meter_group_to", "plant_group_to") - overlap_start + 1
            >= MIN_SHARED_DAYS
        )
        .select("*", explode(group_by_kind).alias("kind", "group"))
        .join(series, group_keys)
        .select(
            "location_id", "meter_group", "plant_group", *SERIES_KEYS, "days", "kwh"
        )
    )
    tile_keys = ["location_id", "meter_group", "plant_group"]
    matches = (
        repartition_for_parallelism(tiled, tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(lambda pdf: _match_tile(pdf, top_n), _MATCH_SCHEMA)
    )
    ranked = _top_n_per_group(
        matches, ["site_id"], [desc("score"), "production_site_id"], top_n
    )
    return ranked.select(
        "site_id", "match_rank", "production_site_id", "n_days", "correlation"
    )


def _match_tile(tile: pd.DataFrame, top_n: int) -> pd.DataFrame:
    meters, plants = (
        tile[tile["kind"] == kind].sort_values("site_id") for kind in KINDS
    )
    all_days = np.unique(np.concatenate(tile["days"].to_list()))
    n_days, r = _correlate(
        _pivot_by_day(meters, all_days), _pivot_by_day(plants, all_days)
    )
    score = r.round(CORRELATION_DECIMALS)
    top_indices = np.argsort(-score, axis=1, kind="stable")[:, :top_n]
    pairs = np.repeat(np.arange(len(meters)), top_indices.shape[1]), top_indices.ravel()
    site_ids = (
        pdf["site_id"].to_numpy()[idx] for pdf, idx in zip((meters, plants), pairs)
    )
    columns = *site_ids, n_days[pairs].astype(np.int64), r[pairs], score[pairs]
    return pd.DataFrame(dict(zip(_MATCH_COLUMNS, columns))).dropna()


def _pivot_by_day(series: pd.DataFrame, all_days: np.ndarray) -> pd.DataFrame:
    """Pivot to one row per series and one column per day, with NaN for incomplete days."""
    energy = np.full((len(series), len(all_days)), np.nan)
    row_indices = np.repeat(np.arange(len(series)), series["days"].map(len))
    days, kwh = (np.concatenate(series[name].to_list()) for name in ("days", "kwh"))
    energy[row_indices, all_days.searchsorted(days)] = kwh
    return pd.DataFrame(energy)


def _correlate(
    meters: pd.DataFrame, plants: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of shared days and Pearson's r for every meter-plant pair.

    The correlation is NaN if the pair shares too few days or either series is constant over them.
    Sums over shared days are computed as matrix products, with missing days masked by zeros.
    """
    mask_x, mask_y = (pdf.notna().to_numpy(float) for pdf in (meters, plants))
    n_days = mask_x @ mask_y.T

    def compute_comoments(
        transform: Callable[[pd.DataFrame], pd.DataFrame],
    ) -> tuple[np.ndarray, ...]:
        x, y = (transform(pdf).fillna(0.0).to_numpy() for pdf in (meters, plants))
        sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
        xx = n_days * (x**2 @ mask_y.T) - sum_x**2
        yy = n_days * (mask_x @ y.T**2) - sum_y**2
        return n_days * (x @ y.T) - sum_x * sum_y, xx * yy

    # Ranks are small integers, so their variance is exactly zero for a constant series.
    _, rank_variances = compute_comoments(lambda pdf: pdf.rank(axis=1, method="dense"))
    with np.errstate(all="ignore"):
        covariance, variances = compute_comoments(
            lambda pdf: pdf.sub(pdf.median(axis=1), axis=0)
        )
        r = (covariance / np.sqrt(variances)).clip(-1, 1)
    return n_days, np.where(
        (n_days >= MIN_SHARED_DAYS) & (rank_variances > 0), r, np.nan
    )
