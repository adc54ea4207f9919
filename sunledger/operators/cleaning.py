"""Validate and deduplicate deliveries into one reading per series and timestamp."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofyear, expr, hour, lit, month

from sunledger.conventions import COMPARISON_YEARS, SERIES_KEYS
from sunledger.functions import clock
from sunledger.functions.numbers import is_finite
from sunledger.operators.packing import merge_packs, pack_rows, unpack_rows
from sunledger.session import repartition_into_small_tasks

CALENDAR_SCHEMA = (
    "year int, month int, day_of_year int, hour int, slot int, season string"
)

_FIRST_ROW_AGGREGATES = {
    "kwh": "min_by(kwh, reading_id)",
    "reading_id": "min(reading_id)",
}


def _is_valid() -> Column:
    return col("ts").isNotNull() & col("kwh").isNotNull() & is_finite("kwh")


def filter_valid(deliveries: DataFrame) -> DataFrame:
    """Keep rows with a timestamp and a finite value, including zero, negative and off-grid ones."""
    return deliveries.filter(_is_valid())


def filter_invalid(deliveries: DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_valid` drops."""
    return deliveries.filter(~_is_valid())


def deduplicate_keep_first(deliveries: DataFrame, **extra_aggs: str) -> DataFrame:
    """Keep the first row per series and timestamp.

    Returns packs of ``kwh``, ``reading_id`` and any extra aggregates.
    """
    return pack_rows(deliveries, SERIES_KEYS, **_FIRST_ROW_AGGREGATES, **extra_aggs)


def deduplicate_keep_latest(deliveries: DataFrame, **extra_aggs: str) -> DataFrame:
    """Pack the first row of each timestamp's latest delivery, so revisions replace older values.

    Each delivery is packed separately and the packs are then merged. Extra aggregates are applied
    in both steps, so each must be the ``min``, ``max`` or ``sum`` of the column with the same name.
    """
    delivery_packs = pack_rows(
        deliveries, [*SERIES_KEYS, "received_at"], **_FIRST_ROW_AGGREGATES, **extra_aggs
    )
    repartitioned = repartition_into_small_tasks(delivery_packs, *SERIES_KEYS, "ts")
    latest_aggs = {
        name: f"max_by({name}, received_at)" for name in _FIRST_ROW_AGGREGATES
    }
    return merge_packs(
        repartitioned,
        SERIES_KEYS,
        **latest_aggs,
        received_at="max(received_at)",
        **extra_aggs,
    )


def clean_packs(deliveries: DataFrame) -> DataFrame:
    """Return the result of :func:`clean_readings` in packed form, which is cheapest to write."""
    return deduplicate_keep_first(filter_valid(deliveries)).drop("reading_id")


def clean_readings(deliveries: DataFrame) -> DataFrame:
    """Return the valid, deduplicated readings used by all analyses: ``site_id, kind, ts, kwh``.

    Invalid rows are dropped before deduplication, so they never displace a valid row. For the hour
    repeated at the autumn DST transition, the first occurrence is kept.
    """
    return unpack_rows(clean_packs(deliveries))


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    """Keep the rows of the given series kind."""
    return df.filter(col("kind") == kind)


def filter_by_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Keep the rows whose site is in the catalog."""
    return df.join(sites.select("site_id"), "site_id", "left_semi")


def split_by_boundaries(
    df: DataFrame, value: Column, boundaries: Sequence
) -> list[DataFrame]:
    """Split rows into consecutive ranges of a non-null ``value``.

    ``boundaries`` must be ascending. Each one is the inclusive lower bound of a new range.
    """
    bound_conditions = [
        lit(True),
        *(value >= boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        df.filter(meets_lower & ~meets_upper)
        for meets_lower, meets_upper in pairwise(bound_conditions)
    ]


def filter_by_year_range(
    readings: DataFrame, years: tuple[int, int] = COMPARISON_YEARS
) -> DataFrame:
    """Keep the readings within the inclusive range of years.

    Filters on the ``year`` column when it is present, which enables partition pruning.
    """
    first_year, last_year = years
    if "year" in readings.columns:
        return readings.filter(col("year").between(first_year, last_year))
    start, end = (
        expr(f"TIMESTAMP_NTZ '{year:04d}-01-01'")
        for year in (first_year, last_year + 1)
    )
    return readings.filter((col("ts") >= start) & (col("ts") < end))


def calendar_features(readings: DataFrame) -> DataFrame:
    """Add any ``CALENDAR_SCHEMA`` columns that are missing from the readings."""
    features = {
        "year": F.year("ts"),
        "month": month("ts"),
        "day_of_year": dayofyear("ts"),
        "hour": hour("ts"),
        "slot": clock.slot_of_day("ts"),
        "season": clock.season_of("ts"),
    }
    return readings.withColumns(
        {name: features[name] for name in features if name not in readings.columns}
    )
