"""Pack three hours of readings into each row to reduce shuffle cost.

Grouping by timestamp barely reduces the row count and scatters each day across all partitions.
With packing, keys are hashed, shuffled and sorted once per twelve readings, and adjacent readings
stay co-located, so the next aggregation can combine them before its own shuffle. A pack is a
regular fixed-width aggregate, so any number of duplicates of a timestamp are combined map-side.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    when,
    year,
)
from pyspark.sql.types import ArrayType

from sunledger.conventions import SERIES_KEYS, SLOT_MINUTES, SLOTS_PER_HOUR
from sunledger.functions import clock
from sunledger.functions.arrays import aggregate_by_index
from sunledger.session import repartition_into_small_tasks

PACK_SLOTS = 3 * SLOTS_PER_HOUR


def pack_rows(
    df: DataFrame, keys: list[str], *totals: Column, **aggregates: str
) -> DataFrame:
    """Aggregate to one row per key and pack, with an array column for each named SQL aggregate.

    ``ts`` is the pack's first slot, and element ``i`` aggregates the rows exactly ``i`` slots after
    it. Timestamps not aligned to the quarter hour go into separate packs, and no pack spans
    midnight. ``totals`` are aggregated over the whole pack.
    """
    ts = col("ts")
    slot_offset = clock.slot_of_day("ts") % PACK_SLOTS
    indexed = df.withColumns(
        {"place": slot_offset, "on_grid": ts == clock.floor_timestamp(ts, SLOT_MINUTES)}
    )
    pack_start = when(
        col("on_grid"), clock.floor_timestamp(ts, PACK_SLOTS * SLOT_MINUTES)
    )
    pack_start = pack_start.otherwise(ts - clock.slots(col("place")))
    return _aggregate_into_packs(indexed, keys, "ts", pack_start, aggregates, *totals)


def merge_packs(packs: DataFrame, keys: list[str], **aggregates: str) -> DataFrame:
    """Merge packs element-wise, equivalent to :func:`pack_rows` on their unpacked rows."""
    array_cols = _get_array_columns(packs)
    column_pattern = re.compile(rf"\b({'|'.join(array_cols)})\b")

    def aggregate_elementwise(sql: str) -> Column:
        filtered_sql = f"{sql} FILTER (WHERE {array_cols[0]} IS NOT NULL)"
        elements = (
            column_pattern.sub(rf"\1[{index}]", filtered_sql)
            for index in range(PACK_SLOTS)
        )
        return expr(f"array({', '.join(elements)})")

    agg_exprs = (
        aggregate_elementwise(sql).alias(name) for name, sql in aggregates.items()
    )
    return packs.groupBy(*keys, "ts").agg(*agg_exprs)


def ensure_packed(readings: DataFrame) -> DataFrame:
    """Pack cleaned readings, or return them unchanged if they are already packed."""
    is_packed = isinstance(readings.schema["kwh"].dataType, ArrayType)
    return readings if is_packed else pack_rows(readings, SERIES_KEYS, kwh="max(kwh)")


def partition_by_series_year(packs: DataFrame) -> DataFrame:
    """Cluster packs by series and year so the written data benefits from partial aggregation."""
    return repartition_into_small_tasks(
        packs, *SERIES_KEYS, year("ts")
    ).sortWithinPartitions(*SERIES_KEYS, "ts")


def unpack_rows(packs: DataFrame) -> DataFrame:
    """Explode packs to one row per timestamp where the first array column is non-null.

    Input without array columns is returned unchanged.
    """
    return _explode_packs(packs, "ts", clock.slots(1))


def aggregate_by_slot(df: DataFrame, keys: list[str], **aggregates: str) -> DataFrame:
    """Aggregate by ``keys`` and the numeric ``slot`` column, packing rows for the shuffle.

    The first named SQL aggregate must be null if and only if a slot has no rows.
    """
    indexed = df.withColumn("place", (col("slot") % PACK_SLOTS).cast("int"))
    packs = _aggregate_into_packs(
        indexed, keys, "slot", col("slot") - col("place"), aggregates
    )
    return _explode_packs(packs, "slot", lit(1))


def _aggregate_into_packs(
    indexed: DataFrame,
    keys: list[str],
    time_col: str,
    pack_start: Column,
    aggregates: dict[str, str],
    *totals: Column,
) -> DataFrame:
    array_aggs = (
        aggregate_by_index(sql, "place", PACK_SLOTS).alias(name)
        for name, sql in aggregates.items()
    )
    return (
        indexed.withColumn(time_col, pack_start)
        .groupBy(*keys, time_col)
        .agg(*array_aggs, *totals)
    )


def _get_array_columns(packs: DataFrame) -> list[str]:
    return [
        field.name for field in packs.schema if isinstance(field.dataType, ArrayType)
    ]


def _explode_packs(packs: DataFrame, time_col: str, step: Column) -> DataFrame:
    array_cols = _get_array_columns(packs)
    if not array_cols:
        return packs
    # sequence() uses integer arithmetic, whereas timestamp addition needs calendar conversions.
    n_steps = greatest(size(array_cols[0]) - 1, lit(0))
    times = sequence(time_col, col(time_col) + step * n_steps, step)
    exprs = {
        time_col: col("place_time"),
        **{name: get(name, "place") for name in array_cols},
    }
    return (
        packs.select("*", posexplode_outer(times).alias("place", "place_time"))
        .filter(exprs[array_cols[0]].isNotNull())
        .select(
            *(
                exprs[name].alias(name) if name in exprs else name
                for name in packs.columns
            )
        )
    )
