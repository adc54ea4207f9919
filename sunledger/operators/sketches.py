"""Approximate counts and quantiles using sketches, whose size is independent of the group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from sunledger.conventions import SERIES_KEYS, SLOTS_PER_HOUR
from sunledger.functions import clock
from sunledger.operators.packing import aggregate_by_slot

# 2^15 registers give a standard error of 0.6 % on a distinct count.
HLL_BITS = 15
# Both quantile sketches are sized for a rank error of about 0.2 %.
KLL_SIZE = 2000
PERCENTILE_ACCURACY = 500


def _power_kw() -> Column:
    return col("kwh") * SLOTS_PER_HOUR


def _named_quantiles(percentiles: tuple[int, ...]) -> list[Column]:
    return [
        col("quantiles")[i].alias(f"p{percentile}_kw")
        for i, percentile in enumerate(percentiles)
    ]


def coverage_counts(df: DataFrame) -> DataFrame:
    """Estimate the distinct sites and readings in valid deliveries, per month, per year and overall.

    HLL sketches are built once per month and then merged for the longer periods.
    """
    monthly_sketches = df.groupBy("kind", clock.month_of("ts").alias("month")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("site_id"), HLL_BITS).alias("sites"),
        hll_sketch_agg(xxhash64("site_id", "ts"), HLL_BITS).alias("readings"),
    )
    periods = array(clock.month_label("month"), clock.year_label("month"), lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("kind", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sites")).alias("approx_sites"),
            hll_sketch_estimate(hll_union_agg("readings")).alias("approx_readings"),
        )
    )


def power_quantiles(
    readings: DataFrame, sites: DataFrame, percentiles: tuple[int, ...] = (50, 90, 98)
) -> DataFrame:
    """Estimate quantiles of positive power per site, per location and for the fleet.

    KLL sketches are built once per series, and only the sketches are joined to the catalog.
    """
    entity_by_level = create_map(
        *(lit("site"), col("site_id")),
        *(lit("location"), col("location_id")),
        *(lit("fleet"), lit("all")),
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("sketch", KLL_SIZE), ranks
    )
    return (
        readings.filter(col("kwh") > 0)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double(_power_kw(), KLL_SIZE).alias("sketch"),
        )
        .join(sites.select("site_id", "location_id"), "site_id", "left")
        .select(
            "kind", "n", "sketch", explode(entity_by_level).alias("level", "entity_id")
        )
        .filter(col("entity_id").isNotNull())
        .groupBy("level", "entity_id", "kind")
        .agg(F.sum("n").alias("n_values"), quantiles.alias("quantiles"))
        .select(
            "level", "entity_id", "kind", "n_values", *_named_quantiles(percentiles)
        )
    )


def fleet_profile_bands(
    readings: DataFrame, percentiles: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Estimate power quantiles across all meters, per kind, season and 15-minute slot of the day."""
    ranks = ", ".join(str(percentile / 100) for percentile in percentiles)
    power_df = readings.withColumns(
        {
            "season": clock.season_of("ts"),
            "slot": clock.slot_of_day("ts"),
            "kw": _power_kw(),
        }
    )
    quantiles = f"percentile_approx(kw, array({ranks}), {PERCENTILE_ACCURACY})"
    bands = aggregate_by_slot(
        power_df, ["kind", "season"], quantiles=quantiles, n_values="count(*)"
    )
    return bands.select(
        "kind", "season", "slot", "n_values", *_named_quantiles(percentiles)
    )
