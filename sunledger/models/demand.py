"""Estimate a building's unmetered demand.

When there is a surplus, demand equals production minus injection. Otherwise the building consumed
at least its entire production, so the reading is only a lower bound. Dropping these readings or
treating them as exact would both underestimate demand, so the Kaplan-Meier estimator is used to
handle them as right-censored observations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    lag,
    lit,
    product,
    weekday,
    when,
)

from sunledger.conventions import INJECTION, PRODUCTION, SLOTS_PER_HOUR
from sunledger.operators.installations import (
    BUILDING_KEYS,
    METER_PAIR_KEYS,
    get_paired_readings,
)

# Values that are equal after rounding to this many decimals are treated as ties.
KW_DECIMALS = 6

_DEMAND_KEYS = [*METER_PAIR_KEYS, "day_type", "hour"]


def estimate_building_demand(
    readings: DataFrame, metered_buildings: DataFrame
) -> DataFrame:
    """Return ``n_exact, n_censored, demand_kw`` per building, ``day_type`` and daytime ``hour``.

    Demand is the area under the survival curve, up to the largest observed value. Readings with no
    production, or with injection above production, are uninformative and excluded. Ties are
    aggregated before the shuffle, and each window partition sorts only one hour of the day.
    """
    injection = col(INJECTION)
    production = col(PRODUCTION)
    value_counts = (
        get_paired_readings(readings, metered_buildings)
        .filter((production > 0) & (injection <= production))
        .groupBy(
            *METER_PAIR_KEYS,
            when(weekday("ts") < 5, "weekday").otherwise("weekend").alias("day_type"),
            hour("ts").alias("hour"),
            F.round(SLOTS_PER_HOUR * (production - injection), KW_DECIMALS).alias("kw"),
        )
        .agg(count_if(injection > 0).alias("n_exact"), count("*").alias("n"))
    )
    group_window = Window.partitionBy(*_DEMAND_KEYS)
    ordered_window = group_window.orderBy("kw")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    at_risk = F.sum("n").over(group_window) - F.sum("n").over(ordered_window) + col("n")
    survival = coalesce(product("surviving").over(preceding_window), lit(1.0))
    demand = (
        value_counts.withColumn("surviving", 1 - col("n_exact") / at_risk)
        .withColumn(
            "area", survival * (col("kw") - lag("kw", default=0.0).over(ordered_window))
        )
        .groupBy(*_DEMAND_KEYS)
        .agg(
            F.sum("n_exact").alias("n_exact"),
            F.sum(col("n") - col("n_exact")).alias("n_censored"),
            F.sum("area").alias("demand_kw"),
        )
    )
    return metered_buildings.join(demand, METER_PAIR_KEYS).select(
        *BUILDING_KEYS, *demand.drop(*METER_PAIR_KEYS).columns
    )
