"""Models fitted to the readings: regression, forecasting, clustering and anomaly detection."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sunledger.conventions import PRODUCTION, SERIES_KEYS
from sunledger.models import (
    anomalies,
    clipping,
    clusters,
    demand,
    forecast,
    gross_production,
    series_kind,
    year_end,
)
from sunledger.operators.cleaning import clean_readings, filter_by_kind
from sunledger.plans.repair import repair_curves
from sunledger.queries.common import TODAY, Fleet
from sunledger.sources.folders import new_work_path
from sunledger.sources.outputs import Outputs


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-ahead hourly power forecasts over each series' full history."""
    return forecast.day_ahead_forecast(Fleet(spark, data_dir).readings())


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign daily meter profiles to six clusters and write each cluster's centroid and size."""
    clustering = clusters.cluster_daily_profiles(Fleet(spark, data_dir).readings())
    Outputs(spark, new_work_path(spark, "clusters")).write(
        "cluster_shapes", clustering.clusters
    )
    return clustering.days


def series_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each series as production or injection to validate its recorded kind."""
    return series_kind.classify_series_kind(Fleet(spark, data_dir).readings())


def gross_production_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily gross production from the surplus, training on buildings with both meters."""
    fleet = Fleet(spark, data_dir)
    return gross_production.estimate_gross_production(
        fleet.readings(), fleet.samples(), fleet.sites(), fleet.installations()
    )


def production_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all plant days by deviation from the output expected from irradiance and peers."""
    fleet = Fleet(spark, data_dir)
    return anomalies.production_anomalies(
        fleet.readings(), fleet.samples(), fleet.sites()
    )


def inverter_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a plant's output plateaued at its limit around noon and estimate the loss.

    The ``source`` column is ``meter`` for production meters and ``inverter`` for inverter logs.
    """
    fleet = Fleet(spark, data_dir)
    inverter_rows = fleet.optional_table("inverter_readings").withColumn(
        "kind", lit("inverter")
    )
    meter_rows = filter_by_kind(fleet.readings(), PRODUCTION).withColumn(
        "kind", lit("meter")
    )
    clipped_days = clipping.detect_clipped_days(
        meter_rows.unionByName(clean_readings(inverter_rows))
    )
    return clipped_days.select(
        col("kind").alias("source"), *clipped_days.drop("kind").columns
    )


def curve_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute faulty and missing slots and store every series as a gap-free curve."""
    fleet = Fleet(spark, data_dir)
    work_dir = new_work_path(spark, "repair")
    curves = repair_curves(fleet.packs(), fleet.samples(), fleet.sites(), work_dir)
    return curves.read().select(*SERIES_KEYS, "ts", "origin", "kwh", "test_kwh")


def year_end_forecast(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Forecast each series' year-end energy, with an 80% prediction interval and backtests."""
    return year_end.year_end_forecast(Fleet(spark, data_dir).readings(), today)


def building_demand_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each building's unmetered demand by hour of day, for weekdays and weekends."""
    return demand.estimate_building_demand(*Fleet(spark, data_dir).paired_meters())
