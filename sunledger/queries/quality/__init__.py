"""Completeness metrics and gap detection per series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunledger.conventions import OUTAGE_SLOTS, SERIES_KEYS
from sunledger.operators import completeness as quality
from sunledger.operators import (
    cleaning,
    energy,
    irradiance,
    latency,
    overview,
    profiles,
)
from sunledger.operators.catalog import get_catalogued_series, installation_series
from sunledger.queries.common import TODAY, Fleet
from sunledger.sources.folders import materialize, new_work_path
from sunledger.sources.outputs import Outputs


def _build_quality_report(fleet: Fleet) -> DataFrame:
    return quality.quality_report(materialize(fleet.presence()))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' reading count with the expected count on its 15-minute grid."""
    return quality.completeness(Fleet(spark, data_dir).presence())


def completeness_badge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every catalogued series as good, warn or bad by its share of missing data."""
    fleet = Fleet(spark, data_dir)
    series = get_catalogued_series(fleet.sites()).select(*SERIES_KEYS)
    return quality.completeness_badge(series, _build_quality_report(fleet))


def installation_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the badge, date range and outages of each building's series for installation pages."""
    fleet = Fleet(spark, data_dir)
    series = installation_series(fleet.installations(), fleet.sites()).drop("file_id")
    return quality.with_detailed_badge(series, _build_quality_report(fleet))


def completeness_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each series' completeness and nested outages as JSON and read the result back."""
    outputs = Outputs(spark, new_work_path(spark, "export"))
    return outputs.write(
        "completeness_json", _build_quality_report(Fleet(spark, data_dir))
    )


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of consecutive missing 15-minute slots."""
    return Fleet(spark, data_dir).gap_runs()


def significant_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each series' outages of two days or more, longest first."""
    return quality.significant_gaps(Fleet(spark, data_dir).gap_runs(OUTAGE_SLOTS))


def gap_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar years in which each series had an outage."""
    return overview.gap_years(significant_gaps(spark, data_dir))


def missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and missing 15-minute slot."""
    return quality.explode_missing_slots(gap_runs(spark, data_dir))


def gap_filled_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly measured energy and the energy imputed for gaps from typical-day profiles."""
    readings = Fleet(spark, data_dir).readings()
    return quality.gap_filled_energy(readings, missing_slots(spark, data_dir))


def series_summary(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return one status row per series with readings, catalogued or not, without running a build.

    Each location's irradiance record adds a row of kind ``irradiance`` with only its date range.
    """
    fleet = Fleet(spark, data_dir)
    monthly = materialize(energy.monthly_totals(fleet.readings()))
    heatmap_years = profiles.heatmap_year(energy.yearly_totals(monthly), today)
    meter_rows = overview.series_summary(
        monthly, heatmap_years, _build_quality_report(fleet)
    )
    spans = irradiance.record_spans(irradiance.monthly_irradiance(fleet.samples()))
    irradiance_rows = spans.drop("total_kwh_m2").withColumn("kind", lit("irradiance"))
    return meter_rows.unionByName(irradiance_rows, allowMissingColumns=True)


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival latency and revision counts of typed readings per location and month."""
    fleet = Fleet(spark, data_dir)
    return latency.delivery_latency(
        cleaning.filter_valid(fleet.table("meter_readings")), fleet.sites()
    )
