"""Irradiance ingestion, aggregation and comparison with production."""

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import comparison, energy, irradiance, overview
from sunledger.plans.ingest import load_irradiance
from sunledger.queries.common import Fleet
from sunledger.session import run_concurrently
from sunledger.sources.folders import materialize, new_work_path
from sunledger.sources.outputs import Outputs


def irradiance_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw hourly values of all usable irradiance files, including negative values."""
    lines = Fleet(spark, data_dir).irradiance_lines()
    return irradiance.parse_samples(
        lines, materialize(irradiance.detect_file_formats(lines))
    )


def irradiance_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the irradiance files into a table of hourly samples with their energy."""
    outputs = Outputs(spark, new_work_path(spark, "irradiance"))
    samples = load_irradiance(Fleet(spark, data_dir).irradiance_lines(), outputs)
    return outputs.write("irradiance_samples", samples)


def irradiance_file_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report each irradiance file's format and suspect samples; ``strict`` raises if unusable."""
    report = irradiance.validate_files(Fleet(spark, data_dir).irradiance_lines())
    if strict:
        irradiance.require_usable(report)
    return report


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's coordinates and sites, with its irradiance date range and total."""
    fleet = Fleet(spark, data_dir)
    return irradiance.location_summary(fleet.irradiance_lines(), fleet.sites())


def annual_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total irradiance per location and year, in kWh/m²."""
    return irradiance.annual_irradiance(Fleet(spark, data_dir).samples())


def monthly_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total irradiance per location and month, in kWh/m²."""
    return irradiance.monthly_irradiance(Fleet(spark, data_dir).samples())


def annual_with_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join annual production and irradiance by location to separate weather from plant issues."""
    fleet = Fleet(spark, data_dir)
    energy_totals = energy.annual_energy(fleet.readings())
    irradiance_totals = annual_irradiance(spark, data_dir)
    return overview.annual_with_irradiance(
        energy_totals, irradiance_totals, fleet.sites()
    )


def monthly_energy_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly production for the comparison years: null if no data, zero if no output."""
    return comparison.monthly_production(Fleet(spark, data_dir).compared_readings())


def _compute_monthly_totals(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize monthly production and irradiance concurrently, computing each only once."""
    return run_concurrently(
        spark,
        lambda: materialize(monthly_energy_nullable(spark, data_dir)),
        lambda: materialize(monthly_irradiance(spark, data_dir)),
    )


def _compute_site_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparison.fit_site_regressions(
        *_compute_monthly_totals(spark, data_dir), Fleet(spark, data_dir).sites()
    )


def irradiance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plant's monthly production to its location's irradiance."""
    return comparison.irradiance_pairs(
        *_compute_monthly_totals(spark, data_dir), Fleet(spark, data_dir).sites()
    )


def common_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's measured months within its location's irradiance record."""
    return comparison.common_months(
        *_compute_monthly_totals(spark, data_dir), Fleet(spark, data_dir).sites()
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in each plant's local irradiance record that lack production data."""
    return comparison.missing_months(_compute_site_fits(spark, data_dir))


def year_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a year-over-year table of monthly values for all plants and locations."""
    return comparison.year_overlay(
        comparison.monthly_series(*_compute_monthly_totals(spark, data_dir))
    )


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each calendar month across years for every plant and location."""
    return comparison.monthly_climatology(
        comparison.monthly_series(*_compute_monthly_totals(spark, data_dir))
    )


def irradiance_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each plant's monthly production on irradiance and report the variance explained."""
    return comparison.irradiance_regression(_compute_site_fits(spark, data_dir))


def regression_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plant's predicted monthly production across its observed irradiance range."""
    return comparison.regression_line(_compute_site_fits(spark, data_dir))
