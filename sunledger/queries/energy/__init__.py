"""Energy totals and daily profiles per series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sunledger.operators import energy, profiles
from sunledger.queries.common import TODAY, Fleet
from sunledger.sources.folders import new_work_path
from sunledger.sources.outputs import Outputs


def monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MWh per series and month, with outage months zero-filled."""
    return energy.monthly_energy(Fleet(spark, data_dir).readings())


def annual_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MWh per series and year, with outage years zero-filled."""
    return energy.annual_energy(Fleet(spark, data_dir).readings())


def monthly_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly energy across years: zero if empty, null outside the series' date range."""
    return energy.monthly_by_year(monthly_energy(spark, data_dir))


def rolling_annual_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' trailing 12-month energy, which removes seasonality."""
    return energy.rolling_annual_energy(
        energy.monthly_totals(Fleet(spark, data_dir).readings())
    )


def year_to_date_energy(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return year-to-date energy for every year, making the current year comparable."""
    return energy.year_to_date_energy(Fleet(spark, data_dir).readings(), today)


def peak_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest daily power peaks per series and year."""
    return energy.peak_power(Fleet(spark, data_dir).packs())


def typical_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean power per series and 15-minute slot of the day, by season."""
    return profiles.typical_day(Fleet(spark, data_dir).readings())


def heatmap_year(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Select each series' heatmap year, export the result as JSON and read it back."""
    years = profiles.heatmap_year(annual_energy(spark, data_dir), today)
    return Outputs(spark, new_work_path(spark, "export")).write("heatmap_year", years)


def heatmap(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return mean kWh per hour and day for each series' latest past year with energy."""
    return profiles.heatmap(Fleet(spark, data_dir).readings(), today)


def heatmap_scale(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each heatmap's colour scale upper bound and whether it has empty cells."""
    return profiles.heatmap_scale(heatmap(spark, data_dir, today))
