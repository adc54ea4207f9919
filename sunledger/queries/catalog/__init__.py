"""Queries over the manually maintained site catalog and installation fact sheets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sunledger.conventions import PRODUCTION
from sunledger.operators import catalog, grouping
from sunledger.queries.common import TODAY, Fleet


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sites for each series kind, in display order."""
    return catalog.series_catalog(Fleet(spark, data_dir).sites())


def sites_by_kind(
    spark: SparkSession, data_dir: str, kind: str = PRODUCTION
) -> DataFrame:
    """Return the sites that have a series of the given kind (solar plants by default)."""
    return catalog.sites_by_kind(Fleet(spark, data_dir).sites(), kind)


def site_timeline(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each solar plant's start date and number of days online."""
    return catalog.site_timeline(Fleet(spark, data_dir).sites(), today)


def series_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each site and kind has data to display or needs a placeholder."""
    fleet = Fleet(spark, data_dir)
    return catalog.series_availability(fleet.sites(), fleet.valid_rows())


def installation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each installation's buildings to their meter series."""
    fleet = Fleet(spark, data_dir)
    return catalog.installation_series(fleet.installations(), fleet.sites())


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fact sheets into portfolio-level totals."""
    return catalog.portfolio_totals(Fleet(spark, data_dir).installations())


def site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group site ids into physical sites based on shared names, files and installations."""
    fleet = Fleet(spark, data_dir)
    return grouping.assign_site_groups(fleet.sites(), fleet.installations())
