"""Fleet-wide aggregates by year, installation, location and time of day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sunledger.conventions import OUTAGE_SLOTS
from sunledger.operators import batteries, installations, overview, sketches
from sunledger.operators import fleet as across
from sunledger.operators.completeness import significant_gaps
from sunledger.queries.common import TODAY, Fleet
from sunledger.session import run_concurrently
from sunledger.sources.folders import materialize


def _compute_annual_totals_and_gaps(fleet: Fleet) -> list[DataFrame]:
    return run_concurrently(
        fleet.spark,
        lambda: materialize(fleet.yearly_totals()),
        lambda: materialize(significant_gaps(fleet.gap_runs(OUTAGE_SLOTS))),
    )


def year_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years covered by the catalogued series of each kind."""
    return overview.year_axis(Fleet(spark, data_dir).yearly_totals())


def annual_site_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual energy per catalogued series, zero-filled across all years of its kind."""
    return overview.annual_site_grid(
        materialize(Fleet(spark, data_dir).yearly_totals())
    )


def annual_quality_flags(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the annual grid with flags for outage years and the current year."""
    annual, gaps = _compute_annual_totals_and_gaps(Fleet(spark, data_dir))
    return overview.annual_quality_flags(overview.annual_site_grid(annual), gaps, today)


def annual_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual grid with offsets that stack each year's sites in display order."""
    return overview.with_stack_offsets(
        annual_site_grid(spark, data_dir), Fleet(spark, data_dir).sites()
    )


def annual_overview(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return annual site energy stacked per kind, flagging outages and the current year."""
    fleet = Fleet(spark, data_dir)
    return overview.annual_overview(
        *_compute_annual_totals_and_gaps(fleet), fleet.sites(), today
    )


def annual_totals(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return total fleet energy per kind and year."""
    return overview.annual_totals(Fleet(spark, data_dir).yearly_totals(), today)


def self_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much production is consumed on site, per building and month."""
    return installations.self_consumption(*Fleet(spark, data_dir).paired_meters())


def battery_sizing(
    spark: SparkSession,
    data_dir: str,
    choices: batteries.BatteryConfig = batteries.BatteryConfig(),
) -> DataFrame:
    """Simulate stored surplus and earnings for several battery sizes, per building and year."""
    return batteries.simulate_battery_sizes(
        *Fleet(spark, data_dir).paired_meters(), choices
    )


def installation_revenue(
    spark: SparkSession,
    data_dir: str,
    tariff: installations.Tariff = installations.Tariff(),
) -> DataFrame:
    """Compute each installation's annual revenue and how much of its cost is recovered."""
    fleet = Fleet(spark, data_dir)
    packs = installations.filter_referenced_series(fleet.packs(), fleet.installations())
    return installations.installation_revenue(packs, fleet.installations(), tariff)


def installation_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each installation's measured annual production with its fact sheet."""
    fleet = Fleet(spark, data_dir)
    return installations.installation_yield(fleet.readings(), fleet.installations())


def performance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each installation's monthly output relative to its peak power and irradiance."""
    fleet = Fleet(spark, data_dir)
    return installations.performance_ratio(fleet.site_days(), fleet.installations())


def portfolio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up measured energy by site, installation and portfolio, counting shared meters once."""
    fleet = Fleet(spark, data_dir)
    return installations.portfolio_rollup(fleet.readings(), fleet.installations())


def fleet_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all meters into one 15-minute power curve per kind."""
    return across.fleet_load_curve(Fleet(spark, data_dir).readings())


def fleet_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected and reporting meters per day."""
    return across.fleet_daily_coverage(Fleet(spark, data_dir).presence())


def outage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping outages per location to distinguish shared from single-meter failures."""
    fleet = Fleet(spark, data_dir)
    return across.outage_incidents(
        materialize(fleet.gap_runs(OUTAGE_SLOTS)), fleet.sites()
    )


def coverage_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct meter and reading counts in the raw deliveries, by period."""
    return sketches.coverage_counts(Fleet(spark, data_dir).valid_rows())


def power_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate upper power quantiles per series, per location and fleet-wide."""
    fleet = Fleet(spark, data_dir)
    return sketches.power_quantiles(fleet.readings(), fleet.sites())


def fleet_profile_bands_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantile bands of meter power across the fleet, by season and slot."""
    return sketches.fleet_profile_bands(Fleet(spark, data_dir).readings())
