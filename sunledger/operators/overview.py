"""Annual fleet overview: energy stacked by site, fleet totals and comparison with irradiance."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    try_element_at,
    year,
)

from sunledger.conventions import PRODUCTION, SERIES_KEYS
from sunledger.functions.arrays import collect_map
from sunledger.functions.numbers import sum_of_mwh
from sunledger.operators.catalog import DISPLAY_ORDER, with_location
from sunledger.operators.cleaning import filter_by_kind
from sunledger.operators.ordering import with_exclusive_prefix_sum


def year_axis(annual: DataFrame) -> DataFrame:
    """Return the distinct years covered by at least one series, per kind."""
    return annual.select("kind", "year").distinct()


def annual_site_grid(annual: DataFrame) -> DataFrame:
    """Return each series' MWh for every year on its kind's axis, with 0 outside its date range."""
    years_by_kind = (
        year_axis(annual).groupBy("kind").agg(collect_list("year").alias("axis"))
    )
    mwh = coalesce(try_element_at("by_year", "year"), lit(0.0))
    return (
        annual.groupBy(*SERIES_KEYS)
        .agg(collect_map("year", "mwh").alias("by_year"))
        .join(years_by_kind, "kind")
        .withColumn("year", explode("axis"))
        .select(*SERIES_KEYS, "year", mwh.alias("mwh"))
    )


def gap_years(gaps: DataFrame) -> DataFrame:
    """Return the calendar years that overlap the date ranges of each series' gaps."""
    years = sequence(year("start_date"), year("end_date"))
    return gaps.select(*SERIES_KEYS, explode(years).alias("year")).distinct()


def annual_quality_flags(grid: DataFrame, gaps: DataFrame, today: date) -> DataFrame:
    """Flag years with positive energy that contain an outage or are still in progress."""
    affected_years = gap_years(gaps).withColumn("affected", lit(True))
    has_energy = col("mwh") > 0
    return grid.join(affected_years, [*SERIES_KEYS, "year"], "left").select(
        *grid.columns,
        (has_energy & col("affected").isNotNull()).alias("has_gap"),
        (has_energy & (col("year") == today.year)).alias("is_partial"),
    )


def with_stack_offsets(grid: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each site's bottom and top offsets in the yearly stacked chart, in display order."""
    joined = grid.join(sites.select(*DISPLAY_ORDER), "site_id")
    mwh = col("mwh")
    stacked = with_exclusive_prefix_sum(
        joined, "stack_bottom", mwh, ["kind", "year"], DISPLAY_ORDER
    )
    return stacked.drop("site_order").withColumn("stack_top", col("stack_bottom") + mwh)


def annual_overview(
    annual: DataFrame, gaps: DataFrame, sites: DataFrame, today: date
) -> DataFrame:
    """Build the annual grid with stack offsets and quality flags.

    Every site in ``annual`` must be present in the ``sites`` catalog.
    """
    flagged = annual_quality_flags(annual_site_grid(annual), gaps, today)
    return with_stack_offsets(flagged, sites).select(
        *SERIES_KEYS,
        "year",
        "mwh",
        "stack_bottom",
        "stack_top",
        "has_gap",
        "is_partial",
    )


def annual_totals(annual: DataFrame, today: date) -> DataFrame:
    """Aggregate each series' ``n_readings`` and ``mwh`` into fleet totals per kind and year."""
    return annual.groupBy("kind", "year").agg(
        sum_of_mwh("mwh").alias("total_mwh"),
        count_if(col("n_readings") > 0).alias("n_series"),
        (col("year") == today.year).alias("is_partial"),
    )


def annual_with_irradiance(
    annual: DataFrame, irradiance: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join each location's annual production to its annual irradiance, which is null if unknown."""
    has_irradiance = bool_or(col("kwh_m2").isNotNull()).over(
        Window.partitionBy("location_id")
    )
    return (
        with_location(filter_by_kind(annual, PRODUCTION), sites)
        .groupBy("location_id", "year")
        .agg(sum_of_mwh("mwh").alias("total_mwh"))
        .join(irradiance, ["location_id", "year"], "left")
        .withColumn("has_irradiance", has_irradiance)
    )


def series_summary(
    monthly: DataFrame, heatmap_years: DataFrame, report: DataFrame
) -> DataFrame:
    """Build one status row per series from its monthly energy, heatmap year and quality report."""
    series_stats = monthly.groupBy(*SERIES_KEYS).agg(
        F.min("month_start").alias("first_month"),
        F.max("month_start").alias("last_month"),
        count("*").alias("n_months"),
        sum_of_mwh("mwh").alias("total_mwh"),
    )
    quality = report.select(
        *SERIES_KEYS,
        (100 - col("pct_missing")).alias("pct_complete"),
        array_size("gaps").cast("bigint").alias("n_gaps"),
    )
    display_years = heatmap_years.withColumnRenamed("year", "heatmap_year")
    return series_stats.join(display_years, SERIES_KEYS).join(quality, SERIES_KEYS)
