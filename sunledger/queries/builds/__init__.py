"""End-to-end builds that write to a new folder and return a summary of their output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, year

from sunledger.conventions import PRODUCTION, SERIES_KEYS, Seasons
from sunledger.operators.catalog import get_catalogued_series
from sunledger.operators.cleaning import clean_packs
from sunledger.operators.profiles import unpivot_seasons
from sunledger.plans import build, comparison
from sunledger.plans.aggregates import summarize_aggregates, write_aggregates
from sunledger.plans.chart_tables import write_chart_tables
from sunledger.plans.corrections import correct_swapped_files
from sunledger.plans.health import write_health_report
from sunledger.queries.common import TODAY, Fleet
from sunledger.sources.archive import restore_inputs
from sunledger.sources.folders import new_work_path

EARLIER_BUILD_DATE = date(2024, 1, 1)

CUSTOM_SEASONS = {
    "heating": (10, 11, 12, 1, 2, 3),
    "Plein été": (5, 6, 7, 8),
    "holidays": (7, 8, 12),
}
PLANT_COLOUR, OTHER_COLOUR = "#1f6f8b", "#c8553d"


def _build_with_aggregates(fleet: Fleet, today: date) -> build.BuildFolder:
    """Create a build folder, store the typed deliveries and write their aggregates."""
    output = build.BuildFolder(fleet.spark, new_work_path(fleet.spark, "build"))
    output.store.overwrite(fleet.packs())
    write_aggregates(output.store.read(), fleet, output.aggregates, today)
    return output


def _build_with_charts(fleet: Fleet, today: date) -> build.BuildFolder:
    output = _build_with_aggregates(fleet, today)
    write_chart_tables(output.aggregates, fleet.sites(), output.charts, today)
    return output


def aggregate_build(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Store the deliveries, write all aggregates and return one status row per series."""
    return summarize_aggregates(
        _build_with_aggregates(Fleet(spark, data_dir), today).aggregates
    )


def chart_tables_build(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Write every chart's data table and list the charts with their placeholders."""
    return _build_with_charts(Fleet(spark, data_dir), today).charts.read("chart_list")


def chart_images(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Render every chart or its placeholder as an SVG file and list the files."""
    fleet = Fleet(spark, data_dir)
    return build.draw_images(fleet, _build_with_charts(fleet, today), today)


def full_build(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Restore the raw files, run the build up to the chart tables, and return its overview."""
    work_dir = new_work_path(spark, "build")
    inputs = restore_inputs(Fleet(spark, data_dir), f"{work_dir}/input")
    output = build.BuildFolder(spark, f"{work_dir}/output")
    build.run_build(
        spark, inputs.folder, output.folder, today, images=False
    ).raise_on_failure()
    return output.overview(inputs.sites())


def refresh_build(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    earlier: date = EARLIER_BUILD_DATE,
) -> DataFrame:
    """Build as of ``earlier``, refresh with all deliveries and return each table's row count."""
    fleet = Fleet(spark, data_dir)
    output = build.BuildFolder(spark, new_work_path(spark, "build"))
    for as_of, deliveries in (
        (earlier, fleet.batches(earlier)[0]),
        (today, fleet.deliveries()),
    ):
        output.store.overwrite(clean_packs(deliveries))
        report = build.run_build(
            spark, fleet.folder, output.folder, as_of, refresh=True, images=False
        )
        report.raise_on_failure()
    return output.table_sizes()


def settings_rebuild(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    seasons: Seasons = CUSTOM_SEASONS,
) -> DataFrame:
    """Build, rebuild with custom seasons and colours, and return the typical-day profiles."""
    fleet = Fleet(spark, data_dir)
    output = _build_with_charts(fleet, today)
    colour = when(col(f"files.{PRODUCTION}").isNotNull(), PLANT_COLOUR).otherwise(
        OTHER_COLOUR
    )
    settings = build.BuildSettings(
        seasons, fleet.sites().select("site_id", colour.alias("colour"))
    )
    build.run_build(
        spark, fleet.folder, output.folder, today, settings, refresh=True, images=False
    ).raise_on_failure()
    colours = (
        output.charts.read("annual_overview")
        .select("site_id", "site_colour")
        .distinct()
    )
    curves = unpivot_seasons(output.charts.read("typical_day")).join(colours, "site_id")
    return curves.select(*SERIES_KEYS, "season", "slot", "kw", "site_colour")


def store_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports if needed and report each series' badge, gaps, energy and faults."""
    output = build.BuildFolder(spark, data_dir)
    if not output.reports.has("ingest_report"):
        work_dir = new_work_path(spark, "health")
        inputs = restore_inputs(
            Fleet(spark, data_dir), f"{work_dir}/input", irradiance=False
        )
        output = build.BuildFolder(spark, f"{work_dir}/output")
        build.ingest_exports(inputs, output)
    return write_health_report(output)


def build_restart(
    spark: SparkSession, data_dir: str, stops: tuple[str, ...] = (PRODUCTION, "annual")
) -> DataFrame:
    """Build monthly and annual totals, stopping before each stage in ``stops`` and resuming."""
    work_dir = new_work_path(spark, "build")
    inputs = restore_inputs(
        Fleet(spark, data_dir), f"{work_dir}/input", irradiance=False
    )
    output = build.BuildFolder(spark, f"{work_dir}/output")
    for stage in stops:
        build.build_totals(spark, inputs.folder, output.folder, stop_before=stage)
    build.build_totals(spark, inputs.folder, output.folder).raise_on_failure()

    monthly = output.aggregates.read("monthly_totals").withColumn(
        "year", year("month_start")
    )
    annual = output.aggregates.read("annual_energy").withColumnRenamed(
        "mwh", "year_mwh"
    )
    return monthly.join(annual, [*SERIES_KEYS, "year"]).drop("year")


def swapped_files_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the exports, correct sites whose two files are swapped and return annual totals."""
    fleet = Fleet(spark, data_dir)
    output = build.BuildFolder(spark, new_work_path(spark, "build"))
    build.ingest_exports(fleet, output)
    series = get_catalogued_series(correct_swapped_files(fleet, output))
    annual = output.aggregates.read("annual_energy").join(series, SERIES_KEYS)
    return annual.select(*SERIES_KEYS, "year", "file_id", "swapped", "mwh")


def irradiance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the raw files, run the irradiance comparison and return each plant's regression."""
    work_dir = new_work_path(spark, "comparison")
    inputs = restore_inputs(Fleet(spark, data_dir), f"{work_dir}/input")
    comparison.run_comparison(
        spark, inputs.folder, work_dir, images=False
    ).raise_on_failure()
    coverage_cols = ["n_months", "n_excluded", "total_mwh", "n_missing", "n_pairs"]
    fits = comparison.comparison_tables(spark, work_dir).read("fits")
    return fits.select("site_id", *coverage_cols, "slope", "intercept", "r2")


def comparison_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each plant's four production vs. irradiance figures and list the SVG files."""
    work_dir = new_work_path(spark, "comparison")
    comparison.run_comparison(
        spark, Fleet(spark, data_dir).folder, work_dir
    ).raise_on_failure()
    return comparison.comparison_tables(spark, work_dir).read("images")
