"""Compare production with irradiance, reading directly from the raw files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunledger.charts.comparison import draw_comparison_charts
from sunledger.conventions import COMPARISON_YEARS, PRODUCTION
from sunledger.operators import comparison, irradiance
from sunledger.operators.cleaning import filter_by_kind
from sunledger.operators.packing import unpack_rows
from sunledger.plans import ingest
from sunledger.plans.stages import RunReport, run_stages
from sunledger.session import run_concurrently, small_tasks, task_count
from sunledger.sources.inputs import Inputs
from sunledger.sources.outputs import Outputs


def run_comparison(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    years: tuple[int, int] = COMPARISON_YEARS,
    *,
    strict: bool = False,
    images: bool = True,
) -> RunReport:
    """Run the ``months``, ``tables`` and ``images`` stages. No readings store is required.

    Invalid irradiance files and plants without an export are reported and skipped. With
    ``strict``, an invalid irradiance file fails the run.
    """
    inputs = Inputs(spark, input_folder)
    tables = comparison_tables(spark, output_folder)
    stages = {
        "months": lambda: run_concurrently(
            spark,
            partial(_write_irradiance, inputs, tables, strict),
            partial(_write_production, inputs, tables, years),
        ),
        "tables": lambda: _write_comparisons(inputs.sites(), tables),
    }
    if images:
        stages["images"] = lambda: tables.write(
            "images",
            draw_comparison_charts(tables, inputs.sites(), f"{output_folder}/images"),
        )
    return run_stages(spark, tables.folder, stages)


def comparison_tables(spark: SparkSession, output_folder: str) -> Outputs:
    """Return the output tables of :func:`run_comparison`."""
    return Outputs(spark, f"{output_folder}/comparison")


def _write_irradiance(inputs: Inputs, tables: Outputs, strict: bool) -> None:
    lines = inputs.irradiance_lines()
    with small_tasks(inputs.spark, task_count(lines)):
        samples = ingest.load_irradiance(lines, tables, strict)
        tables.write("monthly_irradiance", irradiance.monthly_irradiance(samples))


def _write_production(inputs: Inputs, tables: Outputs, years: tuple[int, int]) -> None:
    exports = inputs.exports()
    sources = filter_by_kind(ingest.find_sources(inputs.sites(), exports), PRODUCTION)
    load_result = ingest.parse_sources(sources, exports)
    with small_tasks(inputs.spark, task_count(load_result.packs)):
        written_tables = tables.write_all(
            production_sources=lambda: load_result.report,
            monthly_production=lambda: comparison.monthly_production(
                unpack_rows(load_result.packs), years
            ),
        )
    ingest.log_status_warnings(
        written_tables["production_sources"], "loaded", "production series"
    )


def _write_comparisons(sites: DataFrame, tables: Outputs) -> None:
    production_df = tables.read("monthly_production")
    irradiance_df = tables.read("monthly_irradiance")
    series = comparison.monthly_series(production_df, irradiance_df)
    fits = tables.write(
        "fits", comparison.fit_site_regressions(production_df, irradiance_df, sites)
    )
    derived_tables = {
        "missing_months": comparison.missing_months(fits),
        "regression_line": comparison.regression_line(fits),
        "irradiance_pairs": comparison.irradiance_pairs(
            production_df, irradiance_df, sites
        ),
        "monthly_climatology": comparison.monthly_climatology(series),
        "year_overlay": comparison.year_overlay(series),
    }
    run_concurrently(
        tables.spark, *(partial(tables.write, *item) for item in derived_tables.items())
    )
