"""End-to-end build pipeline: ingest raw files, aggregate the readings and render the charts."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sunledger.charts.fleet import draw_fleet_charts
from sunledger.conventions import KINDS, PRODUCTION, SEASONS, SERIES_KEYS, Seasons
from sunledger.operators import energy
from sunledger.operators.cleaning import filter_by_kind
from sunledger.plans import ingest
from sunledger.plans.aggregates import (
    PUBLISHED_AGGREGATES,
    invalidate_fingerprint,
    write_aggregates,
)
from sunledger.plans.chart_tables import DERIVED_TABLES, write_chart_tables
from sunledger.plans.stages import RunReport, run_stages
from sunledger.sources import folders
from sunledger.sources.inputs import Inputs
from sunledger.sources.outputs import Outputs
from sunledger.sources.store import open_readings_store


@dataclass(frozen=True)
class BuildSettings:
    """User-configurable options: the months of each season and ``site_id, colour`` overrides."""

    seasons: Seasons = field(default_factory=lambda: SEASONS)
    colours: DataFrame | None = None


class BuildFolder:
    """The layout of a build's output folder, with access to its store and tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = open_readings_store(spark, f"{folder}/readings")
        self.reports = Outputs(spark, f"{folder}/reports")
        self.aggregates = Outputs(spark, f"{folder}/aggregates")
        self.charts = Outputs(spark, f"{folder}/charts")
        self.health = Outputs(spark, f"{folder}/health")

    @property
    def image_folder(self) -> str:
        """The folder of the latest image version, which the ``images/current`` marker points to."""
        version = folders.read_marker(self.spark, f"{self.folder}/images/current")
        return f"{self.folder}/images/{version}"

    def input_folder(self) -> str:
        """Return the folder holding the last build's catalog, defaulting to the output folder."""
        return folders.read_marker(self.spark, f"{self.folder}/_input") or self.folder

    def note_input(self, inputs: Inputs) -> None:
        """Record the :meth:`input_folder` so that queries only need the output folder's path."""
        input_path = folders.qualify_path(self.spark, inputs.folder)
        folders.write_note(self.spark, f"{self.folder}/_input", input_path)

    def table_sizes(self) -> DataFrame:
        """Return the row count of each published aggregate and each derived chart table."""
        stages = (
            ("aggregates", self.aggregates, PUBLISHED_AGGREGATES),
            ("charts", self.charts, DERIVED_TABLES),
        )
        row_counts = [
            outputs.read(name).agg(lit(name), lit(stage), F.count("*"))
            for stage, outputs, table_names in stages
            for name in table_names
        ]
        return reduce(DataFrame.union, row_counts).toDF("table_name", "stage", "n_rows")

    def overview(self, sites: DataFrame) -> DataFrame:
        """Return the stored annual overview joined with per-kind totals and per-plant irradiance."""
        production_location = when(col("kind") == PRODUCTION, col("location_id"))
        totals = self.charts.read("annual_totals").select(
            "kind", "year", col("total_mwh").alias("kind_total_mwh")
        )
        return (
            self.charts.read("annual_overview")
            .join(totals, ["kind", "year"])
            .join(sites.select("site_id", "location_id"), "site_id")
            .withColumn("location_id", production_location)
            .join(
                self.aggregates.read("annual_irradiance"),
                ["location_id", "year"],
                "left",
            )
            .select(
                *SERIES_KEYS,
                "year",
                "mwh",
                "kind_total_mwh",
                "has_gap",
                "is_partial",
                "kwh_m2",
            )
        )


def run_build(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    today: date,
    settings: BuildSettings = BuildSettings(),
    *,
    refresh: bool = False,
    images: bool = True,
    resume: bool = False,
    stop_before: str | None = None,
) -> RunReport:
    """Run the ``ingest``, ``aggregates``, ``charts`` and ``images`` stages.

    A full build stops at the first failed stage. A ``refresh`` skips ingestion, so it neither reads
    exports nor modifies the store, and it continues past failed stages. See
    :func:`~sunledger.plans.stages.run_stages` for ``resume`` and ``stop_before``.
    """
    inputs = Inputs(spark, input_folder)
    built = BuildFolder(spark, output_folder)
    built.note_input(inputs)
    stages = {
        "ingest": lambda: ingest_exports(inputs, built),
        "aggregates": lambda: write_aggregates(
            built.store.read(), inputs, built.aggregates, today, settings.seasons
        ),
        **get_chart_stages(inputs, built, today, settings, images),
    }
    if refresh:
        del stages["ingest"]
    return run_stages(
        spark,
        output_folder,
        stages,
        resume=resume,
        keep_going=refresh,
        stop_before=stop_before,
    )


def get_chart_stages(
    inputs: Inputs,
    built: BuildFolder,
    today: date,
    settings: BuildSettings,
    images: bool,
) -> dict[str, Callable[[], object]]:
    """Return the stages downstream of the aggregates: ``charts`` and, if enabled, ``images``."""

    def write_charts() -> None:
        write_chart_tables(
            built.aggregates, inputs.sites(), built.charts, today, settings.colours
        )

    image_stages = (
        {"images": partial(draw_images, inputs, built, today)} if images else {}
    )
    return {"charts": write_charts, **image_stages}


def ingest_exports(inputs: Inputs, built: BuildFolder, kind: str | None = None) -> None:
    """Load all catalogued series, optionally filtered by kind, and write the ingest report."""
    exports = inputs.exports()
    sources = ingest.find_sources(inputs.sites(), exports)
    invalidate_fingerprint(built.aggregates)
    report = ingest.load_exports(
        filter_by_kind(sources, kind) if kind else sources, exports, built.store
    )
    report_name = f"ingest_report_{kind}" if kind else "ingest_report"
    ingest.log_status_warnings(
        built.reports.write(report_name, report), "loaded", "series"
    )


def draw_images(inputs: Inputs, built: BuildFolder, today: date) -> DataFrame:
    """Render every listed chart into a new version folder, write its manifest and publish it.

    Readers therefore see a complete set of current charts, with none left over from removed sites.
    """
    images_root = f"{built.folder}/images"
    versions = (f"edition-{number:04d}" for number in count(1))
    version = next(
        name
        for name in versions
        if not folders.exists(built.spark, f"{images_root}/{name}")
    )
    rendered_df = draw_fleet_charts(
        built.charts, inputs.sites(), f"{images_root}/{version}", today
    )
    manifest = built.reports.write("images", rendered_df)
    folders.write_note(built.spark, f"{images_root}/current", version)
    return manifest


def build_totals(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    *,
    stop_before: str | None = None,
) -> RunReport:
    """Build only the store and the monthly and annual totals, in small resumable stages.

    The stages are ``injection``, ``production``, ``monthly`` and ``annual``. A rerun on the same
    folders resumes from the stage where the previous run stopped.
    """
    inputs = Inputs(spark, input_folder)
    built = BuildFolder(spark, output_folder)
    tables = built.aggregates

    def write_monthly_totals() -> None:
        tables.write("monthly_totals", energy.monthly_totals(built.store.read()))

    def write_annual_energy() -> None:
        yearly = energy.yearly_totals(tables.read("monthly_totals"))
        tables.write("annual_energy", yearly.drop("n_readings"))

    ingest_stages = {
        kind: partial(ingest_exports, inputs, built, kind) for kind in KINDS
    }
    stages = {
        **ingest_stages,
        "monthly": write_monthly_totals,
        "annual": write_annual_energy,
    }
    return run_stages(
        spark, output_folder, stages, resume=True, stop_before=stop_before
    )
