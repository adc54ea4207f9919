"""Ingestion of export files and typed deliveries into readings stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from sunledger.operators import cleaning, discovery, export_parsing, reconciliation
from sunledger.plans import ingest
from sunledger.plans.build import BuildFolder, ingest_exports
from sunledger.queries.common import Fleet
from sunledger.sources import store
from sunledger.sources.archive import restore_inputs
from sunledger.sources.exports import parse_data_lines
from sunledger.sources.folders import materialize, new_work_path
from sunledger.sources.outputs import Outputs

UPSERT_CUTOFFS = (date(2023, 12, 1), date(2024, 3, 1))
INCREMENT_CUTOFF = date(2023, 12, 15)


def source_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each catalogued series to its export file, flagging missing and ambiguous files."""
    fleet = Fleet(spark, data_dir)
    return discovery.source_discovery(fleet.sites(), fleet.exports().files)


def unused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files that no series loads, with the reason and line count."""
    fleet = Fleet(spark, data_dir)
    exports = fleet.exports(every_file=True)
    line_counts = exports.lines.groupBy("file_name").agg(
        count("line_no").alias("n_lines")
    )
    unused = discovery.unused_files(fleet.sites(), exports.files)
    return unused.join(line_counts, "file_name", "left").fillna(0, ["n_lines"])


def meter_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw date, time and value strings from every line of each series' export."""
    fleet = Fleet(spark, data_dir)
    exports = fleet.exports()
    sources = ingest.find_sources(fleet.sites(), exports)
    rows = exports.only(sources).numbered().rows
    return rows.join(sources, "file_name").select("site_id", "kind", *rows.columns)


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed fields of dated export lines, excluding headers, footers and blanks."""
    return export_parsing.filter_dated_rows(
        Fleet(spark, data_dir).exports().numbered().rows
    )


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export line with a valid timestamp and value, without deduplicating."""
    return export_parsing.parse_valid_rows(
        Fleet(spark, data_dir).exports().numbered().rows
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every export line that yields no reading, with the rejection reason."""
    rows = parse_data_lines(
        Fleet(spark, data_dir).exports(every_file=True).numbered().lines
    )
    quarantine = Outputs(spark, new_work_path(spark, "quarantine"))
    return quarantine.write("rejected_lines", export_parsing.rejected_lines(rows))


def meter_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived exports as files, load them into a store, and read the store back."""
    work_dir = new_work_path(spark, "ingest")
    inputs = restore_inputs(
        Fleet(spark, data_dir), f"{work_dir}/input", irradiance=False
    )
    output = BuildFolder(spark, f"{work_dir}/output")
    ingest_exports(inputs, output)
    return output.store.read()


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and report the result for each catalogued series."""
    fleet = Fleet(spark, data_dir)
    exports = fleet.exports()
    return ingest.preview_load(
        ingest.find_sources(fleet.sites(), exports), exports
    ).drop("error")


def readings_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the exports over a store of earlier deliveries, tagging each row with its origin."""
    fleet = Fleet(spark, data_dir)
    target = store.open_readings_store(
        spark, new_work_path(spark, "readings"), "origin string"
    )
    target.overwrite(fleet.packs().withColumn("origin", lit("earlier")))
    exports = fleet.exports()
    parsed = ingest.parse_sources(ingest.find_sources(fleet.sites(), exports), exports)
    target.replace(parsed.series, parsed.packs.withColumn("origin", lit("export")))
    return target.read()


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise what reloading the exports would insert, update and delete per series and month.

    Affected timestamps are written to the ``reload_changes`` table. Stored readings are unchanged.
    """
    fleet = Fleet(spark, data_dir)
    export_packs = ingest.load_catalog_packs(fleet.sites(), fleet.exports())
    diff = reconciliation.diff_readings(fleet.packs(), export_packs)
    changes = diff.filter(col("change") != "same")
    Outputs(spark, new_work_path(spark, "reconciliation")).write(
        "reload_changes", changes
    )
    return reconciliation.summarize_monthly_changes(diff)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid delivery per series and timestamp, without storing the result."""
    return Fleet(spark, data_dir).readings()


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add calendar columns to the clean readings, without storing the result."""
    return cleaning.calendar_features(Fleet(spark, data_dir).readings())


def readings_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean readings with their calendar columns and read them back."""
    path = new_work_path(spark, "readings")
    extra_schema = cleaning.CALENDAR_SCHEMA
    target = store.open_readings_store(
        spark, path, extra_schema, complete=cleaning.calendar_features
    )
    target.overwrite(Fleet(spark, data_dir).packs())
    return target.read()


def year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean readings for the years used in the irradiance comparison."""
    return Fleet(spark, data_dir).compared_readings()
