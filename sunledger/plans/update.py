"""Incrementally update a completed build, processing only the files that have changed.

The previous ingest report records the name, size, modification time and content checksum of each
series' file. A file with the same name, size and modification time is not opened. A file that was
only touched or copied again is detected by its checksum and is not parsed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct

from sunledger.conventions import SERIES_KEYS
from sunledger.functions.numbers import sum_of_mwh
from sunledger.operators.export_parsing import file_checksums
from sunledger.plans import ingest
from sunledger.plans.aggregates import can_update, write_aggregates
from sunledger.plans.build import BuildFolder, BuildSettings, get_chart_stages
from sunledger.plans.stages import RunReport, run_stages
from sunledger.sources.exports import FILE_STATE_COLUMNS, Exports
from sunledger.sources.folders import materialize, create_empty_df
from sunledger.sources.inputs import Inputs
from sunledger.sources.store import Store

_SERIES_SCHEMA = "site_id string, kind string"


def update_build(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    today: date,
    settings: BuildSettings = BuildSettings(),
    *,
    images: bool = True,
    stop_before: str | None = None,
) -> RunReport:
    """Reload and reaggregate the series whose file has changed, then rebuild the charts.

    The outputs match those of a full refresh from the store. ``update_report`` lists each series as
    ``loaded``, ``unchanged``, ``missing`` or ``failed``; only ``loaded`` series have their readings
    replaced. An interrupted update is completed by the next run.
    """
    inputs = Inputs(spark, input_folder)
    built = BuildFolder(spark, output_folder)
    built.note_input(inputs)
    stale_store = Store(
        spark, f"{output_folder}/stale_series", _SERIES_SCHEMA, SERIES_KEYS
    )
    stages = {
        "reload": lambda: _reload_changed_series(inputs, built, stale_store),
        "aggregates": lambda: _reaggregate_stale_series(
            inputs, built, stale_store, today, settings
        ),
        **get_chart_stages(inputs, built, today, settings, images),
    }
    return run_stages(spark, output_folder, stages, stop_before=stop_before)


def summarize_update(built: BuildFolder) -> DataFrame:
    """Return the last update status and the current aggregate totals of each catalogued series."""
    totals = (
        built.aggregates.read("monthly_totals")
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum("n_readings").alias("n_readings"),
            sum_of_mwh("mwh").alias("total_mwh"),
        )
    )
    n_gaps = size("gaps").cast("long").alias("n_gaps")
    return (
        built.reports.read("update_report")
        .select(*SERIES_KEYS, "file_name", "status")
        .join(totals, SERIES_KEYS, "left")
        .join(
            built.aggregates.read("completeness_json").select(*SERIES_KEYS, n_gaps),
            SERIES_KEYS,
            "left",
        )
        .fillna(0)
    )


def find_unchanged_sources(
    sources: DataFrame, last_report: DataFrame, exports: Exports
) -> DataFrame:
    """Return the error-free ``last_report`` rows whose file is unchanged, with current file metadata."""
    current_files = sources.select(
        *SERIES_KEYS, "file_name", struct(*FILE_STATE_COLUMNS).alias("now")
    )
    is_untouched = col("modified_ns").isNotNull() & (
        struct(*FILE_STATE_COLUMNS) == col("now")
    )
    name_matches = materialize(
        last_report.filter(col("error").isNull())
        .join(current_files, [*SERIES_KEYS, "file_name"])
        .withColumn("is_untouched", is_untouched)
    )
    touched_exports = exports.only(name_matches.filter(~col("is_untouched")))
    checksums = file_checksums(touched_exports.lines).filter(col("error").isNull())
    checksum_matches = name_matches.join(
        checksums, ["file_name", "checksum"], "left_semi"
    )
    unchanged_df = name_matches.filter("is_untouched").unionByName(
        checksum_matches.filter("NOT is_untouched")
    )
    current_metadata = {name: col("now")[name] for name in FILE_STATE_COLUMNS}
    return materialize(
        unchanged_df.withColumns(current_metadata).select(last_report.columns)
    )


def _reload_changed_series(
    inputs: Inputs, built: BuildFolder, stale_store: Store
) -> None:
    """Reload changed series, marking them stale before modifying the store and writing reports last."""
    exports = inputs.exports()
    last_report = built.reports.read_or_empty("ingest_report")
    sources = ingest.find_sources(inputs.sites(), exports)
    unchanged_df = find_unchanged_sources(
        sources,
        last_report.join(stale_store.current(), SERIES_KEYS, "left_anti"),
        exports,
    )
    load_result = ingest.parse_sources(
        sources.join(unchanged_df, SERIES_KEYS, "left_anti"), exports
    )

    key_counts = (
        sources.select(SERIES_KEYS)
        .union(last_report.select(SERIES_KEYS))
        .groupBy(SERIES_KEYS)
        .count()
    )
    added_or_removed = key_counts.filter(col("count") == 1).select(SERIES_KEYS)
    stale_store.append(
        load_result.series.union(added_or_removed).subtract(stale_store.current())
    )
    if not (built.store.exists() and load_result.series.isEmpty()):
        built.store.replace(load_result.series, load_result.packs)

    unchanged_report = unchanged_df.replace("loaded", "unchanged", "status")
    written_tables = built.reports.write_all(
        ingest_report=lambda: load_result.report.unionByName(unchanged_df),
        update_report=lambda: load_result.report.unionByName(unchanged_report).drop(
            "checksum", *FILE_STATE_COLUMNS
        ),
    )
    ingest.log_status_warnings(written_tables["ingest_report"], "loaded", "series")


def _reaggregate_stale_series(
    inputs: Inputs,
    built: BuildFolder,
    stale_store: Store,
    today: date,
    settings: BuildSettings,
) -> None:
    store = built.store
    stale_series = stale_store.read()
    if can_update(built.aggregates, today, settings.seasons):
        readings = materialize(
            store.read(store.scope_of(stale_series)).join(
                stale_series, SERIES_KEYS, "left_semi"
            )
        )
        write_aggregates(
            readings,
            inputs,
            built.aggregates,
            today,
            settings.seasons,
            only=stale_series,
        )
    else:
        write_aggregates(
            store.read(), inputs, built.aggregates, today, settings.seasons
        )
    stale_store.overwrite(create_empty_df(inputs.spark, _SERIES_SCHEMA))
