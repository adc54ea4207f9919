"""Ingest raw files: load meter exports into the readings store and parse irradiance samples."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col

from sunledger.conventions import SERIES_KEYS
from sunledger.operators import irradiance
from sunledger.operators.completeness import presence
from sunledger.operators.discovery import ingest_report, source_discovery
from sunledger.operators.export_parsing import (
    pack_file_readings,
    summarize_files,
    parse_lines,
)
from sunledger.session import small_tasks
from sunledger.sources.exports import FILE_STATE_COLUMNS, Exports
from sunledger.sources.folders import materialize
from sunledger.sources.outputs import Outputs
from sunledger.sources.store import MAX_STALE_RATIO, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of parsing the source files of a set of series.

    ``report`` is the ingest report, including the ``checksum`` and ``FILE_STATE_COLUMNS`` that later
    runs use for change detection. ``packs`` holds the packed readings of the successfully loaded
    series, as ``site_id, kind, ts, kwh, file_name``.
    """

    report: DataFrame
    packs: DataFrame

    @property
    def series(self) -> DataFrame:
        """The keys of the successfully loaded series."""
        return self.report.filter(col("status") == "loaded").select(*SERIES_KEYS)


def find_sources(sites: DataFrame, exports: Exports) -> DataFrame:
    """Resolve the source file of each catalogued series and attach its ``FILE_STATE_COLUMNS``."""
    sources = source_discovery(sites, exports.files).join(
        exports.files, "file_name", "left"
    )
    return materialize(sources.select(*SERIES_KEYS, "file_name", *FILE_STATE_COLUMNS))


def parse_sources(sources: DataFrame, exports: Exports) -> LoadResult:
    """Read and parse each file in ``sources`` once. The rows come from :func:`find_sources`."""
    selected_exports = exports.only(sources)
    with small_tasks(
        selected_exports.lines.sparkSession, selected_exports.task_count()
    ):
        parsed_df = materialize(pack_file_readings(selected_exports.lines))
    file_stats = sources.join(summarize_files(parsed_df), "file_name", "left")
    report = materialize(ingest_report(file_stats, "checksum", *FILE_STATE_COLUMNS))
    loaded_sources = report.filter(col("status") == "loaded").select(
        *SERIES_KEYS, "file_name"
    )
    packed_df = parsed_df.filter(col("ts").isNotNull()).join(
        loaded_sources, "file_name"
    )
    return LoadResult(report, packed_df.select(*SERIES_KEYS, "ts", "kwh", "file_name"))


def load_catalog_packs(sites: DataFrame, exports: Exports) -> DataFrame:
    """Return the packed readings (:attr:`LoadResult.packs`) for all series of the given sites."""
    return parse_sources(find_sources(sites, exports), exports).packs


def preview_load(sources: DataFrame, exports: Exports) -> DataFrame:
    """Return the ingest report for a dry run, computed from bitmaps with one bit per timestamp."""
    bitmaps = presence(parse_lines(exports.only(sources).lines), ["file_name", "error"])
    file_stats = bitmaps.groupBy("file_name").agg(
        F.sum(bit_count("mask")).alias("n_readings"),
        F.min("block_start").alias("first_ts"),
        F.max("block_start").alias("last_ts"),
        F.min("error").alias("error"),
    )
    return ingest_report(sources.join(file_stats, "file_name", "left"))


def load_exports(sources: DataFrame, exports: Exports, store: Store) -> DataFrame:
    """Load ``sources`` into the store and return the ingest report. Bad files do not fail the load.

    Each successfully loaded series is replaced in full; all others keep their existing readings.
    A partition is compacted only if the load leaves half of it stale.
    """
    load_result = parse_sources(sources, exports)
    store.replace(load_result.series, load_result.packs)
    store.fold(store.outdated(share=MAX_STALE_RATIO))
    return load_result.report


def load_irradiance(
    lines: DataFrame, reports: Outputs, strict: bool = False
) -> DataFrame:
    """Return hourly samples from the valid files and write each file's status to ``irradiance_files``.

    With ``strict``, an invalid file raises ``ValueError`` instead of being skipped.
    """
    formats = reports.write("irradiance_files", irradiance.detect_file_formats(lines))
    log_status_warnings(formats, "ok", "irradiance file(s)")
    if strict:
        irradiance.require_usable(formats)
    return irradiance.with_energy(irradiance.parse_samples(lines, formats))


def log_status_warnings(report: DataFrame, ok_status: str, label: str) -> None:
    """Log a warning with the row count of each ``status`` in a stored report, except ``ok_status``."""
    for status, count in (
        report.filter(col("status") != ok_status).groupBy("status").count().collect()
    ):
        log.warning("%d %s with status %s", count, label, status)
