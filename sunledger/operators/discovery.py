"""Match export files to series and report their ingestion status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    length,
    lit,
    sequence,
    signum,
    struct,
    substr,
    when,
)

from sunledger.conventions import INJECTION, PRODUCTION, SERIES_KEYS
from sunledger.functions import clock
from sunledger.operators.catalog import get_catalogued_series
from sunledger.operators.packing import pack_rows, unpack_rows
from sunledger.sources.exports import is_export


def _match_candidate_files(sites: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``file_id, file_name`` pairs where a CSV file's name contains a catalogued id.

    Each name is exploded into its substrings of every id length, which turns the substring search
    into an equi-join regardless of the id format.
    """
    file_ids = get_catalogued_series(sites).select("file_id").distinct()
    id_lengths = file_ids.agg(collect_set(length("file_id"))).scalar()
    last_start = length("file_name") - col("id_length") + 1
    return (
        files.filter(is_export())
        .select("file_name", id_lengths.alias("id_lengths"))
        .select("file_name", explode_outer("id_lengths").alias("id_length"))
        .filter(last_start >= 1)
        .withColumn("start", explode(sequence(lit(1), last_start)))
        .select(substr("file_name", "start", "id_length").alias("file_id"), "file_name")
        .join(file_ids, "file_id", "left_semi")
        .distinct()
    )


def source_discovery(sites: DataFrame, files: DataFrame) -> DataFrame:
    """Match each catalogued series to the first CSV file, by name, containing its file id."""
    selected_files = (
        _match_candidate_files(sites, files)
        .groupBy("file_id")
        .agg(F.min("file_name").alias("file_name"), count("*").alias("n_candidates"))
    )
    return (
        get_catalogued_series(sites)
        .join(selected_files, "file_id", "left")
        .select(
            *SERIES_KEYS,
            "file_id",
            "file_name",
            col("file_name").isNotNull().alias("found"),
            coalesce("n_candidates", lit(0)).alias("n_candidates"),
        )
    )


def unused_files(sites: DataFrame, files: DataFrame) -> DataFrame:
    """Find files that no series loads, with reason ``not_csv``, ``unknown_id`` or ``shadowed``."""
    candidates = _match_candidate_files(sites, files)
    selected_files = candidates.groupBy("file_id").agg(F.min("file_name").alias("pick"))
    matched_files = (
        candidates.join(selected_files, "file_id")
        .groupBy("file_name")
        .agg(bool_or(col("file_name") == col("pick")).alias("picked"))
    )
    reason = (
        when(~is_export(), "not_csv")
        .when(col("picked").isNull(), "unknown_id")
        .when(~col("picked"), "shadowed")
    )
    classified = files.join(matched_files, "file_name", "left").select(
        "file_name", reason.alias("reason")
    )
    return classified.filter(col("reason").isNotNull())


def ingest_report(sources: DataFrame, *extra_columns: str) -> DataFrame:
    """Report each source's status (``loaded``, ``missing`` or ``failed``) and month range.

    Expects the rows of :func:`source_discovery` joined with their file's
    ``n_readings, first_ts, last_ts, error``, all null if the file has no lines. A file with an
    error counts as failed even if it was partially read.
    """
    is_loaded = col("error").isNull() & (col("n_readings") > 0)
    status = when(col("file_name").isNull(), "missing").when(is_loaded, "loaded")
    return sources.select(
        *SERIES_KEYS,
        "file_name",
        status.otherwise("failed").alias("status"),
        when(is_loaded, col("n_readings")).otherwise(0).alias("n_readings"),
        when(is_loaded, clock.month_label("first_ts")).alias("first_month"),
        when(is_loaded, clock.month_label("last_ts")).alias("last_month"),
        "error",
        *extra_columns,
    )


def detect_swapped_sites(readings: DataFrame) -> DataFrame:
    """Find the sites whose injection is above their production more often than below it.

    Injection cannot physically exceed production, so the two files of these sites are swapped.
    """
    kwh_by_kind = {
        kind: f"max(if(kind = '{kind}', kwh, NULL))" for kind in (INJECTION, PRODUCTION)
    }
    return (
        unpack_rows(pack_rows(readings, ["site_id"], **kwh_by_kind))
        .groupBy("site_id")
        .agg(F.sum(signum(col(INJECTION) - col(PRODUCTION))).alias("votes"))
        .filter(col("votes") > 0)
        .select("site_id")
    )


def swap_file_ids(sites: DataFrame, swapped_sites: DataFrame) -> DataFrame:
    """Swap the two file ids of ``swapped_sites`` in the catalog and add a ``swapped`` flag."""
    swapped_files = struct(
        col(f"files.{PRODUCTION}").alias(INJECTION),
        col(f"files.{INJECTION}").alias(PRODUCTION),
    )
    return (
        sites.join(swapped_sites.withColumn("swapped", lit(True)), "site_id", "left")
        .fillna(False, ["swapped"])
        .withColumn(
            "files", when(col("swapped"), swapped_files).otherwise(col("files"))
        )
    )
