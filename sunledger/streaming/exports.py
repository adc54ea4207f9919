"""Incrementally update the readings store as export files arrive in a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from sunledger.conventions import SERIES_KEYS
from sunledger.functions import clock
from sunledger.plans.ingest import find_sources, parse_sources, log_status_warnings
from sunledger.sources.archive import restore_exports
from sunledger.sources.exports import FILE_STATE_COLUMNS, ExportFolder
from sunledger.sources.folders import materialize
from sunledger.sources.listing import watch_folder
from sunledger.sources.store import Store, open_readings_store
from sunledger.streaming.runner import REPLAY_WAVES, follow, in_waves

_SOURCE_SCHEMA = (
    "site_id string, kind string, file_name string, n_bytes bigint, modified_ns bigint"
)


class ExportIngest:
    """Loads each series from the matching file whose name sorts first among those seen so far.

    Each micro-batch is a listing of ``landing``. A file is opened only if it becomes the source of
    a series, or is already the source and has been modified. An unreadable file leaves the stored
    data unchanged and is retried in the next batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sites: DataFrame, landing: str
    ):
        self.sites, self.landing = sites, landing
        self.store = open_readings_store(
            spark, f"{folder}/readings", "file_name string"
        )
        self.sources = Store(spark, f"{folder}/sources", _SOURCE_SCHEMA, SERIES_KEYS)

    def update(self, batch_df: DataFrame) -> None:
        """Reload each series that has a new or modified source file in this listing."""
        exports = ExportFolder(materialize(batch_df), self.landing)
        file_state = struct("file_name", *FILE_STATE_COLUMNS)
        current_df = self.sources.current().select(
            *SERIES_KEYS, file_state.alias("current")
        )
        needs_reload = col("current").isNull() | (
            (col("file_name") <= col("current.file_name"))
            & (file_state != col("current"))
        )
        matched_df = find_sources(self.sites, exports).filter(
            col("file_name").isNotNull()
        )
        changed_df = materialize(
            matched_df.join(current_df, SERIES_KEYS, "left")
            .filter(needs_reload)
            .drop("current")
        )
        if changed_df.isEmpty():
            return
        parsed = parse_sources(changed_df, exports)
        log_status_warnings(parsed.report, "loaded", "series")
        loaded_df = parsed.report.filter(col("error").isNull())
        # Write readings first: a crash in between keeps the old source, so the batch is reprocessed.
        self.store.replace(loaded_df.select(*SERIES_KEYS), parsed.packs)
        self.sources.upsert(loaded_df)

    def result(self) -> DataFrame:
        """Return the stored readings with their source file names."""
        return self.store.current()


def replay_exports(
    job: ExportIngest,
    files_df: DataFrame,
    lines_df: DataFrame,
    folder: str,
    n_waves: int = REPLAY_WAVES,
) -> DataFrame:
    """Restore archived exports in delivery order, resuming the stream after each wave of files."""
    for wave_df in in_waves(files_df, clock.slot_number("delivered_at"), n_waves):
        restore_exports(
            wave_df, lines_df.join(wave_df, "file_name", "left_semi"), job.landing
        )
        stream = watch_folder(files_df.sparkSession, job.landing)
        follow(job, stream, f"{folder}/checkpoint").awaitTermination()
    return job.result()
