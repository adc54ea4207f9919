"""Streaming jobs backfilled from the recorded deliveries; each returns its final table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sunledger.queries.common import TODAY, Fleet
from sunledger.sources.folders import new_work_path
from sunledger.streaming.exports import ExportIngest, replay_exports
from sunledger.streaming.quality import Completeness, GapAlerts


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived exports as a file stream into a store and return its readings."""
    fleet = Fleet(spark, data_dir)
    work_dir = new_work_path(spark, "stream")
    job = ExportIngest(spark, work_dir, fleet.sites(), f"{work_dir}/exports")
    return replay_exports(
        job, fleet.table("export_files"), fleet.table("export_lines"), work_dir
    )
