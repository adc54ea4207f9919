"""Read a fleet's catalog, meter data and irradiance data from its input folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length

from sunledger.sources.exports import Exports, scan_archive, scan_folder
from sunledger.sources.folders import exists, materialize, create_empty_df
from sunledger.sources.listing import list_folder
from sunledger.sources.text_files import read_lines, with_null_error_column

_PER_KIND_TYPE = "struct<injection: string, production: string>"
SCHEMAS = {
    "meter_readings": """reading_id bigint, site_id string, kind string, ts timestamp_ntz,
        kwh double, received_at timestamp_ntz""",
    "inverter_readings": "reading_id bigint, site_id string, ts timestamp_ntz, kwh double",
    "export_files": "file_name string, file_encoding string, delivered_at timestamp_ntz",
    "export_lines": "file_name string, line_no bigint, line_text string",
    "irradiance_lines": "location_id string, line_no bigint, line_text string",
    "sites": f"""site_id string, site_name string, online_since string, site_order bigint,
        location_id string, files {_PER_KIND_TYPE}""",
    "installations": f"""installation_id string, installation_name string, address string,
        buildings array<struct<label: string, site_ids: {_PER_KIND_TYPE}>>,
        brief struct<area_m2: int, kwp: double, kwh_per_year: int, self_consumption_pct: int,
            autonomy_pct: int, commissioned: int, cost_chf: int, subsidy_chf: int,
            installer: string>,
        description string, data_note string""",
}


@dataclass(frozen=True)
class Inputs:
    """Reader for an input folder, using explicit schemas throughout.

    Tables are stored as ``<name>.parquet``. The manually maintained ``sites`` and ``installations``
    may instead be a JSON array in ``<name>.json``. Raw files are in ``exports/`` and ``irradiance/``
    (one file per location); if either folder is missing, its archive tables are used instead.
    """

    spark: SparkSession
    folder: str

    @property
    def export_folder(self) -> str:
        """Path to the raw meter exports."""
        return f"{self.folder}/exports"

    @property
    def irradiance_folder(self) -> str:
        """Path to the irradiance files, each named ``<location_id>.csv``."""
        return f"{self.folder}/irradiance"

    def table(self, name: str) -> DataFrame:
        """Read one of the Parquet tables defined in ``SCHEMAS``."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def has_table(self, name: str) -> bool:
        """Return whether the Parquet table exists in the input folder."""
        return exists(self.spark, f"{self.folder}/{name}.parquet")

    def optional_table(self, name: str) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.table(name)
            if self.has_table(name)
            else create_empty_df(self.spark, SCHEMAS[name])
        )

    def _hand_kept(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.json"
        if exists(self.spark, path):
            return self.spark.read.json(
                path, SCHEMAS[name], multiLine=True, mode="FAILFAST"
            )
        return self.table(name)

    def sites(self) -> DataFrame:
        """Read the catalog of metering sites."""
        return self._hand_kept("sites")

    def installations(self) -> DataFrame:
        """Read the installations with their buildings and fact sheets."""
        return self._hand_kept("installations")

    def deliveries(self) -> DataFrame:
        """Read the typed meter readings as delivered, before any cleaning."""
        return self.table("meter_readings")

    def exports(self, every_file: bool = False) -> Exports:
        """Return the raw meter exports, including non-CSV files if ``every_file`` is set."""
        if exists(self.spark, self.export_folder):
            return scan_folder(self.spark, self.export_folder, every_file)
        return scan_archive(self.table("export_files"), self.table("export_lines"))

    def irradiance_lines(self) -> DataFrame:
        """Return the lines and read errors of all irradiance files, if the fleet has any.

        Each file is read only once, so its status and samples reflect the same content.
        """
        folder = self.irradiance_folder
        if not exists(self.spark, folder):
            return with_null_error_column(self.optional_table("irradiance_lines"))
        files_df = list_folder(self.spark, folder).filter(
            col("file_name").endswith(".csv")
        )
        location_id = left("file_name", length("file_name") - len(".csv"))
        lines_df = read_lines(files_df.withColumn("file_name", location_id), folder)
        return materialize(lines_df.withColumnRenamed("file_name", "location_id"))
