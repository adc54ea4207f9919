"""Read and write published output tables. Each write is a full overwrite."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sunledger.conventions import SEASONS
from sunledger.session import run_concurrently
from sunledger.sources.folders import (
    UncommittedOutputError,
    is_committed,
    create_empty_df,
)

_SERIES_KEY_SCHEMA = "site_id string, kind string"

# These tables have explicit schemas because downstream stages must handle them being missing.
SCHEMAS = {
    "ingest_report": f"""{_SERIES_KEY_SCHEMA}, file_name string, status string, n_readings bigint,
        first_month string, last_month string, error string, checksum bigint, n_bytes bigint,
        modified_ns bigint""",
    "monthly_totals": f"{_SERIES_KEY_SCHEMA}, month_start date, n_readings bigint, mwh double",
    "monthly_energy": f"{_SERIES_KEY_SCHEMA}, month_start date, mwh double",
    "annual_energy": f"{_SERIES_KEY_SCHEMA}, year int, mwh double",
    "typical_day": f"{_SERIES_KEY_SCHEMA}, slot int, "
    + ", ".join(f"{season} double" for season in SEASONS),
    "heatmap": f"{_SERIES_KEY_SCHEMA}, year int, month int, day_of_year int, hour int, mean_kwh double",
    "heatmap_year": f"{_SERIES_KEY_SCHEMA}, year int",
    "completeness_json": f"""{_SERIES_KEY_SCHEMA}, start_date date, end_date date, expected bigint,
        present bigint, missing bigint, pct_missing double,
        gaps array<struct<start_date: date, end_date: date, days: double>>""",
    "annual_irradiance": "location_id string, year int, kwh_m2 double",
}

# These tables are consumed by web pages and written as JSON Lines. All others are Parquet.
JSON_TABLES = ("heatmap_year", "completeness_json")
_JSON_OPTIONS = {"encoding": "UTF-8", "dateFormat": "yyyy-MM-dd"}


@dataclass(frozen=True)
class Outputs:
    """Named tables under one folder. A table is visible only after its write is committed."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path to the table's folder."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has a committed write."""
        return is_committed(self.spark, self.path(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return a DataFrame that reads it back."""
        writer = df.write.mode("overwrite")
        if name in JSON_TABLES:
            writer.json(self.path(name), ignoreNullFields=False, **_JSON_OPTIONS)
            return self.read(name)
        writer.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Build and :meth:`write` the named tables concurrently."""

        def build_and_write(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        return dict(
            zip(
                builders,
                run_concurrently(
                    self.spark, *(partial(build_and_write, n) for n in builders)
                ),
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read the table, raising ``UncommittedOutputError`` if it is missing or uncommitted."""
        if not self.has(name):
            raise UncommittedOutputError(self.path(name))
        # The typical_day schema varies: it has one column per season it was built with.
        has_fixed_schema = name in SCHEMAS and name != "typical_day"
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if has_fixed_schema
            else self.spark.read
        )
        if name in JSON_TABLES:
            return reader.json(self.path(name), mode="FAILFAST", **_JSON_OPTIONS)
        return reader.parquet(self.path(name))

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a ``SCHEMAS`` table, or an empty one with its schema if missing or uncommitted."""
        return (
            self.read(name)
            if self.has(name)
            else create_empty_df(self.spark, SCHEMAS[name])
        )
