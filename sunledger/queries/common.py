"""Shared data access and defaults for the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from sunledger.conventions import SERIES_KEYS
from sunledger.functions import clock
from sunledger.operators import cleaning, comparison, completeness, energy, irradiance
from sunledger.operators.export_parsing import parse_valid_rows
from sunledger.operators.installations import (
    get_metered_buildings,
    filter_referenced_series,
)
from sunledger.plans.build import BuildFolder
from sunledger.plans.ingest import find_sources
from sunledger.sources.folders import materialize
from sunledger.sources.inputs import Inputs

# Default reporting date for queries.
TODAY = date(2024, 4, 15)


class Fleet(Inputs):
    """Cleaned views over an input folder or a build's output folder.

    For a build, readings come from its store and all other tables come from the input folder it
    was last built from. For an input folder, readings come from the typed deliveries if present,
    falling back to the export files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        build_folder = BuildFolder(spark, folder)
        self._store = build_folder.store if build_folder.store.exists() else None
        super().__init__(spark, build_folder.input_folder() if self._store else folder)

    def deliveries(self) -> DataFrame:
        """Return raw readings. Stored and exported rows use ``ts`` as their ``received_at``."""
        if self._store:
            rows = self._store.read().withColumn(
                "reading_id", xxhash64(*SERIES_KEYS, "ts")
            )
        elif self.has_table("meter_readings"):
            return super().deliveries()
        else:
            exports = self.exports()
            sources = find_sources(self.sites(), exports)
            parsed = parse_valid_rows(exports.only(sources).numbered().rows).join(
                sources, "file_name"
            )
            rows = parsed.withColumnRenamed("line_no", "reading_id")
        return rows.select(
            "reading_id", *SERIES_KEYS, "ts", "kwh", col("ts").alias("received_at")
        )

    def delivery_table(self) -> str | None:
        """Return the path of the Parquet table containing exactly :meth:`deliveries`, if any."""
        is_typed = not self._store and self.has_table("meter_readings")
        return f"{self.folder}/meter_readings.parquet" if is_typed else None

    def batches(self, *cutoffs: date) -> list[DataFrame]:
        """Split the deliveries into batches by ``received_at``, at the start of each cutoff day."""
        return cleaning.split_by_boundaries(
            self.deliveries(), clock.day_of("received_at"), cutoffs
        )

    def valid_rows(self) -> DataFrame:
        """Return the deliveries with a timestamp and a finite value, including duplicates."""
        return cleaning.filter_valid(self.deliveries())

    def readings(self) -> DataFrame:
        """Return deduplicated readings, one per series and timestamp."""
        return (
            self._store.read()
            if self._store
            else cleaning.clean_readings(self.deliveries())
        )

    def packs(self) -> DataFrame:
        """Return the deduplicated readings in the packed format used to write a store."""
        return cleaning.clean_packs(self.deliveries())

    def paired_meters(self) -> tuple[DataFrame, DataFrame]:
        """Return the :meth:`packs` of buildings with both meters, along with those buildings."""
        installations = self.installations()
        return filter_referenced_series(
            self.packs(), installations, paired=True
        ), get_metered_buildings(installations)

    def compared_readings(self) -> DataFrame:
        """Return clean readings for the comparison years, filtering before the shuffle."""
        return cleaning.clean_readings(cleaning.filter_by_year_range(self.deliveries()))

    def presence(self) -> DataFrame:
        """Return which timestamps are present in each series."""
        return completeness.presence(self.valid_rows())

    def gap_runs(self, min_slots: int = 1) -> DataFrame:
        """Find runs of missing slots in a single scan of the deliveries."""
        return completeness.gap_runs(materialize(self.presence()), min_slots)

    def yearly_totals(self) -> DataFrame:
        """Return yearly reading counts and energy for series whose site is in the catalog."""
        yearly = energy.yearly_totals(energy.monthly_totals(self.readings()))
        return cleaning.filter_by_sites(yearly, self.sites())

    def samples(self) -> DataFrame:
        """Load hourly samples from all usable irradiance files."""
        return irradiance.load_hourly_samples(self.irradiance_lines())

    def site_days(self) -> DataFrame:
        """Return the days on which a plant has sufficient production and irradiance coverage."""
        return comparison.site_days(self.readings(), self.samples(), self.sites())
