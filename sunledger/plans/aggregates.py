"""Compute and write the aggregate tables from the readings store."""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame

from sunledger.conventions import SEASONS, SERIES_KEYS, Seasons
from sunledger.operators import completeness, energy, irradiance, profiles
from sunledger.operators.cleaning import filter_by_sites
from sunledger.operators.overview import series_summary
from sunledger.session import run_concurrently, small_tasks, task_count
from sunledger.sources.folders import materialize, read_marker, write_note
from sunledger.sources.inputs import Inputs
from sunledger.sources.outputs import Outputs

log = logging.getLogger(__name__)

# In addition to these, ``monthly_totals`` stores monthly reading counts for downstream stages.
PUBLISHED_AGGREGATES = (
    "monthly_energy",
    "annual_energy",
    "typical_day",
    "heatmap",
    "heatmap_year",
    "completeness_json",
    "annual_irradiance",
)

_FINGERPRINT_NAME = "_basis"


def write_aggregates(
    readings: DataFrame,
    inputs: Inputs,
    aggregates: Outputs,
    today: date,
    seasons: Seasons = SEASONS,
    only: DataFrame | None = None,
) -> None:
    """Overwrite every aggregate table, keeping the series whose site is in the catalog.

    The store is sorted by series and time, so partial aggregation reduces the data before the first
    shuffle. The catalog filter is therefore applied to the results rather than to the readings.

    If :func:`can_update` is true, pass ``only`` and the readings of those series for an incremental
    update. The rows of all other series are preserved.
    """
    sites = inputs.sites()

    def write_table(name: str, df: DataFrame) -> DataFrame:
        """Write the table and return the new rows, read back from disk."""
        if only is None:
            return aggregates.write(name, df)
        unchanged_df = aggregates.read(name).join(only, SERIES_KEYS, "left_anti")
        merged_df = aggregates.write(name, materialize(unchanged_df.unionByName(df)))
        return merged_df.join(only, SERIES_KEYS, "left_semi")

    def write_totals() -> None:
        monthly = write_table(
            "monthly_totals", filter_by_sites(energy.monthly_totals(readings), sites)
        )
        annual = energy.yearly_totals(monthly).drop("n_readings")

        def write_heatmap() -> None:
            years = write_table("heatmap_year", profiles.heatmap_year(annual, today))
            write_table("heatmap", profiles.heatmap_for_years(readings, years))

        run_concurrently(
            inputs.spark,
            write_heatmap,
            lambda: write_table("monthly_energy", monthly.drop("n_readings")),
            lambda: write_table("annual_energy", annual),
        )

    def write_typical_day() -> None:
        write_table(
            "typical_day",
            filter_by_sites(profiles.typical_day(readings, seasons), sites),
        )

    def write_completeness() -> None:
        bitmaps = materialize(completeness.presence(readings))
        write_table(
            "completeness_json",
            filter_by_sites(completeness.quality_report(bitmaps), sites),
        )

    def write_irradiance() -> None:
        samples = irradiance.load_hourly_samples(inputs.irradiance_lines())
        if aggregates.write(
            "annual_irradiance", irradiance.annual_irradiance(samples)
        ).isEmpty():
            log.warning(
                "no usable irradiance: the annual overview will show production alone"
            )

    needs_recompute = only is None or not only.isEmpty()
    invalidate_fingerprint(aggregates)
    steps = (
        [write_totals, write_completeness, write_typical_day] if needs_recompute else []
    )
    with small_tasks(inputs.spark, task_count(readings)):
        run_concurrently(inputs.spark, *steps, write_irradiance)
    write_note(
        inputs.spark,
        aggregates.path(_FINGERPRINT_NAME),
        _compute_fingerprint(today, seasons),
    )


def can_update(aggregates: Outputs, today: date, seasons: Seasons) -> bool:
    """Return whether all aggregates exist and were computed for the same year and seasons."""
    all_tables_exist = all(
        map(aggregates.has, ("monthly_totals", *PUBLISHED_AGGREGATES))
    )
    stored_fingerprint = read_marker(
        aggregates.spark, aggregates.path(_FINGERPRINT_NAME)
    )
    return all_tables_exist and stored_fingerprint == _compute_fingerprint(
        today, seasons
    )


def invalidate_fingerprint(aggregates: Outputs) -> None:
    """Clear the fingerprint so :func:`can_update` is false until the next aggregate write completes."""
    if read_marker(aggregates.spark, aggregates.path(_FINGERPRINT_NAME)):
        write_note(aggregates.spark, aggregates.path(_FINGERPRINT_NAME), "")


def _compute_fingerprint(today: date, seasons: Seasons) -> str:
    """Serialize everything a series' aggregates depend on other than its readings."""
    return json.dumps(
        [today.year, {name: sorted(months) for name, months in seasons.items()}]
    )


def summarize_aggregates(aggregates: Outputs) -> DataFrame:
    """Return one status row per series, derived from the stored aggregates."""
    table_names = ("monthly_energy", "heatmap_year", "completeness_json")
    return series_summary(*map(aggregates.read, table_names))
