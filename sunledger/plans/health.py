"""Data quality checks on the readings store: metrics and anomalies for each catalogued series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from sunledger.conventions import SERIES_KEYS
from sunledger.functions.numbers import sum_of_mwh
from sunledger.operators import audits, completeness, energy
from sunledger.plans.build import BuildFolder
from sunledger.sources.folders import materialize, tidy


def write_health_report(built: BuildFolder) -> DataFrame:
    """Analyse the store, write each result under ``health`` and return a per-series summary.

    The store is not modified. A series that was missing or invalid in the last load is reported
    with its status and null metrics.
    """
    readings = built.store.read()
    ingest_report = built.reports.read("ingest_report")
    with tidy():
        bitmaps = materialize(completeness.presence(readings))
        tables = built.health.write_all(
            badges=lambda: completeness.with_detailed_badge(
                ingest_report.select(*SERIES_KEYS), completeness.quality_report(bitmaps)
            ),
            monthly_energy=lambda: energy.monthly_energy(readings),
            gap_filled_energy=lambda: completeness.gap_filled_energy(
                readings,
                completeness.explode_missing_slots(completeness.gap_runs(bitmaps)),
            ),
            peak_power=lambda: energy.peak_power(readings),
            implausible_readings=lambda: audits.implausible_readings(readings),
            stuck_meter_runs=lambda: audits.stuck_meter_runs(readings),
        )
    metrics = {
        "monthly_energy": sum_of_mwh("mwh").alias("total_mwh"),
        "gap_filled_energy": sum_of_mwh("estimated_mwh").alias("estimated_mwh"),
        "peak_power": F.max("kw").alias("peak_kw"),
        "implausible_readings": count("*").alias("n_implausible"),
        "stuck_meter_runs": count("*").alias("n_stuck_runs"),
    }
    loaded_series = ingest_report.filter(col("status") == "loaded")
    summary = (
        tables["badges"].drop("n_gaps").join(loaded_series, SERIES_KEYS, "left_semi")
    )
    for name, metric in metrics.items():
        summary = summary.join(
            tables[name].groupBy(*SERIES_KEYS).agg(metric), SERIES_KEYS, "left"
        )
    summary = summary.fillna(0, ["n_implausible", "n_stuck_runs"])
    report = ingest_report.select(*SERIES_KEYS, "status").join(
        summary, SERIES_KEYS, "left"
    )
    return built.health.write("report", report)
