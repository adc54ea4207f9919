"""Data quality audits and matching of unidentified meters to known sites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger.operators import (
    audits,
    completeness,
    discovery,
    export_parsing,
    matching,
)
from sunledger.operators import fleet as across
from sunledger.queries.common import Fleet
from sunledger.session import run_concurrently
from sunledger.sources.folders import materialize


def reading_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timestamps delivered with conflicting values and report which value is kept."""
    return audits.reading_conflicts(Fleet(spark, data_dir).valid_rows())


def clock_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each meter follows DST changes and report losses in the repeated hour."""
    return audits.clock_change_audit(Fleet(spark, data_dir).valid_rows())


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are negative, at night, far too large or off the 15-minute grid."""
    return audits.implausible_readings(Fleet(spark, data_dir).packs())


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of two hours or more in which a meter repeats the same positive value."""
    return audits.stuck_meter_runs(Fleet(spark, data_dir).readings())


def sunny_zero_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sunny days on which a plant reported zero production and estimate the loss."""
    return audits.sunny_zero_days(Fleet(spark, data_dir).site_days())


def peer_underperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a plant substantially underperformed neighbouring plants."""
    fleet = Fleet(spark, data_dir)
    return across.peer_underperformance(fleet.readings(), fleet.sites())


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies between the site catalog, the fact sheets and the readings."""
    fleet = Fleet(spark, data_dir)
    return audits.catalog_audit(
        fleet.sites(), fleet.installations(), fleet.valid_rows()
    )


def orphan_file_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each export with an unknown id to the catalogued series that share its outages."""
    fleet = Fleet(spark, data_dir)
    sites, exports = fleet.sites(), fleet.exports()
    file_keys = ["file_name"]
    presence = completeness.presence(
        export_parsing.parse_valid_rows(exports.rows), file_keys
    )
    outages, sources, unused = run_concurrently(
        spark,
        lambda: materialize(
            completeness.find_outages(materialize(presence), file_keys)
        ),
        lambda: materialize(discovery.source_discovery(sites, exports.files)),
        lambda: materialize(discovery.unused_files(sites, exports.files)),
    )
    orphans = unused.filter(col("reason") == "unknown_id")
    return matching.match_by_outages(
        outages.join(orphans, file_keys), outages.join(sources, file_keys)
    )


def unlisted_site_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match injection meters with no known building to nearby plants by daily energy similarity."""
    fleet = Fleet(spark, data_dir)
    return matching.match_by_daily_energy(
        fleet.readings(), fleet.sites(), fleet.installations()
    )
