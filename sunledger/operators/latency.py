"""Delivery latency statistics and counts of late-arriving and revised readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, expr, lit

from sunledger.conventions import SERIES_KEYS
from sunledger.functions import clock
from sunledger.operators.cleaning import deduplicate_keep_first
from sunledger.operators.ordering import exact_quantiles
from sunledger.operators.packing import pack_rows, unpack_rows
from sunledger.operators.sieve import split_by_candidate_keys
from sunledger.session import task_count
from sunledger.sources.folders import materialize

LATE_AFTER_HOURS = 14 * 24
UNKNOWN_LOCATION = "unknown"

_READING_KEYS = [*SERIES_KEYS, "ts"]
_GROUP_KEYS = ["location_id", "month_start"]


def delivery_latency(deliveries: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute latency statistics of valid deliveries per location and event-time month.

    A reading counts as revised if the same timestamp is received later with a different value.
    """
    is_resent = (F.min("received_at") < F.max("received_at")).alias("is_resent")
    first_received = "min_by(received_at, reading_id)"
    packs = materialize(
        pack_rows(deliveries, SERIES_KEYS, is_resent, first_received=first_received)
    )
    revised = _find_revised_readings(
        split_by_candidate_keys(
            deliveries, packs.filter("is_resent"), *SERIES_KEYS, clock.day_of("ts")
        )[0]
    )

    def with_group_keys(df: DataFrame) -> DataFrame:
        joined = df.join(sites.select("site_id", "location_id"), "site_id", "left")
        month = clock.month_of("ts")
        return joined.fillna(UNKNOWN_LOCATION, ["location_id"]).withColumn(
            "month_start", month
        )

    def compute_latencies(df: DataFrame) -> DataFrame:
        hours = expr("(first_received - ts) div INTERVAL 1 MICROSECOND") / 3.6e9
        return unpack_rows(df).select(*_GROUP_KEYS, hours.alias("hours"))

    keyed_packs = with_group_keys(packs).select(*_GROUP_KEYS, "ts", "first_received")
    summary = (
        compute_latencies(keyed_packs)
        .groupBy(*_GROUP_KEYS)
        .agg(
            count("*").alias("n_readings"),
            avg("hours").alias("mean_hours"),
            F.max("hours").alias("max_hours"),
            count_if(col("hours") > LATE_AFTER_HOURS).alias("n_late"),
        )
    )
    if n_partitions := task_count(deliveries):
        # Range partitioning by location and time co-locates equal latencies, so partial
        # aggregation can count them before the shuffle.
        keyed_packs = keyed_packs.repartitionByRange(n_partitions, "location_id", "ts")
    quantiles = exact_quantiles(
        compute_latencies(keyed_packs),
        _GROUP_KEYS,
        "hours",
        p50_hours=0.5,
        p95_hours=0.95,
    )
    n_revised = coalesce("count", lit(0)).alias("n_revised")
    metric_cols = [
        "n_readings",
        "mean_hours",
        "p50_hours",
        "p95_hours",
        "max_hours",
        "n_late",
    ]
    return (
        summary.join(quantiles, _GROUP_KEYS)
        .join(
            with_group_keys(revised).groupBy(*_GROUP_KEYS).count(), _GROUP_KEYS, "left"
        )
        .select(*_GROUP_KEYS, *metric_cols, n_revised)
    )


def _find_revised_readings(deliveries: DataFrame) -> DataFrame:
    """Return the keys of readings that were redelivered later with a different value.

    ``deliveries`` must contain every row for each reading it includes.
    """
    packs = deduplicate_keep_first(
        deliveries,
        first_received="min_by(received_at, reading_id)",
        lowest="min(kwh)",
        highest="max(kwh)",
    )
    conflicts = unpack_rows(packs.drop("reading_id")).filter("lowest <> highest")
    first_kwh = col("kwh").alias("first_kwh")
    originals = materialize(
        conflicts.select(*_READING_KEYS, first_kwh, "first_received")
    )
    is_revision = (col("received_at") > col("first_received")) & (
        col("kwh") != col("first_kwh")
    )
    candidates, _ = split_by_candidate_keys(deliveries, originals, *_READING_KEYS)
    return (
        candidates.join(originals, _READING_KEYS)
        .filter(is_revision)
        .select(*_READING_KEYS)
        .distinct()
    )
