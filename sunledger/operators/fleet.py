"""Fleet-wide views: load curve, daily coverage, outage incidents and peer comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    median,
    try_divide,
    when,
)

from sunledger.conventions import (
    FULL_DAY_MIN_READINGS,
    PRODUCTION,
    SERIES_KEYS,
    SLOTS_PER_HOUR,
)
from sunledger.functions import clock
from sunledger.operators.catalog import with_location
from sunledger.operators.cleaning import filter_by_kind
from sunledger.operators.energy import daily_totals, filter_full_days
from sunledger.operators.ordering import exact_median
from sunledger.operators.packing import aggregate_by_slot
from sunledger.operators.periods import fill_days
from sunledger.sources.folders import materialize

MIN_PEERS = 3
UNDERPERFORMANCE_THRESHOLD = 0.5


def fleet_load_curve(readings: DataFrame) -> DataFrame:
    """Compute total power and the number of contributing series per kind and 15-minute slot."""
    with_slot = readings.withColumn("slot", clock.slot_number("ts"))
    by_series = aggregate_by_slot(
        with_slot, SERIES_KEYS, kw=f"sum(kwh * {SLOTS_PER_HOUR})"
    )
    by_kind = aggregate_by_slot(by_series, ["kind"], kw="sum(kw)", n_series="count(*)")
    return by_kind.select(
        "kind", clock.slot_start("slot").alias("slot_start"), "n_series", "kw"
    )


def fleet_daily_coverage(blocks: DataFrame) -> DataFrame:
    """Count the active, reporting and fully reporting series per kind and day."""
    daily_counts = blocks.groupBy(
        *SERIES_KEYS, clock.day_of("block_start").alias("reading_date")
    ).agg(F.sum(bit_count("mask")).alias("n_readings"))
    return (
        fill_days(daily_counts, SERIES_KEYS)
        .fillna(0, ["n_readings"])
        .groupBy("kind", "reading_date")
        .agg(
            count("*").alias("n_active"),
            count_if(col("n_readings") > 0).alias("n_reporting"),
            count_if(col("n_readings") >= FULL_DAY_MIN_READINGS).alias("n_full"),
            F.sum("n_readings").alias("n_readings"),
        )
    )


def outage_incidents(outages: DataFrame, sites: DataFrame) -> DataFrame:
    """Merge the overlapping outages of each location into incidents.

    Outages last more than a day, so those starting on the same date always overlap. They are
    pre-aggregated, so each location's window has one row per date regardless of its meter count.
    """
    located_outages = with_location(outages, sites).withColumn(
        "start_date", clock.day_of("gap_start")
    )
    window = Window.partitionBy("location_id").orderBy("start_date")
    prev_max_end = F.max("last_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_incident_start = when(
        prev_max_end.isNull() | (col("first_start") > prev_max_end), col("first_start")
    )
    incidents = (
        located_outages.groupBy("location_id", "start_date")
        .agg(
            F.min("gap_start").alias("first_start"), F.max("gap_end").alias("last_end")
        )
        .withColumn("opening", new_incident_start)
        .select(
            "location_id",
            "start_date",
            F.max("opening").over(window).alias("incident_start"),
        )
    )
    return (
        located_outages.join(incidents, ["location_id", "start_date"])
        .groupBy("location_id", "incident_start")
        .agg(
            F.max("gap_end").alias("incident_end"),
            count("*").alias("n_gaps"),
            count_distinct(*SERIES_KEYS).alias("n_series"),
            F.sum("n_slots").alias("n_slots"),
        )
    )


def peer_underperformance(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the days on which a plant's relative output was below half its location's median.

    Daily output is normalized by the plant's median for that month, so that plants of different
    sizes are comparable.
    """
    month_window = Window.partitionBy("site_id", clock.month_of("reading_date"))
    daily = materialize(
        with_location(
            filter_full_days(daily_totals(filter_by_kind(readings, PRODUCTION))), sites
        )
        .withColumn("usual_kwh", median("kwh").over(month_window))
        .filter(col("usual_kwh") > 0)
        .withColumn("relative_output", try_divide("kwh", "usual_kwh"))
        .select("site_id", "reading_date", "location_id", "kwh", "relative_output")
    )
    peer_keys = ["location_id", "reading_date"]
    peer_medians = exact_median(daily, peer_keys, "relative_output").withColumnsRenamed(
        {"n_values": "n_peers", "median": "peer_median"}
    )
    return (
        daily.join(peer_medians.filter(col("n_peers") >= MIN_PEERS), peer_keys)
        .filter(
            col("relative_output") < UNDERPERFORMANCE_THRESHOLD * col("peer_median")
        )
        .select(*daily.columns, "n_peers", "peer_median")
    )
