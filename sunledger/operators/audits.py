"""Data quality checks on parsed data: conflicts, DST changes, anomalies and catalog consistency."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    equal_null,
    explode,
    floor,
    hour,
    lag,
    lead,
    lit,
    log2,
    max_by,
    min_by,
    month,
    row_number,
    sequence,
    when,
)

from sunledger.conventions import SERIES_KEYS, SLOTS_PER_HOUR
from sunledger.functions import ColumnOrName, clock, to_column, map_lookup
from sunledger.functions.numbers import safe_divide, integer_divide
from sunledger.operators.catalog import get_catalogued_series, get_referenced_series
from sunledger.operators.ordering import order_statistic
from sunledger.operators.packing import (
    PACK_SLOTS,
    ensure_packed,
    partition_by_series_year,
    pack_rows,
    unpack_rows,
)
from sunledger.operators.sieve import split_by_candidate_keys
from sunledger.sources.folders import materialize

# DST transitions occur in this hour on the last Sunday of these months.
CLOCK_CHANGE_HOUR = 2
CLOCK_CHANGES = {3: "spring", 10: "autumn"}

NIGHT_HOURS = (23, 0, 1, 2, 3)
# A spike exceeds SPIKE_FACTOR times the SPIKE_PERCENTILE of the series' positive readings.
SPIKE_FACTOR = 4
SPIKE_PERCENTILE = 98
_LEVEL_BANDS_PER_DOUBLING = 8

STUCK_READINGS = 2 * SLOTS_PER_HOUR
SUNNY_THRESHOLD_KWH_M2 = 0.5

_READING_KEYS = [*SERIES_KEYS, "ts"]


def reading_conflicts(deliveries: DataFrame) -> DataFrame:
    """Find the timestamps that have conflicting values within a series in valid deliveries."""
    value_ranges = unpack_rows(
        pack_rows(deliveries, SERIES_KEYS, lowest="min(kwh)", highest="max(kwh)")
    )
    conflict_keys = materialize(
        value_ranges.filter(col("lowest") < col("highest")).select(*_READING_KEYS)
    )
    return (
        deliveries.join(conflict_keys, _READING_KEYS, "left_semi")
        .select(*_READING_KEYS, "reading_id", "kwh")
        .distinct()
        .groupBy(*_READING_KEYS)
        .agg(
            count("*").alias("n_deliveries"),
            count_distinct("kwh").alias("n_values"),
            min_by("kwh", "reading_id").alias("kept_kwh"),
            max_by("kwh", "reading_id").alias("latest_kwh"),
            F.min("kwh").alias("min_kwh"),
            F.max("kwh").alias("max_kwh"),
        )
    )


def clock_change_audit(deliveries: DataFrame) -> DataFrame:
    """Summarize each meter's valid deliveries for the hour of each DST transition.

    A second pass is a timestamp's second row, if it arrived in the same delivery as the first. In
    autumn these are real readings that keep-first deduplication drops.
    """
    day = col("change_date")
    # Both months have 31 days, so their last Sunday falls on the 25th or later.
    is_change_day = (
        month(day).isin(*CLOCK_CHANGES) & (dayofweek(day) == 1) & (F.day(day) >= 25)
    )
    arrival_window = Window.partitionBy(*_READING_KEYS).orderBy("reading_id")
    is_change_hour = hour("ts") == CLOCK_CHANGE_HOUR
    is_first_pass = is_change_hour & (col("pass_no") == 1)
    is_second_pass = is_change_hour & (col("received_at") == col("first_received_at"))
    return (
        deliveries.withColumn("change_date", clock.day_of("ts"))
        .filter(is_change_day)
        .distinct()
        .withColumn("pass_no", row_number().over(arrival_window))
        .filter(col("pass_no") <= 2)
        .withColumn("first_received_at", lag("received_at").over(arrival_window))
        .groupBy(*SERIES_KEYS, "change_date")
        .agg(
            map_lookup(CLOCK_CHANGES, month(day)).alias("clock_change"),
            count_if(is_first_pass).alias("n_kept"),
            F.sum(when(is_first_pass, col("kwh")).otherwise(0.0)).alias("kept_kwh"),
            count_if(is_second_pass).alias("n_second_pass"),
            F.sum(when(is_second_pass, col("kwh")).otherwise(0.0)).alias("dropped_kwh"),
        )
    )


def implausible_readings(readings: DataFrame) -> DataFrame:
    """Find readings that are negative, positive at night, off the 15-minute grid, or spikes.

    Accepts packed or unpacked readings.
    """
    kwh = col("kwh")
    is_off_grid = clock.slot_offset("ts") != clock.slots(0)
    is_candidate = is_off_grid | (array_min(kwh) < 0) | (array_max(kwh) > 0)
    candidates = materialize(
        partition_by_series_year(ensure_packed(readings).filter(is_candidate))
    )
    flags = {
        "is_negative": kwh < 0,
        "is_night": (kwh > 0) & hour("ts").isin(*NIGHT_HOURS),
        "is_off_grid": is_off_grid,
        "is_spike": is_spike(),
    }
    return (
        unpack_rows(
            candidates.join(
                materialize(compute_spike_baselines(candidates)), SERIES_KEYS, "left"
            )
        )
        .select(
            *_READING_KEYS, "kwh", *(flag.alias(name) for name, flag in flags.items())
        )
        .filter(reduce(or_, map(col, flags)))
    )


def compute_spike_baselines(readings: DataFrame) -> DataFrame:
    """Compute ``full_kwh``, the ``SPIKE_PERCENTILE`` of each series' positive readings.

    Series without a positive reading are omitted. The input may be packed and is scanned twice. The
    first pass builds a coarse histogram, so the second only has to rank the values in the bucket
    that contains the percentile.
    """
    bucket = floor(log2("kwh") * _LEVEL_BANDS_PER_DOUBLING)
    bucket_size = col("count")
    series_window = Window.partitionBy(*SERIES_KEYS)
    target_rank = integer_divide(
        F.sum(bucket_size).over(series_window) * SPIKE_PERCENTILE + 99, 100
    )
    n_below = F.sum(bucket_size).over(series_window.orderBy("wide_band")) - bucket_size
    target_buckets = materialize(
        unpack_rows(readings)
        .filter(col("kwh") > 0)
        .groupBy(*SERIES_KEYS, bucket.alias("wide_band"))
        .count()
        .withColumn("rank", target_rank - n_below)
        .filter(col("rank").between(1, bucket_size))
        .drop("count")
    )
    candidates = unpack_rows(readings.join(target_buckets, SERIES_KEYS)).filter(
        bucket == col("wide_band")
    )
    baselines = order_statistic(
        candidates, [*SERIES_KEYS, "rank"], "kwh", lambda _: [col("rank")]
    )
    return baselines.select(*SERIES_KEYS, col("statistic").alias("full_kwh"))


def is_spike(kwh: ColumnOrName = "kwh") -> Column:
    """Flag readings above ``SPIKE_FACTOR`` times the :func:`compute_spike_baselines` value."""
    return coalesce(to_column(kwh) > SPIKE_FACTOR * col("full_kwh"), lit(False))


def stuck_meter_runs(
    readings: DataFrame, min_readings: int = STUCK_READINGS
) -> DataFrame:
    """Find runs of consecutive slots in which a meter repeats the same positive value.

    Runs are first detected within each day. Only segments that are long enough or touch a day
    boundary are then merged across midnight, so no task sorts a whole series. Boundary segments are
    kept regardless of their value, because they may interrupt a run.
    """
    day_window = Window.partitionBy(*SERIES_KEYS, "day").orderBy("ts")

    def matches_neighbour(offset: int) -> Column:
        is_same_value = lead("kwh", offset).over(day_window) == col("kwh")
        is_adjacent = lead("ts", offset).over(day_window) == col("ts") + clock.slots(
            offset
        )
        return coalesce(is_same_value & is_adjacent, lit(False))

    flagged = readings.withColumn("day", clock.day_of("ts")).withColumns(
        {
            "opening": when(~matches_neighbour(-1), col("ts")),
            "closes_run": ~matches_neighbour(1),
            "closes_day": lead("ts").over(day_window).isNull(),
        }
    )
    is_positive = col("kwh") > 0
    is_long_run = is_positive & (
        clock.count_slots_between("piece_start", "ts") >= min_readings
    )
    segments = (
        flagged.withColumn("piece_start", F.max("opening").over(day_window))
        .withColumn("day_start", F.min("ts").over(day_window))
        .filter("closes_run")
        .filter(
            is_long_run | col("closes_day") | (col("piece_start") == col("day_start"))
        )
    )

    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("ts")
    continues_run = (
        (lag("day").over(series_window) != col("day"))
        & (lag("kwh").over(series_window) == col("kwh"))
        & (lag("ts").over(series_window) + clock.slots(1) == col("piece_start"))
    )
    return (
        segments.withColumn(
            "opening", when(continues_run, None).otherwise(col("piece_start"))
        )
        .withColumn("run_start", F.max("opening").over(series_window))
        .groupBy(*SERIES_KEYS, "run_start", "kwh")
        .agg(F.max("ts").alias("run_end"))
        .withColumn("n_readings", clock.count_slots_between("run_start", "run_end"))
        .filter(is_positive & (col("n_readings") >= min_readings))
        .select(*SERIES_KEYS, "run_start", "run_end", "n_readings", "kwh")
    )


def filter_stuck_candidates(packs: DataFrame) -> DataFrame:
    """Prefilter packs to whole days, keeping all where :func:`stuck_meter_runs` could match.

    However pack boundaries split a run, one pack holds at least half of ``STUCK_READINGS``. Only
    the run's first and last segments can be shorter, and they extend at most into adjacent days.
    """
    kwh = col("kwh")
    min_length = STUCK_READINGS // 2
    run_conditions = (
        reduce(
            and_,
            (kwh[start + offset] == kwh[start] for offset in range(1, min_length)),
            kwh[start] > 0,
        )
        for start in range(PACK_SLOTS - min_length + 1)
    )
    day = clock.day_of("ts")
    candidate_days = explode(sequence(day - 1, day + 1)).alias("ts")
    return split_by_candidate_keys(
        packs,
        packs.filter(reduce(or_, run_conditions)).select(*SERIES_KEYS, candidate_days),
        *SERIES_KEYS,
        day
    )[0]


def sunny_zero_days(site_days: DataFrame) -> DataFrame:
    """Find sunny days on which a reporting plant produced nothing.

    ``lost_kwh`` is estimated from the plant's average yield on sunny days with production.
    """
    is_producing = col("max_kwh") > 0
    site_window = Window.partitionBy("site_id")
    total_kwh, total_irradiance = (
        F.sum(when(is_producing, col(name))).over(site_window)
        for name in ("kwh", "sun")
    )
    return (
        site_days.filter(col("sun") >= SUNNY_THRESHOLD_KWH_M2)
        .withColumn("lost_kwh", col("sun") * safe_divide(total_kwh, total_irradiance))
        .filter(~is_producing)
        .select("site_id", "reading_date", col("sun").alias("kwh_m2"), "lost_kwh")
    )


def catalog_audit(
    sites: DataFrame, installations: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Report inconsistencies between the site catalog, the fact sheets and valid deliveries."""
    series_starts = materialize(
        deliveries.groupBy(*SERIES_KEYS).agg(F.min("ts").alias("first_ts"))
    )
    site_starts = series_starts.groupBy("site_id").agg(
        clock.month_label(F.min("first_ts")).alias("start")
    )
    series = get_catalogued_series(sites).select(
        *SERIES_KEYS, "file_id", "online_since"
    )
    file_id_counts = series.groupBy("file_id").agg(count("*").alias("n_users"))
    building_counts = (
        get_referenced_series(installations)
        .groupBy(*SERIES_KEYS)
        .agg(count("*").alias("n_buildings"))
    )

    is_catalogued = col("file_id").isNotNull()
    has_readings = col("first_ts").isNotNull()
    is_referenced = col("n_buildings").isNotNull()
    checks = {
        "shared_file_id": col("n_users") > 1,
        "no_readings": is_catalogued & ~has_readings,
        "uncatalogued": has_readings & ~is_catalogued,
        "no_building": is_catalogued & ~is_referenced,
        "dangling_reference": is_referenced & ~is_catalogued,
        "several_buildings": col("n_buildings") > 1,
        "wrong_start": is_catalogued
        & has_readings
        & ~equal_null("online_since", "start"),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return (
        series.join(file_id_counts, "file_id")
        .join(site_starts, "site_id", "left")
        .join(series_starts, SERIES_KEYS, "full")
        .join(building_counts, SERIES_KEYS, "full")
        .select(*SERIES_KEYS, explode(findings).alias("finding"))
    )
