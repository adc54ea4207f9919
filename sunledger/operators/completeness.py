"""Completeness metrics and gap detection for each series.

Only the timestamps matter here, not the values, so everything is derived from :func:`presence`: a
bitmap with one bit per timestamp, aggregated by half day before any shuffle. Setting a bit is
idempotent, so the input need not be deduplicated, and the expected slots are never materialized.

A series' grid is the 15-minute steps from its first reading up to its last. Off-grid readings
count as present, but fill no slot.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    getbit,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from sunledger.conventions import (
    GRADE_LIMITS,
    OUTAGE_SLOTS,
    SERIES_KEYS,
    SLOTS_PER_DAY,
    WORST_GRADE,
)
from sunledger.functions import clock
from sunledger.functions.numbers import divide_half_even, sum_as_mwh, integer_divide
from sunledger.session import repartition_for_parallelism

BLOCK_SLOTS = SLOTS_PER_DAY // 2
SLOTS_PER_CHUNK = 30 * SLOTS_PER_DAY


def presence(df: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Encode the timestamps of valid rows as bitmap blocks: ``block_start, mask``.

    Bit ``i`` of the mask is set if there is a reading ``i`` slots after the block's start.
    Timestamps offset from the quarter hour get separate blocks, which start at the same offset.
    """
    slots = df.select(
        *keys,
        clock.slot_number("ts").alias("slot_no"),
        clock.slot_offset("ts").alias("phase"),
    )
    block_start = clock.slot_start(col("block_no") * BLOCK_SLOTS) + col("phase")
    return (
        slots.groupBy(
            *keys, integer_divide("slot_no", BLOCK_SLOTS).alias("block_no"), "phase"
        )
        .agg(expr(f"bit_or(shiftleft(1L, int(slot_no % {BLOCK_SLOTS})))").alias("mask"))
        .select(*keys, block_start.alias("block_start"), "mask")
    )


def merge_presence(blocks: DataFrame) -> DataFrame:
    """Merge the :func:`presence` bitmaps of several batches with a bitwise OR."""
    return blocks.groupBy(*SERIES_KEYS, "block_start").agg(bit_or("mask").alias("mask"))


def stretches(
    blocks: DataFrame, min_gap: int = OUTAGE_SLOTS, keys: list[str] = SERIES_KEYS
) -> DataFrame:
    """Convert bitmap blocks to intervals: ``first_ts, last_ts, present``.

    Blocks are split so that no interval contains a gap of ``min_gap`` or more slots.
    """
    mask = col("mask")

    def set_bits_excluding(neighbour_mask: Column) -> Column:
        boundary_mask = mask.bitwiseAND(bitwise_not(neighbour_mask))
        positions = sequence(lit(0), lit(BLOCK_SLOTS - 1))
        return F.filter(positions, lambda bit: getbit(boundary_mask, bit) == 1)

    def build_interval(first: Column, last: Column, n_present: Column) -> Column:
        return struct(
            (col("block_start") + clock.slots(first)).alias("first_ts"),
            (col("block_start") + clock.slots(last)).alias("last_ts"),
            n_present.cast("bigint").alias("present"),
        )

    low_bit = bit_count(mask.bitwiseAND(-mask) - 1)
    high_bit = length(F.bin(mask)) - 1
    intervals = array(build_interval(low_bit, high_bit, bit_count(mask)))
    if min_gap < BLOCK_SLOTS:
        runs = zip_with(
            set_bits_excluding(shiftleft(mask, 1)),
            set_bits_excluding(shiftright(mask, 1)),
            lambda first, last: build_interval(first, last, last - first + 1),
        )
        intervals = when(
            high_bit - low_bit + 1 - bit_count(mask) >= min_gap, runs
        ).otherwise(intervals)
    return blocks.select(*keys, inline(intervals))


def merge_monthly_stretches(blocks: DataFrame) -> DataFrame:
    """Merge the intervals from :func:`stretches` within each month, except across an outage.

    This leaves about one row per series and month, which is enough to derive spans and outages.
    """
    group_keys = [*SERIES_KEYS, "phase", "month"]
    window = Window.partitionBy(*group_keys).orderBy("first_ts")
    n_missing = clock.count_slots_between(lag("last_ts").over(window), "first_ts") - 2
    return (
        stretches(blocks)
        .withColumns(
            {
                "phase": clock.slot_offset("first_ts"),
                "month": clock.month_of("first_ts"),
            }
        )
        .withColumn("follows_outage", n_missing >= OUTAGE_SLOTS)
        .withColumn("n_outages", count_if("follows_outage").over(window))
        .groupBy(*group_keys, "n_outages")
        .agg(*_span_aggregates())
        .drop("phase", "month", "n_outages")
    )


def _span_aggregates() -> list[Column]:
    bounds = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    return [*bounds, F.sum("present").alias("present")]


def spans(intervals: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Aggregate each series' intervals into one span with ``expected, missing, pct_missing``."""
    pct_missing = divide_half_even(100 * col("missing"), col("expected"), 2)
    return (
        intervals.groupBy(*keys)
        .agg(*_span_aggregates())
        .withColumn("expected", clock.count_slots_between("first_ts", "last_ts"))
        .withColumn("missing", col("expected") - col("present"))
        .withColumn("pct_missing", pct_missing.cast("double"))
    )


def find_gaps_between(
    intervals: DataFrame, min_slots: int, keys: list[str] = SERIES_KEYS
) -> DataFrame:
    """Find gaps of at least ``min_slots`` after the intervals aligned with their series' grid."""
    grids = spans(intervals, keys).select(
        *keys,
        clock.slot_offset("first_ts").alias("phase"),
        (col("first_ts") + clock.slots(col("expected"))).alias("grid_end"),
    )
    window = Window.partitionBy(*keys, "phase").orderBy("first_ts")
    next_start = coalesce(lead("first_ts").over(window), "grid_end")
    return (
        intervals.withColumn("phase", clock.slot_offset("first_ts"))
        .join(grids, [*keys, "phase"])
        .select(
            *keys,
            (col("last_ts") + clock.slots(1)).alias("gap_start"),
            (next_start - clock.slots(1)).alias("gap_end"),
        )
        .withColumn("n_slots", clock.count_slots_between("gap_start", "gap_end"))
        .filter(col("n_slots") >= min_slots)
    )


def completeness(blocks: DataFrame) -> DataFrame:
    """Compare each series' reading count with the number of slots in its grid.

    Off-grid readings can make ``present`` exceed ``expected``.
    """
    return spans(stretches(blocks)).select(
        *SERIES_KEYS,
        clock.day_of("first_ts").alias("start_date"),
        clock.day_of("last_ts").alias("end_date"),
        "expected",
        "present",
        "missing",
        "pct_missing",
    )


def gap_runs(
    blocks: DataFrame, min_slots: int = 1, keys: list[str] = SERIES_KEYS
) -> DataFrame:
    """Find maximal runs of ``min_slots`` or more missing slots: ``gap_start, gap_end, n_slots``."""
    return find_gaps_between(stretches(blocks, min_slots, keys), min_slots, keys)


def find_outages(blocks: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Find gaps of two days or more."""
    return gap_runs(blocks, OUTAGE_SLOTS, keys)


def significant_gaps(gaps: DataFrame, min_slots: int = OUTAGE_SLOTS) -> DataFrame:
    """Return each series' long gaps as date ranges, ranked by rounded length, then start time."""
    days = divide_half_even(col("n_slots"), lit(SLOTS_PER_DAY), 1).cast("double")
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(desc("days"), "gap_start")
    return (
        gaps.filter(col("n_slots") >= min_slots)
        .withColumn("days", days)
        .select(
            *SERIES_KEYS,
            row_number().over(rank_window).alias("gap_rank"),
            clock.day_of("gap_start").alias("start_date"),
            clock.day_of("gap_end").alias("end_date"),
            "days",
        )
    )


def explode_missing_slots(gaps: DataFrame) -> DataFrame:
    """Return one row per missing slot. Long gaps are chunked and repartitioned before exploding."""
    last_step = col("n_slots") - 1
    chunks = gaps.withColumn(
        "first", explode(sequence(lit(0), last_step, lit(SLOTS_PER_CHUNK)))
    )
    steps = sequence("first", least(col("first") + SLOTS_PER_CHUNK - 1, last_step))
    return (
        repartition_for_parallelism(chunks, [*SERIES_KEYS, "gap_start", "first"])
        .withColumn("step", explode(steps))
        .select(*SERIES_KEYS, (col("gap_start") + clock.slots(col("step"))).alias("ts"))
    )


def quality_report(blocks: DataFrame) -> DataFrame:
    """Return :func:`completeness` with each series' ranked outages nested in ``gaps``."""
    gap = struct("start_date", "end_date", "days").alias("gap")
    ranked_gaps = sort_array(collect_list(struct("gap_rank", gap)))["gap"]
    gaps = (
        significant_gaps(find_outages(blocks))
        .groupBy(*SERIES_KEYS)
        .agg(ranked_gaps.alias("gaps"))
    )
    report = completeness(blocks).join(gaps, SERIES_KEYS, "left")
    return report.withColumn("gaps", coalesce("gaps", array()))


def grade_completeness(
    pct_missing: Column, limits: Mapping[str, float] = GRADE_LIMITS
) -> Column:
    """Map a percentage of missing data to a grade. Null input returns null."""
    grade_cases = [when(pct_missing < limit, grade) for grade, limit in limits.items()]
    return coalesce(*grade_cases, when(pct_missing.isNotNull(), WORST_GRADE))


def completeness_badge(series: DataFrame, report: DataFrame) -> DataFrame:
    """Add each series' badge columns from :func:`quality_report`; null if it has no readings."""
    return with_detailed_badge(series, report).drop("start_date", "end_date", "gaps")


def with_detailed_badge(series: DataFrame, report: DataFrame) -> DataFrame:
    """Like :func:`completeness_badge`, plus the date range and outages, longest first."""
    pct_present = F.round(100 - col("pct_missing").cast("decimal(20,2)"), 1)
    return series.join(report, SERIES_KEYS, "left").select(
        *series.columns,
        pct_present.cast("double").alias("pct_present"),
        grade_completeness(col("pct_missing")).alias("grade"),
        array_size("gaps").cast("bigint").alias("n_gaps"),
        "start_date",
        "end_date",
        "gaps",
    )


def gap_filled_energy(readings: DataFrame, missing_slots: DataFrame) -> DataFrame:
    """Compute the measured energy and the imputed energy of ``missing_slots`` per month.

    A missing slot is imputed with the series' mean for that quarter hour and season. It contributes
    nothing if the series has no readings for that combination.
    """
    month = clock.month_of("ts").alias("month_start")
    slot_totals = (
        readings.unionByName(missing_slots, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS, month, clock.slot_of_day("ts").alias("slot"))
        .agg(
            F.sum("kwh").alias("kwh"),
            count("kwh").alias("n_readings"),
            count_if(col("kwh").isNull()).alias("n_missing"),
        )
    )
    season_window = Window.partitionBy(
        *SERIES_KEYS, clock.season_of("month_start"), "slot"
    )
    mean_kwh = try_divide(
        F.sum("kwh").over(season_window), F.sum("n_readings").over(season_window)
    )
    n_unfilled = when(col("usual_kwh").isNull(), col("n_missing"))
    return (
        slot_totals.withColumn("usual_kwh", mean_kwh)
        .groupBy(*SERIES_KEYS, "month_start")
        .agg(
            sum_as_mwh("kwh").alias("measured_mwh"),
            F.sum("n_missing").alias("n_missing"),
            F.sum(n_unfilled).alias("n_unfilled"),
            sum_as_mwh(col("usual_kwh") * col("n_missing")).alias("estimated_mwh"),
        )
        .fillna(0)
    )
