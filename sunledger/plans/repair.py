"""Build gap-free curves by quarantining faulty readings and imputing faulty and missing slots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, dayofmonth, lit, when

from sunledger.conventions import SERIES_KEYS
from sunledger.functions import clock
from sunledger.models.imputation import METER_ZONE, estimate_slots
from sunledger.operators import audits, completeness
from sunledger.operators.packing import (
    ensure_packed,
    partition_by_series_year,
    pack_rows,
    unpack_rows,
)
from sunledger.operators.sieve import split_by_candidate_keys
from sunledger.session import run_concurrently
from sunledger.sources.folders import materialize, tidy
from sunledger.sources.outputs import Outputs
from sunledger.sources.store import Store, open_readings_store

# Readings from every fifth day of the month are held out to evaluate imputation accuracy.
TEST_DAY_STEP = 5


def repair_curves(
    readings: DataFrame,
    samples: DataFrame,
    sites: DataFrame,
    folder: str,
    meter_zone: str = METER_ZONE,
) -> Store:
    """Write the ``curves`` and ``quarantine`` tables to ``folder`` and return the ``curves`` store.

    ``curves`` contains every slot of every series. Its ``origin`` is either ``measured`` or, where
    ``kwh`` is imputed, ``missing``, ``spike`` or ``stuck``. Measured slots on holdout days also have
    ``test_kwh``, the value that would have been imputed. ``quarantine`` contains each reading
    excluded from the curves, with its ``reason``: ``spike``, ``stuck`` or ``between_slots``.

    The input may be packed or unpacked. Readings stay packed in all shuffles and temporary tables.
    """
    spark = readings.sparkSession
    reason = col("reason")
    curves = open_readings_store(
        spark, f"{folder}/curves", "origin string, test_kwh double"
    )
    with tidy():
        flagged_df = flag_suspect_readings(
            materialize(partition_by_series_year(ensure_packed(readings)))
        )
        quarantine_df = unpack_rows(flagged_df.filter(reason.isNotNull())).select(
            *SERIES_KEYS, "ts", "kwh", "reason"
        )
        bitmaps, _ = run_concurrently(
            spark,
            lambda: materialize(completeness.presence(unpack_rows(flagged_df))),
            lambda: Outputs(spark, folder).write("quarantine", quarantine_df),
        )
        missing_slots = completeness.explode_missing_slots(
            completeness.gap_runs(bitmaps)
        )
        missing_df = pack_rows(missing_slots, SERIES_KEYS, kwh="max(0d)").withColumn(
            "reason", lit("missing")
        )
        slots = (
            flagged_df.filter(~reason.eqNullSafe("between_slots"))
            .unionByName(materialize(missing_df), allowMissingColumns=True)
            .withColumn("is_measured", reason.isNull())
            .withColumn(
                "is_held_out", reason.isNull() & (dayofmonth("ts") % TEST_DAY_STEP == 0)
            )
        )
        curves.overwrite(
            estimate_slots(slots, samples, sites, meter_zone).select(
                *SERIES_KEYS,
                "ts",
                when(reason.isNull(), col("kwh"))
                .otherwise(col("estimate"))
                .alias("kwh"),
                coalesce(reason, lit("measured")).alias("origin"),
                when(col("is_held_out"), col("estimate")).alias("test_kwh"),
            )
        )
    return curves


def flag_suspect_readings(packed_df: DataFrame) -> DataFrame:
    """Add the series' ``full_kwh`` and a rejection ``reason`` (null if valid) to each packed row.

    A packed row whose readings have different reasons is split into one row per reason.
    """
    spark = packed_df.sparkSession

    def find_stuck_slots() -> DataFrame:
        runs = audits.stuck_meter_runs(
            unpack_rows(audits.filter_stuck_candidates(packed_df))
        )
        spans = runs.withColumnsRenamed(
            {"run_start": "gap_start", "n_readings": "n_slots"}
        )
        return materialize(
            pack_rows(
                completeness.explode_missing_slots(spans),
                SERIES_KEYS,
                is_stuck="max(true)",
            )
        )

    def compute_series_stats() -> DataFrame:
        series_starts = (
            unpack_rows(packed_df)
            .groupBy(*SERIES_KEYS)
            .agg(F.min("ts").alias("first_ts"))
        )
        return materialize(
            series_starts.join(
                audits.compute_spike_baselines(packed_df), SERIES_KEYS, "left"
            )
        )

    stats_df, stuck_df = run_concurrently(spark, compute_series_stats, find_stuck_slots)
    reason = (
        when(clock.slot_offset("ts") != clock.slot_offset("first_ts"), "between_slots")
        .when(audits.is_spike(), "spike")
        .when(col("is_stuck"), "stuck")
    )
    is_suspect = (
        (clock.slot_offset("ts") != clock.slot_offset("first_ts"))
        | audits.is_spike(array_max("kwh"))
        | col("is_stuck").isNotNull()
    )
    candidate_df, remaining_df = split_by_candidate_keys(
        packed_df.join(stats_df, SERIES_KEYS), stuck_df, *SERIES_KEYS, "ts"
    )
    enriched_df = candidate_df.join(stuck_df, [*SERIES_KEYS, "ts"], "left").unionByName(
        remaining_df, allowMissingColumns=True
    )
    suspect_df = unpack_rows(enriched_df.filter(is_suspect)).withColumn(
        "reason", reason
    )
    valid_df = enriched_df.filter(~is_suspect).select(
        *SERIES_KEYS, "ts", "kwh", "full_kwh"
    )
    repacked_df = pack_rows(
        suspect_df, [*SERIES_KEYS, "full_kwh", "reason"], kwh="max(kwh)"
    )
    return materialize(valid_df.unionByName(repacked_df, allowMissingColumns=True))
