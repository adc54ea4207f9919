"""Streaming jobs that monitor completeness. State is one bit per timestamp, not the readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger.conventions import OUTAGE_SLOTS, SERIES_KEYS
from sunledger.functions import clock
from sunledger.operators import cleaning, completeness
from sunledger.session import run_concurrently
from sunledger.sources.folders import materialize
from sunledger.sources.store import Store, expand_scope_to_buckets

_SERIES_KEY_SCHEMA = "site_id string, kind string"
_TIME_RANGE_SCHEMA = "first_ts timestamp_ntz, last_ts timestamp_ntz"
_SERIES_MONTH_KEYS = [*SERIES_KEYS, "month_start"]


class Coverage:
    """Tracks each series' timestamps with a valid reading, as bitmasks and covered intervals.

    A batch is merged only with the bitmasks of its own series and months. For the rest of those
    series' history, jobs read just the intervals (``stretches``), about one row per month.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{_SERIES_KEY_SCHEMA}, block_start timestamp_ntz, mask bigint"
        key = [*SERIES_KEYS, "block_start"]
        self.presence = Store(
            spark, f"{folder}/presence", schema, key, time="block_start"
        )
        self.stretches = self.presence.companion(
            f"{folder}/stretches",
            f"{_SERIES_KEY_SCHEMA}, {_TIME_RANGE_SCHEMA}, present bigint",
            [*SERIES_KEYS, "first_ts"],
            time="first_ts",
        )

    def update(self, batch_df: DataFrame) -> DataFrame:
        """Process one micro-batch and return all covered intervals of the series it affects."""
        presence_store = self.presence
        interval_store = self.stretches
        blocks_df = materialize(completeness.presence(cleaning.filter_valid(batch_df)))
        months_df = blocks_df.select(
            *SERIES_KEYS, clock.month_of("block_start").alias("month_start")
        )
        months_df, scope = months_df.distinct(), presence_store.scope_of(blocks_df)

        def read_affected_months(store: Store, time_col: str) -> DataFrame:
            df = store.current(scope).withColumn(
                "month_start", clock.month_of(time_col)
            )
            return df.join(months_df, _SERIES_MONTH_KEYS, "left_semi").drop(
                "month_start"
            )

        stored_df = read_affected_months(presence_store, "block_start")
        merged_df = materialize(
            completeness.merge_presence(stored_df.unionByName(blocks_df))
        )

        def recompute_intervals() -> None:
            recomputed_df = materialize(completeness.merge_monthly_stretches(merged_df))
            affected_df = read_affected_months(interval_store, "first_ts").unionByName(
                recomputed_df
            )
            interval_store.replace_within(
                scope, affected_df.select(interval_store.key), recomputed_df
            )

        run_concurrently(
            presence_store.spark,
            lambda: presence_store.replace_within(
                scope, merged_df.select(presence_store.key), merged_df
            ),
            recompute_intervals,
        )
        history_df = interval_store.read(expand_scope_to_buckets(scope))
        return history_df.join(months_df.select(*SERIES_KEYS), SERIES_KEYS, "left_semi")


class Completeness:
    """Maintains completeness metrics and a grade for each series."""

    SCHEMA = f"""{_SERIES_KEY_SCHEMA}, {_TIME_RANGE_SCHEMA}, expected bigint, present bigint, pct_missing double,
        grade string"""

    def __init__(self, spark: SparkSession, folder: str):
        self.coverage = Coverage(spark, folder)
        self.table = self.coverage.stretches.companion(
            f"{folder}/grades", self.SCHEMA, SERIES_KEYS
        )

    def update(self, batch_df: DataFrame) -> None:
        """Process one micro-batch."""
        spans_df = completeness.spans(self.coverage.update(batch_df))
        self.table.upsert(
            spans_df.withColumn(
                "grade", completeness.grade_completeness(col("pct_missing"))
            )
        )

    def result(self) -> DataFrame:
        """Return one row for each series that has readings."""
        return self.table.current()


class GapAlerts:
    """Maintains one alert per outage. Late readings can shrink, split or retract an alert."""

    SCHEMA = f"{_SERIES_KEY_SCHEMA}, gap_start timestamp_ntz, gap_end timestamp_ntz, n_slots bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self.coverage = Coverage(spark, folder)
        key = [*SERIES_KEYS, "gap_start"]
        self.table = self.coverage.stretches.companion(
            f"{folder}/alerts", self.SCHEMA, key
        )

    def update(self, batch_df: DataFrame) -> None:
        """Process one micro-batch.

        A late first reading can shift a series' whole time grid, so all its alerts are recomputed.
        """
        intervals_df = materialize(self.coverage.update(batch_df))
        alerts_df = completeness.find_gaps_between(intervals_df, OUTAGE_SLOTS)
        self.table.replace(intervals_df.select(*SERIES_KEYS), alerts_df)

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.table.current()
