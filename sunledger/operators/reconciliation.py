"""Diff stored readings against an export to preview a reload, which overwrites whole series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, when, zip_with

from sunledger.conventions import SERIES_KEYS
from sunledger.functions import clock
from sunledger.functions.numbers import sum_as_mwh
from sunledger.operators.packing import unpack_rows
from sunledger.sources.folders import materialize

TOLERANCE_KWH = 1e-6
CHANGE_TYPES = ("added", "lost", "changed", "same")


def diff_readings(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """Return the ``change`` type and both values for every timestamp of the exported series.

    Both inputs must be packed.
    """
    exported = materialize(
        exported.select(*SERIES_KEYS, "ts", col("kwh").alias("export_kwh"))
    )
    exported_series = materialize(exported.select(*SERIES_KEYS).distinct())
    stored = stored.join(exported_series, SERIES_KEYS, "left_semi")
    joined = stored.withColumnRenamed("kwh", "stored_kwh").join(
        exported, [*SERIES_KEYS, "ts"], "full"
    )

    def classify_change(old: Column, new: Column) -> Column:
        return (
            when(F.abs(old - new) > TOLERANCE_KWH, "changed")
            .when(old.isNotNull() & new.isNotNull(), "same")
            .when(old.isNotNull(), "lost")
            .when(new.isNotNull(), "added")
        )

    value_cols = ["stored_kwh", "export_kwh"]
    changes = zip_with(
        *(coalesce(name, array()) for name in value_cols), classify_change
    )
    return unpack_rows(
        materialize(
            joined.select(*SERIES_KEYS, "ts", changes.alias("change"), *value_cols)
        )
    )


def summarize_monthly_changes(diff: DataFrame) -> DataFrame:
    """Count each of ``CHANGE_TYPES`` and sum stored and exported energy per series and month."""
    return (
        diff.groupBy(*SERIES_KEYS, clock.month_of("ts").alias("month_start"))
        .agg(
            *(
                count_if(col("change") == name).alias(f"n_{name}")
                for name in CHANGE_TYPES
            ),
            sum_as_mwh("stored_kwh").alias("stored_mwh"),
            sum_as_mwh("export_kwh").alias("export_mwh"),
        )
        .fillna(0.0)
    )
