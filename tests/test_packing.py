"""Test that packing preserves every timestamp and avoids per-row date arithmetic for regular readings."""

from sunledger.functions import clock
from sunledger.operators import packing
from tests.support.tables import parse_ts, tuples

EXPECTED_PACK_STARTS = {
    "1969-12-31 23:45": "1969-12-31 21:00",
    "2023-03-26 02:30": "2023-03-26 00:00",
    "2023-03-26 03:00": "2023-03-26 03:00",
    "2023-10-29 05:52:07": "2023-10-29 03:07:07",
}


def readings(spark):
    return spark.createDataFrame(
        [(parse_ts(ts), 1.0) for ts in EXPECTED_PACK_STARTS],
        "ts timestamp_ntz, kwh double",
    )


def test_packs_align_to_wall_clock_time_and_keep_null_timestamps(spark):
    df = readings(spark)
    assert tuples(df.select(clock.floor_timestamp("ts", 15)))[-1] == (
        parse_ts("2023-10-29 05:45"),
    )
    null_ts_df = df.selectExpr("NULL", "kwh")
    packs = packing.pack_rows(df.union(null_ts_df), [], kwh="max(kwh)").collect()
    assert len(packs) == 5 and {pack.ts for pack in packs} == {
        None,
        *map(parse_ts, EXPECTED_PACK_STARTS.values()),
    }


def test_unpack_generates_timestamp_sequence_once_per_pack(spark):
    df = readings(spark)
    unpacked_df = packing.unpack_rows(packing.pack_rows(df, [], kwh="max(kwh)"))
    assert tuples(unpacked_df) == tuples(df)
    assert (
        "posexplode(sequence("
        in unpacked_df._jdf.queryExecution().optimizedPlan().toString()
    )
