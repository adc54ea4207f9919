import math

from sunledger.operators import cleaning
from sunledger.operators.packing import unpack_rows
from tests.support.tables import parse_ts, make_df, series, tuples

NOON = parse_ts("2023-06-01 12:00")


def deliveries(*rows: tuple[int, float | None, str]):
    return make_df(
        "meter_readings",
        [(i, "roof", "production", NOON, kwh, parse_ts(day)) for i, kwh, day in rows],
    )


def test_invalid_rows_are_dropped_before_deduplication(spark):
    values = (None, math.nan, math.inf, -0.5, 7.0)
    df = deliveries(*((i, kwh, "2023-06-02") for i, kwh in enumerate(values)))
    assert tuples(cleaning.clean_readings(df), "kwh") == [(-0.5,)]
    assert tuples(cleaning.filter_invalid(df), "reading_id") == [(0,), (1,), (2,)]


def test_deduplication_keeps_latest_delivery_and_breaks_ties_by_lowest_id(spark):
    min_id = -(2**63)
    df = deliveries(
        (5, 1.0, "2023-06-02"), (9, 2.0, "2023-07-01"), (min_id, 3.0, "2023-07-01")
    )
    assert tuples(
        unpack_rows(cleaning.deduplicate_keep_latest(df)), "reading_id", "kwh"
    ) == [(min_id, 3.0)]


def test_timestamp_in_session_time_zone_dst_gap_is_preserved(spark):
    features_df = cleaning.calendar_features(series({"2020-03-29 02:29": 1.0}))
    assert tuples(features_df.drop("site_id", "kind", "kwh")) == [
        (parse_ts("2020-03-29 02:29"), 2020, 3, 89, 2, 9, "spring")
    ]


def test_year_range_filter_is_inclusive(spark):
    timestamps = (
        "2017-12-31 23:59:59",
        "2018-01-01",
        "2023-12-31 23:59:59.9",
        "2024-01-01",
    )
    readings_df = series({ts: float(index) for index, ts in enumerate(timestamps)})
    for df in (readings_df, cleaning.calendar_features(readings_df)):
        assert tuples(cleaning.filter_by_year_range(df), "kwh") == [(1.0,), (2.0,)]
