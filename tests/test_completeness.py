import itertools
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from sunledger.operators import completeness
from tests.support.tables import (
    READINGS_SCHEMA,
    SLOT,
    parse_ts,
    make_df,
    series,
    tuples,
)


def make_presence_blocks(*timestamps: str | datetime):
    return completeness.presence(series(dict.fromkeys(timestamps, 1.0)))


@pytest.mark.parametrize(
    ("times", "counts", "missing"),
    [
        (["00:00"], (1, 1, 0, 0.0), []),
        (["00:00", "00:07", "00:15"], (2, 3, -1, -50.0), []),
        (["00:00", "00:50"], (4, 2, 2, 50.0), ["00:15", "00:30", "00:45"]),
    ],
)
def test_off_grid_reading_counts_as_present_but_fills_no_slot(
    spark, times, counts, missing
):
    presence_df = make_presence_blocks(*(f"2023-05-01 {time}" for time in times))
    report_df = completeness.completeness(presence_df)
    assert tuples(report_df, "expected", "present", "missing", "pct_missing") == [
        counts
    ]
    missing_slots_df = completeness.explode_missing_slots(
        completeness.gap_runs(presence_df)
    )
    assert [f"{ts:%H:%M}" for (ts,) in tuples(missing_slots_df, "ts")] == missing


def test_gaps_are_ranked_by_rounded_days_then_start_time(spark):
    steps = (SLOT * (n_missing + 1) for n_missing in (191, 192, 193, 216))
    presence_df = make_presence_blocks(
        *itertools.accumulate(steps, initial=parse_ts("2023-01-01"))
    )
    gaps_df = completeness.significant_gaps(completeness.gap_runs(presence_df))
    assert tuples(gaps_df, "gap_rank", "start_date", "days") == [
        (1, date(2023, 1, 7), 2.2),
        (2, date(2023, 1, 3), 2.0),
        (3, date(2023, 1, 5), 2.0),
    ]


def test_grade_thresholds_are_two_and_fifteen_percent(spark):
    pct_df = make_df("pct double", [(None,), (1.99,), (2.0,), (14.99,), (15.0,)])
    graded_rows = tuples(
        pct_df.select("pct", completeness.grade_completeness(col("pct")))
    )
    assert [grade for _, grade in graded_rows] == [None, "good", "warn", "warn", "bad"]


def test_pct_missing_rounds_half_to_even(spark):
    df = spark.range(20_000).selectExpr(
        "explode(array(1, 3)) AS site_id",
        "'production' AS kind",
        "TIMESTAMP_NTZ '2023-01-01' + INTERVAL 15 MINUTES * id AS ts",
        "id",
    )
    presence_df = completeness.presence(df.filter("id NOT BETWEEN 1 AND site_id"))
    report_df = completeness.completeness(presence_df)
    assert tuples(report_df, "missing", "pct_missing") == [(1, 0.0), (3, 0.02)]


def test_quality_report_over_nine_years_of_local_time_readings(spark):
    """Check known totals: every series skips the spring DST hour, and two share long outages."""
    cases = [
        ("2017-06-24", False, 315_552, 315_516, 0.01),
        ("2017-11-29", False, 300_384, 300_348, 0.01),
        ("2018-01-11", False, 296_256, 296_220, 0.01),
        ("2018-01-31", True, 294_336, 264_928, 9.99),
        ("2018-02-05", True, 293_856, 264_448, 10.01),
        ("2022-06-24", False, 140_256, 140_240, 0.01),
    ]
    outages = [
        (date(2019, 8, 1), date(2020, 3, 31), 244.0),
        (date(2020, 7, 1), date(2020, 8, 31), 62.0),
    ]
    reading_date = col("ts").cast("date")
    in_outage = reading_date.between(*outages[0][:2]) | reading_date.between(
        *outages[1][:2]
    )
    readings_df = (
        make_df("site_id string, failed boolean", cases)
        .selectExpr("*", "'production' AS kind", "explode(sequence(0, 320000)) AS step")
        .withColumn(
            "ts", expr("to_timestamp_ntz(site_id) + INTERVAL 15 MINUTES * step")
        )
        .filter((reading_date <= date(2026, 6, 23)) & ~(col("failed") & in_outage))
        .filter(
            "NOT (month(ts) = 3 AND day(ts) >= 25 AND dayofweek(ts) = 1 AND hour(ts) = 2)"
        )
    )
    report_df = completeness.quality_report(
        completeness.presence(readings_df).checkpoint()
    )
    assert tuples(
        report_df, "site_id", "expected", "present", "pct_missing", "gaps"
    ) == [
        (start, *counts, outages if has_outages else [])
        for start, has_outages, *counts in cases
    ]


def expected_gap_runs(
    timestamps: set[datetime],
) -> list[tuple[datetime, datetime, int]]:
    first_ts = min(timestamps)
    grid = (
        first_ts + step * SLOT
        for step in range((max(timestamps) - first_ts) // SLOT + 1)
    )
    groups = itertools.groupby(grid, lambda slot: slot in timestamps)
    runs = (list(group) for is_present, group in groups if not is_present)
    return [(run[0], run[-1], len(run)) for run in runs]


TIME_STEPS = st.one_of(
    st.integers(0, 3).map(lambda n: n * SLOT),
    st.integers(40, 100).map(lambda n: n * SLOT),
    st.sampled_from(
        [timedelta(microseconds=1), timedelta(minutes=5), timedelta(minutes=10)]
    ),
)
TIME_STEP_LISTS = st.lists(TIME_STEPS, max_size=40)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(TIME_STEP_LISTS, min_size=25, max_size=25), st.sampled_from([1, 2, 45]))
def test_gap_runs_match_reference_implementation(spark, step_lists, min_slots):
    ts_by_site = {
        f"{index:02d}": list(
            itertools.accumulate(steps, initial=parse_ts("1969-12-31 11:15"))
        )
        for index, steps in enumerate(step_lists)
    }
    df = make_df(
        READINGS_SCHEMA,
        [
            (site, "production", ts, 1.0)
            for site in ts_by_site
            for ts in ts_by_site[site]
        ],
    )
    runs_df = completeness.gap_runs(completeness.presence(df), min_slots)
    assert tuples(runs_df.drop("kind")) == [
        (site, *run)
        for site, timestamps in ts_by_site.items()
        for run in expected_gap_runs(set(timestamps))
        if run[2] >= min_slots
    ]
