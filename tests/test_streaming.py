"""Tests for late, duplicate and out-of-order batches, and recovery from mid-batch failures."""

import math

import pytest
from sunledger.streaming.exports import ExportIngest
from sunledger.streaming.quality import Completeness, GapAlerts
from tests.support.tables import parse_ts, make_df, tuples


def make_batch(
    *rows: tuple[int, str, float],
    site_id="roof",
    kind="production",
    received_at="2023-02-02",
):
    records = [
        (i, site_id, kind, parse_ts(ts), kwh, parse_ts(received_at))
        for i, ts, kwh in rows
    ]
    return make_df("meter_readings", records)


def test_backfilled_gap_improves_completeness_grade(spark, tmp_path):
    job = Completeness(spark, str(tmp_path))
    job.update(make_batch((1, "2022-12-31 23:45", 1.0), (2, "2023-01-01 00:15", 1.0)))
    assert tuples(job.result(), "pct_missing", "grade") == [(33.33, "bad")]
    job.update(make_batch((3, "2023-01-01 00:00", 1.0), (4, "2023-01-01 00:15", 1.0)))
    assert tuples(job.result(), "pct_missing", "grade") == [(0.0, "good")]


def test_late_readings_split_shrink_and_clear_gap_alert(spark, tmp_path):
    job = GapAlerts(spark, str(tmp_path))
    for days, gap_lengths in (
        ([1, 9], [767]),
        ([4], [287, 479]),
        ([2, 8], [383]),
        ([6], []),
    ):
        job.update(make_batch(*((day, f"2023-01-0{day}", 1.0) for day in days)))
        assert [n for (n,) in tuples(job.result(), "n_slots")] == gap_lengths


def test_retrying_partially_applied_batch_clears_only_its_own_alert(spark, tmp_path):
    def simulate_crash(*_):
        raise OSError("power cut")

    boundary_rows = (1, "2023-01-30", 1.0), (2, "2023-02-03", 1.0)
    late_df = make_batch((3, "2023-02-01", 1.0))
    failing_job = GapAlerts(spark, str(tmp_path))
    failing_job.update(
        make_batch(*boundary_rows).union(make_batch(*boundary_rows, kind="injection"))
    )
    failing_job.coverage.stretches.replace_within = simulate_crash
    with pytest.raises(OSError, match="power cut"):
        failing_job.update(late_df)

    restarted_job = GapAlerts(spark, str(tmp_path))
    restarted_job.update(late_df)
    assert tuples(restarted_job.result(), "kind", "n_slots") == [("injection", 383)]
