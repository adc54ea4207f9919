"""Test stuck meter detection against a Python reference, and clipping on synthetic curves."""

import math
import random
from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql.functions import least, percentile

from sunledger.functions import clock
from sunledger.models.clipping import detect_clipped_days
from sunledger.operators.audits import stuck_meter_runs
from sunledger.queries.common import Fleet
from tests.support.tables import (
    READINGS_SCHEMA,
    SLOT,
    parse_ts,
    make_df,
    series,
    tuples,
)


def test_zero_reading_before_midnight_splits_stuck_run(spark):
    values = {parse_ts("2023-01-01 22:00") + step * SLOT: 1.0 for step in range(16)}
    runs_df = stuck_meter_runs(series({**values, "2023-01-01 23:50": 0.0}))
    expected = [(parse_ts("2023-01-01 22:00"), 8), (parse_ts("2023-01-02"), 8)]
    assert tuples(runs_df, "run_start", "n_readings") == expected


def test_stuck_runs_match_reference_implementation(spark):
    rng, readings, expected = random.Random(0), [], []
    for site_id in map(str, range(400)):
        minutes = {*range(-90, 90, 15), *rng.sample(range(-20, 20), rng.randrange(3))}
        runs: list[list] = []
        for minute in sorted(
            rng.sample(sorted(minutes), len(minutes) - rng.randrange(2))
        ):
            ts = parse_ts("2023-03-26") + timedelta(minutes=minute)
            kwh = rng.choice([1.0] * (1 if minute % 15 else 15) + [0.0, -1.0, 2.0])
            readings.append((site_id, "production", ts, kwh))
            if not runs or runs[-1][-1] != (ts - SLOT, kwh):
                runs.append([])
            runs[-1].append((ts, kwh))
        stuck_runs = (run for run in runs if len(run) >= 3 and run[0][1] > 0)
        expected += [
            (site_id, "production", r[0][0], r[-1][0], len(r), r[0][1])
            for r in stuck_runs
        ]
    assert tuples(stuck_meter_runs(make_df(READINGS_SCHEMA, readings), 3)) == sorted(
        expected
    )


def test_clipping_requires_midday_plateau_at_plant_limit(spark):
    def make_day_curve(start: str, limit: float, peak_slot: int = 48) -> dict:
        values = (math.cos((slot - peak_slot) * math.pi / 48) for slot in range(96))
        return {
            parse_ts(start) + n * SLOT: min(max(v, 0.0), limit)
            for n, v in enumerate(values)
        }

    clipped = make_day_curve("2023-06-01", 0.8)
    throttled = make_day_curve("2023-06-02", 0.3)
    night_peak = make_day_curve("2023-06-03", 0.8, peak_slot=20)
    incomplete = {
        ts: kwh for ts, kwh in make_day_curve("2023-06-04", 0.8).items() if ts.minute
    }
    (result,) = detect_clipped_days(
        series(clipped | throttled | night_peak | incomplete)
    ).collect()
    # Ten slots from noon the curve is at 0.793, which is still within 1% of the limit.
    assert result[3:7] == (
        3.2,
        21,
        parse_ts("2023-06-01 09:30"),
        parse_ts("2023-06-01 14:30"),
    )
    expected_loss = sum(make_day_curve("2023-06-01", 1.0).values()) - sum(
        clipped.values()
    )
    assert abs(result.lost_kwh - expected_loss) < 0.02 * expected_loss


def test_estimated_clipping_loss_approximates_true_loss(spark, large_fleet):
    unclipped_df = (
        Fleet(spark, large_fleet).readings().where("kind = 'production' AND kwh > 0")
    )
    site_window = Window.partitionBy("site_id")
    limit, p99 = (
        percentile("kwh", quantile).over(site_window) for quantile in (0.85, 0.99)
    )
    # Cap meter spikes: they are not real energy, so they should not count as clipping loss.
    clipped_df = unclipped_df.withColumns(
        {
            "true_loss": least("kwh", 2 * p99) - least("kwh", limit),
            "kwh": least("kwh", limit),
        }
    )
    true_loss_df = clipped_df.groupBy(
        "site_id", clock.day_of("ts").alias("reading_date")
    ).sum("true_loss")
    days = (
        detect_clipped_days(clipped_df.drop("true_loss"))
        .join(true_loss_df, ["site_id", "reading_date"])
        .toPandas()
    )
    assert (
        len(days) > 1000
        and days.lost_kwh.between(0, days.n_flat * days.limit_kw / 4).all()
    )
    assert (days.lost_kwh - days["sum(true_loss)"]).abs().sum() < 0.3 * days[
        "sum(true_loss)"
    ].sum()
