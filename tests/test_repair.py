"""Test curve repair: slot origins against reference SQL, imputation on held-out days, and quarantine."""

import math
import random

import pytest

from sunledger.models import imputation
from sunledger.operators import audits
from sunledger.operators.packing import ensure_packed, unpack_rows
from sunledger.plans.repair import repair_curves
from sunledger.queries.models import curve_repair
from sunledger.queries.statements import load_statement
from sunledger.session import run_concurrently
from tests.support.background import start_cases
from tests.support.compare import assert_same, connect_duckdb
from tests.support.costs import measure_cost
from tests.support.tables import (
    READINGS_SCHEMA,
    SLOT,
    parse_ts,
    make_df,
    make_site,
    tuples,
)

ERROR_METRICS_SQL = """
SELECT count(*), sum(abs(kwh - test_kwh)), sum(abs(kwh - coalesce(typical, 0)))
FROM (
    SELECT *, avg(kwh) FILTER (test_kwh IS NULL) OVER (
        PARTITION BY site_id, kind, month(ts) % 12 // 3, hour(ts), minute(ts) // 15
    ) AS typical
    FROM curves WHERE origin = 'measured'
) WHERE test_kwh IS NOT NULL
"""
INVALID_ROWS_SQL = """
FROM curves
WHERE (test_kwh IS NOT NULL) <> (origin = 'measured' AND day(ts) % 5 = 0) OR kwh IS NULL
   OR NOT isfinite(coalesce(test_kwh, kwh)) OR if(origin = 'measured', test_kwh, kwh) < 0
"""
ORIGINS_SQL = """
SELECT site_id, kind, ts, origin, if(origin = 'measured', kwh, NULL) AS measured_kwh FROM curves
"""


@pytest.fixture(scope="module")
def repaired(request, spark, sample_fleet, awkward_fleet):
    def run_repair(name: str):
        folder = {"sample": sample_fleet, "awkward": awkward_fleet}[name]
        return connect_duckdb(folder).register(
            "curves", curve_repair(spark, folder).toArrow()
        )

    yield from start_cases(request, run_repair)


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_every_slot_has_measured_or_valid_imputed_value(repaired, name):
    conn = repaired[name].result()
    assert_same(
        *(
            conn.sql(sql).to_arrow_table()
            for sql in (ORIGINS_SQL, load_statement("slot_origins"))
        )
    )
    assert conn.sql(INVALID_ROWS_SQL).limit(3).fetchall() == []


@pytest.mark.parametrize("name", ["sample"])
def test_imputation_halves_typical_day_baseline_error(repaired, name):
    ((n_held_out, model_error, baseline_error),) = (
        repaired[name].result().sql(ERROR_METRICS_SQL).fetchall()
    )
    assert n_held_out > 10_000 and model_error < 0.5 * baseline_error


def test_outage_is_imputed_from_neighbour_without_leaking_held_out_readings(
    spark, tmp_path
):
    # Synthetic weather: a random brightness factor for each of 18 days.
    brightness = [random.Random(day).uniform(0.2, 1) for day in range(18)]
    daily_profile = [max(-math.cos(slot / 96 * math.tau), 0) for slot in range(96)]
    values = (
        day_factor * slot_factor
        for day_factor in brightness
        for slot_factor in daily_profile
    )
    ground_truth = {
        parse_ts("2023-06-01") + step * SLOT: kwh for step, kwh in enumerate(values)
    }
    faults = {parse_ts("2023-06-02 12:00"): 99.0, parse_ts("2023-06-02 12:07"): 0.5}
    faults |= {parse_ts("2023-06-03 10:00") + step * SLOT: 0.3 for step in range(8)}
    sites_df = make_df(
        "sites", [make_site(name, location_id="lake") for name in ("roof", "barn")]
    )
    empty_irradiance_df = make_df(
        "location_id string, ts timestamp_ntz, irr_wm2 double", []
    )

    def run_repair(holdout_scale: float) -> list[tuple]:
        roof_readings = {
            ts: kwh * (1 if ts.day % 5 else holdout_scale)
            for ts, kwh in ground_truth.items()
        } | faults
        rows = [
            ("roof", "production", ts, kwh)
            for ts, kwh in roof_readings.items()
            if ts.day not in (7, 8)
        ]
        rows += (
            ("barn", "production", ts, 5 * kwh) for ts, kwh in ground_truth.items()
        )
        curves = repair_curves(
            make_df(READINGS_SCHEMA, rows),
            empty_irradiance_df,
            sites_df,
            f"{tmp_path}/{holdout_scale}",
        )
        return tuples(curves.lookup("roof"), "ts", "origin", "kwh", "test_kwh")

    curve, perturbed_curve = run_concurrently(
        spark, lambda: run_repair(1), lambda: run_repair(0.5)
    )
    assert [row[3] for row in perturbed_curve] == pytest.approx(
        [row[3] for row in curve], abs=1e-9
    )
    assert {ts: kwh for ts, _, kwh, _ in curve} == pytest.approx(ground_truth, abs=0.02)
    quarantine_df = spark.read.parquet(f"{tmp_path}/1/quarantine")
    reasons = ["spike", "between_slots", *["stuck"] * 8]
    assert tuples(quarantine_df, "ts", "kwh", "reason") == list(
        zip(faults, faults.values(), reasons)
    )


def repair_synthetic_sites(spark, folder):
    """Repair 60 days of synthetic readings for three sites at one location."""
    readings_df = spark.range(3 * 5760, numPartitions=1).selectExpr(
        "string(id div 5760) AS site_id",
        "'production' AS kind",
        "TIMESTAMP_NTZ '2023-06-01' + INTERVAL 15 MINUTES * (id % 5760) AS ts",
        "double(id % 96 + id div 96 % 7) AS kwh",
    )
    sites_df = make_df(
        "sites", [make_site(name, location_id="lake") for name in "0123456789"]
    )
    empty_irradiance_df = make_df(
        "location_id string, ts timestamp_ntz, irr_wm2 double", []
    )
    return repair_curves(readings_df, empty_irradiance_df, sites_df, str(folder))


def test_only_output_curves_have_one_row_per_slot(spark, tmp_path):
    cost = measure_cost(spark, lambda: repair_synthetic_sites(spark, tmp_path))
    assert cost.shuffled < 3 * 5760 < cost.written < 1.5 * 3 * 5760


def test_estimates_are_independent_of_tile_size(spark, tmp_path, monkeypatch):
    def compute_estimates(sites_per_tile: int) -> list[float]:
        monkeypatch.setattr(imputation, "TILE_SITES", sites_per_tile)
        holdout_df = (
            repair_synthetic_sites(spark, tmp_path / str(sites_per_tile))
            .read()
            .dropna()
        )
        return [kwh for *_, kwh in tuples(holdout_df, "site_id", "ts", "test_kwh")]

    single_tile_estimates = compute_estimates(10)
    assert single_tile_estimates and compute_estimates(1) == pytest.approx(
        single_tile_estimates, abs=1e-9
    )


def test_stuck_runs_are_detected_across_midnight_boundary(spark):
    rows = [
        (
            str(offset),
            "production",
            parse_ts("2023-06-01") + (step - offset) * SLOT,
            0.3,
        )
        for offset in range(13)
        for step in range(8)
    ]
    candidates_df = audits.filter_stuck_candidates(
        ensure_packed(make_df(READINGS_SCHEMA, rows))
    )
    assert (
        tuples(audits.stuck_meter_runs(unpack_rows(candidates_df)), "n_readings")
        == [(8,)] * 13
    )
