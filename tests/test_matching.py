"""Test the optimized matching and grouping operators against brute-force results."""

import random
from datetime import timedelta

import numpy as np
import pytest

from sunledger.operators import grouping, matching
from tests.support.tables import (
    READINGS_SCHEMA,
    SLOT,
    parse_ts,
    make_df,
    make_site,
    tuples,
)

START = parse_ts("2023-01-01")


def test_outage_matching_is_exact_with_widespread_outages(spark):
    rng = random.Random(5)

    def sample_outage_weeks() -> set[int]:
        return {
            week for week in range(30) if rng.random() < (0.6 if week < 3 else 0.03)
        }

    def make_outages_df(key_col: str, weeks_by_key: dict[str, set[int]]):
        starts = [
            (name, START + timedelta(weeks=week))
            for name in weeks_by_key
            for week in weeks_by_key[name]
        ]
        schema = f"{key_col} string, kind string, gap_start timestamp_ntz, gap_end timestamp_ntz"
        return make_df(
            schema, [(name, "production", ts, ts + 300 * SLOT) for name, ts in starts]
        )

    file_outages = {f"file{i:03d}": sample_outage_weeks() for i in range(40)}
    site_outages = {f"site{i:03d}": sample_outage_weeks() for i in range(200)}
    expected = []
    for name, file_weeks in file_outages.items():
        scores = [
            (-len(file_weeks & weeks) / len(file_weeks | weeks), s)
            for s, weeks in site_outages.items()
            if file_weeks & weeks
        ]
        for rank, (score, site_id) in enumerate(sorted(scores)[:3], start=1):
            expected.append((name, rank, site_id, -score))
    matches_df = matching.match_by_outages(
        make_outages_df("file_name", file_outages),
        make_outages_df("site_id", site_outages),
    )
    assert (
        tuples(matches_df, "file_name", "match_rank", "site_id", "similarity")
        == expected
    )


def test_tiled_matching_equals_all_pairs_comparison(spark):
    rng = random.Random(6)

    def make_history() -> dict[int, float]:
        return {day: rng.randint(1, 999) / 1000 for day in rng.sample(range(14), 10)}

    meters = {f"m{i}": make_history() for i in range(7)} | {
        "m_flat": dict.fromkeys(range(14), 0.1)
    }
    plants = {f"p{i}": make_history() for i in range(9)} | {
        "p_flat": dict.fromkeys(range(14), 0.7)
    }
    plants |= {"twin_b": meters["m0"], "twin_a": meters["m0"]}
    readings = [
        (name, kind, START + timedelta(days=day) + slot * SLOT, kwh)
        for kind, histories in (("injection", meters), ("production", plants))
        for name, days in histories.items()
        for day, kwh in days.items()
        for slot in range(92)
    ]
    sites_df = make_df(
        "sites", [make_site(name, location_id="lake") for name in meters | plants]
    )

    expected = []
    for meter, meter_days in sorted(meters.items()):
        scores = []
        for plant, plant_days in plants.items():
            x, y = (
                [days[day] for day in sorted(meter_days.keys() & plant_days.keys())]
                for days in (meter_days, plant_days)
            )
            if len(x) >= 7 and len(set(x)) > 1 and len(set(y)) > 1:
                r = np.corrcoef(x, y)[0, 1]
                scores.append((-round(r, 6), plant, len(x), pytest.approx(r)))
        for rank, (_, *match) in enumerate(sorted(scores)[:3], start=1):
            expected.append((meter, rank, *match))
    matches_df = matching.match_by_daily_energy(
        make_df(READINGS_SCHEMA, readings),
        sites_df,
        make_df("installations", []),
        tile_size=3,
    )
    assert tuples(matches_df) == expected


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    materialize_calls = []
    materialize = grouping.materialize
    monkeypatch.setattr(
        grouping,
        "materialize",
        lambda df: materialize_calls.append(1) or materialize(df),
    )
    chain = [
        (f"chain{i + step:04d}", f"link{i}") for i in range(999) for step in (0, 1)
    ]
    star = [(f"star{i:04d}", "hub") for i in range(1000)]
    memberships_df = make_df(
        "node string, link string", chain + star + [("alone", "own")] * 2
    )
    labels_df = grouping.connected_components(memberships_df)
    components_df = labels_df.selectExpr(
        "regexp_extract(node, '[a-z]+', 0) AS name", "label"
    )
    assert tuples(components_df.groupBy("name", "label").count().drop("label")) == [
        ("chain", 1000),
        ("star", 1000),
    ]
    assert len(materialize_calls) < 25
