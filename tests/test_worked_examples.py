"""Queries on fleets small enough to work out on paper. All their data is made up for the tests."""

from datetime import date, timedelta
from typing import NamedTuple

import pytest

from sunledger.queries.registry import QUERIES
from tests.support.background import start_cases
from tests.support.tables import (
    SLOT,
    parse_ts,
    make_building,
    make_site,
    tuples,
    write_fleet,
)

IN, OUT = "injection", "production"
JUNE = date(2023, 6, 1)


def run(site_id: str, kind: str, start: str, *values: float) -> list[tuple]:
    return [
        (site_id, kind, parse_ts(start) + step * SLOT, kwh)
        for step, kwh in enumerate(values)
    ]


def make_delivery_rows(
    *runs: list[tuple], first_id: int = 0, hours: int = 24
) -> list[tuple]:
    rows = enumerate((row for own in runs for row in own), first_id)
    return [(number, *row, row[2] + timedelta(hours=hours)) for number, row in rows]


def make_installation(name: str, buildings: list, **brief) -> dict:
    return {"installation_id": name, "buildings": buildings, "brief": brief}


def cooperative() -> dict:
    """Seven sites with eight series and three installations. Each series has one reading."""
    kinds = {
        "a": [IN],
        "b": [IN],
        "c": [IN, OUT],
        "d": [OUT],
        "e": [IN],
        "f": [OUT],
        "g": [IN],
    }
    fields = "kwp", "area_m2", "kwh_per_year", "cost_chf"
    sheets = {
        "one": ([make_building("a", None)], (29.9, 180, 30_000, 60_000)),
        "two": (
            [make_building("b", "d"), make_building("c", "c")],
            (121.0, 740, 130_000, 200_000),
        ),
        "three": ([make_building("g", "f")], (97.5, 483, 100_000, 180_000)),
    }
    return {
        "sites": [
            make_site(name, **{k: name + k for k in own}) for name, own in kinds.items()
        ],
        "installations": [
            make_installation(n, b, **dict(zip(fields, f)))
            for n, (b, f) in sheets.items()
        ],
        "meter_readings": make_delivery_rows(
            *(run(n, k, "2023-01-01", 1.0) for n in kinds for k in kinds[n])
        ),
    }


def village() -> dict:
    """Three plants from a Thursday to a Saturday, under 4.8 kWh/m² a day. One is dead on Friday."""
    hours = (
        f"2023060{day}:{hour:02d}10,200" for day in (1, 2, 3) for hour in range(24)
    )
    preamble = [
        "Latitude (degrees):\t46.5 ",
        "Longitude: 181",
        "Longitude: 6",
        "time,G(h)",
    ]
    farm = [make_building("a", "a"), make_building(None, "b"), make_building("a", "a")]
    return {
        "sites": [make_site(name, None, name, location_id="lake") for name in "abc"]
        + [make_site("d", location_id="hill")],
        "installations": [
            make_installation(
                "farm",
                farm,
                kwp=80.0,
                kwh_per_year=86_400,
                cost_chf=1000,
                subsidy_chf=800,
            ),
            make_installation("shop", [make_building(None, "b")], kwp=50.0),
        ],
        "irradiance_lines": [
            ("lake", *line) for line in enumerate([*preamble, *hours], 1)
        ],
        "meter_readings": make_delivery_rows(
            run("a", OUT, "2023-06-01", *[1.0] * 288),
            run("a", IN, "2023-06-01", *[0.25] * 288),
            run("b", OUT, "2023-06-01", *[2.0] * 288),
            run("c", OUT, "2023-06-01", *[1.0] * 96, *[0.0] * 96, *[1.0] * 96),
        ),
    }


def flawed() -> dict:
    """One meter around the autumn clock change, a catalog with mistakes, and broken exports."""
    lines = [
        "header",
        "x;x;x;01.01.2023;00:00:00;x;x;x;x;1",
        "",
        "x;x;x;32.01.2023;00:00:00;x;x;x;x;1",
        "x;x;x;01.01.2023;00:15:00;x;x;x;x;one",
        "x;x;x;01.01.2023;0:0:0;x;x;x;x;2",
        "x;x;x;29.10.2023;02:00:00;x;x;x;x;0,5000001",
        "x;x;x;29.10.2023;02:15:00;x;x;x;x;2",
    ]
    return {
        "sites": [make_site("a", "same", "same", online_since="2023-09")],
        "installations": [
            make_installation(
                "farm", [make_building("ghost", "a"), make_building(None, "a")]
            )
        ],
        "export_files": [
            (name,) for name in ("same 1.csv", "same 2.csv", "same.txt", "other.csv")
        ],
        "export_lines": [("same 1.csv", *line) for line in enumerate(lines, 1)]
        + [("other.csv", 1, "")],
        "meter_readings": [
            *make_delivery_rows(
                run("a", OUT, "2023-10-29 02:00", 0.5, 0.25),
                run("a", OUT, "2023-10-29 02:00", 0.75, 0.25),
                run("a", OUT, "2023-10-30 06:00", *[1.0] * 60, 4.0, 4.5, -1.0),
                run("stray", IN, "2023-10-30 12:07", 0.0),
            ),
            *make_delivery_rows(
                run("a", OUT, "2023-10-29 02:00", 0.125), first_id=100, hours=400
            ),
            *make_delivery_rows(
                run("a", OUT, "2023-10-31 06:00", *[1.0] * 36), first_id=200, hours=337
            ),
        ],
    }


def patchy() -> dict:
    """Two neighbours whose outages overlap, and a plant with two readings thirteen months apart."""
    return {
        "sites": [make_site(name, None, name, location_id="lake") for name in "ab"]
        + [make_site("new", "n")],
        "installations": [make_installation("farm", [make_building("new", "a")])],
        "meter_readings": make_delivery_rows(
            run("a", OUT, "2023-01-01", *[1.0] * 96),
            run("a", OUT, "2023-01-04", *[3.0] * 96),
            run("b", OUT, "2023-01-02 23:45", 1.0),
            run("b", OUT, "2023-01-05", 2.0),
            run("c", IN, "2022-01-31", 1000.0),
            run("c", IN, "2023-02-01", 3000.0),
        ),
    }


class Example(NamedTuple):
    fleet: object
    rows: list[tuple]
    columns: str = "*"
    where: str = "true"


OUTAGE = (date(2023, 1, 2), date(2023, 1, 3), 2.0)
EXAMPLES = {
    "portfolio_totals": Example(cooperative, [(3, 248.4, 1403, 260.0, 440_000)]),
    "series_catalog": Example(
        cooperative,
        [(IN, *pair) for pair in enumerate("abceg", 1)]
        + [(OUT, *p) for p in enumerate("cdf", 1)],
        "kind kind_position site_id",
    ),
    "sites_by_kind": Example(cooperative, [("c",), ("d",), ("f",)], "site_id"),
    "series_availability": Example(
        cooperative,
        [(IN, name, name not in "df") for name in "abcdefg"]
        + [(OUT, name, name in "cdf") for name in "abcdefg"],
        "kind site_id available",
    ),
    "installation_series": Example(
        cooperative,
        [(1, IN, "b"), (1, OUT, "d"), (2, IN, "c"), (2, OUT, "c")],
        "building_no kind site_id",
        "installation_id = 'two'",
    ),
    "sunny_zero_days": Example(village, [("c", date(2023, 6, 2), 4.8, 96.0)]),
    "peer_underperformance": Example(
        village, [("c", date(2023, 6, 2), "lake", 0.0, 0.0, 3, 1.0)]
    ),
    "installation_yield": Example(
        village,
        [
            ("farm", 2023, 2, 864.0, 10.8, 1.0, 300 / 365),
            ("shop", 2023, 1, 576.0, 11.52, None, 300 / 365),
        ],
    ),
    "performance_ratio": Example(
        village,
        [("farm", JUNE, 3, 864.0, 14.4, 0.75), ("shop", JUNE, 3, 576.0, 14.4, 0.8)],
    ),
    "portfolio_rollup": Example(
        village,
        [
            ("a", 1, 0.288),
            ("all", 2, 0.864),
            ("b", 1, 0.576),
            ("farm", 2, 0.864),
            ("shop", 1, 0.576),
        ],
        "entity_id n_series mwh",
        "period = 'all' AND kind = 'production'",
    ),
    # 0.75 kWh is used in each of 120 peak and 168 other slots: 10.08 + 22.50 + 18.90 CHF.
    "installation_revenue": Example(
        village, [("farm", 2023, 72.0, 90.0, 126.0, 51.48, 25.74)]
    ),
    "fleet_load_curve": Example(
        village,
        [(IN, 1, 1.0), (OUT, 3, 12.0)],
        "kind n_series kw",
        "slot_start = TIMESTAMP_NTZ '2023-06-02 12:00'",
    ),
    "irradiance_pairs": Example(
        village,
        [(n, JUNE, "lake", 14.4, mwh) for n, mwh in zip("abc", (0.288, 0.576, 0.192))],
    ),
    "common_months": Example(
        village, [("a", JUNE, 0.288), ("b", JUNE, 0.576), ("c", JUNE, 0.192)]
    ),
    "year_overlay": Example(
        village,
        [("irradiance", "lake", 2023, 6, 14.4), (OUT, "c", 2023, 6, 0.192)],
        where="source_id > 'b'",
    ),
    "annual_with_irradiance": Example(village, [("lake", 2023, 1.056, 14.4, True)]),
    "series_summary": Example(
        village,
        [
            (IN, None, JUNE, 1, 0.072, 100.0),
            ("irradiance", "lake", JUNE, 1, None, None),
        ],
        "kind location_id last_month n_months total_mwh pct_complete",
        "kind <> 'production'",
    ),
    "location_summary": Example(
        village,
        [
            ("hill", None, None, 1, "no_file", 0, None, None, None),
            ("lake", 46.5, None, 3, "ok", 1, JUNE, JUNE, 14.4),
        ],
    ),
    "settings_rebuild": Example(
        village,
        [
            ("Plein été", 8.0, "#1f6f8b"),
            ("heating", 0.0, "#1f6f8b"),
            ("holidays", 0.0, "#1f6f8b"),
        ],
        "season kw site_colour",
        "site_id = 'b' AND slot = 95",
    ),
    "rejected_lines": Example(
        flawed,
        [(3, "no_date"), (4, "bad_timestamp"), (5, "bad_value"), (6, "duplicate")],
        "line_no reason",
    ),
    "unused_files": Example(
        flawed,
        [
            ("other.csv", "unknown_id", 1),
            ("same 2.csv", "shadowed", 0),
            ("same.txt", "not_csv", 0),
        ],
    ),
    "export_reconciliation": Example(
        flawed,
        [
            ("a", OUT, date(2023, 1, 1), 1, 0, 0, 0, 0.0, 0.001),
            ("a", OUT, date(2023, 10, 1), 0, 99, 1, 1, 0.10425, 0.0025),
        ],
        where="kind = 'production'",
    ),
    "reading_conflicts": Example(
        flawed,
        [("a", OUT, parse_ts("2023-10-29 02:00"), 3, 3, 0.5, 0.125, 0.125, 0.75)],
    ),
    "clock_change_audit": Example(
        flawed, [("a", OUT, date(2023, 10, 29), "autumn", 2, 0.75, 2, 1.0)]
    ),
    # Of 100 positive readings the 98th is 1.0, so 4.5 is a spike and 4.0 is not.
    "implausible_readings": Example(
        flawed,
        [
            (-1.0, True, False, False, False),
            (0.0, False, False, True, False),
            (0.25, False, True, False, False),
            (0.5, False, True, False, False),
            (4.5, False, False, False, True),
        ],
        "kwh is_negative is_night is_off_grid is_spike",
    ),
    "stuck_meter_runs": Example(
        flawed,
        [(parse_ts("2023-10-30 20:45"), 60), (parse_ts("2023-10-31 14:45"), 36)],
        "run_end n_readings",
    ),
    "peak_power": Example(
        flawed,
        [
            (1, parse_ts("2023-10-30 21:15"), 18.0),
            (2, parse_ts("2023-10-31 06"), 4.0),
            (3, parse_ts("2023-10-29 02"), 2.0),
        ],
        "peak_rank ts kw",
        "site_id = 'a'",
    ),
    "catalog_audit": Example(
        flawed,
        [
            *(
                ("a", IN, finding)
                for finding in ("no_building", "no_readings", "shared_file_id")
            ),
            *(
                ("a", OUT, it)
                for it in ("several_buildings", "shared_file_id", "wrong_start")
            ),
            ("ghost", IN, "dangling_reference"),
            ("stray", IN, "uncatalogued"),
        ],
    ),
    # 66 readings took 24 hours and 36 took 337.
    "delivery_latency": Example(
        flawed,
        [("unknown", date(2023, 10, 1), 102, 13716 / 102, 24.0, 337.0, 337.0, 36, 1)],
    ),
    "completeness_badge": Example(
        patchy,
        [
            ("a", OUT, 50.0, "bad", 1),
            ("b", OUT, 1.0, "bad", 1),
            ("new", IN, None, None, None),
        ],
    ),
    "installation_badges": Example(
        patchy,
        [
            ("a", 50.0, date(2023, 1, 1), date(2023, 1, 4), [OUTAGE]),
            ("new", None, None, None, None),
        ],
        "site_id pct_present start_date end_date gaps",
    ),
    "gap_filled_energy": Example(
        patchy,
        [("a", 0.384, 192, 0, 0.384), ("b", 0.003, 192, 188, 0.006)],
        "site_id measured_mwh n_missing n_unfilled estimated_mwh",
        "kind = 'production'",
    ),
    "rolling_annual_energy": Example(
        patchy,
        [
            (date(2022, 11, 1), 1.0, 1, False),
            (date(2022, 12, 1), 1.0, 1, True),
            (date(2023, 1, 1), 0.0, 0, True),
            (date(2023, 2, 1), 3.0, 1, True),
        ],
        "month_start mwh_12m n_months_with_data is_full_window",
        "site_id = 'c' AND month_start >= '2022-11-01'",
    ),
    "fleet_daily_coverage": Example(
        patchy,
        [
            (OUT, date(2023, 1, 1), 1, 1, 1, 96),
            (OUT, date(2023, 1, 2), 2, 1, 0, 1),
            (OUT, date(2023, 1, 3), 2, 0, 0, 0),
            (OUT, date(2023, 1, 4), 2, 1, 1, 96),
            (OUT, date(2023, 1, 5), 1, 1, 0, 1),
        ],
        where="kind = 'production'",
    ),
    "outage_incidents": Example(
        patchy,
        [("lake", parse_ts("2023-01-02"), parse_ts("2023-01-04 23:45"), 2, 2, 384)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    folders = {
        fleet: write_fleet(tmp_path_factory.mktemp(fleet.__name__), **fleet())
        for fleet in (cooperative, village, flawed, patchy)
    }

    def result(name: str) -> list[tuple]:
        fleet, _, columns, where = EXAMPLES[name]
        return tuples(
            QUERIES[name](spark, folders[fleet]).filter(where), *columns.split()
        )

    yield from start_cases(request, result)


@pytest.mark.parametrize("name", EXAMPLES)
def test_the_result_is_the_one_worked_out_by_hand(results, name):
    def near(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert results[name].result() == [
        tuple(map(near, row)) for row in EXAMPLES[name].rows
    ]
