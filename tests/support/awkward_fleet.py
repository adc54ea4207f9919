"""Input tables for a small fleet of sites, covering edge cases and data quality issues.

All names, ids and readings are synthetic, and the malformed lines are intentional.
"""

import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta

from tests.support.tables import (
    EXPORT_HEADER,
    SLOT,
    parse_ts,
    make_building,
    make_export_line,
    make_site,
)

DAY = timedelta(days=1)

# These ranges cover DST transitions in two years, a year boundary, and the days up to the reporting date.
DATE_RANGES = (
    ("2022-03-22", 12),
    ("2023-03-22", 12),
    ("2023-10-27", 4),
    ("2023-12-29", 5),
)
RECENT_DATE_RANGES = (("2024-04-11", 4),)


def make_edge_case_tables() -> dict[str, list]:
    """Build the six input tables, with their rows shuffled deterministically."""
    files = _make_export_files()
    tables = {
        "sites": _make_sites(),
        "installations": _make_installations(),
        "meter_readings": _make_deliveries(),
        "export_files": [
            (name, encoding, parse_ts(timestamp))
            for name, encoding, timestamp, _ in files
        ],
        "export_lines": _number_lines({name: lines for name, _, _, lines in files}),
        "irradiance_lines": _number_lines(_make_irradiance_files()),
    }
    for rows in tables.values():
        random.Random(1).shuffle(rows)
    return tables


def _number_lines(files: dict[str, list[str | None]]) -> list[tuple]:
    return [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, start=1)
        if line is not None
    ]


def _iter_timestamps(date_ranges, step: timedelta = SLOT) -> Iterator[datetime]:
    for start, days in date_ranges:
        yield from (
            parse_ts(start) + index * step for index in range(int(days * (DAY / step)))
        )


def _simulate_irradiance(ts: datetime) -> float:
    """Return synthetic irradiance in kW/m², with day-to-day weather variation."""
    elevation_factor = math.sin((ts.hour + ts.minute / 60 - 6) * math.pi / 12)
    return max(elevation_factor, 0.0) * (0.25 + 0.05 * (ts.toordinal() * 7 % 11))


def _make_sites() -> list[dict]:
    north = {"location_id": "north"}
    return [
        make_site(
            "a",
            "id-a-in",
            "id-a-out",
            site_name="Rue Été 1",
            online_since="2022-03",
            **north,
        ),
        make_site(
            "b",
            None,
            "b7",
            site_name=" RUE\N{NO-BREAK SPACE} ÉTÉ 1\t",
            site_order=9,
            **north,
        ),
        make_site(
            "c/1 é",
            "b7",
            "c+%41[1]",
            site_name="<Hall> & Co",
            online_since="2022-13",
            **north,
        ),
        make_site(
            "d", "d-first", "d-second", site_name=" ", online_since="2030-01", **north
        ),
        make_site(
            "_e",
            "silent",
            "e:1",
            site_name="",
            online_since="2017-11\n",
            location_id="dark",
        ),
        make_site(
            "f",
            "absent",
            "junk",
            online_since=" 2020-01",
            site_order=-5,
            location_id="broken",
        ),
        make_site(
            "g",
            None,
            "headless",
            site_name="Rue Ete 1",
            online_since="2017-12",
            files=None,
        ),
        make_site("h", None, "headless", site_order=2**40, location_id="_gaps 1"),
        make_site("A", site_name="Elsewhere"),
        make_site("tiny"),
    ]


def _make_installations() -> list[dict]:
    def installation(installation_id: str, buildings: list | None, **brief) -> dict:
        return {
            "installation_id": installation_id,
            "buildings": buildings,
            "brief": brief or None,
        }

    int32_max = 2**31 - 1
    return [
        installation(
            "one",
            [make_building("a", "a")],
            kwp=10.0,
            kwh_per_year=9000,
            cost_chf=int32_max,
        ),
        installation(
            "two",
            [make_building("a", "b", "x"), None, make_building("a", "b", "x")],
            kwp=20.0,
        ),
        installation(
            "both",
            [make_building(None, "b"), make_building("ghost", "c/1 é")],
            kwp=math.nan,
        ),
        installation(
            "stray",
            [make_building("stray", "ghost")],
            kwp=5.0,
            kwh_per_year=0,
            cost_chf=int32_max,
        ),
        installation(
            "other",
            [make_building("_e", "ghost"), {"label": "shed"}],
            kwp=0.0,
            area_m2=70,
        ),
        installation("shared", [make_building("c/1 é", "a")], kwp=10.0),
        installation("hall", [make_building("c/1 é", "c/1 é")], kwp=5.0),
        installation("bare", []),
        installation("unknown", None),
    ]


def _make_deliveries() -> list[tuple]:
    rows = []

    def add_reading(
        site_id: str, kind: str, ts: datetime | None, kwh: float | None, delay=DAY
    ) -> None:
        received_at = parse_ts(f"{ts:%F} 04:00" if ts else "2023-01-01") + delay
        rows.append((3 * len(rows) + 10, site_id, kind, ts, kwh, received_at))

    # Earlier invalid rows must not take precedence over valid rows with the same timestamps.
    for index, kwh in enumerate((None, math.nan, math.inf, -math.inf)):
        add_reading("a", "production", parse_ts("2022-03-23 12:00") + index * SLOT, kwh)
        add_reading("f", "production", parse_ts("2022-03-23 12:00") + index * SLOT, kwh)
    add_reading("a", "production", None, 1.0)

    rng = random.Random(2)
    for ts in _iter_timestamps(DATE_RANGES + RECENT_DATE_RANGES):
        day = f"{ts:%F}"
        for site_id, kwp in (("a", 10), ("b", 20), ("c/1 é", 5), ("d", 8)):
            kwh = round(_simulate_irradiance(ts) * kwp * rng.uniform(0.19, 0.21), 3)
            if site_id == "a" and day in ("2022-03-27", "2023-03-26") and ts.hour == 2:
                continue
            if site_id == "b" and (day == "2023-03-29" or day >= "2024-04-13"):
                kwh = 0.0
            if site_id == "c/1 é" and parse_ts("2023-03-23 23:00") <= ts <= parse_ts(
                "2023-03-25 00:45"
            ):
                kwh = 0.5
            if site_id == "d" and ts.year > 2022:
                kwh = round(kwh * 0.6, 3)
            if site_id != "d" or ts.year < 2024:
                add_reading(site_id, "production", ts, kwh)
            if site_id != "b":
                arrival_delay = 300 * DAY if day == "2023-03-30" else DAY
                add_reading(
                    site_id,
                    "injection",
                    ts,
                    max(round(kwh - 0.04 * kwp, 3), 0.0),
                    arrival_delay,
                )

    for index in range(4):
        repeated_ts = parse_ts("2023-10-29 02:00") + index * SLOT
        add_reading("a", "production", repeated_ts, 0.002)
        add_reading("a", "production", repeated_ts, 0.004)
        add_reading("b", "production", repeated_ts, 0.003, 50 * DAY)
    add_reading("a", "production", parse_ts("2022-03-24 00:00"), -0.0)
    add_reading("a", "production", parse_ts("2022-03-24 12:07"), 99.0)
    add_reading("a", "injection", parse_ts("2022-03-25 12:00"), 7.0, 740 * DAY)

    # A series on its own time grid, with a half-second offset and gaps of 191, 192, 193 and 216 slots.
    ts = parse_ts("2017-12-27 00:05:00.5")
    for missing_slots in (0, 191, 0, 192, 193, 216, 1, 46, 47):
        ts += (missing_slots + 1) * SLOT
        add_reading("_e", "production", ts, 0.25)
    add_reading("_e", "production", ts + timedelta(minutes=50), -0.125)
    # Constant-value runs: minimum length across midnight, too short, and split by an off-grid timestamp.
    for start, run_length in (
        ("2020-12-31 23", 8),
        ("2021-01-02 10", 7),
        ("2021-01-03 10", 12),
    ):
        for index in range(run_length):
            add_reading("_e", "injection", parse_ts(start) + index * SLOT, 0.75)
    add_reading("_e", "injection", parse_ts("2021-01-03 11:20"), 0.75)
    # Years with no readings, or whose values sum to zero.
    for timestamp, kwh in (
        ("2019-01-31", 1000.0),
        ("2019-03-01", 1000.0),
        ("2021-01-01", 1000.0),
    ):
        add_reading("h", "production", parse_ts(timestamp), kwh)
    for index, kwh in enumerate((0.1, 0.2, -0.3)):
        add_reading("h", "production", parse_ts("2023-07-01") + index * SLOT, kwh)
    add_reading("g", "production", parse_ts("2024-02-29 03:59:59"), 2.0)
    add_reading("tiny", "production", parse_ts("2023-06-01 12:00"), 0.001)
    add_reading("g", "injection", parse_ts("2016-06-01"), 0.0)
    add_reading("stray", "injection", parse_ts("2020-03-29 02:15"), 1.0)
    for minute in (0, 7, 15):
        add_reading(
            "b", "heat", parse_ts("2023-05-01") + timedelta(minutes=minute), 1.5
        )

    # The lowest id can arrive last, and a row can arrive exactly at or just past the lateness threshold.
    rows.append(
        (
            1,
            "a",
            "production",
            parse_ts("2024-04-14 17:45"),
            0.0,
            parse_ts("2024-04-15 09:00"),
        )
    )
    rows.append(
        (
            2,
            "a",
            "production",
            parse_ts("2022-03-26 12:00"),
            3.0,
            parse_ts("2024-04-15 09:00"),
        )
    )
    rows.append(
        (
            3,
            "f",
            "injection",
            parse_ts("2023-03-12 02:30"),
            1.0,
            parse_ts("2023-03-26 02:30"),
        )
    )
    rows.append(
        (
            4,
            "f",
            "injection",
            parse_ts("2023-03-12 02:45"),
            1.0,
            parse_ts("2023-03-26 02:45:01"),
        )
    )
    return rows + rows[::50]


def _make_export_files() -> list[tuple[str, str, str, list[str | None]]]:
    def build_csv_lines(scale: float, *date_ranges: tuple[str, float]) -> list[str]:
        lines = (
            make_export_line(ts, round(_simulate_irradiance(ts) * scale, 3))
            for ts in _iter_timestamps(date_ranges)
        )
        return [EXPORT_HEADER, *lines]

    export_ranges = (
        ("2022-03-27", 1),
        ("2022-04-01", 1),
        ("2023-03-26", 1),
        ("2023-12-31", 2),
    )
    nbsp = "\N{NO-BREAK SPACE}"
    edge_case_lines = [
        "x;x;x;29.10.2023;02:00:00;x;x;x;x;oops",
        "x;x;x;29.10.2023;02:00:00;x;x;x;x;1,5",
        "x;x;x;29.10.2023;2:0:0;x;x;x;x;9,0",
        f"x;x;x;{nbsp}29.10.2023\t; 02:15:00 ;x;x;x;é;2.75{nbsp}",
        '"a; ""b""";"x";"x";"29.10.2023";"02:30:00";"";"";"";"";"-0,5";"long; remark"',
        "x;x;x;29.10.2023;02:45:00;x;x;x;x;+,5e1;" + "remark " * 2000,
        EXPORT_HEADER,
        "",
        "   ",
        ";;;;;;;;;",
        "#x;x;x;29.10.2023;03:00:00;x;x;x;x;1.",
        "x;x;x;29.10.2023;03:15:00",
        *(
            f"x;x;x;{day};04:00:00;x;x;x;x;1"
            for day in ("31.02.2023", "1.1.2023", "29.10.2023x")
        ),
        *(
            f"x;x;x;29.10.2023;{time};x;x;x;x;1"
            for time in ("24:00:00", "04:00:60", "04:00", "")
        ),
        *(
            f"x;x;x;29.10.2023;05:00:00;x;x;x;x;{value}"
            for value in (
                "NaN",
                "inf",
                "1.5d",
                "1.234,5",
                "1e999",
                "0x1p3",
                "-",
                "",
                "١",
            )
        ),
    ]
    wide_space_line = "x;x;x;29.10.2023;06:00:00;x;x;x;x;\N{IDEOGRAPHIC SPACE}4"
    return [
        (
            "export id-a-out (1).csv",
            "latin-1",
            "2024-01-05",
            build_csv_lines(2, *export_ranges) + edge_case_lines,
        ),
        ("id-a-out.csv", "utf-8", "2024-01-01", build_csv_lines(9, ("2021-01-01", 1))),
        (
            "id-a-in.CSV",
            "utf-8-bom",
            "2024-01-02",
            [*build_csv_lines(1, *export_ranges), *edge_case_lines, wide_space_line],
        ),
        (
            "old id-a-in.csv",
            "utf-8",
            "2024-01-09",
            build_csv_lines(9, ("2021-01-01", 1)),
        ),
        (
            "a id-a-in.csv.bak",
            "utf-8",
            "2024-01-02",
            build_csv_lines(9, ("2021-01-01", 1)),
        ),
        (
            "_b7_b7.csv",
            "latin-1",
            "2024-01-03",
            [*build_csv_lines(4, *export_ranges[:3]), wide_space_line],
        ),
        (
            "c+%41[1] {é}*.csv",
            "utf-8",
            "2024-01-03",
            ["", *build_csv_lines(3, ("2017-12-31", 2))[1:]],
        ),
        ("d-first.csv", "utf-8", "2024-01-04", build_csv_lines(5, *export_ranges[1:])),
        (
            "d-second.csv",
            "utf-8",
            "2024-01-04",
            build_csv_lines(2, ("2019-06-01", 1), *export_ranges[1:]),
        ),
        (
            "e:1.Csv",
            "utf-8",
            "2024-01-06",
            build_csv_lines(0, ("2022-03-01", 0.1), *export_ranges[1:3]),
        ),
        ("silent 2.csv", "utf-8", "2024-01-01", build_csv_lines(1, ("2015-05-05", 1))),
        ("silent 1.csv", "latin-1", "2024-01-10", []),
        (
            "junk.csv",
            "utf-8-bom",
            "2024-01-07",
            ["a,b", "x,x,x,29.10.2023,02:00:00,x,x,x,x,1"],
        ),
        (
            "headless.csv",
            "utf-8",
            "2024-01-07",
            [None, *build_csv_lines(1, ("2019-01-31", 1))[1:]],
        ),
        ("ID-A-OUT.CSV", "utf-8", "2024-01-08", build_csv_lines(1, *export_ranges)[1:]),
        ("nobody.csv", "utf-8", "2024-01-08", [EXPORT_HEADER]),
        ("notes.txt", "latin-1", "2024-01-08", []),
    ]


def _make_irradiance_files() -> dict[str, list[str]]:
    hourly_timestamps = _iter_timestamps(DATE_RANGES, timedelta(hours=1))
    north_lines = [
        f"{ts:%Y%m%d:%H}10,7,{1000 * _simulate_irradiance(ts):.1f},0"
        for ts in hourly_timestamps
    ]
    edge_case_values = ("-5.0", "", "n/a", "NaN", "1e999", " 12.5\N{NO-BREAK SPACE}")
    return {
        "north": [
            "Rows look like this:",
            "20229999:9999,1,2,3",
            " time,Gb(i), G(h) ,G(i)",
            *north_lines,
            *(f"  20220401:0010,7,{value},0 " for value in edge_case_values),
            "time,G(i)",
            "# 20220402:1210,7,500,0",
            "20220402:1310",
            "20220402:1410,7",
            "",
            "G(h): global irradiance",
        ],
        "_gaps 1": [
            "time,G(i)",
            "20190131:1110,400",
            "20190301:1210,600",
            "20210101:0010,oops",
        ],
        "dark": ["time,G(i)", "20220301:1210,0", "20231231:1210,-1"],
        "broken": ["time,G(i)", "20220301:1210,5", "20220301:2410,5"],
        "no header": ["Time,G(i)", "20220301:1210,5"],
        "no column": ["time,Gb(i),g(h)", "20220301:1210,5,5"],
        "no samples": ["time,G(i)"],
    }
