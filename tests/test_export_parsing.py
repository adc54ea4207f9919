"""Test that the fast path for well-formed export lines does not change parsing results."""

from itertools import product

from sunledger.operators import export_parsing
from tests.support.tables import parse_ts


def test_fast_path_matches_full_validation(spark, monkeypatch):
    # Synthetic field values, most of them deliberately malformed.
    dates = [
        "26.03.2023",
        "31.02.2023",
        "01.01.0000",
        " 26.03.2023",
        '"26.03.2023;02:30:00"',
        "",
    ]
    times = ["02:30:00", "24:00:00", "2:3:4", "02:30", "02:30:00 "]
    values = [
        "1,5",
        "-0.25",
        "7,",
        "1,2,3",
        "1e3",
        "NaN",
        "9" * 30,
        "9" * 400,
        "\t2",
        '"3,5"',
        "",
    ]
    lines = [
        f";;é;{day};{time};;;;;{value}"
        for day, time, value in product(dates, times, values)
    ]
    lines_df = spark.createDataFrame(
        list(enumerate(lines, 2)), "line_no bigint, line_text string"
    )
    parsed_rows = export_parsing.parse_lines(lines_df).collect()
    assert (parsed_rows[0].ts, parsed_rows[0].kwh) == (
        parse_ts("2023-03-26 02:30"),
        1.5,
    )
    monkeypatch.setattr(export_parsing, "_ORDINARY_FIELDS", "(?!)")
    assert export_parsing.parse_lines(lines_df).collect() == parsed_rows
