"""Test reading and restoring raw files, using synthetic data with deliberately malformed lines."""

import csv
import json
import random
from datetime import date
from pathlib import Path

import pytest

from sunledger.operators import irradiance
from sunledger.operators.discovery import source_discovery
from sunledger.operators.export_parsing import pack_file_readings
from sunledger.operators.packing import unpack_rows
from sunledger.queries.registry import QUERIES
from sunledger.sources import archive, text_files
from sunledger.sources.exports import scan_folder, parse_data_lines
from sunledger.sources.inputs import Inputs
from tests.support.compare import assert_same
from tests.support.tables import (
    EXPORT_HEADER,
    SLOT,
    parse_ts,
    make_export_line,
    make_df,
    make_site,
    tuples,
)

EXPORT_CSV = f"""{EXPORT_HEADER}
x;x;x;29.10.2023;01:45:00;x;x;x;é;0,25
x;x;x;29.10.2023;02:00:00;x;x;x;x;1,5
x;x;x;29.10.2023;02:15:00;x;x;x;x;oops
{EXPORT_HEADER}
x;x;x;29.10.2023;02:00:00;x;x;x;x;9,0
x;x;x; 29.10.2023 ; 02:15:00 ;x;x;x;x;\N{NO-BREAK SPACE}2.75
x;x;x;31.02.2023;00:00:00;x;x;x;x;1,0
"cut off;x;x;29.10.2023;02:30:00;x;x;x;x;4
x;x;x;29.10.2023;02:30:00;x;x;x;x;1.234,5
x;x;x;29.10.2023;02:45:00;x;x;x;x;-0,5
;;;;;;;;;
"""

IRRADIANCE_CSV = """Latitude: 46.0

time,other,G(i)
20180131:1110,1,400.0
20180131:1210,1,-5.0
20180131:1310,1,oops
20180301:1210,1,600.0

G(i): global irradiance (W/m²)
"""


def parse_file_readings(exports):
    return unpack_rows(pack_file_readings(exports.lines)).select(
        "file_name", "ts", "kwh"
    )


def test_readings_are_independent_of_encoding_and_line_endings(spark, tmp_path):
    variants = {
        "a.csv": ("utf-8", "\n"),
        "b [1].CSV": ("utf-8-sig", "\r\n"),
        "c.csv": ("latin-1", "\r"),
    }
    for name, (encoding, line_ending) in variants.items():
        (tmp_path / name).write_text(EXPORT_CSV, encoding, newline=line_ending)
    (tmp_path / "d.csv.bak").write_text(EXPORT_CSV, "utf-8")
    expected = {"01:45": 0.25, "02:00": 1.5, "02:15": 2.75, "02:45": -0.5}
    assert tuples(parse_file_readings(scan_folder(spark, str(tmp_path)))) == [
        (name, parse_ts(f"2023-10-29 {time}"), kwh)
        for name in variants
        for time, kwh in expected.items()
    ]


def test_deduplication_keeps_first_line_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "RANGE_BYTES", 2000)
    timestamps = [parse_ts("2023-01-01") + index * SLOT for index in range(70)]
    lines = [
        make_export_line(ts, float(copy_index))
        for copy_index in range(4)
        for ts in timestamps
    ]
    (tmp_path / "a.csv").write_text("\n".join([EXPORT_HEADER, *lines]), "utf-8")
    exports = scan_folder(spark, str(tmp_path))
    n_partitions = exports.lines.selectExpr("spark_partition_id()").distinct().count()
    assert n_partitions >= min(6, spark.sparkContext.defaultParallelism)
    assert tuples(parse_file_readings(exports), "ts", "kwh") == [
        (ts, 0.0) for ts in timestamps
    ]


def test_folder_scan_handles_hidden_empty_and_malformed_files(spark, tmp_path):
    first_line, second_line = (
        make_export_line(parse_ts(f"2023-01-0{day}"), 1.0) for day in (1, 2)
    )
    padded_line = second_line.replace(";1,0", ";\r1,0\r;x")
    files = {
        "id1.csv": f"\n{first_line}\n{second_line}\n",
        "id2.csv": f"{first_line}\n{padded_line}\n\n",
        "a id3.csv": "",
        "b id3.csv": f"h\n{first_line}\n",
        "_id4.csv": f"h\n{first_line}\n{second_line}\n{first_line}",
        ".id5.csv": f"h\r{first_line}\r",
        "notes.gz": "not\ncompressed\n",
    }
    (tmp_path / "exports" / "older").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "exports" / name).write_bytes(text.encode("latin-1"))
    (tmp_path / "sites.json").write_text(
        json.dumps([make_site(str(n), f"id{n}") for n in range(1, 7)])
    )

    def run_query(name: str, *columns: str) -> list[tuple]:
        return tuples(QUERIES[name](spark, str(tmp_path)), *columns)

    assert run_query(
        "ingest_report", "site_id", "file_name", "status", "n_readings"
    ) == [
        ("1", "id1.csv", "loaded", 2),
        ("2", "id2.csv", "loaded", 1),
        ("3", "a id3.csv", "failed", 0),
        ("4", "_id4.csv", "loaded", 2),
        ("5", ".id5.csv", "loaded", 1),
        ("6", None, "missing", 0),
    ]
    assert (
        "".join(site_id for (site_id,) in run_query("meter_ingest", "site_id"))
        == "112445"
    )
    assert run_query("unused_files") == [
        ("b id3.csv", "shadowed", 2),
        ("notes.gz", "not_csv", 2),
    ]
    assert run_query("rejected_lines") == [
        ("_id4.csv", 4, "duplicate", first_line),
        ("id2.csv", 3, "no_date", ""),
        ("notes.gz", 2, "no_date", "compressed"),
    ]


def test_line_numbers_are_preserved_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "RANGE_BYTES", 16)
    lines = ["", "a" * 14, "b" * 15, "c" * 16, *[""] * 40, "d" * 50, "é"]
    line_endings = {
        "_hidden.csv": "\n",
        "mac.csv": "\r",
        "plain.csv": "\n",
        "windows.csv": "\r\n",
    }
    for name, line_ending in line_endings.items():
        (tmp_path / name).write_bytes(line_ending.join(lines).encode("utf-8-sig"))
    assert tuples(scan_folder(spark, str(tmp_path)).numbered().lines) == [
        (name, *line, None) for name in line_endings for line in enumerate(lines, 1)
    ]


def test_restore_preserves_line_order_and_encoding(spark, tmp_path):
    codecs = {"utf-8": "utf-8", "utf-8-bom": "utf-8-sig", "latin-1": "latin-1"}
    files_df = make_df("export_files", [(f"{name}.csv.gz", name) for name in codecs])
    lines = [
        (f"{name}.csv.gz", line_no, text)
        for name in codecs
        for line_no, text in enumerate(EXPORT_CSV.splitlines(), start=1)
    ]
    folder = tmp_path / "with space"
    archive.restore_exports(files_df, make_df("export_lines", lines[::-1]), str(folder))
    actual = {path.name: path.read_bytes() for path in folder.iterdir()}
    assert actual == {
        f"{name}.csv.gz": EXPORT_CSV.encode(codec) for name, codec in codecs.items()
    }


def test_restore_prevents_path_traversal(spark, tmp_path):
    files_df = make_df(
        "export_files", [("../up.csv", "utf-8"), ("escaped~%41.csv", "utf-8")]
    )
    archive.restore_exports(
        files_df, make_df("export_lines", []), str(tmp_path / "exports")
    )
    assert [path.name for path in tmp_path.iterdir()] == ["exports"]
    assert [path.read_bytes() for path in tmp_path.glob("exports/*")] == [b"", b""]
    scanned_files_df = scan_folder(spark, str(tmp_path / "exports")).files
    assert_same(scanned_files_df.select("file_name"), files_df.select("file_name"))


def test_readings_from_restored_files_match_archive(spark, awkward_fleet, tmp_path):
    archived = Inputs(spark, awkward_fleet)
    restored = archive.restore_inputs(archived, str(tmp_path))
    expected_df = parse_file_readings(archived.exports()).filter(
        "lower(file_name) LIKE '%.csv'"
    )
    assert_same(parse_file_readings(restored.exports()), expected_df)
    assert_same(
        *(
            irradiance.validate_files(inputs.irradiance_lines())
            for inputs in (restored, archived)
        )
    )


def test_both_readers_round_trip_csv_writer_output(spark, tmp_path):
    rng = random.Random(8)

    def make_random_field() -> str:
        return "".join(rng.choices('ab1;;"" ,#\\\t\'é', k=rng.randrange(5)))

    records = [
        [make_random_field() for _ in range(rng.randint(4, 12))] for _ in range(500)
    ]
    with open(tmp_path / "a.csv", "w", encoding="utf-8") as file:
        print(EXPORT_HEADER, file=file)
        for record in records:
            quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(file, delimiter=";", quoting=quoting).writerow(record)
    lines = (tmp_path / "a.csv").read_text("utf-8").splitlines()
    lines_df = make_df(
        "export_lines", [("a.csv", *line) for line in enumerate(lines, start=1)]
    )

    expected = [
        tuple((record + [""] * 9)[index] for index in (3, 4, 9)) for record in records
    ]
    for df in (scan_folder(spark, str(tmp_path)).rows, parse_data_lines(lines_df)):
        actual = tuples(
            df.fillna(""), "line_no", "date_text", "time_text", "value_text"
        )
        assert [row[1:] for row in actual] == expected


def test_file_ids_of_any_length_match_as_literal_substrings(spark):
    sites_df = make_df(
        "sites",
        [make_site("a", "", "x.c"), make_site("b", ".*", "much longer than any name")],
    )
    files_df = make_df(
        "file_name string", [("x.csv",), ("X.CSV",), ("a.*.csv\n",), ("x.c.csv",)]
    )
    assert tuples(
        source_discovery(sites_df, files_df), "file_id", "file_name", "n_candidates"
    ) == [
        ("", "X.CSV", 3),
        (".*", None, 0),
        ("much longer than any name", None, 0),
        ("x.c", "x.c.csv", 2),
    ]


def make_irradiance_inputs(spark, folder: Path, **csv_by_location: str) -> Inputs:
    (folder / "irradiance").mkdir()
    for location, text in csv_by_location.items():
        (folder / "irradiance" / f"{location}.csv").write_text(text, "utf-8")
    return Inputs(spark, str(folder))


def test_irradiance_totals_use_first_irradiance_column(spark, tmp_path):
    lines_df = make_irradiance_inputs(
        spark, tmp_path, lake=IRRADIANCE_CSV
    ).irradiance_lines()
    samples_df = irradiance.load_hourly_samples(lines_df)
    assert tuples(irradiance.monthly_irradiance(samples_df)) == [
        ("lake", date(2018, month, 1), kwh_m2)
        for month, kwh_m2 in ((1, 0.4), (2, 0.0), (3, 0.6))
    ]
    assert tuples(irradiance.annual_irradiance(samples_df)) == [("lake", 2018, 1.0)]
    irradiance.require_usable(irradiance.detect_file_formats(lines_df))


def test_strict_mode_error_identifies_invalid_file(spark, tmp_path):
    inputs = make_irradiance_inputs(
        spark, tmp_path, lake=IRRADIANCE_CSV, hill=IRRADIANCE_CSV.replace(",G(", ",Gb(")
    )
    with pytest.raises(ValueError, match="hill: no_value_column"):
        irradiance.require_usable(
            irradiance.detect_file_formats(inputs.irradiance_lines())
        )


def test_site_catalog_loads_from_json(spark, tmp_path):
    catalog = [
        make_site("a", "in", site_name="Rue Été 1"),
        make_site("b", None, "out", location_id="lake"),
    ]
    (tmp_path / "sites.json").write_text(json.dumps(catalog, indent=2), "utf-8")
    assert tuples(Inputs(spark, str(tmp_path)).sites()) == tuples(
        make_df("sites", catalog)
    )
