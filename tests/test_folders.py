"""Tests for real-world export folder layouts. All files are synthetic; some are deliberately corrupt."""

import json
import os
import uuid
from pathlib import Path

import pytest
from pyarrow import fs
from pyspark.errors import SparkRuntimeException

from sunledger.operators import irradiance
from sunledger.plans import build, ingest
from sunledger.queries.registry import QUERIES
from sunledger.sources import listing, text_files
from sunledger.sources.exports import scan_folder
from sunledger.sources.files import write_files
from sunledger.sources.folders import materialize
from sunledger.sources.inputs import Inputs
from tests.support.folders import make_export_bytes, track_file_opens
from tests.support.tables import make_df, make_site, tuples

IRRADIANCE_CSV = "time,G(h)\n20180131:1110,400.0\n"


@pytest.fixture
def exports(spark, tmp_path) -> Path:
    (tmp_path / "exports").mkdir()
    (tmp_path / "sites.json").write_text(
        json.dumps([make_site(name, f"id{name}") for name in "ABC"])
    )
    return tmp_path / "exports"


def load(spark, exports: Path) -> list[tuple]:
    """Ingest the exports, check the report against its preview and the store, and return its rows."""
    inputs = Inputs(spark, str(exports.parent))
    build_folder = build.BuildFolder(spark, f"{exports}-out")
    build.ingest_exports(inputs, build_folder)
    report_df = build_folder.reports.read("ingest_report")
    preview_query = QUERIES["ingest_report"]
    preview_df = preview_query(spark, inputs.folder)
    assert tuples(report_df, *preview_df.columns) == tuples(preview_df)
    stored_counts_df = build_folder.store.read().groupBy("site_id").count()
    assert tuples(stored_counts_df) == tuples(
        report_df.filter("status = 'loaded'"), "site_id", "n_readings"
    )
    rows = tuples(report_df, "site_id", "file_name", "status", "n_readings", "error")
    return [(*row[1:4], row[4] and row[4].partition(":")[0]) for row in rows]


def test_ingest_handles_special_file_names_and_ignores_unmatched_files_and_subfolders(
    spark, exports
):
    (exports / "year=2022").mkdir()
    (exports / "0 idA.csv").mkdir()
    (exports / "year=2022" / "0 idB.csv").write_bytes(make_export_bytes(9))
    (exports / "notes 12:30.csv").write_bytes(make_export_bytes(9))
    (exports / "idA {x}[1]*?%41+#.csv").write_bytes(make_export_bytes(1))
    (exports / "idB 2024-04-01T12:30.csv").write_bytes(make_export_bytes(2))
    (exports / os.fsdecode("idC été.CSV".encode("latin-1"))).write_bytes(
        make_export_bytes(3)
    )
    assert load(spark, exports) == [
        ("idA {x}[1]*?%41+#.csv", "loaded", 1, None),
        ("idB 2024-04-01T12:30.csv", "loaded", 2, None),
        ("idC été.CSV", "loaded", 3, None),
    ]


def test_unreadable_file_reports_error_without_affecting_other_files(spark, exports):
    (exports / "idA.csv").symlink_to(exports / "gone")
    (exports / "idA2.csv").write_bytes(make_export_bytes(9))
    (exports / "idB.csv").write_bytes(
        make_export_bytes(2).replace(b"\n", b"\r") + b"\n"
    )
    (exports / "idC.csv").symlink_to(exports / "idC.csv")
    assert load(spark, exports) == [
        ("idA.csv", "failed", 0, "FileNotFoundError"),
        ("idB.csv", "loaded", 2, None),
        ("idC.csv", "failed", 0, "OSError"),
    ]


def test_partially_corrupt_file_loads_no_readings(spark, exports, monkeypatch):
    for name, n_bytes in {
        "RANGE_BYTES": 500,
        "PEEK_BYTES": 100,
        "LONGEST_LINE_BYTES": 200,
    }.items():
        monkeypatch.setattr(text_files, name, n_bytes)
    (exports / "idA.csv").write_bytes(
        make_export_bytes(40) + bytes(2000) + make_export_bytes(40)
    )
    (exports / "idB.csv").write_bytes(make_export_bytes(80))
    assert load(spark, exports) == [
        ("idA.csv", "failed", 0, "OSError"),
        ("idB.csv", "loaded", 80, None),
        (None, "missing", 0, None),
    ]


@pytest.mark.parametrize(
    "rewritten", [make_export_bytes(2), make_export_bytes(1, kwh=2.0), b""], ids=len
)
def test_file_modified_during_ingest_fails(spark, exports, rewritten):
    (exports / "idA.csv").write_bytes(make_export_bytes(1))
    folder_scan = scan_folder(spark, str(exports))
    (exports / "idA.csv").write_bytes(rewritten)
    sources = ingest.find_sources(
        make_df("sites", [make_site("A", "idA")]), folder_scan
    )
    ((status, error),) = tuples(
        ingest.parse_sources(sources, folder_scan).report, "status", "error"
    )
    assert status == "failed" and "has changed" in error


def test_retries_recover_from_transient_errors_but_not_persistent_errors(
    spark, exports, monkeypatch
):
    monkeypatch.setattr(text_files, "RETRY_SECONDS", (0, 0))
    get_opened_files = track_file_opens(
        monkeypatch, exports.parent, {b"idA.csv": 2, b"idB.csv": 3}
    )
    (exports / "idA.csv").write_bytes(make_export_bytes(1))
    (exports / "idB.csv").write_bytes(make_export_bytes(2))
    (exports / "idC.csv").symlink_to(exports / "gone")
    report_df = QUERIES["ingest_report"](spark, str(exports.parent))
    assert tuples(report_df, "site_id", "status", "n_readings") == [
        ("A", "loaded", 1),
        ("B", "failed", 0),
        ("C", "failed", 0),
    ]
    assert get_opened_files() == ["idA.csv"] * 3 + ["idB.csv"] * 3 + ["idC.csv"]


def test_writes_and_reads_raw_files_through_viewfs(spark, exports):
    mount_table = f"fleet{uuid.uuid4().hex}"
    mount_key = f"fs.viewfs.mounttable.{mount_table}.link./input"
    spark._jsc.hadoopConfiguration().set(mount_key, exports.parent.as_uri())
    inputs = Inputs(spark, f"viewfs://{mount_table}/input")
    for folder, file in (
        (inputs.export_folder, ("idA 12:30.csv", make_export_bytes(2))),
        (inputs.irradiance_folder, ("lake.csv", IRRADIANCE_CSV.encode())),
    ):
        write_files(make_df("file_name string, content binary", [file]), [], folder)
    report_df = QUERIES["ingest_report"](spark, inputs.folder).filter(
        "status = 'loaded'"
    )
    assert tuples(report_df, "file_name", "n_readings") == [("idA 12:30.csv", 2)]
    validation_df = irradiance.validate_files(inputs.irradiance_lines())
    assert tuples(validation_df, "location_id", "status") == [("lake", "ok")]


def test_ingest_opens_only_selected_files_once_each(
    spark, exports, tmp_path, monkeypatch
):
    get_opened_files = track_file_opens(monkeypatch, tmp_path)
    for name in ("1 idA idB.csv", "2 idA.csv", "idC.csv", "idC.txt", "unknown.csv"):
        (exports / name).write_bytes(make_export_bytes(1))
    assert (
        QUERIES["source_discovery"](spark, str(tmp_path)).filter("found").count() == 3
    )
    assert get_opened_files() == []
    build.ingest_exports(
        Inputs(spark, str(tmp_path)), build.BuildFolder(spark, f"{exports}-out")
    )
    assert get_opened_files() == ["1 idA idB.csv", "idC.csv"]


def test_small_files_share_partitions_and_keep_per_file_line_numbers(
    spark, exports, monkeypatch
):
    monkeypatch.setattr(listing, "PAGE_FILES", 64)
    for i in range(600):
        (exports / f"{i}.csv").write_text(f"first\nof {i}\n")
    lines_df = scan_folder(spark, str(exports)).lines
    assert lines_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert set(tuples(lines_df.filter("line_no = 2"), "file_name", "line_text")) == {
        (f"{i}.csv", f"of {i}") for i in range(600)
    }
    assert lines_df.count() == 1200


def test_remote_folder_is_listed_through_arrow(spark, exports, monkeypatch):
    def fake_arrow_location(folder: str) -> tuple[fs.FileSystem, str]:
        return fs.SubTreeFileSystem(parent, fs.LocalFileSystem()), "exports"

    parent = str(exports.parent)
    (exports / "year=2022").mkdir()
    (exports / "_a:b.csv").write_text("12345")
    local_listing = tuples(listing.list_folder(spark, str(exports)))
    monkeypatch.setattr(listing, "arrow_location", fake_arrow_location)
    assert tuples(listing.list_folder(spark, str(exports))) == local_listing
    assert [row[:3] for row in local_listing] == [("_a:b.csv", b"_a:b.csv", 5)]


def test_irradiance_scan_handles_special_names_subfolders_and_unreadable_files(
    spark, tmp_path, monkeypatch
):
    get_opened_files = track_file_opens(monkeypatch, tmp_path)
    folder = tmp_path / "irradiance"
    (folder / "year=2022").mkdir(parents=True)
    for name in ("year=2022/old.csv", "46:12 N.csv", "_lake.csv", "notes.txt"):
        (folder / name).write_text(IRRADIANCE_CSV)
    (folder / "hill.csv").symlink_to(folder / "gone")
    lines_df = Inputs(spark, str(tmp_path)).irradiance_lines()
    assert tuples(
        irradiance.validate_files(lines_df), "location_id", "status", "n_samples"
    ) == [
        ("46:12 N", "ok", 1),
        ("_lake", "ok", 1),
        ("hill", "unreadable", None),
    ]
    assert set(get_opened_files()) == {"46:12 N.csv", "_lake.csv", "hill.csv"}


def test_scanned_lines_are_never_broadcast(spark, exports):
    (exports / "idA.csv").write_bytes(make_export_bytes(3))
    # Spark broadcasts the smaller side, and this table is far larger than the folder's listing.
    file_names_df = spark.range(50_000).selectExpr(
        "if(id = 0, 'idA.csv', string(id)) AS file_name"
    )
    joined_df = scan_folder(spark, str(exports)).lines.join(
        materialize(file_names_df), "file_name"
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
    assert joined_df.count() == 4


def test_scan_skips_all_rows_of_partially_corrupt_file(
    spark, exports, monkeypatch, caplog
):
    for name, n_bytes in {
        "RANGE_BYTES": 500,
        "PEEK_BYTES": 100,
        "LONGEST_LINE_BYTES": 200,
    }.items():
        monkeypatch.setattr(text_files, name, n_bytes)
    (exports / "idA.csv").write_bytes(
        make_export_bytes(40) + bytes(2000) + make_export_bytes(40)
    )
    (exports / "idB.csv").write_bytes(make_export_bytes(80))
    scan_df = QUERIES["meter_csv_scan"](spark, str(exports.parent))
    assert tuples(scan_df, "site_id", "line_no") == [
        ("B", line_no) for line_no in range(2, 82)
    ]
    assert "1 unreadable file(s) left out, such as idA.csv" in caplog.text
    completeness_df = QUERIES["completeness"](spark, str(exports.parent))
    assert tuples(completeness_df, "site_id", "present") == [("B", 80)]


def test_scan_fails_if_file_changes_after_lines_are_counted(spark, exports):
    (exports / "idA.csv").write_bytes(make_export_bytes(3))
    scan_df = QUERIES["meter_csv_scan"](spark, str(exports.parent))
    (exports / "idA.csv").write_bytes(make_export_bytes(4))
    with pytest.raises(SparkRuntimeException, match="idA.csv.*has changed"):
        scan_df.collect()


def test_irradiance_file_is_validated_and_aggregated_in_single_read(
    spark, tmp_path, monkeypatch
):
    get_opened_files = track_file_opens(monkeypatch, tmp_path)
    (tmp_path / "irradiance").mkdir()
    (tmp_path / "irradiance" / "lake.csv").write_text(IRRADIANCE_CSV)
    samples_df = irradiance.load_hourly_samples(
        Inputs(spark, str(tmp_path)).irradiance_lines()
    )
    (tmp_path / "irradiance" / "lake.csv").write_text("being downloaded again")
    assert tuples(samples_df, "location_id", "irr_wm2") == [("lake", 400.0)]
    assert get_opened_files() == ["lake.csv"]
