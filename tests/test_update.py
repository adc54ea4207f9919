"""Tests for incremental updates of a completed build, using changes to synthetic exports."""

import json
import shutil
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from sunledger.cli import main
from sunledger.plans import update
from sunledger.plans.aggregates import (
    PUBLISHED_AGGREGATES,
    can_update,
    write_aggregates,
)
from sunledger.plans.build import BuildFolder, BuildSettings, run_build
from sunledger.session import run_concurrently
from sunledger.sources.inputs import Inputs
from sunledger.sources.outputs import Outputs
from tests.support.compare import assert_same
from tests.support.folders import make_export_bytes, track_file_opens
from tests.support.tables import make_site, tuples

TODAY = date(2024, 4, 15)
SITES = ["broken", "copied", "grown", "late", "moved", "same"]


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("first-build")
    (folder / "exports").mkdir()
    (folder / "sites.json").write_text(
        json.dumps([make_site(n, n) for n in (*SITES, "sold")])
    )
    for name in {*SITES, "sold"} - {"late"}:
        (folder / "exports" / f"{name}.csv").write_bytes(make_export_bytes(4, 250.0))
    run_build(spark, str(folder), f"{folder}/output", TODAY, stop_before="charts")
    return folder


@pytest.fixture
def built(spark, first_build, tmp_path) -> BuildFolder:
    shutil.copytree(first_build, tmp_path, dirs_exist_ok=True)
    return BuildFolder(spark, f"{tmp_path}/output")


def list_data_files(build: BuildFolder, *tables: str) -> set[Path]:
    return {
        file for table in tables for file in Path(build.folder, table).rglob("part-*")
    }


def test_update_reads_writes_and_aggregates_only_changed_data(
    spark, built, tmp_path, monkeypatch
):
    exports = tmp_path / "exports"
    (exports / "year=2022").mkdir()
    for name in ("moved.csv", "broken.csv"):
        (exports / name).rename(exports / "year=2022" / name)
    (exports / "broken.csv").symlink_to("nowhere")
    (exports / "copied.csv").write_bytes(
        make_export_bytes(4, 250.0).replace(b"\n", b"\r\n")
    )
    (exports / "grown.csv").write_bytes(
        make_export_bytes(2, 500.0) + make_export_bytes(1, 1e3, "2024-02-01")
    )
    (exports / "12:30_late.csv").write_bytes(make_export_bytes(1, 3e3))
    (tmp_path / "sites.json").write_text(
        json.dumps([make_site(name, name) for name in SITES])
    )

    def check_and_write_aggregates(readings, *args, **kwargs):
        counts_df = readings.groupBy("site_id").count()
        assert tuples(counts_df) == [("grown", 3), ("late", 1), ("sold", 4)]
        write_aggregates(readings, *args, **kwargs)

    monkeypatch.setattr(update, "write_aggregates", check_and_write_aggregates)
    get_opened_files = track_file_opens(monkeypatch, tmp_path)
    files_before = list_data_files(built, "readings/data")
    assert (
        main(
            [
                "update",
                str(tmp_path),
                built.folder,
                "--today",
                str(TODAY),
                "--no-images",
            ]
        )
        == 0
    )
    assert set(get_opened_files()) == {
        "12:30_late.csv",
        "broken.csv",
        "copied.csv",
        "grown.csv",
    }
    new_files = list_data_files(built, "readings/data") - files_before
    assert (
        all(map(Path.exists, files_before))
        and spark.read.parquet(*map(str, new_files)).count() == 4
    )
    assert tuples(update.summarize_update(built).drop("kind")) == [
        ("broken", "broken.csv", "failed", 4, 1.0, 0),
        ("copied", "copied.csv", "unchanged", 4, 1.0, 0),
        ("grown", "grown.csv", "loaded", 3, 2.0, 1),
        ("late", "12:30_late.csv", "loaded", 1, 3.0, 0),
        ("moved", None, "missing", 4, 1.0, 0),
        ("same", "same.csv", "unchanged", 4, 1.0, 0),
    ]
    failures_df = built.reports.read("update_report").filter(
        "error LIKE 'FileNotFoundError%'"
    )
    assert tuples(failures_df, "site_id") == [("broken",)]
    totals = tuples(built.charts.read("annual_totals"), "year", "total_mwh")
    assert totals == [(2023, 8.0), (2024, 1.0)]

    assert main(["compact", built.folder]) == 0
    on_disk_df = spark.read.parquet(f"{built.store.path}/data")
    assert on_disk_df.count() == built.store.read().count() == 24
    rebuilt = Outputs(spark, f"{tmp_path}/rebuilt")
    write_aggregates(built.store.read(), Inputs(spark, str(tmp_path)), rebuilt, TODAY)
    table_pairs = (
        (built.aggregates.read(name), rebuilt.read(name))
        for name in PUBLISHED_AGGREGATES
    )
    run_concurrently(spark, *(partial(assert_same, *pair) for pair in table_pairs))


def test_update_without_changes_opens_no_exports_and_writes_no_data(
    spark, built, tmp_path, monkeypatch
):
    tables = "readings", "aggregates/heatmap"
    get_opened_files = track_file_opens(monkeypatch, tmp_path)
    files_before = list_data_files(built, *tables)
    report = update.update_build(
        spark, str(tmp_path), built.folder, TODAY, stop_before="charts"
    )
    assert [stage.status for stage in report.stages] == ["done", "done", "stopped"]
    assert get_opened_files() == [] and list_data_files(built, *tables) == files_before
    assert {*tuples(update.summarize_update(built), "status")} == {
        ("unchanged",),
        ("missing",),
    }


def test_failed_update_recovers_even_if_source_file_is_reverted(
    spark, built, tmp_path, monkeypatch
):
    def run_update():
        return update.update_build(
            spark, str(tmp_path), built.folder, TODAY, stop_before="charts"
        )

    (tmp_path / "exports" / "grown.csv").write_bytes(make_export_bytes(9))
    with monkeypatch.context() as patch:
        patch.setattr(Outputs, "write", lambda *_: 1 / 0)
        assert run_update().stages[0].status == "failed"
    assert built.store.lookup("grown").count() == 9

    (tmp_path / "exports" / "grown.csv").write_bytes(make_export_bytes(4, 250.0))
    run_update()
    summary_df = update.summarize_update(built).filter("site_id = 'grown'")
    assert tuples(summary_df, "status", "n_readings") == [("loaded", 4)]
    assert built.store.lookup("grown").count() == 4


def test_new_year_or_changed_seasons_require_full_aggregate_rebuild(built):
    seasons = BuildSettings().seasons
    assert can_update(built.aggregates, date(2024, 12, 31), seasons)
    assert not can_update(built.aggregates, date(2025, 1, 1), seasons)
    assert not can_update(built.aggregates, TODAY, {"June": [6]})
