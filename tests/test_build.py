"""End-to-end tests that run the jobs on synthetic raw files through the CLI."""

import json
import logging
from datetime import date
from pathlib import Path

import pytest

from sunledger.cli import main
from sunledger.operators.discovery import detect_swapped_sites
from sunledger.plans import build
from sunledger.plans.chart_tables import write_chart_tables
from sunledger.plans.corrections import correct_swapped_files
from sunledger.queries.builds import store_health_report
from sunledger.queries.fleet import annual_totals
from sunledger.sources.folders import UncommittedOutputError
from sunledger.sources.inputs import Inputs
from tests.support.tables import (
    EXPORT_HEADER,
    parse_ts,
    make_export_line,
    series,
    make_site,
    tuples,
)

TODAY = date(2024, 4, 15)
CLI_OPTIONS = ["--today", str(TODAY), "--no-images"]


def write_export(folder: Path, file_name: str, values: dict[str, float]) -> None:
    lines = [
        EXPORT_HEADER,
        *(make_export_line(parse_ts(ts), kwh) for ts, kwh in values.items()),
    ]
    (folder / "exports" / file_name).write_text("\n".join(lines), "latin-1")


@pytest.fixture
def source(tmp_path) -> Path:
    folder = tmp_path / "input"
    (folder / "exports").mkdir(parents=True)
    catalog = [
        make_site("roof", "surplus", "gross"),
        make_site("barn", "absent", "blank"),
    ]
    (folder / "sites.json").write_text(json.dumps(catalog))
    write_export(folder, "surplus.csv", {"2023-06-01 12:00": 1000.0})
    write_export(
        folder, "gross.csv", {"2023-06-01 12:00": 3000.0, "2024-01-01": 2000.0}
    )
    write_export(folder, "blank.csv", {})
    return folder


@pytest.fixture
def built(spark, tmp_path) -> build.BuildFolder:
    return build.BuildFolder(spark, str(tmp_path / "output"))


def test_build_reports_bad_files_and_rerun_overwrites_only_loaded_series(
    spark, source, built, caplog
):
    def collect_overview():
        return tuples(built.overview(Inputs(spark, str(source)).sites()))

    with caplog.at_level(logging.INFO, "sunledger"):
        assert main(["build", str(source), built.folder, *CLI_OPTIONS]) == 0
    for message in (
        "1 series with status missing",
        "no usable irradiance",
        "stage charts: done",
    ):
        assert message in caplog.text
    assert tuples(
        built.reports.read("ingest_report"), "site_id", "status", "n_readings"
    ) == [
        ("barn", "failed", 0),
        ("barn", "missing", 0),
        ("roof", "loaded", 1),
        ("roof", "loaded", 2),
    ]
    injection_row = ("roof", "injection", 2023, 1.0, 1.0, False, False, None)
    assert collect_overview() == [
        injection_row,
        ("roof", "production", 2023, 3.0, 3.0, True, False, None),
        ("roof", "production", 2024, 2.0, 2.0, False, True, None),
    ]

    write_export(source, "surplus.csv", {})
    write_export(source, "gross.csv", {"2022-06-01": 5000.0})
    assert main(["build", str(source), built.folder, *CLI_OPTIONS]) == 0
    assert collect_overview() == [
        injection_row,
        ("roof", "production", 2022, 5.0, 5.0, False, False, None),
    ]


def test_queries_run_on_raw_exports_and_built_store(spark, source, built, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps({"seasons": {"June": [6]}, "colours": {"roof": "teal"}})
    )
    assert (
        main(
            [
                "build",
                str(source),
                built.folder,
                "--settings",
                str(settings_path),
                *CLI_OPTIONS,
            ]
        )
        == 0
    )
    assert built.charts.read("typical_day").columns[3:] == ["June"]
    assert ("roof", "teal") in tuples(
        built.charts.read("site_timeline"), "site_id", "site_colour"
    )

    gap_dates = date(2023, 6, 1), date(2023, 12, 31)
    for index, folder in enumerate((str(source), built.folder)):
        output_path = str(tmp_path / f"gaps-{index}")
        assert main(["query", "significant_gaps", folder, "--output", output_path]) == 0
        gaps_df = spark.read.parquet(output_path)
        assert tuples(gaps_df, "start_date", "end_date", "days") == [
            (*gap_dates, 213.5)
        ]
        assert tuples(annual_totals(spark, folder), "total_mwh") == [
            (1.0,),
            (2.0,),
            (3.0,),
        ]
        write_export(source, "gross.csv", {})

    files_before = set(Path(built.store.path).rglob("*"))
    *other_rows, gross_row = tuples(store_health_report(spark, built.folder))
    assert [row[2:5] for row in other_rows] == [
        ("missing", None, None),
        ("failed", None, None),
        ("loaded", 100.0, "good"),
    ]
    # Imputing the gaps would add 3 MWh at noon on 91 summer days, and 2 MWh on 31 winter midnights.
    assert gross_row[4:] == (
        "bad",
        gap_dates[0],
        date(2024, 1, 1),
        [(*gap_dates, 213.5)],
        5.0,
        335.0,
        12e3,
        1,
        0,
    )
    assert set(Path(built.store.path).rglob("*")) == files_before


def test_build_stops_at_first_failed_stage(source, built):
    (source / "sites.json").write_text("[{")
    assert main(["build", str(source), built.folder, *CLI_OPTIONS]) == 1
    assert not Path(built.aggregates.folder).exists()


def test_refresh_skips_ingestion_and_leaves_store_unchanged(spark, source, built):
    built.store.overwrite(series({"2019-01-01": 7000.0}))
    files_before = set(Path(built.store.path).rglob("*"))
    assert main(["build", str(source), built.folder, "--refresh", *CLI_OPTIONS]) == 0
    assert tuples(built.charts.read("annual_totals"), "year", "total_mwh") == [
        (2019, 7.0)
    ]
    assert set(Path(built.store.path).rglob("*")) == files_before


def test_refresh_continues_after_failure_and_lists_placeholders(spark, source, built):
    report = build.run_build(
        spark, str(source), built.folder, TODAY, refresh=True, images=False
    )
    assert {s.name: s.status for s in report.stages} == {
        "aggregates": "failed",
        "charts": "done",
    }
    chart_list_df = built.charts.read("chart_list")
    assert chart_list_df.count() == 3 + 6 * 2
    assert tuples(
        chart_list_df.filter("NOT placeholder"), "chart_name", "n_points"
    ) == [("timeline", 2)]


def test_chart_tables_do_not_require_quality_report_or_irradiance(spark, source, built):
    annual_df = series({"2019-01-01": 7.0}).selectExpr(
        "site_id", "kind", "year(ts) year", "kwh mwh"
    )
    built.aggregates.write("annual_energy", annual_df)
    write_chart_tables(
        built.aggregates, Inputs(spark, str(source)).sites(), built.charts, TODAY
    )
    assert tuples(built.charts.read("annual_overview"), "stack_top", "has_gap") == [
        (7.0, False)
    ]


def test_restart_rebuilds_uncommitted_table(spark, source, built):
    assert not build.build_totals(
        spark, str(source), built.folder, stop_before="production"
    ).ok
    assert tuples(built.store.read(), "kind") == [("injection",)]

    # Simulate the partial output of a job that crashed mid-write.
    partial_output = Path(built.aggregates.path("monthly_totals"))
    partial_output.mkdir(parents=True)
    (partial_output / "part-00000.parquet").write_bytes(b"PAR1")
    with pytest.raises(UncommittedOutputError):
        built.aggregates.read("monthly_totals")

    report = build.build_totals(spark, str(source), built.folder)
    assert [stage.status for stage in report.stages] == ["kept", "done", "done", "done"]
    assert tuples(built.aggregates.read("annual_energy"), "mwh") == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]


def test_no_swapped_sites_remain_after_correction(spark, source, built):
    write_export(source, "surplus.csv", {"2023-06-01 12:00": 4000.0})
    inputs = Inputs(spark, str(source))
    build.ingest_exports(inputs, built)
    corrected_df = correct_swapped_files(inputs, built)
    assert tuples(corrected_df, "site_id", "files.production", "swapped") == [
        ("barn", "blank", False),
        ("roof", "surplus", True),
    ]
    assert detect_swapped_sites(built.store.read()).isEmpty()


def test_strict_comparison_fails_on_invalid_irradiance_file(spark, source, built):
    (source / "irradiance").mkdir()
    (source / "irradiance" / "lake.csv").write_text("no header here")
    command = ["compare", str(source), built.folder, "--no-images"]
    assert main([*command, "--strict"]) == 1
    assert main([*command, "--years", "2024", "2024"]) == 0
    fits_df = spark.read.parquet(f"{built.folder}/comparison/fits")
    assert tuples(fits_df, "site_id", "total_mwh", "n_pairs") == [("roof", 2.0, 0)]


def test_watch_processes_available_exports_and_exits(spark, source, built):
    assert (
        main(["watch", "exports", str(source), str(source / "exports"), built.folder])
        == 0
    )
    assert tuples(built.store.read(), "kwh") == [(1000.0,), (2000.0,), (3000.0,)]

    (source / "exports" / "a surplus.csv").touch()
    write_export(source, "_gross.csv", {"2023-06-01": 7.0})
    assert (
        main(["watch", "exports", str(source), str(source / "exports"), built.folder])
        == 0
    )
    assert (
        main(
            [
                "show",
                "exports",
                str(source),
                built.folder,
                "--to",
                f"{built.folder}/now",
            ]
        )
        == 0
    )
    assert tuples(spark.read.parquet(f"{built.folder}/now"), "kwh") == [(7.0,)]


def test_query_uses_reporting_date_from_cli(spark, awkward_fleet, built):
    options = ["--today", "2022-03-11", "--output", built.folder]
    assert main(["query", "site_timeline", awkward_fleet, *options]) == 0
    assert tuples(
        spark.read.parquet(built.folder).filter("site_id = 'a'"), "days_online"
    ) == [(10,)]
