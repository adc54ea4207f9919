"""Tests that large jobs are split into small tasks, even when configured for a single partition."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand

from sunledger import session
from sunledger.operators.cleaning import clean_packs
from sunledger.operators.export_parsing import pack_file_readings, summarize_files
from sunledger.operators.profiles import heatmap
from sunledger.plans.aggregates import write_aggregates
from sunledger.plans.build import BuildFolder, ingest_exports
from sunledger.plans.chart_tables import write_chart_tables
from sunledger.plans.corrections import correct_swapped_files
from sunledger.sources.archive import restore_exports
from sunledger.sources.folders import materialize
from sunledger.sources.inputs import Inputs
from sunledger.sources.outputs import Outputs
from sunledger.sources.store import open_readings_store
from tests.support.costs import measure_rows_per_task
from tests.support.tables import parse_ts, make_df, make_site, tuples

N_SITES, N_DAYS = 4, 30
N_SLOTS = N_DAYS * 96
N_ROWS = 2 * N_SITES * N_SLOTS


def make_catalog():
    sites = [
        make_site(str(n), f"injection{n}", f"production{n}") for n in range(N_SITES)
    ]
    return materialize(make_df("sites", sites))


@pytest.fixture(scope="module")
def deliveries(spark):
    """Generate a month of synthetic readings for both meters of each site, across many files."""
    return materialize(
        spark.range(N_ROWS, numPartitions=16).selectExpr(
            "id AS reading_id",
            f"string(id div {N_SLOTS} % {N_SITES}) AS site_id",
            f"if(id < {N_ROWS // 2}, 'injection', 'production') AS kind",
            f"TIMESTAMP_NTZ '2023-06-01' + INTERVAL 15 MINUTES * (id % {N_SLOTS}) AS ts",
            "if(kind = 'injection', 1d, 4d) AS kwh",
            "TIMESTAMP_NTZ '2023-07-01' AS received_at",
        )
    )


@pytest.fixture
def count_as_large(setting, monkeypatch):
    """Default to one partition and return a function that targets 12 tasks for a DataFrame."""
    setting("spark.sql.files.minPartitionNum", "1")
    setting("spark.sql.shuffle.partitions", "1")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    return lambda df: monkeypatch.setattr(
        session, "TASK_BYTES", session.estimate_source_bytes(df) // 12
    )


def test_overlapping_contexts_keep_finer_partitioning_and_restore_config(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = new_session.conf.getAll
    first = session.small_tasks(new_session, 50)
    second = session.small_tasks(new_session, 20)
    first.__enter__()
    with pytest.raises(ZeroDivisionError), second:
        first.__exit__(None, None, None)
        assert new_session.conf.get("spark.sql.files.maxPartitionBytes") == str(2**20)
        assert (
            new_session.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
            )
            == "50"
        )
        raise ZeroDivisionError
    assert new_session.conf.getAll == original_conf


def zero_out_last_readings(job, deliveries) -> None:
    """Override each series' last reading with a zero that has a lower ID, and check the result."""
    last_ts = parse_ts("2023-06-30 23:45")
    previous_ts = parse_ts("2023-06-30 23:30")
    overrides = {"reading_id": -col("reading_id"), "kwh": lit(0.0)}
    job.update(
        deliveries.filter(f"ts = TIMESTAMP_NTZ '{last_ts}'").withColumns(overrides)
    )
    actual = tuples(job.result(), "last_ts", "last_kwh", "last_positive_ts")
    assert actual == [(last_ts, 0.0, previous_ts)] * 2 * N_SITES


def test_readings_are_cleaned_and_stored_in_small_tasks(
    spark, tmp_path, deliveries, count_as_large
):
    count_as_large(deliveries)
    store = open_readings_store(spark, str(tmp_path))
    assert (
        max(
            measure_rows_per_task(
                spark, lambda: store.overwrite(clean_packs(deliveries))
            )
        )
        < N_ROWS / 2
    )
    assert store.read().count() == N_ROWS


def test_aggregates_are_computed_in_small_tasks(
    spark, tmp_path, deliveries, count_as_large
):
    make_catalog().write.parquet(f"{tmp_path}/sites.parquet")
    inputs = Inputs(spark, str(tmp_path))
    aggregates = Outputs(spark, f"{tmp_path}/aggregates")
    count_as_large(deliveries)
    today = date(2024, 1, 1)
    row_counts = measure_rows_per_task(
        spark, lambda: write_aggregates(deliveries, inputs, aggregates, today)
    )
    assert max(row_counts) < N_ROWS / 2
    assert (
        tuples(aggregates.read("monthly_totals"), "n_readings")
        == [(N_SLOTS,)] * 2 * N_SITES
    )


def test_chart_tables_are_computed_in_small_tasks(
    spark, tmp_path, deliveries, count_as_large
):
    aggregates = Outputs(spark, f"{tmp_path}/aggregates")
    charts = Outputs(spark, f"{tmp_path}/charts")
    sites_df, today = make_catalog(), date(2024, 1, 1)
    noisy_df = heatmap(deliveries, today).withColumn(
        "mean_kwh", col("mean_kwh") + rand(1) / 10
    )
    heatmap_df = aggregates.write("heatmap", noisy_df.repartition(16))
    count_as_large(heatmap_df)
    row_counts = measure_rows_per_task(
        spark, lambda: write_chart_tables(aggregates, sites_df, charts, today)
    )
    assert max(row_counts) < heatmap_df.count() / 2
    scales_df = charts.read("heatmap_scale").select(F.round("p98", 1))
    assert tuples(scales_df) == [(1.1,)] * N_SITES + [(4.1,)] * N_SITES


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory, deliveries) -> Inputs:
    """Write the deliveries as archived lines of synthetic export files."""
    folder = tmp_path_factory.mktemp("archive")
    lines_df = deliveries.selectExpr(
        "concat(kind, site_id, '.csv') AS file_name",
        "reading_id + 2 AS line_no",
        """format_string(';;;%02d.06.2023;%02d:%02d:00;;;;;%d;',
            day(ts), hour(ts), minute(ts), int(kwh)) AS line_text""",
    )
    files_df = lines_df.selectExpr("file_name", "'utf-8' AS file_encoding").distinct()
    for name, df in {
        "sites": make_catalog(),
        "export_files": files_df,
        "export_lines": lines_df,
    }.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return Inputs(spark, str(folder))


def test_archived_lines_are_joined_to_files_in_small_tasks(
    spark, tmp_path, archive, count_as_large
):
    files_df = archive.table("export_files")
    lines_df = archive.table("export_lines")
    count_as_large(lines_df)
    row_counts = measure_rows_per_task(
        spark, lambda: restore_exports(files_df, lines_df, str(tmp_path))
    )
    assert max(row_counts) < N_ROWS * 0.75
    line_counts = [
        len(file.read_text().splitlines()) for file in tmp_path.glob("*.csv")
    ]
    assert line_counts == [N_SLOTS + 1] * 2 * N_SITES


def test_file_summary_does_not_sort_packed_readings_before_shuffle(archive):
    totals_df = summarize_files(
        materialize(pack_file_readings(archive.exports().lines))
    )
    plan = totals_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan.rpartition("Exchange")[2]
    assert tuples(totals_df, "n_readings") == [(N_SLOTS,)] * 2 * N_SITES


def test_swapped_file_detection_runs_in_small_tasks(
    spark, tmp_path, archive, count_as_large
):
    build = BuildFolder(spark, str(tmp_path))
    count_as_large(archive.table("export_lines"))
    assert (
        max(measure_rows_per_task(spark, lambda: ingest_exports(archive, build)))
        < N_ROWS * 0.75
    )
    count_as_large(build.store.read())
    build.store.fold([{"year": 2023}])
    assert (
        max(measure_rows_per_task(spark, lambda: correct_swapped_files(archive, build)))
        < N_ROWS * 0.75
    )
    assert (
        tuples(build.reports.read("corrected_sites"), "swapped") == [(False,)] * N_SITES
    )
