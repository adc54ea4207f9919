"""Test that shuffles and tasks stay small when no table is small enough to broadcast."""

from pyspark.sql.functions import input_file_name

from sunledger import session
from sunledger.operators import audits, sieve
from sunledger.operators.latency import delivery_latency
from sunledger.sources import store
from sunledger.sources.files import write_files
from sunledger.sources.folders import materialize
from tests.support.costs import measure_cost
from tests.support.tables import parse_ts, make_df, make_site, tuples

N_SITES, N_SLOTS = 8, 30 * 96
N_ROWS = N_SITES * N_SLOTS


def deliveries(spark):
    """Return one month of synthetic readings per site, each received the following day."""
    return materialize(
        spark.range(N_ROWS, numPartitions=2).selectExpr(
            "id AS reading_id",
            f"string(id div {N_SLOTS}) AS site_id",
            "'production' AS kind",
            f"TIMESTAMP_NTZ '2023-06-01' + INTERVAL 15 MINUTES * (id % {N_SLOTS}) AS ts",
            f"double(id % {N_SLOTS} + 1) AS kwh",
            f"TIMESTAMP_NTZ '2023-06-02' + INTERVAL 1 DAY * (id % {N_SLOTS} div 96) AS received_at",
        )
    )


def make_catalog():
    return make_df(
        "sites",
        [make_site(str(n), None, str(n), location_id="lake") for n in range(N_SITES)],
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    candidates, non_candidates = map(
        tuples, sieve.split_by_candidate_keys(spark.range(500), spark.range(40), "id")
    )
    assert (
        candidates[:40] == [(n,) for n in range(40)]
        and len(candidates) > 40
        and non_candidates
    )
    assert sorted(candidates + non_candidates) == [(n,) for n in range(500)]


def test_write_parallelism_scales_with_source_size(spark, tmp_path, monkeypatch):
    readings_df = deliveries(spark)
    monkeypatch.setattr(
        session, "TASK_BYTES", session.estimate_source_bytes(readings_df) // 16
    )
    chunks_df = readings_df.selectExpr(
        "string(reading_id % 96) AS file_name", "binary('x') AS content"
    )
    written_df = write_files(chunks_df, ["content"], str(tmp_path))
    assert len(written_df.inputFiles()) > 12
    assert tuples(written_df, "n_bytes") == [(N_ROWS // 96,)] * 96


def max_rows_per_file(table: store.Store) -> int:
    """Return the largest number of rows that a single task wrote to a partition."""
    return max(tuples(table.read().groupBy(input_file_name()).count(), "count"))[0]


def test_single_revision_does_not_shuffle_all_readings(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    revision = [
        (N_ROWS, "0", "production", parse_ts("2023-06-01"), 9.0, parse_ts("2023-07-01"))
    ]
    readings_df = deliveries(spark).union(make_df("meter_readings", revision))
    results = []
    cost = measure_cost(
        spark,
        lambda: results.extend(delivery_latency(readings_df, make_catalog()).collect()),
    )
    assert cost.shuffled < N_ROWS / 2
    assert [(row.n_readings, row.n_revised, row.max_hours) for row in results] == [
        (N_ROWS, 1, 24.0)
    ]


def test_spike_baseline_is_exact_without_full_shuffle(spark):
    readings_df, results = deliveries(spark), []
    cost = measure_cost(
        spark,
        lambda: results.extend(
            tuples(audits.compute_spike_baselines(readings_df), "full_kwh")
        ),
    )
    assert cost.shuffled < N_ROWS / 2
    assert results == [(2823.0,)] * N_SITES


def test_replacing_series_does_not_shuffle_stored_readings(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = store.open_readings_store(spark, str(tmp_path))
    readings_df = deliveries(spark)
    table.overwrite(readings_df)
    replacement_df = readings_df.filter("reading_id = 0")
    assert (
        measure_cost(
            spark,
            lambda: table.replace(
                replacement_df.select("site_id", "kind"), replacement_df
            ),
        ).shuffled
        < 100
    )
    assert table.read().count() == N_ROWS - N_SLOTS + 1
