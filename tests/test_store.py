import itertools
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, explode, lit, raise_error

from sunledger.operators import cleaning, completeness
from sunledger.session import run_concurrently
from sunledger.sources import folders
from sunledger.sources.outputs import Outputs
from sunledger.sources.store import BUCKETS_SETTING, Store, open_readings_store
from tests.support.tables import parse_ts, make_df, series, tuples

ROOF_SERIES = "site_id string, kind string", [("roof", "production")]


@pytest.fixture
def store(spark, tmp_path) -> Store:
    store = open_readings_store(spark, str(tmp_path))
    roof_df = series({"2020-01-01": 1.0, "2021-01-01": 2.0})
    store.overwrite(roof_df.union(series({"2021-01-01": 3.0}, "barn")))
    return store


def test_replace_hides_old_rows_and_compaction_deletes_them(spark, store, tmp_path):
    files_before = set(tmp_path.rglob("*.parquet"))
    store.replace(make_df(*ROOF_SERIES), series({"2022-01-01": 4.0}))
    assert files_before < set(tmp_path.rglob("*.parquet"))
    assert tuples(store.read(), "site_id", "kwh") == [("barn", 3.0), ("roof", 4.0)]
    assert tuples(store.lookup("roof"), "kwh") == [(4.0,)]

    store.fold(store.outdated())
    on_disk_df = spark.read.parquet(str(tmp_path / "data"))
    assert tuples(on_disk_df, "site_id", "kwh") == [("barn", 3.0), ("roof", 4.0)]
    assert not [*tmp_path.glob("_staging/*"), *tmp_path.glob("outdated/**/*.parquet")]


def test_upsert_delete_append_and_overwrite_apply_in_sequence(store):
    store.upsert(series({"2020-01-01": 5.0, "2020-02-01": 6.0}))
    assert tuples(store.read(), "kwh") == [(2.0,), (3.0,), (5.0,), (6.0,)]
    store.replace(make_df(*ROOF_SERIES), series({}))
    store.append(series({"2020-01-01": 7.0}))
    store.fold(store.scope_of(make_df(*ROOF_SERIES)))
    assert tuples(store.read(), "kwh") == [(3.0,), (7.0,)]
    store.overwrite(series({"2021-01-01": 8.0}))
    assert tuples(store.read(), "kwh") == [(8.0,)] and store.outdated() == []
    with pytest.raises(ValueError, match="first columns"):
        store.revise(store.read(), series({}), by=["kind"])


def test_large_partition_is_compacted_when_half_its_rows_are_stale(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("sunledger.sources.store.FILE_BYTES", 1)
    store = open_readings_store(spark, str(tmp_path))
    store.overwrite(series({"2020-01-01": 1.0, "2020-01-02": 2.0}))
    for kwh, expected_count in ((3.0, 3), (4.0, 2)):
        store.upsert(series({"2020-01-02": kwh}))
        assert spark.read.parquet(str(tmp_path / "data")).count() == expected_count
    assert tuples(store.read(), "kwh") == [(1.0,), (4.0,)]


def test_rejects_timezone_aware_timestamps(store):
    with pytest.raises(TypeError, match="timestamp_ntz"):
        store.overwrite(
            series({"2022-01-01": 4.0}).withColumn("ts", col("ts").cast("timestamp"))
        )


def test_revision_is_not_visible_if_row_or_tombstone_write_fails(store, monkeypatch):
    failing_df = series({"2022-01-01": 4.0}).withColumn(
        "kwh", raise_error("lost").cast("double")
    )
    with pytest.raises(Exception, match="lost"):
        store.replace(make_df(*ROOF_SERIES), failing_df)
    assert tuples(store.read(), "kwh") == [(1.0,), (2.0,), (3.0,)]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "_mark", lambda *_: 1 / 0)
        store.replace(make_df(*ROOF_SERIES), series({"2022-01-01": 4.0}))
    store.append(series({"2022-01-01": 5.0}))
    assert tuples(store.read(), "kwh") == [(1.0,), (2.0,), (3.0,), (5.0,)]


@pytest.mark.parametrize("whole_notes", [0, 1])
def test_truncated_marker_does_not_expose_aborted_revision(
    store, monkeypatch, whole_notes
):
    def interrupt_marker_write(spark, path, text):
        if next(write_counter) < whole_notes:
            return original_write(spark, path, text)
        Path(path).write_bytes(b"")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store, "_mark", lambda *_: 1 / 0)
        store.replace(make_df(*ROOF_SERIES), series({"2022-01-01": 9.0}))
    write_counter = itertools.count()
    original_write = folders.write_note
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "write_note", interrupt_marker_write)
        store.append(series({"2022-02-01": 8.0}))
    assert tuples(store.read(), "kwh") == [(1.0,), (2.0,), (3.0,)]
    store.append(series({"2022-03-01": 4.0}))
    assert tuples(store.read(), "kwh") == [(1.0,), (2.0,), (3.0,), (4.0,)]


@pytest.mark.parametrize(
    "folds, seen", [(False, [1.0, 2.0, 3.0]), (True, [2.0, 3.0, 4.0])]
)
def test_concurrent_reader_sees_consistent_snapshot(
    spark, store, monkeypatch, folds, seen
):
    def upsert_then_read_tombstones(scope):
        monkeypatch.undo()
        store.upsert(series({"2020-01-01": 4.0}))
        if folds:
            store.fold(store.outdated())
        return reader._marks(scope)

    reader = open_readings_store(spark, store.path)
    monkeypatch.setattr(reader, "_marks", upsert_then_read_tombstones)
    assert [kwh for (kwh,) in tuples(reader.read(), "kwh")] == seen


def test_interrupted_partition_swap_is_detected_and_recovered(
    spark, store, tmp_path, monkeypatch
):
    def interrupt_swap(df):
        for partition in tmp_path.glob("data/year=2021/bucket=*"):
            df.limit(0).write.mode("overwrite").parquet(str(partition))
        raise InterruptedError

    monkeypatch.setattr(store, "_swap_in", interrupt_swap)
    store.append(series({"2021-06-01": 9.0}))
    store.upsert(series({"2021-06-01": 4.0}))
    with pytest.raises(InterruptedError):
        store.fold(store.scope_of(store.read()))

    reopened_store = open_readings_store(spark, str(tmp_path))
    with pytest.raises(folders.UncommittedOutputError):
        reopened_store.read()
    assert tuples(reopened_store.current(), "kwh") == [(1.0,), (2.0,), (3.0,), (4.0,)]


def test_append_does_not_commit_orphaned_files_from_killed_job(store, tmp_path):
    orphaned_dir = (
        tmp_path / "data/_temporary/0/task_1_0001_m_000000/year=2019/bucket=0"
    )
    series({"2019-01-01": 9.0}).write.parquet(str(orphaned_dir))
    store.append(series({"2021-02-01": 4.0}))
    assert tuples(store.read(), "kwh") == [(1.0,), (2.0,), (3.0,), (4.0,)]


def corrupt_files(files) -> int:
    """Corrupt Parquet files so that any scan of them fails, and return the file count."""
    return len([file.write_bytes(b"not parquet") for file in files])


def test_site_lookup_prunes_buckets_after_bucket_setting_changes(
    spark, tmp_path, setting
):
    setting(BUCKETS_SETTING, "4")
    df = series({"2021-01-01": 1.0}).withColumn(
        "site_id", explode(lit(list("abcdefgh")))
    )
    open_readings_store(spark, str(tmp_path)).overwrite(df)
    setting(BUCKETS_SETTING, "7")
    store = open_readings_store(spark, str(tmp_path))
    (partition,) = store.scope_of(df.filter("site_id = 'c'"))
    assert corrupt_files(
        tmp_path.glob(f"data/*/bucket=[!{partition['bucket']}]/*.parquet")
    )
    assert tuples(store.lookup("c"), "site_id") == [("c",)]


def test_year_range_filter_prunes_partitions(spark, tmp_path):
    store = open_readings_store(spark, str(tmp_path), cleaning.CALENDAR_SCHEMA)
    store.overwrite(
        cleaning.calendar_features(series({"2017-01-01": 1.0, "2018-01-01": 2.0}))
    )
    assert corrupt_files(tmp_path.glob("data/year=2017/*/*.parquet"))
    assert tuples(cleaning.filter_by_year_range(store.read()), "kwh") == [(2.0,)]


def make_delivery(*rows: tuple[int, str, float, str]):
    records = [
        (i, "roof", "production", parse_ts(ts), kwh, parse_ts(day))
        for i, ts, kwh, day in rows
    ]
    return make_df("meter_readings", records)


def test_default_bucket_count_is_independent_of_parallelism(
    spark, tmp_path, setting, monkeypatch
):
    setting(BUCKETS_SETTING, "")
    for cores in (1, 4000):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        assert open_readings_store(spark, str(tmp_path / str(cores))).buckets == 8


def test_quality_report_is_plain_utf8_json(spark, tmp_path):
    presence_df = completeness.presence(series({"2023-01-02": 1.0}, "été"))
    report_df = completeness.quality_report(presence_df)
    Outputs(spark, str(tmp_path)).write("completeness_json", report_df)
    text = "".join(file.read_text("utf-8") for file in tmp_path.glob("*/part-*.json"))
    assert "été" in text
    assert (json.loads(text)["start_date"], json.loads(text)["gaps"]) == (
        "2023-01-02",
        [],
    )


def test_truncated_marker_reads_as_empty(spark, tmp_path):
    (tmp_path / "torn").write_text("12")
    folders.write_note(spark, str(tmp_path / "whole"), "128")
    markers = [
        folders.read_marker(spark, str(tmp_path / name))
        for name in ("torn", "whole", "absent")
    ]
    assert markers == ["", "128", ""]


def test_cleanup_removes_only_data_materialized_within_its_context(spark):
    shared_dir = Path(folders.get_shared_folder(spark))
    existing_df = folders.materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with folders.tidy():
        run_concurrently(spark, lambda: folders.materialize(existing_df))
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before and existing_df.count() == 3


def test_work_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (Path(folders.new_work_path(spark, "step")) for _ in range(2))
    assert first != second
    assert first.parent == Path(spark.conf.get(folders.CHECKPOINT_SETTING))


def test_checkpoint_dir_is_required_outside_local_mode(tmp_path, monkeypatch):
    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    monkeypatch.setattr(folders, "_local_scratch", str(tmp_path))
    assert folders.get_shared_folder(make_fake_session("local[4]")) == str(tmp_path)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(make_fake_session("local-cluster[2,1,1024]"))
