"""Partitioned Parquet tables with append-only, merge-on-read updates.

Every write is a numbered revision. To replace rows, a revision appends the new rows and writes
delete markers for the keys of the old ones. Reads anti-join the data with these markers, and
compaction applies them to the data files. The amount written therefore depends on the size of the
change, not on the size of the partitions it touches.

    data/<partition>                data rows, each with its revision
    outdated/key-<n>/<partition>    delete markers: the first n key columns and the deleting revision
"""

import json
import secrets
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    month,
    pmod,
    xxhash64,
    year,
)
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from sunledger.operators.packing import unpack_rows
from sunledger.operators.sieve import split_by_candidate_keys
from sunledger.session import (
    TASK_BYTES,
    run_concurrently,
    small_tasks,
    estimate_source_bytes,
    task_count,
)
from sunledger.sources import folders

BUCKETS_SETTING = "spark.sunledger.buckets"

# A partition is compacted when it has over MAX_EXTRA_FILES more files than its size requires, or
# when it is larger than FILE_BYTES and at least MAX_STALE_RATIO of its rows are stale.
MAX_EXTRA_FILES = 32
FILE_BYTES = 16 * 2**20
MAX_STALE_RATIO = 0.5
# Tasks write files of roughly this size or larger, so compaction cannot reduce their number.
TARGET_FILE_BYTES = TASK_BYTES // 8
# Delete markers up to this size are joined with all rows, so they are always broadcast.
SMALL_MARKERS_MAX_BYTES = 2**18

# Each entry selects partitions by some or all of their columns, e.g. {"year": 2023, "bucket": 4}.
PartitionScope = list[dict[str, int]]


@dataclass(frozen=True)
class PartitionLayout:
    """A table's time partition columns and bucket count.

    ``buckets`` takes precedence, followed by ``BUCKETS_SETTING`` and then ``default_buckets``.
    Files are sorted by ``clustered_by`` first, so that a filter on these columns skips row groups.
    """

    periods: tuple[str, ...]
    default_buckets: int = 1
    buckets: int | None = None
    clustered_by: tuple[str, ...] = ()


# Deliveries touch all sites but few days. Exports replace few sites but all their years.
MONTHLY_LAYOUT = PartitionLayout(("year", "month"))
DAY_CLUSTERED_LAYOUT = PartitionLayout(
    ("year", "month"), clustered_by=("reading_date",)
)
YEARLY_LAYOUT = PartitionLayout(("year",))
SITE_BUCKETED_LAYOUT = PartitionLayout(("year",), default_buckets=8)


class _RevisionState(NamedTuple):
    """The latest revision started, the latest that rewrites files, and the uncommitted revisions."""

    last: int = 0
    last_rewrite: int = 0
    unfinished: Sequence[int] = ()


class Store:
    """A table partitioned by a hash bucket of its first key column and by the period of ``time``.

    Files are sorted by key, so one site or one period can be read without scanning the rest.
    Readings may be passed as packed rows, and are then shuffled and sorted in packed form.
    ``complete`` adds derived columns. Only one writer may run at a time. Concurrent readers see
    each revision atomically, and fail if the files they are reading are rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time: str | None = None,
        layout: PartitionLayout = MONTHLY_LAYOUT,
        complete: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._fields = StructType.fromDDL(schema)
        self.columns = self._fields.names
        self.key = list(key)
        self._time = time
        self._layout = layout
        self._complete = complete
        self._partition_by = [*(layout.periods if time else ()), "bucket"]
        self._order = [*self._partition_by, *layout.clustered_by, *self.key]
        self._data = f"{path}/data"
        self._staging = f"{path}/_staging"
        self._pending = f"{path}/_pending"
        self._state = f"{path}/_revisions"

    @cached_property
    def buckets(self) -> int:
        """The number of hash buckets, which is persisted on first use and fixed from then on."""
        metadata_path = f"{self.path}/_buckets"
        if stored_buckets := folders.read_marker(self.spark, metadata_path):
            return int(stored_buckets)
        configured_buckets = self.spark.conf.get(BUCKETS_SETTING, None)
        n_buckets = (
            self._layout.buckets or configured_buckets or self._layout.default_buckets
        )
        folders.write_note(self.spark, metadata_path, str(n_buckets))
        return int(n_buckets)

    def companion(
        self, path: str, schema: str, key: list[str], time: str | None = None
    ) -> Self:
        """Return a table co-partitioned with this one, for rows derived from it."""
        layout = replace(self._layout, buckets=self.buckets, clustered_by=())
        return type(self)(self.spark, path, schema, key, time, layout)

    def exists(self) -> bool:
        """Return whether at least one write to the table has been committed."""
        return folders.is_committed(self.spark, self._data)

    def read(self, scope: PartitionScope | None = None) -> DataFrame:
        """Read all rows, or those in scope. Raise ``UncommittedOutputError`` if partially written."""
        return self._live(scope).select(self.columns)

    def current(self, scope: PartitionScope | None = None) -> DataFrame:
        """Run :meth:`recover`, then :meth:`read`. For the writer only; a new table reads as empty."""
        self.recover()
        return (
            self.read(scope)
            if self.exists()
            else folders.create_empty_df(self.spark, self.schema)
        )

    def lookup(self, key_value: str) -> DataFrame:
        """Return the rows whose first key column equals ``key_value``, scanning only its bucket."""
        bucket_df = self._live().filter(
            col("bucket") == self._bucket_of(lit(key_value))
        )
        return bucket_df.filter(col(self.key[0]) == key_value).select(self.columns)

    def scope_of(self, df: DataFrame) -> PartitionScope:
        """Return the partitions the rows belong to, as far as their columns determine them."""
        partition_exprs = self._placement(df.columns)
        return _collect_scope(
            df.withColumns(partition_exprs).select(*partition_exprs).distinct()
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.recover()
        partitioned_df = self._arranged(df)
        with _task_sizing_context(df), self._revision(rewrites=True) as revision:
            writer = self._writer(partitioned_df, revision).option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(self._data)
        for marker_root in self._mark_folders().values():
            self._clear(marker_root)

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are not yet in the table."""
        self.revise(None, df)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing any stored rows with the same key."""
        df = folders.materialize(self._conform(df))
        self.replace(df.select(self.key), df)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the stored rows matching ``keys_df`` and insert ``df``, which must also match it.

        The columns of ``keys_df`` must be the table's key or a prefix of it.
        """
        self.recover()
        if self.exists():
            self.replace_within(self.scope_of(keys_df), keys_df, df)
        else:
            self.overwrite(df)

    def replace_within(
        self, scope: PartitionScope, keys_df: DataFrame, df: DataFrame
    ) -> None:
        """Like :meth:`replace`, for callers that already know which partitions hold the keys."""
        self.revise(self.current(scope), df, keys_df.columns, among=keys_df)
        self.compact(scope)

    def revise(
        self,
        stale_df: DataFrame | None,
        df: DataFrame,
        by: list[str] | None = None,
        among: DataFrame | None = None,
    ) -> None:
        """Atomically delete the stored rows ``stale_df`` and insert ``df``, without rewriting files.

        Deletes match on the key prefix ``by``, which defaults to the full key, so they also remove
        every row that shares the prefix. If ``among`` is given, only rows that match it on these
        columns are deleted. An interrupted revision is never visible to readers.
        """
        by = by or self.key
        if by != self.key[: len(by)]:
            raise ValueError(f"{by} are not the first columns of the key {self.key}")
        self.recover()
        if not self.exists():
            self.overwrite(df)
            return
        partitioned_df = self._arranged(df)
        with _task_sizing_context(df), self._revision() as revision:
            writes = [
                lambda: _append_parquet(
                    self._writer(partitioned_df, revision), self._data
                )
            ]
            if stale_df is not None:
                writes.append(lambda: self._mark(stale_df, by, among, revision))
            run_concurrently(self.spark, *writes)

    def compact(self, scope: PartitionScope) -> None:
        """Run :meth:`fold` on the partitions in scope with too many small files or stale rows."""
        roots = [self._data, *self._mark_folders().values()]
        fragmented, large = [], []
        for partition in self._partitions(scope):
            usages = [
                folders.get_folder_usage(self.spark, self._folder_of(root, partition))
                for root in roots
            ]
            if any(
                n_files > size // TARGET_FILE_BYTES + MAX_EXTRA_FILES
                for n_files, size in usages
            ):
                fragmented.append(partition)
            elif sum(size for _, size in usages) > FILE_BYTES:
                large.append(partition)
        self.fold(fragmented + self.outdated(large, MAX_STALE_RATIO))

    def outdated(
        self, scope: PartitionScope | None = None, share: float = 0.0
    ) -> PartitionScope:
        """Return the partitions that hold stale rows making up at least ``share`` of their rows."""
        if scope == [] or not self._mark_folders():
            return []
        df, markers = self._on_disk(scope)
        if not markers:
            return []
        marker_counts = (
            marker_df.select(*self._partition_by, "n_rows")
            for marker_df in markers.values()
        )
        stale_counts = (
            reduce(DataFrame.union, marker_counts)
            .groupBy(self._partition_by)
            .agg(F.sum("n_rows"))
        )
        total_counts = df.groupBy(self._partition_by).count()
        counts = stale_counts.toDF(*self._partition_by, "n_outdated").join(
            total_counts, self._partition_by
        )
        stale_partitions = counts.filter(col("n_outdated") >= share * col("count"))
        return _collect_scope(stale_partitions.select(self._partition_by))

    def fold(self, scope: PartitionScope) -> None:
        """Rewrite these partitions as plain Parquet, dropping stale rows and delete markers.

        The rows are staged and the pending change is recorded before any partition is swapped, so a
        crash at any point leaves either the old files or a change that :meth:`recover` completes.
        """
        self.recover()
        if not (scope := self._partitions(scope)):
            return
        staging_table = folders.ScratchTable(self.read(scope), self._staging)
        non_empty_partitions = self.scope_of(staging_table.rows)
        empty_partitions = [
            partition for partition in scope if partition not in non_empty_partitions
        ]
        change = {
            "stage": staging_table.name,
            "scope": scope,
            "vacated": empty_partitions,
        }
        folders.write_note(self.spark, self._pending, json.dumps(change))
        self.recover()
        staging_table.remove()

    def recover(self) -> None:
        """Complete the pending :meth:`fold`, if there is one."""
        pending_json = folders.read_marker(self.spark, self._pending)
        if not pending_json:
            return
        change = json.loads(pending_json)
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self._staging}/{change['stage']}"
        )
        self._swap_in(self._arranged(staged_df))
        for partition in change["vacated"]:
            self._clear(self._folder_of(self._data, partition))
        for marker_root in self._mark_folders().values():
            for partition in change["scope"]:
                self._clear(self._folder_of(marker_root, partition))
        folders.write_note(self.spark, self._pending, "")

    @contextmanager
    def _revision(self, rewrites: bool = False) -> Iterator[Column]:
        """Yield a new revision number, and commit the revision if the block exits without error."""
        previous = self._revisions()
        revision = previous.last + 1
        last_rewrite = revision if rewrites else previous.last_rewrite
        committed = _RevisionState(revision, last_rewrite, previous.unfinished)
        in_progress = committed._replace(unfinished=[*previous.unfinished, revision])
        folders.write_state(self.spark, self._state, in_progress._asdict())
        yield lit(revision)
        folders.write_state(self.spark, self._state, committed._asdict())

    def _revisions(self) -> _RevisionState:
        return _RevisionState(**folders.read_state(self.spark, self._state))

    def _partitions(self, scope: PartitionScope) -> PartitionScope:
        """Expand the scope to one entry per partition."""
        if all(len(partition) == len(self._partition_by) for partition in scope):
            return scope
        return _collect_scope(
            self._on_disk(scope)[0].select(self._partition_by).distinct()
        )

    def _live(self, scope: PartitionScope | None = None) -> DataFrame:
        df, markers = self._on_disk(scope)
        for prefix_len, marker_df in markers.items():
            if estimate_source_bytes(marker_df) <= SMALL_MARKERS_MAX_BYTES:
                df = self._unmarked(df, broadcast(marker_df), prefix_len)
            else:
                # If the anti-join needs a shuffle, limit it to the series with delete markers.
                series_keys = self.key[: min(prefix_len, 2)]
                candidate_df, unaffected_df = split_by_candidate_keys(
                    df, marker_df, *series_keys, *self._partition_by
                )
                df = unaffected_df.union(
                    self._unmarked(candidate_df, marker_df, prefix_len)
                )
        return df

    def _unmarked(
        self, df: DataFrame, marker_df: DataFrame, prefix_len: int
    ) -> DataFrame:
        join_keys = dict.fromkeys([*self.key[:prefix_len], *self._partition_by])
        marker_df = marker_df.select(
            *(col(name).alias(f"mark_{name}") for name in [*join_keys, "revision"])
        )
        key_conditions = [col(name) == col(f"mark_{name}") for name in join_keys]
        is_older = col("revision") < col("mark_revision")
        return df.join(marker_df, [*key_conditions, is_older], "left_anti")

    def _on_disk(
        self, scope: PartitionScope | None
    ) -> tuple[DataFrame, dict[int, DataFrame]]:
        """Return the rows and delete markers of revisions committed before file listing began."""
        before = self._revisions()
        df = self._written(scope)
        markers = self._marks(scope)
        if not self.exists() or folders.read_marker(self.spark, self._pending):
            raise folders.UncommittedOutputError(self.path)
        after = self._revisions()
        excluded_revisions = [
            *before.unfinished,
            *range(before.last + 1, after.last + 1),
        ]
        if after != before and after.last_rewrite in excluded_revisions:
            return self._on_disk(scope)
        if not excluded_revisions:
            return df, markers
        is_visible = ~col("revision").isin(excluded_revisions)
        return df.filter(is_visible), {
            n: marker_df.filter(is_visible) for n, marker_df in markers.items()
        }

    def _written(self, scope: PartitionScope | None) -> DataFrame:
        """Return the rows in scope, including stale ones."""
        period_paths = self._period_folders(self._data, scope)
        paths = [
            folder for folder in period_paths if folders.exists(self.spark, folder)
        ]
        return self._scan(self._data, paths, scope)

    def _marks(self, scope: PartitionScope | None) -> dict[int, DataFrame]:
        """Return the delete markers in scope, indexed by key prefix length."""
        markers = {}
        for prefix_len, root in self._mark_folders().items():
            period_paths = self._period_folders(root, scope)
            if paths := [
                folder
                for folder in period_paths
                if folders.get_folder_usage(self.spark, folder)[1]
            ]:
                markers[prefix_len] = self._scan(root, paths, scope, "n_rows bigint")
        return markers

    def _mark_folders(self) -> dict[int, str]:
        roots = {
            n: f"{self.path}/outdated/key-{n}" for n in range(1, len(self.key) + 1)
        }
        return {
            prefix_len: root
            for prefix_len, root in roots.items()
            if folders.exists(self.spark, root)
        }

    def _mark(
        self,
        stale_df: DataFrame,
        by: list[str],
        among: DataFrame | None,
        revision: Column,
    ) -> None:
        marker_df = (
            stale_df.withColumns(self._placement(self.columns))
            .groupBy(*dict.fromkeys([*by, *self._partition_by]))
            .agg(count("*").alias("n_rows"))
        )
        if among is not None:
            # Spark pushes this semi-join down to the scan unless that would shuffle the rows.
            marker_df = marker_df.join(among, by, "left_semi")
        marker_df = marker_df.hint("rebalance", *self._partition_by).withColumn(
            "revision", revision
        )
        _append_parquet(
            marker_df.write.partitionBy(self._partition_by),
            f"{self.path}/outdated/key-{len(by)}",
        )

    def _period_folders(self, root: str, scope: PartitionScope | None) -> list[str]:
        """Return only the period folders in scope, so listing cost does not grow with table age."""
        if scope is None:
            return [root]
        periods = (
            {name: partition[name] for name in partition if name != "bucket"}
            for partition in scope
        )
        return sorted({self._folder_of(root, period) for period in periods})

    def _folder_of(self, root: str, partition: dict[str, int]) -> str:
        """Return the deepest folder that contains all partitions with these values."""
        prefix_columns = takewhile(partition.__contains__, self._partition_by)
        return "/".join(
            [root, *(f"{name}={partition[name]:d}" for name in prefix_columns)]
        )

    def _scan(
        self,
        root: str,
        paths: list[str],
        scope: PartitionScope | None,
        *extra_fields: str,
    ) -> DataFrame:
        partition_fields = (
            f"{name} int" for name in self._partition_by if name not in self.columns
        )
        schema = ", ".join(
            [self.schema, "revision int", *extra_fields, *partition_fields]
        )
        if not paths:
            return folders.create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).option("basePath", root).parquet(*paths)
        df = df.fillna(0, ["revision"])
        return df if scope is None else df.filter(self._selects(scope))

    def _selects(self, scope: PartitionScope) -> Column:
        names = [name for name in self._partition_by if name in scope[0]]
        values = {
            ", ".join(f"{partition[name]:d}" for name in names) for partition in scope
        }
        return expr(
            f"({', '.join(names)}) IN ({', '.join(f'({v})' for v in sorted(values))})"
        )

    def _conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the table's columns and validate their types.

        A mismatched type, such as a timestamp with a time zone, would be misread later.
        """
        df = self._complete(unpack_rows(df))
        actual_schema = df.select(self.columns).schema.simpleString()
        expected_schema = self._fields.simpleString()
        if actual_schema != expected_schema:
            raise TypeError(f"{self.path} holds {expected_schema}, not {actual_schema}")
        return df.select(*dict.fromkeys([*self.columns, *extra_columns]))

    def _bucket_of(self, key_col: Column) -> Column:
        return pmod(xxhash64(key_col), lit(self.buckets)).cast("int")

    def _placement(self, available_columns: Sequence[str]) -> dict[str, Column]:
        """Return expressions for the partition columns derivable from the available columns."""
        exprs = {}
        if self._time in available_columns:
            exprs.update(year=year(self._time), month=month(self._time))
        if self.key[0] in available_columns:
            exprs.update(bucket=self._bucket_of(col(self.key[0])))
        return {name: exprs[name] for name in self._partition_by if name in exprs}

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Co-locate each partition's rows in a single shuffle and select the table's columns."""
        keyed_df = df.withColumns(self._placement(self.columns))
        if n_tasks := task_count(df):
            # The writer sorts each task's rows unpacked, so split large writes into small ranges.
            shuffled_df = keyed_df.repartitionByRange(n_tasks, *self._order)
        else:
            # Rebalancing gives a small partition one file and spreads a skewed one over many tasks.
            shuffled_df = keyed_df.hint("rebalance", *self._partition_by)
        # Sort while still packed, so the rows are already in order for the sort after unpacking.
        return self._conform(
            shuffled_df.sortWithinPartitions(self._order), *self._partition_by
        )

    def _writer(self, partitioned_df: DataFrame, revision: Column) -> DataFrameWriter:
        sorted_df = partitioned_df.withColumn(
            "revision", revision
        ).sortWithinPartitions(self._order)
        writer = sorted_df.write.options(**self._encodings())
        return writer.mode("overwrite").partitionBy(self._partition_by)

    def _encodings(self) -> dict[str, str]:
        """Return Parquet options that delta-encode timestamps and IDs.

        Once sorted, these increase in regular steps, so deltas are far smaller than the values.
        """
        delta_fields = (
            f
            for f in self._fields
            if isinstance(f.dataType, LongType | TimestampNTZType)
        )
        no_dictionary = {
            f"parquet.enable.dictionary#{field.name}": "false" for field in delta_fields
        }
        return {"parquet.writer.version": "v2", **no_dictionary}

    def _swap_in(self, partitioned_df: DataFrame) -> None:
        with self._revision(rewrites=True) as revision:
            writer = self._writer(partitioned_df, revision).option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._data)

    def _clear(self, folder: str) -> None:
        """Remove a table folder's Parquet files by overwriting it with an empty DataFrame."""
        if folders.get_folder_usage(self.spark, folder)[1]:
            empty_df = folders.create_empty_df(self.spark, "revision int, bucket int")
            writer = empty_df.write.partitionBy("bucket").option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(folder, mode="overwrite")


def _task_sizing_context(df: DataFrame) -> AbstractContextManager:
    """Use small tasks for a write, since the upstream cleaning and packing it runs need them too."""
    return small_tasks(df.sparkSession, task_count(df))


def _append_parquet(writer: DataFrameWriter, folder: str) -> None:
    # With the default attempt ID, Hadoop would also commit files left behind by a killed job.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    writer.mode("append").options(**attempt_options).parquet(folder)


def _collect_scope(partitions_df: DataFrame) -> PartitionScope:
    return [partition.asDict() for partition in partitions_df.collect()]


def expand_scope_to_buckets(scope: PartitionScope) -> PartitionScope:
    """Expand the scope to all periods of its buckets."""
    return [
        {"bucket": bucket} for bucket in {partition["bucket"] for partition in scope}
    ]


def open_readings_store(
    spark: SparkSession,
    path: str,
    extra_columns: str = "",
    layout: PartitionLayout = SITE_BUCKETED_LAYOUT,
    **options,
) -> Store:
    """Open a store of clean readings keyed by series and timestamp, with optional extra columns."""
    schema = "site_id string, kind string, ts timestamp_ntz, kwh double"
    if extra_columns:
        schema = f"{schema}, {extra_columns}"
    return Store(
        spark, path, schema, ["site_id", "kind", "ts"], "ts", layout, **options
    )
