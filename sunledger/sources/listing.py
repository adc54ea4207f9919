"""List a folder's files as a DataFrame of ``file_name, stored_name, n_bytes, modified_ns``.

Spark's file sources list folders on the driver, skip hidden and empty files, and treat subfolders
as partitions. Here a single task lists the top level in pages without opening any files, so the
listing can be processed like any other DataFrame.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from sunledger.functions.text import decode_text
from sunledger.sources.files import arrow_location, unescape_file_name
from sunledger.sources.folders import materialize, resolve_path

PAGE_FILES = 10_000

_LISTING_SCHEMA = "stored_name binary, n_bytes bigint, modified_ns bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"stored_name": pa.binary(), "n_bytes": pa.int64(), "modified_ns": pa.int64()}
)


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the folder's files. Size and mtime are null where ``stat`` fails."""
    return materialize(_build_listing_df(spark.range(1, numPartitions=1), folder))


def watch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return a streaming DataFrame that repeats the :func:`list_folder` scan every micro-batch."""
    rate_reader = spark.readStream.format("rate-micro-batch").options(
        rowsPerBatch=1, numPartitions=1
    )
    return _build_listing_df(rate_reader.load(), folder)


def _build_listing_df(trigger_df: DataFrame, folder: str) -> DataFrame:
    entries_df = trigger_df.mapInArrow(
        partial(_iter_listing_batches, resolve_path(trigger_df.sparkSession, folder)),
        _LISTING_SCHEMA,
    )
    return entries_df.select(
        unescape_file_name(decode_text("stored_name")).alias("file_name"), "*"
    )


def _iter_listing_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        entries = _iter_file_entries(folder)
        while page := list(islice(entries, PAGE_FILES)):
            yield pa.record_batch(
                list(map(list, zip(*page))), schema=_LISTING_ARROW_SCHEMA
            )


def _iter_file_entries(folder: str) -> Iterator[tuple[bytes, int | None, int | None]]:
    file_system, base_path = arrow_location(folder)
    if not isinstance(file_system, fs.LocalFileSystem):
        for info in file_system.get_file_info(fs.FileSelector(base_path)):
            if info.is_file:
                yield info.base_name.encode(), info.size, info.mtime_ns
        return
    # Use os.scandir locally because Arrow skips broken symlinks and fails on non-UTF-8 names.
    for entry in os.scandir(os.fsencode(base_path)):
        try:
            if not entry.is_dir():
                yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns
        except OSError:
            yield entry.name, None, None
