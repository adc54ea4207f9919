"""Read the files in a listing as text lines with line numbers.

Spark's text source needs all paths on the driver, cannot open some file names, provides no line
numbers and fails the job on the first bad file. This module instead splits the listed files into
byte ranges and distributes them across tasks. Only listed files are opened, small files share a
task, and large files are read in parallel.
"""

import codecs
import errno
import logging
import os
import time
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    posexplode_outer,
    raise_error,
    rtrim,
    sequence,
    struct,
    when,
)

from sunledger.functions.numbers import integer_divide
from sunledger.functions.text import decode_text
from sunledger.session import drop_size_estimate
from sunledger.sources.files import arrow_location
from sunledger.sources.folders import materialize, resolve_path

log = logging.getLogger(__name__)

RANGE_BYTES = 2 * 2**20
TASK_BYTES = 128 * 2**20
# Chunk size when scanning for line endings. Also the estimated cost of opening a file.
PEEK_BYTES = 64 * 2**10
# A file with a longer line is treated as binary and reported as unreadable.
LONGEST_LINE_BYTES = 64 * 2**20
# Backoff delays between attempts to read a range. Non-retryable errors fail immediately.
RETRY_SECONDS = (0.2, 1.0, 5.0)
NON_RETRYABLE_ERRNOS = {
    errno.EACCES,
    errno.EFBIG,
    errno.EISDIR,
    errno.ELOOP,
    errno.ENOENT,
    errno.ENOTDIR,
    errno.EPERM,
    errno.ESTALE,
}

_RANGE_SCHEMA = "file_name string, start bigint, lines array<binary>, error string"


def read_lines(files: DataFrame, folder: str) -> DataFrame:
    """Read the listed files in ``folder`` as ``file_name, line_no, line_text, error`` rows.

    Each line is decoded as UTF-8, falling back to Latin-1. The delimiter is LF, or CR if the start
    of the file contains only CR line endings. Line numbers start at 1 and increase through a file,
    but jump at range boundaries. A range that is still unreadable after retries yields one row with
    ``error`` set and no line data; ``error`` is null on all other rows. A range of a file modified
    since it was listed is reported the same way, so two versions are never silently mixed.
    """
    spark = files.sparkSession
    file_size = coalesce("n_bytes", lit(1))
    start_offsets = sequence(lit(0).cast("long"), file_size - 1, lit(RANGE_BYTES))
    ranges_df = files.filter(file_size > 0).select(
        "file_name",
        "stored_name",
        "n_bytes",
        "modified_ns",
        explode(start_offsets).alias("start"),
    )
    total_bytes = files.agg(F.sum(file_size + PEEK_BYTES)).first()[0] or 0
    n_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES)
    read_ranges = partial(_read_range_batches, resolve_path(spark, folder))
    return (
        drop_size_estimate(ranges_df)
        .repartition(n_tasks)
        .mapInArrow(read_ranges, _RANGE_SCHEMA)
        .select(
            "file_name",
            "start",
            "error",
            posexplode_outer("lines").alias("place", "raw"),
        )
        .select(
            "file_name",
            # A range has no more lines than bytes, so its line numbers never overlap the next one's.
            (col("start") + col("place") + 1).alias("line_no"),
            rtrim(decode_text("raw"), lit("\r")).alias("line_text"),
            "error",
        )
    )


def with_null_error_column(lines: DataFrame) -> DataFrame:
    """Add a null ``error`` column so archived lines match the schema of :func:`read_lines`."""
    return lines.withColumn("error", lit(None).cast("string"))


def read_complete_files(lines: DataFrame) -> DataFrame:
    """Filter :func:`read_lines` output to fully readable files and number lines consecutively.

    This needs an extra pass to count the lines in each range. Unreadable files are logged and keep
    only their ``error`` rows. A file that becomes unreadable after that pass fails the job, since
    some of its lines may already have been emitted.
    """
    range_keys = ["file_name", "range_no"]
    error = col("error")
    range_no = coalesce(integer_divide(col("line_no") - 1, RANGE_BYTES), lit(0))
    ranged_df = lines.withColumn("range_no", range_no)
    file_window = Window.partitionBy("file_name")
    counts_df = ranged_df.groupBy(*range_keys, "error").agg(count("line_no").alias("n"))
    counts_df = counts_df.groupBy(*range_keys).agg(
        F.sum("n").alias("n"), F.min("error").alias("error")
    )
    preceding_lines = F.sum("n").over(file_window.orderBy("range_no")) - col("n")
    range_metadata_df = materialize(
        counts_df.select(
            *range_keys,
            (preceding_lines - col("range_no") * RANGE_BYTES).alias("shift"),
            F.min("error").over(file_window).alias("fault"),
        ).filter((col("range_no") > 0) | col("fault").isNotNull())
    )
    unreadable_df = (
        range_metadata_df.filter(col("fault").isNotNull())
        .select("file_name", "fault")
        .distinct()
    )
    n_unreadable, example = unreadable_df.agg(
        count("*"), F.min(struct("file_name", "fault"))
    ).first()
    if n_unreadable:
        log.warning(
            "%d unreadable file(s) left out, such as %s: %s", n_unreadable, *example
        )

    is_readable = col("fault").isNull()
    read_failure = raise_error(
        concat_ws(" can no longer be read: ", "file_name", error)
    )
    adjusted_line_no = col("line_no") + coalesce("shift", lit(0))
    return (
        ranged_df.join(range_metadata_df, range_keys, "left")
        .filter(is_readable | error.isNotNull())
        .withColumn(
            "line_no",
            when(is_readable & error.isNotNull(), read_failure).otherwise(
                adjusted_line_no
            ),
        )
        .select(lines.columns)
    )


def _read_range_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = arrow_location(folder)
    for row in (row for batch in batches for row in batch.to_pylist()):
        content = error = None
        try:
            content = _read_range_with_retry(
                file_system, os.fsencode(f"{base_path}/") + row["stored_name"], row
            )
        except (OSError, UnicodeError) as exc:
            error = f"{type(exc).__name__}: {exc}"
        if content is not None or error:
            yield pa.record_batch(
                {
                    "file_name": [row["file_name"]],
                    "start": [row["start"]],
                    "lines": pc.split_pattern(pa.array([content], pa.binary()), "\n"),
                    "error": pa.array([error], pa.string()),
                }
            )


def _read_range_with_retry(
    file_system: fs.FileSystem, path: bytes, file_range: dict
) -> bytes | None:
    """Retry transient errors here, since errors returned as rows never trigger a Spark task retry."""
    for delay in RETRY_SECONDS:
        try:
            return _read_range(file_system, path, file_range)
        except OSError as exc:
            if exc.errno in NON_RETRYABLE_ERRNOS:
                raise
            time.sleep(delay)
    return _read_range(file_system, path, file_range)


def _read_range(
    file_system: fs.FileSystem, path: bytes, file_range: dict
) -> bytes | None:
    with file_system.open_input_file(path) as file:
        content = _read_lines_from_offset(file, file_range["start"])
    file_info = file_system.get_file_info(path)
    # Object stores may report mtime in milliseconds in a listing but in seconds for a single file.
    expected_mtimes = (
        file_range["modified_ns"],
        (file_range["modified_ns"] or 0) // 10**9 * 10**9,
    )
    if (
        file_info.size != file_range["n_bytes"]
        or file_info.mtime_ns not in expected_mtimes
    ):
        raise OSError(errno.ESTALE, "the file has changed since the folder was listed")
    return content


def _read_lines_from_offset(file: pa.NativeFile, start: int) -> bytes | None:
    """Return the lines that start in the range, joined by LF, or ``None`` if there are none."""
    head = file.read_at(PEEK_BYTES, 0).removesuffix(b"\n")
    delimiter = b"\r" if b"\r" in head and b"\n" not in head else b"\n"

    def find_line_start(offset: int) -> int:
        for chunk_start in range(offset - 1, file.size(), PEEK_BYTES):
            if (index := file.read_at(PEEK_BYTES, chunk_start).find(delimiter)) >= 0:
                return chunk_start + index + 1
            if chunk_start - offset > LONGEST_LINE_BYTES:
                raise OSError(
                    errno.EFBIG, f"no text: a line has over {LONGEST_LINE_BYTES} bytes"
                )
        return file.size()

    line_start = (
        find_line_start(start)
        if start
        else len(codecs.BOM_UTF8) * head.startswith(codecs.BOM_UTF8)
    )
    content = file.read_at(
        find_line_start(start + RANGE_BYTES) - line_start, line_start
    )
    if not content:
        return None
    return content.removesuffix(b"\n").removesuffix(b"\r").replace(delimiter, b"\n")
