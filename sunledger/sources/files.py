"""Folders of individually named files: their names, and writing them."""

import io
import itertools
import re
import uuid
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    substr,
    try_url_decode,
    when,
    xxhash64,
)

from sunledger.session import repartition_into_small_tasks, small_tasks, task_count
from sunledger.sources.folders import make_folder, materialize, resolve_path

# Names that no folder can hold are stored URL-encoded behind a prefix. By default, so are those
# that Spark hides or that a Hadoop path cannot hold.
INVALID_NAME_PATTERN = r"^\.{0,2}\Z|^escaped~|[/\x00]"
UNSAFE_NAME_PATTERN = INVALID_NAME_PATTERN + r"|^[_.]|[:\\\x01-\x1F\x7F]"
_ESCAPE_PREFIX = "escaped~"

_BUFFER_BYTES = 1 << 20


def stored_name(name: str, escaped: str = UNSAFE_NAME_PATTERN) -> str:
    """The name under which a file is safe to store inside a folder; most names stay as they are."""
    return _ESCAPE_PREFIX + quote_plus(name) if re.search(escaped, name) else name


def unescape_file_name(stored: Column) -> Column:
    """Undo :func:`stored_name`."""
    unescaped = try_url_decode(substr(stored, lit(len(_ESCAPE_PREFIX) + 1)))
    return coalesce(when(stored.startswith(_ESCAPE_PREFIX), unescaped), stored)


def write_files(
    pieces: DataFrame, order: list, folder: str, escaped: str = UNSAFE_NAME_PATTERN
) -> DataFrame:
    """Write the binary ``content`` of the pieces, in order, to the files named by ``file_name``.

    If the pieces have a binary ``head``, that of a file's first piece opens the file. Pieces are
    prepared all over the cluster and shuffled once, into as many tasks as their volume calls for. A
    task only streams them to their file, which appears under its name once it is whole. Returns
    ``file_name, path, n_bytes``.
    """
    spark = pieces.sparkSession
    make_folder(spark, folder)
    head = col("head") if "head" in pieces.columns else lit(b"").alias("head")
    ordered = (
        repartition_into_small_tasks(pieces, "file_name")
        .sortWithinPartitions(xxhash64("file_name"), "file_name", *order)
        .select("file_name", head, "content")
    )
    writer = partial(_stream_to_files, resolve_path(spark, folder), escaped)
    written = ordered.mapInArrow(
        writer, "file_name string, path string, n_bytes bigint"
    )
    with small_tasks(spark, task_count(pieces)):
        return materialize(written)


def arrow_location(folder: str) -> tuple[fs.FileSystem, str]:
    """Inside a task, the file system of a resolved folder and the folder's path on it.

    A ``file:`` folder must be mounted on every executor, as for Spark's own readers and writers.
    """
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _stream_to_files(
    folder: str, escaped: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = arrow_location(folder)
    runs = (run for batch in batches for run in _concat_chunks_by_file(batch))
    for file_name, group in itertools.groupby(runs, itemgetter(0)):
        draft = f"{base}/_writing-{uuid.uuid4().hex}"
        stored = stored_name(file_name, escaped)
        with io.BufferedWriter(
            file_system.open_output_stream(draft), _BUFFER_BYTES
        ) as stream:
            _, head, content = next(group)
            n_bytes = stream.write(head + content) + sum(
                stream.write(run[2]) for run in group
            )
        file_system.move(draft, f"{base}/{stored}")
        yield pa.record_batch(
            {
                "file_name": [file_name],
                "path": [f"{folder}/{stored}"],
                "n_bytes": [n_bytes],
            }
        )


def _concat_chunks_by_file(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes, bytes]]:
    """Per run of pieces of one file: its name, its first head and all its content."""
    runs = pc.run_end_encode(batch["file_name"])
    bounds = pa.array([0, *runs.run_ends.to_pylist()], pa.int32())
    contents = pc.binary_join(pa.ListArray.from_arrays(bounds, batch["content"]), b"")
    columns = runs.values, batch["head"].take(bounds[:-1]), contents
    return zip(*(values.to_pylist() for values in columns))
