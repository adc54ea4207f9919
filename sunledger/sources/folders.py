"""Hadoop file system helpers for scratch space and small marker files."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class UncommittedOutputError(RuntimeError):
    """Raised when a requested table has no committed write."""


class ScratchFolder:
    """A uniquely named temporary folder whose cleanup is owned by this object."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self.name = f"scratch-{uuid.uuid4().hex}"
        self._path = f"{parent}/{self.name}"

    def __enter__(self) -> str:
        """Return the folder's path. The folder and its contents are deleted on exit."""
        return self._path

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, hadoop_path = _get_fs_and_path(self._spark, self._path)
        file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the existing folder for deletion when the application exits."""
        file_system, hadoop_path = _get_fs_and_path(self._spark, self._path)
        file_system.deleteOnExit(hadoop_path)


class ScratchTable(ScratchFolder):
    """A DataFrame materialized as Parquet in its own scratch folder."""

    def __init__(self, rows: DataFrame, parent: str):
        super().__init__(rows.sparkSession, parent)
        rows.write.mode("errorifexists").parquet(self._path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self._path)


_scratch_tables: ContextVar[list[ScratchTable]] = ContextVar("temporaries")
_local_scratch: str | None = None


def set_local_scratch(folder: str) -> None:
    """Name the scratch folder for local sessions that have no ``spark.checkpoint.dir``."""
    global _local_scratch
    _local_scratch = folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session can do without. It uses the folder that the entry point has named, or else
    one in its warehouse. The session's settings are never changed.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = (
            _local_scratch or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared folder."""
    folder = f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder and read it back.

    The result is computed once and survives executor loss. Its actual size is also known, so Spark
    broadcasts it in a join only if it is below ``spark.sql.autoBroadcastJoinThreshold``. The data
    is deleted by the enclosing :func:`tidy` context, or otherwise when the application exits.
    """
    table = ScratchTable(rows, get_shared_folder(rows.sparkSession))
    if (tracked_tables := _scratch_tables.get(None)) is not None:
        tracked_tables.append(table)
    else:
        table.remove_at_exit()
    return table.rows


@contextmanager
def tidy() -> Iterator[None]:
    """Delete this context's :func:`materialize` output on exit. No result may still depend on it."""
    tracked_tables: list[ScratchTable] = []
    token = _scratch_tables.set(tracked_tables)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for table in tracked_tables:
            table.remove()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema).fields
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(null_cols).limit(0)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark would use."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Like :func:`qualify_path`, but also resolve an existing path through Hadoop mount tables."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return qualify_path(spark, path)
    return file_system.resolvePath(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def get_folder_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a folder's file count and total bytes, or zeros if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return 0, 0
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line marker file. The trailing newline lets readers detect partial writes."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text from :func:`write_note`, or ``""`` if the file is missing or incomplete."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else ""


def write_state(spark: SparkSession, path: str, state: dict) -> None:
    """Save the state, alternating between two files so a partial write keeps the previous state."""
    version = _read_latest_state(spark, path)[0] + 1
    write_note(spark, f"{path}-{version % 2}", json.dumps([version, state]))


def read_state(spark: SparkSession, path: str) -> dict:
    """Return the latest state fully written by :func:`write_state`, or ``{}`` if there is none."""
    return _read_latest_state(spark, path)[1]


def _read_latest_state(spark: SparkSession, path: str) -> tuple[int, dict]:
    payloads = (read_marker(spark, f"{path}-{parity}") for parity in (0, 1))
    return max(
        (tuple(json.loads(payload)) for payload in payloads if payload), default=(0, {})
    )
