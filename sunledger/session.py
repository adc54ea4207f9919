"""SparkSession setup for the CLI, plus helpers for partition sizing and parallelism."""

import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    # Optimize skewed joins even when that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A reading compresses to two or three bytes, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Likewise for small shuffles of packed readings, which would otherwise be written by one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Let micro-batches and repeated stages reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

REPARTITION_TARGET_BYTES = 8 * 2**20
# Roughly a million readings or lines in Parquet, which a single task can sort in memory.
TASK_BYTES = 4 * 2**20
# Spark reports a size above this threshold when it has no size statistics.
_UNKNOWN_SIZE_BYTES = 2**50

# In multiples of TASK_BYTES: an aggregation or join task uses up to 20x its input size in memory.
TASK_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 4,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 4,
    # Scaled down proportionally to keep the default number of small files per task.
    "spark.sql.files.openCostInBytes": 1 / 8,
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Per session: the number of active ``small_tasks`` contexts and the original config to restore.
_active_override_counts: Counter = Counter()
_original_settings: dict[object, dict[str, str | None]] = {}
_settings_lock = Lock()


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, defer to ``spark-submit``."""
    builder = SparkSession.builder.appName("sunledger").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def repartition_for_parallelism(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by key into one partition per core, or more if the estimated size requires it.

    Use this for data that is expensive to process relative to its size, which Spark would otherwise
    coalesce into a few tasks. Size estimates can be far too high, so the size-based partition count
    is capped at ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    partitions_by_size = (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        // REPARTITION_TARGET_BYTES
    )
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(
            spark.sparkContext.defaultParallelism,
            min(partitions_by_size, max_partitions),
        ),
        *keys
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables, ignoring those of unknown size.

    Unlike the size estimate for the DataFrame itself, this is not inflated by joins.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = map(leaves.apply, range(leaves.size()))
    sizes = {
        relation.semanticHash(): int(relation.stats().sizeInBytes())
        for relation in relations
    }
    return sum(size for size in sizes.values() if size < _UNKNOWN_SIZE_BYTES)


def task_count(df: DataFrame) -> int | None:
    """Return a task count of one per ``TASK_BYTES`` of source data, or ``None`` for small inputs.

    Spark sizes tasks by compressed bytes, but readings expand about 50x during a sort.
    """
    count = estimate_source_bytes(df) // TASK_BYTES + 1
    return count if count > 2 else None


def repartition_into_small_tasks(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by key, using :func:`task_count` to choose the number of partitions."""
    count = task_count(df)
    return df.repartition(count, *keys) if count else df.repartition(*keys)


@contextmanager
def small_tasks(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Temporarily cap task sizes at ``TASK_LIMITS`` and split shuffles into ``count`` partitions.

    This covers scans and the shuffles inside aggregations and joins, which ``repartition`` cannot
    control. Session settings that already give smaller tasks are preserved, and without a ``count``
    this is a no-op. Contexts may overlap, including across threads; the last one to exit restores
    the original config.
    """
    if not count:
        yield
        return
    conf = spark.conf
    session_key = spark._jsparkSession
    with _settings_lock:
        if not _active_override_counts[session_key]:
            keys = [*TASK_LIMITS, _INITIAL_PARTITIONS_KEY]
            _original_settings[session_key] = {key: conf.get(key, None) for key in keys}
        for key, multiplier in TASK_LIMITS.items():
            conf.set(
                key, min(int(multiplier * TASK_BYTES), _parse_bytes(conf.get(key)))
            )
        num_partitions = conf.get(_INITIAL_PARTITIONS_KEY, None) or conf.get(
            "spark.sql.shuffle.partitions"
        )
        conf.set(_INITIAL_PARTITIONS_KEY, max(count, int(num_partitions)))
        _active_override_counts[session_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_override_counts[session_key] -= 1
            if not _active_override_counts[session_key]:
                del _active_override_counts[session_key]
                for key, value in _original_settings.pop(session_key).items():
                    if value is None:
                        conf.unset(key)
                    else:
                        conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Drop the size estimate of a DataFrame whose rows will expand into much more data.

    Spark assumes a Python function's output is about as large as its input, so it would broadcast
    the contents of any short list of files. The data stays in the JVM and lineage is preserved.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising any exception.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
