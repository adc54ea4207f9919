"""Exact deduplication by a tree merge of sorted digest runs.

Texts are read once and never shuffled. Their digests are distributed evenly across logical nodes,
and each node sorts its share into a run. In each round, a node partitions its run by the next digit
of the digest and sends each partition to the node whose ID matches its own with that digit
substituted. The receiver merges the incoming runs and combines identical texts into one entry.

Each digest is thus reduced along its own binomial tree, with the roots spread across all nodes.
No node holds more than its share, and a text with a billion copies takes only one entry per run.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)

from sunledger.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    doc_id_from_key,
    select_keyed_texts,
    exclude_documents,
)
from sunledger.llm.skew import salted_join, get_shuffle_partitions
from sunledger.llm.words import run_start_mask
from sunledger.sources.folders import materialize

# To guard against hash collisions, the byte length and an independent checksum must also match.
_FINGERPRINT_COLUMNS = ["digest", "n_bytes", "checksum"]
_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "V32"),
        ("n_bytes", "i8"),
        ("checksum", "i8"),
        ("rank", "i8"),
        ("size", "i8"),
    ]
)
_SORT_KEY_DTYPE = np.dtype(
    {
        "names": ["identity", "prefix"],
        "formats": ["S48", ">u4"],
        "offsets": [0, 0],
        "itemsize": _ENTRY_DTYPE.itemsize,
    }
)
_RUNS_SCHEMA = "node long, run binary"
_GROUPS_SCHEMA = (
    "digest binary, n_bytes long, checksum long, best_rank long, group_size long"
)


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fan_in: int = 8,
    run_entries: int = 1_000_000,
) -> DataFrame:
    """Flag exact duplicates, returning ``doc_id, keep_id, group_size, kept, text_sha256`` per row.

    Among identical texts, the one with the ``smallest`` or ``largest`` ID is kept. Each merge takes
    at most ``fan_in`` runs, and each node holds up to roughly ``run_entries`` 64-byte entries.

    Null text is treated as empty, and texts are hashed in full. Null IDs rank after all other IDs.
    Rows with the same ID and text are all counted and get the same result. Empty input returns no
    rows, and extra columns are ignored.
    """
    return _flag_duplicates(docs, keep, fan_in, run_entries).drop(*DOC_KEY_COLUMNS)


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fan_in: int = 8,
    run_entries: int = 1_000_000,
) -> DataFrame:
    """Keep one full row per distinct text, as selected by :func:`find_exact_duplicates`."""
    flagged_docs = _flag_duplicates(docs, keep, fan_in, run_entries)
    return exclude_documents(docs, flagged_docs.filter(~col("kept")), once=True)


def _flag_duplicates(
    docs: DataFrame, keep: str, fan_in: int, run_entries: int
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def convert_id_rank(col_name: str):
        """Convert an ID to a rank or vice versa. The merge always keeps the smallest rank."""
        if keep == "smallest":
            return col(col_name)
        return when(col(col_name) == NULL_ID_SENTINEL, NULL_ID_SENTINEL).otherwise(
            bitwise_not(col_name)
        )

    digests = materialize(
        select_keyed_texts(docs).select(
            *DOC_KEY_COLUMNS,
            unhex(sha2("text", 256)).alias("digest"),
            octet_length("text").cast("long").alias("n_bytes"),
            xxhash64("text").alias("checksum"),
        )
    )
    entries = digests.select(
        *_FINGERPRINT_COLUMNS, convert_id_rank("doc_key").alias("rank")
    )
    groups = materialize(tree_merge_duplicates(entries, fan_in, run_entries))
    group_sizes = groups.select(*_FINGERPRINT_COLUMNS, "group_size")
    canonical_key = coalesce(convert_id_rank("best_rank"), "doc_key")
    return salted_join(
        digests, groups, _FINGERPRINT_COLUMNS, DOC_KEY_COLUMNS, group_sizes, "left"
    ).select(
        *DOC_KEY_COLUMNS,
        doc_id_from_key("doc_key").alias("doc_id"),
        doc_id_from_key(canonical_key).alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical_key == col("doc_key")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def tree_merge_duplicates(
    entries: DataFrame, fan_in: int, run_entries: int
) -> DataFrame:
    """Find the duplicate fingerprints among ``digest, n_bytes, checksum, rank`` entries.

    Returns one row per duplicate group, with its ``best_rank`` and ``group_size``.
    """
    min_nodes = max(
        get_shuffle_partitions(entries), math.ceil(entries.count() / run_entries)
    )
    radix, depth = compute_tree_shape(min_nodes, fan_in)
    leaves = entries.withColumn(
        "node", pmod(xxhash64("rank", "checksum"), lit(radix**depth))
    )
    # Pre-aggregate identical rows to avoid skew, since they all hash to the same leaf.
    runs = leaves.groupBy(*leaves.columns).agg(count("*").alias("size"))
    for level in range(depth):
        read_entries = _entries_from_runs if level else _entries_from_rows
        runs = runs.groupBy("node").applyInArrow(
            _make_exchange_fn(read_entries, radix, level), _RUNS_SCHEMA
        )
    return runs.groupBy("node").applyInArrow(_extract_duplicate_groups, _GROUPS_SCHEMA)


def compute_tree_shape(min_nodes: int, fan_in: int) -> tuple[int, int]:
    """Return the ``(radix, depth)`` that covers ``min_nodes``, minimizing depth and then radix."""
    if fan_in < 2:
        raise ValueError("a merge needs a fan-in of at least 2")
    depth = 1
    while fan_in**depth < min_nodes:
        depth += 1
    return (
        next(radix for radix in range(2, fan_in + 1) if radix**depth >= min_nodes),
        depth,
    )


def _entries_from_rows(rows: pa.Table) -> np.ndarray:
    entries = np.empty(len(rows), _ENTRY_DTYPE)
    entries["digest"] = np.frombuffer(b"".join(rows["digest"].to_pylist()), "V32")
    for name in _ENTRY_DTYPE.names[1:]:
        entries[name] = rows[name].to_numpy()
    return entries


def _entries_from_runs(runs: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(runs["run"].to_pylist()), _ENTRY_DTYPE)


def _merge_runs(entries: np.ndarray) -> np.ndarray:
    """Merge concatenated runs into a single sorted run with one entry per fingerprint."""
    # The stable sort detects already sorted runs and merges them.
    entries = entries[
        np.argsort(entries.view(_SORT_KEY_DTYPE)["identity"], kind="stable")
    ]
    group_starts = np.flatnonzero(
        run_start_mask(entries.view(_SORT_KEY_DTYPE)["identity"])
    )
    merged = entries[group_starts]
    merged["rank"] = np.minimum.reduceat(entries["rank"], group_starts)
    merged["size"] = np.add.reduceat(entries["size"], group_starts)
    return merged


def _make_exchange_fn(
    read_entries: Callable[[pa.Table], np.ndarray], radix: int, level: int
) -> Callable:
    """Build one round's function, which merges a node's input and partitions it by target node."""
    stride = radix**level

    def partition_run(node: int, run: np.ndarray) -> Iterator[tuple[int, bytes]]:
        prefixes = run.view(_SORT_KEY_DTYPE)["prefix"].astype(np.int64)
        digits = (prefixes * stride * radix >> 32) % radix
        for digit in np.unique(digits).tolist():
            yield node + (digit - node // stride % radix) * stride, run[
                digits == digit
            ].tobytes()

    def exchange(received: pa.Table) -> pa.Table:
        target_nodes, runs = zip(
            *partition_run(
                received["node"][0].as_py(), _merge_runs(read_entries(received))
            )
        )
        return pa.table({"node": target_nodes, "run": runs})

    return exchange


def _extract_duplicate_groups(received: pa.Table) -> pa.Table:
    run = _merge_runs(_entries_from_runs(received))
    run = run[run["size"] > 1]
    return pa.table(
        {
            "digest": pa.array(run["digest"].tolist(), pa.binary()),
            "n_bytes": run["n_bytes"],
            "checksum": run["checksum"],
            "best_rank": run["rank"],
            "group_size": run["size"],
        }
    )
