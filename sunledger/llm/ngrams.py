"""Count how often each n-gram of a corpus occurs in the training texts.

There are about as many distinct n-grams as words, so the counts do not fit on one machine, and one
row per n-gram would shuffle many times the size of the corpus. Instead:

1. Texts are read once and packed into chunks, with words dictionary-encoded by their frequency rank
   within the chunk.
2. Each chunk sends its distinct n-gram hashes and local counts to shards, partitioned by hash range.
   Even the most frequent n-gram takes only one entry per chunk, so there is no skew across shards.
3. Each shard sums the counts and returns the totals to each chunk in request order, so responses do
   not need to include the keys.
"""

import math
from collections.abc import Iterator
from enum import IntEnum
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from sunledger.llm.documents import text
from sunledger.llm.skew import get_shuffle_partitions
from sunledger.llm.varints import pack_lists, pack_sorted, unpack_lists, unpack_sorted
from sunledger.llm.words import (
    SPLIT_ON_WHITESPACE,
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    offsets,
    slice_batches,
    split_words,
)
from sunledger.sources.folders import materialize

# The token count at which a chunk is flushed, and the approximate maximum of n-grams per shard.
# Neither affects the counts. A task needs about 150 bytes of memory per token in a chunk.
CHUNK_TOKENS = 700_000
NGRAMS_PER_SHARD = 2_000_000

# Hash of the end-of-text token.
_END_TOKEN = np.uint64(1)

_CHUNKS_SCHEMA = "role int, n_tokens long, doc_ids array<long>, lengths binary, words binary, ranks binary"
_REQUESTS_SCHEMA = "shard int, chunk_no long, role int, keys binary, counts binary"
_RESPONSES_SCHEMA = """shard int, chunk_no long, role int, totals binary, kept binary, n_types long,
    n_kept_types long"""


class DataSplit(IntEnum):
    """A text's split: ``KEPT`` and ``DELETED`` are training data, and ``SCORED`` is not counted."""

    KEPT, DELETED, SCORED = range(3)


class Chunk:
    """A decoded row of :func:`chunk_documents`. Text ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.bounds = offsets(unpack_lists(row["lengths"])[0])
        vocabulary = np.frombuffer(row["words"][0].as_py(), np.uint64)
        self._tokens = vocabulary[unpack_lists(row["ranks"])[0]]

    def keys(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, with order ``n`` in row ``n - 1``.

        Only unigram hashes are odd.
        """
        keys = [self._tokens]
        for n in range(2, order + 1):
            # Use a different start value per order, or the first word's n-grams would all collide.
            keys.append(
                mix64(
                    self.before(keys[-1], at_start=n) * GOLDEN_RATIO_64 + self._tokens
                )
                << 1
            )
        return np.stack(keys)

    def before(self, values: np.ndarray, at_start) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``at_start`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = at_start
        return shifted

    def counts(self, order: int, responses: pa.Table, column: str) -> np.ndarray:
        """Unpack ``column`` of this chunk's :func:`count_ngrams` rows, aligned with :meth:`keys`."""
        counts_by_key = unpack_lists(responses.sort_by("shard")[column])[0].view(
            np.int64
        )
        return counts_by_key[_dense_ranks(self.keys(order).ravel())].reshape(order, -1)


def chunk_documents(docs: DataFrame, role: Column) -> DataFrame:
    """Pack texts into numbered chunks of one :class:`DataSplit` each, adding end-of-text tokens."""
    texts = docs.select(
        col("doc_id").cast("long"), text().alias("text"), role.alias("role")
    )
    chunks = texts.mapInArrow(_pack_chunks, _CHUNKS_SCHEMA)
    return materialize(chunks.withColumn("chunk_no", monotonically_increasing_id()))


def count_ngrams(chunks: DataFrame, order: int, n_tokens: int) -> DataFrame:
    """Return, per chunk and shard, the ``totals`` of the chunk's n-grams over all training texts.

    ``DELETED`` chunks also get the counts over the ``kept`` texts. Summed over all rows, ``n_types``
    and ``n_kept_types`` give the vocabulary sizes of the training and kept texts, respectively.
    """
    n_partitions = get_shuffle_partitions(chunks)
    n_shards = max(math.ceil(order * n_tokens / NGRAMS_PER_SHARD), 4 * n_partitions)
    return materialize(
        chunks.mapInArrow(
            partial(_emit_count_requests, order, n_shards), _REQUESTS_SCHEMA
        )
        .repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(_resolve_count_requests, _RESPONSES_SCHEMA)
    )


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffers: dict[int, list] = {}
    for batch in slice_batches(batches):
        roles = batch["role"].to_numpy()
        for role in np.unique(roles).tolist():
            role_batch = batch.filter(roles == role)
            words = split_words(role_batch["text"], SPLIT_ON_WHITESPACE)
            tokens = np.insert(words.hashes | 1, words.bounds[1:], _END_TOKEN)
            buffers.setdefault(role, []).append(
                (role_batch["doc_id"], words.counts + 1, tokens)
            )
            if sum(len(tokens) for *_, tokens in buffers[role]) >= CHUNK_TOKENS:
                yield _build_chunk(role, buffers.pop(role))
    for role, parts in buffers.items():
        yield _build_chunk(role, parts)


def _build_chunk(
    role: int, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    def pack_single_list(values: np.ndarray) -> pa.Array:
        return pack_lists(values, np.array([0, len(values)]))

    ids, lengths, tokens = zip(*parts)
    ids = pa.concat_arrays(ids)
    codes, vocabulary = pd.factorize(np.concatenate(tokens))
    frequency_order = np.argsort(-np.bincount(codes), kind="stable")
    return pa.record_batch(
        {
            "role": pa.array([role], pa.int32()),
            "n_tokens": [len(codes)],
            "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "lengths": pack_single_list(np.concatenate(lengths)),
            "words": [vocabulary[frequency_order].tobytes()],
            "ranks": pack_single_list(np.argsort(frequency_order)[codes]),
        }
    )


def _emit_count_requests(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        keys, counts = np.unique(Chunk(row).keys(order), return_counts=True)
        shards = ((keys >> 32) * n_shards >> 32).astype(np.int32)
        bounds = np.append(np.flatnonzero(run_start_mask(shards)), len(keys))
        chunk_metadata = row.select(["chunk_no", "role"]).take(
            np.zeros(len(bounds) - 1, int)
        )
        yield pa.record_batch(
            {
                "shard": shards[bounds[:-1]],
                "chunk_no": chunk_metadata["chunk_no"],
                "role": chunk_metadata["role"],
                "keys": pack_sorted(keys, bounds),
                "counts": pack_lists(counts, bounds),
            }
        )


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    keys, bounds = unpack_sorted(questions["keys"])
    counts = unpack_lists(questions["counts"])[0]
    key_ranks = _dense_ranks(keys)
    roles = questions["role"].to_numpy()
    sizes = np.diff(bounds)
    kept_counts, total_counts = (
        np.bincount(key_ranks, counts * np.repeat(role_mask, sizes))
        for role_mask in (roles == DataSplit.KEPT, roles != DataSplit.SCORED)
    )
    is_deleted = roles == DataSplit.DELETED
    kept_counts_for_deleted = kept_counts[key_ranks[np.repeat(is_deleted, sizes)]]
    unigram_ranks = np.unique(key_ranks[keys & 1 == 1])
    is_first_row = np.arange(len(questions)) == 0
    return pa.table(
        {
            **{name: questions[name] for name in ("shard", "chunk_no", "role")},
            "totals": pack_lists(total_counts[key_ranks], bounds),
            "kept": pack_lists(kept_counts_for_deleted, offsets(sizes * is_deleted)),
            "n_types": is_first_row * np.count_nonzero(total_counts[unigram_ranks]),
            "n_kept_types": is_first_row * np.count_nonzero(kept_counts[unigram_ranks]),
        }
    )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key in ascending order."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.int32) - 1
    return ranks
