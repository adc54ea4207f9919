"""Align two tokenizers by byte offset to project labels or logits from one to the other.

Each token covers a byte interval of its text. The intervals from both tokenizers are sorted by
start offset and merged into groups: a new group begins when a start offset reaches the running
maximum of the end offsets. A token that starts inside a group overlaps the most recent token from
the other tokenizer and is linked to it.

Texts are tokenized once, in their input partition, and are never shuffled. Only each document's
distinct token ID pairs are shuffled, to compute corpus-wide counts.
"""

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    equal_null,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftright,
    size,
    transform,
    when,
    zip_with,
)

from sunledger.llm.documents import text
from sunledger.llm.skew import lookup_join
from sunledger.llm.vocabularies import TokenizerFiles, Vocabulary, load_vocabularies
from sunledger.llm.words import run_start_mask, offsets, slice_batches
from sunledger.sources.folders import materialize

# A token ID pair is packed into one integer: B's ID in the high bits, A's in the low ID_BITS bits.
ID_BITS = 21
# Each byte of text expands to dozens of bytes in the token arrays, which should fit in CPU cache.
SLICE_BYTES = 128 << 10

_ALIGNMENT_SCHEMA = """doc_id long, a_ids array<int>, b_ids array<int>, a_groups array<int>,
    b_groups array<int>, link_a array<int>, link_b array<int>"""
_SIZE_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
_PROFILE_SCHEMA = ", ".join(f"{name} long" for name in _SIZE_COLUMNS)
_PROFILE_SCHEMA += ", groups_sha256 string, pairs array<long>, pair_links array<int>"


class TokenBatch(NamedTuple):
    """Flattened tokenizer output for a batch of texts. Text ``i`` has ``counts[i]`` tokens."""

    ids: np.ndarray
    n_bytes: np.ndarray
    counts: np.ndarray


class Alignment:
    """Tokens from both tokenizers, sorted by start offset with A first on ties.

    ``order`` indexes into A's tokens followed by B's. ``opens`` flags the first token of each
    group, which is always from A. Each remaining token adds one link from ``link_a`` to ``link_b``.
    """

    def __init__(self, a: TokenBatch, b: TokenBatch):
        self.a, self.b = a, b
        ends = np.concatenate([np.cumsum(a.n_bytes), np.cumsum(b.n_bytes)])
        starts = ends - np.concatenate([a.n_bytes, b.n_bytes])
        self.order = np.lexsort((np.arange(len(ends)) >= len(a.ids), starts))
        self.is_b = self.order >= len(a.ids)
        self.opens = np.ones(len(ends), bool)
        self.opens[1:] = starts[self.order[1:]] >= np.maximum.accumulate(
            ends[self.order[:-1]]
        )

        link_indices = np.flatnonzero(~self.opens)
        self.link_b = np.cumsum(self.is_b)[link_indices] - 1
        self.link_a = link_indices - self.link_b - 1
        self.n_links = np.diff(link_indices.searchsorted(offsets(a.counts + b.counts)))
        self.n_groups = a.counts + b.counts - self.n_links


@dataclass(frozen=True)
class LinkStatistics:
    """The result of :func:`link_statistics`.

    ``pairs`` has ``a_id, b_id, count, is_best`` for every linked token ID pair. A pair is best if
    no other pair with the same ``b_id`` has a higher count, so the best pairs map B's vocabulary
    onto A's. ``documents`` has ``doc_id, n_a, n_b, n_groups, n_links``, ``n_best`` (the number of
    links whose pair is best), ``count_sum`` (the sum of its links' corpus-wide pair counts) and
    ``groups_sha256``.
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokens(
    docs: DataFrame, files: TokenizerFiles = TokenizerFiles()
) -> DataFrame:
    """Tokenize each document with both tokenizers and align the tokens.

    Returns one row per input row: ``doc_id, a_ids, b_ids, a_groups, b_groups, link_a, link_b``.
    A is the byte-level tokenizer and B is the SentencePiece model. ``a_groups`` and ``b_groups``
    hold each token's group, and link ``i`` connects the tokens at ``link_a[i]`` and ``link_b[i]``.
    Groups and positions are zero-based.

    A text yields no tokens if it is null, empty or does not round-trip byte for byte through both
    tokenizers. Texts are never truncated. Rows are aligned independently, even with null or
    duplicate IDs. Empty input returns no rows, and extra columns are ignored.
    """
    return _map_alignments(docs, files, _build_alignment_columns, _ALIGNMENT_SCHEMA)


def project_token_values(
    values_col: str, to: Literal["a", "b"], combine: Callable[[Column], Column]
) -> Column:
    """For each token on side ``to``, apply ``combine`` to the values of the tokens it overlaps.

    ``values_col`` names an array column alongside the :func:`align_tokens` output, with one element
    per token of the other side. With ``array_max``, a token inherits a mask that covers any of its
    bytes. Returns null if the array is null or has the wrong length.
    """
    source_side = {"a": "b", "b": "a"}[to]
    source_indices = col(f"link_{source_side}")
    return _aggregate_runs(
        f"link_{to}", values_col, source_side, lambda i: source_indices[i], combine
    )


def sum_by_group(values_col: str, side: Literal["a", "b"]) -> Column:
    """Sum one side's token values per group. See :func:`project_token_values` for ``values_col``.

    Summing per group makes the log probabilities of two models refer to the same bytes.
    """

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    return _aggregate_runs(f"{side}_groups", values_col, side, lambda i: i, sum_array)


def _aggregate_runs(
    keys_col: str, values_col: str, side: str, token_index: Callable, combine: Callable
) -> Column:
    """Aggregate the token values spanned by each run of equal keys, in linear time."""
    indices = transform(keys_col, lambda _, i: i)

    def find_boundaries(step: int) -> Column:
        return F.filter(
            indices, lambda i: ~equal_null(get(keys_col, i), get(keys_col, i + step))
        )

    def aggregate_run(first: Column, last: Column) -> Column:
        return combine(
            F.slice(
                values_col,
                token_index(first) + 1,
                token_index(last) - token_index(first) + 1,
            )
        )

    return when(
        size(values_col) == size(f"{side}_ids"),
        zip_with(find_boundaries(-1), find_boundaries(1), aggregate_run),
    )


def link_statistics(
    docs: DataFrame, files: TokenizerFiles = TokenizerFiles()
) -> LinkStatistics:
    """Count the ID pairs linked by :func:`align_tokens` and summarize their frequency per document.

    ``groups_sha256`` is the hash of the groups serialized as ``a1,a2|b1;a3|b2,b3``, or empty for a
    text with no tokens. All pairs tied for the highest count are best. Duplicate rows all count.
    """
    profiles = _map_alignments(docs, files, _build_profile_columns, _PROFILE_SCHEMA)
    profiles = materialize(profiles.withColumn("row_no", monotonically_increasing_id()))
    doc_pairs = profiles.select(
        "row_no", "pair_links", posexplode("pairs").alias("at", "pair")
    )
    doc_pairs = doc_pairs.select("row_no", "pair", get("pair_links", "at").alias("n"))

    # Each window partition is bounded by the size of A's vocabulary, regardless of corpus size.
    b_id = shiftright("pair", ID_BITS).cast("int")
    is_best = col("count") == F.max("count").over(Window.partitionBy(b_id))
    pair_counts = doc_pairs.groupBy("pair").agg(F.sum("n").alias("count"))
    pairs = materialize(pair_counts.withColumn("is_best", is_best))

    metrics = {"n_best": col("is_best").cast("long"), "count_sum": col("count")}
    doc_totals = (
        lookup_join(doc_pairs, pairs, ["pair"], ["row_no"], pairs.drop("is_best"))
        .groupBy("row_no")
        .agg(*(F.sum(col("n") * value).alias(name) for name, value in metrics.items()))
    )
    documents = profiles.join(doc_totals, "row_no", "left").fillna(0, list(metrics))
    a_id = pmod("pair", lit(1 << ID_BITS)).cast("int")
    return LinkStatistics(
        pairs.select(a_id.alias("a_id"), b_id.alias("b_id"), "count", "is_best"),
        documents.select(*_SIZE_COLUMNS, *metrics, "groups_sha256"),
    )


def _map_alignments(
    docs: DataFrame,
    files: TokenizerFiles,
    build_columns: Callable[[Alignment], dict],
    schema: str,
) -> DataFrame:
    shared_files = files.share(docs.sparkSession)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            alignment = Alignment(
                *_tokenize(batch["text"], load_vocabularies(shared_files))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **build_columns(alignment)}
            )

    return docs.select(col("doc_id").cast("long"), text().alias("text")).mapInArrow(
        align_batches, schema
    )


def _tokenize(
    texts: pa.Array, vocabularies: tuple[Vocabulary, ...]
) -> Iterator[TokenBatch]:
    """Yield one batch per tokenizer, with tokens only for texts that round-trip through both."""
    raw_bytes = texts.cast(pa.binary())
    decoded_texts = [
        encoded.decode(errors="replace") for encoded in raw_bytes.to_pylist()
    ]
    space_prefixed = pc.binary_join_element_wise(b"", raw_bytes, b" ")
    is_lossless = pc.binary_length(raw_bytes).to_numpy() > 0
    token_batches = []
    for vocabulary in vocabularies:
        encoded = list(map(vocabulary.encode, decoded_texts))
        ids = np.concatenate(encoded)
        counts = np.array(list(map(len, encoded)))
        surfaces = vocabulary.surfaces.take(ids)
        is_lossless &= np.asarray(
            pc.equal(
                pc.binary_join(_to_list_array(surfaces, counts), b""), space_prefixed
            )
        )
        token_batches.append(
            TokenBatch(ids, pc.binary_length(surfaces).to_numpy(), counts)
        )
    for ids, n_bytes, counts in token_batches:
        token_mask = np.repeat(is_lossless, counts)
        yield TokenBatch(ids[token_mask], n_bytes[token_mask], counts * is_lossless)


def _to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(counts).astype(np.int32), values)


def _build_alignment_columns(aligned: Alignment) -> dict[str, pa.Array]:
    def to_doc_indices(
        indices: np.ndarray, counts: np.ndarray, target_counts: np.ndarray
    ) -> pa.Array:
        doc_offsets = np.repeat(offsets(target_counts)[:-1], counts)
        return _to_list_array((indices - doc_offsets).astype(np.int32), counts)

    a = aligned.a
    b = aligned.b
    groups = np.cumsum(aligned.opens) - 1
    return {
        "a_ids": _to_list_array(a.ids, a.counts),
        "b_ids": _to_list_array(b.ids, b.counts),
        "a_groups": to_doc_indices(groups[~aligned.is_b], a.counts, aligned.n_groups),
        "b_groups": to_doc_indices(groups[aligned.is_b], b.counts, aligned.n_groups),
        "link_a": to_doc_indices(aligned.link_a, aligned.n_links, a.counts),
        "link_b": to_doc_indices(aligned.link_b, aligned.n_links, b.counts),
    }


def _build_profile_columns(aligned: Alignment) -> dict[str, np.ndarray | pa.Array]:
    a = aligned.a
    b = aligned.b
    link_offsets = offsets(aligned.n_links)
    pairs = b.ids[aligned.link_b].astype(np.int64) << ID_BITS | a.ids[aligned.link_a]
    for doc_pairs in np.split(pairs, link_offsets[1:-1]):
        doc_pairs.sort()
    is_run_start = run_start_mask(pairs)
    is_run_start[link_offsets[:-1][aligned.n_links > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    n_pairs = np.diff(run_starts.searchsorted(link_offsets))
    return {
        "n_a": a.counts,
        "n_b": b.counts,
        "n_groups": aligned.n_groups,
        "n_links": aligned.n_links,
        "groups_sha256": pa.array(_compute_group_digests(aligned), pa.string()),
        "pairs": _to_list_array(pairs[run_starts], n_pairs),
        "pair_links": _to_list_array(
            np.diff(run_starts, append=len(pairs)).astype(np.int32), n_pairs
        ),
    }


def _compute_group_digests(aligned: Alignment) -> list[str]:
    """Return the SHA-256 digest of each text's serialized groups.

    Every token ID is prefixed with its delimiter, and each text's leading delimiter is dropped.
    """
    sort_order = np.argsort(2 * np.cumsum(aligned.opens) + aligned.is_b, kind="stable")
    ids = np.concatenate([aligned.a.ids, aligned.b.ids])[aligned.order[sort_order]]
    dict_encoded = pa.array(ids).dictionary_encode()
    id_strings = dict_encoded.dictionary.cast(pa.string())
    entries = pc.binary_join_element_wise("", id_strings, ",").take(
        dict_encoded.indices
    )
    starts = np.frombuffer(entries.buffers()[1], np.int32, len(ids) + 1)
    buffer = np.frombuffer(entries.buffers()[2], np.uint8).copy()
    buffer[starts[:-1][run_start_mask(aligned.is_b[sort_order])]] = ord("|")
    buffer[starts[:-1][aligned.opens]] = ord(";")
    doc_offsets = starts[offsets(aligned.a.counts + aligned.b.counts)]
    serialized_docs = (
        buffer[start + 1 : end] for start, end in zip(doc_offsets, doc_offsets[1:])
    )
    return [
        hashlib.sha256(groups).hexdigest() if len(groups) else ""
        for groups in serialized_docs
    ]
