"""Deduplicate repeated passages by hashing lines or paragraphs.

Texts are split into units, and each unit is normalized to its words and hashed. Units are grouped
by digest across the corpus. The first occurrence of each is kept and the rest are removed.

A passage pasted into the middle of a line matches no whole line, so every sliding window of the
minimum length is also a unit. Shuffling one digest per word would cost several times the corpus
size. Instead, each window is fingerprinted by its minimum-hash excerpt (winnowing, Schleimer et al.,
2003), which adjacent windows usually share. Only windows with a repeated excerpt are compared. Those
that match a window of the excerpt's first occurrence are marked as duplicates immediately, and the
few remaining ones are grouped by digest along with the lines.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    rank,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    has_unique_ids,
    doc_id_from_key,
    select_keyed_texts,
)
from sunledger.llm.skew import salted_join
from sunledger.llm.words import (
    SPLIT_ON_WHITESPACE,
    WordBatch,
    run_start_mask,
    from_binary,
    slice_batches,
    split_words,
    to_binary,
)
from sunledger.sources.folders import materialize

NUM_SALTS = 4096

_BREAK_PATTERNS = {"line": rb"\n", "paragraph": rb"\n[ \t\x0b\x0c\r]*\n"}

# A non-null source marks a known duplicate and is the key of a document with an earlier occurrence.
_UNITS_SCHEMA = (
    "doc_key long, variant binary, word int, n_words int, digest long, source long"
)
_FIRST_OCCURRENCES_SCHEMA = (
    "digest long, first_key long, first_variant binary, first_word int, windows binary"
)
_CLEANED_SCHEMA = """doc_key long, text string, n_removed_words long,
    removed array<struct<start long, end long, source_id long>>"""
_POSITION_KEYS = [*DOC_KEY_COLUMNS, "word"]

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class PassageDedupConfig:
    """Settings for removing repeats of at least ``min_words`` words, by ``line`` or ``paragraph``.

    If ``excerpt_words`` is None, only whole lines or paragraphs are compared and removed. Otherwise
    its value affects only performance.
    """

    min_words: int = 50
    unit: str = "line"
    excerpt_words: int | None = 20

    def __post_init__(self):
        if self.unit not in _BREAK_PATTERNS:
            raise ValueError(
                f"a unit is one of {', '.join(_BREAK_PATTERNS)}, not {self.unit!r}"
            )
        if not 0 <= (self.excerpt_words or 0) < self.min_words:
            raise ValueError("an excerpt must be shorter than min_words")

    @property
    def excerpts_per_window(self) -> int:
        """The number of possible excerpt start positions in a window."""
        return self.min_words - self.excerpt_words + 1


def remove_repeated_passages(
    docs: DataFrame, passages: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove repeated passages, returning ``doc_id, text, n_removed_words, removed`` per input row.

    A word is removed if it is part of a unit that also occurs earlier, ordered by id and then by
    position. Words are split on whitespace and compared after ASCII lowercasing. ``removed`` lists
    the deleted spans as ``start`` and ``end`` code point offsets into the original text, each with
    the ``source_id`` of a document containing an earlier occurrence of the span's beginning.

    A null text is treated as empty, and long texts are not truncated. Null ids sort last. Rows with
    the same id and text are treated as one document and get the same result. Empty input returns no
    rows, and extra columns are ignored.
    """
    texts = select_keyed_texts(docs)
    if has_unique_ids(docs):
        # Unique ids need no variant digest, which would double the size of every unit.
        texts = texts.withColumn("variant", lit(b""))
    units = materialize(texts.mapInArrow(partial(_hash_units, passages), _UNITS_SCHEMA))
    is_full_length = col("n_words") >= passages.min_words
    candidates = units.where(is_full_length)
    if passages.excerpt_words:
        candidates = candidates.union(
            _find_duplicate_windows(texts, units.where(~is_full_length), passages)
        )
    remove_fn = partial(
        _remove_duplicate_spans, to_arrow_schema(StructType.fromDDL(_CLEANED_SCHEMA))
    )
    duplicates = _find_duplicate_occurrences(candidates)
    cleaned = _attach_units(texts, duplicates, "n_words", "source").mapInArrow(
        remove_fn, _CLEANED_SCHEMA
    )
    return cleaned.select(
        doc_id_from_key("doc_key").alias("doc_id"), *cleaned.columns[1:]
    )


def _find_duplicate_occurrences(units: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest, with ``source`` populated.

    To limit skew, occurrences are ranked within salt buckets first, and only the first of each
    bucket is then ranked across buckets.
    """
    salt = pmod(F.hash(*_POSITION_KEYS), lit(NUM_SALTS))
    for bucket in (salt, when(col("source").isNotNull(), salt)):
        window_spec = Window.partitionBy("digest", bucket).orderBy(*_POSITION_KEYS)
        first_doc_key = when(
            rank().over(window_spec) > 1, F.first("doc_key").over(window_spec)
        )
        units = units.withColumn("source", coalesce("source", first_doc_key))
    return units.where(col("source").isNotNull())


def _attach_units(texts: DataFrame, units: DataFrame, *fields: str) -> DataFrame:
    """Left-join each text to a sorted array of its units. All calls reuse one shuffle of the texts."""
    sorted_units = sort_array(collect_set(struct("word", *fields))).alias("units")
    return texts.join(
        units.groupBy(*DOC_KEY_COLUMNS).agg(sorted_units), DOC_KEY_COLUMNS, "left"
    )


def _find_duplicate_windows(
    texts: DataFrame, excerpts: DataFrame, passages: PassageDedupConfig
) -> DataFrame:
    """Return units for the windows fingerprinted by any occurrence of an excerpt after its first."""
    repeated = materialize(
        excerpts.groupBy("digest")
        .agg(count("*").alias("n_rows"), F.min(struct(*_POSITION_KEYS)).alias("first"))
        .where(col("n_rows") > 1)
        .select("digest", "n_rows", "first.*")
    )
    source_texts = _attach_units(texts, repeated, "digest").dropDuplicates(
        DOC_KEY_COLUMNS
    )
    first_occurrences = source_texts.mapInArrow(
        partial(_hash_first_occurrences, passages), _FIRST_OCCURRENCES_SCHEMA
    )
    is_first = struct(*_POSITION_KEYS) == struct(
        "first_key", "first_variant", "first_word"
    )
    joined = salted_join(
        excerpts,
        first_occurrences,
        ["digest"],
        _POSITION_KEYS,
        repeated.drop(*_POSITION_KEYS),
    )
    candidate_texts = _attach_units(
        texts, joined.where(~is_first), "first_key", "windows"
    )
    return candidate_texts.mapInArrow(
        partial(_compare_with_first_occurrences, passages), _UNITS_SCHEMA
    )


def _build_unit_batch(
    batch: pa.RecordBatch,
    words: WordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    sources=None,
) -> pa.RecordBatch:
    doc_indices = words.bounds.searchsorted(starts, side="right") - 1
    return pa.record_batch(
        {
            **{name: batch[name].take(doc_indices) for name in DOC_KEY_COLUMNS},
            "word": (starts - words.bounds[doc_indices]).astype(np.int32),
            "n_words": (ends - starts).astype(np.int32),
            "digest": words.span_hashes(starts, ends).view(np.int64),
            "source": pa.nulls(len(starts), pa.int64()) if sources is None else sources,
        }
    )


def _hash_units(passages: PassageDedupConfig, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"], SPLIT_ON_WHITESPACE)
        breaks = [
            match.start()
            for match in re.finditer(_BREAK_PATTERNS[passages.unit], words.data)
        ]
        boundaries = np.union1d(words.bounds, words.starts.searchsorted(breaks))
        long_units = np.flatnonzero(np.diff(boundaries) >= passages.min_words)
        spans = [(boundaries[long_units], boundaries[long_units + 1])]
        if passages.excerpt_words:
            window_starts, excerpt_starts, is_tied = _winnow(words, passages)
            tied_starts = window_starts[is_tied]
            excerpt_starts = excerpt_starts[~is_tied]
            excerpt_starts = excerpt_starts[run_start_mask(excerpt_starts)]
            spans += [
                (tied_starts, tied_starts + passages.min_words),
                (excerpt_starts, excerpt_starts + passages.excerpt_words),
            ]
        yield _build_unit_batch(batch, words, *np.hstack(spans))


def _winnow(
    words: WordBatch, passages: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start, the start of its minimum-hash excerpt, and a tie flag.

    A window whose internal repetition leaves no unique minimum is used as its own fingerprint.
    """
    starts = np.arange(max(len(words.hashes) - passages.excerpt_words + 1, 0))
    digests = words.span_hashes(starts, starts + passages.excerpt_words)
    positions = starts.astype(np.uint32)
    minima = digests >> 32 << 32 | np.stack([positions, ~positions])
    width = 1
    while width < passages.excerpts_per_window:
        step = min(width, passages.excerpts_per_window - width)
        minima = np.minimum(minima[:, :-step], minima[:, step:])
        width = width + step
    window_starts = words.window_starts(passages.min_words)
    first, last_inverted = minima.astype(np.uint32).take(window_starts, axis=1)
    return window_starts, first.astype(np.int64), first != ~last_inverted


def _iter_texts_with_units(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, WordBatch, np.ndarray]]:
    """Yield chunks of the texts that have units, with their words and unit start offsets."""
    for chunk in slice_batches([batch.filter(batch["units"].is_valid())]):
        words = split_words(chunk["text"], SPLIT_ON_WHITESPACE)
        units = chunk["units"]
        doc_offsets = np.repeat(words.bounds[:-1], units.value_lengths().to_numpy())
        yield chunk, words, doc_offsets + units.flatten().field("word").to_numpy()


def _compute_window_digests(
    words: WordBatch, excerpt_starts: np.ndarray, passages: PassageDedupConfig
) -> np.ndarray:
    """Return the digests of each excerpt's windows starting 0, 1, ... words before it (0 if none)."""
    window_starts, min_starts, is_tied = _winnow(words, passages)
    row_indices = np.full(len(words.hashes), -1)
    row_indices[excerpt_starts] = np.arange(len(excerpt_starts))
    is_selected = (row_indices[min_starts] >= 0) & ~is_tied
    window_starts = window_starts[is_selected]
    min_starts = min_starts[is_selected]
    digests = np.zeros((len(excerpt_starts), passages.excerpts_per_window), np.uint64)
    window_ends = window_starts + passages.min_words
    digests[row_indices[min_starts], min_starts - window_starts] = words.span_hashes(
        window_starts, window_ends
    )
    return digests


def _hash_first_occurrences(passages: PassageDedupConfig, batches: Batches) -> Batches:
    for chunk, words, starts in (
        item for batch in batches for item in _iter_texts_with_units(batch)
    ):
        doc_indices = words.owners[starts]
        units = chunk["units"].flatten()
        yield pa.record_batch(
            {
                "digest": units.field("digest"),
                "first_key": chunk["doc_key"].take(doc_indices),
                "first_variant": chunk["variant"].take(doc_indices),
                "first_word": units.field("word"),
                "windows": to_binary(_compute_window_digests(words, starts, passages)),
            }
        )


def _compare_with_first_occurrences(
    passages: PassageDedupConfig, batches: Batches
) -> Batches:
    for chunk, words, starts in (
        item for batch in batches for item in _iter_texts_with_units(batch)
    ):
        digests = _compute_window_digests(words, starts, passages)
        units = chunk["units"].flatten()
        is_match = digests == from_binary(
            units.field("windows"), np.uint64, digests.shape[1]
        )
        window_starts = starts[:, None] - np.arange(digests.shape[1])
        unmatched_starts = window_starts[(digests != 0) & ~is_match]
        yield _build_unit_batch(
            chunk, words, unmatched_starts, unmatched_starts + passages.min_words
        )

        # Merge consecutive duplicate windows so each run is shuffled as a single unit.
        is_duplicate = ((digests != 0) & is_match)[:, ::-1]
        duplicate_starts = window_starts[:, ::-1][is_duplicate]
        is_run_start = run_start_mask(
            duplicate_starts - np.arange(len(duplicate_starts))
        )
        ends = duplicate_starts[np.roll(is_run_start, -1)] + passages.min_words
        sources = units.field("first_key").take(is_duplicate.nonzero()[0][is_run_start])
        yield _build_unit_batch(
            chunk, words, duplicate_starts[is_run_start], ends, sources
        )


def _remove_duplicate_spans(schema: pa.Schema, batches: Batches) -> Batches:
    for batch in batches:
        unchanged = batch.filter(batch["units"].is_null())
        no_removals = [[0] * len(unchanged), [[]] * len(unchanged)]
        yield pa.record_batch(
            [unchanged["doc_key"], unchanged["text"], *no_removals], schema=schema
        )
        for chunk, words, starts in _iter_texts_with_units(batch):
            units = chunk["units"].flatten()
            ends = starts + units.field("n_words").to_numpy()
            columns = (
                words.owners[starts],
                starts,
                ends,
                units.field("source").to_numpy(),
            )
            spans: list[list] = [[] for _ in range(len(chunk))]
            for doc_idx, start, end, source in np.column_stack(columns).tolist():
                if spans[doc_idx] and spans[doc_idx][-1][1] >= start:
                    spans[doc_idx][-1][1] = max(spans[doc_idx][-1][1], end)
                else:
                    spans[doc_idx].append([start, end, source])
            results = zip(
                *(
                    _remove_spans(words, doc_idx, doc_spans)
                    for doc_idx, doc_spans in enumerate(spans)
                )
            )
            yield pa.record_batch(
                [chunk["doc_key"], *map(list, results)], schema=schema
            )


def _remove_spans(
    words: WordBatch, doc_idx: int, spans: list[list[int]]
) -> tuple[str, int, list[tuple]]:
    """Return one document's text without ``spans``, the removed word count and the span offsets."""

    def decode_range(start: int, end: int) -> str:
        return words.data[start:end].decode(errors="replace")

    kept_parts, removed_spans = [], []
    byte_offset = words.origins[doc_idx]
    char_offset = 0
    for start_word, end_word, source in spans:
        kept_parts.append(decode_range(byte_offset, words.starts[start_word]))
        start_char = char_offset + len(kept_parts[-1])
        byte_offset = words.ends[end_word - 1]
        char_offset = start_char + len(
            decode_range(words.starts[start_word], byte_offset)
        )
        removed_spans.append(
            (start_char, char_offset, None if source == NULL_ID_SENTINEL else source)
        )
    kept_parts.append(decode_range(byte_offset, words.origins[doc_idx + 1] - 1))
    return (
        "".join(kept_parts),
        sum(end_word - start_word for start_word, end_word, _ in spans),
        removed_spans,
    )
