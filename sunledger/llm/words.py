"""Words and their 64-bit hashes for a batch of texts, as flat numpy arrays inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sunledger.llm.documents import ASCII_WHITESPACE

SLICE_BYTES = 1 << 20
SPACE_BYTE = ord(" ")

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """A byte table that lowers A to Z and turns the separators into spaces."""
    return bytes(
        SPACE_BYTE if byte in separators else byte for byte in range(256)
    ).lower()


SPLIT_ON_WHITESPACE = _build_translation_table(ASCII_WHITESPACE.encode())
SPLIT_ON_PUNCTUATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass
class WordBatch:
    """The words of several texts, end to end. Text ``i`` has ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into ``data``, where text ``i`` begins at
    ``origins[i]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes
    origins: np.ndarray
    _polynomial: list[np.ndarray] = field(default_factory=list)

    @property
    def counts(self) -> np.ndarray:
        """Each text's number of words."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """The words at which a run of ``width`` words begins and stays within one text."""
        text_ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.hashes)) + width <= text_ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each run of words ``starts[i]:ends[i]``, the same wherever the run lies."""
        if not self._polynomial:
            up, down = (
                np.cumprod(np.full(len(self.hashes), b))
                for b in (GOLDEN_RATIO_64, _GOLDEN_RATIO_INVERSE)
            )
            self._polynomial = [
                np.append(np.uint64(0), np.cumsum(self.hashes * up)),
                down,
            ]
        sums, down = self._polynomial
        return mix64((sums[ends] - sums[starts]) * down[starts])


def slice_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``n_bytes`` or ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        slice_nos = (np.cumsum(sizes) - sizes) // (n_bytes or SLICE_BYTES)
        firsts = np.flatnonzero(run_start_mask(slice_nos)).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)


def split_words(texts: pa.Array | pa.ChunkedArray, folding: bytes) -> WordBatch:
    """Split texts without nulls by ``AT_BLANKS`` or ``AT_PUNCTUATION``, ignoring ASCII case."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    origins = offsets([len(text) + 1 for text in encoded]) + 1
    # The padding lets every word be read eight bytes at a time.
    data = b" ".join([b"", *encoded, b" " * 8])
    folded = data.translate(folding)
    inside = np.frombuffer(folded, np.uint8) != SPACE_BYTE
    starts, ends = (
        (np.flatnonzero(inside[1:] != inside[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    hashes = _hash_words(folded, starts, ends - starts)
    return WordBatch(
        hashes, np.searchsorted(starts, origins), starts, ends, data, origins
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    eight_bytes_at = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def block(start: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        content = eight_bytes_at[start] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix64(content + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = block(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    if len(long):
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * (positions_in_groups(further) + 1)
        rest = block(starts[word] + skipped, lengths[word] - skipped)
        hashes[long] = mix64(
            hashes[long] + np.add.reduceat(rest, offsets(further)[:-1])
        )
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def offsets(counts: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_groups(counts: np.ndarray) -> np.ndarray:
    """For groups of these sizes laid end to end, each element's position in its group."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from their predecessor. The first one does."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def to_binary(matrix: np.ndarray) -> pa.Array:
    """One binary value per row of the matrix."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def from_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type, width: int
) -> np.ndarray:
    """The matrix whose rows :func:`to_binary` stored."""
    return np.frombuffer(b"".join(values.to_pylist()), dtype).reshape(-1, width)
