"""Shingle sets, 8-bit MinHash signatures and multi-index hashing keys, computed within a task."""

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sunledger.llm.words import (
    SPLIT_ON_WHITESPACE,
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    offsets,
    positions_in_groups,
    split_words,
)

# Maximum number of cells of the set-by-shingle matrix held in memory at once.
_MAX_MATRIX_CELLS = 1 << 22


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes. Set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
        n_sets = len(self.sizes)
        order = np.argsort(self.hashes)
        is_first = run_start_mask(self.hashes[order])
        is_shared = ~(is_first & np.append(is_first[1:], True))
        rows = np.repeat(np.arange(n_sets), self.sizes)[order][is_shared]
        columns = np.cumsum(is_first[is_shared]) - 1

        shared_counts = np.zeros((n_sets, n_sets), np.int64)
        n_columns = is_first[is_shared].sum()
        block_size = max(_MAX_MATRIX_CELLS // n_sets, 1)
        for start in range(0, n_columns, block_size):
            block = slice(*columns.searchsorted([start, start + block_size]))
            incidence = np.zeros(
                (n_sets, min(block_size, n_columns - start)), np.float32
            )
            incidence[rows[block], columns[block] - start] = 1
            shared_counts += (incidence @ incidence.T).astype(np.int64)
        return shared_counts


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts, SPLIT_ON_WHITESPACE)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = np.repeat(words.bounds[:-1], counts) + positions_in_groups(counts)
    ends = np.minimum(starts + width, np.repeat(words.bounds[1:], counts))
    hashes = words.span_hashes(starts, ends)
    bounds = offsets(counts)
    for text_hashes in np.split(hashes, bounds[1:-1]):
        text_hashes.sort()
    is_distinct = run_start_mask(hashes)
    is_distinct[bounds[:-1][counts > 0]] = True
    return ShingleSets(hashes[is_distinct], offsets(is_distinct)[bounds])


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing of signatures: ``chunks`` chunks of ``chunk_slots`` 8-bit MinHash values.

    Two signatures collide if they differ in at most ``chunk_errors`` slots within some chunk. By
    the pigeonhole principle, all pairs within Hamming distance ``radius`` collide. With the
    defaults, the false negative rate at Jaccard similarity 0.8 is about one in a million.
    """

    chunks: int = 16
    chunk_slots: int = 7
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.chunk_errors < self.chunk_slots <= 8:
            raise ValueError("a chunk has 8 slots at most, and fewer errors than slots")

    @property
    def slots(self) -> int:
        """The length of a signature."""
        return self.chunks * self.chunk_slots

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which signatures are guaranteed to collide."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Compute one row of MinHash bytes per set. Empty sets get all zeros."""
        values = (sets.hashes >> 32).astype(np.uint32)
        permuted = np.empty_like(values)
        is_nonempty = sets.sizes > 0
        set_starts = sets.bounds[:-1][is_nonempty]
        min_hashes = np.zeros((self.slots, len(is_nonempty)), np.uint64)
        for slot, multiplier in enumerate(
            self._random(self.slots).astype(np.uint32) | 1
        ):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[slot, is_nonempty] = np.minimum.reduceat(permuted, set_starts)
        return np.ascontiguousarray(mix64(min_hashes).T, np.uint8)

    def probes(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's probe keys, one per chunk and combination of masked slots.

        Two signatures collide if and only if they share a key.
        """
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, : self.chunk_slots] = self._in_chunks(signatures)
        masked_slots = combinations(range(self.chunk_slots), self.chunk_errors)
        masks = np.array(
            [sum(0xFF << 8 * slot for slot in combo) for combo in masked_slots],
            np.uint64,
        )
        table_seeds = self._random(self.chunks * len(masks)).reshape(self.chunks, -1)
        keys = mix64((padded.view("<u8") | masks) + table_seeds)
        return keys.reshape(len(signatures), table_seeds.size).view(np.int64)

    def meet(self, signatures: np.ndarray) -> np.ndarray:
        """Return a pairwise mask, true where any chunk is within the allowed Hamming distance."""
        distances = np.zeros((self.chunks, len(signatures), len(signatures)), np.uint8)
        for slot in np.ascontiguousarray(self._in_chunks(signatures).T):
            distances += slot[:, :, None] != slot[:, None, :]
        return distances.min(axis=0) <= self.chunk_errors

    def _in_chunks(self, signatures: np.ndarray) -> np.ndarray:
        return signatures.reshape(len(signatures), self.chunks, self.chunk_slots)

    def _random(self, count: int) -> np.ndarray:
        return mix64(
            (np.arange(1, count + 1, dtype=np.uint64) + (self.seed << 20))
            * GOLDEN_RATIO_64
        )
