"""A streaming Viterbi search for the pieces of a text, as a task runs it.

Characters are fed one by one. Each position has a backpointer to the start of the best last piece.
A path survives while it ends at a position from which a piece may still be growing, which is at
most the longest piece back. Once all survivors pass through one boundary, the pieces before it are
final: they are committed and the window moves on.

A unigram model's best path has the highest sum of scores. The scores of a byte-pair model are merge
ranks instead. Its encoding is the only path on which merging keeps every two neighbouring pieces
apart (Berglund and van der Merwe, 2023), so there a step scores zero or is impossible.
"""

import math
from collections.abc import Iterable, Mapping
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sunledger.llm.words import GOLDEN_RATIO_64, run_start_mask, offsets

# Ends a text. No text can hold this lone surrogate, and it has no ids.
END_SENTINEL = "\ud800"

MAX_STEPS = 1_000_000
CHARS_PER_LANE = 96
MIN_VECTORIZED_LANES = 16
_TABLE_BITS = 21
_CHAR_BITS = 21


class LatticeWindow(NamedTuple):
    """Uncommitted text: per position, where its best path's last piece starts, and its score.

    ``open_starts`` are the positions from which the rest of the text begins a longer piece.
    """

    text: str = ""
    back: tuple[int, ...] = (0,)
    best: tuple[float, ...] = (0,)
    open_starts: tuple[int, ...] = (0,)


class ViterbiSearch:
    """The rule by which a window takes in one character.

    ``pieces`` maps each piece to its id and score. A character that is no piece is spelt by
    ``byte_ids``, or is ``unknown_id`` if the model has no bytes.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        by_merges: bool,
        byte_ids: list[int],
        unknown_id: int,
    ):
        self.pieces = pieces
        self._by_merges = by_merges
        self._byte_ids = byte_ids
        self._growing = {piece[:end] for piece in pieces for end in range(len(piece))}
        # SentencePiece scores an unknown character 10 below its rarest piece.
        self._unknown = (unknown_id, min(score for _, score in pieces.values()) - 10)
        self._stay_apart = lru_cache(1 << 16)(self._survive_merging)
        # Most windows have the same few patterns of pointers, which they share through this cache.
        self._from_origin = lru_cache(1 << 14)(_from_origin)

    def step(
        self, window: LatticeWindow, char: str
    ) -> tuple[tuple[int, ...], LatticeWindow]:
        """The ids that the character makes final, and the window that is left."""
        text = window.text + char
        start, score = self._best_last_piece(window, text)
        back = (*window.back, start)
        best = (*window.best, score)
        open_starts = [
            at for at in window.open_starts if text[at:] in self._growing
        ] + [len(text)]

        survivors = set(open_starts)
        while len(survivors) > 1:
            furthest = max(survivors)
            survivors.remove(furthest)
            survivors.add(back[furthest])
        end = boundary = survivors.pop()
        ids: tuple[int, ...] = ()
        while end:
            ids = (*self._ids(text[back[end] : end]), *ids)
            end = back[end]
        return ids, LatticeWindow(
            text[boundary:],
            self._from_origin(back[boundary:], boundary),
            self._from_origin(best[boundary:], best[boundary]),
            self._from_origin(tuple(open_starts), boundary),
        )

    def _best_last_piece(self, window: LatticeWindow, text: str) -> tuple[int, float]:
        choice, top = len(text) - 1, -math.inf
        for start in window.open_starts:
            piece = text[start:]
            if len(piece) > 1 and piece not in self.pieces:
                continue
            if not self._by_merges:
                score = window.best[start] + self.pieces.get(piece, self._unknown)[1]
                choice, top = (start, score) if score > top else (choice, top)
            elif self._stay_apart(
                text[window.back[start] : start] if start else "", piece
            ):
                return start, 0
        return choice, top

    def _survive_merging(self, previous: str, piece: str) -> bool:
        """Whether merging their characters by rank gives these very pieces."""
        parts = list(previous + piece)
        pieces = self.pieces
        while True:
            pairs = enumerate(map(str.__add__, parts, parts[1:]))
            ranked = [(-pieces[pair][1], at) for at, pair in pairs if pair in pieces]
            if not ranked:
                return parts == ([previous, piece] if previous else [piece])
            at = min(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _ids(self, piece: str) -> list[int]:
        if piece == END_SENTINEL:
            return []
        if piece in self.pieces or not self._byte_ids:
            return [self.pieces.get(piece, self._unknown)[0]]
        return [self._byte_ids[byte] for byte in piece.encode()]


class StreamingEncoder:
    """Streams many texts through a :class:`Search`.

    What follows a committed boundary depends on nothing before it. So a step that was searched once
    holds wherever its window comes up again, and is remembered. And since all paths meet between
    two characters that no piece joins, the text is cut at such places into lanes, which numpy
    advances side by side.
    """

    def __init__(self, search: ViterbiSearch):
        self._search = search
        self._may_be_joined = np.zeros(1 << _TABLE_BITS, bool)
        chars = _to_code_points(search.pieces)
        within_piece = (chars[:-1] != ord(END_SENTINEL)) & (
            chars[1:] != ord(END_SENTINEL)
        )
        self._may_be_joined[
            _hash_to_slots(_pack_keys(chars[:-1], chars[1:]))[within_piece]
        ] = True
        self._forget()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of normalised texts, end to end, and the bounds of each text's ids."""
        if len(self._steps) > MAX_STEPS:
            self._forget()
        chars = _to_code_points(texts)
        commits = self._stream(chars)
        committing = np.flatnonzero(commits)
        known = pa.array(list(self._commits), pa.list_(pa.int32()))
        ids = known.take(commits[committing])
        text_ends = committing.searchsorted(offsets([len(text) + 1 for text in texts]))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_ends]

    def _forget(self) -> None:
        self._windows, self._window_numbers = [LatticeWindow()], {"": 0}
        self._commits: dict[tuple[int, ...], int] = {(): 0}
        self._steps: dict[int, int] = {}
        # The steps that were used last, each as its key and its outcome in the slot of that key.
        self._recent = np.full((1 << _TABLE_BITS, 2), -1)

    def _stream(self, chars: np.ndarray) -> np.ndarray:
        """For each character, the number of the ids that it commits.

        A lane ends on the first character of the next. What it commits there is written last.
        """
        cuts = (
            np.flatnonzero(
                ~self._may_be_joined[_hash_to_slots(_pack_keys(chars[:-1], chars[1:]))]
            )
            + 1
        )
        cuts = cuts[run_start_mask(cuts // CHARS_PER_LANE)]
        at = np.append(0, cuts)
        last = np.append(cuts, len(chars) - 1)
        windows = np.zeros_like(at)
        outcomes = np.zeros_like(chars)
        while len(at) > MIN_VECTORIZED_LANES:
            outcomes[at] = stepped = self._outcomes(_pack_keys(windows, chars[at]))
            goes_on = at < last
            at = at[goes_on] + 1
            last = last[goes_on]
            windows = stepped[goes_on] >> 32
        for first, end, window in zip(at[::-1], last[::-1] + 1, windows[::-1].tolist()):
            for place, char in enumerate(chars[first:end].tolist(), first):
                outcomes[place] = outcome = self._outcome(_pack_keys(window, char))
                window = outcome >> 32
        return outcomes.astype(np.int32)

    def _outcomes(self, keys: np.ndarray) -> np.ndarray:
        slots = _hash_to_slots(keys)
        found = self._recent.take(slots, axis=0)
        missed = np.flatnonzero(found[:, 0] != keys)
        found[missed, 0] = keys[missed]
        found[missed, 1] = list(map(self._outcome, keys[missed].tolist()))
        self._recent[slots[missed]] = found[missed]
        return found[:, 1]

    def _outcome(self, key: int) -> int:
        """The numbers of the next window, in the high half, and of the committed ids."""
        if key not in self._steps:
            number, char = divmod(key, 1 << _CHAR_BITS)
            ids, window = self._search.step(self._windows[number], chr(char))
            if window.text not in self._window_numbers:
                self._window_numbers[window.text] = len(self._windows)
                self._windows.append(window)
            commit = self._commits.setdefault(ids, len(self._commits))
            self._steps[key] = self._window_numbers[window.text] << 32 | commit
        return self._steps[key]


def _from_origin(values: tuple, origin: float) -> tuple:
    return tuple(value - origin for value in values)


def _to_code_points(texts: Iterable[str]) -> np.ndarray:
    ended = END_SENTINEL.join([*texts, ""]).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(ended, "<u4").astype(np.int64)


def _pack_keys(numbers: np.ndarray | int, chars: np.ndarray | int) -> np.ndarray | int:
    return numbers << _CHAR_BITS | chars


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * GOLDEN_RATIO_64 >> 64 - _TABLE_BITS).view(np.int64)
