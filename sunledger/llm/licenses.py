"""Licence scanning with a word-level generalised suffix automaton.

For each word of a text, the automaton finds the longest run of words that ends there and also
occurs in a licence. Long runs that appear in the same order in the text and a template are chained,
so a notice is detected even if it was reflowed, shortened or had placeholders filled in.

The scan is a single pass with no shuffle. The automaton's size depends only on the templates.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.llm.documents import text
from sunledger.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from sunledger.llm.suffix_automaton import SuffixAutomaton
from sunledger.llm.words import (
    SPLIT_ON_PUNCTUATION,
    GOLDEN_RATIO_64,
    WordBatch,
    slice_batches,
    split_words,
)

# Minimum length of a matching run, and maximum gap between chained runs in the text or template.
MIN_RUN_WORDS = 3
MAX_GAP_WORDS = 12
# Templates up to this length must match in full.
SHORT_TEMPLATE_WORDS = 8

_FINDINGS_SCHEMA = """doc_id long, n_words long,
    mentions array<struct<label string, word long>>,
    notices array<struct<label string, first_word long, end_word long, coverage double>>,
    score double"""


class MatchChain(NamedTuple):
    """An ordered chain of runs matching one template, spanning ``start`` to ``end`` in the text."""

    covered: int
    template: int
    start: int
    end: int
    template_end: int


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Detect licences and return ``doc_id, n_words, mentions, notices, score`` per input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII-lowercased and indexed
    from 0. ``mentions`` lists every occurrence of the ``phrases``. ``notices`` lists the spans that
    cover at least ``min_coverage`` of a labelled template; where spans overlap, only the best is
    reported. ``score`` is the highest coverage of any template or phrase.

    A null or empty text has no words, no findings and score 0, and long texts are not truncated.
    Each row is scanned separately, even if its id is null or duplicated. Empty input returns no
    rows, and extra columns are ignored.
    """
    scanner = _LicenseScanner(phrases, templates, min_coverage)
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], SPLIT_ON_PUNCTUATION)
            findings = map(list, zip(*scanner.scan(words)))
            yield pa.record_batch(
                [batch["doc_id"], words.counts, *findings], schema=schema
            )

    texts = docs.select(col("doc_id").cast("long"), text().alias("text"))
    return texts.mapInArrow(scan_partition, _FINDINGS_SCHEMA)


class _LicenseScanner:
    """Matches phrases and templates with a single automaton, in which phrases are indexed first."""

    def __init__(
        self,
        phrases: Mapping[str, str],
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
    ):
        self.n_phrases = len(phrases)
        self.min_coverage = min_coverage
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        reference_texts = pa.array(
            [*phrases, *(body for _, body in templates)], pa.string()
        )
        words = split_words(reference_texts, SPLIT_ON_PUNCTUATION)
        self.sizes = words.counts.tolist()
        sequences = np.split(words.hashes, words.bounds[1:-1])
        self.automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self.pairs = pd.Index(np.unique(_hash_bigrams(words)[words.window_starts(2)]))
        self.lone_words = words.hashes[words.bounds[:-1][words.counts == 1]]

    def scan(self, words: WordBatch) -> Iterator[tuple[list, list, float]]:
        """Yield the mentions, notices and score of each text."""
        # A match cannot extend across a bigram that occurs in no licence, so only segments of known
        # bigrams need to be run through the automaton.
        bigram_starts = np.flatnonzero(
            self.pairs.get_indexer(_hash_bigrams(words)) >= 0
        )
        is_candidate = np.isin(words.hashes, self.lone_words)
        is_candidate[bigram_starts] = is_candidate[bigram_starts + 1] = True
        candidates = np.flatnonzero(is_candidate)
        candidates_by_text = np.split(
            candidates, candidates.searchsorted(words.bounds[1:-1])
        )
        for text_start, positions in zip(words.bounds, candidates_by_text):
            mentions, runs = [], []
            for segment in (
                np.split(positions, np.flatnonzero(np.diff(positions) > 1) + 1)
                if len(positions)
                else ()
            ):
                self._match(
                    words.hashes[segment].tolist(),
                    int(segment[0] - text_start),
                    mentions,
                    runs,
                )
            chains = self._chains(runs)
            score = 1.0 if mentions else max(map(self._coverage, chains), default=0.0)
            yield mentions, self._notices(chains), score

    def _match(
        self, tokens: list[int], start: int, mentions: list, runs: list[MatchChain]
    ) -> None:
        """Append one segment's phrase matches to ``mentions`` and its maximal runs to ``runs``."""
        match_stats = list(self.automaton.matching_statistics(tokens))
        next_lengths = [length for _, length in match_stats[1:]] + [0]
        for end, ((state, length), next_length) in enumerate(
            zip(match_stats, next_lengths), start + 1
        ):
            for seq_id in self.automaton.wholes[state]:
                size = self.sizes[seq_id]
                if size <= length and seq_id < self.n_phrases:
                    mentions.append((self.labels[seq_id], end - size))
                elif size <= length:
                    runs.append(MatchChain(size, seq_id, end - size, end, size))
            if next_length <= length >= MIN_RUN_WORDS:
                template_hits = (
                    hit
                    for hit in self.automaton.ends[state]
                    if hit[0] >= self.n_phrases
                )
                runs += (
                    MatchChain(length, seq_id, end - length, end, seq_end)
                    for seq_id, seq_end in template_hits
                )

    def _chains(self, runs: list[MatchChain]) -> list[MatchChain]:
        """Return the highest-coverage chain ending at each run. Runs must be in text order."""
        chains_by_template: dict[int, list[MatchChain]] = defaultdict(list)
        for run in runs:
            best = run
            for chain in reversed(chains_by_template[run.template]):
                if run.start - chain.end > MAX_GAP_WORDS:
                    break
                template_advance = run.template_end - chain.template_end
                added_words = min(run.covered, template_advance, run.end - chain.end)
                if added_words > 0 and template_advance - run.covered <= MAX_GAP_WORDS:
                    best = max(
                        best,
                        run._replace(
                            covered=chain.covered + added_words, start=chain.start
                        ),
                    )
            chains_by_template[run.template].append(best)
        return [chain for chains in chains_by_template.values() for chain in chains]

    def _notices(self, chains: list[MatchChain]) -> list[tuple[str, int, int, float]]:
        """Greedily select the best non-overlapping chains that meet the coverage threshold."""
        used_positions: set[int] = set()
        notices = []
        for chain in sorted(
            chains, key=lambda c: (-c.covered * self._coverage(c), c.start)
        ):
            threshold = (
                1.0
                if self.sizes[chain.template] <= SHORT_TEMPLATE_WORDS
                else self.min_coverage
            )
            span = range(chain.start, chain.end)
            if self._coverage(chain) >= threshold and used_positions.isdisjoint(span):
                used_positions.update(span)
                label = self.labels[chain.template]
                notices.append((label, chain.start, chain.end, self._coverage(chain)))
        return sorted(notices, key=lambda notice: notice[1])

    def _coverage(self, chain: MatchChain) -> float:
        return chain.covered / self.sizes[chain.template]


def _hash_bigrams(words: WordBatch) -> np.ndarray:
    return words.hashes[:-1] * GOLDEN_RATIO_64 + words.hashes[1:]
