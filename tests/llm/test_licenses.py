"""Test license scanning: the suffix automaton against a brute-force search, and match chaining."""

import random
import re

from hypothesis import given
from hypothesis import strategies as st

from sunledger.llm import queries
from sunledger.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from sunledger.llm.licenses import MAX_GAP_WORDS, MIN_RUN_WORDS, scan_licenses
from sunledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    collect_by_id,
    make_corpus,
    lower_ascii,
    make_random_text,
    with_conflicting_columns,
)

LICENSE_TEXTS = dict(LICENSE_TEMPLATES)


@given(st.lists(st.text("abc", max_size=8), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_match_brute_force_search(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        suffixes = (text[start:end] for start in range(end))
        longest = next(
            (suffix for suffix in suffixes if any(suffix in s for s in sequences)), ""
        )
        assert length == len(longest)
        positions = [
            (n, pos) for n, s in enumerate(sequences) for pos in range(len(s) + 1)
        ]
        ends = [
            (n, pos)
            for n, pos in positions
            if longest and sequences[n][:pos].endswith(longest)
        ]
        assert sorted(automaton.ends[state]) == ends


def test_finds_phrases_as_consecutive_words(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "MIT\n\nLicense; mit_license, MIT-LICENSE mit mit license license"),
        (2, "submit license, mit licenses, MİT license, mit\u00a0license, mit"),
        (3, "license: GNU General Public License or Apache   License"),
        (4, LICENSE_TEXTS["gpl"] + LICENSE_TEXTS["apache"]),
        (5, make_random_text(50_000, 1) + " the mit license"),
    ]

    def expected_mentions(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
        candidates = ((pos, *phrase) for pos in range(len(words)) for phrase in phrases)
        return len(words), [
            (label, pos)
            for pos, p, label in candidates
            if words[pos : pos + len(p)] == p
        ]

    results = scan_licenses(
        with_conflicting_columns(make_corpus(spark, rows))
    ).collect()
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.mentions))) for row in results
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(
        (doc_id, *expected_mentions(text)) for doc_id, text, *_ in rows
    )
    assert all(row.score == bool(row.mentions) for row in results)


def test_distinguishes_similar_license_templates(spark):
    rows = [
        (n, f"{make_random_text(7, n)}\n# {license_text}")
        for n, (_, license_text) in enumerate(LICENSE_TEMPLATES)
    ]
    results = collect_by_id(scan_licenses(make_corpus(spark, rows)))
    for doc_id, (label, _) in enumerate(LICENSE_TEMPLATES):
        (notice,) = results[doc_id].notices
        assert (notice.label, notice.first_word, notice.coverage) == (label, 7, 1)


def test_runs_are_chained_across_edits_but_only_in_order(spark):
    words = LICENSE_TEXTS["mit"].split()
    reworded = ["Acme Ltd" if i % 9 == 8 else word for i, word in enumerate(words)]
    shuffled = [
        word for i in range(len(words) // 8 * 8, -1, -8) for word in words[i : i + 8]
    ]
    with_gap = [*words[:40], make_random_text(100, 1), *words[40:]]
    texts = map(" ".join, (reworded, shuffled, with_gap))
    results = collect_by_id(scan_licenses(make_corpus(spark, list(enumerate(texts)))))
    assert [notice.label for notice in results[0].notices] == ["mit"]
    assert 0.85 < results[0].score < 0.92
    assert not results[1].notices and results[1].score < 0.3
    assert not results[2].notices and 0.45 < results[2].score < 0.6


def test_score_equals_best_chain_coverage(spark):
    def make_excerpts(seed):
        """Return a text of template excerpts, mostly in order and separated by filler, and its runs."""
        rng, words, runs = random.Random(seed), [], []
        boundaries = sorted(rng.sample(range(81), 12))
        spans = sorted(
            zip(boundaries[::2], boundaries[1::2]),
            key=lambda span: span[0] + rng.gauss(0, 8),
        )
        for start, end in spans:
            words += ["filler"] * rng.randint(1, MAX_GAP_WORDS + 3)
            runs += [(len(words), start, end - start)] * (end - start >= MIN_RUN_WORDS)
            words += template[start:end]
        return " ".join(words), runs

    def max_coverage(runs, text_start, template_start, length):
        next_coverages = (
            max_coverage(runs, *run)
            for run in runs
            if 0 <= run[0] - text_start - length <= MAX_GAP_WORDS
            and 0 <= run[1] - template_start - length <= MAX_GAP_WORDS
        )
        return length + max(next_coverages, default=0)

    template = [f"clause{i}" for i in range(80)]
    texts, all_runs = zip(*map(make_excerpts, range(200)))
    results = collect_by_id(
        scan_licenses(
            make_corpus(spark, enumerate(texts)), {}, [("own", " ".join(template))]
        )
    )
    for doc_id, runs in enumerate(all_runs):
        best = max((max_coverage(runs, *run) for run in runs), default=0)
        assert results[doc_id].score == best / len(template)


def test_license_scan_query_reports_phrase_positions_and_labels(spark, tmp_path):
    rows = [
        (1, "Under the MIT License, the Apache license or (again) the mit-license."),
        (2, None),
        (3, f"Apache License: {LICENSE_TEXTS['mit']}"),
    ]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    results = collect_by_id(queries.license_scan(spark, str(tmp_path)))
    assert tuple(results[1]) == (1, 12, 3, 2, 10, "apache,mit", "apache,mit", 1.0)
    assert tuple(results[2]) == (2, 0, 0, None, None, "", "", 0.0)
    assert tuple(results[3])[2:] == (1, 0, 0, "apache", "apache,mit", 1.0)
