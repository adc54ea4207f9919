"""Tests for quality metrics and per-group outlier fences against a pure Python reference."""

import math
import random
import re
from collections import Counter

import pytest

from sunledger.llm import quality
from sunledger.llm.quality import (
    QualityRules,
    QualitySignal,
    assess_quality,
    drop_low_quality,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    collect_by_id,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def expected_base_counts(doc_id, text, *_):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_base_counts_match_python_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a a a"),
        (2, "a a a a a a"),
        (3, f"a b c d e {make_random_text(40, 1)} a b c d e"),
        (4, f"a b c d e {make_random_text(39, 1)} a b\nc\td e"),
        (5, "same\n \n \nsame\nsame \nSame\n<#*$%&|>"),
        (6, "ab c d e f a bc d e f"),
        (7, "spam and eggs " * 20_000),
    ]
    assessed_rows = assess_quality(
        with_conflicting_columns(make_corpus(spark, rows))
    ).collect()
    assert to_sorted_rows(row[:7] for row in assessed_rows) == to_sorted_rows(
        expected_base_counts(*row) for row in rows
    )
    assert not any(row.kept for row in assessed_rows if row.base_failed)


def test_outliers_are_detected_per_language_and_source(spark):
    def make_code_text(seed):
        return make_random_text(60, seed).replace(" ", " && ")

    def make_long_word_text(seed):
        return " ".join(word * 3 for word in make_random_text(60, seed).split())

    rows = [
        *((n, make_random_text(60, n), "en", None) for n in range(1000, 1500)),
        *((n, make_code_text(n), "en", "code") for n in range(2000, 2060)),
        *((n, make_long_word_text(n), "de", "web") for n in range(3000, 3060)),
        (1, make_code_text(1), "en", None),
        (2, make_long_word_text(2), "en", None),
        (3, make_random_text(60, 3).upper(), "en", None),
        (
            4,
            " ".join(f"{word} {word}" for word in make_random_text(30, 4).split()),
            "en",
            None,
        ),
        (5, make_long_word_text(5), "de", "a small source"),
        (6, make_long_word_text(6), None, "a small source"),
        (7, make_random_text(60, 7), None, None),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    rejected = {
        doc_id: row.outliers
        for doc_id, row in collect_by_id(assess_quality(docs)).items()
        if not row.kept
    }
    assert rejected == {
        1: "symbols",
        2: "word_length",
        3: "capitals",
        4: "stutter",
        6: "word_length",
    }
    assert to_sorted_rows(drop_low_quality(docs)) == to_sorted_rows(
        docs.filter(~docs.doc_id.isin(*rejected))
    )


def test_fences_and_filtering_match_exact_quartiles_for_any_group_size(spark):
    rng, rows = random.Random(0), []
    groups = [(300, 5), (49, 8), (50, 8), (12, 3), (1, 9), (4, 6)]
    for group, (n_texts, median_length) in enumerate(groups):
        for _ in range(n_texts):
            length = median_length * rng.lognormvariate(0, 0.3)
            words = (
                f"{n:02d}".ljust(int(length + rng.random()), "x") for n in range(25)
            )
            rows.append(
                (len(rows), " ".join(words), "en" if group < 4 else "de", str(group))
            )
    mean_lengths = [(len(text) - 24) / 25 for _, text, *_ in rows]

    def exact_quantiles(values, probabilities):
        return [sorted(values)[math.ceil(p * len(values)) - 1] for p in probabilities]

    def smooth_with_parent(column_index, group_key, parent_values):
        group_values = [
            length
            for length, row in zip(mean_lengths, rows)
            if row[column_index] == group_key
        ]
        return group_values + exact_quantiles(
            parent_values, [(n + 0.5) / 20 for n in range(20)]
        )

    expected_fences = {}
    for lang, source in {row[2:] for row in rows}:
        q1, q3 = exact_quantiles(
            smooth_with_parent(3, source, smooth_with_parent(2, lang, mean_lengths)),
            [0.25, 0.75],
        )
        expected_fences[source] = q1 - 0.5 * (q3 - q1), q3 + 0.5 * (q3 - q1)

    signal = QualitySignal(
        "word_length", "word_chars", "n_words", margin=0.1, two_sided=True
    )
    docs = make_corpus(spark, rows)
    rules = QualityRules(signals=[signal], reach=0.5)
    stats_df = quality.compute_text_stats(
        docs.selectExpr("text", "lang AS language", "source AS `group`")
    )
    for source, fences in quality.compute_fences(
        quality.build_sketches(stats_df, [signal]), rules
    ).collect():
        low, high = expected_fences[source]
        assert tuple(fences[signal.name]) == pytest.approx((low, high), abs=0.02 * high)

    confusion_matrix = Counter()
    for doc_id, row in collect_by_id(assess_quality(docs, rules)).items():
        low, high = expected_fences[rows[doc_id][3]]
        excess = (
            max(low - mean_lengths[doc_id], mean_lengths[doc_id] - high)
            - 2 * signal.margin
        )
        if abs(excess) > 0.02 * high:
            confusion_matrix[excess < 0, row.kept] += 1
    assert (
        confusion_matrix.keys() == {(True, True), (False, False)}
        and min(confusion_matrix.values()) > 30
    )
