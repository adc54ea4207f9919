"""Tests for substring deduplication against a brute-force reference over all 50-word windows."""

import random

from sunledger.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_sorted_rows,
    collect_by_id,
    make_corpus,
    replace_random_words,
    lower_ascii,
    make_random_text,
    with_conflicting_columns,
    split_words,
)

PASSAGE = make_random_text(50, seed=10)


def expected_retained_words(rows, window_size=50):
    """Return each row's ID, retained words and removed word count after dropping repeated windows."""
    distinct_docs = {(doc_id, text or "") for doc_id, text, *_ in rows}
    seen_hashes, results = set(), {}
    for doc_id, text in sorted(
        distinct_docs, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, lowercase_words, removed_positions = (
            split_words(text),
            split_words(lower_ascii(text)),
            set(),
        )
        for start in range(len(words) - window_size + 1):
            window_hash = hash(tuple(lowercase_words[start : start + window_size]))
            if window_hash in seen_hashes:
                removed_positions.update(range(start, start + window_size))
            seen_hashes.add(window_hash)
        results[doc_id, text] = [
            w for i, w in enumerate(words) if i not in removed_positions
        ], len(removed_positions)
    return [(doc_id, *results[doc_id, text or ""]) for doc_id, text, *_ in rows]


def test_removes_exactly_the_repeated_windows(spark):
    rng = random.Random(0)
    passages = [
        make_random_text(length, seed=500 + length)
        for length in (30, 49, 50, 51, 75, 200)
    ]

    def make_row_with_passage(doc_id):
        prefix, suffix = (
            make_random_text(rng.randrange(60), seed=doc_id + offset)
            for offset in (0, 5000)
        )
        separator = rng.choice(" \n")
        return doc_id, f"{prefix} {rng.choice(passages)}{separator}{suffix}"

    rows = [
        *EDGE_CASE_ROWS,
        *map(make_row_with_passage, range(1000, 1060)),
        *(
            (doc_id, f"{make_random_text(5, doc_id)} {PASSAGE}")
            for doc_id in range(2000, 2300)
        ),
        (3000, PASSAGE.replace("a", "A").replace(" ", " \n\t")),
        (3001, replace_random_words(LONG_TEXT, 900, seed=1)),
        (3002, f"{make_random_text(70, 11)} between {make_random_text(70, 11)}"),
        (3003, "again " * 500),
        (3004, "one two three " * 100),
        (3005, make_random_text(80, seed=5)),
        (900, PASSAGE.rpartition(" ")[0] + " otherwise"),
        *(
            (doc_id, replace_random_words(make_random_text(200, 12), 3, doc_id % 20))
            for doc_id in range(4000, 4040)
        ),
    ]
    deduplicated_rows = remove_repeated_passages(
        with_conflicting_columns(make_corpus(spark, rows))
    ).collect()
    actual = [
        (row.doc_id, split_words(row.text), row.n_removed_words)
        for row in deduplicated_rows
    ]
    assert to_sorted_rows(actual) == to_sorted_rows(expected_retained_words(rows))


def test_offsets_are_code_points_in_original_text(spark):
    original_text = f"naïve \U0001f600 {PASSAGE} über {PASSAGE}\nend"
    result = collect_by_id(
        remove_repeated_passages(make_corpus(spark, [(7, original_text), (3, PASSAGE)]))
    )
    assert (result[3].text, result[3].removed) == (PASSAGE, [])
    assert result[7].text == "naïve \U0001f600  über \nend"
    assert [
        (original_text[s.start : s.end], s.source_id) for s in result[7].removed
    ] == [(PASSAGE, 3)] * 2


def test_compares_only_whole_units_when_excerpts_are_disabled(spark):
    rows = [(1, "a b\nc d\n\nx"), (2, "y\n \nA  b c\nd\n\nz"), (3, "y a b c d")]
    config = PassageDedupConfig(min_words=4, unit="paragraph", excerpt_words=None)
    deduplicated_df = remove_repeated_passages(make_corpus(spark, rows), config)
    assert to_sorted_rows(deduplicated_df.select("doc_id", "text")) == [
        rows[0],
        (2, "y\n \n\n\nz"),
        rows[2],
    ]
