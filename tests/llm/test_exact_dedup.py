"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest

from sunledger.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    tree_merge_duplicates,
    compute_tree_shape,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, "the same notice") for doc_id in range(1000, 1400)),
    *((doc_id, f"text {doc_id % 150}") for doc_id in range(2000, 2400)),
    (1, "The same notice"),
    (2, "the same notice "),
    (3, LONG_TEXT),
    (4, LONG_TEXT + "."),
    (5, make_random_text(80, seed=5)),
]


def expected_exact_dedup(rows, pick):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        canonical_id = pick(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        for doc_id in ids:
            yield doc_id, canonical_id, len(ids), doc_id == canonical_id, digest


@pytest.mark.parametrize(
    ("keep", "pick", "fan_in"), [("largest", max, 2), ("smallest", min, 8)]
)
def test_duplicate_groups_match_reference_for_any_fan_in(spark, keep, pick, fan_in):
    docs = with_conflicting_columns(make_corpus(spark, ROWS))
    assert to_sorted_rows(
        find_exact_duplicates(docs, keep, fan_in, run_entries=60)
    ) == to_sorted_rows(expected_exact_dedup(ROWS, pick))


def test_keeps_one_row_per_text_with_all_columns(spark):
    docs = with_conflicting_columns(make_corpus(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs, "largest")
    assert deduped_df.columns == docs.columns
    canonical_docs = {
        (row[0], row[4]) for row in expected_exact_dedup(ROWS, max) if row[3]
    }
    assert to_sorted_rows(deduped_df.select("doc_id")) == to_sorted_rows(
        (doc_id,) for doc_id, _ in canonical_docs
    )


def test_digest_collisions_are_not_merged(spark):
    digest = bytes(32)
    rows = [
        (digest, 5, 1, 10),
        (digest, 5, 1, 11),
        (digest, 5, 2, 3),
        (digest, 6, 1, 4),
    ]
    entries = spark.createDataFrame(
        rows, "digest binary, n_bytes long, checksum long, rank long"
    )
    assert to_sorted_rows(
        tree_merge_duplicates(entries, 8, 100).select("best_rank", "group_size")
    ) == [(10, 2)]


def test_tree_shape_uses_smallest_fan_in_for_its_depth():
    assert [compute_tree_shape(n, 8) for n in (1, 8, 12, 100_000)] == [
        (2, 1),
        (8, 1),
        (4, 2),
        (7, 6),
    ]
