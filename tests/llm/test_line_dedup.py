"""Test line deduplication against a dictionary-based reference, and line index compaction."""

from collections import defaultdict
from pathlib import Path

import pytest

from sunledger.llm.documents import ASCII_WHITESPACE
from sunledger.llm.line_dedup import LineIndex, dedup_lines
from sunledger.sources.folders import get_shared_folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_corpus,
    lower_ascii,
    get_executed_plan,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our newsletter"
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, f"story number {doc_id} begins here\n{FOOTER}")
        for doc_id in range(1000, 1300)
    ),
    (1, f"\t {FOOTER.upper()} \r\n\n{FOOTER}"),
    (2, FOOTER),
    (None, f"{FOOTER}\nanonymous"),
    (9000, f"{FOOTER}\n{FOOTER}\n"),
    *((doc_id, "é" * 20 + "\n" + "é" * 19) for doc_id in (10, 11, 12)),
    (13, "É" * 20),
    *(
        (doc_id, "in just two documents\nin just two documents")
        for doc_id in (20, 21, 21)
    ),
    (30, "\n".join([FOOTER, "own"] * 20_000)),
]


def expected_line_dedup(rows):
    def normalize(line):
        return lower_ascii(line.strip(ASCII_WHITESPACE))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        k: max(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("batches", [1, 5])
def test_matches_reference_for_any_batch_count(spark, batches):
    deduped_df = dedup_lines(
        with_conflicting_columns(make_corpus(spark, ROWS)), batches=batches
    )
    assert to_sorted_rows(deduped_df) == to_sorted_rows(expected_line_dedup(ROWS))
    assert not list(Path(get_shared_folder(spark)).glob("*/line_run_*"))


def make_line_hash_batch(spark, owner, hash_values):
    return spark.createDataFrame(
        [(bytes([n]), owner) for n in hash_values], "line_hash binary, owner long"
    )


def test_reopened_index_inserts_only_new_lines_and_compacts_levels(spark, tmp_path):
    for batch_id in range(5):
        index = LineIndex(spark, str(tmp_path / "it's here"), buckets=2 + batch_id)
        added_df = index.add(make_line_hash_batch(spark, batch_id, range(batch_id + 1)))
        assert to_sorted_rows(added_df) == [(bytes([batch_id]), batch_id)]
    assert index.buckets == 2
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert sorted(row.owner for run in index.runs() for row in run.collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_runs_are_merge_joined_without_shuffle(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=4)
    left_df, right_df = (
        index.add(make_line_hash_batch(spark, 1, hash_values))
        for hash_values in (range(5), range(9))
    )
    plan = get_executed_plan(
        left_df.join(right_df.hint("merge"), "line_hash", "left_anti")
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
