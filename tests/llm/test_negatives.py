"""Test hard negative mining against a brute-force comparison of every anchor with every row."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sunledger.llm.negatives import MiningConfig, mine_hard_negatives
from sunledger.llm.threshold_join import (
    InvertedIndex,
    Vectors,
    ScoreWindows,
    search_windows,
)
from tests.llm.support import to_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"

EDGE_CASE_VECTORS = [
    (1000, None, 1),
    (1001, [0.5, None], 1),
    (1002, [0.5, math.nan], 1),
    (1003, [-math.inf], 1),
    (1004, [0.5] * 20, None),
    (None, [0.5] * 20, 1),
    (1020, [], 1),
    (1040, [0.0] * 20, 2),
    (1060, [0.3] * 27, 0),
    (1060, [0.3] * 27, 0),
    (1060, [-0.3, 0.2], 1),
    (1080, [0.1] * 20, 77),
    (1100, [4e6 + 1 / 256, 1 / 256], 2),
    (1101, [3e6 + 1 / 256, 1 / 256], 2),
    (1102, [2e6 + 1 / 256, 1 / 256], 0),
    (1103, [1e30], 2),
    (-20, [0.2] * 20, -1),
    (-21, [-0.2] * 20, -1),
]


def expected_negatives(rows):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label, *(vector or ()))
        and all(map(math.isfinite, vector))
    ]
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % 20 == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor, v)), n, label)
            for n, v, label in valid_rows
        ]
        ranked = sorted(
            (s for s in scored if abs(s[0]) < 2**63), key=lambda s: (-s[0], s[1])
        )
        for positive_score, positive_id, _ in [
            s for s in ranked if s[2] == anchor_label and s[1] != anchor_id
        ][:5]:
            negatives = [
                s
                for s in ranked
                if s[2] != anchor_label
                and 30 * positive_score <= 100 * s[0] <= 90 * positive_score
            ]
            for rank, (score, negative_id, _) in enumerate(negatives[:10], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def test_blockwise_mining_matches_all_pairs_reference(spark):
    vectors = np.random.default_rng(0).normal(0, 0.2, (400, 20))
    vectors[::3] = vectors[0]
    rows = [
        (n, vector.tolist(), n * n % 7 % 3) for n, vector in enumerate(vectors)
    ] + EDGE_CASE_VECTORS
    conflicting_columns = {
        name: lit("mine") for name in ("row_no", "pool", "score", "rank", "is_anchor")
    }
    embeddings = (
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
        .coalesce(2)
        .withColumns(conflicting_columns)
    )
    negatives_df = mine_hard_negatives(
        embeddings, col("vec_id") % 20 == 0, MiningConfig(block_components=500)
    )
    assert to_sorted_rows(negatives_df) == to_sorted_rows(expected_negatives(rows))


@pytest.mark.parametrize("seed", range(25))
def test_search_returns_top_k_rows_per_score_window(seed):
    rng = np.random.default_rng(seed)
    max_abs = rng.choice([2, 9, 200])
    dim = rng.integers(1, 40)
    k = rng.integers(1, 6)
    queries, rows = (rng.integers(-max_abs, max_abs, (n, dim)) for n in (7, 150))
    rows *= rng.integers(0, 4, (150, 1))
    query_labels = rng.integers(0, 3, 7)
    labels = rng.integers(0, 3, 150)
    ids = rng.permutation(150)
    scores = queries @ rows.T
    query_ids = np.sort(rng.integers(0, 7, 20))
    same_label = seed % 2 == 0
    low, high = np.sort(rng.choice(scores.ravel(), (2, 20)), axis=0)
    windows = ScoreWindows(query_ids, low, high, rng.random(20) < 0.3)
    join_sides = Vectors.of(1.0 * queries, query_labels, np.arange(7)), Vectors.of(
        1.0 * rows, labels, ids
    )
    actual = search_windows(join_sides[0], windows, join_sides[1], k, same_label)

    expected = []
    for window_id, query_id in enumerate(query_ids):
        mask = (low[window_id] <= scores[query_id]) & (
            scores[query_id] <= high[window_id]
        )
        mask &= (
            (labels == query_labels[query_id]) & (ids != query_id)
            if same_label
            else labels != query_labels[query_id]
        )
        top_k = sorted(zip(-scores[query_id, mask], ids[mask]))[:k]
        expected += ([window_id, vec_id, -score] for score, vec_id in top_k)
    assert sorted(hit for hits in actual for hit in hits.T.tolist()) == sorted(expected)


def test_high_threshold_shrinks_index_and_prunes_non_matches():
    matrix = np.floor(np.random.default_rng(1).normal(0, 32, (2000, 64)))
    matrix[10:20], matrix[1000:] = matrix[:10] + 1, matrix[1000:] // 8
    rows = Vectors.of(matrix, np.zeros(2000), np.arange(2000))
    queries = rows.take(np.arange(10))
    threshold = np.full(10, 40_000)
    index = InvertedIndex(rows, (threshold / queries.tails[0]).min())
    assert (
        sum(postings.size for postings in index.postings.values()) < 0.4 * matrix.size
    )
    matches = np.hstack(list(index.join(queries, threshold, np.full(10, np.inf), True)))
    assert sorted(matches[:2].T.tolist()) == [
        [query, query + 10] for query in range(10)
    ]
