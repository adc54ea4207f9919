"""Test near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sunledger.llm import near_dedup
from sunledger.llm.components import find_connected_components
from sunledger.llm.minhash import MultiIndex, build_shingle_sets
from sunledger.llm.near_dedup import SimilarityConfig, find_near_duplicates
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_corpus,
    replace_random_words,
    lower_ascii,
    make_random_text,
    with_conflicting_columns,
    split_words,
)


def shingles(text, width):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_near_dedup(rows, width):
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text, *_ in rows]
    parents = {doc_id: doc_id for doc_id, _ in shingle_sets}

    def find_root(doc_id):
        return doc_id if parents[doc_id] == doc_id else find_root(parents[doc_id])

    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2):
        n_common = len(left_set & right_set)
        if 100 * n_common >= 80 * (len(left_set) + len(right_set) - n_common):
            low, high = sorted([find_root(left_id), find_root(right_id)])
            parents[high] = low
    return [
        (doc_id, len(shingle_set), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def make_near_duplicate_rows():
    ids = random.Random(1).sample(range(1000, 9000), 400)
    texts = [
        replace_random_words(make_random_text(120, 20), i % 14, i) for i in range(250)
    ]
    texts.append(make_random_text(100, 21))
    for step in range(40):
        texts.append(replace_random_words(texts[-1], 2, 700 + step))
    base = make_random_text(11, 22).split()
    texts += [" ".join(base), " ".join(base[:9]), " ".join(base[3:])]
    texts += [
        "Word",
        "word\n",
        "WORD word",
        "É",
        "é",
        replace_random_words(LONG_TEXT, 50, 1),
        make_random_text(80, seed=5),
    ]
    return [*EDGE_CASE_ROWS, *zip(ids, texts)]


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(2, block_nodes=16), SimilarityConfig(5)],
    ids=["pairs", "five"],
)
def test_components_match_all_pairs_reference(spark, likeness):
    rows = make_near_duplicate_rows()
    result_df = find_near_duplicates(
        with_conflicting_columns(make_corpus(spark, rows)), likeness
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(
        expected_near_dedup(rows, likeness.shingle_words)
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(4, 8, 2), MultiIndex(6, 3, 0)]
)
def test_signatures_within_radius_always_share_a_probe(index):
    rng = np.random.default_rng(0)
    original = rng.integers(0, 256, index.slots, np.uint8)
    for _ in range(200):
        # Worst case for `within`: every chunk but one exceeds the per-chunk error limit by one.
        error_mask = np.zeros((index.chunks, index.chunk_slots), np.uint8)
        error_mask[:, : index.chunk_errors + 1] = 1
        beyond = original ^ rng.permuted(error_mask, axis=1).ravel()
        within = beyond.copy()
        within[rng.choice(np.flatnonzero(beyond != original))] ^= 1
        assert (within != original).sum() == index.radius
        signatures = np.stack([original, within, beyond])
        original_probes, *variant_probes = map(set, index.probes(signatures))
        assert [bool(original_probes & probes) for probes in variant_probes] == [
            True,
            False,
        ]
        assert index.meet(signatures)[0].tolist() == [True, True, False]


def test_sets_at_jaccard_threshold_are_candidate_pairs():
    index, agreement = MultiIndex(), []
    for seed in range(300):
        words = [f"w{seed}x{i}" for i in range(100)]
        shingle_sets = build_shingle_sets(
            pa.array([" ".join(words[:90]), " ".join(words[10:])]), 1
        )
        signatures = index.signatures(shingle_sets)
        assert shingle_sets.intersections()[0, 1] == 80 and index.meet(signatures)[0, 1]
        agreement.append((signatures[0] == signatures[1]).mean())
    assert np.mean(agreement) == pytest.approx(0.8, abs=0.01)
    assert np.std(agreement) < 1.15 * (0.8 * 0.2 / index.slots) ** 0.5


def test_path_and_star_components_are_labeled_with_smallest_node(spark):
    path = random.Random(2).sample(range(40), 40)
    pairs = [*zip(path, path[1:]), *((5000, leaf) for leaf in range(1000, 1300))]
    edges = spark.createDataFrame(
        [(max(p), min(p)) for p in pairs], "node long, root long"
    )
    roots = {node: 0 for node in range(1, 40)} | {
        node: 1000 for node in (*range(1001, 1300), 5000)
    }
    assert to_sorted_rows(find_connected_components(edges)) == to_sorted_rows(
        roots.items()
    )


def test_templated_texts_scale_linearly_without_missing_duplicates(spark, monkeypatch):
    def make_templated_rows(seed, n_texts):
        """Build texts of 80 shared and 20 unique words, a near duplicate of every tenth, and two with 9 unique words."""
        template = make_random_text(80, seed)
        ids = range(seed * 10_000, seed * 10_000 + n_texts)
        texts = {doc_id: f"{template} {make_random_text(20, doc_id)}" for doc_id in ids}
        texts |= {
            doc_id + 5000: replace_random_words(texts[doc_id], 4, doc_id)
            for doc_id in ids[::10]
        }
        return [
            *texts.items(),
            *((-n, f"{template} {make_random_text(9, -n - 7000)}") for n in ids[:2]),
        ]

    def spanning_links_spy(tile, likeness):
        for seed, accumulator in row_counts.items():
            accumulator.add(
                int((abs(tile["label"].to_numpy()) // 10_000 == seed).sum())
            )
        return original_spanning_links(tile, likeness)

    original_spanning_links = near_dedup._spanning_links
    row_counts = {seed: spark.sparkContext.accumulator(0) for seed in (1, 2)}
    monkeypatch.setattr(near_dedup, "_spanning_links", spanning_links_spy)
    rows = make_templated_rows(1, 300) + make_templated_rows(2, 900)
    result_df = find_near_duplicates(
        make_corpus(spark, rows), SimilarityConfig(2, block_nodes=16)
    )
    assert to_sorted_rows(result_df) == to_sorted_rows(expected_near_dedup(rows, 2))
    # Comparing all block pairs would replicate each text of the larger template about 60 times.
    assert 300 < row_counts[1].value < 6 * 300 and 900 < row_counts[2].value < 6 * 900
