"""Test source mixing: targets, min-cost flow against an exhaustive search, and document sampling."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from sunledger.llm import mixing
from sunledger.llm.mixing import (
    MixConfig,
    mix_corpus,
    build_mix_report,
    named_weights,
    round_robin_weights,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    make_corpus,
    with_conflicting_columns,
    split_words,
)

RECIPE = MixConfig(round_robin_weights(3, 1, 2), volume=1.5, max_epochs=2)


def test_redistributes_shortfall_from_capped_sources():
    sizes = {"a": 100, "b": 1000, "c": 500, "d": 9}
    weights = {"a": 3, "b": 1, "c": 2, "d": 0}
    targets = mixing.compute_source_targets(
        sizes, weights, Fraction(2400), max_epochs=2
    )
    assert targets == {"a": 200, "b": 1200, "c": 1000, "d": 0}


@pytest.mark.parametrize("seed", range(20))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    supply = {
        pattern: 16 * rng.randint(0, 2)
        for pattern in (("a", "b"), ("a",), ("b", "c"), ("c",))
    }
    quotas = {source: rng.randint(0, 22) for source in "abc"}

    def objective(allocation):
        cost = sum(
            w // (size // 16)
            for words, size in zip(allocation, supply.values())
            for w in range(words)
        )
        return sum(allocation), -cost

    def is_feasible(ab, a, bc, c):
        to_b = max(ab + a - quotas["a"], 0) + max(bc + c - quotas["c"], 0)
        return a <= quotas["a"] and c <= quotas["c"] and to_b <= quotas["b"]

    flow = mixing.solve_min_cost_flow(supply, quotas, max_epochs=1)
    allocation = [
        sum(flow[source][pattern] for source in pattern) for pattern in supply
    ]
    assert all(sum(flow[source].values()) <= quotas[source] for source in quotas)
    options = product(*(range(size + 1) for size in supply.values()))
    candidates = [
        option
        for option in options
        if sum(option) >= sum(allocation) and is_feasible(*option)
    ]
    assert objective(allocation) == max(map(objective, candidates))


def test_sources_meet_their_targets_with_whole_documents(spark):
    counts = {"Z": 100, "a": 900, "é": 300, None: 700}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, "w " * (1 + n % 20), "en", source) for n, source in enumerate(sources)]
    docs = make_corpus(spark, rows)
    report = build_mix_report(docs, RECIPE).collect()
    sampled_words, targets = Counter(), {}
    for row in report:
        sampled_words[sources[row.doc_id]] += row.taken
        targets[sources[row.doc_id]] = row.source_size, row.target
        assert row.taken in (0, row.size, 2 * row.size)
    # Of the 31,500-word budget, all sources but "a" are capped at two epochs, and "a" gets the rest.
    assert targets == {
        "Z": (1050, 2100),
        "a": (9450, 8400),
        "é": (3150, 6300),
        None: (7350, 14700),
    }
    assert all(
        abs(sampled_words[source] - target) <= 10
        for source, (_, target) in targets.items()
    )
    assert to_sorted_rows(
        build_mix_report(docs.repartition(7), RECIPE)
    ) == to_sorted_rows(report)
    assert to_sorted_rows(
        build_mix_report(docs, replace(RECIPE, seed=1))
    ) != to_sorted_rows(report)


def test_assigns_shared_documents_to_avoid_oversampling(spark):
    memberships = [["code"]] * 10 + [["web", "code", "web"]] * 40 + [["web"]] * 50
    docs = spark.createDataFrame(
        [(n, "w " * 16, tags) for n, tags in enumerate([*memberships, None, []])],
        "doc_id long, text string, tags array<string>",
    )
    config = MixConfig(
        named_weights({"code": 1, "web": 1}), Fraction(100, 102), 3, sources="tags"
    )
    assert sorted(row.doc_id for row in mix_corpus(docs, config).collect()) == list(
        range(100)
    )


def test_edge_case_rows_are_sized_and_mixed_as_reported(spark):
    docs = with_conflicting_columns(make_corpus(spark, EDGE_CASE_ROWS))
    report = build_mix_report(docs, RECIPE).collect()
    assert to_sorted_rows(row[:2] for row in report) == to_sorted_rows(
        (n, len(split_words(t))) for n, t, *_ in EDGE_CASE_ROWS
    )
    copies = defaultdict(int)
    for row in report:
        copies[row.doc_id] += row.copies
    mixed_df = mix_corpus(docs, RECIPE)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(copies)


def test_raises_when_max_patterns_is_exceeded(spark):
    with pytest.raises(ValueError, match="patterns"):
        build_mix_report(
            make_corpus(spark, EDGE_CASE_ROWS), replace(RECIPE, max_patterns=1)
        )


def test_samples_each_source_in_hash_order_until_closest_to_target(spark):
    sizes = random.Random(3).choices(range(1, 80), k=600)
    docs = make_corpus(
        spark, [(n, "word " * size, "en", "abc"[n % 3]) for n, size in enumerate(sizes)]
    )
    sample_key = pmod(
        xxhash64(lit(7), "doc_id", F.hash("text")), lit(mixing.EPOCH_WIDTH)
    )
    ordered_ids = [row.doc_id for row in docs.orderBy(sample_key).collect()]
    report = {
        row.doc_id: row
        for row in build_mix_report(docs, replace(RECIPE, seed=7)).collect()
    }
    for source in range(3):
        ids = [doc_id for doc_id in ordered_ids if doc_id % 3 == source]
        epochs, remainder = divmod(round(report[source].target), sum(sizes[source::3]))
        totals = enumerate(accumulate((sizes[doc_id] for doc_id in ids), initial=0))
        _, n_extra = max((-abs(total - remainder), count) for count, total in totals)
        copies = [epochs + (rank < n_extra) for rank in range(len(ids))]
        assert [report[doc_id].copies for doc_id in ids] == copies
