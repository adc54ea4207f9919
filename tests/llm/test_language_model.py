"""Test language model scores against a dictionary-based n-gram model. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from sunledger.llm import ngrams, queries, varints
from sunledger.llm.language_model import InterpolationConfig, score_texts
from sunledger.llm.words import offsets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    make_corpus,
    lower_ascii,
    with_conflicting_columns,
    split_words,
)

START, END = "start of text", "end of text"


def make_markov_text(seed: int) -> str:
    """Generate a text in which each word is usually determined by the previous word."""
    rng, words = random.Random(seed), [0]
    for _ in range(rng.randint(5, 60)):
        words.append(
            (7 * words[-1] + 3) % 50 if rng.random() < 0.6 else int(1 / rng.random())
        )
    return " ".join(rng.choice("wW") + str(word) for word in words)


ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, make_markov_text(doc_id)) for doc_id in range(1000, 1400)),
]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            gram
            for text in texts
            for token_grams in self.grams(text)
            for gram in token_grams
        )
        self.contexts = Counter()
        for gram, count in self.counts.items():
            self.contexts[gram[:-1]] += count
        self.n_types = sum(len(gram) == 1 for gram in self.counts)

    def grams(self, text):
        tokens = (*[START] * self.order, *split_words(lower_ascii(text)), END)
        ends = range(self.order + 1, len(tokens) + 1)
        return [
            [tokens[end - n : end] for n in range(1, self.order + 1)] for end in ends
        ]

    def bucket_and_estimates(self, grams):
        seen = [gram for gram in grams if self.contexts[gram[:-1]]]
        estimates = [self.counts[gram] / self.contexts[gram[:-1]] for gram in seen]
        level = self.contexts[seen[-1][:-1]].bit_length()
        return (len(seen), level), [1 / (self.n_types + 1), *estimates]


def fit_reference_em(estimates: np.ndarray) -> np.ndarray:
    weights = np.ones(estimates.shape[1])
    for _ in range(2000):
        weighted = weights * estimates
        weights = (weighted / weighted.sum(axis=1, keepdims=True)).sum(axis=0) + 1
    return weights / weights.sum()


@pytest.mark.parametrize("order", [2, 3])
def test_weights_and_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(ngrams, "CHUNK_TOKENS", 500)
    monkeypatch.setattr("sunledger.llm.words.SLICE_BYTES", 1000)
    docs = with_conflicting_columns(make_corpus(spark, ROWS)).withColumn(
        "role", lit("mine")
    )
    scored = score_texts(
        docs, col("doc_id") % 4 != 0, InterpolationConfig(order, deleted_percent=30)
    )
    training = [text or "" for doc_id, text, *_ in ROWS if doc_id and doc_id % 4]
    deleted = [text for text in training if zlib.crc32(text.encode()) % 100 < 30]

    retained_model = ReferenceModel([t for t in training if t not in deleted], order)
    events = defaultdict(list)
    for grams in (grams for text in deleted for grams in retained_model.grams(text)):
        bucket, estimates = retained_model.bucket_and_estimates(grams)
        events[bucket].append(estimates)
    assert scored.weights.keys() == events.keys()
    for bucket, estimates in events.items():
        exact = np.array(estimates) * (retained_model.n_types + 1)
        learned = scored.weights[bucket]
        binned = np.exp2(np.rint(8 * np.log2(exact + 1e-300)) / 8)
        assert learned == pytest.approx(fit_reference_em(binned).tolist(), abs=1e-3)
        assert (
            np.log(exact @ learned / (exact @ fit_reference_em(exact))).mean() > -0.002
        )

    model = ReferenceModel(training, order)
    n_training = model.contexts[()]

    def log_probability(grams):
        (depth, level), estimates = model.bucket_and_estimates(grams)
        _, nearest = min(
            (abs(bucket_level - level), bucket_level)
            for bucket_depth, bucket_level in scored.weights
            if bucket_depth == depth
        )
        return math.log10(
            sum(w * p for w, p in zip(scored.weights[depth, nearest], estimates))
        )

    def expected_row(doc_id, text, *_):
        grams = model.grams(text)
        counts = [model.counts[word] for word, *_ in grams]
        base_score = sum(
            math.log10((n + 1) / (n_training + model.n_types + 1)) for n in counts
        )
        n_known = sum(map(bool, counts))
        return (
            doc_id or 0,
            len(grams),
            n_known,
            n_training,
            base_score,
            sum(map(log_probability, grams)),
        )

    actual = sorted(map(tuple, scored.scores.fillna(0, ["doc_id"]).collect()))
    assert np.allclose(
        actual, sorted(expected_row(*row) for row in ROWS), rtol=1e-10, atol=0
    )


def test_held_out_texts_score_above_unigram_and_shuffled_baselines(spark):
    held_out = [(doc_id, make_markov_text(doc_id)) for doc_id in range(1, 21)]
    shuffled = [(-doc_id, " ".join(sorted(text.split()))) for doc_id, text in held_out]
    docs = make_corpus(spark, [*ROWS[len(EDGE_CASE_ROWS) :], *held_out, *shuffled])
    rows = collect_by_id(score_texts(docs, col("doc_id") >= 1000).scores)
    assert all(
        rows[n].score > max(rows[n].base_score, rows[-n].score) for n, _ in held_out
    )


def test_lm_scores_query_trains_on_all_but_held_out_texts(spark, sample_fleet):
    texts = dict(queries.table(spark, sample_fleet).select("doc_id", "text").collect())
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    model = ReferenceModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out], order=1
    )
    n_training = model.contexts[()]
    rows = collect_by_id(queries.lm_scores(spark, sample_fleet))
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        counts = [model.counts[word] for (word,) in model.grams(texts[doc_id])]
        assert row[1:5] == (
            doc_id in held_out,
            len(counts),
            sum(map(bool, counts)),
            n_training,
        )
        base_score = sum(
            math.log10((n + 1) / (n_training + model.n_types + 1)) for n in counts
        )
        assert row.base_score == pytest.approx(base_score)
    assert sum(rows[doc_id].score - rows[doc_id].base_score for doc_id in held_out) > 0


def test_all_words_are_out_of_vocabulary_without_training_data(spark):
    scored = score_texts(make_corpus(spark, [(1, "two words"), (2, None)]), lit(False))
    assert sorted(map(tuple, scored.scores.collect())) == [
        (1, 3, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=6),
        max_size=5,
    )
)
def test_varint_packing_round_trips(lists):
    sorted_lists = [sorted(values) for values in lists if values]
    for pack, unpack, input_lists in (
        (varints.pack_lists, varints.unpack_lists, lists),
        (varints.pack_sorted, varints.unpack_sorted, sorted_lists),
    ):
        values = np.array(sum(input_lists, []), np.uint64)
        bounds = offsets(list(map(len, input_lists)))
        unpacked = unpack(pack(values, bounds))
        assert [part.tolist() for part in unpacked] == [
            values.tolist(),
            bounds.tolist(),
        ]
