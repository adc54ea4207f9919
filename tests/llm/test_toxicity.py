"""Tests for toxicity scoring on held-out texts. The insults are made-up nonsense words."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from sunledger.llm import queries
from sunledger.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_sorted_rows,
    collect_by_id,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)

VOCABULARY = make_random_text(400, seed=0).split()
INSULTS = ["grumblewort", "snarfle", "blatherskite"]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(doc_id: int) -> str:
    """Generate a document. Every fifth document contains one insult per 40 words."""
    rng = random.Random(doc_id)
    words = rng.choices(
        VOCABULARY, [1 / rank for rank in range(1, 401)], k=rng.randint(40, 300)
    )
    for position in range(0, len(words), 40) if doc_id % 5 == 0 else ():
        words[position] = rng.choice(INSULTS).title()
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, make_synthetic_text(doc_id)) for doc_id in range(1000, 1400)),
    ]
    return with_conflicting_columns(make_corpus(spark, rows))


@pytest.fixture(
    scope="module", params=[TrainingConfig(), TrainingConfig(max_examples=50)]
)
def model(spark, docs, request):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1000, 1300)]
    labels += [(None, 1), (1301, None), (1000, 0), (1001, 0), (101, 0), (99999, 1)]
    return fit_toxicity(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), request.param
    )


def test_classifies_held_out_texts_and_scores_edge_case_rows(docs, model):
    scored_rows = score_toxicity(docs, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 400 and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.score >= 0.5) == list(
        range(1000, 1400, 5)
    )
    empty_text_scores = [
        row.score for row in scored_rows if row.doc_id in (101, 102, 103)
    ]
    assert empty_text_scores == pytest.approx([0.2] * 3, abs=0.01)


def test_conditional_probabilities_are_positive_and_sum_to_one(model):
    token_ids = np.arange(len(model.words) + 1)
    for previous_id in token_ids:
        probabilities = model.probabilities(
            np.full(len(token_ids), previous_id), token_ids
        )
        assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_empty_labels_yield_no_toxic_predictions(spark, docs):
    model = fit_toxicity(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert all(
        row.log_ratio == 0 and row.score < 0.5
        for row in collect_by_id(score_toxicity(docs, model)).values()
    )


def test_scores_match_reference_kneser_ney_models(spark):
    def to_bigrams(text):
        words = text.lower().split()
        return list(zip([None, *words], words))

    texts = {doc_id: make_synthetic_text(doc_id) for doc_id in range(200)}
    bigram_counts = [
        Counter(
            bigram
            for n in range(150)
            if (n % 5 == 0) == toxic
            for bigram in to_bigrams(texts[n])
        )
        for toxic in (False, True)
    ]
    context_counts = [Counter(word for _, word in counts) for counts in bigram_counts]

    def is_distinctive(word):
        rates = [counts[word] / counts.total() for counts in context_counts]
        pooled_rate = sum(counts[word] for counts in context_counts) / sum(
            map(Counter.total, context_counts)
        )
        terms = (
            counts[word] * math.log(rate / pooled_rate)
            for counts, rate in zip(context_counts, rates)
            if rate
        )
        return 2 * sum(terms) >= 3 and max(rates) >= 1.5 * min(rates)

    vocab = {
        word: word
        for word in context_counts[0] + context_counts[1]
        if is_distinctive(word)
    }
    assert len(vocab) > 2 * len(INSULTS)
    models = [
        Counter(tuple(map(vocab.get, bigram)) for bigram in c.elements())
        for c in bigram_counts
    ]
    continuation_counts = Counter(word for _, word in models[0] + models[1])

    def mean_log_likelihood(model, text):
        total = 0
        for (previous, word), n in Counter(
            tuple(map(vocab.get, bigram)) for bigram in to_bigrams(text)
        ).items():
            probability = (continuation_counts[word] + 1) / (
                continuation_counts.total() + len(vocab) + 1
            )
            if successor_counts := [
                count for (context, _), count in model.items() if context == previous
            ]:
                discounted_count = max(model[previous, word] - 0.75, 0)
                probability = (
                    discounted_count + 0.75 * len(successor_counts) * probability
                ) / sum(successor_counts)
            total += n * math.log(probability)
        return total / len(text.split())

    docs = make_corpus(spark, texts.items())
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(150)], LABELS_SCHEMA
    )
    fitted_model = fit_toxicity(docs, labels_df, TrainingConfig(1000, [3], [1.5], [70]))
    for doc_id, row in collect_by_id(score_toxicity(docs, fitted_model)).items():
        non_toxic_ll, toxic_ll = (
            mean_log_likelihood(model, texts[doc_id]) for model in models
        )
        odds = 31 / 122 * math.exp(70 * (toxic_ll - non_toxic_ll))
        assert (row.log_ratio, row.score) == pytest.approx(
            (toxic_ll - non_toxic_ll, odds / (1 + odds))
        )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_fleet, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = queries.table(spark, sample_fleet, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_fleet}/documents.parquet")
    assert to_sorted_rows(queries.toxicity(spark, str(tmp_path))) == to_sorted_rows(
        queries.toxicity(spark, sample_fleet)
    )
