"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

A text's score is its mean log-likelihood under a toxic model minus that under an ordinary one. If
estimated independently, the two models would differ by chance on every rare n-gram, and that noise
would dominate the few informative words. A word is therefore *distinctive* only if one class uses
it in significantly more distinct contexts; counting contexts keeps heavily duplicated texts from
appearing significant. Each class's model predicts the next distinctive word, or a single symbol for
all *common* words, and backs off to continuation counts shared by both classes:

    P(word | previous, class) = KN(symbol of word | symbol of previous, class) * P(word | symbol)

The last factor is also shared and cancels in the score. The rest is small enough to need no
pruning. Counting runs as a Spark job, and scoring is a single pass without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    posexplode,
    try_divide,
    xxhash64,
)

from sunledger.llm.documents import text
from sunledger.llm.skew import fits_broadcast, get_shuffle_partitions
from sunledger.llm.words import (
    SPLIT_ON_PUNCTUATION,
    WordBatch,
    slice_batches,
    split_words,
)
from sunledger.sources.folders import materialize, tidy

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
# One in this many training texts is held out for hyperparameter tuning.
NUM_INNER_FOLDS = 5

# Represents any common word, and also serves as the start-of-text symbol.
_COMMON_SYMBOL = 0
# Per-class count columns that exclude the held-out texts.
_TRIAL_COLUMNS = ("trial_ordinary", "trial_toxic")


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limit and hyperparameter grid for training.

    Training uses a seeded sample of ``max_examples`` labelled texts per class. A word is
    distinctive if a G-test on its context counts reaches ``min_evidence`` (p < 0.001, 0.01 and
    0.00001) and one class uses it ``min_ratio`` times as often as the other. Every combination is
    evaluated on a validation split. The lowest Brier score is selected, with ties going to the
    first combination.
    """

    max_examples: int = 10_000
    min_evidence: Sequence[float] = (10.83, 6.63, 19.51)
    min_ratio: Sequence[float] = (8, 4, 2)
    typical_words: Sequence[int] = (50, 100, 200, 400, 800)
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Both class models. Symbol 0 is any common word; distinctive ``words`` follow in hash order.

    ``KN(symbol | previous) = bigram_mass[bigram] + backoff[previous] * continuation[symbol]``,
    where the first two have one row per class, and the last mass is that of an unseen bigram.
    """

    words: pd.Index
    bigrams: pd.Index
    bigram_mass: np.ndarray
    backoff: np.ndarray
    continuation: np.ndarray
    prior_log_odds: float = 0.0
    typical_words: int = 1

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to symbols."""
        return self.words.get_indexer(hashes.view(np.int64)) + 1

    def probabilities(self, previous: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each symbol given the previous one."""
        bigram_idx = self.bigrams.get_indexer(
            previous * len(self.continuation) + symbol
        )
        return (
            self.bigram_mass[:, bigram_idx]
            + self.backoff[:, previous] * self.continuation[symbol]
        )

    def log_ratios(self, words: WordBatch) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio of toxic to ordinary."""
        symbols = self.symbols(words.hashes)
        p_ordinary, p_toxic = self.probabilities(
            _lag_within_text(words, symbols), symbols
        )
        totals = np.bincount(
            words.owners, np.log(p_toxic / p_ordinary), len(words.counts)
        )
        return totals / np.maximum(words.counts, 1)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the model using only the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Rows with a null label or id are ignored, and an id with both labels counts as toxic. Without
    labels, the two class models are identical. Raises ``ValueError`` if the distinctive words or
    their counts are too large to broadcast; use a smaller sample in that case.
    """
    with tidy():
        doc_labels = labels.select(
            "doc_id", col("toxic").cast("int").alias("toxic")
        ).dropna()
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
        )
        label_counts = dict(doc_labels.groupBy("toxic").count().collect())
        prior = math.log(
            (label_counts.get(True, 0) + 1) / (label_counts.get(False, 0) + 2)
        )
        examples = _sample_examples(docs, doc_labels, config)
        words, counts = _collect_distinctive_counts(
            materialize(count_bigrams(examples)), config
        )

        def fit_model(
            classes: tuple[str, str], min_evidence: float, min_ratio: float
        ) -> ToxicityModel:
            evidence, ratio = (
                words[f"{classes[0]}_{stat}"] for stat in ("evidence", "ratio")
            )
            distinctive = words.word[(evidence >= min_evidence) & (ratio >= min_ratio)]
            return _fit_kneser_ney(distinctive, counts, classes)

        param_grid = list(product(config.min_evidence, config.min_ratio))
        trials = [fit_model(_TRIAL_COLUMNS, *params) for params in param_grid]
        best_idx, typical_words = _select_best_trial(
            examples.where("is_aside"), trials, prior, config
        )
    model = fit_model(CLASSES, *param_grid[best_idx])
    return replace(model, prior_log_odds=prior, typical_words=typical_words)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, log_ratio, score`` for each input row.

    ``log_ratio`` is the mean per-word log-likelihood ratio of toxic to ordinary. ``score`` is the
    posterior probability that a text with that ratio and ``typical_words`` words is toxic.

    A null or empty text has ratio 0 and the prior as its score. Long texts are never truncated.
    Each row is scored on its text alone, even if its id is null or duplicated. Empty input returns
    no rows, and extra columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), text().alias("text"))
    ratios = _compute_log_ratios(texts, "doc_id long", [model]).drop("model_no")
    return ratios.withColumn(
        "score", _toxic_probability(model.prior_log_odds, model.typical_words)
    )


def count_bigrams(examples: DataFrame) -> DataFrame:
    """Count ``previous, word`` bigrams per class from ``text, toxic, is_aside`` rows."""

    def extract_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], SPLIT_ON_PUNCTUATION)
            yield pa.record_batch(
                {
                    "previous": _lag_within_text(words, words.hashes).view(np.int64),
                    "word": words.hashes.view(np.int64),
                    "is_toxic": batch["toxic"].take(words.owners),
                    "is_aside": batch["is_aside"].take(words.owners),
                }
            )

    class_filters = ~col("is_toxic"), col("is_toxic")
    filters = [*class_filters, *(cond & ~col("is_aside") for cond in class_filters)]
    return (
        examples.mapInArrow(
            extract_bigrams,
            "previous long, word long, is_toxic boolean, is_aside boolean",
        )
        .groupBy("previous", "word")
        .agg(
            *(
                count_if(cond).alias(name)
                for name, cond in zip(CLASSES + _TRIAL_COLUMNS, filters)
            )
        )
    )


def _lag_within_text(words: WordBatch, values: np.ndarray) -> np.ndarray:
    previous = np.roll(values, 1)
    previous[words.bounds[:-1][words.counts > 0]] = _COMMON_SYMBOL
    return previous


def _toxic_probability(prior_log_odds: float, typical_words: int | Column) -> Column:
    return 1 / (1 + exp(-prior_log_odds - typical_words * col("log_ratio")))


def _compute_log_ratios(
    texts: DataFrame, key_ddl: str, models: list[ToxicityModel]
) -> DataFrame:
    """Return the first column (declared by ``key_ddl``), ``model_no, log_ratio`` for each model."""
    broadcast_models = texts.sparkSession.sparkContext.broadcast(
        list(map(vars, models))
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"], SPLIT_ON_PUNCTUATION)
            for model_idx, fields in enumerate(broadcast_models.value):
                ratios = ToxicityModel(**fields).log_ratios(words)
                names = [batch.column_names[0], "model_no", "log_ratio"]
                yield pa.record_batch(
                    [batch[0], np.full(len(batch), model_idx), ratios], names
                )

    return texts.mapInArrow(
        score_batches, f"{key_ddl}, model_no long, log_ratio double"
    )


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample ``toxic, text, is_aside`` rows. Duplicate texts are assigned to the same split."""
    sample_order = [xxhash64(lit(config.seed), "doc_id"), "doc_id"]
    ordinary, toxic = (
        doc_labels.where(col("toxic") == label)
        .orderBy(*sample_order)
        .limit(config.max_examples)
        for label in (False, True)
    )
    is_holdout = xxhash64(lit(config.seed), "text") % NUM_INNER_FOLDS == 0
    return materialize(
        docs.select("doc_id", text().alias("text"))
        .join(broadcast(ordinary.union(toxic)), "doc_id")
        .repartition(get_shuffle_partitions(docs), "doc_id")
        .select("toxic", "text", is_holdout.alias("is_aside"))
    )


def _collect_distinctive_counts(
    bigrams: DataFrame, config: TrainingConfig
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Collect candidate distinctive words, and bigram counts with other words mapped to common."""
    count_cols = CLASSES + _TRIAL_COLUMNS
    contexts = (count_if(col(name) > 0).alias(name) for name in count_cols)
    contexts = materialize(bigrams.groupBy("word").agg(*contexts))
    totals = dict(
        zip(count_cols, contexts.groupBy().sum(*count_cols).fillna(0).first())
    )
    stats, is_candidate = {}, lit(False)
    for classes in (CLASSES, _TRIAL_COLUMNS):
        evidence, ratio = _g_test({name: totals[name] for name in classes})
        stats |= {f"{classes[0]}_evidence": evidence, f"{classes[0]}_ratio": ratio}
        is_candidate |= (evidence >= min(config.min_evidence)) & (
            ratio >= min(config.min_ratio)
        )
    words = _materialize_checked(
        contexts.where(is_candidate).withColumns(stats).select("word", *stats)
    )

    for join_key in ("previous", "word"):
        lookup = broadcast(
            words.select(col("word").alias(join_key), col("word").alias("symbol"))
        )
        symbol = coalesce("symbol", lit(_COMMON_SYMBOL))
        bigrams = (
            bigrams.join(lookup, join_key, "left")
            .withColumn(join_key, symbol)
            .drop("symbol")
        )
    sums = (F.sum(name).alias(name) for name in count_cols)
    counts = _materialize_checked(bigrams.groupBy("previous", "word").agg(*sums))
    return words.toArrow().to_pandas(), counts.toArrow().to_pandas()


def _materialize_checked(df: DataFrame) -> DataFrame:
    materialized = materialize(df)
    if not fits_broadcast(materialized):
        raise ValueError(
            "the classes differ in too many expressions; lower max_examples"
        )
    return materialized


def _g_test(totals: dict[str, int]) -> tuple[Column, Column]:
    """Return the G statistic and max/min rate ratio of two count columns with the given totals."""
    if not all(totals.values()):
        return lit(0.0), lit(1.0)
    rates = {name: col(name) / total for name, total in totals.items()}
    pooled_rate = sum(map(col, totals)) / sum(totals.values())
    g_statistic = sum(
        coalesce(2 * col(name) * log(try_divide(rate, pooled_rate)), lit(0))
        for name, rate in rates.items()
    )
    ratio = try_divide(greatest(*rates.values()), least(*rates.values()))
    return g_statistic, coalesce(ratio, lit(math.inf))


def _fit_kneser_ney(
    words: pd.Series, counts: pd.DataFrame, classes: tuple[str, str]
) -> ToxicityModel:
    """Fit interpolated Kneser-Ney models with ``words`` as the distinctive vocabulary."""
    words, vocab_size = pd.Index(words.sort_values()), len(words) + 1
    previous, symbol = (
        words.get_indexer(counts[name]) + 1 for name in ("previous", "word")
    )
    bigram_counts = counts[list(classes)].groupby(previous * vocab_size + symbol).sum()
    bigram_counts = bigram_counts[bigram_counts.any(axis=1)]
    previous, symbol = np.divmod(bigram_counts.index.to_numpy(np.int64), vocab_size)
    continuation = (np.bincount(symbol, minlength=vocab_size) + 1) / (
        len(bigram_counts) + vocab_size
    )

    masses, backoffs = [], []
    for class_counts in bigram_counts.to_numpy().T:
        context_totals = np.bincount(previous, class_counts, vocab_size)
        mass = np.maximum(class_counts - DISCOUNT, 0) / np.maximum(
            context_totals[previous], 1
        )
        masses.append(np.append(mass, 0))
        backoffs.append(1.0 - np.bincount(previous, mass, vocab_size))
    return ToxicityModel(
        words, bigram_counts.index, np.stack(masses), np.stack(backoffs), continuation
    )


def _select_best_trial(
    holdout: DataFrame,
    trials: list[ToxicityModel],
    prior_log_odds: float,
    config: TrainingConfig,
) -> tuple[int, int]:
    """Return the best trial's index and ``typical_words``, weighting classes by label frequency."""
    error = col("toxic").cast("int") - _toxic_probability(
        prior_log_odds, col("typical_words")
    )
    errors = (
        _compute_log_ratios(holdout, "toxic boolean", trials)
        .select(
            "*",
            posexplode(lit(list(config.typical_words))).alias("at", "typical_words"),
        )
        .groupBy("model_no", "at", "toxic")
        # Average as decimal so the result does not depend on summation order.
        .agg(avg((error * error).cast("decimal(10,9)")))
    )
    brier = np.zeros((len(trials), len(config.typical_words)))
    for trial_idx, length_idx, is_toxic, mse in errors.collect():
        brier[trial_idx, length_idx] += float(mse) * math.exp(prior_log_odds * is_toxic)
    trial_idx, length_idx = np.unravel_index(brier.argmin(), brier.shape)
    return trial_idx, config.typical_words[length_idx]
