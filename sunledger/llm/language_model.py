"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. Estimates from frequent contexts are more reliable, so the weights are bucketed by
the length and frequency of the longest observed context.

The weights are fitted by expectation-maximisation (EM) on a held-out ("deleted") split of the
training texts, which is excluded from the counts. Scoring then uses the counts of all training
texts. No n-gram is pruned, and the counts stay distributed (see :mod:`sunledger.llm.ngrams`).
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from sunledger.llm.documents import text
from sunledger.llm.ngrams import Chunk, DataSplit, count_ngrams, chunk_documents
from sunledger.llm.skew import get_shuffle_partitions

# A context's level is the bit length of its count.
NUM_LEVELS = 64
# Resolution of the log-scale histogram of held-out token estimates. Binning bounds the size of each
# bucket's histogram regardless of corpus size.
BINS_PER_DOUBLING = 8
# EM stops once no weight changes by more than this.
CONVERGENCE_TOLERANCE = 1e-6

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long"
_SCORES_SCHEMA += ", base_score double, score double"


@dataclass(frozen=True)
class InterpolationConfig:
    """The maximum n-gram order and the percentage of training texts held out to fit the weights."""

    order: int = 2
    deleted_percent: int = 10

    def __post_init__(self):
        if self.order < 1 or not 0 < self.deleted_percent < 100:
            raise ValueError(
                "the order must be 1 or more, and some but not all texts be deleted"
            )


@dataclass(frozen=True)
class ScoredTexts:
    """The result of :func:`score_texts`.

    ``weights`` maps each bucket to its fitted mixture weights: uniform first, then by ascending
    order. A bucket key is the highest order with an observed context and that context's level.
    """

    scores: DataFrame
    weights: Mapping[tuple[int, int], list[float]]


class _CorpusStats(NamedTuple):
    """Total token count and vocabulary size of the texts included in the n-gram counts."""

    n_tokens: int
    n_types: int


def score_texts(
    docs: DataFrame,
    is_training: Column,
    config: InterpolationConfig = InterpolationConfig(),
) -> ScoredTexts:
    """Train on the rows where ``is_training`` is true, then score all rows.

    ``scores`` has ``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per input row.
    Tokens are whitespace-separated, ASCII-lowercased words plus one end-of-text token. ``n_known``
    of them occur among the ``train_tokens``. ``score`` is the text's log10 probability, and
    ``base_score`` is its log10 probability under a unigram model with add-one smoothing. All
    out-of-vocabulary words are treated as a single word.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Each row
    is counted and scored separately, even if its id is null or duplicated. Duplicate texts are held
    out together. Without training texts all scores are 0. Empty input returns no rows, and extra
    columns are ignored.
    """
    order = config.order
    is_held_out = crc32(text().cast("binary")) % 100 < config.deleted_percent
    train_split = when(is_held_out, DataSplit.DELETED.value).otherwise(
        DataSplit.KEPT.value
    )
    chunks = chunk_documents(
        docs, when(is_training, train_split).otherwise(DataSplit.SCORED.value)
    )
    n_tokens = Counter(dict(chunks.groupBy("role").sum("n_tokens").collect()))
    ngram_counts = count_ngrams(chunks, order, n_tokens.total())
    n_types, n_kept_types = (
        ngram_counts.groupBy().sum("n_types", "n_kept_types").fillna(0).first()
    )

    held_out = (
        df.filter(col("role") == DataSplit.DELETED.value)
        for df in (chunks, ngram_counts)
    )
    weights = fit_interpolation_weights(
        *held_out, order, _CorpusStats(n_tokens[DataSplit.KEPT], n_kept_types)
    )
    train_stats = _CorpusStats(
        n_tokens[DataSplit.KEPT] + n_tokens[DataSplit.DELETED], n_types
    )
    score_fn = partial(_score_chunk, train_stats, _fill_missing_buckets(weights, order))
    return ScoredTexts(
        _apply_per_chunk(
            chunks, ngram_counts, "totals", order, score_fn, _SCORES_SCHEMA
        ),
        weights,
    )


def fit_interpolation_weights(
    chunks: DataFrame, ngram_counts: DataFrame, order: int, kept: _CorpusStats
) -> dict[tuple[int, int], list[float]]:
    """Aggregate held-out tokens into histograms and fit each bucket's weights in a single task."""
    group_cols = ["depth", "level", *(f"bin_{n}" for n in range(1, order + 1))]
    schema = ", ".join([*(f"{name} int" for name in group_cols), "n long"])
    fitted = (
        _apply_per_chunk(
            chunks,
            ngram_counts,
            "kept",
            order,
            partial(_count_held_out_tokens, kept, group_cols),
            schema,
        )
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"))
        .groupBy("depth", "level")
        .applyInArrow(
            _fit_mixture_weights, "depth long, level long, weights array<double>"
        )
    )
    return {(depth, level): weights for depth, level, weights in fitted.collect()}


def _apply_per_chunk(
    chunks: DataFrame,
    ngram_counts: DataFrame,
    count_col: str,
    order: int,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Cogroup each chunk with its n-gram counts and apply ``func`` to the pair."""

    def process_chunk(chunk_table: pa.Table, counts_table: pa.Table) -> pa.Table:
        chunk = Chunk(chunk_table)
        return func(chunk, chunk.counts(order, counts_table, count_col))

    inputs = chunks, ngram_counts.select("chunk_no", "shard", count_col)
    left, right = (
        df.repartition(get_shuffle_partitions(df), "chunk_no") for df in inputs
    )
    cogrouped = left.groupBy("chunk_no").cogroup(right.groupBy("chunk_no"))
    return cogrouped.applyInArrow(process_chunk, schema)


def _compute_ml_estimates(
    chunk: Chunk, counts: np.ndarray, stats: _CorpusStats
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return each token's bucket (depth, level) and its maximum-likelihood estimate per order.

    Every word has a successor, so a context's count equals the count of the same n-gram. The
    start-of-text count equals the end-of-text count.
    """
    n_texts = counts[0, -1]
    context_counts = [np.full(counts.shape[1], stats.n_tokens)]
    context_counts += (
        chunk.before(lower_order, n_texts) for lower_order in counts[:-1]
    )
    depth = sum((count > 0).astype(np.int8) for count in context_counts)
    longest_count = np.choose(np.maximum(depth - 1, 0), context_counts)
    return (
        depth,
        np.frexp(longest_count)[1],
        [n / np.maximum(total, 1) for n, total in zip(counts, context_counts)],
    )


def _count_held_out_tokens(
    kept: _CorpusStats, cell: list[str], chunk: Chunk, counts: np.ndarray
) -> pa.Table:
    """Count tokens by bucket and by the binned ratio of each estimate to the uniform estimate."""
    depth, level, estimates = _compute_ml_estimates(chunk, counts, kept)
    ratios = np.maximum(np.stack(estimates) * (kept.n_types + 1), np.finfo(float).tiny)
    bins = np.rint(BINS_PER_DOUBLING * np.log2(ratios))
    tokens = pa.table(
        [column.astype(np.int32) for column in (depth, level, *bins)], cell
    )
    histogram = tokens.group_by(cell, use_threads=False).aggregate([([], "count_all")])
    return histogram.rename_columns({"count_all": "n"})


def _fit_mixture_weights(tally: pa.Table) -> pa.Table:
    """Fit one bucket's weights by EM. A pseudocount of 1 per component prevents zero weights."""
    sorted_tally = tally.sort_by([(name, "ascending") for name in tally.column_names])
    depths, levels, *bins, n = (column.to_numpy() for column in sorted_tally.columns)
    depth = int(depths[0])
    likelihoods = np.exp2(
        np.stack([np.zeros(len(n)), *bins[:depth]]) / BINS_PER_DOUBLING
    )
    weights = np.full(depth + 1, 1 / (depth + 1))
    prev_weights = 0
    while np.abs(weights - prev_weights).max() > CONVERGENCE_TOLERANCE:
        expected_counts = weights * (likelihoods @ (n / (weights @ likelihoods))) + 1
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
    return pa.table({"depth": [depth], "level": [int(levels[0])], "weights": [weights]})


def _fill_missing_buckets(
    fitted_weights: Mapping[tuple[int, int], list[float]], order: int
) -> np.ndarray:
    """Return a dense weight array indexed by component, depth and level.

    A bucket with no held-out tokens falls back to the nearest fitted level at the same depth, or
    to equal weights if there is none.
    """
    table = np.zeros((order + 1, order + 1, NUM_LEVELS))
    for depth, level in np.ndindex(order + 1, NUM_LEVELS):
        fitted_levels = sorted(
            fitted_level
            for fitted_depth, fitted_level in fitted_weights
            if fitted_depth == depth
        )
        nearest = min(
            fitted_levels,
            key=lambda fitted_level: abs(fitted_level - level),
            default=None,
        )
        table[: depth + 1, depth, level] = fitted_weights.get(
            (depth, nearest), 1 / (depth + 1)
        )
    return table


def _score_chunk(
    training: _CorpusStats, weights: np.ndarray, chunk: Chunk, counts: np.ndarray
) -> pa.Table:
    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, chunk.bounds[:-1])

    depth, level, estimates = _compute_ml_estimates(chunk, counts, training)
    components = zip(weights, [1 / (training.n_types + 1), *estimates])
    probs = sum(weight[depth, level] * estimate for weight, estimate in components)
    add_one_probs = (counts[0] + 1) / (training.n_tokens + training.n_types + 1)
    return pa.table(
        {
            "doc_id": chunk.doc_ids,
            "n_tokens": np.diff(chunk.bounds),
            "n_known": sum_per_text(counts[0] > 0),
            "train_tokens": np.full(len(chunk.doc_ids), training.n_tokens),
            "base_score": sum_per_text(np.log10(add_one_probs)),
            "score": sum_per_text(np.log10(probs)),
        }
    )
