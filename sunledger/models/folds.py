"""Cross-fitting: score each row with a linear model trained without that row's site.

The cross-product sums of a linear model's terms are sufficient statistics. They are aggregated per
fold in a single pass, and each fold's model is solved from the sums of the other folds, so
additional folds require no extra passes over the data.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from sunledger.functions.arrays import literal_matrix

NUM_FOLDS = 256


def assign_fold(site_id: Column) -> Column:
    """Hash the site ID to a fold so that all rows of a site share the same fold."""
    return pmod(xxhash64(site_id), lit(NUM_FOLDS)).cast("int")


def cross_fitted_score(
    df: DataFrame,
    features: Sequence[str],
    fit: Callable[[np.ndarray], np.ndarray | None],
    stratum: Column | None = None,
    weight_strata: Callable[
        [np.ndarray, np.ndarray], np.ndarray
    ] = lambda strata, _: np.ones(len(strata)),
) -> Column:
    """Return each row's linear score from a model trained on the other folds' labelled rows.

    ``df`` must have ``fold``, ``weight``, a nullable ``label`` and the feature columns. ``fit``
    receives the matrix of weighted mean cross-products of ``(1, *features, label)`` and returns the
    coefficients of ``(1, *features)``. The score is null if it returns ``None`` or there are no
    training rows.

    ``stratum`` optionally assigns rows to a small number of integer strata. ``weight_strata``
    receives the sorted strata and their total weights in the training folds, and returns a
    multiplier for each. This allows downweighting outliers without leakage from the scored fold.
    """
    terms = ["1", *features, "label"]
    products_sql = ", ".join(f"sum(weight * {a} * {b})" for a in terms for b in terms)
    labelled = df.filter(col("label").isNotNull())
    labelled = labelled.withColumn("stratum", lit(0) if stratum is None else stratum)
    fold_stats = (
        labelled.groupBy("fold", "stratum")
        .agg(expr(f"array({products_sql})"))
        .collect()
    )
    strata = np.unique([row.stratum for row in fold_stats])
    sums = np.zeros((NUM_FOLDS, len(strata), len(terms), len(terms)))
    for fold, stratum_id, values in fold_stats:
        sums[fold, strata.searchsorted(stratum_id)].flat = values

    models = []
    for fold in range(NUM_FOLDS):
        train_sums = np.delete(sums, fold, axis=0).sum(axis=0)
        model = None
        if train_sums[:, 0, 0].any():
            weighted_sums = np.tensordot(
                weight_strata(strata, train_sums[:, 0, 0]), train_sums, 1
            )
            model = fit(weighted_sums / weighted_sums[0, 0])
        models.append(None if model is None else model.tolist())
    coefficients = literal_matrix(models)[col("fold")]
    return sum(
        coefficients[index] * expr(term) for index, term in enumerate(terms[:-1])
    )
