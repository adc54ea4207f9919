"""Quality rules whose thresholds adapt to each language and source.

Uses only the DataFrame API. Text statistics are computed without a shuffle and aggregated into
quantile sketches per language and source. Each group's quartiles define its outlier thresholds
(Tukey fences), which are joined back to the statistics. This avoids rejecting source code for
having many symbols, or a language for having long words.

A sketch is a histogram with logarithmic bins. Sketches merge by summing counts, estimate quantiles
with a fixed relative error, and do not depend on how the rows were partitioned.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    expm1,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log1p,
    map_from_entries,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from sunledger.llm.documents import (
    WHITESPACE_PATTERN,
    DOC_KEY_COLUMNS,
    NON_WHITESPACE_PATTERN,
    doc_id_from_key,
    select_keyed_texts,
    exclude_documents,
)
from sunledger.llm.expressions import let
from sunledger.llm.skew import salted_join
from sunledger.sources.folders import materialize

WINDOW_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Each bin spans 2%, and values below the resolution share the first bin.
BIN_RATIO = 1.02
RESOLUTION = 1e-3

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two count columns, ``count`` / ``per``.

    A text fails if the ratio falls outside its group's fence by more than ``margin``. The margin
    prevents harmless deviations from being rejected in groups with very low variance.
    """

    name: str
    count: str
    per: str
    margin: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """The ratio, or null for a text with no words."""
        return try_divide(col(self.count), col(self.per))


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", margin=1.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "word_chars", margin=0.03),
    QualitySignal("capitals", "n_capitals", "word_chars", margin=0.15),
    QualitySignal("repeated_lines", "n_dup_lines", "n_lines", margin=0.35),
    QualitySignal("stutter", "n_stutters", "n_words", margin=0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the fixed base rules and the adaptive fences.

    Fences lie ``reach`` interquartile ranges beyond the quartiles. Each group's sketch is smoothed
    with a prior of ``parent_weight`` pseudo-observations from its language, and each language's
    with a prior from the corpus. This stops a few atypical texts from setting their own thresholds.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS
    reach: float = 3.0
    parent_weight: int = 20


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``outliers`` per input row.

    ``docs`` must also have ``lang`` and ``source`` columns. ``outliers`` lists the signals that are
    out of bounds. Texts that fail a base rule are excluded when computing the fences.

    A null or empty text has no words and fails. Long texts are not truncated. A null language or
    source forms its own group. Each row is evaluated individually, even if its id is null or
    duplicated. Empty input returns no rows, and extra columns are ignored.
    """
    return _apply_quality_rules(docs, rules).drop(*DOC_KEY_COLUMNS)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass :func:`assess_quality`, with all their columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return exclude_documents(
        docs, _apply_quality_rules(docs, rules).filter(~col("kept"))
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    text_stats = materialize(
        compute_text_stats(select_keyed_texts(docs, "lang", "source"))
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn("language", to_json(struct("lang")))
        .withColumn("group", to_json(struct("lang", "source")))
    )
    sketches = build_sketches(text_stats.filter(~col("base_failed")), rules.signals)
    fences = materialize(compute_fences(materialize(sketches), rules))
    group_counts = text_stats.groupBy("group").count()
    outliers = array_compact(
        array(*(when(_is_outlier(s), s.name) for s in rules.signals))
    )
    return salted_join(
        text_stats, fences, ["group"], DOC_KEY_COLUMNS, group_counts, "left"
    ).select(
        *DOC_KEY_COLUMNS,
        doc_id_from_key("doc_key").alias("doc_id"),
        *_COUNT_COLUMNS,
        "base_failed",
        (~col("base_failed") & (size(outliers) == 0)).alias("kept"),
        array_join(outliers, ",").alias("outliers"),
    )


def compute_text_stats(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with its count columns, without a shuffle."""

    def compute_word_stats(words: Column) -> Column:
        consecutive_repeats = F.filter(
            words, lambda word, idx: word == get(words, idx - 1)
        )
        return _to_long_struct(
            n_words=size(words),
            word_chars=length(concat_ws("", words)),
            n_stutters=size(consecutive_repeats),
            n_repeat_words=let(_hash_windows(words), _count_repeated_window_words),
        )

    def compute_line_stats(lines: Column) -> Column:
        return _to_long_struct(
            n_lines=size(lines), n_dup_lines=size(lines) - size(array_distinct(lines))
        )

    words = array_remove(split("text", WHITESPACE_PATTERN), "")
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return (
        texts.select("*", inline(transform(array(words), compute_word_stats)))
        .select("*", inline(transform(array(lines), compute_line_stats)))
        .withColumn("n_symbols", regexp_count("text", lit(SYMBOL_PATTERN)).cast("long"))
        .withColumn("n_capitals", regexp_count("text", lit(r"\p{Lu}")).cast("long"))
        .drop("text")
    )


def _to_long_struct(**counts: Column) -> Column:
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _hash_windows(words: Column) -> Column:
    n_windows = greatest(size(words) - (WINDOW_WORDS - 1), lit(0))
    return transform(
        F.slice(words, 1, n_windows),
        lambda word, idx: xxhash64(
            word, *(words[idx + i] for i in range(1, WINDOW_WORDS))
        ),
    )


def _count_repeated_window_words(hashes: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            return window["0"].isin(
                get(windows, idx - 1)["0"], get(windows, idx + 1)["0"]
            )

        return sort_array(F.filter(windows, is_duplicate)["1"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, idx: least(start - get(starts, idx - 1), lit(WINDOW_WORDS)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        hashes, lambda value, idx: struct(value.alias("0"), idx.alias("1"))
    )
    all_distinct = size(array_distinct(hashes)) == size(hashes)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)
    )


def build_sketches(
    text_stats: DataFrame, signals: Sequence[QualitySignal]
) -> DataFrame:
    """Count the texts (``n``) in each ``bin``, per ``language``, ``group`` and ``signal``.

    Sketches are mergeable: the union of several corpora's sketches is a sketch of the combined data.
    """
    values = create_map(*(part for s in signals for part in (lit(s.name), s.value)))
    bin_index = F.round(log1p(col("value") / RESOLUTION) / math.log(BIN_RATIO)).cast(
        "int"
    )
    return (
        text_stats.select("language", "group", explode(values).alias("signal", "value"))
        .filter(col("value").isNotNull())
        .groupBy("language", "group", "signal", bin_index.alias("bin"))
        .agg(F.count("*").alias("n"))
    )


def compute_fences(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Return a ``fences`` map per ``group``, from signal to ``low`` and ``high`` thresholds."""
    prior_quantiles = [
        (n + 0.5) / rules.parent_weight for n in range(rules.parent_weight)
    ]
    merged, keys = sketches, ["signal"]
    for child_key in ("language", "group"):
        parents = materialize(find_quantile_bins(merged, keys, prior_quantiles))
        children = sketches.select(*keys, child_key).distinct().join(parents, keys)
        keys = [*keys, child_key]
        priors = children.select(*keys, explode("bins").alias("bin"), lit(1).alias("n"))
        merged = sketches.select(priors.columns).union(priors)

    q1, q3 = (
        RESOLUTION * expm1(col("bins")[idx] * math.log(BIN_RATIO)) for idx in (0, 1)
    )
    scaled_iqr = rules.reach * (q3 - q1)
    fence = struct((q1 - scaled_iqr).alias("low"), (q3 + scaled_iqr).alias("high"))
    by_signal = map_from_entries(collect_list(struct("signal", fence)))
    return (
        find_quantile_bins(merged, keys, [0.25, 0.75])
        .groupBy("group")
        .agg(by_signal.alias("fences"))
    )


def find_quantile_bins(
    sketches: DataFrame, keys: list[str], quantiles: Sequence[float]
) -> DataFrame:
    """Merge the sketches by key and return the ``bins`` that contain the given quantiles."""
    key_window = Window.partitionBy(*keys)
    conditions = (col("up_to") >= quantile * col("total") for quantile in quantiles)
    quantile_bins = array(
        *(F.min(when(condition, col("bin"))) for condition in conditions)
    )
    return (
        sketches.groupBy(*keys, "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("up_to", F.sum("n").over(key_window.orderBy("bin")))
        .withColumn("total", F.sum("n").over(key_window))
        .groupBy(*keys)
        .agg(quantile_bins.cast("array<int>").alias("bins"))
    )


def _is_outlier(signal: QualitySignal) -> Column:
    fence = col("fences")[signal.name]
    # Ratios are noisier for short texts, so widen the margin (doubled at 25 words).
    margin = signal.margin * (1 + try_divide(lit(5), sqrt("n_words")))
    too_high = signal.value > fence["high"] + margin
    return (
        too_high | (signal.value < fence["low"] - margin)
        if signal.two_sided
        else too_high
    )
