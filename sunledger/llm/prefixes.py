"""Exact prefix filtering on rare shingles, to find candidate pairs among templated texts.

Sort all shingles by ascending frequency. The first shingle that two similar sets have in common is
followed, in both, by all their other shared shingles. It therefore lies in a short prefix of each,
and in an even shorter prefix of the smaller set (Xiao et al., 2008). Template shingles are
frequent, so they fall outside these prefixes unless the texts really are similar.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, count, desc, row_number, xxhash64

from sunledger.llm.minhash import build_shingle_sets
from sunledger.llm.skew import salted_join
from sunledger.llm.words import slice_batches
from sunledger.sources.folders import materialize


def find_shared_prefixes(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Given ``node, text``, return ``probe, node, leads`` for shingles shared between prefixes.

    ``leads`` marks shingles in the shorter (indexing) prefix. Any two texts with a Jaccard
    similarity of at least ``threshold`` share a probe where ``leads`` is true for at least one.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            row_indices = np.repeat(np.arange(len(batch)), shingle_sets.sizes)
            columns = {
                name: batch[name].take(row_indices) for name in ("node", "text_hash")
            }
            yield pa.record_batch(
                {
                    **columns,
                    "size": shingle_sets.sizes[row_indices],
                    "probe": shingle_sets.hashes.view(np.int64),
                }
            )

    hashed_texts = texts.select("node", xxhash64("text").alias("text_hash"), "text")
    shingles = hashed_texts.mapInArrow(
        explode_shingles, "node long, text_hash long, size long, probe long"
    )
    shared_counts = materialize(
        shingles.groupBy("probe").count().filter(col("count") > 1)
    )
    suffix_length = row_number().over(
        Window.partitionBy("node", "text_hash").orderBy(desc("count"), "probe")
    )
    numerator, denominator = threshold.as_integer_ratio()
    in_index_prefix = col("n_left") * (numerator + denominator) >= 2 * numerator * col(
        "size"
    )
    prefixes = materialize(
        salted_join(shingles, shared_counts, ["probe"], ["node"], shared_counts)
        .withColumn("n_left", suffix_length.cast("long"))
        .filter(col("n_left") * denominator >= numerator * col("size"))
        .select("probe", "node", in_index_prefix.alias("leads"))
    )
    probe_stats = prefixes.groupBy("probe").agg(
        count("*").alias("n"), bool_or("leads").alias("is_led")
    )
    candidate_probes = materialize(
        probe_stats.filter(col("is_led") & (col("n") > 1)).drop("is_led")
    )
    return salted_join(
        prefixes,
        candidate_probes.select("probe"),
        ["probe"],
        ["node"],
        candidate_probes,
    )
