"""Hard negative mining for contrastive training: rows of other labels that score close to positives.

Positives and negatives are both top-k searches within a score window, computed exactly by
:mod:`sunledger.llm.threshold_join`. Anchors are partitioned into blocks and rows into shards of
bounded size, regardless of label or vector skew, and each task joins one block with one shard.

Shards are searched in rounds that grow eightfold. The results of each round set the threshold for
the next, so nearly all shards are searched once, under a tight threshold, and return very few rows.
"""

import math
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from sunledger.llm.skew import get_shuffle_partitions
from sunledger.llm.threshold_join import Vectors, ScoreWindows, search_windows
from sunledger.sources.folders import materialize

WAVE_GROWTH_FACTOR = 8
# Labels are hashed into this many pools, and the search for positives covers only the anchor's pool.
NUM_LABEL_POOLS = 64
# Components of at least this magnitude are treated as infinite, since norms would overflow.
MAX_MAGNITUDE = 1e100

_TILE_KEYS = ["pool", "block", "shard"]
_WINDOW_KEYS = ["anchor_no", "window_no"]
_HITS_SCHEMA = "anchor_no long, window_no int, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives and negatives to mine, and the score window for negatives.

    ``window_percent`` is relative to the positive's score. Vector components are quantized by
    multiplying by ``scale`` and rounding down. A block or shard holds about ``block_components``
    components, which does not affect the result.
    """

    positives: int = 5
    negatives: int = 10
    window_percent: tuple[int, int] = (30, 90)
    scale: int = 256
    block_components: int = 1 << 21

    def __post_init__(self):
        if not 0 <= self.window_percent[0] <= self.window_percent[1] <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``embeddings`` has ``vec_id, embedding, label``. A score is the integer inner product with the
    anchor. Rows are ranked by descending score, with ties broken by the smaller id. An anchor's
    positives are the top rows with the same label and a different id. Each positive's negatives are
    the top rows of other labels within its score window, so a positive scoring below 0 has none.

    Rows with a null id, label, vector or component, or a non-finite component, are excluded. Shorter
    and empty vectors are zero-padded. Duplicate rows and rows that share an id are not deduplicated.
    Pairs whose score overflows 64 bits are skipped. Empty input returns no rows, and extra columns
    are ignored.
    """
    is_finite = forall("embedding", lambda component: F.abs(component) < MAX_MAGNITUDE)
    is_valid = col("vec_id").isNotNull() & col("label").isNotNull() & is_finite
    rows = materialize(
        embeddings.filter(is_valid).select(
            monotonically_increasing_id().alias("row_no"),
            col("vec_id").cast("long"),
            xxhash64("label").alias("label"),
            "embedding",
            is_anchor.alias("is_anchor"),
        )
    )
    anchors = rows.filter("is_anchor").selectExpr(
        "row_no AS anchor_no", "vec_id AS anchor_id"
    )
    full_range = {"window_no": lit(0), "low": lit(-(2**63)), "high": lit(2**63 - 1)}
    unbounded_windows = anchors.select("anchor_no").withColumns(full_range)
    positives = top_k_per_window(
        rows, unbounded_windows, config.positives, True, config
    ).selectExpr(
        "anchor_no",
        "rank AS window_no",
        "vec_id AS positive_id",
        "score AS positive_score",
    )

    decimal_score = col("positive_score").cast("decimal(20,0)")
    low, high = (
        decimal_score * lit(Decimal(percent) / 100) for percent in config.window_percent
    )
    windows = positives.select(
        *_WINDOW_KEYS,
        ceil(low).cast("long").alias("low"),
        floor(high).cast("long").alias("high")
    )
    negatives = top_k_per_window(
        rows, windows.filter("low <= high"), config.negatives, False, config
    )
    return negatives.join(positives.join(anchors, "anchor_no"), _WINDOW_KEYS).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def top_k_per_window(
    rows: DataFrame,
    windows: DataFrame,
    size: int,
    same_label: bool,
    config: MiningConfig,
) -> DataFrame:
    """Return the top ``size`` rows, ranked, in each window ``anchor_no, window_no, low, high``."""
    n_pools = NUM_LABEL_POOLS if same_label else 1
    rows = rows.withColumn("pool", pmod("label", lit(n_pools)).cast("int"))
    n_shards, n_blocks = _compute_tile_grid(rows, n_pools, config.block_components)
    shard_count, block_count = (
        lit(counts)[col("pool")] for counts in (n_shards, n_blocks)
    )
    rows = rows.filter(block_count > 0)

    def hash_bucket(n_buckets: Column) -> Column:
        return pmod(F.hash("row_no"), greatest(n_buckets, lit(1)))

    def group_by_tile(df: DataFrame) -> GroupedData:
        """Group by tile, re-aliasing columns because both cogroup sides derive from one DataFrame."""
        aliased = df.toDF(*df.columns)
        return aliased.repartition(get_shuffle_partitions(rows), *_TILE_KEYS).groupBy(
            *_TILE_KEYS
        )

    anchors = rows.filter("is_anchor").withColumn("block", hash_bucket(block_count))
    anchors = anchors.withColumnRenamed("row_no", "anchor_no")
    rank = row_number().over(
        Window.partitionBy(*_WINDOW_KEYS).orderBy(desc("score"), "vec_id")
    )
    search = partial(_search_tile, size, same_label, config.scale)
    top_k, start, end = None, 0, 1
    while top_k is None or start < max(n_shards):
        shard_range = sequence(lit(start), least(shard_count, lit(end)) - 1)
        queries = (
            anchors.filter(shard_count > start)
            .join(_group_windows_by_anchor(windows, top_k, size), "anchor_no")
            .withColumn("shard", explode(shard_range))
        )
        candidates = (
            rows.withColumn("shard", hash_bucket(shard_count))
            .filter(col("shard").between(start, end - 1))
            .withColumn("block", explode(sequence(lit(0), block_count - 1)))
        )
        tiles = group_by_tile(queries).cogroup(group_by_tile(candidates))
        hits = tiles.applyInArrow(
            lambda block, shard: search(block, shard), _HITS_SCHEMA
        )
        hits = hits if top_k is None else hits.unionByName(top_k.drop("rank"))
        top_k = materialize(hits.withColumn("rank", rank).filter(col("rank") <= size))
        start, end = end, end * WAVE_GROWTH_FACTOR
    return top_k


def _compute_tile_grid(
    rows: DataFrame, n_pools: int, block_components: int
) -> tuple[list[int], list[int]]:
    """Return the number of row shards and anchor blocks for each pool."""
    max_dim = greatest(F.max(F.size("embedding")), lit(1))
    pool_sizes = rows.groupBy("pool").agg(
        max_dim * count("*"), max_dim * count_if("is_anchor")
    )
    n_shards, n_blocks = [0] * n_pools, [0] * n_pools
    for pool, *component_counts in pool_sizes.collect():
        n_shards[pool], n_blocks[pool] = (
            math.ceil(n / block_components) for n in component_counts
        )
    return n_shards, n_blocks


def _group_windows_by_anchor(
    windows: DataFrame, top_k: DataFrame | None, size: int
) -> DataFrame:
    """Collect each anchor's windows, raising a full window's lower bound to its k-th best score."""
    if top_k is None:
        windows = windows.withColumn("score", lit(None).cast("long"))
    else:
        windows = windows.join(top_k.filter(col("rank") == size), _WINDOW_KEYS, "left")
    low = coalesce("score", "low")
    is_narrow = col("score").isNotNull()
    window = struct("window_no", low.alias("low"), "high", is_narrow.alias("is_narrow"))
    return windows.groupBy("anchor_no").agg(collect_list(window).alias("windows"))


def _search_tile(
    size: int, same_label: bool, scale: int, anchors: pa.Table, rows: pa.Table
) -> pa.Table:
    window_lists = anchors["windows"].combine_chunks()
    query_indices = window_lists.value_parent_indices().to_numpy()
    windows = window_lists.flatten()
    hits = [np.zeros((3, 0), np.int64)]
    if len(anchors) and len(rows):
        bounds = (
            np.asarray(windows.field(name)) for name in ("low", "high", "is_narrow")
        )
        queries, shard = _quantize_vectors(scale, anchors, rows)
        hits += search_windows(
            queries, ScoreWindows(query_indices, *bounds), shard, size, same_label
        )
    window_indices, vec_ids, scores = np.hstack(hits)
    return pa.table(
        {
            "anchor_no": anchors["anchor_no"].take(query_indices[window_indices]),
            "window_no": windows.field("window_no").take(window_indices),
            "vec_id": vec_ids,
            "score": scores,
        }
    )


def _quantize_vectors(scale: int, *tables: pa.Table) -> list[Vectors]:
    """Quantize the embeddings of each table, zero-padding them all to the same dimension."""
    embeddings = [table["embedding"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in embeddings]
    positions = np.arange(max(1, *map(np.max, lengths)))
    quantized = []
    for table, vectors, length in zip(tables, embeddings, lengths):
        matrix = np.zeros((len(table), len(positions)))
        matrix[positions < length[:, None]] = vectors.flatten().to_numpy()
        labels = table["label"].to_numpy()
        ids = table["vec_id"].to_numpy()
        quantized.append(Vectors.of(np.floor(scale * matrix), labels, ids))
    return quantized
