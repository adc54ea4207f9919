"""Near-duplicate detection by a multi-index Hamming join of b-bit MinHash signatures.

1. Documents with the same shingle set are collapsed into one node.
2. Each node's signature is split into chunks, and each chunk is hashed once per combination of slots
   allowed to differ. Nodes that share such a probe key are candidates (see :class:`MultiIndex`).
3. Candidates are verified on their full sets, and the verified edges form connected components.

Candidate pairs are never materialized, since one probe may match a third of the corpus. Nodes are
packed into blocks of bounded size instead. A task processes a tile of about two blocks, verifies its
candidates and returns only a spanning forest. The first pass compares every block with the first
block of its anchor group, which connects a large cluster of near-duplicates in linear time. The
second compares blocks that share a probe and may still be in different components, so no edge is lost.

Texts generated from one template share probes without being similar, so all their blocks would be
compared pairwise. In such crowded groups, candidates must also share a rare shingle (see
:mod:`sunledger.llm.prefixes`). This prefix filter is exact and keeps the work linear.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    mode,
    pmod,
    struct,
    when,
    xxhash64,
)

from sunledger.llm.components import find_connected_components
from sunledger.llm.documents import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    doc_id_from_key,
    select_keyed_texts,
    exclude_documents,
)
from sunledger.llm.minhash import MultiIndex, build_shingle_sets
from sunledger.llm.prefixes import find_shared_prefixes
from sunledger.llm.skew import salted_join, get_shuffle_partitions
from sunledger.llm.words import run_start_mask, from_binary, slice_batches, to_binary
from sunledger.sources.folders import materialize

_SIGNATURES_SCHEMA = """doc_key long, variant binary, n_bytes long, n_shingles long, set_digest binary,
    signature binary"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their word shingle sets is at least ``similarity``.
    A block holds about ``block_bytes`` of text and at most about ``block_nodes`` texts. Neither
    limit affects the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    index: MultiIndex = MultiIndex()
    block_bytes: int = 2 << 20
    block_nodes: int = 512

    @property
    def threshold(self) -> Fraction:
        """The similarity threshold as an exact fraction."""
        return Fraction(self.similarity).limit_denominator()


def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id, n_shingles, component_id, kept`` per input row.

    A component is identified by its smallest id, and that document is kept. Texts are split into
    words on whitespace, and only A to Z are lowercased. A text shorter than a shingle counts as one
    shingle.

    Rows with a null or empty text or a null id match nothing and are kept. Texts are never
    truncated. Rows with the same id and text get the same result, and different texts with the same
    smallest id end up in one component. Empty input returns no rows, and extra columns are ignored.
    """
    return _flag_duplicates(docs, likeness).drop(*DOC_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per component of :func:`find_near_duplicates`, with all its columns."""
    return exclude_documents(
        docs, _flag_duplicates(docs, likeness).filter(~col("kept")), once=True
    )


def _flag_duplicates(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = select_keyed_texts(docs)
    signatures = materialize(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, likeness), _SIGNATURES_SCHEMA
        )
    )
    is_eligible = (col("n_shingles") > 0) & (col("doc_key") != NULL_ID_SENTINEL)
    representative = F.min(
        struct(col("doc_key").alias("node"), "variant", "n_bytes", "signature")
    )
    nodes = materialize(
        signatures.filter(is_eligible)
        .groupBy("set_digest")
        .agg(representative.alias("first"), count("*").alias("n_rows"))
        .select("set_digest", "n_rows", "first.*")
    )
    roots = _cluster_similar_nodes(nodes, texts, likeness)
    labels = nodes.join(roots, "node", "left").select(
        "set_digest", coalesce("root", "node").alias("label")
    )
    digest_counts = nodes.select("set_digest", "n_rows")
    eligible = salted_join(
        signatures.filter(is_eligible),
        labels,
        ["set_digest"],
        DOC_KEY_COLUMNS,
        digest_counts,
    )
    labelled = eligible.unionByName(
        signatures.filter(~is_eligible).withColumn("label", col("doc_key"))
    )
    return labelled.select(
        *DOC_KEY_COLUMNS,
        doc_id_from_key("doc_key").alias("doc_id"),
        "n_shingles",
        doc_id_from_key("label").alias("component_id"),
        (col("label") == col("doc_key")).alias("kept"),
    )


def _cluster_similar_nodes(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``node, root`` for every node connected, directly or transitively, to a smaller one."""
    postings = materialize(find_shared_probes(nodes, likeness.index))
    weight = greatest(
        col("n_bytes") / likeness.block_bytes, lit(1 / likeness.block_nodes)
    )
    candidates = materialize(
        nodes.join(_assign_anchors(postings), "node")
        .join(texts.withColumnRenamed("doc_key", "node"), ["node", "variant"])
        .dropDuplicates(["node", "variant"])
        .select(
            "node",
            "anchor",
            least(weight, lit(1.0)).alias("weight"),
            "signature",
            "text",
        )
    )

    edges, blocks = _find_similarity_edges(
        candidates, candidates, postings, ~col("is_crowded"), likeness
    )
    crowded_nodes = blocks.filter("is_crowded")
    if not crowded_nodes.isEmpty():
        crowded_nodes = materialize(
            candidates.drop("anchor").join(crowded_nodes, "node", "left_semi")
        )
        postings = materialize(
            find_shared_prefixes(
                crowded_nodes, likeness.shingle_words, likeness.threshold
            )
        )
        members = crowded_nodes.join(materialize(_assign_anchors(postings)), "node")
        edges = edges.union(
            _find_similarity_edges(
                crowded_nodes, members, postings, col("leads"), likeness
            )[0]
        )
    return find_connected_components(edges)


def _find_similarity_edges(
    candidates: DataFrame,
    members: DataFrame,
    postings: DataFrame,
    leads: Column,
    likeness: SimilarityConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return edges connecting all similar ``members`` that share a probe.

    ``leads`` must be true for at least one node of a pair on that probe.

    Also returns the final block assignments. Nodes that the first pass leaves outside their anchor
    group's largest component are flagged ``is_crowded`` if they span several blocks.
    """
    singletons = members.withColumns({"label": col("node"), "is_stray": lit(False)})
    blocks = _assign_blocks(singletons, col("anchor"))
    first_pass_tiles = blocks.selectExpr(
        "first_block AS host", "block AS party", "block AS guest"
    )
    roots = find_connected_components(
        _verify_candidates(candidates, blocks, first_pass_tiles, likeness)
    )

    labelled = blocks.join(roots, "node", "left").withColumn(
        "label", coalesce("root", "node")
    )
    blocks = _assign_blocks(*_split_main_components(labelled))
    tiles = _find_candidate_tiles(
        postings.join(blocks, "node").withColumn("leads", leads)
    )
    return (
        roots.unionByName(_verify_candidates(candidates, blocks, tiles, likeness)),
        blocks,
    )


def find_shared_probes(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Given ``node, signature``, return ``probe, node`` for every probe shared by several nodes.

    A probe that repeats within a batch is already known to be shared. Only its first row goes to
    the probe's own partition and the rest are salted, so a hot probe sends that partition just one
    row per batch.
    """

    def enumerate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = index.probes(from_binary(batch["signature"], np.uint8, index.slots))
            order = np.argsort(keys, axis=None, kind="stable")
            probes = keys.ravel()[order]
            node_ids = batch["node"].to_numpy()[order // keys.shape[1]]
            is_repeat = ~run_start_mask(probes)
            yield pa.record_batch(
                {
                    "probe": probes,
                    "node": node_ids,
                    "salt": (node_ids | 1).astype(np.int32) * is_repeat,
                    "is_shared": is_repeat | np.append(is_repeat[1:], False),
                }
            )

    postings = (
        nodes.select("node", "signature")
        .repartition(get_shuffle_partitions(nodes), "node")
        # Sort so that batches are deterministic across task retries.
        .sortWithinPartitions("node", "signature")
        .mapInArrow(
            enumerate_probes, "probe long, node long, salt int, is_shared boolean"
        )
    )
    n_nodes = count("*").over(Window.partitionBy("probe", "salt"))
    flagged = postings.withColumn("is_shared", col("is_shared") | (n_nodes > 1))
    return flagged.filter("is_shared").select("probe", "node")


def _assign_anchors(postings: DataFrame) -> DataFrame:
    """Assign each node an ``anchor``: the minimum hash of all nodes that share a probe with it."""
    probe_stats = materialize(
        postings.groupBy("probe").agg(
            count("*").alias("n_nodes"), F.min(xxhash64("node")).alias("leader")
        )
    )
    joined = salted_join(
        postings, probe_stats, ["probe"], ["node"], probe_stats.drop("leader")
    )
    return joined.groupBy("node").agg(F.min("leader").alias("anchor"))


def _assign_blocks(members: DataFrame, cohort_key: Column) -> DataFrame:
    """Hash-partition each cohort's nodes into as few blocks as their total weight allows."""
    passthrough_columns = ["node", "label", "anchor", "weight", "is_stray"]
    members = members.select(*passthrough_columns, cohort_key.alias("cohort"))
    # Sum as decimal so that the result does not depend on row order.
    total_weight = F.sum(col("weight").cast("decimal(9,8)")).alias("total")
    cohort_stats = members.groupBy("cohort").agg(
        count("*").alias("n_nodes"), total_weight
    )
    n_blocks = ceil("total").cast("long")
    block_index = pmod(xxhash64("node", "cohort"), n_blocks)
    return materialize(
        salted_join(
            members, cohort_stats, ["cohort"], ["node"], cohort_stats.drop("total")
        ).select(
            *passthrough_columns,
            (col("total") / n_blocks).cast("double").alias("fill"),
            xxhash64("cohort", block_index).alias("block"),
            xxhash64("cohort", lit(0).cast("long")).alias("first_block"),
            ((n_blocks == 1) & (col("cohort") == col("anchor"))).alias("is_whole"),
            ((n_blocks > 1) & col("is_stray")).alias("is_crowded"),
        )
    )


def _split_main_components(members: DataFrame) -> tuple[DataFrame, Column]:
    """Split each multi-block anchor group into two cohorts: its largest component and the rest.

    This avoids comparing the blocks of the largest component with each other.
    """
    main_components = (
        members.filter(~col("is_whole"))
        .groupBy("anchor", "label")
        .count()
        .groupBy("anchor")
        .agg(
            F.sum("count").alias("n_nodes"),
            F.max(struct("count", "label")).label.alias("main"),
        )
    )
    members = salted_join(
        members,
        main_components,
        ["anchor"],
        ["node"],
        main_components.drop("main"),
        "left",
    )
    members = members.withColumn("is_stray", col("label") != coalesce("main", "label"))
    split_key = xxhash64("anchor", "is_stray")
    return materialize(members), when(col("is_whole"), col("anchor")).otherwise(
        split_key
    )


def _find_candidate_tiles(postings: DataFrame) -> DataFrame:
    """Return the block pairs in which nodes of different components share a probe.

    At least one side must have ``leads`` set. The fuller block is the ``host`` and the other is the
    ``guest``. A host's guests are batched by ``party`` into groups of about one full block, so a
    large block is not shuffled again for each of many small ones.
    """
    block_probes = materialize(
        postings.groupBy("probe", "block", "fill", "is_whole").agg(
            when(F.min("label") == F.max("label"), F.min("label")).alias("label"),
            bool_or("leads").alias("leads"),
        )
    )

    def label_differs_from(column: str) -> Column:
        """Compare labels. A null label (several labels for one probe and block) always differs."""
        return coalesce(col("label") != col(column), lit(True))

    # In every unresolved pair, one side differs from the probe's most common label, so blocks with
    # that label are never paired with each other. Neither are two blocks where `leads` is false.
    unresolved_probes = materialize(
        block_probes.groupBy("probe")
        .agg(
            count("*").alias("n_blocks"),
            mode("label", deterministic=True).alias("common"),
            ((count("*") > 1) | ~bool_and("is_whole")).alias("is_open"),
        )
        .filter("is_open")
    )

    def join_on_probe(left: DataFrame, right: DataFrame) -> DataFrame:
        return salted_join(
            left,
            right,
            ["probe"],
            ["block"],
            unresolved_probes.select("probe", "n_blocks"),
        )

    this_block = struct("fill", "block")
    partner_leads = explode(array_distinct(array(lit(True), ~col("leads"))))
    minority_blocks = materialize(
        join_on_probe(block_probes, unresolved_probes.select("probe", "common"))
        .filter(label_differs_from("common"))
        .select("probe", this_block, "label", partner_leads)
        .toDF("probe", "other", "other_label", "partner_leads")
    )
    already_compared = col("is_whole") & (this_block == col("other"))
    cumulative_fill = F.sum("guest.fill").over(
        Window.partitionBy("host").orderBy("guest")
    )
    return (
        join_on_probe(block_probes, minority_blocks)
        .filter(col("leads") == col("partner_leads"))
        .filter(label_differs_from("other_label") & ~already_compared)
        .select(
            greatest(this_block, "other").block.alias("host"),
            least(this_block, "other").alias("guest"),
        )
        .distinct()
        .select(
            "host",
            ceil(cumulative_fill).alias("party"),
            col("guest.block").alias("guest"),
        )
    )


def _verify_candidates(
    candidates: DataFrame,
    blocks: DataFrame,
    block_pairs: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return ``node, root`` edges between the labels of similar candidates in the same tile.

    A tile consists of a ``host`` block and the ``guest`` blocks of one ``party``.
    """
    tile_keys = ["host", "party"]
    tile_blocks = block_pairs.select(
        *tile_keys, explode(array("host", "guest")).alias("block")
    ).distinct()
    tile_rows = (
        blocks.select("node", "label", "block")
        .join(tile_blocks, "block")
        .join(candidates.select("node", "signature", "text"), "node")
        .select(*tile_keys, "label", "signature", "text")
        .repartition(get_shuffle_partitions(blocks), *tile_keys)
    )
    return materialize(
        tile_rows.groupBy(*tile_keys).applyInArrow(
            lambda tile: _spanning_links(tile, likeness), "node long, root long"
        )
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], likeness.shingle_words)
        digests = map(
            xxhash.xxh3_128_digest,
            np.split(shingle_sets.hashes, shingle_sets.bounds[1:-1]),
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOC_KEY_COLUMNS},
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "n_shingles": shingle_sets.sizes,
                "set_digest": list(digests),
                "signature": to_binary(likeness.index.signatures(shingle_sets)),
            }
        )


def _spanning_links(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
    signatures = from_binary(tile["signature"], np.uint8, likeness.index.slots)
    left, right = np.nonzero(
        likeness.index.meet(signatures) & (label_indices[:, None] < label_indices)
    )
    roots = np.arange(len(labels))
    if len(left):
        shingle_sets = build_shingle_sets(tile["text"], likeness.shingle_words)
        intersection = shingle_sets.intersections()[left, right]
        union = shingle_sets.sizes[left] + shingle_sets.sizes[right] - intersection
        threshold = likeness.threshold
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        left = label_indices[left[is_similar]]
        right = label_indices[right[is_similar]]
        while (roots[left] != roots[right]).any():
            edge_roots = roots[left], roots[right]
            np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
            roots = roots[roots]
    is_non_root = roots != np.arange(len(labels))
    return pa.table({"node": labels[is_non_root], "root": labels[roots[is_non_root]]})
