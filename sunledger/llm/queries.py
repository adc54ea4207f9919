"""Entry points that run each corpus operator with its production settings.

Each takes a Spark session and a folder containing the ``documents``, ``labels``, ``conversations``
and ``embeddings`` Parquet tables. The ``.sql`` files next to this module are reference
implementations of some of the queries.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    sha2,
    size,
)

from sunledger.llm.alignment import link_statistics
from sunledger.llm.chat import format_conversations, compute_round_trip_digests
from sunledger.llm.exact_dedup import find_exact_duplicates
from sunledger.llm.language_model import score_texts
from sunledger.llm.licenses import scan_licenses
from sunledger.llm.line_dedup import dedup_lines
from sunledger.llm.mixing import MixConfig, build_mix_report, round_robin_weights
from sunledger.llm.near_dedup import SimilarityConfig, find_near_duplicates
from sunledger.llm.negatives import mine_hard_negatives
from sunledger.llm.pieces import encode_pieces
from sunledger.llm.quality import assess_quality
from sunledger.llm.substring_dedup import remove_repeated_passages
from sunledger.llm.toxicity import fit_toxicity, score_toxicity

KEEP_STRATEGY = "largest"
MIX_CONFIG = MixConfig(round_robin_weights(3, 1, 2), volume=1.5, max_epochs=2)
NUM_FOLDS = 5
ANCHOR_STEP = 100


def table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_sql_statements() -> dict[str, str]:
    """Load the reference SQL files next to this module, keyed by query name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*.sql")
    }


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen passages of 50 or more words and report the removed spans."""
    cleaned = remove_repeated_passages(table(spark, folder))
    return cleaned.withColumn("n_removed_spans", size("removed").cast("long"))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    cleaned = dedup_lines(table(spark, folder), min_chars=20, min_documents=3)
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's toxicity probability, holding out a fifth of the labels from training."""
    held_out = crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0
    docs = table(spark, folder)
    model = fit_toxicity(docs, table(spark, folder, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "log_ratio",
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its exact-duplicate group, keeping the one with the largest id."""
    return find_exact_duplicates(table(spark, folder), keep=KEEP_STRATEGY)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report where each text mentions a license, and which licenses it mentions or quotes."""

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(table(spark, folder)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        "score",
    )


def chat_formatting(
    spark: SparkSession, folder: str, extra_turns: DataFrame | None = None
) -> DataFrame:
    """Format the conversations and return round-trip digests of the turns and training text."""
    turns = table(spark, folder, "conversations")
    if extra_turns is not None:
        turns = turns.select(extra_turns.columns).union(extra_turns)
    return compute_round_trip_digests(format_conversations(turns))


def sentencepiece(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each text as SentencePiece ids and check that they decode back to the original."""
    return encode_pieces(table(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the words sampled per document for a 150% mix with source weights 3, 1, 2, ..."""
    return build_mix_report(table(spark, folder), MIX_CONFIG)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's quality counts and check it against its language and source rules."""
    return assess_quality(table(spark, folder))


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates into connected components at 80% word-bigram similarity."""
    return find_near_duplicates(
        table(spark, folder), SimilarityConfig(shingle_words=2, similarity=0.8)
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine ten hard negatives for each of the five positives of every hundredth vector."""
    return mine_hard_negatives(table(spark, folder, "embeddings"), is_anchor())


def is_anchor() -> Column:
    """Return a predicate that selects the anchor vectors for negative mining."""
    return col("vec_id") % ANCHOR_STEP == 0


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align each text's byte-level tokens with its pieces and report how common the links are."""
    return link_statistics(table(spark, folder)).documents


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each text's n-gram log10 probability, holding out a seventh of the texts."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(table(spark, folder), ~held_out).scores
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
