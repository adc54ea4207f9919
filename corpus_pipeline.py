"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's documents and the input folder. All stages but the
last return ``documents`` rows with every column preserved, regardless of its name. Every stage
accepts an empty table, and texts are never truncated. A null text is treated as empty, and a null
language or source forms its own group. Rows with the same id and text are ties: the two
deduplication stages keep one of them, and the other stages treat them identically.
"""

from pyspark.sql import DataFrame, SparkSession

from sunledger.llm.exact_dedup import drop_exact_duplicates
from sunledger.llm.mixing import mix_corpus
from sunledger.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from sunledger.llm.pieces import encode_pieces
from sunledger.llm.quality import drop_low_quality
from sunledger.llm.queries import KEEP_STRATEGY, MIX_CONFIG, table
from sunledger.sources.folders import ScratchTable, get_shared_folder, tidy


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null ids rank lowest."""
    return drop_exact_duplicates(docs, keep=KEEP_STRATEGY)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each group of near-duplicates. Rows with a null id are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, similarity=0.8))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target weight."""
    return mix_corpus(docs, MIX_CONFIG)


def sentencepiece(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and verify the result by decoding it."""
    return encode_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("sentencepiece", sentencepiece),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the cluster's shared folder and read back. After
    the write, the stage's intermediate tables and the previous stage's output are deleted.
    """
    docs, previous_output = table(spark, sf_dir), None
    for _, stage in STAGES:
        with tidy():
            stage_output = ScratchTable(
                stage(spark, docs, sf_dir), get_shared_folder(spark)
            )
        if previous_output:
            previous_output.remove()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
