"""Document keys and whitespace definitions shared by all operators.

A documents DataFrame has an integer ``doc_id`` and a ``text`` column. Operators select the columns
they need before adding their own, so extra input columns cannot cause name collisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    sha2,
    struct,
    to_json,
    unhex,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Replaces null IDs so that they sort last.
NULL_ID_SENTINEL = 2**63 - 1

# Join key for matching results back to documents, even when IDs are null or duplicated.
DOC_KEY_COLUMNS = ["doc_key", "variant"]


def text() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def key_columns() -> list[Column]:
    """Build ``DOC_KEY_COLUMNS``: the ID and a 128-bit text digest to disambiguate duplicate IDs."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return [
        doc_key.alias("doc_key"),
        unhex(sha2(text(), 256)).substr(1, 16).alias("variant"),
    ]


def has_unique_ids(docs: DataFrame) -> bool:
    """Check whether ``doc_id`` uniquely identifies every row, reading only that column."""
    return docs.groupBy(key_columns()[0]).count().filter(col("count") > 1).isEmpty()


def doc_id_from_key(doc_key: Column | str) -> Column:
    """Convert a ``doc_key`` back to its ``doc_id``, mapping the sentinel to null."""
    return nullif(
        col(doc_key) if isinstance(doc_key, str) else doc_key, lit(NULL_ID_SENTINEL)
    )


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``DOC_KEY_COLUMNS``, a non-null ``text`` and any extra columns."""
    return docs.select(*key_columns(), text().alias("text"), *extra_cols)


def exclude_documents(
    docs: DataFrame, rejected: DataFrame, once: bool = False
) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``DOC_KEY_COLUMNS``, preserving all input columns.

    If ``once`` is true, also deduplicate rows with the same ID and text.
    """
    keyed_docs = docs.select(*key_columns(), struct("*").alias("row"))
    remaining_docs = keyed_docs.join(
        rejected.select(*DOC_KEY_COLUMNS), DOC_KEY_COLUMNS, "left_anti"
    )
    if once:
        tiebreaker = to_json(col("row").dropFields("text"))
        row_number = F.row_number().over(
            Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(tiebreaker)
        )
        remaining_docs = remaining_docs.withColumn("copy_no", row_number).filter(
            col("copy_no") == 1
        )
    return remaining_docs.select("row.*")
