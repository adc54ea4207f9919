"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """doc_key variant row salt digest node label size pattern draw group kept score
    n_words units part copy_no ids taken""".split()
)

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    full_rows = [
        (*row, "en", "web")[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def make_random_text(n_words: int, seed: int) -> str:
    """Generate words of random letters, so texts from different seeds share no word sequences."""
    rng = random.Random(seed)
    lengths = rng.choices(range(3, 9), k=n_words)
    return " ".join(
        "".join(rng.choices("abcdefghilmnoprstué", k=length)) for length in lengths
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def to_sorted_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LONG_TEXT = make_random_text(60_000, seed=1)

# Covers nulls in every column, empty and very long texts, exact duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (101, None, None, None),
    (102, "", "en", None),
    (103, " \t\n\x0b\x0c\r", None, "web"),
    (104, LONG_TEXT),
    (105, "x" * 200_000),
    (106, "ÉCOLE École\u00a0école İ K \U0001f600\x00 end\r\n\n"),
    (107, make_random_text(80, seed=2)),
    (107, make_random_text(80, seed=2)),
    (108, make_random_text(80, seed=3)),
    (108, make_random_text(80, seed=4)),
    (None, make_random_text(80, seed=5)),
    (-7, make_random_text(80, seed=6)),
]
