"""Test that operators that join results back to documents distinguish texts sharing a doc_id."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sunledger.llm.exact_dedup import drop_exact_duplicates
from sunledger.llm.line_dedup import dedup_lines
from sunledger.llm.near_dedup import drop_near_duplicates
from sunledger.llm.quality import QualityRules, drop_low_quality
from sunledger.llm.substring_dedup import PassageDedupConfig, remove_repeated_passages
from tests.llm.support import to_sorted_rows, make_corpus, make_random_text
from tests.support.background import start_cases

# Two synthetic texts with the same 32-bit Murmur3 hash.
ONE = "text 77143919d1234297079f075357988f3b"
OTHER = "text 1a885bc8b3098e5b97c6e30b16207dc8"

# Each case is (operator, doc_id shared by both texts, expected remaining texts for that doc_id).
CASES = {
    "exact": (drop_exact_duplicates, None, [OTHER]),
    "near": (drop_near_duplicates, 999, [OTHER]),
    "quality": (
        lambda docs: drop_low_quality(docs, QualityRules(min_words=2)),
        None,
        [ONE],
    ),
    "lines": (dedup_lines, None, ["", OTHER]),
    "passages": (
        lambda docs: remove_repeated_passages(docs, PassageDedupConfig(2, "line", 1)),
        None,
        ["", OTHER],
    ),
}


@pytest.fixture(scope="module")
def left_over(request, spark):
    def get_remaining_texts(name: str) -> list[str]:
        operator, shared_id, _ = CASES[name]
        rows = [(shared_id, ONE, "en", "digests"), (shared_id, OTHER, "en", "web")]
        rows += ((doc_id, ONE, "en", "digests") for doc_id in range(20))
        rows += (
            (doc_id, make_random_text(20, doc_id), "en", "web")
            for doc_id in range(100, 200)
        )
        result_df = operator(make_corpus(spark, rows)).filter(
            col("doc_id").eqNullSafe(shared_id)
        )
        return [text for (text,) in to_sorted_rows(result_df.select("text"))]

    assert spark.range(1).select(F.hash(lit(ONE)) == F.hash(lit(OTHER))).first()[0]
    yield from start_cases(request, get_remaining_texts)


@pytest.mark.parametrize("name", CASES)
def test_texts_with_same_id_and_hash_get_separate_results(left_over, name):
    assert left_over[name].result() == CASES[name][2]


def test_keeps_all_distinct_texts_with_null_ids(spark):
    docs = spark.range(300_000).selectExpr(
        "bigint(NULL) doc_id", "'text ' || md5(string(id)) text"
    )
    assert drop_exact_duplicates(docs).count() == 300_000
