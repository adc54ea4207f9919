"""Tests for the corpus pipeline and built-in corpus queries on sample, synthetic and empty tables."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

import corpus_pipeline
from sunledger.llm import queries
from sunledger.llm.skew import salted_join
from sunledger.sources.folders import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_random_words,
    get_executed_plan,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.background import start_cases
from tests.support.compare import assert_same

JOBS = {
    job.__name__: job
    for job in (
        corpus_pipeline.run,
        queries.near_dedup,
        queries.substring_dedup,
        queries.line_dedup,
        queries.toxicity,
        queries.exact_dedup,
        queries.license_scan,
        queries.sentencepiece,
        queries.source_mix,
        queries.quality_rules,
        queries.chat_formatting,
        queries.hard_negatives,
        queries.token_alignment,
        queries.lm_scores,
    )
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("no-corpus")
    tables = {
        "documents": make_corpus(spark, []),
        "labels": spark.createDataFrame([], "doc_id long, toxic int"),
        "embeddings": spark.createDataFrame(
            [], "vec_id long, embedding array<float>, label int"
        ),
        "conversations": spark.createDataFrame(
            [], "conv_id long, turn long, role string, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{input_dir}/{name}.parquet")
    yield from start_cases(
        request, lambda name: JOBS[name](spark, str(input_dir)).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


def test_each_stage_outputs_expected_rows_and_preserves_columns(spark):
    bad_rows = [
        (1, make_random_text(200, 1000)),
        (9001, replace_random_words(make_random_text(200, 1001), 1, 0)),
        (2, "buy now " * 99),
    ]
    clean_rows = [
        (doc_id, make_random_text(200, doc_id)) for doc_id in range(1000, 1060)
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_ROWS, *bad_rows, *clean_rows])
    )
    columns = docs.columns
    ids_by_stage = {"input": Counter(row.doc_id for row in docs.collect())}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())
    assert set(ids_by_stage["input"] - ids_by_stage["quality_rules"]) == {
        2,
        101,
        102,
        103,
        105,
        106,
    }
    assert set(ids_by_stage["quality_rules"] - ids_by_stage["exact_dedup"]) == {1, 107}
    assert set(ids_by_stage["exact_dedup"] - ids_by_stage["near_dedup"]) == {9001}
    assert set(ids_by_stage["source_mix"]) == set(ids_by_stage["near_dedup"])
    assert set(ids_by_stage["source_mix"].values()) == {1, 2}
    assert ids_by_stage["sentencepiece"] == ids_by_stage["source_mix"]
    assert docs.where(~col("round_trip")).isEmpty()


@pytest.fixture(scope="module")
def against_sql(request, spark, sample_fleet):
    def assert_matches_sql(name: str) -> None:
        connection = duckdb.connect()
        for table in ("documents", "conversations", "embeddings"):
            connection.read_parquet(f"{sample_fleet}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(queries.load_sql_statements()[name]).to_arrow_table()
        assert expected.num_rows
        assert_same(JOBS[name](spark, sample_fleet).drop("formatted_chars"), expected)

    yield from start_cases(request, assert_matches_sql)


@pytest.mark.parametrize("name", queries.load_sql_statements())
def test_results_match_reference_sql(against_sql, name):
    against_sql[name].result()


@pytest.mark.parametrize("name", ["line_dedup", "quality_rules", "chat_formatting"])
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, sample_fleet, name
):
    plan = get_executed_plan(JOBS[name](spark, sample_fleet))
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )


def test_toxicity_recall_and_precision_on_held_out_samples(spark, large_fleet):
    scored_df = queries.toxicity(spark, large_fleet).where("held_out")
    labeled_rows = scored_df.join(
        queries.table(spark, large_fleet, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in labeled_rows)
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 19 * confusion_matrix[0, 1]
    )


def test_quality_rules_agree_with_labeled_samples(spark, large_fleet):
    assessed_df = queries.quality_rules(spark, large_fleet).where(~col("base_failed"))
    labeled_rows = assessed_df.join(
        queries.table(spark, large_fleet, "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.quality, row.kept) for row in labeled_rows)
    assert confusion_matrix[1, True] > 499 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 19 * confusion_matrix[0, True]


def test_salted_join_spreads_hot_key_across_partitions(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).withColumn("key", greatest("id", lit(20_000)))
    key_counts_df = skewed_df.groupBy("key").count()
    joined_df = salted_join(skewed_df, key_counts_df, ["key"], ["id"], key_counts_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.drop("count")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7500
