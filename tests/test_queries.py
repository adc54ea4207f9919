"""Test each query against its reference SQL."""

from functools import partial

import pytest

from sunledger.queries.registry import QUERIES
from sunledger.queries.statements import has_statement, load_statement
from tests.support.background import start_cases
from tests.support.compare import assert_same, connect_duckdb

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_statement(name)]


def check(spark, folder: str, name: str) -> int:
    actual = QUERIES[name](spark, folder).toArrow()
    if has_statement(name):
        assert_same(
            actual, connect_duckdb(folder).sql(load_statement(name)).to_arrow_table()
        )
    return actual.num_rows


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_fleet):
    yield from start_cases(request, partial(check, spark, awkward_fleet))


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_fleet):
    yield from start_cases(request, partial(check, spark, sample_fleet))


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_fleet):
    yield from start_cases(request, partial(check, spark, empty_fleet))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_fleet(on_awkward, name):
    assert on_awkward[name].result() > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_fleet(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_handles_empty_fleet(on_empty, name):
    on_empty[name].result()


def test_inverter_clipping_matches_plateau_days_sql(spark, sample_fleet):
    days_df = QUERIES["inverter_clipping"](spark, sample_fleet).drop("lost_kwh")
    assert_same(
        days_df,
        connect_duckdb(sample_fleet)
        .sql(load_statement("plateau_days"))
        .to_arrow_table(),
    )


def test_health_report_uses_exported_readings(spark, sample_fleet):
    conn = connect_duckdb(sample_fleet)
    conn.sql(f"CREATE TABLE exported AS {load_statement('meter_ingest')}")
    conn.sql(
        "CREATE OR REPLACE VIEW meter_readings AS SELECT 0 AS reading_id, * FROM exported"
    )
    expected = conn.sql(load_statement("series_health")).to_arrow_table()
    assert_same(QUERIES["store_health_report"](spark, sample_fleet), expected)
