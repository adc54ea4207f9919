"""Test the approximate queries against exact counts and ranks."""

import numpy as np
import pandas as pd
import pytest

from sunledger.queries import fleet as queries
from sunledger.queries.statements import load_statement
from tests.support.compare import connect_duckdb


@pytest.fixture(params=["awkward_fleet", "sample_fleet"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def load_power_values(folder: str) -> pd.DataFrame:
    from_clause = (
        f"({load_statement('calendar_features')}) LEFT JOIN sites USING (site_id)"
    )
    columns = (
        "site_id, location_id, 'all' AS fleet_id, kind, season, slot, 4 * kwh AS kw"
    )
    return connect_duckdb(folder).sql(f"SELECT {columns} FROM {from_clause}").df()


def assert_quantile_ranks(
    result_pdf: pd.DataFrame, values_pdf: pd.DataFrame, keys: list[str], percentiles
) -> None:
    groups = {key: group.to_numpy() for key, group in values_pdf.groupby(keys)["kw"]}
    result_pdf = result_pdf.set_index(keys)
    assert sorted(result_pdf.index) == sorted(groups)
    for key, row in result_pdf.iterrows():
        values = groups[key]
        estimates = [row[f"p{percentile}_kw"] for percentile in percentiles]
        assert row["n_values"] == len(values)
        assert (np.diff([values.min(), *estimates, values.max()]) >= 0).all()
        for percentile, estimate in zip(percentiles, estimates):
            assert 100 * (values < estimate).mean() <= percentile + 1
            assert 100 * (values <= estimate).mean() >= percentile - 1


def test_power_quantiles_are_within_one_percent_rank_error(spark, folder):
    positive_pdf = load_power_values(folder).query("kw > 0")
    levels_pdf = pd.concat(
        positive_pdf.assign(level=level, entity_id=positive_pdf[f"{level}_id"])
        for level in ("site", "location", "fleet")
    )
    result_pdf = queries.power_quantiles_approx(spark, folder).toPandas()
    assert_quantile_ranks(
        result_pdf, levels_pdf, ["level", "entity_id", "kind"], (50, 90, 98)
    )


def test_profile_bands_are_within_one_percent_rank_error(spark, folder):
    result_pdf = queries.fleet_profile_bands_approx(spark, folder).toPandas()
    assert_quantile_ranks(
        result_pdf, load_power_values(folder), ["kind", "season", "slot"], (10, 50, 90)
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = connect_duckdb(folder).sql("""
        SELECT kind, period, count(*), count(DISTINCT site_id), count(DISTINCT (site_id, ts))
        FROM (
            SELECT *, unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS period
            FROM meter_readings WHERE ts IS NOT NULL AND isfinite(kwh)
        ) GROUP BY ALL ORDER BY ALL
    """)
    assert sorted(
        map(tuple, queries.coverage_counts_approx(spark, folder).collect())
    ) == [
        (*row[:3], *(pytest.approx(count, rel=0.05) for count in row[3:]))
        for row in exact_counts.fetchall()
    ]
