"""Tests for year-end forecasts: dates and actuals against SQL, accuracy, and data leakage."""

from datetime import date

import pytest
from pyspark.sql.functions import col, to_date

from sunledger.models.year_end import year_end_forecast
from sunledger.queries.common import TODAY, Fleet
from sunledger.queries.statements import load_statement
from tests.support.compare import assert_same, connect_duckdb

FORECAST_COLUMNS = ["rest_mwh", "low_mwh", "high_mwh"]


@pytest.mark.parametrize(
    "fleet, min_actuals", [("large_fleet", 200), ("awkward_fleet", 0)]
)
def test_forecasts_are_valid_and_meet_accuracy_thresholds(
    spark, request, fleet, min_actuals
):
    folder = request.getfixturevalue(fleet)
    forecasts = year_end_forecast(Fleet(spark, folder).readings(), TODAY)
    conn = connect_duckdb(folder)
    forecasts = forecasts.toArrow()
    assert_same(
        forecasts.drop(FORECAST_COLUMNS),
        conn.sql(load_statement("year_outcomes")).to_arrow_table(),
    )
    forecasts_pdf = forecasts.to_pandas()
    assert forecasts_pdf.eval("0 <= low_mwh <= rest_mwh <= high_mwh < inf").all()

    eval_pdf = forecasts_pdf.dropna()
    assert len(eval_pdf) >= min_actuals
    if min_actuals:
        assert (
            eval_pdf.rest_mwh - eval_pdf.actual_mwh
        ).abs().sum() < 0.2 * eval_pdf.actual_mwh.sum()
        assert (
            0.7
            < eval_pdf.actual_mwh.between(eval_pdf.low_mwh, eval_pdf.high_mwh).mean()
            < 0.92
        )


def test_future_readings_do_not_leak_into_forecasts(spark, sample_fleet):
    readings_df = Fleet(spark, sample_fleet).readings()
    cutoff = date(2023, 10, 20)
    with_future, without_future = (
        year_end_forecast(df, cutoff).drop("actual_mwh").toArrow()
        for df in (readings_df, readings_df.where(to_date("ts") < cutoff))
    )
    assert cutoff in without_future["forecast_date"].to_pylist()
    assert_same(with_future, without_future)
    backtest_df = year_end_forecast(readings_df, TODAY).where(
        col("forecast_date") < cutoff
    )
    expected = without_future.filter(
        [day < cutoff for day in without_future["forecast_date"].to_pylist()]
    )
    assert_same(backtest_df.drop("actual_mwh"), expected)
