"""Test the models against brute-force results, on held-out data, and for data leakage."""

import itertools
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from sunledger.models import (
    anomalies,
    clusters,
    forecast,
    gross_production,
    series_kind,
)
from sunledger.queries.common import Fleet
from sunledger.queries.statements import load_statement
from sunledger.sources.folders import materialize
from tests.support.compare import assert_same, connect_duckdb
from tests.support.tables import READINGS_SCHEMA, SLOT, parse_ts, make_df, tuples

SITE_DAYS_SCHEMA = "site_id string, reading_date date, sun double, kwh double"


@pytest.fixture(scope="module")
def large(spark, large_fleet) -> Fleet:
    return Fleet(spark, large_fleet)


@pytest.fixture(scope="module")
def sample(spark, sample_fleet) -> Fleet:
    return Fleet(spark, sample_fleet)


@pytest.fixture(scope="module")
def awkward(spark, awkward_fleet) -> Fleet:
    return Fleet(spark, awkward_fleet)


def site_days(**plants: list[tuple[float, float]]):
    rows = [
        (name, date(2023, 1, 1) + timedelta(days=index), float(sun), float(kwh))
        for name, days in plants.items()
        for index, (sun, kwh) in enumerate(days)
    ]
    return make_df(SITE_DAYS_SCHEMA, rows)


def perturb_kwh(df, condition: str):
    return df.withColumn("kwh", expr(f"if({condition}, 1.3 * kwh + 0.01, kwh)"))


def test_forecast_outperforms_persistence_baseline(sample):
    forecast_pdf = forecast.day_ahead_forecast(sample.readings()).toPandas()
    squared_errors = (
        forecast_pdf[["forecast_kw", "baseline_kw"]].sub(
            forecast_pdf["actual_kw"], axis=0
        )
        ** 2
    )
    sse = (
        squared_errors.groupby([forecast_pdf["site_id"], forecast_pdf["kind"]])
        .sum()
        .query("baseline_kw > 0")
    )
    assert (forecast_pdf["forecast_kw"] >= 0).all()
    assert (sse["forecast_kw"] / sse["baseline_kw"]).median() <= 0.85


def test_forecast_covers_complete_days_without_lookahead(awkward):
    forecast_df = forecast.day_ahead_forecast(awkward.readings())
    expected = connect_duckdb(awkward.folder).sql(f"""
        WITH hours AS (
            SELECT site_id, kind, reading_date, hour, coalesce(4 * avg(r.kwh), 0) AS actual_kw
            FROM (SELECT *, unnest(range(24))::INT AS hour FROM ({load_statement("daily_totals")}))
            LEFT JOIN (SELECT *, ts::DATE AS reading_date FROM ({load_statement("calendar_features")})) r
                USING (site_id, kind, reading_date, hour)
            WHERE n_readings >= 92 GROUP BY ALL
        )
        SELECT *, lag(actual_kw) OVER days AS baseline_kw FROM hours
        WINDOW days AS (PARTITION BY site_id, kind, hour ORDER BY reading_date)
        QUALIFY row_number() OVER days > 7
    """)
    assert_same(forecast_df.drop("forecast_kw"), expected.to_arrow_table())
    perturbed_df = forecast.day_ahead_forecast(
        perturb_kwh(awkward.readings(), "date(ts) >= '2023-03-25'")
    )
    cutoff_filter = "reading_date <= '2023-03-25'"
    assert_same(
        *(
            df.where(cutoff_filter).drop("actual_kw")
            for df in (perturbed_df, forecast_df)
        )
    )


def test_clusters_are_compact_and_days_are_assigned_to_nearest_centroid(sample):
    keys = ["site_id", "kind", "reading_date"]
    hourly_sums_sql = ", ".join(
        f"sum(if(hour = {hour} AND kwh > 0, kwh, 0))" for hour in range(24)
    )
    hourly_sums = connect_duckdb(sample.folder).sql(f"""
        SELECT site_id, kind, ts::DATE AS reading_date, {hourly_sums_sql}
        FROM ({load_statement("calendar_features")})
        GROUP BY ALL HAVING count(*) >= 92 AND max(kwh) > 0 ORDER BY ALL
    """)
    hourly_sums = hourly_sums.to_arrow_table().to_pandas().set_index(keys)
    profiles = hourly_sums.div(hourly_sums.sum(axis=1), axis=0).to_numpy()

    clustering = clusters.cluster_daily_profiles(sample.readings())
    days_pdf = clustering.days.toPandas().set_index(keys).sort_index()
    assert list(days_pdf.index) == list(hourly_sums.index)
    labels = days_pdf["cluster"].to_numpy()
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        days_pdf["distance"], distances[np.arange(len(days_pdf)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (days_pdf["distance"] ** 2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert tuples(clustering.clusters) == [
        (cluster, (labels == cluster).sum(), pytest.approx(centroids[cluster]))
        for cluster in range(6)
    ]


@pytest.mark.parametrize("distinct", [1, 4, 6])
def test_cluster_count_equals_distinct_profile_count(spark, distinct):
    peaks = [0] * 60 + list(range(distinct))
    rows = [
        ("roof", "production", parse_ts("2023-01-01") + (96 * day + slot) * SLOT, kwh)
        for day, peak in enumerate(peaks)
        for slot, kwh in enumerate([1.0 + peak * 1e-5] + [1.0] * 95)
    ]
    days_df = clusters.cluster_daily_profiles(make_df(READINGS_SCHEMA, rows)).days
    assert (days_df.count(), days_df.select("cluster").distinct().count()) == (
        len(peaks),
        distinct,
    )


def test_kind_classifier_generalizes_to_held_out_sites(large):
    predictions_pdf = series_kind.classify_series_kind(large.readings()).toPandas()
    assert len(predictions_pdf) >= 100
    assert predictions_pdf["p_production"].between(0, 1).all()
    assert (predictions_pdf["predicted_kind"] == predictions_pdf["kind"]).mean() >= 0.9


def test_site_labels_do_not_leak_into_own_predictions(awkward):
    readings_df = materialize(awkward.readings())
    flipped_kind = "if(kind = 'production', 'injection', 'production')"
    relabelled_df = readings_df.withColumn(
        "kind", expr(f"if(site_id = 'a', {flipped_kind}, kind)")
    )
    prediction_dfs = (
        series_kind.classify_series_kind(df) for df in (readings_df, relabelled_df)
    )
    assert_same(
        *(df.where("site_id = 'a'").select("p_production") for df in prediction_dfs)
    )


def test_single_class_input_yields_neutral_probability(awkward):
    predictions_df = series_kind.classify_series_kind(
        awkward.readings().where("kind = 'injection'")
    )
    assert set(tuples(predictions_df, "p_production", "predicted_kind")) == {
        (0.5, "production")
    }


def estimate(fleet: Fleet, readings_df):
    catalog = fleet.sites(), fleet.installations()
    return gross_production.estimate_gross_production(
        readings_df, fleet.samples(), *catalog
    )


@pytest.mark.parametrize("level", [0.3, 1.0, 2.0])
def test_gross_production_estimate_outperforms_injection_baseline(large, level):
    days_pdf = estimate(
        large, large.readings().withColumn("kwh", col("kwh") * level)
    ).toPandas()
    assert (days_pdf["estimated_kwh"] >= days_pdf["injection_kwh"]).all()
    median_errors = (
        days_pdf.filter(like="kwh").sub(days_pdf["measured_kwh"], axis=0).abs().median()
    )
    assert median_errors["estimated_kwh"] <= median_errors["injection_kwh"] / 4


def test_shared_meter_does_not_leak_into_own_estimate_via_another_installation(awkward):
    readings_df = materialize(awkward.readings())
    perturbed_df = perturb_kwh(readings_df, "site_id = 'a' AND kind = 'production'")
    installation_filter = "installation_id IN ('one', 'shared')"
    before_df, after_df = (
        estimate(awkward, df).where(installation_filter)
        for df in (readings_df, perturbed_df)
    )
    assert not before_df.where("estimated_kwh > injection_kwh").isEmpty()
    assert_same(after_df.drop("measured_kwh"), before_df.drop("measured_kwh"))


def test_estimate_falls_back_to_injection_without_production_meters(awkward):
    days_pdf = estimate(
        awkward, awkward.readings().where("kind = 'injection'")
    ).toPandas()
    assert (
        len(days_pdf) and (days_pdf["estimated_kwh"] == days_pdf["injection_kwh"]).all()
    )


def test_injected_faults_rank_above_bad_weather_days(awkward):
    ranked_df = anomalies.production_anomalies(
        awkward.readings(), awkward.samples(), awkward.sites()
    )
    days = ranked_df.orderBy("attention_rank").collect()
    assert [day.attention_rank for day in days] == list(range(1, len(days) + 1))
    assert {(day.site_id, str(day.reading_date), day.finding) for day in days[:5]} == {
        ("a", "2022-03-24", "excess_output"),
        ("c/1 é", "2023-03-24", "excess_output"),
        ("b", "2023-03-29", "no_output"),
        ("b", "2024-04-13", "no_output"),
        ("b", "2024-04-14", "no_output"),
    }
    assert np.mean([day.finding == "normal" for day in days]) > 0.8
