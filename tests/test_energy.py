from datetime import date

import pytest

from sunledger.operators import comparison, energy, profiles
from tests.support.tables import make_df, series, tuples

TODAY = date(2024, 4, 15)
JANUARY_AND_MARCH = {"2023-01-10": 1000.0, "2023-03-10": 1000.0}


def test_empty_month_is_zero_inside_series_range_and_null_outside(spark):
    monthly_df = energy.monthly_energy(series(JANUARY_AND_MARCH))
    mwh_by_month = dict(tuples(energy.monthly_by_year(monthly_df), "month", "mwh"))
    assert mwh_by_month == {1: 1.0, 2: 0.0, 3: 1.0, **dict.fromkeys(range(4, 13))}


def test_climatology_empty_month_is_null_inside_series_range_and_zero_outside(spark):
    production_df = comparison.monthly_production(series(JANUARY_AND_MARCH))
    empty_irradiance_df = make_df(
        "location_id string, month_start date, kwh_m2 double", []
    )
    means_df = comparison.monthly_climatology(
        comparison.monthly_series(production_df, empty_irradiance_df)
    )
    expected = {1: 1.0, 2: None, 3: 1.0, **dict.fromkeys(range(4, 13), 0.0)}
    assert dict(tuples(means_df, "month", "mean_amount")) == expected


def test_year_to_date_ends_day_before_reporting_date(spark):
    values = {
        "2022-04-14 23:45": 2.0,
        "2022-04-15": 9.0,
        "2023-02-01": 3.0,
        "2025-05-01": 1.0,
    }
    ytd_df = energy.year_to_date_energy(series(values), TODAY)
    assert tuples(ytd_df, "year", "n_readings", "mwh", "change_pct") == [
        (2022, 1, 0.002, None),
        (2023, 1, 0.003, 50.0),
        (2024, 0, None, None),
        (2025, 0, None, None),
    ]


def test_typical_day_is_mean_power_in_kilowatts(spark):
    profile_df = profiles.typical_day(
        series({"2023-01-01 12:00": 1.0, "2023-01-02 12:14": 3.0})
    )
    rows = tuples(profile_df, "slot", "winter", "spring", "summer", "autumn")
    assert rows == [
        (slot, 8.0 if slot == 48 else 0.0, 0.0, 0.0, 0.0) for slot in range(96)
    ]


@pytest.mark.parametrize(
    ("yearly", "shown"),
    [
        ({2022: 5, 2023: 0, 2024: 7}, 2022),
        ({2023: 0, 2024: 7}, 2024),
        ({2022: 0, 2023: -1}, 2023),
    ],
)
def test_heatmap_prefers_latest_past_year_with_positive_energy(spark, yearly, shown):
    readings_df = series({f"{year}-02-01": float(kwh) for year, kwh in yearly.items()})
    assert (
        profiles.heatmap_year(energy.annual_energy(readings_df), TODAY).first().year
        == shown
    )
    cells_df = profiles.heatmap(readings_df, TODAY)
    assert tuples(cells_df, "year", "hour") == [(shown, hour) for hour in range(24)]


@pytest.mark.parametrize(
    ("cells", "upper_end"), [((0, 1, 2, 3, 4), 3.94), ((0, 0), 1.0)]
)
def test_colour_scale_uses_interpolated_p98_of_positive_cells(spark, cells, upper_end):
    readings_df = series(
        {f"2023-02-01 0{hour}:00": float(kwh) for hour, kwh in enumerate(cells)}
    )
    scale = profiles.heatmap_scale(profiles.heatmap(readings_df, TODAY)).first()
    assert (scale.p98, scale.has_missing) == (pytest.approx(upper_end), True)


def test_typical_day_supports_custom_seasons(spark):
    readings_df = series({"2023-01-01": 1.0, "2023-04-01": 3.0, "2023-07-01": 9.0})
    profile_df = profiles.typical_day(
        readings_df, {"heating": (1, 2, 3, 4), "holidays": (8,)}
    )
    assert tuples(profile_df, "slot", "heating", "holidays")[0] == (0, 8.0, 0.0)


def test_seasons_support_overlaps_and_special_characters_in_names(spark):
    readings_df = series({"2023-01-01": 1.0, "2023-07-01": 3.0}).union(
        series({"2023-05-01": 1.0}, "z")
    )
    profile_df = profiles.typical_day(
        readings_df, {"St. `Jean`": (7,), "Été 2": (1, 7)}
    )
    unpivoted_df = profiles.unpivot_seasons(profile_df).filter("slot = 0")
    assert tuples(unpivoted_df, "site_id", "season", "kw") == [
        ("roof", "St. `Jean`", 12.0),
        ("roof", "Été 2", 8.0),
        ("z", "St. `Jean`", 0.0),
        ("z", "Été 2", 0.0),
    ]


def test_dense_heatmap_has_null_cells_for_missing_days(spark):
    cells_df = profiles.heatmap(
        series({"2023-01-01": 1.0, "2023-01-03": 2.0}), TODAY, dense_days=True
    )
    assert cells_df.count() == 3 * 24
    midnight_rows = tuples(cells_df.filter("hour = 0"), "day_of_year", "mean_kwh")
    assert midnight_rows == [(1, 1.0), (2, None), (3, 2.0)]


def test_pivoted_heatmap_has_one_column_per_day(spark):
    cells_df = profiles.heatmap(
        series({"2020-12-31 05:00": 1.0, "2020-12-31 05:30": 2.0}), TODAY
    )
    pivoted_df = profiles.pivot_heatmap(cells_df)
    assert len(pivoted_df.columns) == 4 + 366
    assert tuples(pivoted_df, "hour", "365", "366")[4:6] == [
        (4, None, None),
        (5, None, 1.5),
    ]
