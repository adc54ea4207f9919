from datetime import date

import pytest

from sunledger.operators import comparison
from tests.support.tables import make_df, make_site, tuples


def compute_site_fits(
    irradiance: list[float], **production_by_site: list[float | None]
):
    def make_monthly_rows(key: str, values: list) -> list[tuple]:
        return [
            (key, date(2023, month, 1), value)
            for month, value in enumerate(values, start=1)
        ]

    production = [
        row
        for site_id, values in production_by_site.items()
        for row in make_monthly_rows(site_id, values)
    ]
    return comparison.fit_site_regressions(
        make_df("site_id string, month_start date, mwh double", production),
        make_df(
            "location_id string, month_start date, kwh_m2 double",
            make_monthly_rows("lake", irradiance),
        ),
        make_df(
            "sites",
            [make_site(site_id, location_id="lake") for site_id in production_by_site],
        ),
    )


def test_regression_requires_three_pairs_and_r2_requires_varying_production(spark):
    fits_df = compute_site_fits(
        [1, 2, 3], exact=[3, 5, 7], flat=[0.1, 0.1, 0.1], short=[3, None, 7]
    )
    assert tuples(comparison.irradiance_regression(fits_df)) == [
        ("exact", 3, 0, pytest.approx(2), pytest.approx(1), pytest.approx(1)),
        ("flat", 3, 0, 0.0, pytest.approx(0.1), None),
        ("short", 2, 1, None, None, None),
    ]
    line_df = comparison.regression_line(fits_df.filter("site_id != 'flat'"), points=3)
    assert tuples(line_df, "kwh_m2", "mwh_fit") == [
        pytest.approx(p) for p in ((1, 3), (2, 5), (3, 7))
    ]


def test_regression_is_null_for_constant_irradiance(spark):
    fits_df = compute_site_fits([0.1, 0.1, 0.1], roof=[1, 2, 3])
    assert tuples(fits_df, "slope", "intercept", "r2") == [(None, None, None)]


def test_missing_count_uses_irradiance_range_and_excluded_count_uses_production_range(
    spark,
):
    fits_df = compute_site_fits([1, 2, 3, 4, 5, 6], roof=[1, None, 2])
    assert tuples(fits_df, "n_irradiance_months", "n_missing", "n_excluded") == [
        (6, 4, 1)
    ]
