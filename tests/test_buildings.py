"""Test battery simulation and demand estimation on synthetic production and injection readings."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from sunledger.models.demand import estimate_building_demand
from sunledger.operators.batteries import BatteryConfig, simulate_battery_sizes
from sunledger.operators.installations import get_metered_buildings
from tests.support.tables import (
    READINGS_SCHEMA,
    parse_ts,
    make_building,
    make_df,
    tuples,
)


def make_building_meters(**rows_by_building: list[tuple]):
    """Return readings and buildings from one ``(ts, production, injection)`` list per building."""
    readings = [
        (name, kind, ts, kwh)
        for name, rows in rows_by_building.items()
        for ts, *values in rows
        for kind, kwh in zip(("production", "injection"), values)
    ]
    installations = [
        (name, None, None, [make_building(name, name)]) for name in rows_by_building
    ]
    return make_df(READINGS_SCHEMA, readings), get_metered_buildings(
        make_df("installations", installations)
    )


def test_battery_simulation_by_month_matches_sequential_reference(spark):
    rng, ts, rows = random.Random(5), parse_ts("2020-11-01"), []
    for _ in range(400):
        ts += timedelta(minutes=rng.choice([15, 7, 900, 20_000]))
        rows.append((ts, rng.uniform(-1, 6), rng.choice([0, -1, 0, rng.uniform(0, 4)])))
    clamped_rows = [(ts, max(gross, 0), max(surplus, 0)) for ts, gross, surplus in rows]
    demands = [
        gross - surplus for _, gross, surplus in clamped_rows if 0 < surplus <= gross
    ]

    expected_totals = defaultdict(lambda: [0, 0, 0, 0])
    for capacity in (2, 5, 1000):
        charge = 0
        for ts, gross, surplus in clamped_rows:
            charged = min(surplus, (capacity - charge) / 0.8)
            discharged = (
                0
                if surplus
                else min(max(sum(demands) / len(demands) - gross, 0), charge)
            )
            charge += 0.8 * charged - discharged
            for index, value in enumerate(
                (surplus, charged, discharged, 0.3 * discharged - 0.1 * charged)
            ):
                expected_totals[capacity, ts.year][index] += value

    inputs = make_building_meters(farm=rows, never_a_surplus=[(ts, 1.0, 0.0)])
    actual = tuples(
        simulate_battery_sizes(*inputs, BatteryConfig((2, 5, 1000), 0.8, 0.3, 0.1))
    )
    assert [row[:4] for row in actual] == [("farm", 1, *key) for key in expected_totals]
    for row, totals in zip(actual, expected_totals.values()):
        assert row[4:] == pytest.approx(totals, abs=1e-8)


def test_reading_without_surplus_is_lower_bound_on_demand(spark):
    values_by_ts = {
        # Observed 4 and 12, right-censored 4 and 8: the survival curve is 3/4 between 4 and 12.
        "05 10:00": (2.0, 1.0),
        "05 10:15": (1.0, 0.0),
        "06 10:00": (2.0, -0.5),
        "06 10:45": (4.0, 1.0),
        # Both are ignored: zero production, and injection greater than production.
        "07 10:00": (0.0, 0.0),
        "07 10:15": (1.0, 2.0),
        # The estimate is the mean if all values are observed, and the maximum if all are censored.
        "05 11:00": (1.0, 1.0),
        "05 11:15": (3.0, 1.0),
        "10 10:00": (0.5, 0.0),
        "11 10:00": (1.5, 0.0),
    }
    inputs = make_building_meters(
        farm=[
            (parse_ts(f"2023-06-{ts}"), *values) for ts, values in values_by_ts.items()
        ]
    )
    assert [row[2:] for row in tuples(estimate_building_demand(*inputs))] == [
        ("weekday", 10, 2, 2, 4 + 0.75 * 8),
        ("weekday", 11, 2, 0, 4.0),
        ("weekend", 10, 0, 2, 6.0),
    ]
