"""Simulate batteries of several capacities against each building's historical readings.

A battery's state of charge depends on its entire history, but no task has to process all of it.
Each month is simulated twice, starting empty and starting full, and these two runs determine the
result for any other initial charge. Months can therefore be simulated in parallel, and only their
summaries are combined sequentially.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    year,
    zip_with,
)

from sunledger.conventions import INJECTION, PRODUCTION
from sunledger.functions import clock
from sunledger.functions.numbers import stable_sum
from sunledger.operators.installations import (
    BUILDING_KEYS,
    METER_PAIR_KEYS,
    get_paired_readings,
)
from sunledger.session import repartition_for_parallelism
from sunledger.sources.folders import materialize


@dataclass(frozen=True)
class BatteryConfig:
    """Capacities to simulate, charging efficiency, and electricity prices in CHF/kWh."""

    capacities_kwh: tuple[int, ...] = (10, 25, 50, 100)
    efficiency: float = 0.9
    purchase_price: float = 0.24
    feed_in_price: float = 0.12


def simulate_battery_sizes(
    readings: DataFrame,
    metered_buildings: DataFrame,
    config: BatteryConfig = BatteryConfig(),
) -> DataFrame:
    """Compute surplus, energy charged and discharged, and savings per building, capacity and year.

    The battery starts empty and steps through the timestamps reported by both meters, keeping its
    charge across gaps. It charges from any surplus, up to its capacity. Otherwise it discharges to
    cover the shortfall between production and demand, where demand is the building's mean on-site
    consumption during surplus periods. Buildings that never have a surplus are omitted, because
    their demand is unknown.
    """
    capacities = explode(lit(sorted(set(config.capacities_kwh))))
    monthly = (
        _collect_monthly_flows(
            get_paired_readings(readings, metered_buildings), config.efficiency
        )
        .withColumn("capacity_kwh", capacities)
        .withColumns(
            {
                "empty": _simulate_month(lit(0)),
                "full": _simulate_month(col("capacity_kwh")),
            }
        )
    )
    month_summary = struct("month_start", "injection_kwh", "empty", "full")
    yearly = (
        monthly.groupBy(*METER_PAIR_KEYS, "capacity_kwh")
        .agg(sort_array(collect_list(month_summary)).alias("months"))
        .select(
            *METER_PAIR_KEYS, "capacity_kwh", inline(_carry_over_charge(col("months")))
        )
        .groupBy(*METER_PAIR_KEYS, "capacity_kwh", "year")
        .agg(
            stable_sum("injection_kwh").alias("injection_kwh"),
            stable_sum(col("stored") / config.efficiency).alias("taken_kwh"),
            stable_sum("given").alias("given_kwh"),
        )
    )
    avoided_cost = config.purchase_price * col("given_kwh")
    net_savings = avoided_cost - config.feed_in_price * col("taken_kwh")
    output_cols = yearly.drop(*METER_PAIR_KEYS).columns
    return metered_buildings.join(yearly, METER_PAIR_KEYS).select(
        *BUILDING_KEYS, *output_cols, net_savings.alias("gain_chf")
    )


def _collect_monthly_flows(paired_readings: DataFrame, efficiency: float) -> DataFrame:
    """Collect the signed battery ``flows`` per meter pair and month, ignoring capacity limits."""
    injection = col(INJECTION)
    production = col(PRODUCTION)
    self_consumption = when(
        (injection > 0) & (injection <= production), production - injection
    )
    monthly = materialize(
        paired_readings.groupBy(
            *METER_PAIR_KEYS, clock.month_of("ts").alias("month_start")
        ).agg(
            sort_array(collect_list(struct("ts", injection, production))).alias(
                "stamps"
            ),
            F.sum(injection).alias("injection_kwh"),
            F.sum(self_consumption).alias("used"),
            count(self_consumption).alias("n_used"),
        )
    )
    surplus_months = monthly.filter(col("n_used") > 0)
    mean_demand = surplus_months.groupBy(*METER_PAIR_KEYS).agg(
        (F.sum("used") / F.sum("n_used")).alias("demand")
    )

    def compute_flow(reading: Column) -> Column:
        shortfall = greatest(col("demand") - reading[PRODUCTION], lit(0.0))
        return when(reading[INJECTION] > 0, efficiency * reading[INJECTION]).otherwise(
            -shortfall
        )

    return repartition_for_parallelism(
        monthly.join(mean_demand, METER_PAIR_KEYS), [*METER_PAIR_KEYS, "month_start"]
    ).select(
        *METER_PAIR_KEYS,
        "month_start",
        "injection_kwh",
        transform("stamps", compute_flow).alias("flows")
    )


def _outcome(charge: Column, discharged: Column) -> Column:
    return struct(charge.cast("double").alias("charge"), discharged.alias("given"))


def _simulate_month(initial_charge: Column) -> Column:
    """Return the final ``charge`` and total discharged energy (``given``) for a month's flows."""

    def apply_flow(state: Column, flow: Column) -> Column:
        charge = least(greatest(state.charge + flow, lit(0.0)), col("capacity_kwh"))
        discharged = least(greatest(-flow, lit(0.0)), state.charge)
        return _outcome(charge, state.given + discharged)

    return aggregate("flows", _outcome(initial_charge, lit(0.0)), apply_flow)


def _apply_initial_charge(month: Column, initial_charge: Column) -> Column:
    """Derive the :func:`_simulate_month` result for any initial charge from the empty/full runs.

    The initial charge first covers demand that an initially empty battery could not meet. The
    remainder adds to the final charge, unless the battery reached capacity during the month.
    """
    extra_discharge = least(initial_charge, month.full.given - month.empty.given)
    charge = least(
        month.empty.charge + initial_charge - extra_discharge, month.full.charge
    )
    return _outcome(charge, month.empty.given + extra_discharge)


def _carry_over_charge(months: Column) -> Column:
    """Return ``year, injection_kwh, stored, given`` per month, carrying the charge forward."""

    def append_final_charge(charges: Column, month: Column) -> Column:
        return array_append(
            charges, _apply_initial_charge(month, element_at(charges, -1)).charge
        )

    def compute_balance(month: Column, initial_charge: Column) -> Column:
        final_state = _apply_initial_charge(month, initial_charge)
        return struct(
            year(month.month_start).alias("year"),
            month.injection_kwh.alias("injection_kwh"),
            (final_state.charge - initial_charge + final_state.given).alias("stored"),
            final_state.given.alias("given"),
        )

    initial_charges = aggregate(
        months, array(lit(0.0)).cast("array<double>"), append_final_charge
    )
    return zip_with(months, F.slice(initial_charges, 1, size(months)), compute_balance)
