"""Metrics per building and installation, compared with the values in their fact sheets."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    dayofyear,
    explode,
    format_string,
    greatest,
    hour,
    lit,
    make_date,
    weekday,
    when,
)

from sunledger.conventions import INJECTION, PRODUCTION, SERIES_KEYS, SLOTS_PER_DAY
from sunledger.functions import clock
from sunledger.functions.numbers import safe_divide, stable_sum, sum_as_mwh
from sunledger.operators.catalog import explode_buildings, get_referenced_series
from sunledger.operators.cleaning import filter_by_kind
from sunledger.operators.packing import ensure_packed, unpack_rows
from sunledger.sources.folders import materialize

BUILDING_KEYS = ["installation_id", "building_no"]
METER_PAIR_KEYS = ["injection_site", "production_site"]


@dataclass(frozen=True)
class Tariff:
    """Prices in CHF per kWh. ``peak_hours`` is a half-open range that applies Monday to Friday.

    Injected energy is paid at ``feed_in`` by default. ``feed_in_from`` maps a year to the price
    effective from that year on.
    """

    peak: float = 0.25
    off_peak: float = 0.15
    peak_hours: tuple[int, int] = (7, 22)
    feed_in: float = 0.10
    feed_in_from: Mapping[int, float] = field(default_factory=lambda: {2023: 0.14})

    def is_peak(self, ts: str) -> Column:
        """Return whether a timestamp falls within peak hours."""
        start, end = self.peak_hours
        return (weekday(ts) < 5) & hour(ts).between(start, end - 1)

    def feed_in_price(self, year: str) -> Column:
        """Return the feed-in price effective in a year."""
        latest_first = sorted(self.feed_in_from.items(), reverse=True)
        prices = (
            when(col(year) >= start_year, price) for start_year, price in latest_first
        )
        return coalesce(*prices, lit(self.feed_in))


def filter_referenced_series(
    df: DataFrame, installations: DataFrame, paired: bool = False
) -> DataFrame:
    """Keep the rows of series referenced by a building.

    With ``paired``, only buildings that have both meters are considered.
    """
    referenced = get_referenced_series(installations)
    if paired:
        referenced = referenced.join(
            get_metered_buildings(installations), BUILDING_KEYS, "left_semi"
        )
    return df.join(
        materialize(referenced.select(*SERIES_KEYS).distinct()),
        SERIES_KEYS,
        "left_semi",
    )


def get_metered_buildings(installations: DataFrame) -> DataFrame:
    """Return the buildings that have both an ``injection_site`` and a ``production_site``."""
    site_columns = (
        col(f"site_ids.{kind}").alias(f"{kind}_site")
        for kind in (INJECTION, PRODUCTION)
    )
    return (
        explode_buildings(installations).select(*BUILDING_KEYS, *site_columns).dropna()
    )


def _orient_meter_pairs(metered_buildings: DataFrame) -> DataFrame:
    """Return distinct meter pairs, keyed by the series (``site_id, kind``) that is in fewer pairs.

    Only that series' readings are replicated per pair, which avoids fanning out a meter shared by
    many buildings.
    """
    pairs = metered_buildings.select(*METER_PAIR_KEYS).distinct()
    pair_counts = [
        pairs.groupBy(key).agg(count("*").alias(f"{key}_partners"))
        for key in METER_PAIR_KEYS
    ]
    is_injection_key = col("injection_site_partners") <= col("production_site_partners")

    def choose_side(if_injection: Column, if_production: Column) -> Column:
        return when(is_injection_key, if_injection).otherwise(if_production)

    return (
        pairs.join(pair_counts[0], "injection_site")
        .join(pair_counts[1], "production_site")
        .select(
            *METER_PAIR_KEYS,
            choose_side(col("injection_site"), col("production_site")).alias("site_id"),
            choose_side(lit(INJECTION), lit(PRODUCTION)).alias("kind"),
            choose_side(col("production_site"), col("injection_site")).alias(
                "other_site"
            ),
            choose_side(lit(PRODUCTION), lit(INJECTION)).alias("other_kind"),
        )
    )


def _align_pair_readings(packs: DataFrame, metered_buildings: DataFrame) -> DataFrame:
    """Return ``injection`` and ``production`` per meter pair and timestamp both meters report."""
    # Force a sort-merge join: readings compress so well that Spark would broadcast millions.
    other_packs = packs.toDF("other_site", "other_kind", "ts", "other_kwh").hint(
        "merge"
    )
    kwh_columns = (
        when(col("kind") == kind, col("kwh")).otherwise(col("other_kwh")).alias(kind)
        for kind in (INJECTION, PRODUCTION)
    )
    paired = (
        packs.join(materialize(_orient_meter_pairs(metered_buildings)), SERIES_KEYS)
        .join(other_packs, ["other_site", "other_kind", "ts"])
        .select(*METER_PAIR_KEYS, "ts", *kwh_columns)
    )
    return unpack_rows(paired).filter(col(PRODUCTION).isNotNull())


def get_paired_readings(readings: DataFrame, metered_buildings: DataFrame) -> DataFrame:
    """Return both meters' readings per ``METER_PAIR_KEYS`` and timestamp that both report.

    Negative readings are clipped to 0.
    """
    clipped = {kind: greatest(kind, lit(0.0)) for kind in (INJECTION, PRODUCTION)}
    return _align_pair_readings(ensure_packed(readings), metered_buildings).withColumns(
        clipped
    )


def self_consumption(
    readings: DataFrame, metered_buildings: DataFrame, daily: bool = False
) -> DataFrame:
    """Compute the share of production used on site, per building and month or day.

    Buildings come from :func:`get_metered_buildings`. Only timestamps that both of a building's
    meters report are counted. Readings may be packed.
    """
    period_col, period_of = (
        ("reading_date", clock.day_of) if daily else ("month_start", clock.month_of)
    )
    injection = col(INJECTION)
    production = col(PRODUCTION)
    totals = (
        _align_pair_readings(ensure_packed(readings), metered_buildings)
        .withColumn(period_col, period_of("ts"))
        .groupBy(*METER_PAIR_KEYS, period_col)
        .agg(
            count("*").alias("n_stamps"),
            stable_sum(production).alias("production_kwh"),
            stable_sum(injection).alias("injection_kwh"),
            count_if((injection > 0) & (injection > production)).alias("n_impossible"),
        )
    )
    self_consumed_kwh = col("production_kwh") - col("injection_kwh")
    return metered_buildings.join(totals, METER_PAIR_KEYS).select(
        *BUILDING_KEYS,
        period_col,
        "n_stamps",
        "production_kwh",
        "injection_kwh",
        safe_divide(100 * self_consumed_kwh, "production_kwh").alias(
            "self_consumption_pct"
        ),
        "n_impossible",
    )


def installation_revenue(
    readings: DataFrame, installations: DataFrame, tariff: Tariff = Tariff()
) -> DataFrame:
    """Compute revenue and cumulative cost recovery per installation and year with injection data.

    Self-consumed energy is valued at the peak or off-peak price, and injected energy at the feed-in
    price. Negative readings are clipped to 0, and a meter or pair referenced twice counts once.
    """

    def clip_to_zero(kwh: Column) -> Column:
        return greatest(kwh, lit(0.0))

    packs = materialize(ensure_packed(readings))
    metered_buildings = get_metered_buildings(installations)
    year = F.year("ts").alias("year")
    year_keys = ["installation_id", "year"]
    meters = filter_by_kind(get_referenced_series(installations), INJECTION).select(
        "installation_id", "site_id"
    )
    yearly_injection = (
        unpack_rows(filter_by_kind(packs, INJECTION))
        .groupBy("site_id", year)
        .agg(F.sum(clip_to_zero(col("kwh"))).alias("kwh"))
        .join(meters.distinct(), "site_id")
        .groupBy(*year_keys)
        .agg(stable_sum("kwh").alias("injection_kwh"))
    )
    self_consumed_kwh = clip_to_zero(
        clip_to_zero(col(PRODUCTION)) - clip_to_zero(col(INJECTION))
    )
    yearly_self_consumption = (
        _align_pair_readings(packs, metered_buildings)
        .groupBy(*METER_PAIR_KEYS, year, tariff.is_peak("ts").alias("is_peak"))
        .agg(F.sum(self_consumed_kwh).alias("kwh"))
        .join(metered_buildings.drop("building_no").distinct(), METER_PAIR_KEYS)
        .groupBy(*year_keys)
        .agg(
            stable_sum(when(col("is_peak"), col("kwh"))).alias("peak_kwh"),
            stable_sum(when(~col("is_peak"), col("kwh"))).alias("offpeak_kwh"),
        )
    )
    revenue = (
        col("injection_kwh") * tariff.feed_in_price("year")
        + col("peak_kwh") * tariff.peak
        + col("offpeak_kwh") * tariff.off_peak
    )
    net_cost = col("brief.cost_chf").cast("double") - col("brief.subsidy_chf")
    cumulative_revenue = F.sum("revenue_chf").over(
        Window.partitionBy("installation_id").orderBy("year")
    )
    return (
        yearly_injection.join(yearly_self_consumption, year_keys, "left")
        .fillna(0.0, ["peak_kwh", "offpeak_kwh"])
        .withColumn("revenue_chf", revenue)
        .join(
            installations.select("installation_id", net_cost.alias("net_cost")),
            "installation_id",
        )
        .withColumn("recovered_pct", safe_divide(100 * cumulative_revenue, "net_cost"))
        .drop("net_cost")
    )


def _get_production_sites(installations: DataFrame) -> DataFrame:
    """Return each installation's distinct production sites, site count and fact sheet values."""
    plants = filter_by_kind(get_referenced_series(installations), PRODUCTION).select(
        "installation_id", "site_id"
    )
    site_ids = array_distinct(array_compact("buildings.site_ids.production"))
    fact_sheets = installations.select(
        "installation_id",
        array_size(site_ids).cast("bigint").alias("n_sites"),
        "brief.kwp",
        "brief.kwh_per_year",
    )
    return plants.distinct().join(fact_sheets, "installation_id")


def _aggregate_years(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*SERIES_KEYS, F.year("ts").alias("year")).agg(
        count("*").alias("n_readings"), F.sum("kwh").alias("kwh")
    )


def installation_yield(readings: DataFrame, installations: DataFrame) -> DataFrame:
    """Compare each installation's yearly production with its peak power and stated annual yield."""
    days_in_year = dayofyear(make_date("year", lit(12), lit(31)))
    expected_readings = col("n_sites") * SLOTS_PER_DAY * days_in_year
    return (
        _aggregate_years(filter_by_kind(readings, PRODUCTION))
        .join(_get_production_sites(installations), "site_id")
        .groupBy("installation_id", "year", "n_sites", "kwp", "kwh_per_year")
        .agg(stable_sum("kwh").alias("kwh"), F.sum("n_readings").alias("n_readings"))
        .select(
            "installation_id",
            "year",
            "n_sites",
            "kwh",
            safe_divide("kwh", "kwp").alias("kwh_per_kwp"),
            safe_divide(100 * col("kwh"), col("kwh_per_year").cast("double")).alias(
                "pct_of_stated"
            ),
            (100 * col("n_readings") / expected_readings).alias("coverage_pct"),
        )
    )


def performance_ratio(site_days: DataFrame, installations: DataFrame) -> DataFrame:
    """Compute each installation's monthly output per kWp and unit of irradiation.

    Only days on which all of its production sites appear in ``site_days`` are included.
    """
    complete_days = (
        site_days.join(_get_production_sites(installations), "site_id")
        .groupBy("installation_id", "kwp", "n_sites", "reading_date")
        .agg(
            count("*").alias("n_measured"),
            F.sum("kwh").alias("kwh"),
            avg("sun").alias("sun"),
        )
        .filter(col("n_measured") == col("n_sites"))
    )
    return (
        complete_days.groupBy(
            "installation_id",
            "kwp",
            clock.month_of("reading_date").alias("month_start"),
        )
        .agg(
            count("*").alias("n_days"),
            stable_sum("kwh").alias("kwh"),
            F.sum("sun").alias("kwh_m2"),
        )
        .withColumn(
            "performance_ratio", safe_divide(safe_divide("kwh", "kwp"), "kwh_m2")
        )
        .drop("kwp")
    )


def portfolio_rollup(readings: DataFrame, installations: DataFrame) -> DataFrame:
    """Roll up energy by site, installation and portfolio, per year and overall.

    Series are deduplicated per entity, so a shared meter counts in each of its installations but
    only once in the portfolio.
    """
    entity_by_level = create_map(
        *(lit("site"), col("site_id")),
        *(lit("installation"), col("installation_id")),
        *(lit("portfolio"), lit("all")),
    )
    memberships = get_referenced_series(installations).select(
        *SERIES_KEYS, explode(entity_by_level).alias("level", "entity_id")
    )
    periods = array(format_string("%04d", "year"), lit("all"))
    return (
        _aggregate_years(readings)
        .withColumn("period", explode(periods))
        .groupBy(*SERIES_KEYS, "period")
        .agg(F.sum("kwh").alias("kwh"))
        .join(memberships.distinct(), SERIES_KEYS)
        .groupBy("level", "entity_id", "kind", "period")
        .agg(count("*").alias("n_series"), sum_as_mwh("kwh").alias("mwh"))
    )
