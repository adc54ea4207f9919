"""Daily profiles per series: the typical day of each season and the annual heatmap."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    coalesce,
    col,
    count,
    dayofyear,
    explode,
    explode_outer,
    first,
    from_json,
    hour,
    lit,
    map_from_arrays,
    max_by,
    percentile,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
    year,
)

from sunledger.conventions import (
    SEASONS,
    SERIES_KEYS,
    SLOTS_PER_DAY,
    SLOTS_PER_HOUR,
    Seasons,
)
from sunledger.functions import clock, named
from sunledger.functions.arrays import aggregate_by_index, collect_map
from sunledger.functions.numbers import KWH_DECIMALS
from sunledger.operators.packing import aggregate_by_slot
from sunledger.operators.periods import fill_days

# A heatmap's colour scale is capped at this quantile of its positive cells, or 1 if there are none.
SCALE_QUANTILE = 0.98
DEFAULT_SCALE = 1.0


def typical_day(readings: DataFrame, seasons: Seasons = SEASONS) -> DataFrame:
    """Compute mean power in kW per series and quarter hour, with one column per season.

    Slots without readings are 0. Seasons may overlap and need not cover every month. Season names
    are used verbatim as column names.
    """
    output_cols = [*SERIES_KEYS, "slot", *seasons]
    if len({name.lower() for name in output_cols}) < len(output_cols) or not seasons:
        raise ValueError(
            f"a typical day needs seasons, and distinct column names: {output_cols}"
        )
    seasons_by_month = [
        [
            season_id
            for season_id, months in enumerate(seasons.values())
            if month in months
        ]
        for month in range(1, 13)
    ]
    season_ids = from_json(lit(str(seasons_by_month)), "array<array<int>>")[
        F.month("ts") - 1
    ]
    seasonal_readings = readings.select(
        *SERIES_KEYS,
        "kwh",
        clock.slot_of_day("ts").alias("slot"),
        explode_outer(season_ids).alias("season"),
    )
    season_slot_key = col("season") * SLOTS_PER_DAY + col("slot")
    season_cols = [
        coalesce(
            try_element_at("means", col("slot") + season_id * SLOTS_PER_DAY), lit(0.0)
        )
        for season_id in range(len(seasons))
    ]
    return (
        aggregate_by_slot(
            seasonal_readings,
            [*SERIES_KEYS, "season"],
            kw=f"avg(kwh * {SLOTS_PER_HOUR})",
        )
        .fillna(-1, ["season"])
        .groupBy(*SERIES_KEYS)
        .agg(collect_map(season_slot_key, "kw").alias("means"))
        .withColumn("slot", explode(sequence(lit(0), lit(SLOTS_PER_DAY - 1))))
        .select(*SERIES_KEYS, "slot", *season_cols)
        .toDF(*output_cols)
    )


def get_season_names(typical_days: DataFrame) -> list[str]:
    """Return the season column names of a :func:`typical_day` result."""
    return typical_days.drop(*SERIES_KEYS, "slot").columns


def unpivot_seasons(typical_days: DataFrame) -> DataFrame:
    """Unpivot a :func:`typical_day` result to one ``kw`` per series, ``season`` and ``slot``."""
    seasons = get_season_names(typical_days)
    kw_by_season = map_from_arrays(lit(seasons), array(*map(named, seasons)))
    return typical_days.select(
        *SERIES_KEYS, "slot", explode(kw_by_season).alias("season", "kw")
    )


def day_curves(
    readings: DataFrame, hourly_agg: str, keys: list[str] = SERIES_KEYS
) -> DataFrame:
    """Aggregate ``n_readings``, ``kwh`` and a ``curve`` per series and ``reading_date``.

    The curve is an array of the SQL aggregate ``hourly_agg`` for each of the 24 hours, with null
    for hours without readings.
    """
    return (
        readings.withColumn("hour", hour("ts"))
        .groupBy(*keys, clock.day_of("ts").alias("reading_date"))
        .agg(
            count("*").alias("n_readings"),
            F.sum("kwh").alias("kwh"),
            aggregate_by_index(hourly_agg, "hour", 24).alias("curve"),
        )
    )


def power_curves(readings: DataFrame) -> DataFrame:
    """Return :func:`day_curves` of hourly mean power in kW."""
    return day_curves(readings, f"avg(kwh * {SLOTS_PER_HOUR})")


def _choose_heatmap_year(energy: Column, today: date) -> Column:
    """Select the latest past year with energy, else the latest with energy, else the latest."""
    has_energy = energy > 0
    return max_by(
        "year", struct(has_energy & (col("year") < today.year), has_energy, "year")
    )


def heatmap_year(annual: DataFrame, today: date) -> DataFrame:
    """Select the year to display in each series' heatmap, based on its annual energy."""
    return annual.groupBy(*SERIES_KEYS).agg(
        _choose_heatmap_year(col("mwh"), today).alias("year")
    )


def heatmap(readings: DataFrame, today: date, dense_days: bool = False) -> DataFrame:
    """Compute mean kWh by hour for each observed day of the year :func:`heatmap_year` selects.

    With ``dense_days``, each missing day between observed days is filled with 24 null cells.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    year_kwh = F.round(
        F.sum("kwh").over(Window.partitionBy(*SERIES_KEYS, "year")), KWH_DECIMALS
    )
    curves = (
        day_curves(readings, "avg(kwh)")
        .repartition(*SERIES_KEYS)
        .withColumn("year", year("reading_date"))
        .withColumn("year_kwh", year_kwh)
        .withColumn(
            "shown_year",
            _choose_heatmap_year(col("year_kwh"), today).over(series_window),
        )
        .filter(col("year") == col("shown_year"))
        .select(*SERIES_KEYS, "reading_date", "curve")
    )
    return _explode_heatmap_cells(
        fill_days(curves, SERIES_KEYS) if dense_days else curves
    )


def heatmap_for_years(readings: DataFrame, years: DataFrame) -> DataFrame:
    """Compute the :func:`heatmap` for a known ``year`` per series, skipping other years' curves.

    Spark pushes the semi-join down to the scan unless that would require shuffling the readings.
    """
    keys = [*SERIES_KEYS, "year"]
    curves = day_curves(readings.withColumn("year", year("ts")), "avg(kwh)", keys)
    return _explode_heatmap_cells(curves.join(years, keys, "left_semi"))


def _explode_heatmap_cells(curves: DataFrame) -> DataFrame:
    null_curve = array_repeat(lit(None).cast("double"), 24)
    return curves.select(
        *SERIES_KEYS,
        year("reading_date").alias("year"),
        F.month("reading_date").alias("month"),
        dayofyear("reading_date").alias("day_of_year"),
        posexplode(coalesce("curve", null_curve)).alias("hour", "mean_kwh"),
    )


def pivot_heatmap(cells: DataFrame) -> DataFrame:
    """Pivot a heatmap to wide format: 24 rows per series and one column per day of the year."""
    by_day = cells.groupBy(*SERIES_KEYS, "year", "hour").pivot(
        "day_of_year", list(range(1, 367))
    )
    return by_day.agg(first("mean_kwh"))


def heatmap_scale(cells: DataFrame) -> DataFrame:
    """Return the upper bound of each heatmap's colour scale and whether any cell is null.

    A heatmap has at most 366 x 24 cells, so the exact percentile is cheap.
    """
    mean_kwh = col("mean_kwh")
    upper_bound = percentile(when(mean_kwh > 0, mean_kwh), SCALE_QUANTILE)
    return cells.groupBy(*SERIES_KEYS).agg(
        coalesce(upper_bound, lit(DEFAULT_SCALE)).alias("p98"),
        bool_or(mean_kwh.isNull()).alias("has_missing"),
    )
