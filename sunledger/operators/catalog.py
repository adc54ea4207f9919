"""Operators on the manually maintained catalog of sites, series and installations."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    datediff,
    format_string,
    inline,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from sunledger.conventions import KINDS, KWH_PER_MWH, PRODUCTION, SERIES_KEYS
from sunledger.functions.numbers import is_finite, stable_sum
from sunledger.operators.cleaning import filter_by_kind
from sunledger.operators.ordering import with_row_number

DISPLAY_ORDER = ["site_order", "site_id"]

_MONTH_PATTERN = r"^\d{4}-(0[1-9]|1[0-2])\z"


def _explode_by_kind(struct_col: str, value_col: str) -> Column:
    """Unpivot a struct with one field per kind into one row per kind."""
    entries = [
        struct(lit(kind).alias("kind"), col(f"{struct_col}.{kind}").alias(value_col))
        for kind in KINDS
    ]
    return inline(array(*entries))


def explode_site_kinds(sites: DataFrame) -> DataFrame:
    """Return one row per site and ``kind``, with its ``file_id`` or null if it has none."""
    return sites.select("*", _explode_by_kind("files", "file_id")).drop("files")


def get_catalogued_series(sites: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_site_kinds` that have a ``file_id``."""
    return explode_site_kinds(sites).filter(col("file_id").isNotNull())


def with_location(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each site's ``location_id``, dropping rows whose site has no location."""
    site_locations = sites.filter(col("location_id").isNotNull()).select(
        "site_id", "location_id"
    )
    return df.join(site_locations, "site_id")


def assign_site_colours(
    sites: DataFrame, overrides: DataFrame | None = None
) -> DataFrame:
    """Assign each site a ``site_colour``: its ``colour`` in ``overrides``, or a generated default.

    The default hue advances by the golden angle with the display order, which keeps adjacent sites
    distinct, and the lightness comes from a hash of the site id. Neither depends on other sites.
    """
    hue = pmod(pmod("site_order", lit(720)) * 137.5, lit(360)).cast("int")
    lightness = 36 + 7 * pmod(xxhash64("site_id"), lit(4))
    default_colour = format_string("hsl(%d,62%%,%d%%)", hue, lightness)
    defaults = sites.select("site_id", default_colour.alias("site_colour"))
    if overrides is None:
        return defaults
    unique_overrides = overrides.groupBy("site_id").agg(F.min("colour").alias("colour"))
    colour = coalesce("colour", "site_colour").alias("site_colour")
    return defaults.join(unique_overrides, "site_id", "left").select("site_id", colour)


def series_catalog(sites: DataFrame) -> DataFrame:
    """Return the catalogued series, numbered in display order within each kind."""
    columns = [*SERIES_KEYS, "file_id", "site_name", "online_since"]
    series = get_catalogued_series(sites).select(*columns, "site_order")
    return with_row_number(series, "kind_position", ["kind"], DISPLAY_ORDER).drop(
        "site_order"
    )


def sites_by_kind(sites: DataFrame, kind: str = PRODUCTION) -> DataFrame:
    """Return the sites that have a series of the given kind. Production sites are solar plants."""
    series = filter_by_kind(get_catalogued_series(sites), kind)
    return series.select(*SERIES_KEYS, "site_name", "online_since", "site_order")


def site_timeline(sites: DataFrame, today: date) -> DataFrame:
    """Return each plant's start date and days online, or nulls if ``online_since`` is invalid."""
    online_since = col("online_since")
    start_date = when(
        online_since.rlike(_MONTH_PATTERN),
        concat(online_since, lit("-01")).try_cast("date"),
    )
    plants = with_row_number(
        sites_by_kind(sites), "timeline_position", ["kind"], DISPLAY_ORDER
    )
    return plants.select(
        "site_id",
        "site_name",
        start_date.alias("start_date"),
        datediff(lit(today), start_date).alias("days_online"),
        "timeline_position",
    )


def series_availability(sites: DataFrame, data: DataFrame) -> DataFrame:
    """Flag whether each site and kind has a ``file_id`` and whether it has any rows in ``data``."""
    measured_series = (
        data.select(*SERIES_KEYS).distinct().withColumn("measured", lit(True))
    )
    return (
        explode_site_kinds(sites)
        .join(measured_series, SERIES_KEYS, "left")
        .select(
            *SERIES_KEYS,
            col("file_id").isNotNull().alias("configured"),
            col("measured").isNotNull().alias("available"),
        )
    )


def explode_buildings(installations: DataFrame) -> DataFrame:
    """Return one row per building: ``installation_id, building_no, building_label, site_ids``."""
    exploded = installations.select(
        "installation_id", posexplode("buildings").alias("index", "it")
    )
    return exploded.select(
        "installation_id",
        (col("index") + 1).alias("building_no"),
        col("it.label").alias("building_label"),
        "it.site_ids",
    )


def get_referenced_series(installations: DataFrame) -> DataFrame:
    """Return one row per building and referenced series, including uncatalogued series."""
    references = explode_buildings(installations).select(
        "*", _explode_by_kind("site_ids", "site_id")
    )
    return references.filter(col("site_id").isNotNull()).drop("site_ids")


def installation_series(installations: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the catalogued series referenced by each building."""
    references = get_referenced_series(installations)
    return references.join(get_catalogued_series(sites), SERIES_KEYS).select(
        *references.columns, "file_id"
    )


def portfolio_totals(installations: DataFrame) -> DataFrame:
    """Aggregate the fact sheets into one row. The figures are nominal, not measured."""
    kwp = col("brief.kwp")
    return installations.agg(
        count("*").alias("n_installations"),
        stable_sum(when(is_finite(kwp), kwp)).alias("kwp"),
        F.sum("brief.area_m2").alias("area_m2"),
        (F.sum("brief.kwh_per_year") / KWH_PER_MWH).alias("mwh_per_year"),
        F.sum("brief.cost_chf").alias("cost_chf"),
    )
