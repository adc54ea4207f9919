"""Compare production with solar irradiance.

Throughout this module, ``production`` is the output of :func:`monthly_production` and
``irradiance`` is monthly irradiance per location.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_contains_key,
    month,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    try_element_at,
    when,
    year,
)

from sunledger.conventions import COMPARISON_YEARS, PRODUCTION
from sunledger.functions.arrays import collect_map
from sunledger.functions.numbers import sum_of_mwh
from sunledger.operators.catalog import with_location
from sunledger.operators.cleaning import filter_by_kind, filter_by_year_range
from sunledger.operators.energy import daily_totals, filter_full_days, observed_months
from sunledger.operators.irradiance import daily_irradiance
from sunledger.operators.periods import fill_months

MIN_PAIRS = 3


def monthly_production(
    readings: DataFrame, years: tuple[int, int] = COMPARISON_YEARS
) -> DataFrame:
    """Compute MWh per plant and month within ``years``. Months without data are null, not 0."""
    observed = observed_months(
        filter_by_year_range(filter_by_kind(readings, PRODUCTION), years)
    )
    return fill_months(observed.select("site_id", "month_start", "mwh"), ["site_id"])


def _with_irradiance(
    production: DataFrame, irradiance: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join each catalogued plant's months to its location's ``kwh_m2``, which is null if unknown."""
    site_months = production.join(sites.select("site_id", "location_id"), "site_id")
    return site_months.join(irradiance, ["location_id", "month_start"], "left")


def irradiance_pairs(
    production: DataFrame, irradiance: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each plant's months that have both production and irradiance data."""
    site_months = _with_irradiance(production, irradiance, sites)
    paired = site_months.filter(col("kwh_m2").isNotNull() & col("mwh").isNotNull())
    return paired.select("site_id", "month_start", "location_id", "kwh_m2", "mwh")


def common_months(
    production: DataFrame, irradiance: DataFrame, sites: DataFrame
) -> DataFrame:
    """Restrict each plant's measured months to those with irradiance data for its location."""
    return irradiance_pairs(production, irradiance, sites).select(*production.columns)


def fit_site_regressions(
    production: DataFrame, irradiance: DataFrame, sites: DataFrame
) -> DataFrame:
    """Fit a least-squares line of ``mwh`` on ``kwh_m2`` per catalogued plant and report coverage.

    ``n_excluded`` counts the null months within the plant's own date range, and ``n_missing`` the
    irradiance months without production data. The fit is null for fewer than three pairs or for
    constant irradiance, and ``r2`` is also null for constant production.
    """
    x = when(col("mwh").isNotNull(), col("kwh_m2"))
    y = when(col("kwh_m2").isNotNull(), col("mwh"))
    can_fit = (count(x) >= MIN_PAIRS) & (F.min(x) < F.max(x))
    fits = (
        _with_irradiance(production, irradiance, sites)
        .groupBy("site_id", "location_id")
        .agg(
            count("*").alias("n_months"),
            count_if(col("mwh").isNull()).alias("n_excluded"),
            sum_of_mwh("mwh").alias("total_mwh"),
            count(x).alias("n_pairs"),
            F.min(x).alias("min_kwh_m2"),
            F.max(x).alias("max_kwh_m2"),
            when(can_fit, regr_slope(y, x)).alias("slope"),
            when(can_fit, regr_intercept(y, x)).alias("intercept"),
            when(can_fit & (F.min(y) < F.max(y)), regr_r2(y, x)).alias("r2"),
        )
    )
    irradiance_counts = irradiance.groupBy("location_id").agg(
        count("*").alias("n_irradiance_months")
    )
    return (
        fits.join(irradiance_counts, "location_id", "left")
        .fillna(0, ["n_irradiance_months"])
        .withColumn("n_missing", col("n_irradiance_months") - col("n_pairs"))
    )


def missing_months(fits: DataFrame) -> DataFrame:
    """Select the count of irradiance months lacking production from :func:`fit_site_regressions`."""
    return fits.select("site_id", "n_irradiance_months", "n_missing")


def irradiance_regression(fits: DataFrame) -> DataFrame:
    """Select each plant's coefficients and goodness of fit from :func:`fit_site_regressions`."""
    return fits.select("site_id", "n_pairs", "n_excluded", "slope", "intercept", "r2")


def regression_line(fits: DataFrame, points: int = 100) -> DataFrame:
    """Evaluate each line from :func:`fit_site_regressions` at evenly spaced points.

    The points span the observed irradiance range, including both endpoints.
    """
    step = (col("max_kwh_m2") - col("min_kwh_m2")) / (points - 1)
    return (
        fits.filter(col("slope").isNotNull())
        .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .withColumn("kwh_m2", col("min_kwh_m2") + col("point_no") * step)
        .withColumn("mwh_fit", col("intercept") + col("slope") * col("kwh_m2"))
        .select("site_id", "point_no", "kwh_m2", "mwh_fit")
    )


def monthly_series(production: DataFrame, irradiance: DataFrame) -> DataFrame:
    """Union production and irradiance as ``source, source_id, month_start, amount``."""

    def to_common_schema(
        df: DataFrame, source: str, id_col: str, amount_col: str
    ) -> DataFrame:
        selected = df.select(lit(source), id_col, "month_start", amount_col)
        return selected.toDF("source", "source_id", "month_start", "amount")

    production_series = to_common_schema(production, PRODUCTION, "site_id", "mwh")
    return production_series.unionByName(
        to_common_schema(irradiance, "irradiance", "location_id", "kwh_m2")
    )


def year_overlay(series: DataFrame) -> DataFrame:
    """Return the non-null months of :func:`monthly_series`, keyed by year and calendar month."""
    return series.filter(col("amount").isNotNull()).select(
        "source",
        "source_id",
        year("month_start").alias("year"),
        month("month_start").alias("month"),
        "amount",
    )


def monthly_climatology(series: DataFrame) -> DataFrame:
    """Average each calendar month of :func:`monthly_series` across years.

    A calendar month with no rows in the series is 0; one with only null amounts is null.
    """
    monthly_means = series.groupBy(
        "source", "source_id", month("month_start").alias("month")
    ).agg(avg("amount").alias("mean_amount"))
    has_month = map_contains_key("by_month", col("month"))
    mean_amount = when(has_month, try_element_at("by_month", "month")).otherwise(0.0)
    return (
        monthly_means.groupBy("source", "source_id")
        .agg(collect_map("month", "mean_amount").alias("by_month"))
        .withColumn("month", explode(sequence(lit(1), lit(12))))
        .select("source", "source_id", "month", mean_amount.alias("mean_amount"))
    )


def site_days(
    readings: DataFrame, irradiance_samples: DataFrame, sites: DataFrame
) -> DataFrame:
    """Join daily production and irradiance per plant, keeping days with enough data for both.

    Returns ``site_id, reading_date, kwh, max_kwh, sun``. There are at most 366 rows per plant and
    year, so it is safe to partition a window or fit a model by plant.
    """
    daily_production = with_location(
        filter_full_days(daily_totals(filter_by_kind(readings, PRODUCTION))), sites
    )
    joined = daily_production.join(
        daily_irradiance(irradiance_samples), ["location_id", "reading_date"]
    )
    return joined.select("site_id", "reading_date", "kwh", "max_kwh", "sun")
