"""Four charts per plant that compare its production with the irradiance at its location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    format_string,
    inline,
    lit,
    struct,
    when,
    year,
)

from sunledger.charts import marks as m
from sunledger.charts.svg import write_charts
from sunledger.conventions import PRODUCTION
from sunledger.functions import clock
from sunledger.sources.outputs import Outputs

PANEL_HEIGHT = 190


def draw_comparison_charts(
    outputs: Outputs, sites: DataFrame, folder: str
) -> DataFrame:
    """Write each plant's ``months``, ``profile``, ``years`` and ``scatter`` charts.

    Return one row per file written.
    """
    site_labels = sites.select("site_id", m.site_label().alias("plant"))
    plants = outputs.read("fits").join(site_labels, "site_id")
    metric_panels = _build_metric_panels(plants)
    monthly_df = metric_panels.join(
        outputs.read("year_overlay"), ["source", "source_id"]
    )
    profile_df = metric_panels.join(
        outputs.read("monthly_climatology"), ["source", "source_id"]
    )
    drawings = [
        _build_time_series_chart(_with_chart_name(monthly_df, "months")),
        _build_profile_chart(_with_chart_name(profile_df, "profile")),
        _build_year_overlay_chart(_with_chart_name(monthly_df, "years")),
        _build_scatter_chart(
            _with_chart_name(plants.withColumn("panel", lit(0)), "scatter"), outputs
        ),
    ]
    return write_charts(drawings, folder)


def _with_chart_name(df: DataFrame, chart_type: str) -> DataFrame:
    return df.withColumn("chart_name", concat("site_id", lit(f"_{chart_type}")))


def _build_metric_panels(plants: DataFrame) -> DataFrame:
    """Return two panels per plant, irradiance above production, because their units differ."""
    irradiance = struct(
        lit(0),
        lit("irradiance"),
        "location_id",
        format_string("Sunshine at %s (kWh/m²)", "location_id"),
        lit(m.SUNSHINE),
    )
    production = struct(
        lit(1),
        lit(PRODUCTION),
        "site_id",
        format_string("%s: production (MWh)", "plant"),
        lit(m.ENERGY),
    )
    panel_schema = "struct<panel: int, source: string, source_id: string, title: string, hue: string>"
    panel_structs = array(irradiance.cast(panel_schema), production.cast(panel_schema))
    return plants.select("site_id", "n_missing", inline(panel_structs))


def _build_time_series_chart(monthly_df: DataFrame) -> m.Drawing:
    chart_window = Window.partitionBy("chart_name")
    month_start = col("year") + (col("month") - 1) / 12
    has_missing_months = (col("source") == PRODUCTION) & (col("n_missing") > 0)
    note = when(
        has_missing_months,
        format_string("%d months of sunshine lack production.", "n_missing"),
    )
    year_axis = m.auto_axis(col("first_year"), col("last_year") + 1, min_step=1.0)
    year_ranges = monthly_df.select(
        *("chart_name", "panel", "title", note.alias("note")),
        F.min("year").over(chart_window).alias("first_year"),
        F.max("year").over(chart_window).alias("last_year"),
    )
    panels = m.panels(
        year_ranges.distinct(),
        col("title"),
        height=PANEL_HEIGHT,
        x_axis=year_axis,
        note=col("note"),
    )
    tooltip = format_string("%d-%02d: %.3f", "year", "month", "amount")
    x_range = (month_start + 0.015, month_start + 0.07)
    bars = m.marks(
        monthly_df, "bar", x_range, (0, col("amount")), colour=col("hue"), text=tooltip
    )
    return m.Drawing([panels], [bars])


def _build_profile_chart(profile_df: DataFrame) -> m.Drawing:
    month, mean = col("month"), col("mean_amount")
    title = format_string("%s, mean of the years", "title")
    panels = m.panels(
        profile_df.filter(month == 1), title, height=PANEL_HEIGHT, x_axis=m.month_axis()
    )
    tooltip = format_string("%.3f", mean)
    x_range = (month - 0.17, month + 0.17)
    bars = m.marks(
        profile_df, "bar", x_range, (0, mean), colour=col("hue"), text=tooltip
    )
    return m.Drawing([panels], [bars])


def _build_year_overlay_chart(monthly_df: DataFrame) -> m.Drawing:
    monthly_df = m.with_year_colour(monthly_df)
    panels = m.panels(
        monthly_df.groupBy("chart_name", "panel", "title").agg(m.year_legend()),
        col("title"),
        height=PANEL_HEIGHT,
        x_axis=m.month_axis(),
        legend=col("legend"),
    )
    return m.Drawing([panels], m.year_lines(monthly_df, "amount"))


def _build_scatter_chart(plants: DataFrame, outputs: Outputs) -> m.Drawing:
    charts = plants.select("site_id", "chart_name", "panel")
    pairs = charts.join(outputs.read("irradiance_pairs"), "site_id")
    pairs = m.with_year_colour(pairs.withColumn("year", year("month_start")))
    fit_note = when(col("r2").isNull(), "No fit").otherwise(
        format_string("R² = %.3f", "r2")
    )
    counts_note = format_string(
        "%d months paired, %d without readings.", "n_pairs", "n_excluded"
    )
    panels = m.panels(
        plants.join(
            pairs.groupBy("chart_name").agg(m.year_legend()), "chart_name", "left"
        ),
        format_string("%s: monthly MWh against sunshine in kWh/m²", "plant"),
        height=360,
        legend=col("legend"),
        note=concat_ws("; ", fit_note, counts_note),
    )
    x_range = (col("min_kwh_m2"), col("max_kwh_m2"))
    fitted_y = tuple(col("intercept") + col("slope") * x for x in x_range)
    regression_line = m.marks(plants, "line", x_range, fitted_y)
    point = (col("kwh_m2"),), (col("mwh"),)
    tooltip = clock.month_label("month_start")
    dots = m.marks(pairs, "dot", *point, colour=col("colour"), text=tooltip, layer=2)
    return m.Drawing([panels], [regression_line, dots])
