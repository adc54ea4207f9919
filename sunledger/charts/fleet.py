"""Published charts: the timeline, the annual overviews and three charts per series."""

from datetime import date
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    dayofyear,
    explode,
    format_string,
    greatest,
    least,
    lit,
    make_date,
    min_by,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from sunledger.charts import marks as m
from sunledger.charts.svg import HATCH_FILL, write_charts
from sunledger.conventions import INJECTION, PRODUCTION, SERIES_KEYS, SLOTS_PER_HOUR
from sunledger.functions import clock, map_lookup
from sunledger.functions.arrays import aggregate_by_index
from sunledger.operators.catalog import DISPLAY_ORDER
from sunledger.operators.ordering import with_row_number
from sunledger.operators.profiles import unpivot_seasons, get_season_names
from sunledger.sources.folders import materialize
from sunledger.sources.outputs import Outputs

KIND_LABELS = {INJECTION: "grid injection", PRODUCTION: "production"}
TIMELINE_ROW_HEIGHT = 34
BAR_HALF_WIDTH = 0.2

# Fleet-wide charts are paginated so that image size stays bounded as the fleet grows.
TIMELINE_PAGE_SIZE = 25
OVERVIEW_PAGE_SIZE = 8
_PAGE_SUFFIX_PATTERN = r"\.page(\d+)\z"


def draw_fleet_charts(
    outputs: Outputs, sites: DataFrame, folder: str, today: date
) -> DataFrame:
    """Write every chart in ``chart_list`` and return its rows with ``page, file_name, n_bytes``."""
    chart_list = outputs.read("chart_list")
    kind_label = map_lookup(KIND_LABELS, "kind")
    charts = chart_list.join(
        sites.select("site_id", "site_name"), "site_id", "left"
    ).withColumns(
        {"panel": lit(0), "subject": concat_ws(": ", m.site_label(), kind_label)}
    )
    drawings = [
        _build_placeholder_charts(charts.filter("placeholder")),
        _build_timeline_chart(outputs.read("site_timeline"), today),
        _build_overview_charts(
            outputs, sites, _filter_charts_with_data(charts, "annual_overview"), today
        ),
        _build_monthly_charts(
            outputs.read("monthly_by_year"), _filter_charts_with_data(charts, "monthly")
        ),
        _build_daily_profile_charts(
            outputs.read("typical_day"), _filter_charts_with_data(charts, "typical_day")
        ),
        _build_heatmaps(
            outputs.read("heatmap"),
            outputs.read("heatmap_scale"),
            _filter_charts_with_data(charts, "heatmap"),
        ),
    ]
    page = coalesce(
        regexp_extract("chart_name", _PAGE_SUFFIX_PATTERN, 1).try_cast("int"), lit(1)
    )
    chart_name = regexp_replace("chart_name", _PAGE_SUFFIX_PATTERN, "").alias(
        "chart_name"
    )
    files = write_charts(drawings, folder).select(
        chart_name, page.alias("page"), "file_name", "n_bytes"
    )
    return chart_list.join(files, "chart_name")


def _build_chart_name(chart_type: str, key_cols: list[str]) -> Column:
    site, kind = (col(name) if name in key_cols else lit(None) for name in SERIES_KEYS)
    return concat_ws("_", site, lit(chart_type), kind)


def _filter_charts_with_data(charts: DataFrame, chart_type: str) -> DataFrame:
    return charts.filter(
        ~col("placeholder")
        & (col("chart_name") == _build_chart_name(chart_type, SERIES_KEYS))
    )


def _assign_to_panel(
    df: DataFrame, chart_type: str, key_cols: list[str] = SERIES_KEYS, panel: int = 0
) -> DataFrame:
    return df.withColumns(
        {"chart_name": _build_chart_name(chart_type, key_cols), "panel": lit(panel)}
    )


def _add_page_suffix(df: DataFrame) -> DataFrame:
    """Append ``.page<n>`` to the chart name for every ``page`` after the first."""
    suffix = when(col("page") > 1, format_string(".page%d", "page"))
    return df.withColumn("chart_name", concat_ws("", "chart_name", suffix))


def _build_placeholder_charts(charts: DataFrame) -> m.Drawing:
    blank_axis = m.fixed_axis(0, 1, {})
    panels = m.panels(
        charts, col("subject"), height=120, x_axis=blank_axis, y_axis=blank_axis
    )
    return m.Drawing(
        [panels], [m.marks(charts, "label", (0.5,), (0.5,), text="No data available")]
    )


def _build_timeline_chart(timeline: DataFrame, today: date) -> m.Drawing:
    page = ceil(col("timeline_position") / TIMELINE_PAGE_SIZE)
    plants = _add_page_suffix(
        _assign_to_panel(timeline.withColumn("page", page), "timeline", [])
    )
    end_x = m.to_fractional_year(lit(today))
    row_y = (col("page") - 1) * TIMELINE_PAGE_SIZE - col("timeline_position")
    start_label = coalesce(clock.month_label("start_date"), lit("an unknown date"))
    caption = format_string("%s, since %s", m.site_label(), start_label)
    n_plants = greatest(count("*"), lit(1)).alias("n_plants")
    n_pages = ceil(col("n_plants") / TIMELINE_PAGE_SIZE)
    pages = timeline.agg(n_plants).withColumn(
        "page", explode(sequence(lit(1), n_pages))
    )
    n_rows = least(
        col("n_plants") - (col("page") - 1) * TIMELINE_PAGE_SIZE,
        lit(TIMELINE_PAGE_SIZE),
    )
    panel = m.panels(
        _add_page_suffix(_assign_to_panel(pages, "timeline", [])),
        format_string("Solar plants online, page %d of %d", "page", n_pages),
        height=n_rows * TIMELINE_ROW_HEIGHT,
        y_axis=m.fixed_axis(-n_rows, 0, {}),
    )
    start_x = m.to_fractional_year(col("start_date"))
    bars = m.marks(
        plants,
        "bar",
        (start_x, end_x),
        (row_y + 0.1, row_y + 0.4),
        colour=col("site_colour"),
    )
    captions = m.marks(plants, "caption", (end_x,), (row_y + 0.4,), text=caption)
    return m.Drawing([panel], [bars, captions])


def _paginate_overview(overview: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each site's ``position`` and ``page``, and rebase each page's stacks to start at 0."""
    series = (
        overview.select(*SERIES_KEYS).distinct().join(sites.drop("files"), "site_id")
    )
    ranked_series = with_row_number(series, "position", ["kind"], DISPLAY_ORDER)
    baseline = min_by("stack_bottom", "position").over(
        Window.partitionBy("kind", "year", "page")
    )
    segments = (
        overview.join(ranked_series, SERIES_KEYS)
        .withColumn("page", ceil(col("position") / OVERVIEW_PAGE_SIZE))
        .withColumns(
            {name: col(name) - baseline for name in ("stack_bottom", "stack_top")}
        )
    )
    return materialize(
        _add_page_suffix(_assign_to_panel(segments, "annual_overview", ["kind"]))
    )


def _build_overview_charts(
    outputs: Outputs, sites: DataFrame, charts: DataFrame, today: date
) -> m.Drawing:
    """Build stacked bars with a few labelled sites per page. Page 1 also shows fleet totals."""
    overview = outputs.read("annual_overview").filter(col("kind").isin(*KIND_LABELS))
    segments = _paginate_overview(overview, sites)
    colour = col("site_colour")
    legend_entries = collect_set(
        struct("position", m.key(m.site_label(), colour).alias("key"))
    )
    pages = segments.groupBy("chart_name", "panel", "kind", "page")
    site_panels = m.panels(
        pages.agg(sort_array(legend_entries)["key"].alias("keys")),
        format_string(
            "Annual %s by site (MWh), page %d", map_lookup(KIND_LABELS, "kind"), "page"
        ),
        height=360,
        legend=col("keys"),
        note=f"Hatched: a year with an outage of two days or more. Pale and *: up to {today}.",
    )
    fleet_panels = m.panels(
        charts.withColumn("panel", lit(1)), "All sites together (MWh)", height=150
    )

    year, total = col("year"), col("total_mwh")
    x_range = (year - BAR_HALF_WIDTH, year + BAR_HALF_WIDTH)
    y_range = (col("stack_bottom"), col("stack_top"))
    tooltip = format_string("%s, %d: %.3f MWh", m.site_label(), year, "mwh")
    opacity = when(col("is_partial"), 0.55)
    totals = _assign_to_panel(
        outputs.read("annual_totals"), "annual_overview", ["kind"], panel=1
    )
    total_label = format_string(
        "%.1f%s", total, when(col("is_partial"), " *").otherwise("")
    )
    irradiance_drawing = _build_sunshine_panel(
        outputs, totals.filter(col("kind") == PRODUCTION)
    )
    marks = [
        # Zero-height bars reserve space for empty years, so that all panels line up.
        m.marks(
            segments,
            "bar",
            x_range,
            y_range,
            colour=colour,
            text=tooltip,
            opacity=opacity,
        ),
        m.marks(
            segments.filter("has_gap"),
            "bar",
            x_range,
            y_range,
            colour=HATCH_FILL,
            text=tooltip,
            layer=2,
        ),
        m.marks(totals, "bar", x_range, (0, total), colour=m.ENERGY, opacity=opacity),
        m.marks(totals, "label", (year,), (total,), text=total_label, layer=3),
    ]
    return m.Drawing(
        [site_panels, fleet_panels, *irradiance_drawing.panels],
        marks + irradiance_drawing.marks,
    )


def _build_sunshine_panel(outputs: Outputs, totals: DataFrame) -> m.Drawing:
    """Build an irradiance panel below the production overview, if any year has irradiance data."""
    irradiance, year = col("kwh_m2"), col("year")
    annual_means = (
        outputs.read("annual_with_irradiance")
        .groupBy("year")
        .agg(avg(irradiance).alias("kwh_m2"))
    )
    annual_df = _assign_to_panel(
        totals.join(annual_means, "year", "left"), "annual_overview", ["kind"], panel=2
    )
    panels_with_data = (
        annual_df.filter(irradiance.isNotNull())
        .select("chart_name", "panel")
        .distinct()
    )
    height = coalesce(irradiance, lit(0.0))
    text = when(irradiance.isNull(), "unknown").otherwise(
        format_string("%.0f", irradiance)
    )
    panel = m.panels(
        panels_with_data, "Annual sunshine, mean of the locations (kWh/m²)", height=150
    )
    bars = m.marks(
        annual_df,
        "bar",
        (year - BAR_HALF_WIDTH, year + BAR_HALF_WIDTH),
        (0, height),
        colour=m.SUNSHINE,
    )
    labels = m.marks(annual_df, "label", (year,), (height,), text=text, layer=2)
    return m.Drawing([panel], [bars, labels])


def _build_monthly_charts(monthly_df: DataFrame, charts: DataFrame) -> m.Drawing:
    monthly_df = m.with_year_colour(_assign_to_panel(monthly_df, "monthly"))
    panels = m.panels(
        charts.join(
            monthly_df.groupBy("chart_name").agg(m.year_legend()), "chart_name"
        ),
        format_string("%s by month (MWh)", "subject"),
        x_axis=m.month_axis(),
        legend=col("legend"),
    )
    return m.Drawing([panels], m.year_lines(monthly_df, "mwh"))


def _build_daily_profile_charts(profiles: DataFrame, charts: DataFrame) -> m.Drawing:
    colours = dict(zip(get_season_names(profiles), cycle(m.CATEGORICAL_PALETTE)))
    panels = m.panels(
        charts,
        format_string("%s on a typical day (kW)", "subject"),
        x_axis=m.fixed_axis(
            0, 24, {hour: f"{hour:02d}:00" for hour in range(0, 25, 2)}
        ),
        legend=array(*(m.key(season, colour) for season, colour in colours.items())),
    )
    points = unpivot_seasons(profiles).withColumn(
        "colour", map_lookup(colours, "season")
    )
    curves = m.lines(
        _assign_to_panel(points, "typical_day"),
        "slot",
        "kw",
        "season",
        1 / SLOTS_PER_HOUR,
    )
    return m.Drawing([panels], [curves])


def _build_heatmaps(
    cells: DataFrame, scales: DataFrame, charts: DataFrame
) -> m.Drawing:
    scale_max = col("p98")
    legend_entries = [
        m.key(
            format_string("%.3g kWh", scale_max * fraction),
            m.sequential_colour(lit(fraction)),
        )
        for fraction in (0.0, 0.25, 0.5, 0.75, 1.0)
    ]
    heatmaps = charts.join(scales, SERIES_KEYS).join(
        cells.select(*SERIES_KEYS, "year").distinct(), SERIES_KEYS
    )
    month_ticks = {
        16 + 30.5 * index: month for index, month in enumerate(m.MONTH_LABELS)
    }
    year_end = dayofyear(make_date("year", lit(12), lit(31))) + 1
    panels = m.panels(
        heatmaps,
        format_string("%s in %d (kWh per quarter hour)", "subject", "year"),
        height=288,
        x_axis=m.fixed_axis(1, year_end, month_ticks),
        y_axis=m.fixed_axis(
            0, 24, {hour: f"{hour:02d}:00" for hour in range(0, 25, 3)}
        ),
        legend=array(*legend_entries, m.key("no data", m.MUTED_COLOUR)),
    )
    # Pack each day's 24 cells into a single mark.
    hourly_kwh = aggregate_by_index("max(mean_kwh)", "hour", 24).alias("hours")
    daily_df = _assign_to_panel(
        cells.groupBy(*SERIES_KEYS, "day_of_year")
        .agg(hourly_kwh)
        .join(scales, SERIES_KEYS),
        "heatmap",
    )
    day = col("day_of_year")
    colours = array_join(
        transform("hours", lambda kwh: m.sequential_colour(kwh / scale_max)), ";", ""
    )
    background = m.marks(heatmaps, "bar", (1, year_end), (0, 24), colour=m.MUTED_COLOUR)
    strips = m.marks(
        daily_df, "strip", (day, day + 1), (0, 24), colour=colours, layer=2
    )
    return m.Drawing([panels], [background, strips])
