"""Derive each chart's source table from the stored aggregates."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, inline, lit

from sunledger.conventions import KINDS, SERIES_KEYS
from sunledger.operators import catalog, energy, overview, profiles
from sunledger.session import small_tasks, task_count
from sunledger.sources.outputs import Outputs

# Tables computed by this stage. ``typical_day`` and ``heatmap`` are passed through unchanged.
DERIVED_TABLES = (
    "site_timeline",
    "annual_overview",
    "annual_totals",
    "annual_with_irradiance",
    "monthly_by_year",
    "heatmap_scale",
)

# Maps each per-series chart to its source table.
SERIES_CHARTS = {
    "monthly": "monthly_by_year",
    "typical_day": "typical_day",
    "heatmap": "heatmap",
}


def write_chart_tables(
    aggregates: Outputs,
    sites: DataFrame,
    charts: Outputs,
    today: date,
    colours: DataFrame | None = None,
) -> None:
    """Overwrite every chart table and ``chart_list``. A missing aggregate is treated as empty.

    The timeline and the overview include each site's colour, which ``colours`` can override.
    """

    def with_site_colour(df: DataFrame) -> DataFrame:
        return df.join(catalog.assign_site_colours(sites, colours), "site_id")

    read_aggregate = aggregates.read_or_empty
    annual = read_aggregate("annual_energy")
    gaps = read_aggregate("completeness_json").select(*SERIES_KEYS, inline("gaps"))
    yearly_totals = energy.yearly_totals(read_aggregate("monthly_totals"))
    with small_tasks(charts.spark, task_count(read_aggregate("heatmap"))):
        tables = charts.write_all(
            annual_overview=lambda: with_site_colour(
                overview.annual_overview(annual, gaps, sites, today)
            ),
            site_timeline=lambda: with_site_colour(catalog.site_timeline(sites, today)),
            annual_totals=lambda: overview.annual_totals(yearly_totals, today),
            annual_with_irradiance=lambda: overview.annual_with_irradiance(
                annual, read_aggregate("annual_irradiance"), sites
            ),
            monthly_by_year=lambda: energy.monthly_by_year(
                read_aggregate("monthly_energy")
            ),
            heatmap_scale=lambda: profiles.heatmap_scale(read_aggregate("heatmap")),
            typical_day=lambda: read_aggregate("typical_day"),
            heatmap=lambda: read_aggregate("heatmap"),
        )
        charts.write("chart_list", chart_list(tables, sites))


def chart_list(tables: dict[str, DataFrame], sites: DataFrame) -> DataFrame:
    """List every chart with its point count. Empty charts, except the timeline, are placeholders."""

    def select_point_counts(
        df: DataFrame, chart: str, keys: list[str], points_per_row: int
    ) -> DataFrame:
        return df.select(
            lit(chart).alias("chart"), *keys, lit(points_per_row).alias("n_points")
        )

    single_row_df = sites.sparkSession.range(1, numPartitions=1)
    kinds = single_row_df.select(explode(lit(list(KINDS))).alias("kind"))
    # Seed each chart with a zero-point row so that it is listed even when it has no data.
    point_counts = [
        select_point_counts(single_row_df, "timeline", [], 0),
        select_point_counts(tables["site_timeline"], "timeline", [], 1),
        select_point_counts(kinds, "annual_overview", ["kind"], 0),
        select_point_counts(tables["annual_overview"], "annual_overview", ["kind"], 1),
    ]
    for chart, table in SERIES_CHARTS.items():
        points_per_row = (
            len(profiles.get_season_names(tables[table]))
            if table == "typical_day"
            else 1
        )
        point_counts.append(
            select_point_counts(
                catalog.explode_site_kinds(sites), chart, SERIES_KEYS, 0
            )
        )
        point_counts.append(
            select_point_counts(tables[table], chart, SERIES_KEYS, points_per_row)
        )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), point_counts)
        .groupBy("chart", *SERIES_KEYS)
        .agg(
            F.sum("n_points").alias("n_points"),
            (F.min("n_points") == 0).alias("is_listed"),
        )
        .filter("is_listed")
        .select(
            concat_ws("_", "site_id", "chart", "kind").alias("chart_name"),
            *SERIES_KEYS,
            ((col("n_points") == 0) & (col("chart") != "timeline")).alias(
                "placeholder"
            ),
            "n_points",
        )
    )
