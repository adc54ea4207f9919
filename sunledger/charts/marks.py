"""Builders for the two tables that describe a chart: its panels and the marks drawn in them.

Both are keyed by ``chart_name`` and ``panel``. Mark coordinates are in data units.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_set,
    dayofyear,
    floor,
    format_string,
    get,
    greatest,
    lit,
    log10,
    nullif,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from sunledger.functions.numbers import clamp
from sunledger.functions.text import strip

# Categorical colours are assigned in order; sequential colours run from low to high values.
CATEGORICAL_PALETTE = (
    "#2a78d6 #eb6834 #1baf7a #eda100 #e87ba4 #008300 #4a3aa7 #e34948".split()
)
SEQUENTIAL_PALETTE = (
    "#cde2fb #b7d3f6 #9ec5f4 #86b6ef #6da7ec #5598e7 #3987e5 "
    "#2a78d6 #256abf #1c5cab #184f95 #104281 #0d366b"
).split()
ENERGY, SUNSHINE = CATEGORICAL_PALETTE[:2]
MUTED_COLOUR = "#b5b4ad"
TEXT_COLOUR = "#52514e"

MONTH_LABELS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

Value = Column | str | float | None

_AXIS_SCHEMA = (
    "struct<low: double, high: double, ticks: array<struct<at: double, label: string>>>"
)
_LEGEND_SCHEMA = "array<struct<label: string, colour: string>>"


class Drawing(NamedTuple):
    """The :func:`panels` and :func:`marks` DataFrames for one or more charts."""

    panels: list[DataFrame]
    marks: list[DataFrame]


def site_label() -> Column:
    """Return the site name, falling back to the site id if the name is blank."""
    return coalesce(nullif(strip("site_name"), lit("")), "site_id")


def to_fractional_year(day: Column) -> Column:
    """Convert a date to a fractional year."""
    return year(day) + (dayofyear(day) - 1) / 366


def sequential_colour(fraction: Column) -> Column:
    """Map a fraction between 0 and 1 to a colour in the sequential palette."""
    index = floor(clamp(fraction, 0.0, 1.0) * (len(SEQUENTIAL_PALETTE) - 1) + 0.5)
    return get(lit(SEQUENTIAL_PALETTE), index.cast("int"))


def fixed_axis(low: Value, high: Value, ticks: dict[float, str]) -> Column:
    """Build an axis with fixed bounds and the given tick positions and labels."""
    positions = lit([float(value) for value in ticks])
    labels = lit(list(ticks.values()))
    return struct(lit(low), lit(high), arrays_zip(positions, labels)).cast(_AXIS_SCHEMA)


def auto_axis(low: Column, high: Column, min_step: float) -> Column:
    """Build an axis with up to ten ticks, spaced by 1, 2 or 5 times a power of ten."""
    raw_step = greatest((high - low) / 10, lit(min_step))
    magnitude = F.pow(lit(10.0), floor(log10(raw_step)))
    step = magnitude * coalesce(
        *(when(magnitude * n >= raw_step, n) for n in (1, 2, 5)), lit(10)
    )

    def build_tick(index: Column) -> Column:
        label = call_function("format_number", index * step, lit("0.######"))
        return struct((index * step).alias("at"), label.alias("label"))

    indices = sequence(floor(low / step), floor(high / step))
    ticks = F.filter(transform(indices, build_tick), lambda tick: tick["at"] >= low)
    return struct(low, high, ticks).cast(_AXIS_SCHEMA)


def month_axis() -> Column:
    """Build an axis for months 1 to 12."""
    return fixed_axis(0.5, 12.5, dict(enumerate(MONTH_LABELS, start=1)))


def key(label: Value, colour: Value) -> Column:
    """Build a legend entry."""
    return struct(lit(label).cast("string").alias("label"), lit(colour).alias("colour"))


def panels(
    df: DataFrame,
    title: Value,
    *,
    height: Value = 280,
    x_axis: Column | None = None,
    y_axis: Column | None = None,
    legend: Column | None = None,
    note: Value = None,
) -> DataFrame:
    """Build one panel per row. An omitted axis is fitted to the panel's marks."""
    return df.select(
        "chart_name",
        "panel",
        lit(title).alias("title"),
        lit(height).cast("bigint").alias("height"),
        lit(x_axis).cast(_AXIS_SCHEMA).alias("x_axis"),
        lit(y_axis).cast(_AXIS_SCHEMA).alias("y_axis"),
        coalesce(lit(legend).cast(_LEGEND_SCHEMA), array()).alias("legend"),
        lit(note).cast("string").alias("note"),
    )


def marks(
    df: DataFrame,
    shape: str,
    x: tuple[Value, ...],
    y: tuple[Value, ...],
    *,
    colour: Value = TEXT_COLOUR,
    text: Value = None,
    opacity: Value = None,
    layer: int = 1,
) -> DataFrame:
    """Build one mark per row, dropping rows with a missing coordinate. Higher layers draw on top.

    A ``bar`` or ``line`` takes two values each for ``x`` and ``y``. A ``dot``, a centred ``label``
    and a right-aligned ``caption`` take one. For bars and dots, ``text`` is the tooltip. A
    ``strip`` is a bar split into equal cells; its ``colour`` is a semicolon-separated list of cell
    colours, from bottom to top.
    """
    coords = {"x0": x[0], "x1": x[-1], "y0": y[0], "y1": y[-1]}
    return df.select(
        "chart_name",
        "panel",
        lit(layer).alias("layer"),
        lit(shape).alias("shape"),
        *(lit(value).cast("double").alias(name) for name, value in coords.items()),
        lit(colour).alias("colour"),
        lit(text).cast("string").alias("text"),
        lit(opacity).cast("double").alias("opacity"),
    ).dropna(subset=list(coords))


def with_year_colour(df: DataFrame) -> DataFrame:
    """Add a ``colour`` column that darkens from a chart's first ``year`` to its last."""
    chart_window = Window.partitionBy("chart_name")
    first_year = F.min("year").over(chart_window)
    last_year = F.max("year").over(chart_window)
    relative_age = coalesce(
        try_divide(last_year - col("year"), last_year - first_year), lit(0.3)
    )
    return df.withColumn("colour", sequential_colour(1 - 0.75 * relative_age))


def year_legend() -> Column:
    """Aggregate the output of :func:`with_year_colour` into a legend."""
    return sort_array(collect_set(key(col("year"), col("colour")))).alias("legend")


def lines(df: DataFrame, x: str, y: str, by: str, x_unit: float = 1.0) -> DataFrame:
    """Build one line per ``by`` value in its ``colour``.

    Lines have a gap wherever an integer ``x`` has no ``y``.
    """
    next_point_window = (
        Window.partitionBy("chart_name", "panel", by).orderBy(x).rangeBetween(1, 1)
    )
    x_range = (col(x) * x_unit, (col(x) + 1) * x_unit)
    y_range = (col(y), F.max(y).over(next_point_window))
    return marks(df, "line", x_range, y_range, colour=col("colour"))


def year_lines(df: DataFrame, value_col: str) -> list[DataFrame]:
    """Build monthly lines and dots for each year from the output of :func:`with_year_colour`."""
    tooltip = format_string("%d-%02d: %.3f", "year", "month", value_col)
    point = (col("month"),), (col(value_col),)
    dots = marks(df, "dot", *point, colour=col("colour"), text=tooltip, layer=2)
    return [lines(df, "month", value_col, by="year"), dots]
