"""Render panels and marks as SVG files: fit the axes, compute the layout and write the markup."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    format_string,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    rint,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from sunledger.charts.marks import TEXT_COLOUR, Drawing, Value, auto_axis
from sunledger.sources.files import write_files
from sunledger.sources.folders import materialize

WIDTH, LEFT, RIGHT = 960, 70, 930
TITLE_HEIGHT, LEGEND_ROW, FOOT_HEIGHT = 46, 18, 54
CHARACTER_WIDTH = 7
HATCH_FILL = "url(#hatch)"

_BACKGROUND_COLOUR = "#fcfcfb"
_SVG_HEADER = f"""<svg xmlns="http://www.w3.org/2000/svg" width="{WIDTH}" height="%1$d" \
viewBox="0 0 {WIDTH} %1$d" font-family="sans-serif" font-size="12" fill="{TEXT_COLOUR}">
<style>rect{{shape-rendering:crispEdges}}line{{stroke-linecap:round}}</style>
<pattern id="hatch" width="6" height="6" patternUnits="userSpaceOnUse" \
patternTransform="rotate(45)"><rect width="2" height="6" fill="{_BACKGROUND_COLOUR}"/></pattern>
<rect width="{WIDTH}" height="%1$d" fill="{_BACKGROUND_COLOUR}"/>
"""
_PANEL_KEYS = ["chart_name", "panel"]
_FRAME_LAYER, _CLOSING_LAYER = -1, 99


def write_charts(drawings: list[Drawing], folder: str) -> DataFrame:
    """Write one ``<chart_name>.svg`` per chart, and return ``chart_name, file_name, n_bytes``."""
    panels = [df for drawing in drawings for df in drawing.panels]
    marks = [df for drawing in drawings for df in drawing.marks]
    all_marks = materialize(reduce(DataFrame.unionByName, marks))
    layout_df = materialize(
        _compute_layout(reduce(DataFrame.unionByName, panels), all_marks)
    )
    is_first_panel = col("offset") == 0
    header = when(is_first_panel, format_string(_SVG_HEADER, "chart_height"))

    def to_fragments(df: DataFrame, layer: Value, markup: Value) -> DataFrame:
        file_name = concat("chart_name", lit(".svg")).alias("file_name")
        content = lit(markup).cast("binary").alias("content")
        return df.select(file_name, lit(layer).alias("layer"), "panel", content)

    scales = {"x0": _scale_x, "x1": _scale_x, "y0": _scale_y, "y1": _scale_y}
    scaled_marks = all_marks.join(layout_df, _PANEL_KEYS).withColumns(
        {coord: scale(col(coord)) for coord, scale in scales.items()}
    )
    fragments = (
        to_fragments(layout_df, _FRAME_LAYER, concat_ws("", header, *_frame()))
        .unionByName(to_fragments(scaled_marks, col("layer"), _mark()))
        .unionByName(
            to_fragments(layout_df.filter(is_first_panel), _CLOSING_LAYER, "</svg>\n")
        )
    )
    written_files = write_files(fragments, ["layer", "panel", "content"], folder)
    chart_name = regexp_replace("file_name", r"\.svg\z", "").alias("chart_name")
    return written_files.select(chart_name, "file_name", "n_bytes")


def _compute_layout(panels: DataFrame, marks: DataFrame) -> DataFrame:
    """Fill in missing axes and stack each chart's panels from top to bottom."""
    extents = marks.groupBy(*_PANEL_KEYS).agg(
        F.min(least("x0", "x1")).alias("x_min"),
        F.max(greatest("x0", "x1")).alias("x_max"),
        F.min(least("y0", "y1", lit(0.0))).alias("y_min"),
        F.max(greatest("y0", "y1", lit(0.0))).alias("y_max"),
    )
    margin = greatest((col("x_max") - col("x_min")) * 0.03, lit(0.4))
    y_high = when(col("y_max") > 0, col("y_max") * 1.1).otherwise(1.0)
    auto_x_axis = auto_axis(col("x_min") - margin, col("x_max") + margin, min_step=1.0)
    max_label_length = coalesce(array_max(transform("legend.label", length)), lit(0))
    key_width = least(max_label_length * CHARACTER_WIDTH + 34, lit(RIGHT - LEFT))
    header_height = (
        TITLE_HEIGHT + ceil(array_size("legend") / col("keys_per_row")) * LEGEND_ROW
    )
    outer_height = header_height + col("height") + FOOT_HEIGHT
    chart_window = Window.partitionBy("chart_name")
    return (
        panels.join(extents, _PANEL_KEYS, "left")
        .withColumn("x_axis", coalesce("x_axis", auto_x_axis))
        .withColumn("y_axis", coalesce("y_axis", auto_axis(col("y_min"), y_high, 1e-6)))
        .withColumn("key_width", key_width)
        .withColumn("keys_per_row", floor((RIGHT - LEFT) / col("key_width")))
        .withColumn(
            "offset",
            F.sum(outer_height).over(chart_window.orderBy("panel")) - outer_height,
        )
        .withColumn("top", col("offset") + header_height)
        .withColumn("chart_height", F.sum(outer_height).over(chart_window))
    )


def _normalize_to_axis(value: Column, axis: str) -> Column:
    low = col(f"{axis}.low")
    high = col(f"{axis}.high")
    return try_divide(value - low, high - low)


def _round_pixels(value: Column) -> Column:
    return rint(value * 10) / 10


def _scale_x(value: Column) -> Column:
    return _round_pixels(LEFT + _normalize_to_axis(value, "x_axis") * (RIGHT - LEFT))


def _scale_y(value: Column) -> Column:
    return _round_pixels(
        col("top") + (1 - _normalize_to_axis(value, "y_axis")) * col("height")
    )


def _render_attributes(**attributes: Value) -> list[Column]:
    return [
        concat(lit(f' {key.replace("_", "-")}="'), lit(value).cast("string"), lit('"'))
        for key, value in attributes.items()
    ]


def _render_element(
    name: str, body: Column | None = None, **attributes: Value
) -> Column:
    """Render an SVG element on one line, omitting null attributes."""
    rendered_attrs = _render_attributes(**attributes)
    body_and_end_tag = concat(lit(">"), lit(body), lit(f"</{name}>\n"))
    return concat_ws(
        "", lit(f"<{name}"), *rendered_attrs, coalesce(body_and_end_tag, lit("/>\n"))
    )


def _escape_xml(text: Column) -> Column:
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ('"', "&quot;"),
    ):
        text = replace(text, lit(character), lit(entity))
    return regexp_replace(text, r"[\p{Cntrl}\x{FFFE}\x{FFFF}]", " ")


def _render_text(text: Column, x: Value, y: Value, **attributes: Value) -> Column:
    return when(
        text.isNotNull(),
        _render_element("text", _escape_xml(text), x=x, y=y, **attributes),
    )


def _frame() -> list[Column]:
    """Render a panel's title, legend, gridlines, tick labels and note."""
    offset = col("offset")
    bottom = col("top") + col("height")

    def render_legend_entry(entry: Column, index: Column) -> Column:
        x = LEFT + index % col("keys_per_row") * col("key_width")
        y = offset + TITLE_HEIGHT + floor(index / col("keys_per_row")) * LEGEND_ROW
        swatch = _render_element(
            "rect", x=x, y=y - 8, width=10, height=10, fill=_escape_xml(entry.colour)
        )
        return concat(swatch, _render_text(entry["label"], x + 15, y + 1))

    def render_y_tick(tick: Column) -> Column:
        y = _scale_y(tick["at"])
        gridline = _render_element(
            "line", x1=LEFT, y1=y, x2=RIGHT, y2=y, stroke="#e8e7e3"
        )
        return concat(
            gridline,
            _render_text(
                tick["label"], LEFT - 8, _round_pixels(y + 4), text_anchor="end"
            ),
        )

    def render_x_tick(tick: Column) -> Column:
        return _render_text(
            tick["label"], _scale_x(tick["at"]), bottom + 18, text_anchor="middle"
        )

    return [
        _render_text(
            col("title"),
            LEFT,
            offset + 26,
            font_size=14,
            font_weight="bold",
            fill="#0b0b0b",
        ),
        transform("legend", render_legend_entry),
        transform("y_axis.ticks", render_y_tick),
        transform("x_axis.ticks", render_x_tick),
        _render_text(col("note"), LEFT, bottom + 42),
    ]


def _mark() -> Column:
    """Render a mark whose coordinates are already scaled to pixels."""
    x0, x1, y0, y1 = map(col, ("x0", "x1", "y0", "y1"))
    shape = col("shape")
    colour = col("colour")
    text = col("text")
    tooltip = concat(lit("<title>"), _escape_xml(text), lit("</title>"))
    bbox = {
        "x": least(x0, x1),
        "y": least(y0, y1),
        "width": _round_pixels(F.abs(x1 - x0)),
        "height": _round_pixels(F.abs(y1 - y0)),
    }
    anchor = when(shape == "caption", "end").otherwise("middle")
    line = _render_element(
        "line", x1=x0, y1=y0, x2=x1, y2=y1, stroke=colour, stroke_width=2
    )
    dot = _render_element(
        "circle", tooltip, cx=x0, cy=y0, r=4, fill=colour, stroke=_BACKGROUND_COLOUR
    )
    bar = _render_element(
        "rect", tooltip, **bbox, fill=_escape_xml(colour), opacity=col("opacity")
    )
    return (
        when(shape == "bar", bar)
        .when(shape == "strip", _render_strip(bbox))
        .when(shape == "line", line)
        .when(shape == "dot", dot)
        .otherwise(_render_text(text, x0, _round_pixels(y0 - 5), text_anchor=anchor))
    )


def _render_strip(bbox: dict[str, Column]) -> Column:
    """Render a strip's cells, skipping those without a colour.

    Cells differ only in ``y`` and ``fill``, so the shared markup is computed once per strip.
    """

    def build_shared_parts(fills: Column) -> Column:
        cell_height = bbox["height"] / array_size(fills)
        tag_prefix = concat_ws("", lit("<rect"), *_render_attributes(x=bbox["x"]))
        size_attrs = concat_ws(
            "",
            *_render_attributes(width=bbox["width"], height=_round_pixels(cell_height)),
        )
        parts = {
            "fills": fills,
            "height": cell_height,
            "opening": tag_prefix,
            "size": size_attrs,
        }
        return struct(*(part.alias(name) for name, part in parts.items()))

    def render_cells(strip: Column) -> Column:
        def render_cell(colour: Column, index: Column) -> Column:
            top = _round_pixels(col("y0") - (index + 1) * strip["height"])
            y_attr, fill_attr = _render_attributes(y=top, fill=colour)
            markup = concat_ws(
                "", strip["opening"], y_attr, strip["size"], fill_attr, lit("/>\n")
            )
            return when(colour != "", markup)

        return concat_ws("", transform(strip["fills"], render_cell))

    return transform(
        transform(array(split("colour", ";")), build_shared_parts), render_cells
    )[0]
