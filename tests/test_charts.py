from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, explode, lit

from sunledger.charts import marks as m
from sunledger.charts import svg
from sunledger.plans.build import BuildFolder, BuildSettings, run_build
from sunledger.plans.comparison import run_comparison, comparison_tables
from sunledger.queries.common import TODAY, Fleet
from tests.support.tables import make_df, series, make_site, tuples, write_fleet


def elements(path: Path, selector: str) -> list[ElementTree.Element]:
    return ElementTree.parse(path).findall(f"{{*}}{selector}")


def get_svg_texts(path: Path) -> list[str]:
    return [element.text for element in elements(path, "text")]


def assert_within_svg_bounds(path: Path) -> None:
    root = ElementTree.parse(path).getroot()
    for element in root:
        for name, value in element.attrib.items():
            if name.strip("c12") in ("x", "y"):
                limit = float(root.get("width" if "x" in name else "height"))
                assert 0 <= float(value) <= limit, (path.name, element.attrib)


@pytest.fixture(scope="module")
def built(spark, awkward_fleet, tmp_path_factory) -> BuildFolder:
    build_folder = BuildFolder(spark, str(tmp_path_factory.mktemp("charts")))
    build_folder.store.overwrite(Fleet(spark, awkward_fleet).readings())
    run_build(
        spark, awkward_fleet, build_folder.folder, TODAY, refresh=True
    ).raise_on_failure()
    return build_folder


def test_marks_are_scaled_to_their_panel(spark, tmp_path):
    values = [("c", 0, 1, 5.0), ("c", 0, 2, -2.5)]
    df = make_df("chart_name string, panel int, x int, y double", values)
    axes = {
        "x_axis": m.fixed_axis(0, 4, {}),
        "y_axis": m.fixed_axis(-5, 5, {0: "zero"}),
    }
    panel = m.panels(df.filter("x = 1"), "a < b & c\x00", height=100, **axes)
    bars = m.marks(df, "bar", (col("x"), col("x") + 1), (0, col("y")), colour="red")
    (image_row,) = svg.write_charts(
        [m.Drawing([panel], [bars])], str(tmp_path)
    ).collect()

    path = tmp_path / image_row.file_name
    bar_width = (svg.RIGHT - svg.LEFT) / 4
    top = svg.TITLE_HEIGHT
    rects = [
        [float(bar.get(name)) for name in ("x", "y", "width", "height")]
        for bar in elements(path, "rect[@fill='red']")
    ]
    assert rects == [
        [svg.LEFT + bar_width, top, bar_width, 50],
        [svg.LEFT + 2 * bar_width, top + 50, bar_width, 25],
    ]
    assert get_svg_texts(path) == ["a < b & c ", "zero"]
    assert image_row.n_bytes == path.stat().st_size


def test_every_listed_chart_renders_as_valid_svg(built):
    images = list(Path(built.image_folder).iterdir())
    assert len(images) == built.reports.read("images").count()
    first_pages_df = built.reports.read("images").filter("page = 1")
    chart_list_df = built.charts.read("chart_list")
    assert tuples(first_pages_df, "chart_name") == tuples(chart_list_df, "chart_name")
    for image in images:
        assert_within_svg_bounds(image)


def test_empty_series_renders_placeholder(built):
    texts = get_svg_texts(Path(built.image_folder, "A_heatmap_injection.svg"))
    assert texts == ["Elsewhere: grid injection", "No data available"]


def test_heatmap_renders_one_cell_per_measured_hour(built):
    rects = elements(
        Path(built.image_folder, "a_heatmap_production.svg"), "rect[@height='12.0']"
    )
    cells_df = built.charts.read("heatmap").filter(
        "site_id = 'a' AND kind = 'production'"
    )
    assert len(rects) == cells_df.dropna().count() < cells_df.count()


def test_overview_hatches_gaps_and_shows_irradiance_for_production_only(built):
    production_path = Path(built.image_folder, "annual_overview_production.svg")
    injection_path = Path(built.image_folder, "annual_overview_injection.svg")
    flagged_df = built.charts.read("annual_overview").filter(
        "kind = 'production' AND has_gap"
    )
    pages = Path(built.image_folder).glob("annual_overview_production*")
    assert (
        sum(len(elements(p, f"rect[@fill='{svg.HATCH_FILL}']")) for p in pages)
        == flagged_df.count()
    )
    assert {"<Hall> & Co", "unknown"} <= set(get_svg_texts(production_path))
    assert not any("sunshine" in text for text in get_svg_texts(injection_path))


def test_pagination_covers_all_sites_and_rerender_removes_stale_images(spark, tmp_path):
    all_site_ids = [f"plant {index:02d}" for index in range(27)]
    built = BuildFolder(spark, str(tmp_path / "output"))
    built.store.overwrite(
        series({"2023-01-01": 1.0}).withColumn("site_id", explode(lit(all_site_ids)))
    )

    def render_charts(site_ids: list[str], settings: BuildSettings) -> Path:
        catalog = [
            make_site(
                s, None, s, site_order=all_site_ids.index(s), online_since="2023-01"
            )
            for s in site_ids
        ]
        folder = write_fleet(tmp_path / str(len(site_ids)), sites=catalog)
        run_build(
            spark, folder, built.folder, TODAY, settings, refresh=True
        ).raise_on_failure()
        return Path(built.image_folder)

    image_dir = render_charts(all_site_ids, BuildSettings())
    for chart, page_sizes in (
        ("annual_overview_production", [3, 8, 8, 8]),
        ("timeline", [2, 25]),
    ):
        pages = [
            [t[:8] for t in get_svg_texts(p) if t[:8] in all_site_ids]
            for p in image_dir.glob(f"{chart}*")
        ]
        assert (
            sorted(map(len, pages)) == page_sizes
            and sorted(sum(pages, [])) == all_site_ids
        )
    colours = dict(tuples(built.charts.read("site_timeline"), "site_id", "site_colour"))
    assert len(set(colours.values())) == 27

    colour_overrides_df = make_df(
        "site_id string, colour string", [(all_site_ids[-1], "#123456")]
    )
    image_dir = render_charts(
        all_site_ids[-2:], BuildSettings({"Plein hiver": [1]}, colour_overrides_df)
    )
    assert len(list(image_dir.iterdir())) == 3 + 6 * 2
    for chart in ("annual_overview_production", "timeline"):
        fills = {
            rect.get("fill") for rect in elements(image_dir / f"{chart}.svg", "rect")
        }
        assert {"#123456", colours[all_site_ids[-2]]} <= fills
    texts = get_svg_texts(image_dir / f"{all_site_ids[-1]}_typical_day_production.svg")
    assert "Plein hiver" in texts and "winter" not in texts


def test_comparison_renders_four_charts_per_site(spark, awkward_fleet, tmp_path):
    run_comparison(spark, awkward_fleet, str(tmp_path)).raise_on_failure()
    tables = comparison_tables(spark, str(tmp_path))
    images = list((tmp_path / "images").iterdir())
    assert len(images) == 4 * tables.read("fits").count()
    for image in images:
        assert_within_svg_bounds(image)
    fit = tables.read("fits").filter("site_id = 'a'").first()
    scatter_path = tmp_path / "images" / "a_scatter.svg"
    assert len(elements(scatter_path, "circle")) == fit.n_pairs
    assert any(
        text.startswith(f"R² = {fit.r2:.3f}") for text in get_svg_texts(scatter_path)
    )
