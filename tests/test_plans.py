"""Test the physical plan properties that let queries scale to a large fleet."""

import re

import pytest

from sunledger.operators import cleaning, completeness
from sunledger.operators.export_parsing import pack_file_readings
from sunledger.plans import ingest
from sunledger.queries.registry import QUERIES
from sunledger.sources.exports import scan_folder
from sunledger.sources.folders import materialize
from sunledger.streaming import quality
from tests.support.tables import SLOT, parse_ts, make_export_line, make_df, make_site


def get_final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def count_shuffled_rows(df) -> int:
    """Run the query and return the total number of rows written by its shuffles."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def deliveries(spark, slot_expr: str):
    """Return 96,000 rows of one series in four partitions, with the time slot set by `slot_expr`."""
    return spark.range(96_000, numPartitions=4).selectExpr(
        "id AS reading_id",
        "'roof' AS site_id",
        "'production' AS kind",
        f"TIMESTAMP_NTZ '2020-01-01' + INTERVAL 15 MINUTES * ({slot_expr}) AS ts",
        "double(id) AS kwh",
    )


def test_timestamps_are_deduplicated_before_shuffle(spark):
    assert (
        count_shuffled_rows(cleaning.clean_readings(deliveries(spark, "id % 2"))) == 4
    )


def test_distinct_timestamps_are_packed_before_shuffle(spark):
    assert (
        count_shuffled_rows(cleaning.clean_readings(deliveries(spark, "id")))
        == 96_000 / 12
    )
    assert (
        count_shuffled_rows(completeness.presence(deliveries(spark, "id")))
        == 96_000 / 48
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_fleet, setting):
    setting("spark.sql.maxMetadataStringLength", "1000")
    plan = get_final_plan(QUERIES["monthly_energy_nullable"](spark, awkward_fleet))
    ((filters, columns),) = re.findall(r"PushedFilters: (.*) ReadSchema: (.*)", plan)
    assert "EqualTo(kind,production)" in filters and "GreaterThanOrEqual(ts," in filters
    assert "received_at" not in columns


@pytest.mark.parametrize(
    "name",
    [
        "heatmap",
        "typical_day",
        "stuck_meter_runs",
        "self_consumption",
        "portfolio_rollup",
    ],
)
def test_raw_readings_are_scanned_once(spark, awkward_fleet, name):
    plan = get_final_plan(QUERIES[name](spark, awkward_fleet))
    assert len(re.findall(r"FileScan parquet \[reading_id", plan)) == 1
    assert "Python" not in plan


def test_source_discovery_avoids_nested_loop_and_broadcast_joins(
    spark, awkward_fleet, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_final_plan(QUERIES["source_discovery"](spark, awkward_fleet))
    assert not re.search("Broadcast|Cartesian", plan)


def test_self_consumption_packs_readings_once(spark, awkward_fleet):
    plan = get_final_plan(QUERIES["self_consumption"](spark, awkward_fleet))
    assert (
        len(
            re.findall(r"- Exchange hashpartitioning\(site_id#\d+, kind#\d+, ts#", plan)
        )
        == 1
    )
    assert (
        plan.index("partial_min_by")
        < plan.index("LeftSemi")
        < plan.index("[reading_id")
    )


def test_unselected_files_are_not_shuffled(spark, tmp_path):
    lines = [
        make_export_line(parse_ts("2023-01-01") + step * SLOT, 1.0)
        for step in range(-1, 120)
    ]
    for name in ("id 1.csv", "id 2.csv", "unknown.csv"):
        (tmp_path / name).write_text("\n".join(lines), "utf-8")
    exports = scan_folder(spark, str(tmp_path))
    sources = ingest.find_sources(make_df("sites", [make_site("roof", "id")]), exports)
    n_ranges, n_packs = 1, 120 / 12 + 1
    assert (
        count_shuffled_rows(pack_file_readings(exports.only(sources).lines))
        == n_ranges + n_packs
    )
