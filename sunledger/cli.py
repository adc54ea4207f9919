"""Load-curve analytics for fleets of solar roofs."""

import argparse
import inspect
import json
import logging
import tempfile
import uuid
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sunledger.conventions import COMPARISON_YEARS, SEASONS
from sunledger.plans.build import BuildFolder, BuildSettings, run_build
from sunledger.plans.comparison import run_comparison
from sunledger.plans.update import update_build
from sunledger.queries.registry import QUERIES
from sunledger.session import get_or_create_session
from sunledger.sources.folders import UncommittedOutputError, set_local_scratch, tidy
from sunledger.sources.inputs import Inputs
from sunledger.sources.listing import watch_folder
from sunledger.sources.store import BUCKETS_SETTING
from sunledger.streaming import exports, monitors, quality, readings
from sunledger.streaming.runner import StreamJob, delivery_stream, follow

# Streaming job name -> (job class, catalog table loader or None, source stream factory).
STREAM_JOBS = {
    "exports": (exports.ExportIngest, Inputs.sites, watch_folder),
    "readings": (readings.CleanReadings, None, delivery_stream),
    "daily-energy": (readings.DailyEnergy, None, delivery_stream),
    "self-consumption": (
        readings.DailySelfConsumption,
        Inputs.installations,
        delivery_stream,
    ),
    "completeness": (quality.Completeness, None, delivery_stream),
    "gap-alerts": (quality.GapAlerts, None, delivery_stream),
    "silent-meters": (monitors.SilentMeters, Inputs.sites, delivery_stream),
    "load": (monitors.LoadMonitor, Inputs.sites, delivery_stream),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _create_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_or_create_session(options.master)
    if options.buckets:
        spark.conf.set(BUCKETS_SETTING, options.buckets)
    set_local_scratch(f"{tempfile.gettempdir()}/sunledger-{uuid.uuid4().hex}")
    with tidy():
        return 0 if options.run(spark, options) else 1


def _create_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sunledger", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--buckets", type=int, help="hash buckets of new stores; one per 500 sites"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    build_parent = argparse.ArgumentParser(add_help=False)
    build_parent.add_argument("input")
    build_parent.add_argument("output")
    build_parent.add_argument("--today", type=date.fromisoformat, default=date.today())
    build_parent.add_argument(
        "--settings", type=Path, help="a JSON file with seasons and colours"
    )
    build_parent.add_argument(
        "--stop-before", choices=("aggregates", "charts", "images")
    )
    build_parent.add_argument("--no-images", dest="images", action="store_false")

    help_text = "exports to readings, aggregates and charts"
    command = subparsers.add_parser("build", parents=[build_parent], help=help_text)
    command.set_defaults(run=_run_build)
    command.add_argument(
        "--refresh", action="store_true", help="start from the stored readings"
    )
    command.add_argument(
        "--resume", action="store_true", help="go on with a stopped build"
    )

    help_text = "bring a build up to date with the exports that have changed"
    subparsers.add_parser(
        "update", parents=[build_parent], help=help_text
    ).set_defaults(run=_run_update)

    command = subparsers.add_parser(
        "compact", help="drop the readings that updates have replaced"
    )
    command.set_defaults(run=_compact)
    command.add_argument("output", help="the output folder of a build")

    command = subparsers.add_parser(
        "compare", help="production against sunshine, from raw files"
    )
    command.set_defaults(run=_run_compare)
    command.add_argument("input")
    command.add_argument("output")
    command.add_argument(
        "--years", type=int, nargs=2, default=COMPARISON_YEARS, metavar="YEAR"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on unusable irradiance files"
    )
    command.add_argument("--no-images", dest="images", action="store_false")

    command = subparsers.add_parser(
        "watch", help="keep a table current from a landing folder"
    )
    command.set_defaults(run=_run_watch)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("input", help="the folder with the catalog")
    command.add_argument("landing", help="the folder in which new files appear")
    command.add_argument("output")
    command.add_argument(
        "--every", help="such as '10 minutes'; without it, catch up and end"
    )

    command = subparsers.add_parser(
        "show", help="the table that a watch keeps, as of now"
    )
    command.set_defaults(run=_run_show, landing=None)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument("input", help="the folder with the catalog")
    command.add_argument("output", help="the output folder of the watch")
    command.add_argument(
        "--to", help="a new Parquet folder; without it, show the first rows"
    )

    command = subparsers.add_parser("query", help="run one of the ready-made queries")
    command.set_defaults(run=_run_query)
    command.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    command.add_argument(
        "input", help="an input folder, or the output folder of a build"
    )
    command.add_argument("--today", type=date.fromisoformat, default=date.today())
    command.add_argument(
        "--output", help="a new Parquet folder; without it, show the first rows"
    )
    return parser


def _get_build_kwargs(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Return the keyword arguments shared by the ``build`` and ``update`` commands."""
    config = json.loads(options.settings.read_text("utf-8")) if options.settings else {}
    colour_overrides = list(config.get("colours", {}).items())
    colours = (
        spark.createDataFrame(colour_overrides, "site_id string, colour string")
        if colour_overrides
        else None
    )
    return {
        "input_folder": options.input,
        "output_folder": options.output,
        "today": options.today,
        "settings": BuildSettings(config.get("seasons", SEASONS), colours),
        "images": options.images,
        "stop_before": options.stop_before,
    }


def _run_build(spark: SparkSession, options: argparse.Namespace) -> bool:
    build_kwargs = _get_build_kwargs(spark, options)
    return run_build(
        spark, **build_kwargs, refresh=options.refresh, resume=options.resume
    ).ok


def _run_update(spark: SparkSession, options: argparse.Namespace) -> bool:
    return update_build(spark, **_get_build_kwargs(spark, options)).ok


def _compact(spark: SparkSession, options: argparse.Namespace) -> bool:
    build_folder = BuildFolder(spark, options.output)
    if not build_folder.reports.has("ingest_report"):
        raise UncommittedOutputError(
            f"{options.output} is not the output folder of a build"
        )
    build_folder.store.recover()
    build_folder.store.fold(build_folder.store.outdated())
    return True


def _run_compare(spark: SparkSession, options: argparse.Namespace) -> bool:
    folders = (options.input, options.output)
    years = tuple(options.years)
    return run_comparison(
        spark, *folders, years, strict=options.strict, images=options.images
    ).ok


def _create_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    job_class, load_catalog, _ = STREAM_JOBS[options.job]
    catalog_args = [load_catalog(Inputs(spark, options.input))] if load_catalog else []
    landing_args = [options.landing] if job_class is exports.ExportIngest else []
    return job_class(spark, options.output, *catalog_args, *landing_args)


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> bool:
    BuildFolder(spark, options.output).note_input(Inputs(spark, options.input))
    stream = STREAM_JOBS[options.job][-1](spark, options.landing)
    checkpoint = f"{options.output}/checkpoint"
    follow(
        _create_stream_job(spark, options), stream, checkpoint, options.every
    ).awaitTermination()
    return True


def _run_show(spark: SparkSession, options: argparse.Namespace) -> bool:
    return _output_result(_create_stream_job(spark, options).result(), options.to)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> bool:
    query = QUERIES[options.name]
    query_kwargs = (
        {"today": options.today}
        if "today" in inspect.signature(query).parameters
        else {}
    )
    return _output_result(query(spark, options.input, **query_kwargs), options.output)


def _output_result(result: DataFrame, folder: str | None) -> bool:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=False)
    return True
