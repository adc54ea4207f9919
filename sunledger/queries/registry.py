"""Registry mapping query names to query functions."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sunledger.queries import (
    audits,
    builds,
    catalog,
    energy,
    fleet,
    ingest,
    models,
    quality,
    streams,
    sunshine,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        ingest,
        builds,
        energy,
        quality,
        catalog,
        sunshine,
        fleet,
        audits,
        models,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
