"""Helpers for building small test tables from Python rows."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunledger.sources.inputs import SCHEMAS

SLOT = timedelta(minutes=15)
READINGS_SCHEMA = "site_id string, kind string, ts timestamp_ntz, kwh double"
EXPORT_HEADER = "a;b;c;Date de début;Heure de début;Durée;Unité;h;État;Valeur"

parse_ts = datetime.fromisoformat


def _fields(schema: str) -> StructType:
    return StructType.fromDDL(SCHEMAS.get(schema, schema))


def _to_arrow_table(schema: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(_fields(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[Sequence | dict]) -> DataFrame:
    """Create a DataFrame. ``schema`` is a DDL string or input table name; omitted values are null."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, rows), _fields(schema)
    )


def series(
    kwh_by_ts: dict[str | datetime, float],
    site_id: str = "roof",
    kind: str = "production",
):
    """Create a readings DataFrame for one time series from a timestamp-to-kWh mapping."""
    timestamps = (parse_ts(ts) if isinstance(ts, str) else ts for ts in kwh_by_ts)
    return make_df(
        READINGS_SCHEMA,
        [(site_id, kind, ts, kwh) for ts, kwh in zip(timestamps, kwh_by_ts.values())],
    )


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def write_fleet(input_dir: Path, **tables: Iterable[Sequence | dict]) -> str:
    """Write all input tables to ``input_dir`` as Parquet. Omitted tables are written empty."""
    input_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def make_site(
    site_id: str,
    injection: str | None = None,
    production: str | None = None,
    **overrides,
) -> dict:
    """Build a site catalog row."""
    files = {"injection": injection, "production": production}
    return {"site_id": site_id, "site_order": 1, "files": files, **overrides}


def make_building(
    injection: str | None, production: str | None, label: str | None = None
) -> dict:
    """Build an element of an installation's ``buildings`` array."""
    return {
        "label": label,
        "site_ids": {"injection": injection, "production": production},
    }


def make_export_line(ts: datetime, kwh: float) -> str:
    """Format a reading as a well-formed meter export line."""
    return f"C1;M1;A-;{ts:%d.%m.%Y;%H:%M:%S};15;kWh;1;Mesuré;" + str(kwh).replace(
        ".", ","
    )
