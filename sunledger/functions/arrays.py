"""Column expressions for small arrays, such as a day's hourly values."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    collect_list,
    expr,
    from_json,
    lit,
    map_from_entries,
    struct,
)

from sunledger.functions import ColumnOrName


def aggregate_by_index(agg_expr: str, index_col: str, length: int) -> Column:
    """Build an array of the SQL aggregate ``agg_expr`` for each zero-based ``index_col`` value.

    Unlike collecting values, this uses a fixed-size aggregation buffer and supports codegen.
    """
    elements = (f"{agg_expr} FILTER (WHERE {index_col} = {i})" for i in range(length))
    return expr(f"array({', '.join(elements)})")


def collect_map(key: ColumnOrName, value: ColumnOrName) -> Column:
    """Aggregate a group into a map. Keys must be unique per group and of bounded cardinality."""
    return map_from_entries(collect_list(struct(key, value)))


def literal_matrix(rows: list[list[float] | None]) -> Column:
    """Encode a small matrix as a single literal, rather than one expression per element."""
    return from_json(lit(json.dumps(rows)), "array<array<double>>")


def array_sum(values: ColumnOrName) -> Column:
    """Sum the non-null elements of an array."""
    zero = lit(0.0)
    return aggregate(values, zero, lambda acc, x: acc + coalesce(x, zero))
