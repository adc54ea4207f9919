"""Column expressions that use only built-in Spark functions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping special characters in user-supplied names."""
    return col("`" + name.replace("`", "``") + "`")


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive columns in a generator so that they are evaluated only once.

    The optimizer would otherwise inline their expressions into every later filter and aggregate.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def map_lookup(mapping: Mapping, key: ColumnOrName) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if there is no match."""
    return coalesce(
        *(when(to_column(key) == map_key, value) for map_key, value in mapping.items())
    )
