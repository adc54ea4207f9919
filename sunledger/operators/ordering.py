"""Running totals and exact quantiles over groups that may be too large for one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    signum,
    spark_partition_id,
    when,
)

from sunledger.sources.folders import materialize

BANDS_PER_DOUBLING = 256


def _exclusive_prefix_sum(value_col: str, keys: list[str], order_by: list) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, value: Column, keys: list[str], order_by: list
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value`` over the preceding rows of each group.

    Rows are range-partitioned and each partition is summed independently. Only one subtotal per
    partition and group is shuffled to compute the offsets between partitions.
    """
    partitioned = materialize(
        df.withColumn("addend", value)
        .repartitionByRange(*keys, *order_by)
        .withColumn("range_no", spark_partition_id())
    )
    range_keys = [*keys, "range_no"]
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(F.sum("addend").alias("subtotal"))
        .select(
            *range_keys,
            _exclusive_prefix_sum("subtotal", keys, ["range_no"]).alias("offset")
        )
    )
    prefix_sum = col("offset") + _exclusive_prefix_sum("addend", range_keys, order_by)
    return partitioned.join(offsets, range_keys).select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_row_number(
    df: DataFrame, output_col: str, keys: list[str], order_by: list
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    indexed = with_exclusive_prefix_sum(df, output_col, lit(1), keys, order_by)
    return indexed.withColumn(output_col, col(output_col) + 1)


def get_values_at_positions(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    positions_fn: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return each group's ``n_values`` and its value at each requested sort ``position``.

    ``positions_fn`` maps the group size to 1-based positions. Values are first counted in narrow
    log-scale buckets (bands), and only the bands that contain a requested position are sorted.
    """
    magnitude = (
        floor(log2(F.abs(value_col)) * BANDS_PER_DOUBLING) + 1100 * BANDS_PER_DOUBLING
    )
    band = coalesce(signum(value_col).cast("int") * magnitude, lit(0))
    value_counts = materialize(
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("tally"))
        .withColumn("band", band)
    )

    def contains_position(offset: Column, size_col: str) -> Column:
        return col("position").between(offset + 1, offset + col(size_col))

    target_bands = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("tally").alias("band_size"))
        .withColumn("below_band", _exclusive_prefix_sum("band_size", keys, ["band"]))
        .withColumn("n_values", F.sum("band_size").over(Window.partitionBy(*keys)))
        .withColumn(
            "position", explode(array_distinct(array(*positions_fn(col("n_values")))))
        )
        .filter(contains_position(col("below_band"), "band_size"))
    )
    n_below = col("below_band") + _exclusive_prefix_sum(
        "tally", [*keys, "position"], [value_col]
    )
    return (
        value_counts.join(target_bands, [*keys, "band"])
        .withColumn("below", n_below)
        .filter(contains_position(col("below"), "tally"))
        .select(*keys, "n_values", "position", value_col)
    )


def order_statistic(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    positions_fn: Callable[[Column], list[Column]],
) -> DataFrame:
    """Return ``n_values`` and ``statistic``, the group mean of :func:`get_values_at_positions`."""
    selected = get_values_at_positions(df, keys, value_col, positions_fn)
    return selected.groupBy(*keys, "n_values").agg(avg(value_col).alias("statistic"))


def exact_quantiles(
    df: DataFrame, keys: list[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Compute each named quantile per group, interpolating linearly between adjacent values."""

    def get_position(q: float, n_values: Column) -> Column:
        return q * (n_values - 1) + 1

    def get_bounding_positions(n_values: Column) -> list[Column]:
        return [
            round_fn(get_position(q, n_values))
            for q in quantiles.values()
            for round_fn in (floor, ceil)
        ]

    def interpolate(q: float) -> Column:
        pos = get_position(q, col("n_values"))
        low, high = (
            F.max(when(col("position") == round_fn(pos), col(value_col)))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * F.max(pos - floor(pos))

    selected = get_values_at_positions(df, keys, value_col, get_bounding_positions)
    return selected.groupBy(*keys).agg(
        *(interpolate(q).alias(name) for name, q in quantiles.items())
    )


def exact_median(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Return ``n_values`` and ``median`` per group; even counts average the two middle values."""
    medians = order_statistic(
        df, keys, value_col, lambda n: [ceil(n / 2), floor(n / 2) + 1]
    )
    return medians.withColumnRenamed("statistic", "median")
