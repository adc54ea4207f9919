"""Join helpers for skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 128
SALTS_PER_PARTITION = 4
# Row limit for broadcasting a table with a few numeric columns, about 100 MB in memory.
BROADCAST_ROWS = 2_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_columns: list[str],
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``table`` with one row per key, salting hot keys across many tasks.

    ``key_counts`` has the key columns followed by a row count. Only the top few keys per shuffle
    partition are broadcast, so the broadcast size is bounded for any input. Every other key has
    fewer rows than an average partition and needs no salting. ``how`` must be inner or left.
    """
    max_salts = SALTS_PER_PARTITION * get_shuffle_partitions(df)
    hot_keys = broadcast(
        key_counts.toDF(*keys, "n_rows")
        .filter(col("n_rows") > ROWS_PER_SALT)
        .orderBy(desc("n_rows"), *keys)
        .limit(max_salts)
        .select(
            *keys,
            least(ceil(col("n_rows") / ROWS_PER_SALT), lit(max_salts)).alias("salts"),
        )
    )
    n_salts = coalesce("salts", lit(1))
    row_salt = pmod(xxhash64(*salt_columns), n_salts)
    all_salts = explode(sequence(lit(0).cast("long"), n_salts - 1))
    salted = df.join(hot_keys, keys, "left").withColumn("salt", row_salt).drop("salts")
    replicated = (
        table.join(hot_keys, keys, "left").withColumn("salt", all_salts).drop("salts")
    )
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table of a few numeric columns is small enough to broadcast."""
    return table.count() <= BROADCAST_ROWS


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: list[str],
    salt_columns: list[str],
    key_counts: DataFrame,
) -> DataFrame:
    """Use a broadcast join if ``table`` passes :func:`fits_broadcast`, else :func:`salted_join`."""
    if fits_broadcast(table):
        return df.join(broadcast(table), keys)
    return salted_join(df, table, keys, salt_columns, key_counts)
