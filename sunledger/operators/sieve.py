"""Prefilter a large table by any number of keys without a shuffle, using a Bloom filter."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from sunledger.functions import ColumnOrName

# Number of 64-bit words in the single-hash Bloom filter, which bounds the broadcast size.
SIEVE_WORDS = 2**19


def split_by_candidate_keys(
    df: DataFrame, lookup_df: DataFrame, *keys: ColumnOrName
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup_df`` and rows whose keys are not.

    Rows with equal keys end up in the same output. The first output contains every true match plus
    false positives, at a rate of 3% for a million lookup keys. Key columns must have the same types
    in both DataFrames.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("sieve_word")).agg(
        bit_or(bit_mask).alias("sieve_bits")
    )
    might_contain = (word_index == col("sieve_word")) & (
        bit_mask.bitwiseAND(col("sieve_bits")) != 0
    )
    return tuple(
        df.join(broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )
