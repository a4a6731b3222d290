"""Bloom filter that identifies non-matching rows during a scan to avoid shuffling them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words per filter, which bounds the broadcast size.
FILTER_WORDS = 1 << 22
BITS_PER_KEY = 3


class BloomFilter:
    """Blocked Bloom filter on ``key`` that sets each value's bits in one word (Putze et al., 2007).

    The false positive rate grows with the number of keys, so an exact join must follow. The key
    column must have the same type in ``keys_df`` and in the DataFrame being filtered.
    """

    def __init__(self, keys_df: DataFrame, key: str = "id"):
        digest = xxhash64(key)
        word_index = shiftrightunsigned(digest, 32) % FILTER_WORDS
        mask = _build_bitmask(digest)
        words = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        self._words = broadcast(words)
        self._is_set = (word_index == col("_word")) & (
            mask.bitwiseAND(col("_bits")) == mask
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return df.join(self._words, self._is_set, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`passed` excludes."""
        return df.join(self._words, self._is_set, "left_anti")

    def marked(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether each row passes the filter."""
        joined = df.join(self._words, self._is_set, "left")
        return joined.withColumn(name, col("_bits").isNotNull()).drop("_word", "_bits")


def _build_bitmask(digest: Column) -> Column:
    positions = (shiftright(digest, 6 * i).bitwiseAND(63) for i in range(BITS_PER_KEY))
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), pos.cast("int"))
        for pos in positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
