"""Bloom filter for pre-filtering join input without a shuffle when there are too many join keys to broadcast."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.llm.runtime import RESULTS_WORKSPACE

MAX_BITS_CONF = "spark.sql.optimizer.runtime.bloomFilter.maxNumBits"

_WORD_BITS = 64
_KEYS_PER_WORD = 4
_NUM_HASHES = 4


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter stored as a table of at most ``words`` 64-bit words. Each integer key sets bits in one word.

    The size scales with the number of keys, up to Spark's limit for runtime Bloom filters. Beyond that limit the false
    positive rate increases, but there are never false negatives. Null is a valid key.
    """

    table: DataFrame
    words: int

    @classmethod
    def of(cls, df: DataFrame, key: Column) -> BloomFilter:
        """Build a filter on ``key``. ``df`` is scanned twice, so it should be cheap to read."""
        max_words = int(df.sparkSession.conf.get(MAX_BITS_CONF)) // _WORD_BITS
        num_words = max(1, min(df.count() // _KEYS_PER_WORD, max_words))
        word_index, bitmask = _place(key, num_words)
        return cls(
            RESULTS_WORKSPACE.table(
                df.groupBy(word_index.alias("word")).agg(
                    F.bit_or(bitmask).alias("bits")
                )
            ),
            num_words,
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose ``key`` might be in the filter and rows whose key definitely is not."""
        word_index, bitmask = _place(key, self.words)
        filter_df = F.broadcast(self.table)
        might_contain = (filter_df["word"] == word_index) & (
            filter_df["bits"].bitwiseAND(bitmask) == bitmask
        )
        return df.join(filter_df, might_contain, "left_semi"), df.join(
            filter_df, might_contain, "left_anti"
        )


def _place(key: Column, num_words: int) -> tuple[Column, Column]:
    """Return the word index for ``key`` and its bitmask within that word."""

    def hash_key(seed: int, modulus: int) -> Column:
        return F.pmod(F.xxhash64(key.cast("long"), F.lit(seed)), F.lit(modulus)).cast(
            "int"
        )

    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), hash_key(seed, _WORD_BITS))
        for seed in range(_NUM_HASHES)
    )
    return hash_key(_NUM_HASHES, num_words), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
