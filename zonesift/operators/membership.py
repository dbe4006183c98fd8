"""Key membership filters that prune a large table before it is shuffled."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

from zonesift.operators.sizes import Size
from zonesift.operators.skew import fits_broadcast
from zonesift.sources.files import ensure_checkpoint_dir

WORDS_PER_BLOCK, BITS_PER_INDEX = 8, 6
# Gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Caps the filter at 80 MB. Beyond 32 million keys, the false positive rate rises.
MOST_BLOCKS = 1_000_000


class BloomFilter:
    """A split-block Bloom filter (Putze, Sanders and Singler, 2007) built from the single column of ``keys``.

    Each key sets one bit in each of a block's eight words. The filter is a table with one row per block, built by a
    regular aggregation and probed by a broadcast join, so both stay in generated code. It uses under three bytes per
    key regardless of key length, and its total size is capped regardless of key count.
    """

    def __init__(self, keys: DataFrame, key_count: int):
        ensure_checkpoint_dir(keys.sparkSession)
        self._block_count = min(
            max(math.ceil(key_count / KEYS_PER_BLOCK), 1), MOST_BLOCKS
        )
        hashed = keys.toDF("key").select(xxhash64("key").alias("bloom_hash"))
        word_aggs = (bit_or(mask).alias(word) for word, mask in self._bits().items())
        self._blocks = (
            hashed.groupBy(self._block().alias("bloom_block"))
            .agg(*word_aggs)
            .checkpoint()
        )

    def _block(self) -> Column:
        return pmod(xxhash64("bloom_hash"), self._block_count)

    @staticmethod
    def _bits() -> dict[str, Column]:
        return {
            f"bloom_word_{word}": expr(
                f"shiftleft(1L, int(shiftright(bloom_hash, {word * BITS_PER_INDEX}) & 63))"
            )
            for word in range(WORDS_PER_BLOCK)
        }

    def sieve(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows with a matching key, plus a few false positives, without shuffling or duplicating rows."""
        bit_checks = (
            col(word).bitwiseAND(mask) != 0 for word, mask in self._bits().items()
        )
        join_condition = reduce(
            Column.__and__, bit_checks, self._block() == col("bloom_block")
        )
        hashed = df.withColumn("bloom_hash", xxhash64(key))
        return hashed.join(broadcast(self._blocks), join_condition).drop(
            "bloom_hash", *self._blocks.columns
        )


class KeyFilter:
    """A prefilter on the single-column table ``keys``, bounded by ``size``. Uses a broadcast semi-join if the keys fit,
    or a Bloom filter otherwise. This is only an optimization: the remaining rows still need an exact join.
    """

    def __init__(self, keys: DataFrame, size: Size):
        self._keys = keys.toDF("wanted_key")
        self._bloom = (
            None
            if fits_broadcast(keys.sparkSession, size)
            else BloomFilter(keys, size.rows)
        )

    def sieve(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows with a matching key, plus any false positives, without shuffling or duplicating rows."""
        if self._bloom:
            return self._bloom.sieve(df, key)
        return df.join(broadcast(self._keys), key == col("wanted_key"), "left_semi")
