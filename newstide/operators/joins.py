"""Helpers for joins that need row-level results and so can't pre-aggregate their input."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstide.operators.ranking import top_k

MAX_HOT_KEYS = 1000

# The Bloom filter is a table of 64-bit blocks; each key sets a few bits in a single block.
BITS_PER_KEY = 4
KEYS_PER_BLOCK = 5
MAX_BLOCKS = 1 << 20


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    key: str,
    size: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner-join ``rows`` to a materialized ``summary`` with one row per ``key`` and that key's row count in ``size``.

    The ``max_hot_keys`` most frequent keys use a broadcast join to avoid skew. Only the remaining keys are
    shuffled, and none of them can account for more than ``1 / max_hot_keys`` of the rows.
    """
    hot_summary = F.broadcast(top_k(summary, [F.desc(size), key], max_hot_keys))
    remaining_rows = rows.join(hot_summary, key, "left_anti")
    return rows.join(hot_summary, key).unionByName(remaining_rows.join(summary, key))


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: list[str], num_keys: int
) -> DataFrame:
    """Filter ``rows`` to those matching ``keys`` without shuffling them, with a false positive rate of about 1%.

    The ``on`` columns must have the same types on both sides. Only a Bloom filter of bounded size is broadcast; the
    false positive rate rises if the key count exceeds ``num_keys`` or the capacity of ``MAX_BLOCKS``.
    """
    key_hash = F.xxhash64(*on)
    one = F.lit(1).cast("bigint")
    block = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % min(
        num_keys // KEYS_PER_BLOCK + 1, MAX_BLOCKS
    )
    offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, offset) for offset in offsets),
    )
    bloom = keys.groupBy(block.alias("bloom_block")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    might_contain = (block == F.col("bloom_block")) & (
        F.col("bloom_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom), might_contain).drop(*bloom.columns)
