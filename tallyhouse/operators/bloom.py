"""A distributed Bloom filter, stored as a DataFrame so it can scale beyond a single machine.

This is a blocked filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): each key sets eight bits within one 256-bit block, and each block is a row. Building is a bitwise-or
aggregation and probing is an equi-join. At 16 bits per key, the false positive rate is about 0.13%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import estimate_size_bytes

KEYS_PER_BLOCK = 16
# Limits the broadcast filter to one million rows of 40 bytes each.
MAX_BROADCAST_KEYS = 16_000_000
# Below this size, shuffling rows is cheaper than prefiltering them.
SCREEN_FROM_BYTES = 2**26
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def build_bloom_filter(df: DataFrame, key: str, expected_keys: int) -> DataFrame:
    """Build a Bloom filter over the `key` column. Each row also stores the total block count in `blocks`."""
    num_blocks = _num_blocks(expected_keys)
    words = (F.bit_or(_bit_mask(key, word)).alias(word) for word in _WORD_COLUMNS)
    bloom_filter = df.groupBy(_block(key, num_blocks).alias("block")).agg(*words)
    return bloom_filter.withColumn("blocks", F.lit(num_blocks).cast("long"))


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Flag in column `name` whether `key` may be in the filter (no false negatives). Keys should be distinct."""
    metadata = bloom_filter.select("blocks").first()
    return _probe(df, key, bloom_filter, metadata.blocks if metadata else 1, name)


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop nearly all rows of `df` that have no match in `keys`, without shuffling `df`.

    This only reduces the shuffle of a later join. Returns `df` unchanged if it is small or there are too many keys.
    """
    if (
        estimate_size_bytes(df) < SCREEN_FROM_BYTES
        or (key_count := keys.count()) > MAX_BROADCAST_KEYS
    ):
        return df
    key_hash = F.xxhash64(*keys.columns)
    bloom_filter = F.broadcast(
        build_bloom_filter(keys.select(key_hash.alias("_digest")), "_digest", key_count)
    )
    probed = _probe(
        df.withColumn("_digest", key_hash),
        "_digest",
        bloom_filter,
        _num_blocks(key_count),
        "_likely",
    )
    return probed.filter("_likely").drop("_digest", "_likely")


def _num_blocks(expected_keys: int) -> int:
    return max(math.ceil(expected_keys / KEYS_PER_BLOCK), 1)


def _probe(
    df: DataFrame, key: str, bloom_filter: DataFrame, num_blocks: int, name: str
) -> DataFrame:
    with_block = df.withColumn("block", _block(key, num_blocks))
    might_contain = F.lit(True)
    for word in _WORD_COLUMNS:
        mask = _bit_mask(key, word)
        might_contain &= F.col(word).bitwiseAND(mask).eqNullSafe(mask)
    return with_block.join(bloom_filter, "block", "left").select(
        *df.columns, might_contain.alias(name)
    )


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks)


def _bit_mask(key: str, word: str) -> Column:
    """Return the mask of the two bits that `key` sets in `word`."""
    key_hash = F.xxhash64(key, F.lit(word))
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    return first_bit.bitwiseOR(second_bit)
