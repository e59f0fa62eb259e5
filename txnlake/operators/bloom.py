"""A Bloom filter stored as a DataFrame, so that it can scale beyond the memory of a single machine.

This is a blocked Bloom filter (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): a key's hash selects one row of four 64-bit words and sets two bits in each word. At 16 keys per row
it uses two bytes per key, with a false positive rate of about 1 in 700.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.operators.joins import broadcast_limit, fits_broadcast, lookup_join
from txnlake.scratch import SizedDataFrame, store, materialize_with_size

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_KEYS_PER_BLOCK = 16
# At this load, the false positive rate is about one in three.
_MAX_KEYS_PER_BLOCK = 64
_BLOCK_BYTES = 64


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    key_hash = F.xxhash64(F.lit("bits"), key)

    def bit_mask(hash_index: int) -> Column:
        bit_position = (
            F.shiftrightunsigned(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)

    return {
        word: bit_mask(2 * index).bitwiseOR(bit_mask(2 * index + 1))
        for index, word in enumerate(_WORD_COLUMNS)
    }


def build_bloom_filter(
    df: DataFrame, key: str, num_blocks: int | None = None
) -> DataFrame:
    """Build a Bloom filter over the `key` column. Every row stores the block count in `blocks`, needed for probing."""
    num_blocks = num_blocks or df.count() // _KEYS_PER_BLOCK + 1
    words = [F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return df.groupBy(_block(key, num_blocks).alias("block")).agg(
        *words, F.lit(num_blocks).cast("long").alias("blocks")
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_df: DataFrame, spread_by: str, result_col: str
) -> DataFrame:
    """Add `result_col`: false if the key is definitely not in the filter, true if it might be."""
    first_block = bloom_df.select("blocks").first()
    num_blocks = first_block.blocks if first_block else 1
    renamed_df = bloom_df.select(
        *[F.col(name).alias(f"_bloom_{name}") for name in ("block", *_WORD_COLUMNS)]
    )
    sized_bloom = SizedDataFrame(renamed_df, num_blocks * _BLOCK_BYTES)
    might_contain = F.lit(True)
    for word, mask in _bit_masks(key).items():
        might_contain &= F.col(f"_bloom_{word}").bitwiseAND(mask).eqNullSafe(mask)
    joined_df = lookup_join(
        df.withColumn("_bloom_block", _block(key, num_blocks)),
        sized_bloom,
        ["_bloom_block"],
        [spread_by],
    )
    return joined_df.select(*df.columns, might_contain.alias(result_col))


def bloom_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a left `lookup_join`, optimised for when few rows match. Join key types must be the same on both sides.

    If the lookup table is too large to broadcast but a Bloom filter of its keys is not, only rows that pass
    the filter are shuffled for the exact join. The rest cannot match and skip the shuffle.
    """
    sized_lookup = materialize_with_size(lookup_df)
    # Under a collation, strings that compare equal can have different hashes.
    if (
        fits_broadcast(sized_lookup)
        or "collate" in lookup_df.select(*keys).schema.simpleString()
    ):
        return lookup_join(df, sized_lookup, keys, [spread_by])
    key_count = sized_lookup.rows.count()
    num_blocks = min(
        key_count // _KEYS_PER_BLOCK + 1,
        broadcast_limit(df.sparkSession) // _BLOCK_BYTES,
    )
    if key_count >= num_blocks * _MAX_KEYS_PER_BLOCK:
        return lookup_join(df, sized_lookup, keys, [spread_by])

    key_hash = F.xxhash64(*keys).alias("_digest")
    bloom_df = store(
        build_bloom_filter(sized_lookup.rows.select(key_hash), "_digest", num_blocks)
    )
    probed_df = probe_bloom_filter(
        df.select("*", key_hash), "_digest", bloom_df, "_digest", "_passes"
    )
    joined_df = lookup_join(
        probed_df.filter("_passes").select(*df.columns), sized_lookup, keys, [spread_by]
    )
    return joined_df.unionByName(
        probed_df.filter(~F.col("_passes")).select(*df.columns),
        allowMissingColumns=True,
    )
