"""A size-bounded blocked Bloom filter that separates the few rows that need a shuffle from the rest.

Each key sets one bit in each lane of one 64-bit block. Above the size limit, blocks are merged with bitwise OR.
This adds false positives, so more rows are shuffled, but never causes false negatives.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.corpus import unique_column_name
from txnlake.scratch import store

# Maximum number of blocks to broadcast, enough for about 20 million keys.
FILTER_BLOCKS = 1 << 22

_LANES = 3
_LANE_BITS = 21
# This load factor gives a false positive rate of about 1 in 80.
_KEYS_PER_BLOCK = 4


def _bits(key: Column) -> list[Column]:
    return [
        F.pmod(F.hash(F.lit(lane), key), F.lit(_LANE_BITS)) + lane * _LANE_BITS
        for lane in range(_LANES)
    ]


def _build_bit_mask(*bits: Column) -> Column:
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))
        for bit in bits
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _block(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter with `blocks` logical blocks, stored as at most `most_blocks` rows of `block` and `bits`."""

    table: DataFrame
    blocks: int
    most_blocks: int

    @classmethod
    def of_all(
        cls, df: DataFrame, key: Column, max_blocks: int = FILTER_BLOCKS
    ) -> "Sieve":
        """Build a filter containing every key in `df`."""
        n_blocks = df.count() // _KEYS_PER_BLOCK + 1
        return cls._folded(
            df.select(_block(key, n_blocks), _build_bit_mask(*_bits(key))),
            n_blocks,
            max_blocks,
        )

    @classmethod
    def of_repeated(
        cls, df: DataFrame, key: Column, max_blocks: int = FILTER_BLOCKS
    ) -> "Sieve":
        """Build a filter of the duplicate keys in `df`, from the counting Bloom filter cells with a count above 1."""
        n_blocks = df.count() // _KEYS_PER_BLOCK + 1
        cells = df.select(
            F.explode(
                F.array(*[_block(key, n_blocks) * 64 + bit for bit in _bits(key)])
            ).alias("cell")
        )
        repeated_cells = cells.groupBy("cell").count().filter(F.col("count") > 1)
        block_masks = repeated_cells.groupBy(F.shiftright("cell", 6)).agg(
            F.bit_or(_build_bit_mask(F.col("cell") % 64)).alias("bits")
        )
        # A block with an empty lane matches no key. Drop those so the filter grows only with the duplicates.
        for lane in range(_LANES):
            block_masks = block_masks.filter(
                F.shiftright("bits", lane * _LANE_BITS).bitwiseAND(
                    (1 << _LANE_BITS) - 1
                )
                != 0
            )
        return cls._folded(block_masks, n_blocks, max_blocks)

    @classmethod
    def _folded(cls, block_masks: DataFrame, n_blocks: int, max_blocks: int) -> "Sieve":
        grouped = block_masks.toDF("block", "bits").groupBy(
            (F.col("block") % max_blocks).alias("block")
        )
        return cls(
            store(grouped.agg(F.bit_or("bits").alias("bits"))), n_blocks, max_blocks
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df`, without shuffling it, into rows whose key is definitely absent and rows whose key may be present."""
        block_col = unique_column_name(df, "block")
        bits_col = unique_column_name(df, "bits")
        key_mask = _build_bit_mask(*_bits(key))
        join_condition = _block(key, self.blocks) % self.most_blocks == F.col(block_col)
        probed = df.join(
            F.broadcast(self.table.toDF(block_col, bits_col)), join_condition, "left"
        )
        might_contain = (
            F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(key_mask) == key_mask
        )
        return probed.filter(~might_contain).drop(block_col, bits_col), probed.filter(
            might_contain
        ).drop(block_col, bits_col)
