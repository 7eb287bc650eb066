"""A Bloom filter stored as a table, so that it can exceed the memory of a single machine.

It is a split-block filter: a value hashes to one row of eight 64-bit words and sets a bit in each.
The filter is built with an aggregation and probed with a join. At 16 bits per value, the false
positive rate is about 0.1%.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

BITS_PER_VALUE = 16
_WORDS_PER_BLOCK = 8


def _block_index(column: str, num_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(num_blocks))


def _bit_masks(column: str) -> dict[str, Column]:
    digest = xxhash64(xxhash64(column))
    one = lit(1).cast("long")
    positions = (
        shiftright(digest, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS_PER_BLOCK)
    )
    return {
        f"word_{word}": call_function("shiftleft", one, position)
        for word, position in enumerate(positions)
    }


def build_filter(df: DataFrame, column: str, expected_values: int) -> DataFrame:
    """Build a Bloom filter from the non-null values in ``column``. Each row also stores the block count."""
    num_blocks = expected_values * BITS_PER_VALUE // (64 * _WORDS_PER_BLOCK) + 1
    return (
        df.dropna(subset=column)
        .groupBy(_block_index(column, num_blocks).alias("block"))
        .agg(*(bit_or(mask).alias(word) for word, mask in _bit_masks(column).items()))
        .withColumn("blocks", lit(num_blocks).cast("long"))
    )


def probe_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if the value in ``column`` is definitely not in the filter."""
    first_row = bloom_filter.select("blocks").first()
    num_blocks = first_row.blocks if first_row else 1
    bits_set = (
        col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(column).items()
    )
    return (
        df.withColumn("block", _block_index(column, num_blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, reduce(and_, bits_set).eqNullSafe(True).alias(flag_col))
    )
