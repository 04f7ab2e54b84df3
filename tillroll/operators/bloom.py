"""A Bloom filter stored as a DataFrame, so that it is built and probed with shuffles and can scale to any size.

Like Parquet's, it is a split block Bloom filter: a key sets two bits in each of the four words of one block.
At 16 keys per block, it uses 2.5 bytes per key and has a false positive rate of about 0.13%.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 16

_WORDS = range(4)
_ALL_BITS_SET = " AND ".join(f"word{n} & _mask{n} = _mask{n}" for n in _WORDS)


def build_bloom_filter(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Build a Bloom filter over a column: one row per non-empty `block`, with its words and the `block_count`."""
    word_aggs = (F.bit_or(f"_mask{n}").alias(f"word{n}") for n in _WORDS)
    blocks = (
        _with_masks(df, key, _block_count(row_count)).groupBy("block").agg(*word_aggs)
    )
    return blocks.withColumn("block_count", F.expr(f"{_block_count(row_count)}L"))


def with_membership(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col`, which is false if the key is definitely not in the filter. Expects distinct keys in `df`."""
    first_block = bloom_filter.select("block_count").first()
    masked = _with_masks(df, key, first_block.block_count if first_block else 1)
    return masked.join(bloom_filter, "block", "left").selectExpr(
        *df.columns, f"({_ALL_BITS_SET}) IS TRUE AS {output_col}"
    )


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, key: str, build_count: int
) -> DataFrame:
    """Drop nearly all rows whose key is not in `build_df`, without shuffling them. Callers bound the broadcast size.

    `key` may be a comma-separated list of columns.
    """
    bloom_filter = F.broadcast(build_bloom_filter(build_df, key, build_count))
    masked = _with_masks(probe_df, key, _block_count(build_count))
    return (
        masked.join(bloom_filter, "block").where(_ALL_BITS_SET).select(probe_df.columns)
    )


def filter_size_bytes(row_count: int) -> int:
    return _block_count(row_count) * (len(_WORDS) + 1) * 8


def _block_count(row_count: int) -> int:
    return max(math.ceil(row_count / KEYS_PER_BLOCK), 1)


def _with_masks(df: DataFrame, key: str, block_count: int) -> DataFrame:
    def bit_mask_expr(n: int) -> str:
        return f"shiftleft(1L, int(shiftright(_bits, {6 * n}) & 63))"

    return df.selectExpr(
        "*",
        f"pmod(xxhash64({key}), {block_count}) AS block",
        f"xxhash64('bits', {key}) AS _bits",
        *(
            f"{bit_mask_expr(2 * n)} | {bit_mask_expr(2 * n + 1)} AS _mask{n}"
            for n in _WORDS
        ),
    )
