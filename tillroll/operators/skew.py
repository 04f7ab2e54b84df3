"""Sampling and bucketing helpers for handling skewed keys.

As in Spark's range partitioning, the bounded sample only affects how rows are partitioned, never the results.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tillroll.session import parallelism

SHARES_PER_TASK = 4
MAX_SHARES = 32_768
SAMPLES_PER_SHARE = 24

# Keys with fewer rows than this session setting are faster to process in a single task than to split.
MIN_SHARE_SETTING = "spark.tillroll.minShareRows"
_DEFAULT_MIN_SHARE = "32768"


def share_count(spark: SparkSession) -> int:
    """Return the number of equal-sized shares to split a table into. A key larger than one share is a hot key."""
    return min(SHARES_PER_TASK * parallelism(spark), MAX_SHARES)


def sample_for_skew(
    df: DataFrame, row_count: int | None = None, min_share: int | None = None
) -> list[Row]:
    """Collect about `SAMPLES_PER_SHARE` random rows per share, under a million in total regardless of table size.

    Each share has at least `min_share` rows, which defaults to the session setting. Returns an empty list if the
    table fits in a single share.
    """
    if row_count is None:
        row_count = df.count()
    spark = df.sparkSession
    if min_share is None:
        min_share = int(spark.conf.get(MIN_SHARE_SETTING, _DEFAULT_MIN_SHARE))
    rows_per_share = max(
        math.ceil(row_count / share_count(spark)), min_share, SAMPLES_PER_SHARE
    )
    if row_count <= rows_per_share:
        return []
    return df.sample(SAMPLES_PER_SHARE / rows_per_share, seed=0).collect()


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build a constant array column that the optimizer parses only once. Pass struct elements as dictionaries."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def with_bucket_index(
    df: DataFrame, output_col: str, input_col: str, boundaries: Sequence
) -> DataFrame:
    """Add `output_col`, the number of ascending `boundaries` less than or equal to `input_col` (0 for null).

    Uses a binary search with one projection per step, so it stays in generated code and, unlike
    `Bucketizer`, is exact for any orderable type, including structs.
    """
    element_type = df.schema[input_col].dataType
    bucket_index = F.col(output_col)
    value = F.col(input_col)
    left_child = F.expr(f"2 * {output_col}")
    right_child = F.expr(f"2 * {output_col} + 1")
    df = df.withColumn(output_col, F.lit(0))
    for depth in reversed(range(len(boundaries).bit_length())):
        pivots = array_literal(
            boundaries[2**depth - 1 :: 2 ** (depth + 1)], element_type
        )
        df = df.withColumn(
            output_col,
            F.when(F.get(pivots, bucket_index) <= value, right_child).otherwise(
                left_child
            ),
        )
    # The generator blocks predicate pushdown. A filter pushed through the projections would triple in size at each.
    return df.withColumn(output_col, F.explode(F.array(output_col)))
