"""Synthetic payments for backfills and load testing.

Values are derived by hashing the seed, the batch and `row_no`, so the output is deterministic across
clusters and retries, and different batches have different keys.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import from_cents
from tillroll.functions.times import DAY, MINUTE, from_epoch_micros

ROWS_PER_TASK = 2_000_000
CADENCE_START = datetime(2024, 1, 1)

# Inclusive bounds for the generated values.
_DEFAULT_RANGES = {
    "user_id": (1, 1000),
    "product_id": (1, 500),
    "cents": (5_00, 500_00),
}
_CADENCE_RANGES = {
    "user_id": (1, 999),
    "product_id": (1, 499),
    "cents": (10_00, 1000_00),
}


def generate_past_year(
    spark: SparkSession, as_of: datetime, rows: int = 10_000, seed: int = 0
) -> DataFrame:
    """Generate payments uniformly distributed over the 365 days before `as_of`."""
    end = _micros(as_of)
    return _generate_payments(
        spark,
        f"year {end} {seed:d}",
        rows,
        _DEFAULT_RANGES | {"micros": (end - 365 * DAY, end - 1)},
    )


def generate_previous_day(
    spark: SparkSession, as_of: date, rows: int = 150, seed: int = 0
) -> DataFrame:
    """Generate payments uniformly distributed over the day before `as_of`."""
    end = _micros(datetime.combine(as_of, time.min))
    return _generate_payments(
        spark,
        f"day {end} {seed:d}",
        rows,
        _DEFAULT_RANGES | {"micros": (end - DAY, end - 1)},
    )


def generate_one_per_minute(
    spark: SparkSession, rows: int = 10_000_000, seed: int = 0
) -> DataFrame:
    """Generate one payment per minute, starting at `CADENCE_START`."""
    micros_expr = f"({_micros(CADENCE_START)} + (row_no - 1) * {MINUTE})"
    return _generate_payments(
        spark, f"cadence {seed:d}", rows, _CADENCE_RANGES, micros_expr
    )


def _generate_payments(
    spark: SparkSession,
    batch: str,
    rows: int,
    ranges: dict[str, tuple[int, int]],
    clock: str = "micros",
) -> DataFrame:
    if rows < 0:
        raise ValueError(f"cannot make {rows} payments")
    value_exprs = (
        f"{low} + pmod(xxhash64('{batch}', '{name}', id), {high - low + 1}) AS {name}"
        for name, (low, high) in ranges.items()
    )
    uuid4_expr = """concat_ws('-',
        substr(digest, 1, 8),
        substr(digest, 9, 4),
        '4' || substr(digest, 14, 3),
        substr('89ab', int(conv(substr(digest, 17, 1), 16, 10)) % 4 + 1, 1) || substr(digest, 18, 3),
        substr(digest, 21, 12))"""
    num_partitions = max(
        rows // ROWS_PER_TASK + 1,
        min(rows // 10_000, spark.sparkContext.defaultParallelism),
    )
    return (
        spark.range(1, rows + 1, numPartitions=num_partitions)
        .selectExpr(
            "id AS row_no",
            f"sha2('{batch} ' || id, 256) AS digest",
            f"{uuid4_expr} AS transaction_id",
            *value_exprs,
        )
        .select(
            "row_no",
            "transaction_id",
            "user_id",
            "product_id",
            from_epoch_micros(clock).alias("transaction_time"),
            from_cents("cents", "decimal(10,2)").alias("transaction_amount"),
        )
    )


def _micros(moment: datetime) -> int:
    return (moment - datetime(1970, 1, 1)) // timedelta(microseconds=1)
