"""Partitioning and clustering in place of indexes on time and user, and checksums for validating copies."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.packed_keys import packed, unpack_keys
from tillroll.functions.times import day_of, epoch_micros, month_of
from tillroll.operators.ordered import OrderedGroups
from tillroll.schema import KEY, PAYMENT_COLUMNS
from tillroll.session import settings, get_conf_bytes

# Parquet data skipping does not work on `timestamp_ntz`, so files also store the day as a date column.
MONTH, DAY = "payment_month", "payment_day"
ROWS_PER_FILE = 500_000

_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLED_ROW_BYTES = 48


def partition_by_month(payments: DataFrame) -> DataFrame:
    """Rebalance payments for a write partitioned by `MONTH`, sorting each file by user and time, in a single pass.

    Spark splits a large month across several tasks, so its files can have overlapping ranges.
    """
    rebalanced = unpack_keys(
        packed(payments).withColumn(MONTH, month_of()).hint("rebalance", MONTH)
    )
    return rebalanced.withColumn(DAY, day_of()).sortWithinPartitions(
        MONTH, "user_id", "transaction_time"
    )


def size_partitions_for_files(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which `partition_by_month` caps partitions at roughly `ROWS_PER_FILE` rows."""
    target_bytes = min(
        get_conf_bytes(spark, _PARTITION_SIZE_CONF), ROWS_PER_FILE * _SHUFFLED_ROW_BYTES
    )
    return settings(spark, {_PARTITION_SIZE_CONF: str(target_bytes)})


def clustered(
    payments: DataFrame, max_files: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Like `partition_by_month`, but cluster each month's files into contiguous ranges of user and time.

    Each month is split into files based on its size, and one user may span files. The `files` column of `max_files`
    caps the file count per `MONTH`. It is broadcast because it has at most one row per calendar month.
    """
    with_time_columns = payments.withColumns(
        {MONTH: month_of(), DAY: day_of(), "_micros": epoch_micros()}
    )
    sort_keys = ["user_id", "_micros", KEY]
    df = (
        OrderedGroups.of(with_time_columns, [MONTH], sort_keys, min_slice=rows_per_file)
        .slice_number("_file")
        .rows
    )
    file_limits = F.broadcast(max_files.selectExpr(f"{MONTH} AS _month", "files"))
    df = df.join(file_limits, F.expr(f"{MONTH} <=> _month")).withColumn(
        "_file", F.expr("_file % files")
    )
    return (
        df.repartition(MONTH, "_file")
        .sortWithinPartitions(MONTH, *sort_keys)
        .select(*payments.columns, MONTH)
    )


def checksum_aggs() -> list[Column]:
    """Return order-independent aggregates for the row count, the total amount and a digest of all values."""
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in PAYMENT_COLUMNS)
    return [
        F.count("*").alias("row_count"),
        F.sum("transaction_amount").alias("total"),
        F.expr(f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28,0))) AS digest"),
    ]


def compute_monthly_inventory(payments: DataFrame) -> DataFrame:
    """Compute `checksum_aggs` and the file count (`files`) for each `MONTH` of a file scan."""
    per_file = payments.withColumns(
        {MONTH: month_of(), "_file": F.input_file_name()}
    ).groupBy(MONTH, "_file")
    sums = (F.sum(name).alias(name) for name in ("row_count", "total", "digest"))
    return (
        per_file.agg(*checksum_aggs())
        .groupBy(MONTH)
        .agg(*sums, F.count("*").alias("files"))
    )
