"""SparkSession creation and configuration helpers for parallelism and partition sizing."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import SparkSession

ROWS_PER_SHUFFLE_TASK = 500_000


def create_session(name: str = "tillroll") -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def parallelism(spark: SparkSession) -> int:
    """Return the target number of parallel tasks for a shuffle."""
    aqe_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(aqe_count or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Read a size config value, such as `64MB`, and return it in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def limit_shuffle_task_rows(
    spark: SparkSession, row_count: int
) -> AbstractContextManager:
    """Return a context in which a shuffle of `row_count` rows uses at least one task per `ROWS_PER_SHUFFLE_TASK` rows.

    AQE coalesces partitions by compressed size, which for narrow rows is a fraction of their in-memory size.
    It still keeps every core busy, so no override is needed when the default parallelism gives enough tasks.
    """
    num_tasks = math.ceil(row_count / ROWS_PER_SHUFFLE_TASK)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        return nullcontext()
    partitions = str(max(num_tasks, parallelism(spark)))
    return settings(
        spark,
        {
            "spark.sql.shuffle.partitions": partitions,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
