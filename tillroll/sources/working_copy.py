"""Temporary payment tables for jobs that write to a table but must not modify their input."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.sources.inputs import input_path
from tillroll.sources.payment_table import PaymentTable, MaterializedView
from tillroll.workspace import create_scratch_folder


def create_empty_table(
    spark: SparkSession, views: Sequence[MaterializedView] = ()
) -> PaymentTable:
    return PaymentTable(spark, create_scratch_folder(spark, "payments"), views)


def create_working_copy(
    spark: SparkSession, data_dir: str, views: Sequence[MaterializedView] = ()
) -> PaymentTable:
    """Create a shallow clone of the stored payments. Data files are shared, and only the keys are copied."""
    return create_empty_table(spark, views).adopt(
        input_path(data_dir, "stored_transactions")
    )
