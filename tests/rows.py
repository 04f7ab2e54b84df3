"""Helpers for building and inspecting test DataFrames."""

import uuid
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tests.awkward_data import to_arrow_table
from tillroll.schema import PAYMENT_SCHEMA


def key(key_index: int) -> str:
    return str(uuid.UUID(int=0xABCDEF << 104 | key_index))


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def payment(
    key_index: int,
    user_id: int | None,
    timestamp: str | None,
    amount: str | int | None,
    product_id: int | None = 1,
) -> tuple:
    decimal_amount = None if amount is None else Decimal(amount)
    return (
        key(key_index),
        user_id,
        product_id,
        timestamp and datetime.fromisoformat(timestamp),
        decimal_amount,
    )


def payments(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build payments from `(user_id, timestamp, amount[, product_id])` tuples; row n gets the ID `key(n)`."""
    return frame(
        spark,
        PAYMENT_SCHEMA,
        [payment(key_index, *row) for key_index, row in enumerate(rows)],
    )


def delivery(spark: SparkSession, first_arrival_id: int, *rows: tuple) -> DataFrame:
    """Build incoming payments with sequential arrival IDs from `(key_index, user_id, timestamp, amount)` tuples."""
    incoming_rows = [
        (*payment(*row), arrival_id)
        for arrival_id, row in enumerate(rows, first_arrival_id)
    ]
    return frame(spark, f"{PAYMENT_SCHEMA}, arrival_id bigint", incoming_rows)


def collect_sorted_tuples(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect the given SQL expressions (default: all columns) as tuples, sorted with nulls first."""
    rows = (df.selectExpr(*exprs) if exprs else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def explain_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
