"""Shared payment filters. Every column except the key is nullable, so each job filters on its required columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Users = Collection[int] | None


def filter_users(df: DataFrame, users: Users = None) -> DataFrame:
    """Return rows for the given users or, by default, all rows with a non-null `user_id`."""
    return df.where(
        "user_id IS NOT NULL" if users is None else F.col("user_id").isin(list(users))
    )


def filter_with_time(payments: DataFrame, users: Users = None) -> DataFrame:
    """Return payments with a non-null user and timestamp."""
    return filter_users(payments, users).where("transaction_time IS NOT NULL")


def filter_with_amount(payments: DataFrame, users: Users = None) -> DataFrame:
    """Return payments with a non-null user and amount."""
    return filter_users(payments, users).where("transaction_amount IS NOT NULL")


def filter_complete(payments: DataFrame) -> DataFrame:
    """Return payments with a non-null user, timestamp and amount."""
    return filter_with_amount(filter_with_time(payments))


def purchases(payments: DataFrame) -> DataFrame:
    """Return payments with a positive amount and a non-null user, timestamp and product."""
    return filter_with_time(payments).where(
        "product_id IS NOT NULL AND transaction_amount > 0"
    )
