"""Skew-tolerant chronological ordering of each user's payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import epoch_micros
from tillroll.operators.ordered import OrderedGroups
from tillroll.schema import KEY


def with_micros(payments: DataFrame) -> DataFrame:
    """Add `micros`, the payment timestamp in epoch microseconds."""
    return payments.withColumn("micros", epoch_micros())


def build_user_timelines(payments: DataFrame) -> OrderedGroups:
    """Group payments by user and order them by `micros`, nulls first."""
    return OrderedGroups.of(with_micros(payments), ["user_id"], ["micros"], spread=KEY)


def with_gaps(payments: DataFrame) -> DataFrame:
    """Add `gap`, the microseconds since the user's previous timestamped payment (null if the row has no timestamp)."""
    return (
        build_user_timelines(payments)
        .previous("earlier")
        .rows.withColumn("gap", F.expr("micros - earlier.micros"))
    )
