"""Exact monetary arithmetic. Amounts are summed as decimals or integer cents and cast to double only at the end."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import TOTAL_TYPE


def to_cents(amount_col: str = "transaction_amount") -> Column:
    return F.expr(f"CAST({amount_col} * 100 AS BIGINT)")


def from_cents(cents: str, sql_type: str = TOTAL_TYPE) -> Column:
    return F.expr(f"CAST({cents} * 0.01 AS {sql_type})")


def sum_or_zero(amount_col: str = "transaction_amount") -> Column:
    """Return an aggregate expression for the exact sum, or 0 if the group has no non-null amounts."""
    return F.expr(f"CAST(coalesce(sum({amount_col}), 0) AS {TOTAL_TYPE})")


def mean_of(total: str, count: str) -> Column:
    """Return the double nearest to `total / count`, or null if the count is zero.

    `avg` on a decimal keeps only six decimal places. Dividing integer cents rounds only once, so the mean of
    identical amounts equals that amount.
    """
    return F.expr(f"try_divide(CAST({total} * 100 AS DOUBLE), {count} * 100D)")
