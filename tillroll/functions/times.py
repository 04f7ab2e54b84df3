"""Arithmetic on TIMESTAMP_NTZ columns. All results are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def epoch_micros(time_col: str = "transaction_time") -> Column:
    """Return wall-clock microseconds since the epoch. Avoids `timestamp_diff`, which uses the session time zone."""
    return F.expr(f"({time_col} - {_EPOCH}) DIV {_MICROSECOND}")


def from_epoch_micros(micros: str) -> Column:
    return F.expr(f"{_EPOCH} + {micros} * {_MICROSECOND}")


def period_index(micros: str, period_micros: int) -> Column:
    """Return the index of the tumbling window of length `period_micros` that contains `micros`."""
    return F.expr(f"({micros} - pmod({micros}, {period_micros})) DIV {period_micros}")


def day_of(time_col: str = "transaction_time") -> Column:
    return F.expr(f"CAST({time_col} AS DATE)")


def month_of(time_col: str = "transaction_time") -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({time_col} AS DATE), 'month')")


def within_days(start: date, end: date, time_col: str = "transaction_time") -> Column:
    """Check whether the timestamp's date is between `start` and `end`, inclusive.

    Spark does not push TIMESTAMP_NTZ predicates down to Parquet. Use `PaymentTable.read_days` to prune by month
    and date.
    """
    if start > end:
        raise ValueError(f"the range starts on {start}, after its end on {end}")
    condition = f"{time_col} >= TIMESTAMP_NTZ '{start.isoformat()}'"
    if end < date.max:
        condition += (
            f" AND {time_col} < TIMESTAMP_NTZ '{(end + timedelta(days=1)).isoformat()}'"
        )
    return F.expr(condition)
