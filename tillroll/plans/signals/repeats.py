"""Detection of double charges, refunds and subscriptions by matching on user, product and amount."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, day_of, from_epoch_micros
from tillroll.operators.ordered import OrderedGroups, through
from tillroll.operators.timelines import with_micros
from tillroll.plans.selection import purchases
from tillroll.schema import KEY

_PURCHASE_KEY = ("user_id", "product_id", "transaction_amount")
_HAS_REQUIRED_FIELDS = (
    "user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_time IS NOT NULL"
)


def detect_double_charges(payments: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Find purchases that duplicate the previous one under a different key within `max_gap` microseconds."""
    timelines = OrderedGroups.of(
        with_micros(purchases(payments)), _PURCHASE_KEY, ["micros", KEY]
    )
    return (
        timelines.previous("earlier")
        .rows.selectExpr(
            KEY,
            f"earlier.{KEY} AS previous_id",
            *_PURCHASE_KEY,
            "micros - earlier.micros AS gap_micros",
        )
        .where(f"gap_micros <= {max_gap}")
    )


def match_refunds(payments: DataFrame) -> DataFrame:
    """Match each refund to the latest purchase at or before it with the same user, product and absolute amount.

    Refunds are payments with a negative amount. Ties are broken by lowest key, and multiple refunds may match the
    same purchase. A running aggregate over a shared timeline of refunds and purchases avoids a pairwise join.
    """
    candidates = payments.where(
        f"transaction_amount < 0 OR (transaction_amount > 0 AND {_HAS_REQUIRED_FIELDS})"
    )
    events = with_micros(candidates).withColumn("size", F.abs("transaction_amount"))
    purchase_sort_key = F.expr(
        f"CASE WHEN transaction_amount > 0 THEN struct(-micros AS recency, {KEY}) END"
    )
    timelines = OrderedGroups.of(
        events, ["user_id", "product_id", "size"], ["micros"], spread=KEY
    )
    return (
        timelines.running(purchase=through("min", purchase_sort_key))
        .rows.where("transaction_amount < 0")
        .select(
            F.col(KEY).alias("refund_id"),
            "user_id",
            F.expr("transaction_amount AS refund_amount"),
            F.expr(f"purchase.{KEY} AS purchase_id"),
            from_epoch_micros("-purchase.recency").alias("purchase_time"),
        )
    )


def recurring_payments(payments: DataFrame, min_days: int = 4) -> DataFrame:
    """Find purchases made on at least `min_days` days where 75% or more of the gaps share one length, `period_days`.

    A gap that frequent must be the median gap. The size of each collected date set is bounded by the date range.
    """
    purchase_dates = (
        purchases(payments)
        .groupBy(*_PURCHASE_KEY)
        .agg(F.sort_array(F.collect_set(day_of())).alias("days"))
    )
    gaps = "transform(slice(days, 2, size(days)), (day, n) -> datediff(day, days[n]))"
    return (
        purchase_dates.where(f"size(days) >= {min_days}")
        .withColumn("gaps", F.expr(f"sort_array({gaps})"))
        .withColumn("period", F.expr("get(gaps, int(size(gaps) DIV 2))"))
        .where("size(array_remove(gaps, period)) * 4 <= size(gaps)")
        .selectExpr(
            *_PURCHASE_KEY,
            "bigint(size(days)) AS payment_days",
            "days[0] AS first_day",
            "element_at(days, -1) AS last_day",
            "bigint(period) AS period_days",
        )
    )
