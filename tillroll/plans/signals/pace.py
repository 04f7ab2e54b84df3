"""Transaction velocity signals. Very short gaps between payments suggest automated activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents, to_cents, sum_or_zero
from tillroll.functions.times import DAY, HOUR, MINUTE, epoch_micros, from_epoch_micros
from tillroll.operators.ordered import OrderedGroups, through
from tillroll.operators.quantiles import (
    build_histogram,
    value_at_rank,
    with_cumulative_weights,
)
from tillroll.operators.sessions import sessionize_clustered_events
from tillroll.operators.timelines import build_user_timelines, with_gaps, with_micros
from tillroll.plans.selection import filter_with_time, filter_users
from tillroll.schema import KEY

TRAILING_WINDOWS = {"1h": HOUR, "24h": DAY}


def transaction_gaps(payments: DataFrame) -> DataFrame:
    """For each payment, return the user's previous payment (ordered by time and key) and the gap in minutes.

    Both are null if either payment has a null timestamp.
    """
    timelines = OrderedGroups.of(
        with_micros(filter_users(payments)), ["user_id"], ["micros", KEY]
    )
    return timelines.previous("earlier").rows.select(
        KEY,
        "user_id",
        from_epoch_micros("micros").alias("transaction_time"),
        F.expr(f"IF(earlier.micros IS NULL, NULL, earlier.{KEY}) AS previous_id"),
        F.expr(f"(micros - earlier.micros) / {MINUTE}D AS gap_mins"),
    )


def compute_user_velocity(
    payments: DataFrame, max_rapid_gap: int = MINUTE
) -> DataFrame:
    """Compute each user's gap count, rapid gap count, and min, median and max gap.

    A rapid gap is at most `max_rapid_gap` microseconds. Unlike the risk profile, this keeps zero-length gaps.
    """
    histogram = build_histogram(
        with_gaps(filter_users(payments)), ["user_id"], F.col("gap")
    )
    # Keep null gaps with zero weight so that users without any gaps still appear in the result.
    weighted = histogram.withColumn("weight", F.expr("IF(value IS NULL, 0, weight)"))
    median = (value_at_rank("(n + 1) DIV 2") + value_at_rank("n DIV 2 + 1")) / (
        2 * MINUTE
    )
    return (
        with_cumulative_weights(weighted, ["user_id"])
        .groupBy("user_id")
        .agg(
            F.expr("sum(weight) AS gap_count"),
            F.expr(f"sum(IF(value <= {max_rapid_gap}, weight, 0)) AS rapid_gaps"),
            F.expr(f"min(value) / {MINUTE}D AS shortest_gap_mins"),
            median.alias("median_gap_mins"),
            F.expr(f"max(value) / {MINUTE}D AS longest_gap_mins"),
        )
    )


def velocity_windows(payments: DataFrame) -> DataFrame:
    """For each payment, compute the user's count and spend in each of the `TRAILING_WINDOWS` ending at that payment.

    A sliding frame would re-aggregate the entire window for every row. Instead, this takes a running sum of deltas:
    each payment is added at its timestamp and subtracted exactly one window length later.
    """
    events = filter_with_time(payments).select(
        KEY, "user_id", epoch_micros().alias("paid_at"), to_cents().alias("cents")
    )
    offsets = ", ".join(f"{duration}L" for duration in (0, *TRAILING_WINDOWS.values()))
    deltas = events.selectExpr("*", f"explode(array({offsets})) AS delay").selectExpr(
        f"IF(delay = 0, {KEY}, NULL) AS entering",
        f"hash({KEY}) AS key_hash",
        "user_id",
        "paid_at + delay AS micros",
        "delay",
        "cents",
    )
    running_aggs, output_cols = {}, []
    for name, duration in TRAILING_WINDOWS.items():
        sign = f"CASE delay WHEN 0 THEN 1 WHEN {duration} THEN -1 ELSE 0 END"
        running_aggs[f"count_{name}"] = through("sum", F.expr(sign))
        running_aggs[f"cents_{name}"] = through(
            "sum", F.expr(f"{sign} * coalesce(cents, 0)")
        )
        output_cols += [
            f"count_{name}",
            from_cents(f"cents_{name}").alias(f"spend_{name}"),
        ]
    running_totals = (
        OrderedGroups.of(deltas, ["user_id"], ["micros"], spread="key_hash")
        .running(**running_aggs)
        .rows
    )
    return running_totals.where("delay = 0").select(
        F.col("entering").alias(KEY), "user_id", *output_cols
    )


def detect_bursts(
    payments: DataFrame, max_gap: int = MINUTE, min_payments: int = 3
) -> DataFrame:
    """Find user sessions with at least `min_payments` payments and no gap longer than `max_gap` microseconds."""
    if min_payments < 2:
        raise ValueError("a burst has at least two payments")
    sessionized = sessionize_clustered_events(
        build_user_timelines(filter_with_time(payments)), max_gap
    )
    return (
        sessionized.groupBy(
            "user_id", from_epoch_micros("session").alias("burst_start")
        )
        .agg(
            from_epoch_micros("max(micros)").alias("burst_end"),
            F.count("*").alias("txn_count"),
            sum_or_zero().alias("total_amount"),
            F.count_distinct("product_id").alias("products"),
        )
        .where(f"txn_count >= {min_payments}")
    )
