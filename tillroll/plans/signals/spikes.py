"""Spike detection for payment amounts and daily totals, relative to each user's spending history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.moments import (
    is_three_sigma_outlier,
    is_outlier_candidate,
    square_of,
    with_dispersion,
)
from tillroll.functions.money import mean_of
from tillroll.operators.calendar import (
    BY_USER_AND_DAY,
    DAYS_PER_WEEK,
    repartition_by_user,
)
from tillroll.operators.ordered import before
from tillroll.operators.timelines import build_user_timelines
from tillroll.plans.reports.trend import aggregate_daily_spend
from tillroll.plans.selection import filter_complete
from tillroll.schema import KEY


def amount_spikes(payments: DataFrame, min_history: int = 10) -> DataFrame:
    """Find payments more than three standard deviations above the mean of the user's strictly earlier payments.

    Payments with fewer than `min_history` earlier payments are skipped.
    """
    prior_stats = build_user_timelines(filter_complete(payments)).running(
        amount_count=before("sum", F.lit(1)),
        total_spend=before("sum", "transaction_amount"),
        sum_squares=before("sum", square_of()),
    )
    candidates = prior_stats.rows.where(f"amount_count >= {min_history}").where(
        is_outlier_candidate()
    )
    return (
        with_dispersion(
            candidates.where("transaction_amount * amount_count > total_spend")
        )
        .where(is_three_sigma_outlier())
        .selectExpr(
            KEY,
            "user_id",
            "transaction_amount",
            "amount_count AS prior_count",
            "mean AS prior_mean",
            "stddev AS prior_stddev",
        )
    )


def detect_spike_days(payments: DataFrame, factor: int = 10) -> DataFrame:
    """Find days whose total exceeds `factor` times the mean of the previous seven days.

    The mean must be positive, and each user's first week is excluded.
    """
    daily_spend = repartition_by_user(aggregate_daily_spend(payments)).selectExpr(
        "*",
        f"day_no - min(day_no) OVER ({BY_USER_AND_DAY}) AS age",
        f"sum(daily_total) OVER ({BY_USER_AND_DAY} RANGE BETWEEN {DAYS_PER_WEEK} PRECEDING AND 1 PRECEDING) AS prior_week",
    )
    spikes = daily_spend.where(
        f"age >= {DAYS_PER_WEEK} AND prior_week > 0 AND daily_total * {DAYS_PER_WEEK} > prior_week * {factor}"
    )
    return spikes.select(
        "user_id",
        "spend_date",
        "daily_total",
        mean_of("prior_week", str(DAYS_PER_WEEK)).alias("prior_7d_avg"),
    )
