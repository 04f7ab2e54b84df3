"""Payment amount statistics (max, min, mean and quantiles) by user, month and product."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.moments import aggregate_moments, with_dispersion
from tillroll.functions.money import mean_of
from tillroll.functions.times import month_of, within_days
from tillroll.operators.joins import lookup_join
from tillroll.operators.quantiles import (
    build_histogram,
    value_at_rank,
    with_cumulative_weights,
)
from tillroll.operators.ranking import with_spend_rank
from tillroll.plans.selection import (
    Users,
    filter_complete,
    filter_users,
    filter_with_amount,
)
from tillroll.schema import TOTAL_TYPE
from tillroll.sources.payment_table import SEED_SOURCE, PaymentTable
from tillroll.workspace import materialize


def amount_stats_aggs() -> list[Column]:
    """Return aggregate expressions for exact, mergeable amount statistics: count, sum, max and min."""
    return [
        F.expr("count(transaction_amount) AS txn_count"),
        F.expr("sum(transaction_amount) AS total_spend"),
        F.expr("max(transaction_amount) AS largest"),
        F.expr("min(transaction_amount) AS smallest"),
    ]


def merge_amount_stats_aggs() -> list[Column]:
    """Return aggregate expressions that merge partial `amount_stats_aggs` results."""
    return [
        F.expr("sum(txn_count) AS txn_count"),
        F.expr(f"CAST(sum(total_spend) AS {TOTAL_TYPE}) AS total_spend"),
        F.expr("max(largest) AS largest"),
        F.expr("min(smallest) AS smallest"),
    ]


def summary_columns() -> list[Column]:
    """Return the max, min and mean output columns derived from `amount_stats_aggs` results."""
    return [
        F.expr("double(largest) AS max_transaction"),
        F.expr("double(smallest) AS min_transaction"),
        mean_of("total_spend", "txn_count").alias("mean_transaction"),
    ]


def user_summary(
    payments: DataFrame, start: date, end: date, users: Users = None
) -> DataFrame:
    """Return the max, min and mean amount for each user with payments from `start` to `end`, inclusive."""
    filtered = filter_with_amount(payments, users).where(within_days(start, end))
    return (
        filtered.groupBy("user_id")
        .agg(*amount_stats_aggs())
        .select("user_id", *summary_columns())
    )


def summarize_table(
    table: PaymentTable, start: date, end: date, users: Users = None
) -> DataFrame:
    """Compute `user_summary` plus total and appended payment counts, reading only the months in the date range."""
    filtered = filter_with_amount(table.read_days(start, end, "source"), users)
    user_stats = filtered.groupBy("user_id").agg(
        *amount_stats_aggs(),
        F.count_if(F.col("source") != SEED_SOURCE).alias("appended_count"),
    )
    return user_stats.select(
        "user_id", "txn_count", "appended_count", *summary_columns()
    )


def aggregate_monthly_stats(payments: DataFrame) -> DataFrame:
    """Aggregate amount statistics by `user_id` and `month_start` for a batch or streaming DataFrame."""
    return (
        filter_complete(payments)
        .groupBy("user_id", month_of().alias("month_start"))
        .agg(*amount_stats_aggs())
    )


def compute_period_rollup(payments: DataFrame) -> DataFrame:
    """Summarize payments per user and month, per user, per month and overall, labeled by `grain`.

    The cube runs on pre-aggregated user-month statistics to avoid expanding each payment into four rows.
    """
    grain = F.expr(
        "elt(int(grouping_id()) + 1, 'user_month', 'user', 'month', 'all') AS grain"
    )
    cube_stats = (
        aggregate_monthly_stats(payments)
        .cube("user_id", "month_start")
        .agg(grain, *merge_amount_stats_aggs())
    )
    return cube_stats.select(
        "grain",
        "user_id",
        "month_start",
        "txn_count",
        "total_spend",
        *summary_columns(),
    )


def compute_lifetime_aggregates(payments: DataFrame, users: Users = None) -> DataFrame:
    """Compute each user's counts, total, mean, stddev and unrounded volatility, including rows with null timestamps."""
    moments = (
        filter_users(payments, users)
        .groupBy("user_id")
        .agg(F.count("*").alias("total_transactions"), *aggregate_moments())
    )
    return with_dispersion(moments).selectExpr(
        "user_id",
        "total_transactions",
        "amount_count",
        "total_spend",
        "mean AS avg_spend",
        "coalesce(stddev, 0D) AS spend_stddev",
        "volatility AS volatility_index",
    )


def summarize_products(payments: DataFrame) -> DataFrame:
    """Return each product's summary statistics, spend rank, buyer count and top spender."""
    buyer_stats = (
        payments.where("product_id IS NOT NULL AND transaction_amount IS NOT NULL")
        .groupBy("product_id", "user_id")
        .agg(*amount_stats_aggs())
    )
    product_stats = buyer_stats.groupBy("product_id").agg(
        F.count("user_id").alias("buyers"),
        F.expr(
            "min_by(user_id, struct(-total_spend, user_id)) FILTER (WHERE user_id IS NOT NULL) AS top_user_id"
        ),
        *merge_amount_stats_aggs(),
    )
    ranked = with_spend_rank(product_stats, "spend_rank", "total_spend", "product_id")
    return ranked.select(
        "product_id",
        "txn_count",
        "total_spend",
        *summary_columns(),
        "spend_rank",
        "buyers",
        "top_user_id",
    )


def compute_amount_quantiles(payments: DataFrame, users: Users = None) -> DataFrame:
    """Compute outlier-robust statistics per user: exact median, 95th percentile and median absolute deviation.

    Uses the nearest-rank method: the p-quantile of n values is at rank ceil(p * n), with no interpolation.
    """
    histogram = build_histogram(
        filter_with_amount(payments, users), ["user_id"], F.col("transaction_amount")
    )
    median = value_at_rank("n * 0.5")
    quantiles = materialize(
        with_cumulative_weights(histogram, ["user_id"])
        .groupBy("user_id")
        .agg(
            F.max("n").alias("amount_count"),
            median.alias("median_amount"),
            value_at_rank("n * 0.95").alias("p95_amount"),
        )
    )
    with_median = lookup_join(
        histogram,
        quantiles.select("user_id", "median_amount"),
        ["user_id"],
        spread=["value"],
    )
    deviations = materialize(
        with_median.selectExpr(
            "user_id", "abs(value - median_amount) AS value", "weight"
        )
    )
    median_deviations = (
        with_cumulative_weights(deviations, ["user_id"])
        .groupBy("user_id")
        .agg(median.alias("median_deviation"))
    )
    return quantiles.join(median_deviations, "user_id")
