"""User rankings by lifetime and monthly spend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordered import overall, through
from tillroll.operators.ranking import order_by_total_desc, with_spend_rank
from tillroll.plans.reports.summary import aggregate_monthly_stats
from tillroll.plans.selection import filter_users


def whale_rank(payments: DataFrame) -> DataFrame:
    """Rank users by lifetime spend, with the cumulative user count and share of total spend at each rank.

    Cumulative metrics cover only users with a positive total. The null user group takes a rank but is not returned.
    """
    totals = payments.groupBy("user_id").agg(
        F.sum("transaction_amount").alias("total_spend")
    )
    is_spender = "user_id IS NOT NULL AND total_spend > 0"
    positive_spend = F.expr(f"IF({is_spender}, total_spend, NULL)")
    ranked = (
        order_by_total_desc(totals, "total_spend", "user_id")
        .running(
            spenders=through("sum", F.expr(f"int({is_spender})")),
            spend_so_far=through("sum", positive_spend),
            all_spend=overall("sum", positive_spend),
        )
        .dense_rank("whale_rank")
    )
    return filter_users(ranked.rows).selectExpr(
        "user_id",
        "total_spend",
        "whale_rank",
        "IF(total_spend > 0, spenders, NULL) AS users_at_or_above",
        "IF(total_spend > 0, double(spend_so_far) / double(all_spend), NULL) AS cumulative_share",
    )


def build_monthly_leaderboard(payments: DataFrame, ranks: int = 10) -> DataFrame:
    """Return the users in each month's top `ranks` by spend, with their rank among all users in the previous month."""
    totals = aggregate_monthly_stats(payments).selectExpr(
        "month_start", "user_id", "total_spend AS month_total"
    )
    ranked = with_spend_rank(
        totals, "month_rank", "month_total", "user_id", ["month_start"]
    )
    window = "OVER (PARTITION BY user_id ORDER BY month_start)"
    previous_rank = f"IF(lag(month_start) {window} = add_months(month_start, -1), lag(month_rank) {window}, NULL)"
    return ranked.withColumn("previous_rank", F.expr(previous_rank)).where(
        f"month_rank <= {ranks:d}"
    )
