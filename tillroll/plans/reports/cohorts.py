"""Monthly cohort retention, with cohorts defined by each user's first payment month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import sum_or_zero
from tillroll.functions.times import month_of
from tillroll.plans.selection import filter_with_time
from tillroll.workspace import materialize


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute each cohort's size, active users and spend per month, gap-filled through the table's latest month.

    Payments are first aggregated to one row per user and month, so the date range bounds every window partition.
    """
    group_keys = "cohort_month", "activity_month"
    total_spend = sum_or_zero("total_spend").alias("total_spend")
    activity = materialize(
        filter_with_time(payments)
        .groupBy("user_id", month_of().alias("activity_month"))
        .agg(sum_or_zero().alias("total_spend"))
        .withColumn(
            "cohort_month", F.min("activity_month").over(Window.partitionBy("user_id"))
        )
        .groupBy(*group_keys)
        .agg(F.count("*").alias("active_users"), total_spend)
    )
    (latest_month,) = activity.selectExpr("unix_date(max(activity_month))").first()
    months = F.sequence(
        "cohort_month",
        F.date_from_unix_date(F.lit(latest_month)),
        F.expr("INTERVAL 1 MONTH"),
    )
    month_spine = activity.where("cohort_month = activity_month").select(
        "cohort_month",
        F.explode(months).alias("activity_month"),
        F.col("active_users").alias("cohort_users"),
    )
    return (
        month_spine.unionByName(activity, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.max("cohort_users").alias("cohort_users"),
            F.expr("nvl(max(active_users), 0) AS active_users"),
            total_spend,
        )
        .selectExpr(
            *group_keys,
            "cohort_users",
            "active_users",
            "active_users / cohort_users AS retention",
            "total_spend"
        )
    )
