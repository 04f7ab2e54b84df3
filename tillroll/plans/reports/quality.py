"""Data quality profiling for payments: nulls, non-positive amounts and skew that can silently distort reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import month_of

_ROW_COUNT_CONDITIONS = {
    "row_count": "true",
    "null_users": "user_id IS NULL",
    "null_products": "product_id IS NULL",
    "null_amounts": "transaction_amount IS NULL",
    "zero_amounts": "transaction_amount = 0",
    "negative_amounts": "transaction_amount < 0",
}


def profile_monthly_quality(payments: DataFrame) -> DataFrame:
    """Profile each month and the `undated` rows, computing exact distinct counts in a single scan."""
    flags = {
        name: F.expr(condition) for name, condition in _ROW_COUNT_CONDITIONS.items()
    }
    counts_by_id = (
        payments.withColumns({"month": month_of(), **flags})
        .groupingSets(
            [["month", "user_id"], ["month", "product_id"]],
            "month",
            "user_id",
            "product_id",
        )
        .agg(
            F.expr("grouping(user_id) = 1 AS by_product"),
            *(F.count_if(name).alias(name) for name in flags),
        )
    )
    monthly_stats = counts_by_id.groupBy("month").agg(
        F.expr("max(IF(user_id IS NULL, 0, row_count)) AS top_user_rows"),
        F.count("user_id").alias("distinct_users"),
        F.count("product_id").alias("distinct_products"),
        *(
            F.expr(f"sum(IF(by_product, {name}, 0)) AS {name}")
            for name in _ROW_COUNT_CONDITIONS
        ),
    )
    return monthly_stats.selectExpr(
        "coalesce(substring_index(string(month), '-', 2), 'undated') AS month_label",
        *_ROW_COUNT_CONDITIONS,
        "distinct_users",
        "distinct_products",
        "top_user_rows",
    )
