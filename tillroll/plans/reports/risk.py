"""Risk profiles: a user's spend rank, volatility, total, largest payment and shortest time between payments.

High volatility means erratic spending, and very short gaps suggest automated activity.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.moments import (
    MOMENT_TYPES,
    merge_moments,
    aggregate_moments,
    rounded_volatility,
    with_dispersion,
)
from tillroll.functions.times import MINUTE, month_of
from tillroll.operators.ranking import with_spend_rank
from tillroll.operators.timelines import with_gaps
from tillroll.plans.selection import Users, filter_users
from tillroll.schema import KEY, to_ddl
from tillroll.workspace import materialize

METRIC_TYPES = {
    "global_whale_rank": "bigint",
    "spending_volatility_index": "double",
    "total_lifetime_spend": "double",
    "max_single_transaction_spike": "double",
    "shortest_time_between_transactions_mins": "double",
}
METRICS_SCHEMA = to_ddl(METRIC_TYPES)
DOCUMENT_SCHEMA = f"user_id bigint, risk_metrics struct<{METRICS_SCHEMA}>"

STATS_TYPES = MOMENT_TYPES | {"largest": "decimal(10,2)", "shortest_gap": "bigint"}

# Gaps are rounded to hundredths of a minute. A gap that rounds to 0.00 is reported as null.
_GAP_UNIT = MINUTE // 100
MIN_REPORTED_GAP = _GAP_UNIT // 2


def risk_profile(payments: DataFrame, users: Users = None) -> DataFrame:
    """Return lifetime risk profiles for the selected users. Ranks are always computed across all users."""
    if users is None:
        return build_ranked_profiles(aggregate_user_stats(payments))
    return compute_profiles_for_users(filter_users(payments, users), payments)


def compute_profiles_for_users(
    user_payments: DataFrame, all_payments: DataFrame
) -> DataFrame:
    """Compute profiles for the users in `user_payments`, ranked across `all_payments`.

    `user_payments` must contain every row for those users. For other users, only per-user totals are shuffled.
    """
    user_rows = materialize(
        user_payments.select(KEY, "user_id", "transaction_time", "transaction_amount")
    )
    totals = all_payments.groupBy("user_id").agg(
        F.sum("transaction_amount").alias("total")
    )
    ranks = with_spend_rank(totals, "global_whale_rank", "total", "user_id")
    return _published(aggregate_user_stats(user_rows).join(ranks, "user_id"))


def aggregate_user_stats(payments: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate the exact `STATS_TYPES` columns by user and `extra_keys`. Null user IDs form a single group."""
    aggs = [
        *aggregate_moments(),
        F.max("transaction_amount").alias("largest"),
        F.min("gap").alias("shortest_gap"),
    ]
    return with_gaps(payments).groupBy("user_id", *extra_keys).agg(*aggs)


def merge_stats_aggs(over_clause: str = "") -> list[Column]:
    """Return aggregate expressions that merge partial statistics, per group or over a SQL window clause."""
    min_max_aggs = [
        F.expr(f"max(largest) {over_clause} AS largest"),
        F.expr(f"min(shortest_gap) {over_clause} AS shortest_gap"),
    ]
    return [*merge_moments(over_clause), *min_max_aggs]


def build_ranked_profiles(user_stats: DataFrame, *partition_cols: str) -> DataFrame:
    """Rank the output of `aggregate_user_stats` by total spend and derive the published metrics.

    Users without amounts rank first, with null metrics. The null-user group occupies a rank but gets no profile.
    """
    return _published(
        with_spend_rank(
            user_stats, "global_whale_rank", "total_spend", "user_id", partition_cols
        ),
        *partition_cols,
    )


def _published(ranked: DataFrame, *partition_cols: str) -> DataFrame:
    gap_mins = f"nullif((shortest_gap + {MIN_REPORTED_GAP}) DIV {_GAP_UNIT}, 0) / 100D"
    return with_dispersion(filter_users(ranked)).select(
        *partition_cols,
        "user_id",
        "global_whale_rank",
        rounded_volatility().alias("spending_volatility_index"),
        F.expr("double(total_spend) AS total_lifetime_spend"),
        F.expr("double(largest) AS max_single_transaction_spike"),
        F.expr(f"{gap_mins} AS shortest_time_between_transactions_mins"),
    )


def compute_monthly_history(payments: DataFrame, year: int) -> DataFrame:
    """Compute profile snapshots for each month end (`as_of_date`) of `year`, using payments up to that date.

    Payments are scanned once: statistics are aggregated by month, with earlier years assigned to January,
    and then accumulated.
    """
    history = payments.where(f"transaction_time < TIMESTAMP_NTZ '{year + 1:04d}-01-01'")
    monthly_stats = aggregate_user_stats(
        history,
        F.month(F.greatest(month_of(), F.expr(f"make_date({year}, 1, 1)"))).alias(
            "month"
        ),
    )
    window = "OVER (PARTITION BY user_id ORDER BY month)"
    snapshots = (
        monthly_stats.select(
            "user_id",
            "month",
            F.expr(f"lead(month, 1, 13) {window} AS next_month"),
            *merge_stats_aggs(window),
        )
        .withColumn("month", F.expr("explode(sequence(month, next_month - 1))"))
        .select(
            F.expr(f"last_day(make_date({year}, month, 1)) AS as_of_date"),
            "user_id",
            *STATS_TYPES,
        )
    )
    return build_ranked_profiles(snapshots, "as_of_date")


def write_documents(profiles: DataFrame, path: str) -> None:
    """Write profiles to a new directory as nested JSON Lines documents, preserving null metrics."""
    documents = profiles.select(
        "user_id", F.struct(*METRIC_TYPES).alias("risk_metrics")
    )
    documents.write.json(path, ignoreNullFields=False)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read profiles from a JSON Lines directory, keeping the raw JSON in `document`."""
    parsed = spark.read.text(path).withColumn(
        "parsed", F.from_json("value", DOCUMENT_SCHEMA, {"mode": "FAILFAST"})
    )
    return parsed.selectExpr(
        "parsed.user_id", "parsed.risk_metrics.*", "value AS document"
    )
