"""Batch processing of the report request log. A request's `status` is `ok`, `not_found` or `bad_request`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import mean_of
from tillroll.functions.times import day_of, epoch_micros
from tillroll.operators.joins import broadcast_if_small, salted_join
from tillroll.operators.lookup import Wanted
from tillroll.operators.ordered import OrderedGroups, through
from tillroll.operators.ranges import BLOCK_COLUMNS, join_covering_blocks, with_blocks
from tillroll.plans.reports import risk, summary, trend
from tillroll.plans.selection import filter_complete, filter_users
from tillroll.workspace import materialize

_VALID_RANGE = "(start_date <= end_date) IS TRUE"
_USER_BLOCK_KEY = ("user_id", *BLOCK_COLUMNS)


def answer_summary_requests(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the max, min and mean payment for each `summary` request's user and inclusive date range."""
    unique_requests, users = _get_requests_and_users(requests, "summary")
    request_stats = _aggregate_request_ranges(
        unique_requests.where(_VALID_RANGE), users, payments
    )
    status = f"CASE WHEN NOT ({_VALID_RANGE}) THEN 'bad_request' WHEN txn_count IS NULL THEN 'not_found' ELSE 'ok' END"
    return unique_requests.join(request_stats, "request_id", "left").select(
        "request_id",
        "user_id",
        F.expr(f"{status} AS status"),
        *summary.summary_columns(),
    )


def answer_risk_requests(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """The profile for each `risk-profile` request, ranked among all users."""
    unique_requests = _deduplicate_requests(requests, "risk-profile")
    profiles = risk.compute_profiles_for_users(
        Wanted.of(unique_requests, "user_id").narrow(payments), payments
    )
    return salted_join(
        unique_requests, profiles, ["user_id"], "left", spread=["request_id"]
    ).selectExpr(
        "request_id",
        "user_id",
        "IF(global_whale_rank IS NULL, 'not_found', 'ok') AS status",
        *risk.METRIC_TYPES,
    )


def answer_trend_requests(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the user's full daily series for each `spend-trend` or `dashboard` request, computed once per user."""
    unique_requests, users = _get_requests_and_users(
        requests, "spend-trend", "dashboard"
    )
    series = trend.build_trend_series(
        trend.aggregate_daily_spend(payments).join(users, "user_id", "left_semi")
    )
    return salted_join(
        unique_requests, series, ["user_id"], "left", spread=["request_id"], bulky=True
    ).selectExpr(
        "request_id",
        "user_id",
        "IF(trend IS NULL, 'not_found', 'ok') AS status",
        "coalesce(trend, array()) AS trend",
    )


def compare_as_of_summaries(
    requests: DataFrame, stored: DataFrame, appended: DataFrame
) -> DataFrame:
    """Compare each valid `summary` request's point-in-time count and mean with those after all rows have arrived.

    The point-in-time values cover the `stored` payments and the `appended` ones with `arrived_at <= requested_at`.
    """
    unique_requests, users = _get_requests_and_users(
        requests.where(_VALID_RANGE), "summary"
    )
    stored_stats = _aggregate_request_ranges(unique_requests, users, stored).selectExpr(
        "request_id",
        "txn_count AS n_then",
        "total_spend AS total_then",
        "txn_count AS n_final",
        "total_spend AS total_final",
    )
    partial_stats = stored_stats.unionByName(
        _aggregate_arrivals_in_range(unique_requests, users, appended)
    )
    request_stats = partial_stats.groupBy("request_id").agg(
        *(F.sum(name).alias(name) for name in partial_stats.columns[1:])
    )
    return unique_requests.join(request_stats, "request_id", "left").select(
        "request_id",
        F.expr("coalesce(n_then, 0) AS count_then"),
        mean_of("total_then", "n_then").alias("mean_then"),
        F.expr("coalesce(n_final, 0) AS count_final"),
        mean_of("total_final", "n_final").alias("mean_final"),
    )


def count_daily_outcomes(requests: DataFrame, payments: DataFrame) -> DataFrame:
    """Count requests by status per `request_date` and `endpoint`, with retries counted separately.

    Requests to an unknown endpoint are `not_found`.
    """
    request_date = day_of("requested_at").alias("request_date")
    attempt_counts = materialize(
        requests.groupBy("request_id", "endpoint", "user_id", request_date).count()
    )
    users = (
        filter_users(payments)
        .groupBy("user_id")
        .agg(F.expr("count(transaction_time) > 0 AS has_trend"))
    )
    status = """CASE
        WHEN endpoint = 'summary' THEN status
        WHEN endpoint = 'risk-profile' AND has_trend IS NOT NULL THEN 'ok'
        WHEN endpoint IN ('spend-trend', 'dashboard') AND has_trend THEN 'ok'
        ELSE 'not_found'
        END"""
    return (
        salted_join(attempt_counts, users, ["user_id"], "left", spread=["request_id"])
        .join(
            answer_summary_requests(requests, payments).select("request_id", "status"),
            "request_id",
            "left",
        )
        .withColumn("status", F.expr(status))
        .groupBy("request_date", "endpoint")
        .agg(
            F.count("*").alias("requests"),
            *(
                F.expr(f"count_if(status = '{name}') AS {name}")
                for name in ("ok", "not_found", "bad_request")
            ),
            F.expr("sum(count - 1) AS retries"),
        )
    )


def _deduplicate_requests(requests: DataFrame, *endpoints: str) -> DataFrame:
    return materialize(
        requests.where(F.col("endpoint").isin(*endpoints)).drop("endpoint").distinct()
    )


def _get_requests_and_users(
    requests: DataFrame, *endpoints: str
) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated requests to the given endpoints and their distinct user IDs."""
    unique_requests = _deduplicate_requests(requests, *endpoints)
    return unique_requests, broadcast_if_small(
        unique_requests.select("user_id").distinct(), unique_requests.count()
    )


def _aggregate_request_ranges(
    requests: DataFrame, users: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate amount statistics for each request with at least one payment in its date range."""
    daily_stats = _aggregate_daily_stats(payments, users)
    block_stats = (
        with_blocks(daily_stats, "day")
        .groupBy(*_USER_BLOCK_KEY)
        .agg(*summary.merge_amount_stats_aggs())
    )
    request_blocks = join_covering_blocks(
        requests, block_stats, ["user_id"], "request_id"
    )
    return request_blocks.groupBy("request_id").agg(*summary.merge_amount_stats_aggs())


def _aggregate_arrivals_in_range(
    requests: DataFrame, users: DataFrame, appended: DataFrame
) -> DataFrame:
    """Return the point-in-time and final count and total per request and date block in its range.

    Requests are unioned with each block's arrivals, so a running sum gives the values as of the request time.
    """
    daily_stats = _aggregate_daily_stats(
        appended.withColumn("moment", epoch_micros("arrived_at")), users, "moment"
    )
    arrivals = materialize(
        with_blocks(daily_stats, "day")
        .groupBy(*_USER_BLOCK_KEY, "moment")
        .agg(F.sum("txn_count").alias("n"), F.sum("total_spend").alias("total"))
    )
    block_stats = arrivals.groupBy(*_USER_BLOCK_KEY).agg(
        F.sum("n").alias("n_final"), F.sum("total").alias("total_final")
    )
    request_blocks = join_covering_blocks(
        requests, block_stats, ["user_id"], "request_id"
    ).select(
        *_USER_BLOCK_KEY,
        epoch_micros("requested_at").alias("moment"),
        "request_id",
        "n_final",
        "total_final",
    )
    events = arrivals.unionByName(materialize(request_blocks), allowMissingColumns=True)
    timeline = OrderedGroups.of(
        events, _USER_BLOCK_KEY, ["moment"], spread="request_id"
    )
    running_totals = timeline.running(
        n_then=through("sum", "n"), total_then=through("sum", "total")
    ).rows
    return running_totals.where("request_id IS NOT NULL").select(
        "request_id", "n_then", "total_then", "n_final", "total_final"
    )


def _aggregate_daily_stats(
    payments: DataFrame, users: DataFrame, *extra_keys: str
) -> DataFrame:
    """Aggregate daily amount statistics for the given users.

    The join follows the aggregation to avoid skew in a shuffle join. Spark pushes a broadcast join below it.
    """
    daily_stats = (
        filter_complete(payments)
        .groupBy("user_id", day_of().alias("day"), *extra_keys)
        .agg(*summary.amount_stats_aggs())
    )
    return daily_stats.join(users, "user_id", "left_semi")
