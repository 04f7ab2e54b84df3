"""Daily spend trends. A user's calendar spans their first to last payment date, with inactive days zero-filled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents, mean_of, to_cents, sum_or_zero
from tillroll.functions.times import day_of
from tillroll.operators.calendar import (
    BY_USER_AND_DAY,
    DAYS_PER_WEEK,
    repartition_by_user,
    fill_idle_days,
    fill_with_rolling_week_sums,
)
from tillroll.operators.joins import broadcast_if_small
from tillroll.plans.selection import Users, filter_with_time
from tillroll.workspace import materialize

# Smoothing factor for an exponentially weighted moving average (EWMA) with a seven-day span.
EWMA_ALPHA = 2 / (DAYS_PER_WEEK + 1)

# Rescaling interval in days, short enough that the inverse decay factor does not overflow a double.
_DECAY_DAYS = 2048


def aggregate_daily_spend(payments: DataFrame, users: Users = None) -> DataFrame:
    """Aggregate `txn_count` and `daily_total` by user and `spend_date`, including payments with null amounts."""
    grouped = filter_with_time(payments, users).groupBy(
        "user_id", day_of().alias("spend_date")
    )
    return grouped.agg(
        F.count("*").alias("txn_count"), sum_or_zero().alias("daily_total")
    )


def spend_trend(
    payments: DataFrame, users: Users = None, *, ordered: bool = False
) -> DataFrame:
    """Return the total and seven-day rolling mean per user and calendar day; `ordered` sorts by user and day."""
    trend = compute_trend_from_daily(aggregate_daily_spend(payments, users))
    return trend.orderBy("user_id", "spend_date") if ordered else trend


def compute_trend_from_daily(daily_spend: DataFrame) -> DataFrame:
    """Compute the trend from `aggregate_daily_spend` output. A user's first six days average over a partial window."""
    daily_cents = repartition_by_user(
        daily_spend.select(
            "user_id", "spend_date", to_cents("daily_total").alias("cents")
        )
    )
    filled = fill_with_rolling_week_sums(
        daily_cents.withColumn("first_day", _first_day()), "cents"
    )
    return filled.selectExpr(
        "user_id",
        "spend_date",
        "cents / 100D AS daily_total",
        f"week_cents / (100D * least(day_no - first_day + 1, {DAYS_PER_WEEK})) AS rolling_7d_avg",
    )


def build_trend_series(daily_spend: DataFrame) -> DataFrame:
    """Collect each user's trend into a date-sorted `trend` array, whose size is bounded by the user's date range."""
    series = F.sort_array(
        F.collect_list(F.struct("spend_date", "daily_total", "rolling_7d_avg"))
    )
    return (
        compute_trend_from_daily(daily_spend)
        .groupBy("user_id")
        .agg(series.alias("trend"))
    )


def compute_trend_changes(published: DataFrame, appended: DataFrame) -> DataFrame:
    """Return the trend rows inserted or updated by merging the `appended` daily totals into `published`.

    Outputs `old_total`, `new_total`, `old_7d_avg` and `new_7d_avg`; the old values are null for inserted days.
    """
    combined = published.withColumn("is_old", F.lit(True)).unionByName(
        appended.withColumn("is_old", F.lit(False))
    )
    user_window = f"OVER ({BY_USER_AND_DAY} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    daily_totals = (
        repartition_by_user(combined.withColumn("cents", to_cents("daily_total")))
        .groupBy("user_id", "spend_date", "day_no")
        .agg(
            F.expr("sum(IF(is_old, cents, 0)) AS old"),
            F.sum("cents").alias("new"),
            F.bool_or("is_old").alias("is_old"),
        )
        .withColumns(
            {
                "new_first": _first_day(),
                "old_first": F.expr(f"min(IF(is_old, day_no, NULL)) {user_window}"),
                "old_last": F.expr(f"max(IF(is_old, day_no, NULL)) {user_window}"),
            }
        )
    )
    comparison = fill_with_rolling_week_sums(daily_totals, "old", "new").selectExpr(
        "*",
        f"IF(day_no BETWEEN old_first AND old_last, least(day_no - old_first + 1, {DAYS_PER_WEEK}), NULL) AS old_days",
        f"least(day_no - new_first + 1, {DAYS_PER_WEEK}) AS new_days",
    )
    return comparison.where(
        "old_days IS NULL OR old != new OR week_old * new_days != week_new * old_days"
    ).select(
        "user_id",
        "spend_date",
        F.when(F.isnotnull("old_days"), from_cents("old")).alias("old_total"),
        from_cents("new").alias("new_total"),
        F.expr("week_old / (100D * old_days) AS old_7d_avg"),
        F.expr("week_new / (100D * new_days) AS new_7d_avg"),
    )


def find_restated_days(stored: DataFrame, appended: DataFrame) -> DataFrame:
    """Find the days in the `stored` payments' trend that `appended` changes, recomputing only affected users."""
    appended_daily = materialize(aggregate_daily_spend(appended))
    affected_users = broadcast_if_small(
        appended_daily.select("user_id").distinct(), appended_daily.count()
    )
    published = aggregate_daily_spend(stored).join(
        affected_users, "user_id", "left_semi"
    )
    return compute_trend_changes(published, appended_daily).where(
        "old_total IS NOT NULL"
    )


def compute_ewma_trend(payments: DataFrame, users: Users = None) -> DataFrame:
    """Compute the EWMA of spend per user and calendar day, initialized to the first day's total.

    The recurrence is evaluated as a running sum of totals scaled by the inverse decay, then rescaled for each day.
    To avoid overflow, the scale resets every `_DECAY_DAYS` days (an `era`). Only the previous two eras are carried
    forward; older contributions underflow a double.
    """
    decay = f"{1 - EWMA_ALPHA}D"
    day_offset = f"day_no - min(day_no) OVER ({BY_USER_AND_DAY})"
    daily_spend = repartition_by_user(
        aggregate_daily_spend(payments, users)
    ).withColumn("age", F.expr(day_offset))
    scaled = daily_spend.selectExpr(
        "*",
        f"age DIV {_DECAY_DAYS} AS era",
        f"IF(age = 0, 1D, {EWMA_ALPHA}D) * double(daily_total) / pow({decay}, age % {_DECAY_DAYS}) AS scaled",
    )
    prior_era_window = "PARTITION BY user_id ORDER BY era RANGE BETWEEN {0} PRECEDING AND {0} PRECEDING"
    lag1_sum, lag2_sum = (
        f"coalesce(sum(scaled) OVER ({prior_era_window.format(n)}), 0)" for n in (1, 2)
    )
    running_sum = "sum(scaled) OVER (PARTITION BY user_id, era ORDER BY day_no)"
    era_decay = f"pow({decay}, {_DECAY_DAYS})"
    ewma = f"pow({decay}, age % {_DECAY_DAYS}) * ({running_sum} + {era_decay} * ({lag1_sum} + {era_decay} * {lag2_sum}))"
    return fill_idle_days(scaled.withColumn("level", F.expr(ewma))).selectExpr(
        "user_id",
        "spend_date",
        "IF(idle_days = 0, daily_total, 0) AS daily_total",
        f"level * pow({decay}, idle_days) AS smoothed_spend",
    )


def compute_trend_slope(payments: DataFrame, users: Users = None) -> DataFrame:
    """Compute the least-squares slope of each user's daily totals (amount per day), rounded exactly to six decimals.

    Over days 0 to n - 1 the slope is (12 * sum(xy) - 6 * (n - 1) * sum(y)) / (n^3 - n). Inactive days contribute
    nothing to these sums, so a single aggregation suffices and no date spine is needed.
    """
    points = filter_with_time(payments, users).select(
        "user_id", F.unix_date(day_of()).alias("x"), to_cents().alias("y")
    )
    sums = points.groupBy("user_id").agg(
        F.expr("min(x) AS first_day"),
        F.expr("bigint(max(x) - min(x) + 1) AS n"),
        F.expr("coalesce(sum(CAST(y AS DECIMAL(18,0))), 0) AS sum_y"),
        F.expr("coalesce(sum(CAST(x * y AS DECIMAL(18,0))), 0) AS sum_xy"),
    )
    scaled_slopes = sums.selectExpr(
        "user_id",
        "n",
        "10000 * (12 * (sum_xy - first_day * sum_y) - 6 * (n - 1) * sum_y) AS dividend",
        "nullif(CAST(n AS DECIMAL(8,0)) * (n * n - 1), 0) AS divisor",
        "dividend % divisor AS rest",
        "(dividend - rest) / divisor + IF(2 * abs(rest) >= divisor, int(sign(rest)), 0) AS millionths",
    )
    return scaled_slopes.selectExpr(
        "user_id", "n AS calendar_days", "double(millionths) / 1e6 AS slope"
    )


def activity_span(payments: DataFrame, users: Users = None) -> DataFrame:
    """Return each user's first and last active day, active day count, longest streak and longest inactivity gap."""
    streaks = (
        repartition_by_user(aggregate_daily_spend(payments, users))
        .selectExpr(
            "user_id",
            "spend_date",
            f"day_no - row_number() OVER ({BY_USER_AND_DAY}) AS streak",
            f"day_no - lag(day_no) OVER ({BY_USER_AND_DAY}) - 1 AS silence",
        )
        .groupBy("user_id", "streak")
        .agg(
            F.expr("min(spend_date) AS start"),
            F.expr("int(count(*)) AS days"),
            F.expr("max(silence) AS silence"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.expr("min(start) AS first_day"),
        F.expr("max(date_add(start, days - 1)) AS last_day"),
        F.expr("sum(days) AS active_days"),
        F.expr("bigint(max(days)) AS longest_streak"),
        F.expr("coalesce(max(silence), 0L) AS longest_silence"),
    )


def compute_overall_trend(payments: DataFrame) -> DataFrame:
    """Compute the overall daily count, total and seven-day rolling mean, with exact daily and seven-day active users.

    Each active day counts its user for seven days or until their next active day, whichever comes first. This counts
    each user once per window without a distinct count, and leaves at most seven rows per day to explode over the
    date spine.
    """
    user_days = (
        payments.where("transaction_time IS NOT NULL")
        .groupBy("user_id", day_of().alias("spend_date"))
        .agg(F.count("*").alias("txn_count"), sum_or_zero().alias("total"))
    )
    coverage_days = F.expr(
        f"least(lead(day_no) OVER ({BY_USER_AND_DAY}) - day_no, {DAYS_PER_WEEK})"
    )
    daily_stats = materialize(
        repartition_by_user(user_days)
        .withColumn("stands_for", coverage_days)
        .groupBy("spend_date", "stands_for")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("total").alias("total"),
            F.count("user_id").alias("users"),
        )
    )
    exploded = daily_stats.withColumn(
        "ahead", F.expr(f"explode(sequence(0, {DAYS_PER_WEEK - 1}))")
    ).withColumn("spend_date", F.expr("date_add(spend_date, ahead)"))
    date_spine = daily_stats.selectExpr(
        "sequence(min(unix_date(spend_date)), max(unix_date(spend_date))) AS days"
    ).selectExpr("posexplode(days) AS (age, day_no)")
    return (
        date_spine.selectExpr(
            "date_from_unix_date(day_no) AS spend_date",
            f"least(age + 1, {DAYS_PER_WEEK}) AS week_days",
        )
        .join(exploded, "spend_date", "left")
        .groupBy("spend_date", "week_days")
        .agg(
            F.expr("sum(IF(ahead = 0, txn_count, 0)) AS txn_count"),
            sum_or_zero("IF(ahead = 0, total, 0)").alias("daily_total"),
            mean_of("coalesce(sum(total), 0)", "week_days").alias("rolling_7d_avg"),
            F.expr("sum(IF(ahead = 0, users, 0)) AS active_users"),
            F.expr("sum(IF(ahead < stands_for, users, 0)) AS active_users_7d"),
        )
        .drop("week_days")
    )


def _first_day() -> Column:
    return F.expr(f"min(day_no) OVER ({BY_USER_AND_DAY})")
