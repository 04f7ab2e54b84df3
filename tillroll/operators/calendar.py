"""Gap filling for daily time series, starting from one row per user and active day.

Each user has at most one row per calendar day regardless of payment count, so windows partitioned by user are
safe from skew. All window functions run on the active days; the far more numerous idle days are generated
last and are never shuffled, joined or sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import parallelism

DAYS_PER_WEEK = 7

BY_USER_AND_DAY = "PARTITION BY user_id ORDER BY day_no"


def repartition_by_user(daily: DataFrame) -> DataFrame:
    """Repartition by user once for all downstream steps, and add the `day_no` that `BY_USER_AND_DAY` orders by.

    The partition count is fixed because adaptive query execution would size it for the rows before gap filling.
    """
    return daily.repartition(parallelism(daily.sparkSession), "user_id").withColumn(
        "day_no", F.unix_date("spend_date")
    )


def fill_idle_days(active_days: DataFrame) -> DataFrame:
    """Forward-fill each active day's row until the user's next active day.

    `spend_date` and `day_no` are incremented, and `idle_days` counts up from 0 on the active day itself.
    """
    return (
        active_days.withColumn(
            "_idle",
            F.expr(f"coalesce(lead(day_no) OVER ({BY_USER_AND_DAY}) - day_no - 1, 0)"),
        )
        .withColumn("idle_days", F.expr("explode(sequence(0, _idle))"))
        .withColumns(
            {
                "spend_date": F.expr("date_add(spend_date, idle_days)"),
                "day_no": F.expr("day_no + idle_days"),
            }
        )
        .drop("_idle")
    )


def fill_with_rolling_week_sums(active_days: DataFrame, *measures: str) -> DataFrame:
    """Apply `fill_idle_days`, zero each integer measure on idle days and add its rolling 7-day sum as `week_<name>`."""
    precomputed_sums = {}
    for name in measures:
        sum_exprs = (
            f"sum({name}) OVER ({BY_USER_AND_DAY} RANGE {DAYS_PER_WEEK - 1 - idle_days} PRECEDING)"
            for idle_days in range(DAYS_PER_WEEK)
        )
        precomputed_sums[f"week_{name}"] = F.expr(f"array({', '.join(sum_exprs)})")
    return fill_idle_days(active_days.withColumns(precomputed_sums)).withColumns(
        {name: F.expr(f"IF(idle_days = 0, {name}, 0)") for name in measures}
        | {
            name: F.expr(f"coalesce(get({name}, idle_days), 0)")
            for name in precomputed_sums
        }
    )
