"""Per-user spend forecasts for the next four weeks.

History is split into four-week periods, counted back from the cutoff. A linear regression is trained on all users'
periods to predict each period's spend from the preceding ones. Spend is log-transformed so that small and
large spenders carry similar weight.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import sum_or_zero
from tillroll.plans.models.records import write_metrics, save_and_reload
from tillroll.plans.selection import filter_with_time
from tillroll.workspace import materialize

PERIOD_DAYS = 28

# Window frames over a user's periods, oldest first: the previous 3, the previous 13 (one year), and all previous.
_USER_PERIOD_WINDOW = "PARTITION BY user_id ORDER BY period DESC"
_LATELY, _THIS_YEAR, _EVER = (
    f"OVER ({_USER_PERIOD_WINDOW} ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"
    for lookback in (3, 13, "UNBOUNDED")
)
_HISTORY_FEATURES = {
    "last_level": f"lag(level, 1, 0) OVER ({_USER_PERIOD_WINDOW})",
    "second_last_level": f"lag(level, 2, 0) OVER ({_USER_PERIOD_WINDOW})",
    "third_last_level": f"lag(level, 3, 0) OVER ({_USER_PERIOD_WINDOW})",
    "last_count": f"log1p(lag(purchases, 1, 0) OVER ({_USER_PERIOD_WINDOW}))",
    "recent_count": f"log1p(sum(purchases) {_LATELY})",
    "year_level": f"avg(level) {_THIS_YEAR}",
    "year_activity": f"avg(sign(purchases)) {_THIS_YEAR}",
    "year_count": f"log1p(avg(purchases) {_THIS_YEAR})",
    "lifetime_level": f"avg(level) {_EVER}",
    "lifetime_activity": f"avg(sign(purchases)) {_EVER}",
    "lifetime_count": f"log1p(sum(purchases) {_EVER})",
    "newness": f"try_divide(1, count(*) {_EVER})",
}
_INACTIVITY_FEATURES = {
    "level_if_silent": "IF(last_level = 0, year_level, 0D)",
    "level_if_long_silent": "IF(last_level + second_last_level = 0, year_level, 0D)",
}

# Upper bound on forecast spend, on the log scale.
_MAX_LEVEL = 41


def forecast_spend(payments: DataFrame, cutoff: date, run_dir: str) -> DataFrame:
    """Forecast spend for the four weeks from `cutoff` for each user who paid before it, training on earlier rows.

    Returns `forecast_spend`, `actual_spend` and `baseline_spend` (the previous four weeks). Writes the model and the
    forecast and baseline errors (RMSLE) to `run_dir`. Falls back to the baseline if there is no training data.
    """
    periods = materialize(
        with_history_features(aggregate_user_periods(payments, cutoff))
    )
    training_periods = periods.where("period > 0")
    forecast_period = periods.where("period = 0")
    if training_periods.isEmpty():
        predictions = forecast_period.withColumn("prediction", F.col("last_level"))
    else:
        stages = [
            VectorAssembler(
                inputCols=[*_HISTORY_FEATURES, *_INACTIVITY_FEATURES],
                outputCol="features",
            ),
            LinearRegression(labelCol="level", solver="normal", regParam=0.01),
        ]
        predictions = save_and_reload(
            Pipeline(stages=stages).fit(training_periods), run_dir
        ).transform(forecast_period)

    forecasts = predictions.selectExpr(
        "user_id",
        "spend AS actual_spend",
        "last_spend AS baseline_spend",
        f"expm1(least(greatest(prediction, 0), {_MAX_LEVEL})) AS forecast_spend",
    )
    rmsle_exprs = (
        f"sqrt(avg(pow(log1p({name}_spend) - log1p(actual_spend), 2))) AS {name}_error"
        for name in ("forecast", "baseline")
    )
    write_metrics(
        payments.sparkSession,
        run_dir,
        forecasts.selectExpr("count(*) AS users", *rmsle_exprs).first().asDict(),
    )
    return forecasts


def aggregate_user_periods(payments: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate `spend`, log spend (`level`) and `purchases` by user and `period`, zero-filling inactive periods.

    Periods count down from a user's first to 0, which starts at the cutoff. The date range bounds the rows per user.
    """
    days_to_end = f"datediff(DATE '{cutoff.isoformat()}', date(transaction_time)) + {PERIOD_DAYS - 1}"
    return (
        filter_with_time(payments)
        .where(f"transaction_amount > 0 AND {days_to_end} >= 0")
        .groupBy("user_id", F.expr(f"({days_to_end}) DIV {PERIOD_DAYS} AS period"))
        .agg(sum_or_zero().alias("spend"), F.count("*").alias("purchases"))
        .withColumn(
            "next_active", F.expr(f"lead(period, 1, -1) OVER ({_USER_PERIOD_WINDOW})")
        )
        .withColumn("idle", F.expr("explode(sequence(0, period - next_active - 1))"))
        .selectExpr(
            "user_id",
            "period - idle AS period",
            "IF(idle = 0, spend, 0) AS spend",
            "IF(idle = 0, purchases, 0) AS purchases",
        )
        .withColumn("level", F.log1p("spend"))
    )


def with_history_features(periods: DataFrame) -> DataFrame:
    """Add lag and rolling features computed from preceding periods, and drop each user's first period."""
    history_exprs = {
        "last_spend": f"lag(spend) OVER ({_USER_PERIOD_WINDOW})",
        **_HISTORY_FEATURES,
    }
    features = periods.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in history_exprs.items())
    )
    return features.where("last_spend IS NOT NULL").withColumns(
        {name: F.expr(sql) for name, sql in _INACTIVITY_FEATURES.items()}
    )
