"""Entry points for the ML jobs, each run on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.models import anomalies, automation, forecast, segments
from tillroll.sources import inputs
from tillroll.workspace import create_scratch_folder, new_scratch_path


def automated_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on analyst verdicts to detect automated payment activity, and score every user."""
    payments = inputs.stored(spark, data_dir)
    verdicts = inputs.verdicts(spark, data_dir)
    return automation.train_and_score(
        payments, verdicts, create_scratch_folder(spark, "automation")
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by payment count, mean amount and volatility."""
    return segments.segment_users(
        inputs.stored(spark, data_dir), new_scratch_path(spark, "segmentation.json")
    )


def spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 12, 4)
) -> DataFrame:
    """Return each user's forecast and actual spend for the four weeks from the cutoff."""
    return forecast.forecast_spend(
        inputs.stored(spark, data_dir), cutoff, create_scratch_folder(spark, "forecast")
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an anomaly model on amount, product, hour and time between payments, and score every payment."""
    return anomalies.score_payments(
        inputs.stored(spark, data_dir), new_scratch_path(spark, "histograms")
    )
