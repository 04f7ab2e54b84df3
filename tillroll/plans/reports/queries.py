"""Entry points for the reports, each run on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.keys import find_new_rows
from tillroll.plans.ingest.loader import Loader
from tillroll.plans.reports import (
    clipping,
    cohorts,
    dashboard,
    publish,
    quality,
    rankings,
    requests,
    risk,
    summary,
    trend,
)
from tillroll.sources import inputs
from tillroll.sources.landing_zone import LandingZone
from tillroll.sources.working_copy import create_working_copy
from tillroll.workspace import new_scratch_path, write_table


def user_summary(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 4, 1),
    end: date = date(2025, 9, 30),
) -> DataFrame:
    """Compute each user's maximum, minimum and mean payment over an inclusive date range."""
    return summary.user_summary(inputs.stored(spark, data_dir), start, end)


def user_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's lifetime count, total, mean, standard deviation and unrounded volatility."""
    return summary.compute_lifetime_aggregates(inputs.stored(spark, data_dir))


def period_summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spend by user and month, with subtotals per user and per month, and a grand total."""
    return summary.compute_period_rollup(inputs.stored(spark, data_dir))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each product's spend, rank, buyers and top spender."""
    return summary.summarize_products(inputs.stored(spark, data_dir))


def user_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's exact median, 95th percentile and median absolute deviation."""
    return summary.compute_amount_quantiles(inputs.stored(spark, data_dir))


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean payment and volatility after iterative outlier removal."""
    return clipping.clipped_volatility(inputs.stored(spark, data_dir))


def risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's spend rank, volatility, total, largest payment and shortest time between payments."""
    return risk.risk_profile(inputs.stored(spark, data_dir))


def risk_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every risk profile as a nested JSON document, and read the documents back."""
    output_dir = new_scratch_path(spark, "documents")
    risk.write_documents(risk_profile(spark, data_dir), output_dir)
    return risk.read_documents(spark, output_dir)


def monthly_risk_history(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compute each user's risk profile as of each month end in the given year."""
    return risk.compute_monthly_history(inputs.stored(spark, data_dir), year)


def whale_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank users by lifetime spend, with the cumulative share of total spend at each rank."""
    return rankings.whale_rank(inputs.stored(spark, data_dir))


def monthly_whale_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users in each month's top ten spend ranks, with their rank in the previous month."""
    return rankings.build_monthly_leaderboard(inputs.stored(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first payment month."""
    return cohorts.compute_cohort_retention(inputs.stored(spark, data_dir))


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's total and payment count for every day with activity."""
    return write_table(
        trend.aggregate_daily_spend(inputs.stored(spark, data_dir)),
        new_scratch_path(spark, "daily-totals"),
    )


def spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily spend and seven-day rolling mean, zero-filling inactive days."""
    return trend.spend_trend(inputs.stored(spark, data_dir))


def smoothed_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's daily spend and its exponentially weighted moving average with a seven-day span."""
    return trend.compute_ewma_trend(inputs.stored(spark, data_dir))


def spend_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend slope of each user's daily spend to identify increasing and decreasing spend."""
    return trend.compute_trend_slope(inputs.stored(spark, data_dir))


def activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's first and last active day, longest active streak and longest inactivity gap."""
    return trend.activity_span(inputs.stored(spark, data_dir))


def overall_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall daily spend, its seven-day rolling mean and exact active user counts."""
    return trend.compute_overall_trend(inputs.stored(spark, data_dir))


def late_trend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find previously published trend days that are changed by late-arriving rows."""
    return trend.find_restated_days(*_get_stored_and_new_payments(spark, data_dir))


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of chart data per user: title, dates, daily totals and seven-day rolling means."""
    return dashboard.build_chart_series(inputs.stored(spark, data_dir))


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's interactive dashboard page to a directory, and list the pages."""
    return dashboard.write_pages(
        inputs.stored(spark, data_dir), new_scratch_path(spark, "pages")
    )


def summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all logged summary requests, each with its own user and date range."""
    return requests.answer_summary_requests(
        inputs.requests(spark, data_dir), inputs.stored(spark, data_dir)
    )


def risk_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all logged risk-profile requests, ranking each requested user against all users."""
    return requests.answer_risk_requests(
        inputs.requests(spark, data_dir), inputs.stored(spark, data_dir)
    )


def trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all logged trend and dashboard requests, each with the user's full daily time series."""
    return requests.answer_trend_requests(
        inputs.requests(spark, data_dir), inputs.stored(spark, data_dir)
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged requests by day, endpoint and outcome: answered, not found or rejected."""
    return requests.count_daily_outcomes(
        inputs.requests(spark, data_dir), inputs.stored(spark, data_dir)
    )


def summary_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each summary as of its request time with the result including all late-arriving rows."""
    return requests.compare_as_of_summaries(
        inputs.requests(spark, data_dir), *_get_stored_and_new_payments(spark, data_dir)
    )


def monthly_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payment table by month for nulls, non-positive amounts and skew."""
    return quality.profile_monthly_quality(inputs.stored(spark, data_dir))


def upload_to_reports(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 1, 31),
) -> DataFrame:
    """Run the pipeline end to end: ingest the uploads, publish all reports, and return a per-user overview."""
    landing_zone = LandingZone(spark).receive(*inputs.uploads(spark, data_dir))
    loader = Loader(
        landing_zone.path,
        create_working_copy(spark, data_dir),
        after_commit=landing_zone.remove,
    )
    return publish.load_and_publish(loader, start, end).overview()


def _get_stored_and_new_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored = inputs.stored(spark, data_dir)
    return stored, find_new_rows(
        inputs.incoming(spark, data_dir), stored, ["arrival_id"]
    )
