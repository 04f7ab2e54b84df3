"""End-to-end pipeline from a landing directory to the published reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.ingest.loader import Loader
from tillroll.plans.reports import risk, summary, trend
from tillroll.sources.store import Dataset, Store

SUMMARY = Dataset(
    "summary",
    "user_id bigint, max_transaction double, min_transaction double, mean_transaction double",
)
RISK = Dataset("risk", f"user_id bigint, {risk.METRICS_SCHEMA}")
TREND = Dataset(
    "trend",
    "user_id bigint, spend_date date, daily_total double, rolling_7d_avg double",
)


@dataclass(frozen=True)
class Reports:
    summary: DataFrame
    risk: DataFrame
    trend: DataFrame

    def overview(self) -> DataFrame:
        """Return one row per user: period mean, lifetime spend and rank, and the latest day with its seven-day mean."""
        latest_trend = self.trend.groupBy("user_id").agg(
            F.max("spend_date").alias("last_day"),
            F.max_by("rolling_7d_avg", "spend_date").alias("rolling_7d_avg"),
        )
        return (
            self.risk.join(self.summary, "user_id", "left")
            .join(latest_trend, "user_id", "left")
            .select(
                "user_id",
                "mean_transaction",
                "total_lifetime_spend",
                "global_whale_rank",
                "last_day",
                "rolling_7d_avg",
            )
        )


def load_and_publish(loader: Loader, start: date, end: date) -> Reports:
    """Ingest a landing directory, then publish the reports to the same store as the payment table."""
    loader.run()
    return publish(loader.table.read(), loader.table.store, start, end)


def publish(payments: DataFrame, store: Store, start: date, end: date) -> Reports:
    """Overwrite the period summary, risk profiles and trend in a single commit, from the same table snapshot."""
    with store.commit("publish") as commit:
        commit.replace(SUMMARY, summary.user_summary(payments, start, end))
        commit.replace(RISK, risk.risk_profile(payments))
        commit.replace(TREND, trend.spend_trend(payments))
    return Reports(store.read(SUMMARY), store.read(RISK), store.read(TREND))
