"""Automation and abuse detection queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.signals import coordination, pace, repeats, spikes
from tillroll.sources import inputs


def transaction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, return the time since the same user's previous payment."""
    return pace.transaction_gaps(inputs.stored(spark, data_dir))


def user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's exact min, median and max gap between payments."""
    return pace.compute_user_velocity(inputs.stored(spark, data_dir))


def velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, return the user's count and spend in the trailing 1-hour and 24-hour windows."""
    return pace.velocity_windows(inputs.stored(spark, data_dir))


def transaction_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of three or more payments, each within a minute of the previous one."""
    return pace.detect_bursts(inputs.stored(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases repeated within a minute under a different key, which key-based deduplication misses."""
    return repeats.detect_double_charges(inputs.stored(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund (negative amount) to its likely original purchase, keeping unmatched refunds."""
    return repeats.match_refunds(inputs.stored(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that recur at a regular interval, to distinguish subscriptions from suspicious automation."""
    return repeats.recurring_payments(inputs.stored(spark, data_dir))


def amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that are high outliers relative to the same user's earlier payments."""
    return spikes.amount_spikes(inputs.stored(spark, data_dir))


def trend_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a user's spend exceeds ten times the mean of the previous seven days."""
    return spikes.detect_spike_days(inputs.stored(spark, data_dir))


def synchronized_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who repeatedly make the same purchase at nearly the same time."""
    return coordination.find_synchronized_pairs(inputs.stored(spark, data_dir))


def linked_user_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts connected by repeated synchronized purchases."""
    return coordination.find_user_rings(inputs.stored(spark, data_dir))


def hops_to_automated_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """For users connected to an account flagged as automated, return the nearest such account and the hop count."""
    return coordination.compute_hops_to_automated(
        inputs.stored(spark, data_dir), inputs.verdicts(spark, data_dir)
    )
