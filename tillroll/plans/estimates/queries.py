"""Approximate queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import bloom
from tillroll.plans.estimates import sketches
from tillroll.schema import KEY
from tillroll.sources import inputs
from tillroll.workspace import new_scratch_path, write_table


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate daily, weekly and 30-day active users."""
    daily_sketches = sketches.build_daily_user_sketches(inputs.stored(spark, data_dir))
    return sketches.active_users(
        write_table(daily_sketches, new_scratch_path(spark, "user-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of payment amounts per product, for alert thresholds."""
    return sketches.estimate_product_quantiles(inputs.stored(spark, data_dir))


def approx_whale_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's spend percentile without computing an exact rank."""
    return sketches.estimate_spend_percentiles(inputs.stored(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and products that account for at least 0.5% of all payments, using constant memory."""
    return sketches.find_heavy_hitters(inputs.stored(spark, data_dir))


def approx_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored keys and use only the filter to flag incoming keys that may already exist."""
    stored = inputs.stored(spark, data_dir)
    key_filter = write_table(
        bloom.build_bloom_filter(stored, KEY, stored.count()),
        new_scratch_path(spark, "key-filter"),
    )
    incoming_keys = (
        inputs.incoming(spark, data_dir).groupBy(KEY).agg(F.count("*").alias("copies"))
    )
    return bloom.with_membership(incoming_keys, KEY, key_filter, "maybe_stored")
