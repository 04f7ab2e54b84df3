"""Entry points that run the incremental and streaming jobs to completion on a folder of input tables."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.ingest.loader import Loader
from tillroll.retry import FailOnce
from tillroll.sources import inputs
from tillroll.sources.landing_zone import LandingZone
from tillroll.sources.payment_table import PaymentTable
from tillroll.sources.store import Store
from tillroll.sources.working_copy import create_empty_table, create_working_copy
from tillroll.streaming import jobs, views
from tillroll.streaming.replay import (
    StreamReplay,
    assign_delivery_out_of_order,
    assign_delivery_by_arrival,
    split_into_deliveries,
)
from tillroll.workspace import create_scratch_folder


def incremental_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily totals across three deliveries, the last of which arrives twice."""
    totals = views.DailyTotals()
    table = create_working_copy(spark, data_dir, [totals])
    deliveries = split_into_deliveries(inputs.incoming(spark, data_dir))
    for delivery in [*deliveries, deliveries[-1]]:
        table.append(delivery, "arrival_id", jobs.DELIVERY_SOURCE)
    return totals.read(table)


def incremental_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the risk profiles and refresh them after each of two deliveries: affected users, then all ranks."""
    profiles = views.RiskProfiles()
    table = create_working_copy(spark, data_dir, [profiles])
    for delivery in split_into_deliveries(inputs.incoming(spark, data_dir), 2):
        table.append(delivery, "arrival_id", jobs.DELIVERY_SOURCE)
    return profiles.read(table)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, restart_at: str = "2026-01-16"
) -> DataFrame:
    """Ingest uploads into an empty table, restarting the stream when `received_at` reaches `restart_at`."""
    files, lines = inputs.uploads(spark, data_dir)
    landing_zone = LandingZone(spark)
    table = create_empty_table(spark)
    checkpoint = create_scratch_folder(spark, "progress")
    job = jobs.load_files(
        Loader(landing_zone.path, table, after_commit=landing_zone.remove)
    )
    is_before_restart = F.col("received_at") < F.lit(restart_at).cast("timestamp_ntz")
    for file_batch in (files.where(is_before_restart), files.where(~is_before_restart)):
        landing_zone.receive(file_batch, lines)
        job.catch_up(checkpoint)
    return table.read()


def stream_replay_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between an append and its checkpoint, so the delivery is reprocessed on restart.

    Returns the inserted rows, each exactly once.
    """
    table = create_working_copy(spark, data_dir)
    replay = _create_incoming_feed(spark, data_dir)
    fail_once = FailOnce("before the progress is saved")
    job = jobs.append_payments(replay.stream, table, after_append=fail_once)
    for _ in replay.releases():
        try:
            job.catch_up(replay.checkpoint)
        except StreamingQueryException as error:
            if fail_once.moment not in str(error):
                raise
            job.catch_up(replay.checkpoint)
    return table.read_added_by(jobs.DELIVERY_SOURCE).withColumnRenamed(
        "source_id", "arrival_id"
    )


def stream_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's monthly maximum, minimum and mean payment from a stream."""
    payments = inputs.stored(spark, data_dir)
    store = Store(spark, create_scratch_folder(spark, "summaries"))
    replay = StreamReplay(payments, assign_delivery_out_of_order())
    replay.through(jobs.summarize_months(replay.stream, store, payments.count()))
    return store.read(jobs.MONTHLY_SUMMARIES)


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert from the stream when a user makes five or more payments within a ten-minute window."""
    replay = _create_incoming_feed(spark, data_dir)
    store = Store(spark, create_scratch_folder(spark, "alerts"))
    replay.through(jobs.alert_on_velocity(replay.stream, store))
    return store.read(jobs.VELOCITY_ALERTS)


def stream_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's risk profile from a stream of out-of-order payments."""
    profiles = views.RiskProfiles()
    table = create_empty_table(spark, [profiles])
    replay = StreamReplay(
        inputs.stored(spark, data_dir), assign_delivery_out_of_order()
    )
    # This stream has no duplicate keys, so order within a delivery is irrelevant and `arrival_id` can be constant.
    replay.through(
        jobs.append_payments(replay.stream.withColumn("arrival_id", F.lit(0)), table)
    )
    return profiles.read(table)


def stream_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the gap-filled daily trend and its seven-day moving average from a stream with duplicate and late rows."""
    trend = views.SpendTrend()
    return trend.read(
        _stream_incoming_into(create_empty_table(spark, [trend]), data_dir)
    )


def stream_spending_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streaming payments by user, merging sessions when a late payment connects them."""
    sessions = views.Sessions()
    return sessions.read(
        _stream_incoming_into(create_empty_table(spark, [sessions]), data_dir)
    )


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert as soon as an incoming payment exceeds the user's running maximum."""
    alerts = views.SpikeAlerts()
    return alerts.read(
        _stream_incoming_into(create_working_copy(spark, data_dir, [alerts]), data_dir)
    )


def _create_incoming_feed(spark: SparkSession, data_dir: str) -> StreamReplay:
    incoming_df = inputs.incoming(spark, data_dir)
    return StreamReplay(incoming_df, assign_delivery_by_arrival(incoming_df))


def _stream_incoming_into(table: PaymentTable, data_dir: str) -> PaymentTable:
    replay = _create_incoming_feed(table.spark, data_dir)
    replay.through(jobs.append_payments(replay.stream, table))
    return table
