"""Structured Streaming jobs. None uses a watermark, because late payments must never be dropped.

Each function builds a job, and `StreamJob.start` runs it from a checkpoint. Spark may reprocess a micro-batch
after a crash, so every sink here is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.times import MINUTE, from_epoch_micros, period_index
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.lookup import Wanted
from tillroll.operators.timelines import with_micros
from tillroll.plans.ingest.loader import Loader
from tillroll.plans.reports import summary
from tillroll.plans.selection import filter_with_time
from tillroll.schema import KEY
from tillroll.session import parallelism, settings
from tillroll.sources.landing import LandingFolder
from tillroll.sources.payment_table import PaymentTable
from tillroll.sources.store import Dataset, Store

DELIVERY_SOURCE = "delivery"

MONTHLY_SUMMARIES = Dataset(
    "monthly_summaries",
    "user_id bigint, month_start date, txn_count bigint, max_transaction double, min_transaction double, "
    "mean_transaction double",
    key=("user_id", "month_start"),
)
VELOCITY_ALERTS = Dataset(
    "velocity_alerts",
    "user_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, txn_count bigint",
    key=("user_id", "window_start"),
)
# Distinct keys seen per user and five-minute slot. Each sliding window spans two slots.
SEEN_KEYS = Dataset(
    "sightings",
    f"user_id bigint, slot bigint, {KEY} string",
    order=("user_id", "slot", KEY),
)
WINDOW_SLIDE = 5 * MINUTE

ROWS_PER_STATE_PARTITION = 20_000_000

# State never expires, so keep it off-heap in RocksDB and checkpoint changelogs instead of full snapshots.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the sink that processes its micro-batches sequentially.

    A stateful query's shuffle partition count is fixed on its first run, and adaptive query execution cannot
    change it. If `expected_rows` is given, the count is derived from it instead of the session config.
    """

    stream: DataFrame
    sink: Callable[[DataFrame], object]
    expected_rows: int | None = None

    def start(self, checkpoint: str, interval: str | None = None) -> StreamingQuery:
        """Start the query. Trigger every `interval` (e.g. "30 seconds") if set, or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode("update").trigger(**trigger)
        spark = self.stream.sparkSession
        # By default, the file source launches one listing task per new file.
        conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism(spark)
            )
        }
        if self.expected_rows is not None:
            num_partitions = max(
                self.expected_rows // ROWS_PER_STATE_PARTITION,
                spark.sparkContext.defaultParallelism,
            )
            conf["spark.sql.shuffle.partitions"] = str(num_partitions)
        with settings(spark, _STATE_SETTINGS | conf):
            return writer.foreachBatch(lambda batch_df, _: self.sink(batch_df)).start(
                checkpointLocation=checkpoint
            )

    def catch_up(self, checkpoint: str) -> None:
        """Process all data that has arrived since the last checkpoint, blocking until done."""
        self.start(checkpoint).awaitTermination()


def load_files(loader: Loader) -> StreamJob:
    """Ingest files from a landing folder as they arrive.

    The loader checks for pending files itself on every start and trigger, because the file source does not report
    empty files, incomplete files, or corrected files that reuse an existing name.
    """
    return StreamJob(
        LandingFolder(loader.table.spark, loader.folder).arrivals(),
        lambda _: loader.run(),
    )


def append_payments(
    stream_df: DataFrame,
    table: PaymentTable,
    after_append: Callable[[dict], None] | None = None,
) -> StreamJob:
    """Append payments with new keys, keeping the first by `arrival_id`, and update the table's views.

    `after_append` is called with each commit summary before the micro-batch is checkpointed.
    """

    def append_batch(batch_df: DataFrame) -> None:
        commit_summary = table.append(batch_df, "arrival_id", DELIVERY_SOURCE)
        if after_append:
            after_append(commit_summary)

    return StreamJob(stream_df, append_batch)


def summarize_months(
    payments: DataFrame, store: Store, expected_rows: int | None = None
) -> StreamJob:
    """Maintain `MONTHLY_SUMMARIES` from a stream of deduplicated payments, which may arrive out of order."""
    summaries = summary.aggregate_monthly_stats(payments).select(
        "user_id", "month_start", "txn_count", *summary.summary_columns()
    )
    return StreamJob(
        summaries, _make_batch_upserter(store, MONTHLY_SUMMARIES), expected_rows
    )


def alert_on_velocity(
    stream_df: DataFrame, store: Store, min_payments: int = 5
) -> StreamJob:
    """Maintain `VELOCITY_ALERTS`: the windows in which a user has at least `min_payments` distinct payments.

    Windows are ten minutes long and slide every five. The query is stateless: windows affected by a micro-batch
    are recounted from the stored `SEEN_KEYS`.
    """

    def update_alerts(batch_df: DataFrame) -> None:
        batch_keys = with_micros(filter_with_time(batch_df)).select(
            "user_id", period_index("micros", WINDOW_SLIDE).alias("slot"), KEY
        )
        row_count = batch_keys.count()
        lookup_slots = batch_keys.selectExpr(
            "user_id", "explode(sequence(slot - 1, slot + 1)) AS slot"
        ).distinct()
        with store.commit(VELOCITY_ALERTS.name) as commit:
            user_history = store.read(
                SEEN_KEYS, Wanted.of(batch_keys, "user_id", row_count).narrow
            )
            existing_keys = user_history.join(
                broadcast_if_small(lookup_slots, 3 * row_count),
                ["user_id", "slot"],
                "left_semi",
            )
            new_keys = commit.append(
                SEEN_KEYS,
                batch_keys.distinct().join(
                    existing_keys, batch_keys.columns, "left_anti"
                ),
            )
            window_counts = (
                existing_keys.withColumn("is_new", F.lit(False))
                .union(new_keys.withColumn("is_new", F.lit(True)))
                .withColumn("slot", F.expr("explode(array(slot - 1, slot))"))
                .groupBy("user_id", "slot")
                .agg(
                    F.count_distinct(KEY).alias("txn_count"),
                    F.bool_or("is_new").alias("touched"),
                )
            )
            alerts = window_counts.where(
                f"touched AND txn_count >= {min_payments}"
            ).select(
                "user_id",
                from_epoch_micros(f"slot * {WINDOW_SLIDE}").alias("window_start"),
                from_epoch_micros(f"(slot + 2) * {WINDOW_SLIDE}").alias("window_end"),
                "txn_count",
            )
            commit.upsert(VELOCITY_ALERTS, alerts)

    return StreamJob(stream_df, update_alerts)


def _make_batch_upserter(store: Store, dataset: Dataset) -> Callable[[DataFrame], None]:
    def upsert_batch(batch_df: DataFrame) -> None:
        with store.commit(dataset.name) as commit:
            commit.upsert(dataset, batch_df)

    return upsert_batch
