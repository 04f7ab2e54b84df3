"""Tests that incremental views handle late-arriving data and write only the rows a batch affects."""

import pytest

from tests.measuring import measured
from tests.rows import delivery, payments, collect_sorted_tuples
from tillroll import session
from tillroll.plans.reports.trend import aggregate_daily_spend
from tillroll.sources.payment_table import PaymentTable
from tillroll.sources.working_copy import create_empty_table
from tillroll.streaming import views


def read_latest_layer(table, dataset):
    return table.spark.read.parquet(table.store.layers(dataset)[-1])


def make_daily_payments(spark, start_id: int, end_id: int):
    """Generate one payment per user per day for 500 users and 100 days. The dates repeat every 50,000 IDs."""
    return spark.range(start_id, end_id).selectExpr(
        "format_string('%08x-0000-4000-8000-000000000000', id) AS transaction_id",
        "id % 500 AS user_id",
        "1L AS product_id",
        "CAST(DATE '2025-01-01' + int(id DIV 500 % 100) AS TIMESTAMP_NTZ) AS transaction_time",
        "CAST(id / 100 AS DECIMAL(10,2)) AS transaction_amount",
        "id AS arrival_id",
    )


def test_large_commit_partitions_daily_totals_by_row_count(spark, monkeypatch):
    rows_per_task = 50_000 // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(session, "ROWS_PER_SHUFFLE_TASK", rows_per_task)
    view = views.DailyTotals()
    table = create_empty_table(spark, [view]).seed(
        make_daily_payments(spark, 0, 50_000)
    )
    task_counts_df = (
        read_latest_layer(table, view.totals).groupBy("_metadata.file_name").count()
    )
    ((total_rows, max_task_rows),) = collect_sorted_tuples(
        task_counts_df, "sum(count)", "max(count)"
    )
    assert total_rows == 50_000 and max_task_rows < 1.5 * rows_per_task


def test_batch_for_all_users_shuffles_and_writes_only_affected_days(spark):
    view = views.DailyTotals()
    table = create_empty_table(spark, [view]).seed(
        make_daily_payments(spark, 0, 50_000)
    )
    with session.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}
    ), measured(spark) as metrics:
        table.append(make_daily_payments(spark, 50_000, 50_500), "arrival_id", "feed")
    assert 0 < metrics.rows_shuffled < 10_000
    assert (
        collect_sorted_tuples(read_latest_layer(table, view.totals), "txn_count")
        == [(2,)] * 500
    )
    assert collect_sorted_tuples(view.read(table)) == collect_sorted_tuples(
        aggregate_daily_spend(make_daily_payments(spark, 0, 50_500))
    )


def test_spend_trend_writes_only_affected_days(spark):
    view = views.SpendTrend()
    table = create_empty_table(spark, [view]).seed(
        payments(
            spark, (1, "2025-01-01", 7), (1, "2025-01-31", 7), (2, "2025-01-10", 1)
        )
    )
    table.append(delivery(spark, 0, (10, 1, "2025-01-10", 14)), "arrival_id", "feed")
    assert collect_sorted_tuples(
        read_latest_layer(table, view.totals),
        "user_id",
        "day(spend_date)",
        "daily_total",
    ) == [(1, 10, 14)]
    assert collect_sorted_tuples(
        read_latest_layer(table, view.days), "day(spend_date)", "rolling_7d_avg"
    ) == [(day, 2) for day in range(10, 17)]
    assert view.read(table).count() == 32


def test_late_payment_merges_sessions_and_replay_is_idempotent(spark):
    view = views.Sessions()
    times = ["10:00", "11:00", "11:30:00.000001"]
    table = create_empty_table(spark, [view]).seed(
        payments(spark, *((1, f"2025-01-01 {time}", 1) for time in times))
    )
    assert view.read(table).count() == 3
    for _ in range(2):
        table.append(
            delivery(spark, 0, (10, 1, "2025-01-01 10:30", None)), "arrival_id", "feed"
        )
    actual = collect_sorted_tuples(
        view.read(table),
        "hour(session_start)",
        "hour(session_end)",
        "txn_count",
        "total_amount",
    )
    assert actual == [(10, 11, 3, 2), (11, 11, 1, 1)]


def test_out_of_order_payment_updates_shortest_gap_and_global_ranks(spark):
    view = views.RiskProfiles()
    table = create_empty_table(spark, [view]).seed(
        payments(
            spark, (1, "2025-01-01 10:00", 1), (1, "2025-01-01 11:00", 1), (2, None, 5)
        )
    )
    table.append(
        delivery(spark, 0, (10, 1, "2025-01-01 10:50", 4)), "arrival_id", "feed"
    )
    actual = collect_sorted_tuples(
        view.read(table),
        "user_id",
        "global_whale_rank",
        "shortest_time_between_transactions_mins",
    )
    assert actual == [(1, 1, 10), (2, 2, None)]
    assert collect_sorted_tuples(read_latest_layer(table, view.facts), "user_id") == [
        (1,)
    ]


def test_spike_alerts_use_first_amount_as_baseline_and_ignore_duplicate_keys(spark):
    view = views.SpikeAlerts()
    table = create_empty_table(spark, [view]).seed(payments(spark, (1, None, 10)))
    incoming_rows = [
        (0, 1, None, 99),
        (1, 1, None, 10),
        (2, 1, None, 11),
        (3, 2, None, 5),
        (4, 2, None, 6),
    ]
    table.append(delivery(spark, 0, *incoming_rows), "arrival_id", "feed")
    assert collect_sorted_tuples(view.read(table), "arrival_id", "previous_max") == [
        (2, 10),
        (4, 5),
    ]


def test_rejects_write_that_would_leave_view_stale(spark):
    table = create_empty_table(spark, [views.DailyTotals()]).seed(
        payments(spark, (1, "2025-01-01", 10))
    )
    PaymentTable(spark, table.store.path).compact()
    with pytest.raises(ValueError, match="DailyTotals"):
        PaymentTable(spark, table.store.path).append(
            delivery(spark, 0, (5, 1, "2025-01-01", 1)), "arrival_id", "feed"
        )
    assert table.read().count() == 1
