"""Boundary tests for abuse detection signals."""

from datetime import date

from tests.rows import key, payments, collect_sorted_tuples
from tillroll.plans.signals import pace, repeats, spikes


def test_hourly_window_excludes_payment_exactly_one_hour_old(spark):
    times = ["01:30", "02:29:59.999999", "02:30", "02:30"]
    df = payments(
        spark,
        *(
            (1, f"2025-03-09 {time}", amount)
            for time, amount in zip(times, [1, 2, 4, None])
        ),
    )
    windows = collect_sorted_tuples(
        pace.velocity_windows(df), "transaction_id", "count_1h", "spend_1h", "spend_24h"
    )
    assert [row[1:] for row in windows] == [(1, 1, 1), (2, 3, 3), (3, 6, 7), (3, 6, 7)]


def test_burst_spans_sixty_second_gaps_midnight_and_equal_timestamps(spark):
    times = [
        "01 23:59:30",
        "02 00:00:30",
        "02 00:01:30",
        "02 00:02:30.000001",
        "05 12:00",
        "05 12:00",
        "05 12:00",
    ]
    bursts_df = pace.detect_bursts(
        payments(spark, *((1, f"2025-01-{time}", None) for time in times))
    )
    assert collect_sorted_tuples(
        bursts_df, "day(burst_start)", "day(burst_end)", "txn_count", "total_amount"
    ) == [(1, 2, 3, 0), (5, 5, 3, 0)]


def test_velocity_includes_zero_gaps_and_users_without_gaps(spark):
    df = payments(
        spark,
        *((1, f"2025-01-01 10:{minute}", 1) for minute in ("00", "00", "03")),
        (2, None, 1),
    )
    assert collect_sorted_tuples(pace.compute_user_velocity(df)) == [
        (1, 2, 1, 0, 1.5, 3),
        (2, 0, 0, None, None, None),
    ]


def test_three_consecutive_charges_yield_two_double_charges(spark):
    times = ["10:00", "10:00", "10:01", "10:02:00.000001"]
    double_charges_df = repeats.detect_double_charges(
        payments(spark, *((1, f"2025-01-01 {time}", 5) for time in times))
    )
    assert collect_sorted_tuples(
        double_charges_df, "transaction_id", "previous_id", "gap_micros"
    ) == [(key(1), key(0), 0), (key(2), key(1), 60_000_000)]


def test_refund_matches_latest_purchase_and_breaks_ties_by_lowest_key(spark):
    days_and_amounts = [(1, 5), (2, -5), (2, 5), (2, 5), (3, 5), (3, -6)]
    df = payments(
        spark,
        *((1, f"2025-01-0{day}", amount) for day, amount in days_and_amounts),
        (1, None, -5),
    )
    assert collect_sorted_tuples(
        repeats.match_refunds(df), "refund_id", "purchase_id"
    ) == [(key(1), key(2)), (key(5), None), (key(6), None)]


def test_recurring_payments_require_75_percent_of_intervals_to_match(spark):
    days_by_user = {1: [1, 8, 8, 15, 22, 23], 2: [1, 8, 15, 16]}
    df = payments(
        spark,
        *(
            (user, f"2025-01-{day:02d}", 9)
            for user, days in days_by_user.items()
            for day in days
        ),
    )
    assert collect_sorted_tuples(repeats.recurring_payments(df)) == [
        (1, 1, 9, 5, date(2025, 1, 1), date(2025, 1, 23), 7)
    ]


def test_spike_must_strictly_exceed_three_standard_deviations(spark):
    varying_history = [
        (1, f"2025-01-{day:02d}", ["0.10", "0.30"][day % 2]) for day in range(1, 11)
    ]
    constant_history = [(2, "2025-01-01", "99999999.98")] * 10
    latest_rows = [
        (1, "2025-02-01", "0.50"),
        (1, "2025-02-01", "0.51"),
        (2, "2025-02-01", "99999999.99"),
    ]
    spikes_df = spikes.amount_spikes(
        payments(spark, *varying_history, *constant_history, *latest_rows)
    )
    assert collect_sorted_tuples(
        spikes_df, "transaction_id", "prior_count", "prior_stddev"
    ) == [(key(21), 10, 0.1), (key(22), 10, 0)]
