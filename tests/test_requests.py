"""Tests for request log processing, using small inputs with hand-computed expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.rows import frame, payments, collect_sorted_tuples
from tillroll.plans.reports import requests
from tillroll.sources.inputs import INPUT_SCHEMAS


@pytest.fixture
def stored(spark):
    return payments(
        spark,
        (1, "2025-01-01", 10),
        (1, "2025-01-03 12:00", 30),
        (2, None, 5),
        (3, "2025-01-01", 100),
    )


@pytest.fixture
def log(spark):
    def to_january_date(day: int | None) -> date | None:
        return day and date(2025, 1, day)

    request_specs = [
        (0, "summary", 1, 1, 3),
        (0, "summary", 1, 1, 3),
        (1, "summary", 1, 2, 2),
        (2, "summary", 1, 3, 1),
        (3, "summary", 1, None, 3),
        (4, "risk-profile", 1, None, None),
        (5, "risk-profile", 9, None, None),
        (6, "dashboard", 1, None, None),
        (7, "spend-trend", 2, None, None),
    ]
    rows = [
        (spec[0], datetime(2026, 1, 10), *spec[1:3], *map(to_january_date, spec[3:]))
        for spec in request_specs
    ]
    return frame(spark, INPUT_SCHEMAS["lookup_requests"], rows)


def test_summary_requests_return_status_and_metrics(log, stored):
    assert collect_sorted_tuples(requests.answer_summary_requests(log, stored)) == [
        (0, 1, "ok", 30, 10, 20),
        (1, 1, "not_found", None, None, None),
        (2, 1, "bad_request", None, None, None),
        (3, 1, "bad_request", None, None, None),
    ]


def test_risk_requests_rank_against_all_users(log, stored):
    assert collect_sorted_tuples(requests.answer_risk_requests(log, stored)) == [
        (4, 1, "ok", 2, 0.5, 40, 30, 3600),
        (5, 9, "not_found", None, None, None, None, None),
    ]


def test_trend_requests_return_status_and_rolling_averages(log, stored):
    assert collect_sorted_tuples(
        requests.answer_trend_requests(log, stored),
        "request_id",
        "status",
        "trend.rolling_7d_avg",
    ) == [(6, "ok", [10, 5, 40 / 3]), (7, "not_found", [])]


def test_as_of_summary_excludes_rows_arriving_after_request(spark, log, stored):
    late_df = payments(spark, (1, "2025-01-01", 50), (1, "2025-01-02", 70))
    added_df = late_df.withColumn(
        "arrived_at",
        F.expr("make_timestamp_ntz(2026, 1, 9 + day(transaction_time), 0, 0, 0)"),
    )
    assert collect_sorted_tuples(
        requests.compare_as_of_summaries(log, stored, added_df)
    ) == [(0, 3, 30, 4, 40), (1, 0, None, 1, 70)]


def test_daily_outcome_counts(log, stored):
    assert collect_sorted_tuples(
        requests.count_daily_outcomes(log, stored).drop("request_date")
    ) == [
        ("dashboard", 1, 1, 0, 0, 0),
        ("risk-profile", 2, 1, 1, 0, 0),
        ("spend-trend", 1, 0, 1, 0, 0),
        ("summary", 4, 1, 1, 2, 1),
    ]
