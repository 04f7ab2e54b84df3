"""Tests for reports, using small inputs with hand-computed expected results."""

import json
import re
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.rows import delivery, payments, collect_sorted_tuples
from tillroll.definitions import sql_definitions
from tillroll.functions.moments import (
    is_three_sigma_outlier,
    rounded_volatility,
    with_dispersion,
)
from tillroll.plans.ingest import deliveries
from tillroll.plans.reports import (
    clipping,
    cohorts,
    dashboard,
    quality,
    queries,
    rankings,
    risk,
    summary,
    trend,
)
from tillroll.sources import inputs


@pytest.fixture
def three_payments(spark):
    return payments(
        spark,
        (123, "2025-01-15 10:00", "100.50"),
        (123, "2025-01-16 11:00", "200.75"),
        (456, "2025-01-17 12:00", "50"),
    )


@pytest.fixture
def with_an_idle_day(spark):
    return payments(
        spark, (777, "2025-01-03 10:00", 200), (777, "2025-01-01 10:00", 100)
    )


@pytest.fixture
def over_four_months(spark):
    rows = [(1, 1, 30), (2, 1, 10), (2, 2, 40), (3, 2, None), (1, 4, -6)]
    return payments(
        spark,
        *((user, f"2025-0{month}-15", amount) for user, month, amount in rows),
        (2, None, 99),
    )


def undated(spark, amounts_by_user: dict):
    return payments(
        spark,
        *(
            (user, None, amount)
            for user, amounts in amounts_by_user.items()
            for amount in amounts
        ),
    )


def test_user_summary_filters_by_user_and_date_range(three_payments):
    def summarize(user: int, start: date, end: date) -> list[tuple]:
        return collect_sorted_tuples(
            summary.user_summary(three_payments, start, end, [user])
        )

    assert summarize(123, date(2025, 1, 1), date(2025, 12, 31)) == [
        (123, 200.75, 100.50, 150.625)
    ]
    assert summarize(123, date(2025, 1, 14), date(2025, 1, 15)) == [
        (123, 100.50, 100.50, 100.50)
    ]
    assert summarize(9999, date.min, date.max) == []
    with pytest.raises(ValueError, match="after its end"):
        summarize(123, date(2025, 2, 1), date(2025, 1, 1))


def test_single_day_summary_covers_full_day_and_ignores_nulls(spark):
    times = ["2025-03-09", "2025-03-09 02:30", "2025-03-09 23:59:59.999999"]
    excluded_rows = [
        (1, "2025-03-10", 9),
        (1, "2025-03-09", None),
        (2, "2025-03-09", None),
        (None, "2025-03-09", 9),
    ]
    df = payments(spark, *((1, time, "0.10") for time in times), *excluded_rows)
    assert collect_sorted_tuples(
        summary.user_summary(df, date(2025, 3, 9), date(2025, 3, 9))
    ) == [(1, 0.1, 0.1, 0.1)]


def test_risk_profiles_keep_global_ranks_when_filtered_by_user(three_payments):
    expected = [(123, 1, 0.33, 301.25, 200.75, 1500.0), (456, 2, 0.0, 50.0, 50.0, None)]
    assert collect_sorted_tuples(risk.risk_profile(three_payments)) == expected
    assert (
        collect_sorted_tuples(risk.risk_profile(three_payments, [456, 9999]))
        == expected[1:]
    )


def test_ranking_puts_null_totals_first_and_counts_null_user(spark):
    df = undated(spark, {1: [300], 2: [100, 200], 3: [100], 4: [None], None: [500]})
    ranks = collect_sorted_tuples(
        risk.risk_profile(df), "user_id", "global_whale_rank", "total_lifetime_spend"
    )
    assert ranks == [(1, 3, 300), (2, 3, 300), (3, 4, 100), (4, 1, None)]


def test_whale_shares_group_ties_and_count_only_positive_totals(spark):
    df = undated(spark, {1: [50], 2: [20], 3: [30, -10], 4: [10], 5: [-5], None: [900]})
    assert collect_sorted_tuples(rankings.whale_rank(df)) == [
        (1, 50, 2, 1, 0.5),
        (2, 20, 3, 3, 0.9),
        (3, 20, 3, 3, 0.9),
        (4, 10, 4, 4, 1),
        (5, -5, 5, None, None),
    ]


def test_leaderboard_previous_rank_uses_only_prior_calendar_month(over_four_months):
    leaderboard_df = rankings.build_monthly_leaderboard(over_four_months, ranks=1)
    assert collect_sorted_tuples(
        leaderboard_df, "month(month_start)", "user_id", "month_total", "previous_rank"
    ) == [(1, 1, 30, None), (2, 2, 40, 2), (4, 1, -6, None)]


def test_risk_history_excludes_payments_after_as_of_date(over_four_months):
    history_df = risk.compute_monthly_history(over_four_months, 2025).where(
        "user_id = 1"
    )
    assert collect_sorted_tuples(
        history_df, "month(as_of_date)", "global_whale_rank", "total_lifetime_spend"
    ) == [
        (1, 1, 30),
        (2, 3, 30),
        (3, 3, 30),
        *((month, 3, 24) for month in range(4, 13)),
    ]


def test_monthly_subtotals_and_quality_metrics(over_four_months):
    subtotals_df = summary.compute_period_rollup(over_four_months).where(
        "grain IN ('month', 'all')"
    )
    assert collect_sorted_tuples(
        subtotals_df, "month(month_start)", "txn_count", "mean_transaction"
    ) == [(None, 4, 18.5), (1, 2, 20), (2, 1, 40), (4, 1, -6)]
    columns = (
        "month_label",
        "row_count",
        "null_amounts",
        "negative_amounts",
        "distinct_users",
    )
    assert collect_sorted_tuples(
        quality.profile_monthly_quality(over_four_months), *columns
    ) == [
        ("2025-01", 2, 0, 0, 2),
        ("2025-02", 2, 1, 0, 2),
        ("2025-04", 1, 0, 1, 1),
        ("undated", 1, 0, 0, 1),
    ]


def test_cohort_retention_fills_missing_months_and_counts_returning_users(
    over_four_months,
):
    retention_df = cohorts.compute_cohort_retention(over_four_months)
    assert collect_sorted_tuples(
        retention_df,
        "month(cohort_month)",
        "month(activity_month)",
        "retention",
        "total_spend",
    ) == [
        (1, 1, 1, 40),
        (1, 2, 0.5, 40),
        (1, 3, 0, 0),
        (1, 4, 0.5, -6),
        (2, 2, 1, 0),
        (2, 3, 0, 0),
        (2, 4, 0, 0),
    ]


def test_overall_trend_counts_distinct_users_per_7d_window(spark):
    rows = [(1, 1, 7), (1, 2, 7), (None, 2, 14), (2, 2, None), (2, 9, 21)]
    trend_df = trend.compute_overall_trend(
        payments(
            spark, *((user, f"2025-01-0{day}", amount) for user, day, amount in rows)
        )
    )
    actual = collect_sorted_tuples(
        trend_df,
        "day(spend_date)",
        "txn_count",
        "rolling_7d_avg",
        "active_users",
        "active_users_7d",
    )
    assert actual[:2] == [(1, 1, 7, 1, 1), (2, 3, 14, 2, 2)]
    assert actual[6:] == [(7, 0, 4, 0, 2), (8, 0, 3, 0, 2), (9, 1, 3, 1, 1)]


def test_batch_health_profiles_only_inserted_rows(spark):
    times = ["2020-01-01", "2026-01-09", "2026-01-08 23:59", None, "2026-01-11"]
    rows = [*((i, 1, time, 1) for i, time in enumerate(times)), (1, 1, "2019-01-01", 1)]
    incoming_df = delivery(spark, 0, *rows).selectExpr(
        "*", "arrival_id DIV 5 AS batch_id", "TIMESTAMP_NTZ '2026-01-10' AS arrived_at"
    )
    health_df = deliveries.compute_batch_health(
        incoming_df, payments(spark, (9, None, 9))
    ).drop("arrived_at")
    assert collect_sorted_tuples(health_df) == [
        (0, 5, 4, 1, 1, 1, 1, 2),
        (1, 1, 0, 1, 0, 0, 0, None),
    ]


def test_volatility_is_signed_and_rounds_half_away_from_zero(spark):
    amounts = {
        1: [10, -10],
        2: [-10, -30],
        3: ["87.50", "112.50"],
        4: ["85.50", "114.50"],
        5: ["-71.50", "-128.50"],
    }
    actual = collect_sorted_tuples(
        risk.risk_profile(undated(spark, amounts)),
        "user_id",
        "spending_volatility_index",
    )
    assert actual == [(1, 0.0), (2, -0.5), (3, 0.13), (4, 0.15), (5, -0.29)]


def test_shortest_gap_is_null_when_it_rounds_to_zero(spark):
    offsets = ["00:00", "00:00.299999", "00:00.300000", "01:30"]
    rows = [
        (user, f"2025-01-01 10:{time}", 1)
        for user, offset in enumerate(offsets)
        for time in ("00:00", offset)
    ]
    gaps = collect_sorted_tuples(
        risk.risk_profile(payments(spark, *rows)),
        "user_id",
        "shortest_time_between_transactions_mins",
    )
    assert gaps == [(0, None), (1, None), (2, 0.01), (3, 1.5)]


def test_statistics_stay_exact_for_a_trillion_large_amounts(spark):
    """Half the amounts are 40 million and half are 60 million, so the three-sigma threshold is exactly 80 million."""
    aggregates_df = spark.range(1).selectExpr(
        "1000000000000 AS amount_count",
        "CAST(5e19BD AS DECIMAL(30,2)) AS total_spend",
        "CAST(26e26BD AS DECIMAL(34,4)) AS sum_squares",
        "explode(array(80000000.00, 80000000.01)) AS amount",
    )
    stats_df = with_dispersion(aggregates_df).select(
        "stddev", rounded_volatility(), is_three_sigma_outlier("amount")
    )
    assert collect_sorted_tuples(stats_df) == [(1e7, 0.2, False), (1e7, 0.2, True)]


def test_risk_documents_serialize_profiles_with_explicit_nulls(spark, awkward_dir):
    documents_df = queries.risk_document(spark, awkward_dir)
    assert_same_rows(
        documents_df.drop("document"),
        run_sql(awkward_dir, sql_definitions()["risk_profile"]),
    )
    for row in documents_df.collect():
        metrics = {name: row[name] for name in risk.METRIC_TYPES}
        assert json.loads(row.document) == {
            "user_id": row.user_id,
            "risk_metrics": metrics,
        }


def test_trend_fills_missing_days_and_sorts_by_date(with_an_idle_day):
    assert [
        tuple(row)
        for row in trend.spend_trend(with_an_idle_day, ordered=True).collect()
    ] == [
        (777, date(2025, 1, 1), 100, 100),
        (777, date(2025, 1, 2), 0, 50),
        (777, date(2025, 1, 3), 200, 100),
    ]
    assert trend.spend_trend(with_an_idle_day, [9999]).isEmpty()


def test_rolling_average_spans_seven_days_and_null_amount_extends_date_range(spark):
    df = payments(
        spark,
        (1, "2025-01-01", 70),
        (1, "2025-01-09", 7),
        (1, "2025-01-10", None),
        (1, None, 90),
    )
    assert collect_sorted_tuples(
        trend.spend_trend(df), "day(spend_date)", "rolling_7d_avg"
    )[6:] == [(7, 10), (8, 0), (9, 1), (10, 1)]


def test_ewma_and_trend_slope(with_an_idle_day):
    smoothed = collect_sorted_tuples(
        trend.compute_ewma_trend(with_an_idle_day), "spend_date", "smoothed_spend"
    )
    assert [spend for _, spend in smoothed] == pytest.approx(
        [100, 75, 106.25], rel=1e-14
    )
    assert collect_sorted_tuples(trend.compute_trend_slope(with_an_idle_day)) == [
        (777, 3, 50)
    ]


def test_earlier_start_date_restates_rolling_averages_by_changing_denominator(
    spark, with_an_idle_day
):
    restated_df = trend.find_restated_days(
        with_an_idle_day, payments(spark, (777, "2024-12-31", None))
    )
    assert collect_sorted_tuples(
        restated_df, "day(spend_date)", "old_7d_avg", "new_7d_avg"
    ) == [(1, 100, 50), (2, 50, 100 / 3), (3, 100, 75)]


def test_quantiles_are_not_interpolated(spark):
    assert collect_sorted_tuples(
        summary.compute_amount_quantiles(undated(spark, {1: [10, 20, 30, 100]}))
    ) == [(1, 4, 20, 100, Decimal(10))]


def test_multi_pass_clipped_volatility_matches_reference_sql(spark, awkward_dir):
    clipped_df = clipping.clipped_volatility(
        inputs.stored(spark, awkward_dir), end_size=12
    )
    assert_same_rows(
        clipped_df, run_sql(awkward_dir, sql_definitions()["clipped_volatility"])
    )


def test_chart_series(three_payments):
    days = [date(2025, 1, 15), date(2025, 1, 16)]
    series_df = dashboard.build_chart_series(three_payments, [123, 9999])
    assert collect_sorted_tuples(series_df) == [
        (123, "Daily spend: User 123", days, [100.5, 200.75], [100.5, 150.625])
    ]


def test_dashboard_page_renders_chart_and_embeds_trend_data(spark, tmp_path):
    df = payments(
        spark,
        (-7, "2025-01-01", 100),
        (-7, "2025-01-03", -40),
        (20_001, "2025-01-01", None),
        (3, None, 1),
    )
    page_paths = dict(
        collect_sorted_tuples(
            dashboard.write_pages(df, str(tmp_path / "my pages")), "user_id", "page"
        )
    )
    assert page_paths == {-7: "0/user_-7.html", 20_001: "2/user_20001.html"}

    html = (tmp_path / "my pages" / page_paths[-7]).read_text()
    assert (
        "<title>Daily spend: User -7</title>" in html
        and "{{" not in html
        and "http" not in html
    )
    data = json.loads(re.search(r'application/json">(.*)</script>', html)[1])
    assert data == {
        "start": "2025-01-01",
        "totals": [100, 0, -40],
        "means": [100, 50, 20],
    }
    chart = ElementTree.fromstring(re.search(r"<svg.*</svg>", html, re.DOTALL)[0])
    assert chart.get("viewBox") == "-0.5 -100.0 3 140.0"
    assert chart.find("*[@id='bars']").get("d") == "M0 0V-100.0M2 0V40.0"
    assert chart.find("*[@id='line']").get("points") == "0,-100.0 1,-50.0 2,-20.0"
    with pytest.raises(FileExistsError):
        dashboard.write_pages(df, str(tmp_path / "my pages"))


def test_dashboard_writes_page_for_every_user_with_trend_data(spark, awkward_dir):
    users = run_sql(awkward_dir, sql_definitions()["activity_span"]).select(["user_id"])
    assert_same_rows(
        queries.dashboard_pages(spark, awkward_dir)
        .where("size_bytes > 0")
        .select("user_id"),
        users,
    )
