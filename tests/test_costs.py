"""Check that selective queries and small writes stay cheap, using task I/O and shuffle metrics."""

from datetime import date, datetime

import pytest

from tests.measuring import JobMetrics, measured
from tests.rows import frame, key, payment, collect_sorted_tuples
from tillroll.operators.coincidence import find_repeated_cooccurrences
from tillroll.plans.reports import requests, risk, summary
from tillroll.plans.tables import backfill
from tillroll.schema import PAYMENT_SCHEMA
from tillroll.sources import inputs
from tillroll.sources.payment_table import PaymentTable
from tillroll.sources.working_copy import create_working_copy
from tillroll.streaming import views

STORED_ROWS = 200_000
SMALL_FRACTION = STORED_ROWS // 5


@pytest.fixture(scope="module")
def stored(spark, data_root):
    df = inputs.stored(spark, f"{data_root}/sf0.1")
    assert df.count() >= STORED_ROWS
    return df


@pytest.fixture(scope="module")
def ordinary_user(stored) -> int:
    return min(
        stored.dropna()
        .groupBy("user_id")
        .count()
        .where("count BETWEEN 50 AND 100")
        .collect()
    ).user_id


@pytest.fixture(scope="module")
def table(spark, stored, tmp_path_factory) -> PaymentTable:
    materialized_views = views.DailyTotals(), views.RiskProfiles()
    return PaymentTable(
        spark, str(tmp_path_factory.mktemp("table")), materialized_views
    ).seed(stored)


def test_small_append_avoids_full_scan_of_keys_views_and_history(
    spark, stored, table, ordinary_user
):
    new_row = payment(1, ordinary_user, "2026-02-01", 5)
    cross_month_duplicate = stored.dropna().first().transaction_id, -1, *new_row[2:]
    batch_df = frame(
        spark,
        f"{PAYMENT_SCHEMA}, arrival_id bigint",
        [(*new_row, 1), (*cross_month_duplicate, 2)],
    )
    with measured(spark) as metrics:
        result = table.append(batch_df, "arrival_id", "feed")
    assert (result["rows_inserted"], result["rows_skipped"]) == (1, 1)
    assert 0 < metrics.rows_read < SMALL_FRACTION
    assert collect_sorted_tuples(
        table.read_days(date(2026, 2, 1), date(2026, 2, 1)), "transaction_id"
    ) == [(key(1),)]


def test_nightly_batch_reads_one_key_page_per_row(spark, data_root):
    working_table = create_working_copy(spark, f"{data_root}/sf0.1")
    with measured(spark) as metrics:
        assert (
            backfill.nightly(working_table, date(2026, 1, 1), rows=40)["rows_inserted"]
            == 40
        )
    assert 0 < metrics.rows_read < SMALL_FRACTION


def test_backfill_and_rerun_write_few_bytes_per_row(spark, data_root, as_if_large):
    working_table = create_working_copy(spark, f"{data_root}/sf0.1")
    with measured(spark) as metrics:
        results = [
            backfill.backfill(working_table, datetime(2026, 1, 1), STORED_ROWS)
            for _ in range(2)
        ]
    assert [result["rows_inserted"] for result in results] == [STORED_ROWS, 0]
    assert 0 < metrics.bytes_to_disk < 350 * STORED_ROWS


def test_summary_prunes_by_month_and_skips_pages_by_user(
    spark, stored, table, ordinary_user
):
    june = date(2025, 6, 1), date(2025, 6, 30)
    with measured(spark) as all_users_metrics:
        actual = collect_sorted_tuples(
            summary.summarize_table(table, *june).drop("txn_count", "appended_count")
        )
    with measured(spark) as single_user_metrics:
        summary.summarize_table(table, *june, [ordinary_user]).collect()
    assert actual == collect_sorted_tuples(summary.user_summary(stored, *june))
    assert (
        0 < all_users_metrics.rows_read < STORED_ROWS / 10
        and single_user_metrics.rows_read <= 1024
    )


def test_single_risk_profile_shuffles_only_totals_for_other_users(
    spark, stored, ordinary_user
):
    log = frame(
        spark,
        inputs.INPUT_SCHEMAS["lookup_requests"],
        [(1, None, "risk-profile", ordinary_user, None, None)],
    )
    with measured(spark) as metrics:
        profile = collect_sorted_tuples(risk.risk_profile(stored, [ordinary_user]))
        response = collect_sorted_tuples(
            requests.answer_risk_requests(log, stored).drop("request_id", "status")
        )
    assert (
        profile
        == response
        == collect_sorted_tuples(
            risk.risk_profile(stored).where(f"user_id = {ordinary_user}")
        )
    )
    assert 0 < metrics.rows_shuffled < SMALL_FRACTION


def measure_no_match_search(spark, num_buyers: int, sales_expr: str) -> JobMetrics:
    """Measure a search with no matches, where each buyer `id` has one event per sale in the SQL array `sales_expr`."""
    events_df = spark.range(num_buyers).selectExpr(
        "string(id) AS transaction_id",
        "id AS user_id",
        "3L AS micros",
        f"explode({sales_expr}) AS thing",
    )
    with measured(spark) as metrics:
        assert find_repeated_cooccurrences(events_df, ["thing"], 10).isEmpty()
    return metrics


def test_shuffle_for_one_time_buyers_does_not_grow_with_group_size(spark):
    small, large = (
        measure_no_match_search(spark, 25_600, f"array(id DIV {group_size})")
        for group_size in (16, 128)
    )
    assert 0 < large.rows_shuffled < 1.1 * small.rows_shuffled


def test_shared_sale_across_larger_groups_writes_few_rows_per_buyer(spark):
    """Enumerating all pairs of the 200 buyers in the shared sale would produce 19,900 rows."""
    baseline = measure_no_match_search(spark, 200 * 201, "array(id DIV 201)")
    shared = measure_no_match_search(
        spark, 200 * 201, "IF(id % 201 = 0, array(-1, id DIV 201), array(id DIV 201))"
    )
    assert 0 < shared.rows_written - baseline.rows_written < 10 * 200
