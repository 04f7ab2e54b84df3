"""Physical plan regression tests for the main reports: shuffle counts, predicate pushdown and column pruning."""

import re

import pytest

from tests.rows import explain_plan
from tillroll.cli import discover_queries
from tillroll.plans.reports import risk, trend
from tillroll.sources import inputs


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("validate_rows", 0),
        ("bind_csv_fields", 0),
        ("dedup_first_wins", 1),
        ("user_summary", 1),
        ("user_aggregates", 1),
        ("spend_trend_slope", 1),
        ("transaction_gaps", 1),
        ("velocity_windows", 1),
        ("amount_spikes", 1),
        ("refund_matching", 1),
        ("recurring_payments", 1),
        ("spend_trend", 2),
        ("smoothed_spend_trend", 2),
        ("dashboard_series", 2),
        ("activity_span", 2),
        ("monthly_data_quality", 2),
    ],
)
def test_plan_limits_shuffles_and_avoids_expensive_operators(
    spark, sample_dir, name, most_shuffles
):
    plan = explain_plan(discover_queries()[name](spark, sample_dir))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_user_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert re.search(
        r"PushedFilters: .*In\(user_id",
        explain_plan(trend.spend_trend(inputs.stored(spark, sample_dir), [1, 2])),
    )


def test_risk_stats_prune_unused_id_columns_under_skew(spark, sample_dir, as_if_large):
    plan = explain_plan(risk.aggregate_user_stats(inputs.stored(spark, sample_dir)))
    assert "_slice" in plan
    assert not re.search("ReadSchema: .*(transaction_id|product_id)", plan)
