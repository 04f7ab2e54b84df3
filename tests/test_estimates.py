"""Check that every approximate query stays within its stated error bound."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql
from tests.rows import collect_sorted_tuples
from tillroll.operators import bloom
from tillroll.plans.estimates import queries


@pytest.fixture(params=["large sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.1"


@pytest.fixture
def stored(data_dir) -> pd.DataFrame:
    sql = "SELECT *, transaction_time::DATE - DATE '1970-01-01' AS day_no FROM stored_transactions"
    return run_sql(data_dir, sql).to_pandas()


def test_active_users(spark, data_dir, stored):
    user_days = stored[["day_no", "user_id"]].dropna().drop_duplicates()
    daily_df = queries.approx_active_users(spark, data_dir)
    estimates = daily_df.selectExpr("unix_date(spend_date) AS day_no", "*").collect()
    assert sorted(row.day_no for row in estimates) == sorted(user_days.day_no.unique())
    for row in estimates:
        for window_days in (1, 7, 30):
            exact = user_days.user_id[
                user_days.day_no.between(row.day_no - window_days + 1, row.day_no)
            ].nunique()
            assert abs(row[f"users_{window_days}d"] - exact) <= max(0.05 * exact, 2)


def test_amount_quantiles(spark, data_dir, stored):
    amounts = (
        stored.dropna(subset="transaction_amount")
        .groupby("product_id")
        .transaction_amount
    )
    estimates = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {
        row.product_id: row.amount_count for row in estimates
    } == amounts.size().to_dict()
    for row in estimates:
        product_amounts = amounts.get_group(row.product_id).to_numpy()
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in product_amounts
            assert (product_amounts < estimate).sum() <= (quantile + 0.005) * len(
                product_amounts
            ) + 1
            assert (product_amounts <= estimate).sum() >= (quantile - 0.005) * len(
                product_amounts
            ) - 1


def test_spend_percentiles(spark, data_dir, stored):
    totals = (
        stored.dropna(subset="transaction_amount")
        .groupby("user_id")
        .transaction_amount.sum()
    )
    estimates = (
        queries.approx_whale_percentile(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("total_spend")
    )
    assert dict(zip(estimates.user_id, estimates.total_spend)) == totals.to_dict()
    exact = estimates.total_spend.rank(method="max", pct=True)
    assert np.abs(estimates.spend_percentile - exact).max() <= 0.005 + 1 / len(
        estimates
    )
    assert estimates.spend_percentile.is_monotonic_increasing
    assert estimates.groupby("total_spend").spend_percentile.nunique().max() == 1


def test_heavy_hitters(spark, data_dir, stored):
    expected = [
        (kind, item_id, row_count)
        for kind in ("user", "product")
        for item_id, row_count in stored[f"{kind}_id"].value_counts().items()
        if row_count * 200 >= len(stored)
    ]
    assert collect_sorted_tuples(
        queries.approx_heavy_hitters(spark, data_dir)
    ) == sorted(expected)


def test_known_keys(spark, data_dir, stored):
    membership = queries.approx_known_keys(spark, data_dir).toArrow().to_pandas()
    incoming_ids = (
        run_sql(data_dir, "SELECT transaction_id FROM incoming_transactions")
        .to_pandas()
        .transaction_id
    )
    assert (
        dict(zip(membership.transaction_id, membership.copies))
        == incoming_ids.value_counts().to_dict()
    )
    is_stored = membership.transaction_id.isin(stored.transaction_id)
    assert membership.maybe_stored[is_stored].all()
    assert membership.maybe_stored[~is_stored].mean() <= 0.01


def test_bloom_filter_uses_under_three_bytes_per_key(spark, tmp_path):
    bloom.build_bloom_filter(spark.range(500_000), "id", 500_000).write.parquet(
        str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("filter/*.parquet"))
        < 3 * 500_000
    )
