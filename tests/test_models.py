"""Tests for model accuracy on held-out data and robustness to limited training data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, run_sql
from tests.rows import frame, key, payments, collect_sorted_tuples
from tillroll.plans.models import anomalies, automation, forecast, queries, segments
from tillroll.plans.models.records import read_metrics
from tillroll.sources import inputs

CUTOFF = date(2025, 12, 4)


def to_pandas_by_user(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("user_id").sort_index()


def area_under_curve(users: pd.DataFrame) -> float:
    differences = (
        users.score[users.label.eq(True)].to_numpy()[:, None]
        - users.score[users.label.eq(False)].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_automation_model_meets_auc_threshold_without_label_leakage(
    spark, data_root, tmp_path
):
    payments_df = inputs.stored(spark, f"{data_root}/sf0.1")
    labels_df = inputs.verdicts(spark, f"{data_root}/sf0.1")
    users = to_pandas_by_user(
        automation.train_and_score(payments_df, labels_df, str(tmp_path))
    )
    assert users.score.between(0, 1).all()
    assert (
        area_under_curve(users) >= 0.85
        and area_under_curve(users[users.held_out]) >= 0.85
    )
    recorded_auc = read_metrics(spark, str(tmp_path))["held_out_auc"]
    assert recorded_auc == pytest.approx(
        area_under_curve(users[users.held_out]), abs=0.005
    )

    flipped_labels_df = labels_df.withColumn(
        "is_automated", F.expr("is_automated != (user_id % 4 = 0)")
    )
    rescored = to_pandas_by_user(
        automation.train_and_score(
            payments_df, flipped_labels_df, str(tmp_path / "again")
        )
    )
    np.testing.assert_allclose(rescored.score, users.score, rtol=1e-9)


def test_every_user_is_scored_even_without_timestamps_or_amounts(spark, awkward_dir):
    expected_sql = """
        SELECT user_id, bool_or(is_automated) AS label, user_id % 4 = 0 AS held_out
        FROM stored_transactions LEFT JOIN user_verdicts USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id"""
    scored_df = queries.automated_user_scores(spark, awkward_dir)
    assert_same_rows(
        scored_df.where("score BETWEEN 0 AND 1").drop("score"),
        run_sql(awkward_dir, expected_sql),
    )


def test_single_class_labels_yield_neutral_scores(spark, tmp_path):
    labels_df = frame(spark, "user_id bigint, is_automated boolean", [(1, True)])
    scored_df = automation.train_and_score(
        payments(spark, (1, None, 1), (4, None, None)), labels_df, str(tmp_path)
    )
    assert collect_sorted_tuples(scored_df) == [
        (1, True, False, 0.5),
        (4, None, True, 0.5),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected_sql = """
        SELECT user_id, count(*) AS txn_count, avg(transaction_amount) AS mean_amount,
            stddev_pop(transaction_amount) / mean_amount AS volatility
        FROM stored_transactions WHERE user_id IS NOT NULL AND transaction_amount > 0 GROUP BY user_id"""
    segmented_df = queries.user_segments(spark, data_dir)
    assert_same_rows(segmented_df.drop("segment"), run_sql(data_dir, expected_sql))

    users = to_pandas_by_user(segmented_df)
    features = np.column_stack(
        [np.log(users.txn_count), np.log(users.mean_amount), users.volatility]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= 0.55 * (features**2).sum()
    )


def test_saved_segmentation_model_assigns_new_users(spark, tmp_path):
    path = str(tmp_path / "segments.json")
    segmented_df = segments.segment_users(
        payments(spark, (1, None, 1), (2, None, 1), (3, None, 900)), path
    )
    segment_by_user = dict(collect_sorted_tuples(segmented_df, "user_id", "segment"))
    assert segment_by_user[1] == segment_by_user[2] != segment_by_user[3]
    new_user_df = segments.build_user_features(payments(spark, (4, None, 700)))
    assert collect_sorted_tuples(
        segments.Segmentation.load(spark, path).assign(new_user_df), "segment"
    ) == [(segment_by_user[3],)]


def test_forecast_beats_baseline_without_data_leakage(spark, sample_dir, tmp_path):
    payments_df = inputs.stored(spark, sample_dir)
    users = to_pandas_by_user(
        forecast.forecast_spend(payments_df, CUTOFF, str(tmp_path))
    ).astype(float)
    rmsle = np.sqrt(
        (np.log1p(users).sub(np.log1p(users.actual_spend), axis=0) ** 2).mean()
    )
    assert rmsle.forecast_spend <= 0.95 * rmsle.baseline_spend
    assert read_metrics(spark, str(tmp_path))["forecast_error"] == pytest.approx(
        rmsle.forecast_spend
    )

    history_df = payments_df.where(f"transaction_time < TIMESTAMP_NTZ '{CUTOFF}'")
    history_only_forecast = to_pandas_by_user(
        forecast.forecast_spend(history_df, CUTOFF, str(tmp_path / "blind"))
    )
    np.testing.assert_allclose(
        history_only_forecast.forecast_spend, users.forecast_spend, rtol=1e-9
    )


def test_history_features_cover_every_period_and_reflect_old_payments(spark):
    base_rows = [
        (user, time, 10) for user in (1, 2) for time in ("2022-01-01", "2025-12-01")
    ]
    periods_df = forecast.with_history_features(
        forecast.aggregate_user_periods(
            payments(spark, *base_rows, (2, "2024-06-01", 500)), CUTOFF
        )
    )
    assert collect_sorted_tuples(periods_df.where("user_id = 1"), "period") == [
        (period,) for period in range(52)
    ]
    baseline, with_old_payment = collect_sorted_tuples(
        periods_df.where("period = 0"), "user_id", "lifetime_level", "lifetime_count"
    )
    assert baseline[1] < with_old_payment[1] and baseline[2] < with_old_payment[2]


def test_forecast_covers_every_user_with_purchases_before_cutoff(spark, awkward_dir):
    expected_sql = """
        SELECT user_id,
            sum(if(day BETWEEN '2025-12-04' AND '2025-12-31', transaction_amount, 0))::DECIMAL(20, 2) AS actual_spend,
            sum(if(day BETWEEN '2025-11-06' AND '2025-12-03', transaction_amount, 0))::DECIMAL(20, 2) AS baseline_spend
        FROM (SELECT *, transaction_time::DATE AS day FROM stored_transactions)
        WHERE user_id IS NOT NULL AND transaction_amount > 0 GROUP BY user_id HAVING min(day) < '2025-12-04'"""
    valid_df = queries.spend_forecast(spark, awkward_dir).where(
        "forecast_spend BETWEEN 0 AND 1e18"
    )
    assert_same_rows(
        valid_df.drop("forecast_spend"), run_sql(awkward_dir, expected_sql)
    )


def test_forecast_falls_back_to_baseline_without_history(spark, tmp_path):
    (row,) = forecast.forecast_spend(
        payments(spark, (1, "2025-12-01", 30)), CUTOFF, str(tmp_path)
    ).collect()
    assert row.forecast_spend == pytest.approx(30)


def test_injected_outliers_get_top_anomaly_scores(spark, sample_dir, tmp_path):
    payments_df = inputs.stored(spark, sample_dir)
    user, product = payments_df.selectExpr("mode(user_id)", "mode(product_id)").first()
    outliers_df = payments(
        spark,
        (user, "2025-05-05 03:00:00", 750_000, product),
        (user, "2025-05-05 03:00:01", -90_000, product),
    )
    scores = (
        anomalies.score_payments(
            payments_df.union(outliers_df), str(tmp_path / "model")
        )
        .toArrow()
        .to_pandas()
    )
    scores = scores.set_index("transaction_id").assign(
        standing=lambda pdf: pdf.anomaly_score.rank(pct=True)
    )
    for i in range(2):
        assert scores.standing[key(i)] > 0.99 and scores.reason[key(i)].startswith(
            "amount"
        )


def test_every_payment_gets_an_anomaly_score(spark, awkward_dir, as_if_large):
    scored_df = queries.transaction_anomaly_scores(spark, awkward_dir).where(
        "anomaly_score BETWEEN 0 AND 1000"
    )
    assert_same_rows(
        scored_df.select("transaction_id"),
        run_sql(awkward_dir, "SELECT transaction_id FROM stored_transactions"),
    )
