"""Tests for synthetic batches: value ranges, uniform distributions and idempotent appends."""

import uuid
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import run_sql
from tests.rows import collect_sorted_tuples
from tillroll.plans.tables import backfill, queries
from tillroll.sources import inputs, stand_ins
from tillroll.sources.working_copy import create_empty_table


def assert_uniform(values: pd.Series, low, high) -> None:
    assert values.between(low, high).all()
    bin_counts, _ = np.histogram(
        ((values - low) / (high - low)).astype(float), bins=10, range=(0, 1)
    )
    assert (
        0.08 <= bin_counts.min() / len(values)
        and bin_counts.max() / len(values) <= 0.12
    )


def assert_unique_uuid4(keys: pd.Series) -> None:
    assert keys.is_unique and all(str(uuid.UUID(key, version=4)) == key for key in keys)


def test_backfill_doubles_row_count_with_uniform_uncorrelated_values(spark, sample_dir):
    stored_count = inputs.stored(spark, sample_dir).count()
    batch_pdf = queries.bulk_backfill(spark, sample_dir).toArrow().to_pandas()
    assert sorted(batch_pdf.row_no) == list(range(1, stored_count + 1)) and set(
        batch_pdf.table_rows
    ) == {2 * stored_count}
    assert_unique_uuid4(batch_pdf.transaction_id)
    assert_uniform(batch_pdf.user_id, 1, 1000)
    assert_uniform(batch_pdf.product_id, 1, 500)
    assert_uniform(batch_pdf.transaction_amount, 5, 500)
    assert_uniform(
        batch_pdf.transaction_time, datetime(2025, 1, 1), datetime(2026, 1, 1)
    )
    numeric_pdf = batch_pdf[
        ["user_id", "product_id", "transaction_amount", "transaction_time"]
    ].apply(pd.to_numeric)
    assert np.abs(numeric_pdf.corr().to_numpy() - np.eye(4)).max() < 0.03


def test_cadence_batch_has_one_payment_per_minute(spark, sample_dir):
    batch_pdf = queries.cadence_batch_export(spark, sample_dir).toArrow().to_pandas()
    expected_times = pd.date_range(
        "2024-01-01", periods=inputs.stored(spark, sample_dir).count(), freq="min"
    )
    assert sorted(batch_pdf.transaction_time) == list(expected_times)
    assert_unique_uuid4(batch_pdf.transaction_id)
    assert_uniform(batch_pdf.user_id, 1, 999)
    assert_uniform(batch_pdf.product_id, 1, 499)
    assert_uniform(batch_pdf.transaction_amount, 10, 1000)


def test_nightly_append_is_idempotent(spark, sample_dir):
    daily_stats = queries.nightly_append(spark, sample_dir).collect()
    added_by_date = {
        row.spend_date: row.added_rows for row in daily_stats if row.added_rows
    }
    assert added_by_date == {date(2025, 12, 31): 150, date(2026, 1, 1): 150}
    assert all(
        (
            5 <= row.min_added < row.max_added <= 500
            if row.added_rows
            else row.min_added is None
        )
        for row in daily_stats
    )
    stored_count = run_sql(
        sample_dir, "SELECT count(transaction_time) FROM stored_transactions"
    )[0][0].as_py()
    assert sum(row.row_count for row in daily_stats) == stored_count + 300


def test_generated_rows_depend_on_seed_but_not_partitioning(spark, monkeypatch):
    def generate_batch(seed: int) -> list[tuple]:
        return collect_sorted_tuples(
            stand_ins.generate_previous_day(spark, date(2026, 1, 1), 50, seed)
        )

    single_task_rows = generate_batch(1)
    monkeypatch.setattr(stand_ins, "ROWS_PER_TASK", 7)
    assert generate_batch(1) == single_task_rows
    assert not {row[1] for row in generate_batch(2)} & {
        row[1] for row in single_task_rows
    }


def test_invalid_row_rejects_entire_batch(spark):
    table = create_empty_table(spark)
    batch_df = stand_ins.generate_one_per_minute(spark, 5).withColumn(
        "user_id", F.expr("IF(row_no = 4, 2147483648, user_id)")
    )
    with pytest.raises(ValueError, match="row 4 .* user_id"):
        backfill.append_validated(table, batch_df, "trial")
    assert table.read().isEmpty()


@pytest.mark.parametrize(
    ("column", "spelling"), [("transaction_id", "upper({})"), ("user_id", "{} || '.0'")]
)
def test_append_validated_normalizes_field_values(spark, column, spelling):
    table = create_empty_table(spark)
    batch_df = stand_ins.generate_one_per_minute(spark, 5)
    backfill.append_validated(
        table, batch_df.withColumn(column, F.expr(spelling.format(column))), "trial"
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        batch_df.drop("row_no")
    )
