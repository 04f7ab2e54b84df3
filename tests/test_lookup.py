"""Tests that key lookups return the same rows via an IN list, broadcast join, Bloom filter or plain join."""

import pytest

from tests.rows import frame, collect_sorted_tuples
from tillroll.operators.lookup import Wanted
from tillroll.session import settings


@pytest.mark.parametrize(
    "rows, values, threshold",
    [
        (0, 1, "10mb"),
        (50, 50, "10mb"),
        (9000, 50, "10mb"),
        (9000, 900, "10mb"),
        (9000, 900, "1kb"),
        (900, 900, "-1"),
    ],
)
def test_lookup_returns_exactly_the_requested_keys_including_null(
    spark, rows, values, threshold
):
    source_df = spark.range(-10_000, 10_000).selectExpr("nullif(id, 0) AS user_id")
    keys_df = spark.range(rows).selectExpr(f"nullif(id % {values} * -7, 0) AS user_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        key_filter = Wanted.of(keys_df, "user_id", rows)
        assert (key_filter.listed is not None) == (values <= 50)
        assert collect_sorted_tuples(
            key_filter.pick(source_df)
        ) == collect_sorted_tuples(keys_df.distinct())


def test_in_list_is_safe_from_sql_injection(spark):
    source_df = frame(
        spark, "text string", [("') OR true --",), ("\\",), ("é",), ("other",)]
    )
    keys_df = source_df.where("text != 'other'")
    assert collect_sorted_tuples(
        Wanted.of(keys_df, "text").pick(source_df)
    ) == collect_sorted_tuples(keys_df)
