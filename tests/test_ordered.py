"""Tests that sliced windows and salted joins match native Spark results and spread hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F

from tests.rows import frame, explain_plan, collect_sorted_tuples
from tillroll.operators.joins import fits_broadcast, lookup_join, salted_join
from tillroll.operators.ordered import OrderedGroups, before, overall, through
from tillroll.operators.skew import with_bucket_index
from tillroll.session import settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame skewed towards keys 1 and null, and towards `place` = 50 within each key."""
    rng = random.Random(1)
    rows = [
        (
            row_id,
            rng.choice([1, 1, None, rng.randrange(40)]),
            rng.choice([50, rng.randrange(-100, 100)]),
            rng.choice([None, rng.randrange(-9, 99)]),
        )
        for row_id in range(3000)
    ]
    return frame(spark, "id bigint, k bigint, place bigint, v bigint", rows)


def largest_task_share(df) -> float:
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        counts_df = df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"), F.max(F.hash(*df.columns))
        )
        partition_sizes = [row.n for row in counts_df.collect()]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_and_ranks_match_native_windows(skewed, keys):
    groups = OrderedGroups.of(skewed, keys, ["place"], spread="id")
    assert groups.has_cuts
    window = f"{'PARTITION BY k' if keys else ''} ORDER BY place"
    frame_ends = {
        before: "1 PRECEDING",
        through: "CURRENT ROW",
        overall: "UNBOUNDED FOLLOWING",
    }
    cases = [(bound, fn) for bound in frame_ends for fn in ("sum", "min", "max")]

    actual = groups.running(
        **{f"c{n}": bound(fn, "v") for n, (bound, fn) in enumerate(cases)}
    )
    native_exprs = [
        f"{fn}(v) OVER ({window} RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_ends[bound]})"
        for bound, fn in cases
    ]
    assert collect_sorted_tuples(
        actual.dense_rank("rank").rows
    ) == collect_sorted_tuples(
        skewed, "*", *native_exprs, f"dense_rank() OVER ({window})"
    )


def test_previous_matches_lag(skewed):
    actual = OrderedGroups.of(skewed, ["k"], ["v", "id"]).previous("earlier").rows
    assert collect_sorted_tuples(actual, "id", "earlier.id") == collect_sorted_tuples(
        skewed, "id", "lag(id) OVER (PARTITION BY k ORDER BY v, id)"
    )


def test_previous_matches_lag_across_salted_ties(skewed):
    actual = (
        OrderedGroups.of(skewed, ["k"], ["v"], spread="id").previous("earlier").rows
    )
    assert collect_sorted_tuples(
        actual, "k", "v", "earlier.v"
    ) == collect_sorted_tuples(
        skewed, "k", "v", "lag(v) OVER (PARTITION BY k ORDER BY v)"
    )


@pytest.mark.parametrize(
    "place", ["id", "id DIV 1000000"], ids=["spread in time", "all at one instant"]
)
def test_single_group_is_distributed_across_tasks(spark, place):
    df = spark.range(40_000).selectExpr(
        "id", "id DIV 1000000 AS k", f"{place} AS place"
    )
    running_counts_df = (
        OrderedGroups.of(df, ["k"], ["place"], spread="id")
        .running(n=through("sum", F.lit(1)))
        .rows
    )
    assert largest_task_share(running_counts_df) < 0.3


def test_dense_rank_scales_to_thousands_of_slices(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        groups = OrderedGroups.of(spark.range(200_000), [], ["id"])
    ranked_df = groups.slice_number("slice").dense_rank("rank").rows.where("slice >= 0")
    mismatch_count, max_slice = ranked_df.selectExpr(
        "count_if(rank != id + 1)", "max(slice)"
    ).first()
    assert mismatch_count == 0 and max_slice > 7000


def test_bucket_index_counts_boundaries_at_or_below_value(spark):
    boundaries = [2, 4, 4, 7, 9]
    bucketed_df = with_bucket_index(spark.range(11), "passed", "id", boundaries)
    assert collect_sorted_tuples(bucketed_df) == [
        (value, sum(boundary <= value for boundary in boundaries))
        for value in range(11)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    lookup_df = spark.range(30).selectExpr("int(id DIV 2) AS k", "id AS label")
    assert collect_sorted_tuples(
        salted_join(skewed, lookup_df, ["k"], how, spread=["id"])
    ) == collect_sorted_tuples(skewed.join(lookup_df, "k", how))


def test_salted_join_distributes_hot_key_across_tasks(spark):
    fact_df = spark.range(40_000).selectExpr("id", "id DIV 1000000 AS k")
    assert (
        largest_task_share(
            salted_join(fact_df, spark.range(5).toDF("k"), ["k"], spread=["id"])
        )
        < 0.3
    )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    lookup_df = spark.range(1000).toDF("k")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8kb"}):
        assert fits_broadcast(lookup_df, 1024) and not fits_broadcast(lookup_df, 1025)
        assert "BroadcastHashJoin" in explain_plan(
            lookup_join(skewed, lookup_df, ["k"], spread=["id"])
        )
    assert "Broadcast" not in explain_plan(
        lookup_join(skewed, lookup_df, ["k"], spread=["id"])
    )
