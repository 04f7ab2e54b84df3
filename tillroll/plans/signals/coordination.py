"""Coordinated account detection.

Two users are *linked* if they made the same purchase within a minute of each other at least twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, from_epoch_micros
from tillroll.operators import graph
from tillroll.operators.coincidence import find_repeated_cooccurrences
from tillroll.operators.joins import lookup_join
from tillroll.operators.timelines import with_micros
from tillroll.plans.selection import purchases
from tillroll.workspace import materialize


def find_synchronized_pairs(payments: DataFrame, max_gap: int = MINUTE) -> DataFrame:
    """Return each linked user pair with its count of matching row pairs and its first and last match times."""
    pairs = find_repeated_cooccurrences(
        with_micros(purchases(payments)), ["product_id", "transaction_amount"], max_gap
    )
    return pairs.select(
        "user_a",
        "user_b",
        "match_count",
        from_epoch_micros("first_micros").alias("first_time"),
        from_epoch_micros("last_micros").alias("last_time"),
    )


def find_user_rings(payments: DataFrame) -> DataFrame:
    """Return each linked user's degree, plus the minimum user ID and size of their ring (connected component)."""
    edges = _build_edges(payments)
    degrees = (
        graph.symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("links"))
    )
    members = materialize(graph.connected_components(edges).join(degrees, "node"))
    ring_stats = members.groupBy("component").agg(
        F.min("node").alias("ring_id"), F.count("*").alias("ring_size")
    )
    ring_members = lookup_join(
        members,
        ring_stats,
        ["component"],
        spread=["node"],
        lookup_rows=members.count() // 2,
    )
    return ring_members.selectExpr("node AS user_id", "ring_id", "ring_size", "links")


def compute_hops_to_automated(payments: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the nearest automated user and hop count for users ever flagged as automated or connected to one."""
    sources = verdicts.where("is_automated").selectExpr("user_id AS node").distinct()
    return graph.find_nearest_sources(_build_edges(payments), sources).toDF(
        "user_id", "hops", "source_user_id"
    )


def _build_edges(payments: DataFrame) -> DataFrame:
    return materialize(
        find_synchronized_pairs(payments).selectExpr("user_a AS a", "user_b AS b")
    )
