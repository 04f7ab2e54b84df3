"""Exact order statistics for groups of any size, computed from histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordered import OrderedGroups, overall, through
from tillroll.workspace import materialize


def build_histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Materialize each group's distinct `value`s, with their row count as `weight`."""
    return materialize(
        df.groupBy(*keys, value.alias("value")).agg(F.count("*").alias("weight"))
    )


def with_cumulative_weights(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `n`, the group's total weight, and `last_place`, the cumulative weight up to and including each value."""
    groups = OrderedGroups.of(histogram, keys, ["value"])
    return groups.running(
        last_place=through("sum", "weight"), n=overall("sum", "weight")
    ).rows


def value_at_rank(rank: str) -> Column:
    """Return an aggregate that selects the value at a 1-based `rank`, given as a SQL expression in terms of `n`.

    Apply it to the output of `with_cumulative_weights`.
    """
    return F.expr(f"min(value) FILTER (WHERE last_place >= {rank})")
