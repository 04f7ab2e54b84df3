"""Spend ranking that scales to any number of rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordered import OrderedGroups
from tillroll.workspace import materialize


def order_by_total_desc(
    totals: DataFrame, total_col: str, id_col: str, keys: Sequence[str] = ()
) -> OrderedGroups:
    """Order rows by the exact total in `total_col`, descending with nulls first. `id_col` is used to salt tied rows."""
    negated = materialize(totals).withColumn("_negated", F.negate(total_col))
    return OrderedGroups.of(negated, keys, ["_negated"], spread=id_col)


def with_spend_rank(
    totals: DataFrame, name: str, total_col: str, id_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add column `name` with the 1-based dense rank, ordered as in `order_by_total_desc`."""
    return (
        order_by_total_desc(totals, total_col, id_col, keys)
        .dense_rank(name)
        .rows.drop("_negated")
    )
