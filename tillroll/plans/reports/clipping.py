"""Per-user spend statistics after iterative outlier removal (sigma clipping).

Users without outliers need only their moments, minimum and maximum. For the others, clipping only removes values
from the two tails of the sorted amounts. A task therefore needs just a user's lowest and highest distinct amounts
and the moments of the rest to run multiple iterations in memory. Typical users fit entirely in the tails and converge
in one pass; another pass is needed only when clipping extends beyond the collected tails.
"""

import math
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.functions.moments import (
    MOMENT_TYPES,
    is_three_sigma_outlier,
    aggregate_moments,
    with_dispersion,
)
from tillroll.functions.money import to_cents
from tillroll.operators.joins import lookup_join
from tillroll.operators.ordered import OrderedGroups, overall, through
from tillroll.operators.quantiles import build_histogram
from tillroll.plans.selection import filter_with_amount
from tillroll.workspace import materialize

TAIL_SIZE = 20_000

_CLIP_STATE_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "settled": pa.bool_(),
        "lowest": pa.int64(),
        "highest": pa.int64(),
        "rounds": pa.int64(),
        "removed_count": pa.int64(),
        "amount_count": pa.int64(),
        "total_spend": pa.decimal128(20, 2),
        "sum_squares": pa.decimal128(34, 4),
    }
)


def clipped_volatility(payments: DataFrame, end_size: int = TAIL_SIZE) -> DataFrame:
    """Compute each user's mean and volatility after iteratively removing amounts more than three sigma from the mean.

    `rounds` counts the iterations that removed outliers. `end_size`, the number of distinct amounts collected from
    each tail, does not affect the result.
    """
    min_max = F.min("transaction_amount").alias("smallest"), F.max(
        "transaction_amount"
    ).alias("largest")
    has_outlier = is_three_sigma_outlier("smallest") | is_three_sigma_outlier("largest")
    moments = with_dispersion(
        filter_with_amount(payments)
        .groupBy("user_id")
        .agg(*aggregate_moments(), *min_max)
    )
    moments = materialize(
        moments.select("user_id", *MOMENT_TYPES, has_outlier.alias("has_outlier"))
    )
    unclipped_moments = moments.where("NOT has_outlier").selectExpr(
        "user_id", "amount_count", "0L", *MOMENT_TYPES
    )
    users_to_clip = moments.where("has_outlier").select("user_id")
    rows_to_clip = lookup_join(
        filter_with_amount(payments),
        users_to_clip,
        ["user_id"],
        spread=["transaction_time"],
    )
    histogram = build_histogram(rows_to_clip, ["user_id"], to_cents())
    pass_states = []
    while True:
        state = materialize(
            _aggregate_tails_and_sums(histogram, end_size).mapInArrow(
                _clip_users, from_arrow_schema(_CLIP_STATE_SCHEMA)
            )
        )
        pass_states.append(state)
        unconverged = state.where("NOT settled").select("user_id", "lowest", "highest")
        unconverged_count = unconverged.count()
        if not unconverged_count:
            break
        with_bounds = lookup_join(
            histogram,
            unconverged,
            ["user_id"],
            spread=["value"],
            lookup_rows=unconverged_count,
        )
        histogram = materialize(
            with_bounds.where("value BETWEEN lowest AND highest").select(
                histogram.columns
            )
        )

    states_by_user = reduce(DataFrame.union, pass_states).groupBy("user_id")
    clipped_moments = states_by_user.agg(
        F.expr("max(amount_count + removed_count) AS original_count"),
        F.sum("rounds").alias("rounds"),
        *(F.max_by(name, "settled").alias(name) for name in MOMENT_TYPES),
    )
    return with_dispersion(clipped_moments.union(unclipped_moments)).selectExpr(
        "user_id",
        "amount_count AS kept_count",
        "original_count - amount_count AS removed_count",
        "rounds",
        "mean AS usual_mean",
        "volatility AS usual_volatility",
    )


def _aggregate_tails_and_sums(histogram: DataFrame, end_size: int) -> DataFrame:
    ordered = OrderedGroups.of(histogram, ["user_id"], ["value"])
    ranked = ordered.running(
        place=through("sum", F.lit(1)), size=overall("sum", F.lit(1))
    )
    in_tail = f"place <= {end_size} OR place > size - {end_size}"
    return ranked.rows.groupBy("user_id").agg(
        F.expr("sum(weight) AS n"),
        F.expr("sum(CAST(value AS DECIMAL(11,0)) * weight) AS total"),
        F.expr("sum(CAST(value AS DECIMAL(11,0)) * value * weight) AS squares"),
        F.expr(f"collect_list(struct(value, weight)) FILTER (WHERE {in_tail}) AS ends"),
        F.expr(f"min(value) FILTER (WHERE NOT ({in_tail})) AS core_low"),
        F.expr(f"max(value) FILTER (WHERE NOT ({in_tail})) AS core_high"),
    )


def _clip_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["ends"].value_lengths().to_numpy()
        values, weights = (
            field.to_numpy() for field in batch["ends"].flatten().flatten()
        )
        sort_indices = np.lexsort((values, np.repeat(np.arange(len(batch)), lengths)))
        user_tails = np.split(
            np.column_stack([values, weights])[sort_indices], lengths.cumsum()[:-1]
        )
        users = batch.drop_columns("ends").to_pylist()
        yield pa.RecordBatch.from_pylist(
            [_remove_outliers(user, tails) for user, tails in zip(users, user_tails)],
            _CLIP_STATE_SCHEMA,
        )


def _remove_outliers(user: dict, tails: np.ndarray) -> dict:
    """Remove outliers using exact integer cents, until convergence or until clipping extends beyond the tails.

    `tails` holds (value, weight) pairs in ascending order. Only the removed pairs are iterated over in Python.
    """
    n = user["n"]
    total = int(user["total"])
    sum_squares = int(user["squares"])
    interior_bounds = (
        [] if user["core_low"] is None else [user["core_low"], user["core_high"]]
    )
    rounds = 0
    while True:
        scaled_threshold = math.isqrt(9 * (n * sum_squares - total * total))
        lower_bound, upper_bound = (
            -((scaled_threshold - total) // n),
            (total + scaled_threshold) // n,
        )
        extremes = interior_bounds + tails[:1, 0].tolist() + tails[-1:, 0].tolist()
        converged = lower_bound <= min(extremes) and max(extremes) <= upper_bound
        rounds += not converged
        if converged or not all(
            lower_bound <= value <= upper_bound for value in interior_bounds
        ):
            break
        start, stop = tails[:, 0].searchsorted([lower_bound, upper_bound + 1])
        for value, weight in tails[:start].tolist() + tails[stop:].tolist():
            n = n - weight
            total = total - weight * value
            sum_squares = sum_squares - weight * value * value
        tails = tails[start:stop]
    return {
        "user_id": user["user_id"],
        "settled": converged,
        "lowest": max(lower_bound, min(extremes)),
        "highest": min(upper_bound, max(extremes)),
        "rounds": rounds,
        "removed_count": user["n"] - n,
        "amount_count": n,
        "total_spend": Decimal(f"{total}e-2"),
        "sum_squares": Decimal(f"{sum_squares}e-4"),
    }
