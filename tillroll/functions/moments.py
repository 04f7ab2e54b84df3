"""Mean, standard deviation and volatility from three exact moments that can be merged in any order.

A set of amounts is summarized by `amount_count`, `total_spend` and `sum_squares`. Unlike the aggregation state of
`stddev_pop`, these merge across slices, months and deliveries without rounding error, and they allow thresholds
and ties to be evaluated with integer arithmetic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import mean_of
from tillroll.schema import TOTAL_TYPE

MOMENT_TYPES = {
    "amount_count": "bigint",
    "total_spend": TOTAL_TYPE,
    "sum_squares": "decimal(34,4)",
}


def square_of(amount_col: str = "transaction_amount") -> Column:
    return F.expr(f"CAST({amount_col} * {amount_col} AS DECIMAL(24,4))")


def aggregate_moments(amount_col: str = "transaction_amount") -> list[Column]:
    """Return aggregate expressions for the count, sum and sum of squares of a group's non-null amounts."""
    return [
        F.count(amount_col).alias("amount_count"),
        F.sum(amount_col).alias("total_spend"),
        F.sum(square_of(amount_col)).alias("sum_squares"),
    ]


def merge_moments(over_clause: str = "") -> list[Column]:
    """Return aggregate expressions that merge partial moments, per group or over a SQL window clause."""
    return [
        F.expr(f"CAST(sum({name}) {over_clause} AS {sql_type}) AS {name}")
        for name, sql_type in MOMENT_TYPES.items()
    ]


def with_dispersion(df: DataFrame) -> DataFrame:
    """Add `mean`, population `stddev` and `volatility` (`stddev / mean`, or 0 if the mean is zero).

    The sums are first centered on the mean rounded to whole cents. This avoids catastrophic cancellation and gives
    identical amounts a standard deviation of exactly 0. All three columns are null if there are no amounts.
    """
    return df.withColumn("mean", mean_of("total_spend", "amount_count")).selectExpr(
        "*",
        "CAST(total_spend * 100 AS DECIMAL(38,0)) AS _cents",
        "CAST(rint(mean * 100) AS BIGINT) AS _centre",
        "_cents - CAST(amount_count AS DECIMAL(38,0)) * _centre AS _centred_sum",
        "CAST(sum_squares * 10000 AS DECIMAL(38,0)) - _centre * (_cents + _centred_sum) AS _centred_squares",
        "sqrt((double(_centred_squares) - pow(_centred_sum, 2) / amount_count) / amount_count) / 100 AS stddev",
        "CASE WHEN total_spend = 0 THEN 0D ELSE stddev / mean END AS volatility",
    )


def rounded_volatility() -> Column:
    """Round volatility to two decimal places, half away from zero. Requires the columns from `with_dispersion`.

    The last digit is determined by comparing integer squares, so ties such as 0.145 round correctly.
    Falls back to double precision only if those squares overflow 38 digits.
    """
    hundredths = "abs(volatility) * 100"
    midpoint = (
        f"try_multiply(CAST(floor({hundredths}) AS DECIMAL(38,0)) * 2 + 1, _cents)"
    )
    scaled_variance = (
        "try_multiply(_centred_squares, amount_count) - _centred_sum * _centred_sum"
    )
    should_round_up = f"""coalesce(
        try_multiply({scaled_variance}, 200 * 200) >= try_multiply({midpoint}, {midpoint}),
        {hundredths} - floor({hundredths}) >= 0.5D)"""
    return F.expr(
        f"int(sign(total_spend)) * (floor({hundredths}) + int({should_round_up})) / 100D"
    )


def is_outlier_candidate(amount_col: str = "transaction_amount") -> Column:
    """Return a cheap double-precision prefilter. Its margin far exceeds rounding error, so no outlier is missed."""
    mean = "(double(total_spend) / amount_count)"
    mean_square = "(double(sum_squares) / amount_count)"
    return F.expr(
        f"pow(double({amount_col}) - {mean}, 2) >= 9 * ({mean_square} * (1 - 1e-12) - pow({mean}, 2))"
    )


def is_three_sigma_outlier(amount_col: str = "transaction_amount") -> Column:
    """Check whether `amount_col` is strictly more than three standard deviations from the mean.

    Uses exact arithmetic and requires the columns from `with_dispersion`.

    Given n amounts, centered sum r, centered sum of squares c and centered amount d, the test (nd - r)^2 > 9(nc - r^2)
    becomes n * (nd^2 - 2dr - 9c) + 10r^2 > 0. Since |r| <= n, clamping the parenthesized term to [-11n, 1] preserves
    the sign of the result and keeps it within 38 digits for any n.
    """
    deviation = f"(CAST({amount_col} * 100 AS DECIMAL(38,0)) - _centre)"
    inner_term = f"{deviation} * (amount_count * {deviation} - 2 * _centred_sum) - 9 * _centred_squares"
    clamped = f"greatest(least({inner_term}, 1), -11 * amount_count)"
    return F.expr(f"amount_count * {clamped} + 10 * _centred_sum * _centred_sum > 0")
