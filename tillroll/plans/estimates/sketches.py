"""Approximate aggregations using sketches whose size is independent of the number of payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents, to_cents
from tillroll.functions.times import day_of
from tillroll.operators.skew import with_bucket_index
from tillroll.plans.selection import filter_with_time, filter_with_amount
from tillroll.workspace import materialize

# 2^14 registers use 8 KiB per daily sketch and give a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_PERCENTILE_STEPS = 255


def build_daily_user_sketches(payments: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of user IDs for each `spend_date`."""
    by_day = filter_with_time(payments).groupBy(day_of().alias("spend_date"))
    return by_day.agg(F.hll_sketch_agg("user_id", _REGISTER_BITS).alias("sketch"))


def active_users(
    sketches: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct users over trailing calendar-day windows ending on each date that has a sketch."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(window_days) - 1})) AS ahead"
    )
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE ahead < {days})) AS users_{days}d"
        )
        for days in window_days
    )
    by_day = exploded.groupBy(F.date_add("spend_date", "ahead").alias("spend_date"))
    return (
        by_day.agg(F.min("ahead").alias("idle"), *estimates)
        .where("idle = 0")
        .drop("idle")
    )


def estimate_product_quantiles(payments: DataFrame) -> DataFrame:
    """Return each product's exact amount count and approximate `p50`, `p90` and `p99` (rank error at most 0.05%)."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        to_cents(), [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    product_stats = (
        payments.where("product_id IS NOT NULL AND transaction_amount IS NOT NULL")
        .groupBy("product_id")
        .agg(F.count("*").alias("amount_count"), quantiles.alias("cents"))
    )
    quantile_cols = (
        from_cents(f"cents[{i}]", "decimal(10,2)").alias(f"p{pct}")
        for i, pct in enumerate(percentiles)
    )
    return product_stats.select("product_id", "amount_count", *quantile_cols)


def estimate_spend_percentiles(payments: DataFrame) -> DataFrame:
    """Return each paying user's total spend and its `cume_dist` to within 0.005, without sorting the users."""
    totals = materialize(
        filter_with_amount(payments)
        .groupBy("user_id")
        .agg(F.sum("transaction_amount").alias("total_spend"))
    )
    totals = totals.withColumn("level", F.expr("double(total_spend)"))
    midpoints = [(step + 0.5) / _PERCENTILE_STEPS for step in range(_PERCENTILE_STEPS)]
    boundaries = totals.approxQuantile("level", midpoints, 1 / _QUANTILE_ACCURACY)
    bucketed = with_bucket_index(totals, "steps", "level", sorted(boundaries))
    return bucketed.selectExpr(
        "user_id", "total_spend", f"steps / {_PERCENTILE_STEPS}D AS spend_percentile"
    )


def find_heavy_hitters(payments: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Return the users and products that appear in at least `1 / inverse_support` of all rows, with their row counts.

    The first pass finds candidates using a fixed number of counters per column, with no false negatives. The second
    pass counts only those candidates to remove false positives.
    """
    users, products = payments.freqItems(
        ["user_id", "product_id"], support=0.8 / inverse_support
    ).first()

    def build_mask_sql(column: str, candidates: list[int | None]) -> str:
        in_list = (
            ", ".join(f"{item}L" for item in candidates if item is not None) or "NULL"
        )
        return f"IF({column} IN ({in_list}), {column}, NULL)"

    items = payments.selectExpr(
        f"stack(2, 'user', {build_mask_sql('user_id', users)}, 'product', {build_mask_sql('product_id', products)})"
        " AS (item_kind, item_id)"
    )
    return (
        items.where("item_id IS NOT NULL")
        .groupBy("item_kind", "item_id")
        .agg(F.count("*").alias("estimated_rows"))
        .where(f"estimated_rows * {inverse_support} >= {payments.count()}")
    )
