"""Unsupervised anomaly scoring for payments.

The model is a set of histograms (Goldstein and Dengel, 2012), fitted in one aggregation. A payment's surprisal
for each feature is the negative log of its bin's relative frequency, and its anomaly score is the sum over features.
Histograms score equally rare bins the same, so amounts get one extra bit per doubling beyond the baseline range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import SECOND
from tillroll.operators.joins import lookup_join
from tillroll.operators.timelines import with_gaps
from tillroll.schema import KEY
from tillroll.workspace import materialize, write_table

# Half-width of the baseline range around a context's mean bin. Fixed, as outliers would inflate a standard deviation.
BASELINE_DOUBLINGS = 2

_AMOUNT_BIN = "ceil(log2(1 + abs(nullif(transaction_amount, 0))))"

# Maps each feature to SQL expressions for its context (grouping key) and its bin. Amounts and gaps use log2 bins
# to keep the bin count per context low; only the product histogram has one bin per product.
FEATURES = {
    "amount_for_product": ("coalesce(product_id, -1)", _AMOUNT_BIN),
    "amount_for_user": ("user_id", _AMOUNT_BIN),
    "sign": ("0L", "bigint(sign(transaction_amount))"),
    "product": ("0L", "product_id"),
    "hour": ("0L", "bigint(hour(transaction_time))"),
    "pace": ("IF(user_id IS NULL, NULL, 0L)", f"ceil(log2(1 + gap / {SECOND}))"),
}


def score_payments(payments: DataFrame, model_path: str) -> DataFrame:
    """Fit the histograms, write them to a new path, and score all payments with the saved model.

    Returns each payment's surprisal per feature, their sum as `anomaly_score`, and the top contributor as `reason`.
    A feature contributes 0 if its surprisal is at or below the expected value, or if its value is missing.
    """
    binned = materialize(_with_bins(payments))
    return _score(binned, write_table(_learn(binned), model_path))


def _with_bins(payments: DataFrame) -> DataFrame:
    context_exprs = (
        f"{sql} AS {feature}_context" for feature, (sql, _) in FEATURES.items()
    )
    bin_exprs = (f"{sql} AS {feature}_bin" for feature, (_, sql) in FEATURES.items())
    return with_gaps(payments).selectExpr(KEY, "user_id", *context_exprs, *bin_exprs)


def _learn(binned: DataFrame) -> DataFrame:
    """Compute each observed bin's `surprise`: its surprisal in bits minus the expected surprisal of its context."""
    stack_args = ", ".join(
        f"'{feature}', {feature}_context, {feature}_bin" for feature in FEATURES
    )
    bin_counts = materialize(
        binned.selectExpr(
            f"stack({len(FEATURES)}, {stack_args}) AS (aspect, context, bin)"
        )
        .where("context IS NOT NULL AND bin IS NOT NULL")
        .groupBy("aspect", "context", "bin")
        .count()
    )
    # The context's row count cancels out when the mean surprisal is subtracted from a bin's surprisal.
    context_stats = bin_counts.groupBy("aspect", "context").agg(
        F.expr("sum(count * log2(count)) / sum(count) AS typical"),
        F.expr("sum(count * double(bin)) / sum(count) AS mean"),
    )
    joined = lookup_join(
        bin_counts,
        context_stats,
        ["aspect", "context"],
        spread=["bin"],
        lookup_rows=bin_counts.count(),
    )
    excess_doublings = f"greatest(abs(bin - mean) - {BASELINE_DOUBLINGS}, 0)"
    surprisal = f"typical - log2(count) + IF(startswith(aspect, 'amount'), {excess_doublings}, 0)"
    return joined.selectExpr(
        "aspect", "context", "bin", "count", f"round({surprisal}, 6) AS surprise"
    )


def _score(binned: DataFrame, model: DataFrame) -> DataFrame:
    anomalous_bins = model.where("surprise > 0")
    row_counts = dict.fromkeys(FEATURES, 0) | dict(
        anomalous_bins.groupBy("aspect").count().collect()
    )
    scored = binned
    # Join histograms that are too large to broadcast last, so that their shuffles run only once.
    for feature in sorted(row_counts, key=row_counts.get):
        join_keys = [f"{feature}_context", f"{feature}_bin"]
        lookup = (
            anomalous_bins.where(f"aspect = '{feature}'")
            .select("context", "bin", "surprise")
            .toDF(*join_keys, feature)
        )
        scored = lookup_join(
            scored,
            lookup,
            join_keys,
            "left",
            spread=[KEY],
            lookup_rows=row_counts[feature],
        )
    score_structs = ", ".join(
        f"struct({feature} AS surprise, '{feature}' AS aspect)" for feature in FEATURES
    )
    return scored.fillna(0.0, list(FEATURES)).selectExpr(
        KEY,
        "user_id",
        f"round({' + '.join(FEATURES)}, 6) AS anomaly_score",
        f"IF(anomaly_score > 0, greatest({score_structs}).aspect, NULL) AS reason",
        *(f"{feature} AS {feature}_surprise" for feature in FEATURES),
    )
