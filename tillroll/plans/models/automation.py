"""A classifier for automated payment activity, trained on analyst verdicts."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import MINUTE, SECOND
from tillroll.operators.timelines import with_gaps
from tillroll.plans.models.records import write_metrics, save_and_reload
from tillroll.plans.selection import filter_users
from tillroll.workspace import materialize

# Per-user feature aggregates. Ratios are smoothed so that a single payment is weak evidence.
_FEATURES = {
    "volume": "ln(count(*))",
    "has_gaps": "double(count(gap) > 0)",
    "mean_log_gap": f"avg(log1p(gap / {SECOND}))",
    "log_gap_spread": f"stddev_pop(log1p(gap / {SECOND}))",
    "within_seconds": f"sqrt(count_if(gap <= {5 * SECOND}) / (count(gap) + 2))",
    "within_a_minute": f"sqrt(count_if(gap <= {MINUTE}) / (count(gap) + 2))",
    "within_ten_minutes": f"sqrt(count_if(gap <= {10 * MINUTE}) / (count(gap) + 2))",
    "at_night": "count_if(hour(transaction_time) < 6) / (count(transaction_time) + 2)",
    "with_fractional_seconds": f"(count_if(micros % {SECOND} != 0) + 1) / (count(transaction_time) + 3)",
    "has_amounts": "double(count(transaction_amount) > 0)",
    "mean_log_amount": "avg(log1p(abs(transaction_amount)))",
    "log_amount_spread": "stddev_pop(log1p(abs(transaction_amount)))",
    "refunds": "count_if(transaction_amount < 0) / (count(transaction_amount) + 2)",
}


def build_user_features(payments: DataFrame) -> DataFrame:
    """Compute per-user features, rounded so that results do not depend on floating-point summation order."""
    features = (
        F.expr(f"round(coalesce({sql}, 0D), 6) AS {name}")
        for name, sql in _FEATURES.items()
    )
    return with_gaps(filter_users(payments)).groupBy("user_id").agg(*features)


def train_and_score(
    payments: DataFrame, verdicts: DataFrame, run_dir: str, holdout_modulus: int = 4
) -> DataFrame:
    """Fit a logistic regression, save it in `run_dir`, and use the saved model to give each user a `score` from 0 to 1.

    A user's `label` is true if any of their verdicts is true. Users whose ID is a multiple of `holdout_modulus` are
    scored but excluded from training, and their ROC AUC is recorded. If the training set lacks either class, no
    model is fitted and all scores are 0.5.
    """
    labels = verdicts.groupBy("user_id").agg(F.bool_or("is_automated").alias("label"))
    users = materialize(
        build_user_features(payments)
        .join(labels, "user_id", "left")
        .selectExpr(
            "*",
            f"user_id % {holdout_modulus} = 0 AS held_out",
            "double(label) AS target",
        )
    )
    counts = {
        (row.held_out, row.label): row["count"]
        for row in users.groupBy("held_out", "label").count().collect()
    }
    train_class_counts = [counts.get((False, label), 0) for label in (False, True)]
    holdout_class_counts = [counts.get((True, label), 0) for label in (False, True)]

    if all(train_class_counts):
        stages = [
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LogisticRegression(labelCol="target", regParam=0.005, maxIter=30, tol=1e-4),
        ]
        model = Pipeline(stages=stages).fit(
            users.where("label IS NOT NULL AND NOT held_out")
        )
        scored = score(users, save_and_reload(model, run_dir))
    else:
        scored = users.withColumn("score", F.lit(0.5))

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="target"
    )
    auc = (
        evaluator.evaluate(scored.where("label IS NOT NULL AND held_out"))
        if all(holdout_class_counts)
        else None
    )
    metrics = {
        "training_users": sum(train_class_counts),
        "held_out_users": sum(holdout_class_counts),
        "held_out_auc": auc,
    }
    write_metrics(payments.sparkSession, run_dir, metrics)
    return scored.select("user_id", "label", "held_out", "score")


def score(users: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a `score` column to the output of `build_user_features`."""
    return model.transform(users).select(
        *users.columns, vector_to_array(F.col("probability"))[1].alias("score")
    )
