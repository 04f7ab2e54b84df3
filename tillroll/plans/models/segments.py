"""K-means segmentation of users by payment count, mean amount and volatility."""

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.moments import aggregate_moments, with_dispersion
from tillroll.sources.filesystem import HadoopPath
from tillroll.workspace import materialize

# SQL expressions for a user's feature vector, before standardisation.
FEATURES = ("ln(txn_count)", "ln(mean_amount)", "volatility")


@dataclass(frozen=True)
class Segmentation:
    """A fitted segmentation model: each feature's mean and standard deviation, and centroids in standardised units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopPath(spark, path).write_text(json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        return cls(**json.loads(HadoopPath(spark, path).read_text()))

    def with_point(self, users: DataFrame) -> DataFrame:
        scaled_exprs = (
            f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
            for feature, mean, stddev in zip(FEATURES, self.means, self.deviations)
        )
        return users.selectExpr("*", f"array({', '.join(scaled_exprs)}) AS point")

    def assign(self, users: DataFrame) -> DataFrame:
        """Assign each row from `build_user_features` to the `segment` with the nearest centroid."""
        distances = (
            " + ".join(f"pow(point[{i}] - {x}D, 2)" for i, x in enumerate(centroid))
            for centroid in self.centres
        )
        with_distances = self.with_point(users).selectExpr(
            "*", f"array({', '.join(distances)}) AS distances"
        )
        nearest_index = "int(array_position(distances, array_min(distances))) - 1"
        return with_distances.selectExpr(*users.columns, f"{nearest_index} AS segment")


def build_user_features(payments: DataFrame) -> DataFrame:
    """Compute the count, mean and volatility of each user's positive amounts."""
    moments = (
        payments.where("user_id IS NOT NULL AND transaction_amount > 0")
        .groupBy("user_id")
        .agg(*aggregate_moments())
    )
    return with_dispersion(moments).selectExpr(
        "user_id", "amount_count AS txn_count", "mean AS mean_amount", "volatility"
    )


def segment_users(
    payments: DataFrame, model_path: str, num_segments: int = 5
) -> DataFrame:
    """Fit a `Segmentation`, save it to a new file, and use the saved model to assign every paying user a segment."""
    spark = payments.sparkSession
    users = materialize(build_user_features(payments))
    fit_segmentation(users, num_segments).save(spark, model_path)
    return Segmentation.load(spark, model_path).assign(users)


def fit_segmentation(
    users: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> Segmentation:
    """Standardise the features, run k-means with `num_runs` seeds, and keep the model with the lowest training cost."""
    means = ", ".join(f"coalesce(avg({feature}), 0D)" for feature in FEATURES)
    stddevs = ", ".join(
        f"IF(min({feature}) < max({feature}), stddev_pop({feature}), 0D)"
        for feature in FEATURES
    )
    baseline = Segmentation(
        *users.selectExpr(f"array({means})", f"array({stddevs})").first(),
        [[0.0] * len(FEATURES)],
    )
    if not any(baseline.deviations):
        return baseline
    vectors = baseline.with_point(users).select(
        array_to_vector(F.col("point")).alias("point")
    )
    models = (
        KMeans(k=num_segments, featuresCol="point", seed=seed, tol=0.02).fit(vectors)
        for seed in range(num_runs)
    )
    best = min(models, key=lambda model: model.summary.trainingCost)
    return Segmentation(
        baseline.means,
        baseline.deviations,
        sorted(centroid.tolist() for centroid in best.clusterCenters()),
    )
