"""Training run artifacts: a new directory containing the fitted `model` and its metrics in `quality.json`."""

import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillroll.sources.filesystem import HadoopPath


def save_and_reload(model: PipelineModel, run_dir: str) -> PipelineModel:
    """Save the model and return a reloaded copy, so that scoring verifies the saved artifact is complete."""
    model.save(f"{run_dir}/model")
    return load_model(run_dir)


def load_model(run_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{run_dir}/model")


def write_metrics(spark: SparkSession, run_dir: str, metrics: dict) -> None:
    HadoopPath(spark, f"{run_dir}/quality.json").write_text(json.dumps(metrics))


def read_metrics(spark: SparkSession, run_dir: str) -> dict:
    return json.loads(HadoopPath(spark, f"{run_dir}/quality.json").read_text())
