"""Readers for the corpus tables, each stored by name as Parquet in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.inputs import input_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(doc_id, text, lang, source, n_chars)`. Ids are unique; all other columns are nullable."""
    return spark.read.parquet(input_path(data_dir, "documents"))


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(doc_id, quality, toxic)` for a subset of documents. Each flag is 0, 1 or null."""
    return spark.read.parquet(input_path(data_dir, "labels"))


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(vec_id, embedding, label)`. Ids are unique."""
    return spark.read.parquet(input_path(data_dir, "embeddings"))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `(conv_id, turn, role, text)`, one row per turn."""
    return spark.read.parquet(input_path(data_dir, "conversations"))
