"""Corpus preprocessing pipeline: quality and language filtering, near-deduplication, source mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
input rows with the schema unchanged. Null texts are treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import inputs, mixing, queries, simhash
from tillroll.llm.language import UNDETERMINED
from tillroll.workspace import new_scratch_path, scratch_scope, write_table

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic using the labels in `sf_dir`. No-op without labels."""
    return (
        queries.with_grades(_to_classifier_input(docs), inputs.labels(spark, sf_dir))
        .where("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a language score below `MIN_LANGUAGE_SCORE`. No-op without labels."""
    model = queries.language_model(docs)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return (
        model.predict(_to_classifier_input(docs)).where(is_known).select("row.*")
        if model.languages
        else docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping one row with the lowest id per connected component."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source reaches its target share of the word count."""
    return mixing.apply_mix(docs, queries.mix_plan(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates, with checksums of the token ids and the decoded text."""
    return queries.encode_with_checksums(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized in shared scratch space and deleted once the next stage's output is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return inputs.documents(spark, sf_dir)
        name, stage = STAGES[num_stages - 1]
        path = new_scratch_path(spark, name)
        with scratch_scope():
            return write_table(stage(spark, run_stages(num_stages - 1), sf_dir), path)

    return run_stages(len(STAGES))


def _to_classifier_input(docs: DataFrame) -> DataFrame:
    """Select the classifier inputs and nest the full row in a `row` struct so output columns cannot overwrite it."""
    return docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))
