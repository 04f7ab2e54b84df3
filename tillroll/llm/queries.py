"""Queries that apply each corpus operator, with its production settings, to a full table in a data directory."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, embeddings, inputs, mixing, sharding, simhash
from tillroll.llm.language import LanguageModel, fit_language_model
from tillroll.llm.pieces import vocabulary_path
from tillroll.llm.quality import fit_quality_model
from tillroll.llm.texts import get_offsets
from tillroll.llm.token_files import TokenFiles
from tillroll.operators.ordered import OrderedGroups
from tillroll.workspace import materialize, new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_TOKEN_ID = 0
SHARD_COUNT = 64
JUNK, TOXIC, CLEAN = range(3)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter of documents flagged `held_out` is excluded from training."""
    docs = inputs.documents(spark, data_dir)
    return (
        language_model(docs)
        .predict(docs)
        .select("doc_id", _is_held_out().alias("held_out"), "lang_pred", "score")
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, and read back each document's offset, token count and checksum."""
    files = TokenFiles(spark, new_scratch_path(spark, "tokens"))
    files.write(
        inputs.documents(spark, data_dir), vocabulary_path(TOKENIZER_FILE), END_TOKEN_ID
    )
    checksum = F.arrow_udf(_crc32_of_ids, "bigint")("token_ids")
    return files.read().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to take from each document for a data mix the same size as the corpus."""
    return mix_plan(inputs.documents(spark, data_dir))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and connected component, at a Hamming distance of at most 2."""
    return simhash.near_duplicates(inputs.documents(spark, data_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component, at a cosine similarity of at least 0.9."""
    return embeddings.find_near_duplicates(inputs.embeddings(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's expected grade and probability of being clean."""
    graded = with_grades(
        inputs.documents(spark, data_dir), inputs.labels(spark, data_dir)
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards, and read back each document's shard, slot and size in bytes."""
    docs = inputs.documents(spark, data_dir)
    sharded = sharding.write_shards(
        docs, new_scratch_path(spark, "shards"), range(SHARD_COUNT)
    )
    return sharded.selectExpr(
        "doc_id", "shard", "slot", "bigint(nvl(octet_length(text), 0)) AS n_bytes"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning checksums of the token ids and decoded bytes."""
    return encode_with_checksums(inputs.documents(spark, data_dir)).drop("token_ids")


def language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model on the documents that are not held out."""
    return fit_language_model(docs.where(~_is_held_out()))


def with_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade documents as junk, well written but toxic, or clean. Those likely to be clean are flagged `kept`."""
    grade_expr = f"CASE WHEN quality = 0 THEN {JUNK} WHEN quality = 1 THEN IF(toxic = 1, {TOXIC}, {CLEAN}) END AS grade"
    return fit_quality_model(docs, labels.selectExpr("doc_id", grade_expr)).predict(
        docs, min_grade=CLEAN
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a data mix with weights cycling through 1, 2, 3 over the sources, sorted by code point with nulls last."""
    doc_sizes = mixing.compute_document_sizes(docs)
    sources = materialize(
        doc_sizes.selectExpr("source IS NULL AS unnamed", "source").distinct()
    )
    ranked = (
        OrderedGroups.of(sources, [], ["unnamed", "source"]).dense_rank("place").rows
    )
    return mixing.plan_mix(
        doc_sizes, ranked.selectExpr("source", "(place - 1) % 3 + 1 AS weight")
    )


def encode_with_checksums(docs: DataFrame) -> DataFrame:
    """BPE-encode each row and return `(doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids)`."""
    return bpe.encode(
        docs.select("doc_id", "text"), vocabulary_path(RANKS_FILE), and_decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def _is_held_out() -> Column:
    return F.expr("crc32(string(doc_id)) % 4 <=> 2")


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    token_ids = lists.flatten().to_numpy().astype("<i4", copy=False)
    offsets = get_offsets(lists)
    return pa.array(
        np.fromiter(
            map(zlib.crc32, np.split(token_ids, offsets[1:-1])), np.int64, len(lists)
        )
    )
