"""Parquet storage for token ids, optimized for selective reads.

Each row is a document with its token ids in a list column. Ids are dictionary encoded and ascending columns are delta
encoded. Row groups and pages are small and every page is indexed, so range scans by document or token position read
little extra data, and column pruning skips the ids when they are not selected. A small sidecar table stores each
file's start offset in the global token stream.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.pieces import CHUNK_BYTES, PieceEncoder
from tillroll.llm.texts import (
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    iter_chunks,
    sanitize_text,
)
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ordered import OrderedGroups, through
from tillroll.workspace import materialize

_FILE_SCHEMA = "doc_id bigint, part bigint, part_offset bigint, n_tokens bigint, token_ids array<int>"
_PART_SCHEMA = "part bigint, part_start bigint, part_end bigint, longest bigint"
_PIECE_BYTES_PER_CALL = 4096


@dataclass(frozen=True)
class Layout:
    """Parquet layout settings that control the amount of text per file and the read granularity."""

    text_bytes_per_file: int = 128 * 2**20
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    dictionary: bool = True

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return the Parquet writer options. Version 2 pages use delta encoding wherever dictionary encoding is off."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.dictionary,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenFiles:
    """A directory of token files on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.tokens_path = f"{path}/tokens"
        self._parts_path = f"{path}/parts"

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_token_id: int,
        layout: Layout = Layout(),
    ) -> "TokenFiles":
        """Tokenize each full `text`, append `end_token_id`, and write the rows in `doc_id` order to a new directory.

        A null or empty text yields only the end token, and special token strings are encoded as ordinary text. Null ids
        sort first. Rows with duplicate ids are all kept, ordered by text hash. Other columns are ignored.
        """
        sanitized = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        total_bytes = sanitized.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        sc = self._spark.sparkContext
        task_waves = max(
            1,
            math.ceil(total_bytes / layout.text_bytes_per_file / sc.defaultParallelism),
        )
        tokenizer_json = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _tokenize_batches(
                batches, make_text_encoder(tokenizer_json.value), end_token_id
            )

        sort_keys = "doc_id", F.xxhash64("text")
        sorted_docs = sanitized.repartitionByRange(
            task_waves * sc.defaultParallelism, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        sorted_docs.mapInArrow(encode, _FILE_SCHEMA).write.options(
            **layout.writer_options()
        ).parquet(self.tokens_path)

        part_sizes = (
            self._files()
            .groupBy("part")
            .agg(F.sum("n_tokens").alias("size"), F.max("n_tokens").alias("longest"))
        )
        part_ends = (
            OrderedGroups.of(materialize(part_sizes), [], ["part"])
            .running(part_end=through("sum", "size"))
            .rows
        )
        part_ends.selectExpr(
            "part", "part_end - size AS part_start", "part_end", "longest"
        ).write.parquet(self._parts_path)
        return self

    def read(self) -> DataFrame:
        """Return `(doc_id, start, n_tokens, token_ids)`, where `start` is the offset in the global token stream.

        Filters on `doc_id` skip row groups and pages, and token ids are read only if they are selected.
        """
        parts = self._parts()
        joined = self._files().join(
            broadcast_if_small(parts.select("part", "part_start"), parts.count()),
            "part",
        )
        return joined.selectExpr(
            "doc_id", "part_start + part_offset AS start", "n_tokens", "token_ids"
        )

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Return `(doc_id, start, token_ids)` for the positions `[start, stop)` of the global token stream."""
        parts = self._parts().where(
            f"part_start < {stop} AND part_end > {start} AND {start} < {stop}"
        )
        first, last = parts.agg(F.min(F.struct("*")), F.max(F.struct("*"))).first()
        pushdown_filter = "false"
        if first:
            lower_bound = start - first.part_start - first.longest
            upper_bound = stop - last.part_start
            pushdown_filter = f"""(part > {first.part} OR part = {first.part} AND part_offset > {lower_bound})
                AND (part < {last.part} OR part = {last.part} AND part_offset < {upper_bound})"""
        joined = (
            self._files()
            .where(pushdown_filter)
            .join(parts, "part")
            .withColumn("begin", F.expr("part_start + part_offset"))
        )
        return joined.where(f"begin + n_tokens > {start}").selectExpr(
            "doc_id",
            f"greatest(begin, {start}) AS start",
            f"slice(token_ids, int(start - begin + 1), int(least({stop} - start, n_tokens))) AS token_ids",
        )

    def _files(self) -> DataFrame:
        return self._spark.read.schema(_FILE_SCHEMA).parquet(self.tokens_path)

    def _parts(self) -> DataFrame:
        return self._spark.read.schema(_PART_SCHEMA).parquet(self._parts_path)


def make_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token id lists, from the JSON definition of a `tokenizers` tokenizer.

    Plain byte-level BPE encodes each distinct word only once. Any other tokenizer receives the full texts.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        token_ids = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(token_ids, pa.list_(pa.int32()))

    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    has_added_words = any(
        not token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        tokenizer.normalizer
        or has_added_words
        or not byte_level_config.items() <= pre_tokenizer_config.items()
    ):
        return encode_texts

    # A byte-level vocabulary represents each byte as one character.
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_pieces(pieces: pa.BinaryArray) -> pa.ListArray:
        chunks = iter_chunks(pieces.cast(pa.string()), _PIECE_BYTES_PER_CALL)
        batches = (chunk.to_numpy(zero_copy_only=False).tolist() for chunk in chunks)
        encoded = (
            tokenizer.encode_batch_fast([batch], True, add_special_tokens=False)[0].ids
            for batch in batches
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return to_list_array(
            token_ids,
            np.searchsorted(
                lengths_to_offsets(token_lengths[token_ids]), get_offsets(pieces)
            ),
        )

    return PieceEncoder(encode_pieces)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_token_id: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    tokens_written = 0
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_chunks(batch["text"], CHUNK_BYTES):
            token_lists = encode(texts)
            offsets = get_offsets(token_lists)
            token_ids = np.insert(
                token_lists.flatten().to_numpy(), offsets[1:], end_token_id
            )
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[: len(texts)],
                    "part": np.full(len(texts), partition_id),
                    "part_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_list_array(token_ids, offsets),
                }
            )
            doc_ids = doc_ids[len(texts) :]
            tokens_written = tokens_written + len(token_ids)
