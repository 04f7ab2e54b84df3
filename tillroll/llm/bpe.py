"""Byte-level BPE encoding and decoding, run as DuckDB queries within each Spark partition without a shuffle.

The vocabulary is a tiktoken rank file, which is read on the driver and broadcast to the executors.
"""

import base64
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.pieces import CHUNK_BYTES, SPLIT_PATTERN, PieceEncoder
from tillroll.llm.texts import (
    TextFunction,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    lengths_to_offsets,
    get_offsets,
    parent_indices,
    iter_chunks,
    with_text_columns,
)

LONG_WORD_BYTES = 128
_ROWS_PER_QUERY = 2**17

# Each row holds a token, its byte span and the next token. Each iteration joins against the merge table, selects
# pairs to merge, drops their left tokens and extends their right tokens. A word converges when no pair can be merged.
_MERGE_SQL_TEMPLATE = """
WITH RECURSIVE state(word, start, stop, token, next_token, settled) AS (
    SELECT word, start, start + 1, token, next_token, false FROM positions
    UNION ALL (
        WITH pairs AS (
            SELECT word, start, stop, merged FROM state JOIN merges USING (token, next_token) WHERE NOT settled
        ), {step}
    )
)
SELECT start, token FROM state WHERE settled ORDER BY start
"""

ENCODE_WORDS_SQL = _MERGE_SQL_TEMPLATE.format(step="""
        best AS (
            SELECT word, min(priority) AS choice, arg_min(stop, priority) AS seam
            FROM (SELECT *, merged::BIGINT << 32 | start AS priority FROM pairs) GROUP BY word
        ), chosen AS (
            SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS first, seam FROM best
        )
        SELECT word, if(start = seam, first, start), stop, if(start = seam, merged, token),
               if(stop = first, merged, next_token), merged IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM first
    """)

# Merging one pair at a time would cost a long word as many iterations as it has bytes. Occurrences of the lowest-rank
# pair would merge left to right anyway, so merge them in one iteration, taking alternate pairs where they overlap.
ENCODE_LONG_WORDS_SQL = _MERGE_SQL_TEMPLATE.format(step="""
        lowest AS (
            SELECT *, start IS DISTINCT FROM lag(stop) OVER (PARTITION BY word ORDER BY start) AS opens_run,
                   row_number() OVER (PARTITION BY word ORDER BY start) AS place
            FROM pairs SEMI JOIN (SELECT word, min(merged) AS merged FROM pairs GROUP BY word) USING (word, merged)
        ), chosen AS (
            SELECT start AS first, stop AS seam, merged FROM lowest
            QUALIFY (place - max(if(opens_run, place, 0)) OVER (PARTITION BY word ORDER BY start)) % 2 = 0
        )
        SELECT word, coalesce(own.first, start), stop, coalesce(own.merged, token),
               if(next_token < 0, next_token, coalesce(following.merged, next_token)),
               word NOT IN (SELECT word FROM pairs)
        FROM state LEFT JOIN chosen own ON start = own.seam LEFT JOIN chosen following ON stop = following.first
        WHERE NOT settled AND start NOT IN (SELECT first FROM chosen)
    """)

DECODE_LISTS_SQL = """
SELECT list, unhex(string_agg(digits, '' ORDER BY place)) AS bytes, count(*) AS known
FROM positions JOIN vocabulary USING (token)
GROUP BY list ORDER BY list
"""


def encode(docs_df: DataFrame, ranks_path: str, and_decode: bool = False) -> DataFrame:
    """Add or replace `token_ids` with the BPE encoding of the full `text`, without special tokens.

    Null or empty text yields no tokens. Each `SPLIT_PATTERN` match is encoded independently, and rank ties are broken
    by merging the leftmost pair first. Duplicate rows and all other columns are preserved. If `and_decode` is set,
    the `decoded` column from `decode` is added in the same pass.
    """
    broadcast_tables = docs_df.sparkSession.sparkContext.broadcast(
        read_vocabulary(ranks_path)
    )

    def create_batch_encoder() -> TextFunction:
        codec = Codec(*broadcast_tables.value)
        encoder = PieceEncoder(codec.encode)

        def encode_batch(texts: pa.StringArray) -> dict[str, pa.Array]:
            token_ids = encoder(texts)
            return {"token_ids": token_ids} | (
                {"decoded": codec.decode(token_ids)} if and_decode else {}
            )

        return encode_batch

    schema = {"token_ids": "array<int>"} | ({"decoded": "binary"} if and_decode else {})
    return with_text_columns(docs_df, schema, create_batch_encoder, CHUNK_BYTES)


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace `decoded` with the bytes decoded from `token_ids`, which may end mid-character.

    A null or empty list decodes to empty bytes. A list containing a null or out-of-vocabulary ID decodes to null.
    """
    broadcast_tables = df.sparkSession.sparkContext.broadcast(
        read_vocabulary(ranks_path)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(*broadcast_tables.value)
        for batch in batches:
            yield from map(codec.decode, iter_chunks(batch, _ROWS_PER_QUERY))

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "binary")("token_ids"))


def read_vocabulary(ranks_path: str) -> tuple[pa.Table, pa.Table]:
    """Return the vocabulary (token IDs and hex-encoded bytes) and the merge table (all pairs that form a token)."""
    with open(ranks_path, "rb") as ranks_file:
        ranks = {
            base64.b64decode(data): int(rank)
            for data, rank in map(bytes.split, filter(bytes.strip, ranks_file))
        }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_path} lacks a token for some byte")
    merges = [
        (ranks[data[:split_index]], ranks[data[split_index:]], rank)
        for data, rank in ranks.items()
        for split_index in range(1, len(data))
        if data[:split_index] in ranks and data[split_index:] in ranks
    ]
    vocabulary = pa.table(
        {
            "token": pa.array(ranks.values(), pa.int32()),
            "digits": [data.hex() for data in ranks],
        }
    )
    return vocabulary, pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T),
        ["token", "next_token", "merged"],
    )


class Codec:
    """Per-task BPE codec backed by an in-process DuckDB database holding the vocabulary and merge table."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.from_arrow(merges).create("merges")
        byte_tokens_sql = (
            "SELECT token FROM vocabulary WHERE length(digits) = 2 ORDER BY digits"
        )
        self._byte_tokens = self._database.sql(byte_tokens_sql).fetchnumpy()["token"]
        self._split = regex.compile(SPLIT_PATTERN).findall
        data, offsets = get_bytes_and_offsets(
            self._query("SELECT unhex(digits) FROM vocabulary")[0].combine_chunks()
        )
        in_same_token = np.diff(parent_indices(offsets)) == 0
        self._adjoin = np.zeros((256, 256), bool)
        self._adjoin[data[:-1][in_same_token], data[1:][in_same_token]] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(texts)
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            get_offsets(
                pa.array(
                    [word for text in strings for word in self._split(text)],
                    pa.string(),
                )
            )
        ] = True
        # Bytes that are never adjacent in any token cannot merge, so splitting there does not change the result.
        is_boundary[1:-1] |= ~self._adjoin[data[:-1], data[1:]]
        words = to_binary_array(data, np.flatnonzero(is_boundary))
        tokens = np.concatenate(
            [
                np.zeros(0, np.int32),
                *map(self._contract, iter_chunks(words, _ROWS_PER_QUERY)),
            ]
        )
        return to_list_array(
            tokens[tokens >= 0], lengths_to_offsets(tokens >= 0)[offsets]
        )

    def decode(self, token_lists: pa.ListArray) -> pa.BinaryArray:
        offsets = get_offsets(token_lists)
        indices = np.arange(offsets[-1], dtype=np.int32)
        positions = pa.table(
            {
                "list": parent_indices(offsets),
                "place": indices,
                "token": token_lists.flatten(),
            }
        )
        chunks = (
            positions.slice(start, _ROWS_PER_QUERY)
            for start in range(0, len(indices) + 1, _ROWS_PER_QUERY)
        )
        result = pa.concat_tables(
            self._query(DECODE_LISTS_SQL, chunk) for chunk in chunks
        )
        list_ids, (data, byte_offsets) = result[
            "list"
        ].to_numpy(), get_bytes_and_offsets(result["bytes"].combine_chunks())
        lengths, known_counts = (
            np.bincount(list_ids, weights, len(token_lists)).astype(int)
            for weights in (np.diff(byte_offsets), result["known"])
        )
        return pc.if_else(
            known_counts == np.diff(offsets),
            to_binary_array(data, lengths_to_offsets(lengths)),
            None,
        )

    def _contract(self, words: pa.BinaryArray) -> np.ndarray:
        """Apply BPE merges and return the ID of the token starting at each byte offset, or -1 if none starts there."""
        data, offsets = get_bytes_and_offsets(words)
        tokens = self._byte_tokens[data]
        word_ids = parent_indices(offsets)
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        starts = np.arange(len(data), dtype=np.int32)
        positions = pa.table(
            {
                "word": word_ids,
                "start": starts,
                "token": tokens,
                "next_token": next_tokens,
            }
        )
        is_long_word = (np.diff(offsets) > LONG_WORD_BYTES)[word_ids]
        merged_tokens = np.full(len(data), -1, np.int32)
        for query, mask in (ENCODE_WORDS_SQL, ~is_long_word), (
            ENCODE_LONG_WORDS_SQL,
            is_long_word,
        ):
            if mask.any():
                result = self._query(query, positions.filter(mask))
                merged_tokens[result["start"].to_numpy()] = result["token"].to_numpy()
        return merged_tokens

    def _query(self, query: str, positions: pa.Table | None = None) -> pa.Table:
        if positions is not None:
            self._database.register("positions", positions)
        return self._database.sql(query).to_arrow_table()
