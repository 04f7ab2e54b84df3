"""SimHash near-duplicate detection using Golay-code fuzzy hashing.

The Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4096 codewords. Decoding
a word and its 23 neighbours gives one or six codeword indices. Two words within distance 2 share a neighbour, and
therefore an index (Berkovich and El-Qawasmeh, 2000). Each fingerprint is split into three segments, and the
pigeonhole principle determines which of them must be within that distance.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.linking import (
    LINK_SCHEMA,
    forest_to_edges,
    aggregate_for_skew_join,
    compute_component_ids,
    union_edges,
    with_component_ids,
    with_tiles,
)
from tillroll.llm.texts import (
    get_offsets,
    parent_indices,
    iter_chunks,
    unique_column_name,
    with_text_columns,
)
from tillroll.operators.joins import fits_large_broadcast
from tillroll.session import parallelism
from tillroll.workspace import materialize

HASH_SEED = 42
FINGERPRINTS_PER_BLOCK = 2048

# The generator polynomial of the (23, 12) Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS = 23
_CHECK_BITS = 11
# The (bit offset, width) of each fingerprint segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Per maximum Hamming distance, the (equal segments, segments within two bits) cases, at least one of which must hold.
_PIGEONHOLES = {
    2: [((0,), (1,)), ((1,), (2,)), ((2,), (0,))],
    5: [((), (0, 1)), ((), (1, 2)), ((), (2, 0))],
    8: [((), (0,)), ((), (1,)), ((), (2,))],
}
_VOTE_BATCH_SIZE = 65_535
_MEMBER_BATCH_SIZE = 65_536
_KEPT_ID_BYTES = 256


def with_simhash(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add or replace `simhash`, a bigint holding the bits that are set in more than half of the text's shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle's hash is the XXH64 of its space-joined words,
    and repeated shingles count every time. A short text is a single shingle; a null or blank text has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.StringArray) -> dict[str, np.ndarray]:
        fingerprints = [
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return {"simhash": np.frombuffer(b"".join(fingerprints), "<i8")}

    return with_text_columns(docs, {"simhash": "bigint"}, lambda: compute_fingerprints)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster near-duplicates into `(doc_id, fingerprint, component_id, kept)`, with the fingerprint as 16 hex digits.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the smallest id in a connected
    component, and that document is flagged `kept`. Null and blank texts are matched like any other. There is one row
    per non-null `doc_id`; if an id has several texts, the lowest `simhash` is used. Other columns are ignored.
    """
    valid_docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), "text"
    )
    fingerprints = (
        with_simhash(valid_docs, shingle_words)
        .groupBy("doc_id")
        .agg(F.min("simhash").alias("simhash"))
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance).selectExpr(
        "doc_id",
        "lower(lpad(hex(simhash), 16, '0')) AS fingerprint",
        "component_id",
        "doc_id = component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the documents kept by `near_duplicates`, with all columns. For duplicate ids, keep the first row by text.

    If the kept ids are few enough to broadcast, only texts with duplicate ids are shuffled; otherwise all are, once.
    """
    temp_col = unique_column_name(docs)
    id_counts = docs.groupBy("doc_id").count()
    representatives = (
        near_duplicates(docs, shingle_words, max_distance)
        .where("kept")
        .join(id_counts, "doc_id")
    )
    kept_ids = materialize(
        representatives.selectExpr(f"doc_id AS {temp_col}", "count > 1 AS repeated")
    )
    kept_count, has_duplicate_ids = kept_ids.agg(
        F.count("*"), F.max("repeated")
    ).first()
    if fits_large_broadcast(docs.sparkSession, kept_count * _KEPT_ID_BYTES):
        kept_ids = F.broadcast(kept_ids)
    unique_id_docs, duplicate_id_docs = (
        docs.join(kept_ids.where(predicate), F.col("doc_id") == F.col(temp_col), "semi")
        for predicate in ("NOT repeated", "repeated")
    )
    if not has_duplicate_ids:
        return unique_id_docs
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return unique_id_docs.union(
        duplicate_id_docs.withColumn(temp_col, row_number)
        .where(F.col(temp_col) == 1)
        .drop(temp_col)
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    per_block: int = FINGERPRINTS_PER_BLOCK,
) -> DataFrame:
    """Add `component_id` to materialized `(doc_id, simhash)` rows. The search is exact for Hamming distances up to 8.

    Fingerprints are deduplicated, then compared within buckets, with large buckets split into tiles. Each task emits
    only a spanning forest of the verified edges.
    """
    if not 0 <= max_distance <= max(_PIGEONHOLES):
        raise ValueError(f"max_distance must be from 0 to {max(_PIGEONHOLES)}")
    bucketed = _with_bucket_keys(
        fingerprints.groupBy("simhash").agg(F.min("doc_id").alias("id")), max_distance
    )
    bucket_sizes = aggregate_for_skew_join(
        bucketed, "bucket", F.count("*").alias("size")
    ).where("size > 1")
    tiles = (
        with_tiles(
            bucketed.join(
                bucket_sizes.select(
                    "bucket", F.ceil(F.col("size") / per_block).alias("blocks")
                ),
                "bucket",
            )
        )
        .repartition(parallelism(fingerprints.sparkSession), "tile")
        .groupBy("tile")
        .agg(F.collect_list(F.struct("id", "simhash")).alias("members"))
    )
    components = compute_component_ids(
        tiles.mapInArrow(partial(_verify_candidates, max_distance), LINK_SCHEMA)
    )
    return with_component_ids(
        fingerprints.select("doc_id", "simhash"), "simhash", components
    )


def with_codewords(df: DataFrame, word: Column) -> DataFrame:
    """Explode each row into one row per `codeword` (a 12-bit index) that its 23-bit word or a neighbour decodes to.

    The XOR of the word with each codeword depends only on its syndrome, so it comes from a 10,903-row broadcast table.
    """
    bit_masks = [1 << bit for bit in range(_WORD_BITS)]
    error_patterns = {
        _syndrome(sum(bits)): sum(bits)
        for weight in range(4)
        for bits in combinations(bit_masks, weight)
    }
    flip_syndromes = {flip: _syndrome(flip) for flip in (0, *bit_masks)}
    corrections = {
        (base, (flip ^ error_patterns[base ^ delta]) >> _CHECK_BITS)
        for base in error_patterns
        for flip, delta in flip_syndromes.items()
    }
    lookup = df.sparkSession.createDataFrame(
        pa.table(list(np.array(sorted(corrections)).T), ["syndrome", "change"])
    )

    parity_masks = (
        sum(flip for flip in bit_masks if flip_syndromes[flip] >> bit & 1)
        for bit in range(_CHECK_BITS)
    )
    syndrome_expr = " + ".join(
        f"shiftleft(bit_count(word & {mask}) & 1, {bit})"
        for bit, mask in enumerate(parity_masks)
    )
    decoded = df.withColumn("word", word).join(
        F.broadcast(lookup), F.expr(f"{syndrome_expr} = syndrome")
    )
    return decoded.selectExpr(
        *df.columns, f"shiftright(word, {_CHECK_BITS}) ^ change AS codeword"
    )


def _syndrome(word: int) -> int:
    """Return the remainder of the word, as a polynomial over GF(2), divided by the generator polynomial."""
    while word >> _CHECK_BITS:
        word ^= _GENERATOR << word.bit_length() - _GENERATOR.bit_length()
    return word


def _with_bucket_keys(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and `bucket`, which packs a pigeonhole case, equal segments and near codewords."""
    cases = _PIGEONHOLES[min(bound for bound in _PIGEONHOLES if bound >= max_distance)]
    segments = [
        F.expr(f"shiftright(simhash, {offset}) & {2**width - 1}")
        for offset, width in _SEGMENTS
    ]
    case_segments = (
        F.array(*(segments[i] for i in equal + near)) for equal, near in cases
    )
    bucketed = distinct_fingerprints.select(
        "id", "simhash", F.posexplode(F.array(*case_segments)).alias("bucket", "words")
    )
    num_equal, num_near = map(len, cases[0])
    for position in range(num_equal):
        bucketed = bucketed.withColumn(
            "bucket",
            F.expr(f"shiftleft(bigint(bucket), {_WORD_BITS}) | words[{position}]"),
        )
    for position in range(num_equal, num_equal + num_near):
        extended_key = F.expr(
            f"shiftleft(bigint(bucket), {_WORD_BITS - _CHECK_BITS}) | codeword"
        )
        bucketed = (
            with_codewords(bucketed, F.col("words")[position])
            .withColumn("bucket", extended_key)
            .drop("codeword")
        )
    return bucketed.drop("words")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check the Hamming distance of all pairs in each tile, vectorized across tiles: at lag 1, lag 2, and so on."""
    for batch in batches:
        for tiles in iter_chunks(batch["members"], _MEMBER_BATCH_SIZE):
            offsets = get_offsets(tiles)
            members = tiles.flatten()
            ids, nodes = np.unique(members.field("id").to_numpy(), return_inverse=True)
            fingerprints = members.field("simhash").to_numpy().view(np.uint64)
            tile_ends = offsets[1:][parent_indices(offsets)]
            roots = np.arange(len(ids))
            left = np.arange(len(members))
            for lag in range(1, np.diff(offsets).max()):
                left = left[left + lag < tile_ends[left]]
                matches = left[
                    np.bitwise_count(fingerprints[left] ^ fingerprints[left + lag])
                    <= max_distance
                ]
                union_edges(roots, nodes[matches], nodes[matches + lag])
            yield forest_to_edges(ids, roots)
