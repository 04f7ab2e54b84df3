"""MinHash fingerprints and near-duplicate clustering, with LSH band candidates verified by exact Jaccard similarity.

A text is represented by its set of shingles: five consecutive lower-cased words. A shorter text has a single shingle of
all its words, so null, empty and blank texts are duplicates of one another.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import texts as text_arrays
from tillroll.llm.linking import (
    LINK_SCHEMA,
    forest_to_edges,
    aggregate_for_skew_join,
    compute_component_ids,
    rebatch_by_tile,
    with_component_ids,
    with_tiles,
)
from tillroll.llm.texts import (
    CHUNK_BYTES,
    lengths_to_offsets,
    parent_indices,
    splitmix64_finalize,
    sanitize_text,
    with_text_columns,
)
from tillroll.operators.joins import fits_large_broadcast
from tillroll.session import parallelism
from tillroll.workspace import materialize

SHINGLES_PER_BLOCK = 500_000
# Texts that need no pairwise comparison can use blocks smaller by this factor at no cost, which improves parallelism.
_FINER = 32
_CACHED_SHINGLES = 32_768
_TILE_ASSIGNMENT_BYTES = 256


@dataclass(frozen=True)
class MinHash:
    """A MinHash LSH scheme. With the defaults, two texts with similarity 0.8 share no band with probability 1/20,000."""

    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    seed: int = 1

    def shingles(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of all shingles, including duplicates, and each text's offsets into them."""
        words, word_indices, offsets = text_arrays.split_words(texts)
        width = self.shingle_words
        # Zero-pad each text so that a short one still fills a shingle.
        padded = np.zeros(len(word_indices) + width * len(texts), np.uint64)
        positions = np.arange(len(word_indices)) + width * parent_indices(offsets)
        padded[positions] = text_arrays.hash_strings(pc.utf8_lower(words))[word_indices]
        window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for i in range(width):
            window_hashes = (
                splitmix64_finalize(window_hashes) + padded[i : i + len(window_hashes)]
            )
        counts = np.maximum(np.diff(offsets) - width + 1, 1)
        shingle_offsets = lengths_to_offsets(counts)
        shifts = offsets[:-1] + width * np.arange(len(texts)) - shingle_offsets[:-1]
        return (
            window_hashes[np.arange(shingle_offsets[-1]) + np.repeat(shifts, counts)],
            shingle_offsets,
        )

    def sign(self, texts: pa.StringArray) -> dict[str, pa.Array | np.ndarray]:
        """Compute each text's signature: its minimum under every multiply-shift permutation `(a * x + b) mod 2**64`."""
        shingles, offsets = self.shingles(texts)
        keys = shingles >> 32
        num_perm = self.bands * self.band_rows
        factors, addends = splitmix64_finalize(
            np.arange(1, 2 * num_perm + 1, dtype=np.uint64) + (self.seed << 32)
        ).reshape(2, num_perm)
        minima = np.full((num_perm, len(texts)), np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _CACHED_SHINGLES):
            chunk = keys[start : start + _CACHED_SHINGLES]
            first, last = (
                np.searchsorted(offsets, [start, start + len(chunk) - 1], "right") - 1
            )
            text_starts = np.maximum(offsets[first : last + 1] - start, 0)
            permuted = np.empty_like(chunk)
            for running_min, factor, addend in zip(
                minima[:, first : last + 1], factors | 1, addends
            ):
                np.add(np.multiply(chunk, factor, out=permuted), addend, out=permuted)
                np.minimum(
                    running_min,
                    np.minimum.reduceat(permuted, text_starts),
                    out=running_min,
                )
        # The hash is the upper 32 bits. Keep its lower half, which distinguishes minima; its upper half is mostly zeros.
        signatures = (minima.T >> 32).astype(">u2", order="C")
        fingerprints = text_arrays.to_binary_array(
            signatures, num_perm * np.arange(len(texts) + 1)
        )
        return {"fingerprint": fingerprints, "n_shingles": np.diff(offsets)}


def with_fingerprints(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Add `fingerprint` (two bytes per permutation), `n_shingles` and `text_digest` to every row, with no shuffle.

    Equal texts get equal values. Duplicate rows are kept, and existing columns with these three names are replaced.
    """
    fingerprinted = with_text_columns(
        docs, {"fingerprint": "binary", "n_shingles": "bigint"}, lambda: scheme.sign
    )
    return fingerprinted.withColumn("text_digest", _text_digest())


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching minima in two fingerprints; null if either is null."""

    def compute_match_fraction(first: pa.Array, second: pa.Array) -> pa.Array:
        both_valid = pc.and_(first.is_valid(), second.is_valid())
        null_mask = ~both_valid.to_numpy(zero_copy_only=False)
        fractions = np.zeros(len(first))
        if both_valid.true_count:
            sig_a, sig_b = (
                text_arrays.get_bytes_and_offsets(side.filter(both_valid))[0].view(
                    np.uint16
                )
                for side in (first, second)
            )
            fractions[~null_mask] = (
                (sig_a == sig_b).reshape(both_valid.true_count, -1).mean(axis=1)
            )
        return pa.array(fractions, mask=null_mask)

    return F.arrow_udf(compute_match_fraction, "double")(left, right)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    scheme: MinHash = MinHash(),
    *,
    fingerprints: DataFrame | None = None,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return `(doc_id, component_id)`, clustering texts connected by a Jaccard similarity of at least `threshold`.

    Exact duplicates are collapsed first. Each remaining text is then verified against the lowest-id text it shares a
    band with, which resolves a near-duplicate group of any size in linear time. In a bucket that still spans several
    components, texts outside the largest are compared with all others, tile by tile. So no pair that shares a band is
    missed, and candidate pairs are never materialized.

    There is one row per non-null `doc_id`, and `component_id` is the smallest id in its component. If an id has several
    texts, the one with the lowest digest is used. Other columns are ignored. `fingerprints` accepts precomputed output
    of `with_fingerprints` for these documents.
    """
    docs = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), "text"
    )
    fingerprinted = (
        with_fingerprints(docs, scheme) if fingerprints is None else fingerprints
    ).where("doc_id IS NOT NULL")
    signature_cols = "text_digest", "fingerprint", "n_shingles"
    signatures = materialize(
        fingerprinted.groupBy("doc_id")
        .agg(F.min(F.struct(*signature_cols)).alias("own"))
        .select("doc_id", "own.*")
    )
    members = _find_candidate_buckets(
        signatures.groupBy(*signature_cols).agg(F.min("doc_id").alias("id")), scheme
    )
    verify = partial(_verify_candidates, docs, scheme, threshold)

    components = compute_component_ids(
        verify(_assign_tiles_by_leader(members, shingles_per_block))
    )
    components = compute_component_ids(
        verify(_tile_unresolved_buckets(members, components, shingles_per_block)).union(
            components
        )
    )
    return with_component_ids(signatures, "text_digest", components).select(
        "doc_id", "component_id"
    )


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(sanitize_text(), 256), 1, 32))


def _find_candidate_buckets(distinct_texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return `(bucket, id, n_shingles, leader)` for LSH buckets with several texts; `leader` is the bucket's lowest id."""
    band_bytes = 2 * scheme.band_rows
    band_hashes = [
        F.xxhash64(F.lit(i), F.substring("fingerprint", i * band_bytes + 1, band_bytes))
        for i in range(scheme.bands)
    ]
    banded = distinct_texts.select(
        "id", "n_shingles", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    id_ranges = aggregate_for_skew_join(
        banded, "bucket", F.min("id").alias("leader"), F.max("id").alias("last")
    )
    return materialize(
        banded.join(id_ranges.where("leader < last").drop("last"), "bucket")
    )


def _assign_tiles_by_leader(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Assign each text to a tile with its lowest `leader`. Large groups are salted, with the leader in every tile."""
    candidates = (
        members.where("id > leader")
        .groupBy("id", "n_shingles")
        .agg(F.min("leader").alias("leader"))
    )
    num_blocks = F.ceil(F.sum("n_shingles") * _FINER / shingles_per_block).alias(
        "blocks"
    )
    placements = candidates.join(
        aggregate_for_skew_join(candidates, "leader", num_blocks), "leader"
    ).selectExpr(
        "xxhash64(leader, pmod(xxhash64(id), blocks)) AS tile",
        "explode(array(id, leader)) AS id",
    )
    return placements.distinct().withColumn("known_class", F.col("id"))


def _tile_unresolved_buckets(
    members: DataFrame, components: DataFrame, shingles_per_block: int
) -> DataFrame:
    """Tile the buckets that still span several components, deduplicating buckets with identical members."""
    labelled = members.join(components, "id", "left").withColumn(
        "known_class", F.nvl("component_id", "id")
    )
    bucket_stats = (
        labelled.groupBy("bucket", "known_class")
        .agg(
            F.sum("n_shingles").alias("weight"),
            F.expr("bit_xor(xxhash64(id)) AS roster"),
        )
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(weight, known_class)) AS largest"),
            F.expr("sum(weight) - max(weight) AS rest"),
            F.expr("bit_xor(roster) AS roster"),
        )
    )
    unresolved = (
        bucket_stats.where("rest > 0")
        .groupBy("roster", "largest", "rest")
        .agg(F.min("bucket").alias("bucket"))
    )
    candidates = labelled.join(unresolved, "bucket").withColumn(
        "blocks", F.ceil(F.col("rest") / shingles_per_block)
    )
    linked_block_size = (
        f"least(greatest(rest, {shingles_per_block / _FINER}D), {shingles_per_block})"
    )
    return with_tiles(
        candidates,
        "known_class = largest.known_class",
        f"ceil(largest.weight / {linked_block_size})",
    )


def _verify_candidates(
    docs: DataFrame, scheme: MinHash, threshold: float, placements: DataFrame
) -> DataFrame:
    """Shuffle texts to their tiles and return edges between the known components that contain similar texts."""
    placements = materialize(
        placements.select("tile", F.col("id").alias("doc_id"), "known_class")
    )
    if fits_large_broadcast(
        docs.sparkSession, placements.count() * _TILE_ASSIGNMENT_BYTES
    ):
        placements = F.broadcast(placements)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in rebatch_by_tile(batches):
            chunks = [
                scheme.shingles(texts)
                for texts in text_arrays.iter_chunks(tile["text"], CHUNK_BYTES)
            ]
            offsets = lengths_to_offsets(
                np.concatenate([np.diff(offsets) for _, offsets in chunks])
            )
            shingles = np.concatenate([shingles for shingles, _ in chunks])
            component_ids = tile["known_class"].to_numpy()
            edges = forest_to_edges(
                component_ids,
                _cluster_by_jaccard(shingles, offsets, component_ids, threshold),
            )
            if edges.num_rows:
                yield edges

    tiled_docs = docs.join(placements, "doc_id").repartition(
        parallelism(docs.sparkSession), "tile"
    )
    row_number = F.row_number().over(
        Window.partitionBy("tile", "doc_id").orderBy(_text_digest())
    )
    tiles = (
        tiled_docs.withColumn("version", row_number)
        .where("version = 1")
        .sortWithinPartitions("tile")
    )
    return tiles.select(
        "tile", "known_class", sanitize_text().alias("text")
    ).mapInArrow(find_edges, LINK_SCHEMA)


def _cluster_by_jaccard(
    shingles: np.ndarray,
    offsets: np.ndarray,
    component_ids: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Cluster a tile's texts by exact Jaccard similarity and known components, and return each text's root index."""
    num_texts = len(component_ids)
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    packed_pairs = np.sort(
        parent_indices(offsets).astype(np.int64) * len(unique_shingles) + shingle_ids
    )
    text_ids, shingle_ids = np.divmod(
        packed_pairs[np.diff(packed_pairs, prepend=-1) > 0], len(unique_shingles)
    )
    set_sizes = np.bincount(text_ids, minlength=num_texts)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    text_ids = text_ids[is_shared]
    shingle_ids = shingle_ids[is_shared]
    # Prune texts with too few shared shingles to reach the threshold, such as those that share only boilerplate.
    unvisited = np.bincount(text_ids, minlength=num_texts) / set_sizes >= threshold
    shingle_sets = np.split(
        shingle_ids, np.searchsorted(text_ids, np.arange(1, num_texts))
    )

    roots = np.arange(num_texts)
    shingle_mask = np.zeros(len(unique_shingles), bool)
    for root in np.flatnonzero(unvisited):
        stack = [root] if unvisited[root] else []
        unvisited[root] = False
        while stack and unvisited.any():
            current = stack.pop()
            remaining = unvisited[text_ids]
            text_ids = text_ids[remaining]
            shingle_ids = shingle_ids[remaining]
            shingle_mask[shingle_sets[current]] = True
            intersections = np.bincount(
                text_ids[shingle_mask[shingle_ids]], minlength=num_texts
            )
            shingle_mask[shingle_sets[current]] = False
            is_similar = (
                intersections / (set_sizes + set_sizes[current] - intersections)
                >= threshold
            )
            neighbours = np.flatnonzero(
                unvisited & (is_similar | (component_ids == component_ids[current]))
            )
            roots[neighbours], unvisited[neighbours] = root, False
            stack.extend(neighbours)
    return roots
