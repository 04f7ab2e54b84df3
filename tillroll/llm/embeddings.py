"""Exact near-duplicate search over embeddings, using tiled comparisons in principal component order.

Rotating onto the principal axes preserves cosine similarity and concentrates energy in the leading dimensions. The dot
product over the remaining dimensions is bounded by the product of their norms, so almost all pairs can be pruned after
a few dimensions. Vectors are partitioned into blocks along the first component, and distant block pairs are skipped.

If the vectors have no dominant direction, every pair of blocks must be compared and the cost is quadratic in the
number of vectors. The work is distributed evenly across fixed-size tiles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillroll.llm.linking import compute_component_ids, union_edges, rebatch_by_tile
from tillroll.llm.texts import get_offsets
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import array_literal
from tillroll.session import parallelism
from tillroll.workspace import materialize

VALUES_PER_BLOCK = 2**19
_PANEL_ROWS = 384
# The pruning margin far exceeds the rotation's rounding error, so only the final cosine similarity decides a link.
_TOLERANCE = 1e-9
_VALID_VECTOR_PREDICATE = "exists(vector, x -> x != 0) AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"


def find_near_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    values_per_block: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Cluster near-duplicate `(vec_id, embedding)` rows and return `(vec_id, n_links, component_id, kept)`.

    Two vectors are linked if their cosine similarity is at least `threshold`. `n_links` counts direct neighbors,
    `component_id` is the smallest ID in the connected component, and `kept` flags the vector with that ID.
    Similarities are computed in double precision. Identical vectors are deduplicated before comparison.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, have no links. Vectors of
    different lengths are never linked. The output has one row per non-null `vec_id`; if an ID has multiple vectors,
    the lexicographically smallest valid one is used. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    input_df = embeddings_df.where("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    )
    vectors_df = materialize(
        input_df.groupBy("vec_id").agg(
            F.expr(f"min(IF({_VALID_VECTOR_PREDICATE}, vector, NULL)) AS vector")
        )
    )
    invalid_df = vectors_df.where("vector IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    valid_df = vectors_df.where("vector IS NOT NULL")
    distinct_df = materialize(
        valid_df.groupBy("vector").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
    )
    (num_dims,) = distinct_df.agg(F.max(F.size("vector"))).first()
    if not num_dims:
        return invalid_df.withColumn("kept", F.lit(True))

    search = _Search.fitted(distinct_df, num_dims, threshold)
    tiles_df = _assign_tiles(
        distinct_df, search, math.ceil(values_per_block / num_dims)
    )
    matches_df = materialize(
        tiles_df.mapInArrow(
            search.compare_tiles, "id bigint, root bigint, links bigint"
        )
    )
    components_df = compute_component_ids(
        matches_df.where("id != root").selectExpr("root AS a", "id AS b")
    )
    vector_links_df = (
        distinct_df.join(
            matches_df.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components_df, "id", "left")
        .selectExpr(
            "vector",
            "copies - 1 + nvl(links, 0) AS n_links",
            "nvl(component_id, id) AS component_id",
        )
    )
    clustered_df = valid_df.join(vector_links_df, "vector").drop("vector")
    return clustered_df.unionByName(invalid_df).withColumn(
        "kept", F.expr("vec_id = component_id")
    )


def _assign_tiles(
    distinct_df: DataFrame, search: "_Search", rows_per_block: int
) -> DataFrame:
    """Split vectors into equal-sized blocks along the first principal component and replicate each to its tiles.

    The result is partitioned by tile and sorted by tile within each partition.
    """

    def project_onto_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _to_normalized_matrix(vectors, len(search.axes)) @ search.axes[:, 0]
        )

    projected_df = materialize(
        distinct_df.withColumn(
            "lead", F.arrow_udf(project_onto_first_axis, "double")("vector")
        )
    )
    ranked_df = (
        OrderedGroups.of(projected_df, [], ["lead", "id"], min_slice=rows_per_block)
        .dense_rank("place")
        .rows
    )
    blocks_df = materialize(
        ranked_df.withColumn("block", F.expr(f"int((place - 1) DIV {rows_per_block})"))
    )
    block_ranges = (
        blocks_df.groupBy("block")
        .agg(F.min("lead"), F.max("lead"))
        .toArrow()
        .sort_by("block")
    )
    _, block_mins, block_maxes = (column.to_numpy() for column in block_ranges.columns)
    # Unit vectors with cosine similarity t are sqrt(2 - 2t) apart, which bounds their distance along any single axis.
    upper_bounds = block_maxes + math.sqrt(2 - 2 * search.threshold + _TOLERANCE)
    first_block = np.searchsorted(upper_bounds, block_mins)
    last_block = np.searchsorted(block_mins, upper_bounds, "right") - 1
    candidate_blocks = F.sequence(
        *(
            F.get(array_literal(bound.tolist(), IntegerType()), "block")
            for bound in (first_block, last_block)
        )
    )
    tile_sql = f"least(block, partner) * {len(block_ranges)}L + greatest(block, partner) AS tile"
    return (
        blocks_df.withColumn("partner", F.explode(candidate_blocks))
        .selectExpr(
            tile_sql,
            "block <= partner AS on_left",
            "block >= partner AS on_right",
            "id",
            "copies",
            "vector",
        )
        .repartition(parallelism(distinct_df.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )


def _to_scaled_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each vector by a power of two to avoid overflow or underflow when squared."""
    matrix = np.zeros((len(vectors), num_dims))
    matrix[np.arange(num_dims) < np.diff(get_offsets(vectors))[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_normalized_matrix(vectors: pa.ListArray, num_dims: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, num_dims)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _Search:
    """Cosine similarity search with staged pruning.

    `axes` holds the principal axes as columns, in descending eigenvalue order. `stops` lists the dimension counts
    after which upper bounds are checked.
    """

    axes: np.ndarray
    stops: list[int]
    threshold: float

    @classmethod
    def fitted(
        cls, distinct_df: DataFrame, num_dims: int, threshold: float
    ) -> "_Search":
        """Fit the axes to the uncentered second moments of the unit vectors. Centering would change similarities."""

        def compute_second_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            moments = np.zeros((num_dims, num_dims))
            for batch in batches:
                unit_vectors = _to_normalized_matrix(batch["vector"], num_dims)
                moments += unit_vectors.T @ unit_vectors
            yield pa.record_batch(
                {"cell": np.flatnonzero(moments), "moment": moments[moments != 0]}
            )

        partial_sums_df = distinct_df.select("vector").mapInArrow(
            compute_second_moments, "cell bigint, moment double"
        )
        flat_indices, sums = (
            partial_sums_df.groupBy("cell").agg(F.sum("moment")).toArrow().columns
        )
        eigenvalues, axes = np.linalg.eigh(
            np.bincount(flat_indices, sums, num_dims * num_dims).reshape(
                num_dims, num_dims
            )
        )
        # Unrelated vectors can be pruned once the leading dimensions' share of energy is a few times 1 - threshold.
        cumulative_energy = np.cumsum(eigenvalues[::-1]) / eigenvalues.sum()
        stops = (
            np.searchsorted(
                cumulative_energy, (1 - threshold) * np.array([4, 6, 12, 24])
            )
            + 1
        )
        return cls(
            axes[:, ::-1].copy(),
            sorted({min(int(stop), num_dims) for stop in stops}),
            threshold,
        )

    def compare_tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """For each tile, yield every linked vector's union-find root and the number of rows it links to there."""
        for tile in rebatch_by_tile(batches):
            ids = tile["id"].to_numpy()
            row_counts = tile["copies"].to_numpy()
            roots = np.arange(len(ids))
            link_counts = np.zeros(len(ids), np.int64)
            for left, right in self._linked_pairs(tile):
                np.add.at(link_counts, left, row_counts[right])
                np.add.at(link_counts, right, row_counts[left])
                union_edges(roots, left, right)
            yield pa.record_batch(
                {"id": ids, "root": ids[roots], "links": link_counts}
            ).filter(link_counts > 0)

    def _linked_pairs(
        self, tile: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        vectors = _to_scaled_matrix(tile["vector"], len(self.axes))
        lengths = np.diff(get_offsets(tile["vector"]))
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        rotated = vectors @ self.axes / np.sqrt(squared_norms)[:, None]
        stages = [
            np.column_stack(
                [rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1)]
            )
            for start, stop in zip([0, *self.stops], self.stops)
        ]
        left_indices, right_indices = (
            np.flatnonzero(tile[side]) for side in ("on_left", "on_right")
        )
        is_diagonal_tile = len(left_indices) + len(right_indices) > len(tile)
        for left_start in range(0, len(left_indices), _PANEL_ROWS):
            for start in range(
                left_start if is_diagonal_tile else 0, len(right_indices), _PANEL_ROWS
            ):
                left, right = self._survivors(
                    stages,
                    left_indices[left_start:][:_PANEL_ROWS],
                    right_indices[start:][:_PANEL_ROWS],
                )
                if len(left):
                    similarities = (
                        vectors[left]
                        @ vectors[right].T
                        / np.sqrt(np.outer(squared_norms[left], squared_norms[right]))
                    )
                    rows, columns = np.nonzero(similarities >= self.threshold)
                    left, right = left[rows], right[columns]
                    is_valid_pair = (lengths[left] == lengths[right]) & (
                        (left < right) | (not is_diagonal_tile)
                    )
                    yield left[is_valid_pair], right[is_valid_pair]

    def _survivors(
        self, stages: list[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Accumulate a panel's dot products stage by stage, pruning rows and columns that cannot reach the threshold.

        Each stage's last column is the norm of the remaining dimensions, so one matrix product gives the upper bound.
        """
        partial_products = None
        for stage in stages:
            upper_bounds = stage[left] @ stage[right].T
            if partial_products is not None:
                upper_bounds += partial_products
            row_mask = upper_bounds.max(axis=1) >= self.threshold - _TOLERANCE
            upper_bounds = upper_bounds[row_mask]
            column_mask = (upper_bounds >= self.threshold - _TOLERANCE).any(axis=0)
            left, right = left[row_mask], right[column_mask]
            if not len(left):
                break
            partial_products = upper_bounds[:, column_mask] - np.outer(
                stage[left, -1], stage[right, -1]
            )
        return left, right
