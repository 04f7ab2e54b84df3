"""Shared helpers for the near-duplicate operators: tiling skewed buckets and computing connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graph import connected_components
from tillroll.workspace import materialize

LINK_SCHEMA = "a bigint, b bigint"
LINKS_PER_TASK = 500_000


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by `key` so that the result can be joined back to `rows` even if one key holds a third of them.

    Spark splits the skewed partitions of a join only if both sides come directly from a shuffle. Wrapping the grouping
    key in a struct stops Spark from reusing the aggregation's partitioning and skipping that shuffle.
    """
    grouped = rows.groupBy(F.struct(key).alias("_group")).agg(*aggregates)
    return grouped.select("_group.*", *grouped.columns[1:])


def with_component_ids(
    rows: DataFrame, dedup_key: str, components: DataFrame
) -> DataFrame:
    """Add `component_id`: the component of the minimum `doc_id` per `dedup_key`, falling back to that id itself."""
    representatives = aggregate_for_skew_join(
        rows, dedup_key, F.min("doc_id").alias("id")
    ).join(components, "id", "left")
    return rows.join(
        representatives.selectExpr(dedup_key, "nvl(component_id, id) AS component_id"),
        dedup_key,
    )


def with_tiles(
    members: DataFrame, linked_predicate: str = "false", linked_blocks: str = "0"
) -> DataFrame:
    """Replicate each `(bucket, id, blocks)` row to the tiles where it is compared with the rest of its bucket.

    A bucket is hash-partitioned into `blocks` blocks, and a `tile` is a pair of them. So any two members share a tile,
    and no tile exceeds two blocks however large the bucket is. A bucket of one or two blocks is a single tile.

    Members matching the SQL `linked_predicate` need not be compared with one another. They go into `linked_blocks`
    additional blocks, which are paired only with the regular blocks.
    """
    hash_expr = "xxhash64(id, bucket)"
    total_blocks = f"(blocks + {linked_blocks})"
    return members.selectExpr(
        "*",
        f"IF({linked_predicate}, blocks + pmod({hash_expr}, {linked_blocks}), pmod({hash_expr}, blocks)) AS own",
        f"explode(sequence(1, IF({linked_predicate}, blocks, greatest({total_blocks} - 1, 1)))) AS step",
    ).selectExpr(
        *members.columns,
        f"IF({linked_predicate}, step - 1, (own + step) % {total_blocks}) AS other",
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
    )


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Add edges to a union-find forest in place. Invariant: `roots` maps every node to the lowest node of its tree."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def forest_to_edges(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, preserving connectivity with fewer edges than nodes."""
    non_root = ids != ids[roots]
    return pa.record_batch({"a": ids[roots][non_root], "b": ids[non_root]})


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one batch per tile. The input must be sorted by `tile`."""
    buffer, current_tile = [], None
    for batch in batches:
        tiles, starts, sizes = np.unique(
            batch["tile"].to_numpy(), return_index=True, return_counts=True
        )
        for tile, start, size in zip(tiles, starts, sizes):
            if buffer and tile != current_tile:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, size))
            current_tile = tile
    if buffer:
        yield pa.concat_batches(buffer)


def compute_component_ids(links: DataFrame) -> DataFrame:
    """Materialize `(id, component_id)` for both endpoints of every edge `(a, b)`.

    `component_id` is the smallest id in the connected component. If the edge count shows that the graph fits in one
    task's memory, it is solved there; otherwise it is contracted iteratively across the cluster.
    """
    links = materialize(links.select("a", "b"))
    if links.count() <= LINKS_PER_TASK:
        return materialize(
            links.coalesce(1).mapInArrow(
                _compute_local_components, "id bigint, component_id bigint"
            )
        )
    components = materialize(connected_components(links))
    labelled = components.join(
        aggregate_for_skew_join(
            components, "component", F.min("node").alias("component_id")
        ),
        "component",
    )
    return materialize(labelled.select(F.col("node").alias("id"), "component_id"))


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.zeros((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    ids, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    union_edges(roots, *node_indices.reshape(endpoints.shape))
    yield pa.record_batch({"id": ids, "component_id": ids[roots]})
