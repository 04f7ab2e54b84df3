"""Connected components and shortest-path distances on an undirected graph of integer edges `(a, b)`.

Both algorithms iterate until convergence and materialize each iteration to the shared scratch directory.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import broadcast_if_small, lookup_join
from tillroll.workspace import materialize

EDGES_PER_TASK = 100_000
LEVELS_PER_DIVISION = 8


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge in both directions, as `(node, neighbour)`."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in `edges`. The component ID is an arbitrary member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into the
    neighbour with the lowest hash under a new seed. Only a fraction of the nodes remain, so even a long chain takes
    a logarithmic number of iterations. Nodes connected within one Arrow batch all count as neighbours.
    No step collects all edges of a node, so high-degree nodes do not cause skew.
    """
    labels = None
    for seed in count():
        prioritized = edges.selectExpr(
            "a", "b", f"xxhash64(a, {seed})", f"xxhash64(b, {seed})"
        )
        star_edges = materialize(
            prioritized.mapInArrow(
                _contract_batches, "node bigint, root bigint, priority bigint"
            )
        )
        size = star_edges.count()
        parents = star_edges.groupBy("node").agg(
            F.min_by("root", "priority").alias("parent")
        )
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            labels = materialize(
                _replace_with_parent(labels, "component", "node", parents, size)
            )
        merged = _replace_with_parent(
            _replace_with_parent(star_edges, "node", "root", parents, size),
            "root",
            "node",
            parents,
            size,
        )
        edges = materialize(
            merged.where("node != root")
            .selectExpr("least(node, root) AS a", "greatest(node, root) AS b")
            .distinct()
        )
        if edges.isEmpty():
            return labels.select("node", "component")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, hops, source)` for each distinct `node` of `sources` and every node reachable from one.

    Ties go to the lowest source ID.

    A distributed breadth-first search (BFS) costs one iteration per hop. Components with at most `edges_per_task`
    edges are therefore searched locally within tasks, whatever their diameter, and only larger ones use distributed
    BFS. After a few levels the unvisited graph has usually split into small components, so these are recomputed.
    """
    frontier = materialize(sources.selectExpr("node", "0L AS hops", "node AS source"))
    results = [frontier]
    while True:
        reached, edges = _search_small_components(edges, frontier, edges_per_task)
        results.append(reached)
        if edges is None:
            break
        levels = list(
            islice(
                _search_by_level(symmetrize_edges(edges), frontier), LEVELS_PER_DIVISION
            )
        )
        results += levels
        if len(levels) < LEVELS_PER_DIVISION:
            break
        visited = reduce(DataFrame.union, [frontier, *levels[:-1]])
        frontier = levels[-1]
        for endpoint, other in ("a", "b"), ("b", "a"):
            edges = materialize(
                lookup_join(
                    edges,
                    visited.select("node").toDF(endpoint),
                    [endpoint],
                    "anti",
                    spread=[other],
                )
            )
    return reduce(DataFrame.union, results)


def _search_small_components(
    edges: DataFrame, frontier: DataFrame, edges_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the nodes reachable from `frontier` in small components, and the edges of large ones (or None)."""
    components = connected_components(edges).withColumnRenamed("node", "a")
    labelled_edges = materialize(lookup_join(edges, components, ["a"], spread=["b"]))
    large_components = materialize(
        labelled_edges.groupBy("component")
        .count()
        .where(f"count > {edges_per_task}")
        .select("component")
    )
    large_count = large_components.count()

    def join_large_components(rows: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            rows,
            large_components,
            ["component"],
            how,
            spread=["a", "b"],
            lookup_rows=large_count,
        )

    start_nodes = components.join(frontier.withColumnRenamed("node", "a"), "a")
    small_components = (
        join_large_components(
            labelled_edges.unionByName(start_nodes, allowMissingColumns=True), "anti"
        )
        .groupBy("component")
        .agg(
            F.expr("collect_list(array(a, b)) FILTER (WHERE b IS NOT NULL) AS edges"),
            F.expr(
                "collect_list(array(a, hops, source)) FILTER (WHERE b IS NULL) AS starts"
            ),
        )
    )
    reached = small_components.where("size(starts) > 0").mapInArrow(
        _search_batches, "node bigint, hops bigint, source bigint"
    )
    return reached, (
        materialize(join_large_components(labelled_edges, "semi").select("a", "b"))
        if large_count
        else None
    )


def _replace_with_parent(
    rows: DataFrame, column: str, salt_col: str, parents: DataFrame, size: int
) -> DataFrame:
    lookup = parents.withColumnRenamed("node", column)
    joined = lookup_join(
        rows, lookup, [column], "left", spread=[salt_col], lookup_rows=size
    )
    return joined.withColumn(column, F.coalesce("parent", column)).drop("parent")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch of edges, rooting every component at its node with the lowest priority value."""
    for batch in batches:
        a, b, a_priority, b_priority = (column.to_numpy() for column in batch.columns)
        endpoints = np.column_stack(
            [np.concatenate([a_priority, b_priority]), np.concatenate([a, b])]
        )
        ranked, ranks = np.unique(endpoints, axis=0, return_inverse=True)
        left, right = ranks.reshape(2, len(a))
        root = np.arange(len(ranked))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": ranked[:, 1], "root": ranked[root, 1], "priority": ranked[root, 0]}
        )


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run one multi-source BFS over all components of each batch. All start nodes must have the same hop count."""
    for batch in batches:
        endpoints, starts = (
            batch[name].flatten().flatten().to_numpy() for name in ("edges", "starts")
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        neighbours = endpoints[np.argsort(endpoints) ^ 1]
        degrees = np.bincount(endpoints)
        end_offsets = np.cumsum(degrees)

        frontier = np.searchsorted(nodes, starts[0::3])
        distance = starts[1]
        hops = np.full(len(nodes), -1)
        sources = np.full(len(nodes), np.iinfo(np.int64).max)
        sources[frontier] = starts[2::3]
        while len(frontier):
            hops[frontier], counts = distance, degrees[frontier]
            reached = neighbours[
                np.arange(counts.sum())
                + np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
            ]
            unvisited = hops[reached] < 0
            np.minimum.at(
                sources,
                reached[unvisited],
                np.repeat(sources[frontier], counts)[unvisited],
            )
            frontier = np.unique(reached[unvisited])
            distance = distance + 1
        yield pa.record_batch({"node": nodes, "hops": hops, "source": sources}).filter(
            hops > starts[1]
        )


def _search_by_level(
    directed_edges: DataFrame, start: DataFrame
) -> Iterator[DataFrame]:
    """Yield successive BFS frontiers. Any visited neighbour is in the last two levels, so only those are checked."""
    previous = frontier = start
    previous_size = size = start.count()
    while True:
        reached = (
            lookup_join(
                directed_edges,
                frontier,
                ["node"],
                spread=["neighbour"],
                lookup_rows=size,
            )
            .groupBy(F.col("neighbour").alias("node"))
            .agg(F.expr("min(hops) + 1 AS hops"), F.min("source").alias("source"))
        )
        visited = broadcast_if_small(
            previous.union(frontier).select("node"), previous_size + size
        )
        previous = frontier
        frontier = materialize(reached.join(visited, "node", "anti"))
        previous_size, size = size, frontier.count()
        if not size:
            return
        yield frontier
