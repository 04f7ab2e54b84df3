"""Check co-occurrences, connected components and shortest paths against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from tests.rows import frame, key, collect_sorted_tuples
from tillroll.operators import graph
from tillroll.operators.coincidence import find_repeated_cooccurrences
from tillroll.operators.graph import connected_components, find_nearest_sources
from tillroll.session import settings

EVENT_SCHEMA = "transaction_id string, user_id bigint, thing bigint, micros bigint"


def scattered(draw: random.Random) -> list[tuple]:
    return [
        (
            draw.choice([0, draw.randrange(150)]),
            draw.randrange(3),
            draw.randrange(-40, 40),
        )
        for _ in range(500)
    ]


def a_ring_among_passers_by(draw: random.Random) -> list[tuple]:
    ring_events = [
        (user, item, draw.randrange(14))
        for user in range(30)
        for item in draw.sample(range(8), 7)
    ]
    return ring_events + [
        (draw.randrange(30, 200), draw.randrange(8), draw.randrange(-15, 30))
        for _ in range(200)
    ]


@pytest.mark.parametrize(
    "make, crowd_size",
    [(scattered, 3), (scattered, 1000), (a_ring_among_passers_by, 0)],
)
def test_cooccurrences_match_brute_force(spark, as_if_large, make, crowd_size):
    events = make(random.Random(crowd_size))
    matches = defaultdict(list)
    for (user_a, item_a, time_a), (user_b, item_b, time_b) in combinations(
        sorted(events), 2
    ):
        if user_a != user_b and item_a == item_b and abs(time_a - time_b) <= 10:
            matches[user_a, user_b] += [time_a, time_b]
    expected = sorted(
        (*pair, len(ts) // 2, min(ts), max(ts))
        for pair, ts in matches.items()
        if len(ts) >= 4
    )

    events_df = frame(
        spark, EVENT_SCHEMA, [(key(i), *event) for i, event in enumerate(events)]
    )
    assert (
        collect_sorted_tuples(
            find_repeated_cooccurrences(events_df, ["thing"], 10, crowd_size)
        )
        == expected
    )


def test_hot_key_with_one_time_buyers_avoids_pair_explosion(spark):
    """Pairing all buyers on this hot key would produce 20 billion rows. Two of them also co-occur on another key."""
    hot_key_df = spark.range(200_000).selectExpr("string(id)", "id", "1L", "id % 7")
    events_df = frame(spark, EVENT_SCHEMA, [("a", 5, 2, 900), ("b", 6, 2, 905)]).union(
        hot_key_df
    )
    assert collect_sorted_tuples(
        find_repeated_cooccurrences(events_df, ["thing"], 10)
    ) == [(5, 6, 2, 5, 905)]


def test_high_volume_user_avoids_row_level_pairing(spark):
    """Each of 500 one-time buyers matches a different subset of the high-volume user's 400,000 rows."""
    high_volume_df = spark.range(400_000).selectExpr("string(id)", "0L", "1L", "id")
    one_time_df = frame(
        spark,
        EVENT_SCHEMA,
        [(key(user), user, 1, 500_000 + user) for user in range(1, 501)],
    )
    actual = collect_sorted_tuples(
        find_repeated_cooccurrences(
            one_time_df.union(high_volume_df), ["thing"], 400_000
        )
    )
    assert actual == [
        (0, user, 300_000 - user, 100_000 + user, 500_000 + user)
        for user in range(1, 501)
    ]


def test_connected_components_of_chain_and_star_across_arrow_batches(
    spark, as_if_large
):
    groups = [list(range(300)), list(range(1000, 1200)), [-5, -4]]
    edges = [
        *pairwise(groups[0]),
        *((1100, node) for node in groups[1] if node != 1100),
        (-5, -4),
    ]
    random.Random(0).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        node_components = collect_sorted_tuples(
            connected_components(frame(spark, "a bigint, b bigint", edges))
        )
    members = defaultdict(list)
    for node, component in node_components:
        members[component].append(node)
    assert sorted(members.values()) == sorted(groups)


@pytest.mark.parametrize(
    "edges_per_task", [2, 1000], ids=["level by level", "inside tasks"]
)
def test_nearest_source_breaks_ties_by_lowest_id(spark, edges_per_task):
    edges = frame(
        spark,
        "a bigint, b bigint",
        [(9, 1), (1, 2), (2, 3), (3, 8), (2, 4), (1, 3), (20, 21), (30, 31)],
    )
    sources = frame(spark, "node bigint", [(9,), (8,), (21,), (77,)])
    assert collect_sorted_tuples(
        find_nearest_sources(edges, sources, edges_per_task)
    ) == [
        (1, 1, 9),
        (2, 2, 8),
        (3, 1, 8),
        (4, 3, 8),
        (8, 0, 8),
        (9, 0, 9),
        (20, 1, 21),
        (21, 0, 21),
        (77, 0, 77),
    ]


def test_long_chain_is_fully_traversed(spark):
    actual = find_nearest_sources(
        spark.range(5000).selectExpr("id AS a", "id + 1 AS b"),
        spark.range(1).toDF("node"),
    )
    assert collect_sorted_tuples(actual) == [(node, node, 0) for node in range(5001)]


def test_long_chains_in_large_component_finish_with_task_local_traversal(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(graph, "LEVELS_PER_DIVISION", 2)
    rng = random.Random(3)
    core_edges = {tuple(sorted(rng.sample(range(200), 2))) for _ in range(700)}
    edges = [
        *core_edges,
        *pairwise([0, *range(1000, 1300), 1]),
        *pairwise([2, *range(2000, 2100)]),
    ]
    sources = [(150,), (7,)]

    expected = {source: (0, source) for (source,) in sources}
    for _ in edges:
        for node, neighbour in edges + [edge[::-1] for edge in edges]:
            if node in expected:
                candidate = expected[node][0] + 1, expected[node][1]
                expected[neighbour] = min(expected.get(neighbour, candidate), candidate)

    actual = find_nearest_sources(
        frame(spark, "a bigint, b bigint", edges),
        frame(spark, "node bigint", sources),
        450,
    )
    assert collect_sorted_tuples(actual) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )
