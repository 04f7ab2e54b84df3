from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, frame, with_conflicting_columns
from tests.measuring import measured
from tillroll.llm import mixing, queries
from tillroll.session import settings


def make_sized_doc(doc_id: int | None, num_words: int, source: str | None) -> tuple:
    return doc_id, "w w \n" * num_words, None, source


def reference_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: 3 * sizes[source] if source in capped else scale * weights[source]
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 3 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_plan_meets_capped_source_targets_and_is_deterministic(spark, as_if_large):
    counts = {"Z": 2000, "a": 2, "b": 130, "c": 300, "é": 400, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        spark,
        [make_sized_doc(i, 1 + i * i % 41, source) for i, source in enumerate(sources)],
    )
    plan = sorted(queries.mix_plan(docs).collect())
    assert plan == sorted(queries.mix_plan(docs.repartition(5)).collect())
    assert [(row.doc_id, row.size) for row in plan] == [
        (i, 1 + i * i % 41) for i in range(len(sources))
    ]

    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in counts
    }
    targets = reference_targets(sizes, dict(zip(counts, (1, 2, 3, 1, 2, 3))))
    assert sum(targets[source] == 3 * sizes[source] for source in counts) == 3
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.taken == row.copies * row.size
            and abs(row.copies - row.target / row.source_size) < 1
        )
    for source in counts:
        assert (
            abs(
                sum(row.taken for row in plan if row.source == source) - targets[source]
            )
            <= 41 / 2
        )


def test_sampling_is_unbiased_by_document_size_with_small_fan_in(spark):
    docs = documents(
        spark, [make_sized_doc(i, (1, 10, 100)[i % 3], "only") for i in range(9000)]
    )
    weights = frame(
        spark, [("only", 1.0)], {"source": pa.string(), "weight": pa.float64()}
    )
    plan = mixing.plan_mix(
        mixing.compute_document_sizes(docs), weights, budget=1.3, fan_in=8
    ).collect()
    for size in 1, 10, 100:
        assert np.mean(
            [row.copies for row in plan if row.size == size]
        ) == pytest.approx(1.3, abs=0.03)
    assert abs(sum(row.taken for row in plan) - 1.3 * 333_000) <= 50


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [
        (1, None, None, "a"),
        make_sized_doc(2, 0, "empty"),
        *[make_sized_doc(3, 5, "a")] * 2,
        make_sized_doc(None, 10, None),
        make_sized_doc(4, 200_000, "unweighted"),
        make_sized_doc(5, 7, "negative"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "size", "copies")
    weight_rows = [
        ("a", 1.0),
        (None, 1.0),
        ("empty", 1.0),
        ("negative", -1.0),
        ("absent", 9.0),
        ("unweighted", None),
    ]
    weights = frame(spark, weight_rows, {"source": pa.string(), "weight": pa.float64()})
    plan = mixing.plan_mix(mixing.compute_document_sizes(docs), weights)
    assert dict(plan.select("doc_id", "taken").collect()) == {
        1: 0,
        2: 0,
        3: 30,
        None: 30,
        4: 0,
        5: 0,
    }
    mixed = mixing.apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == {3: 6, None: 3}


def test_documents_are_shuffled_only_if_plan_cannot_be_broadcast(spark):
    docs = documents(
        spark,
        [make_sized_doc(i, 1 + i % 7, ("a", "b", None)[i % 3]) for i in range(90)],
    )
    plan = queries.mix_plan(docs)
    expected_counts = +Counter(dict(plan.select("doc_id", "copies").collect()))
    # The first threshold is too low for Spark to broadcast automatically; the second disables broadcasting.
    for threshold, expect_shuffle in ("1", False), ("-1", True):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            mixed = mixing.apply_mix(docs, plan)
            with measured(spark) as metrics:
                assert Counter(row.doc_id for row in mixed.collect()) == expected_counts
        assert bool(metrics.rows_shuffled) == expect_shuffle


def test_empty_input_returns_empty_plan(spark):
    assert queries.mix_plan(documents(spark, [])).collect() == []
