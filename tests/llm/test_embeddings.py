import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import frame, reference_components, with_conflicting_columns
from tillroll.llm.embeddings import find_near_duplicates

FIELDS = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}


def brute_force_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (i, int(adjacency[i].sum()), component, component == i)
        for i, component in components.items()
    ]


@pytest.mark.parametrize("decay, values_per_block", [(1.0, 32 * 900), (0.8, 32 * 100)])
def test_duplicates_match_brute_force_across_blocks_and_panels(
    spark, as_if_large, decay, values_per_block
):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(500, 32))
    noisy = centroids[rng.integers(0, 500, 1100)] + rng.normal(
        size=(1100, 32)
    ) * rng.uniform(0.1, 0.5, (1100, 1))
    cluster = centroids[0] + rng.normal(size=(450, 32)) * 0.3
    vectors = rng.permutation(
        np.vstack([noisy, cluster, np.tile(centroids[1], (200, 1))])
    ) * decay ** np.arange(32)
    actual = find_near_duplicates(
        frame(spark, enumerate(vectors.tolist()), FIELDS),
        values_per_block=values_per_block,
    )
    assert sorted(actual.collect()) == brute_force_duplicates(vectors)


def test_invalid_vectors_have_no_matches_and_similarity_is_scale_invariant(spark):
    nan, inf = float("nan"), float("inf")
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, nan],
        [inf, 1.0],
        [1.0, 1.0, 0.0],
    ]
    rows = [
        *enumerate(invalid),
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (11, [1e-300, 1e-300]),
        (12, [1e300, 1e300]),
    ]
    rows += [(13, [-1.0, -1.0]), (None, [1.0, 1.0])]
    actual = find_near_duplicates(
        with_conflicting_columns(frame(spark, rows, FIELDS), "vector")
    )
    duplicates = [(10, 2, 10, True), (11, 2, 10, False), (12, 2, 10, False)]
    assert sorted(actual.collect()) == [
        *((i, 0, i, True) for i in range(len(invalid))),
        *duplicates,
        (13, 0, 13, True),
    ]


def test_handles_input_without_valid_vectors(spark):
    assert find_near_duplicates(frame(spark, [], FIELDS)).collect() == []
    assert find_near_duplicates(frame(spark, [(1, None)], FIELDS)).collect() == [
        (1, 0, 1, True)
    ]
