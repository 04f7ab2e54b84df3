from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    reference_components,
    with_conflicting_columns,
)
from tests.measuring import measured
from tillroll.llm import minhash


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def brute_force_components(texts: list[str | None]) -> dict[int, int]:
    sets = list(map(shingles, texts))
    pairs = combinations(range(len(texts)), 2)
    return reference_components(
        range(len(texts)),
        [(a, b) for a, b in pairs if jaccard(sets[a], sets[b]) >= 0.8],
    )


def test_components_match_brute_force_when_buckets_span_many_tiles(spark, as_if_large):
    base = generate_text(1, 200)
    shared_prefix = generate_text(2, 60)
    words = generate_text(3, 400).split()
    texts = [
        *(perturb_text(base, seed, seed % 8) for seed in range(60)),
        *(
            f"{shared_prefix} {generate_text(100 + seed, 2 + seed % 25)}"
            for seed in range(80)
        ),
        *(" ".join(words[start : start + 150]) for start in range(0, 250, 12)),
        *(generate_text(200 + seed, 50) for seed in range(20)),
    ][::-1]
    actual = minhash.find_near_duplicates(
        documents(spark, enumerate(texts)), shingles_per_block=500
    )
    expected = brute_force_components(texts)
    assert dict(actual.collect()) == expected
    assert 40 < len(set(expected.values())) < 140


def test_handles_edge_cases_and_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    long_text = generate_text(5, 300_000)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    texts = [
        *EDGE_CASE_TEXTS,
        "one two",
        " ".join(words),
        at_threshold,
        below_threshold,
        long_text,
        f"{long_text} and a new ending",
    ]
    rows = [*enumerate(texts), (3, "one"), (9, texts[9]), (None, "one")]
    actual = minhash.find_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "fingerprint", "text_digest")
    ).collect()
    assert sorted(actual) == sorted(brute_force_components(texts).items())
    assert [dict(actual)[doc_id] for doc_id in (2, 8, 10, 11, 13)] == [0, 4, 9, 11, 12]


def test_outlier_does_not_trigger_all_pairs_comparison_in_large_cluster(spark):
    """Fully tiling the buckets shared by the outlier and the cluster would replicate each text to over 100 tiles."""
    base = generate_text(1, 100)
    texts = [
        *(f"{base} copy{i}" for i in range(2000)),
        f"{base} {generate_text(2, 35)}",
    ]
    with measured(spark) as metrics:
        actual = dict(
            minhash.find_near_duplicates(
                documents(spark, enumerate(texts)), shingles_per_block=2000
            ).collect()
        )
    assert actual == dict.fromkeys(range(2000), 0) | {2000: 2000}
    assert metrics.rows_written < 60 * len(texts)


def test_empty_input_returns_no_components(spark):
    assert minhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_signatures_estimate_jaccard_over_full_text(spark):
    base = generate_text(7, 100_000)
    texts = [
        base,
        base.upper(),
        base[: len(base) // 2] + generate_text(8, 50_000),
        perturb_text(base, 0, 2000),
        generate_text(9, 99),
        None,
    ]
    signatures_df = (
        minhash.with_fingerprints(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .select("fingerprint")
    )
    signatures = [row[0] for row in signatures_df.collect()]
    pairs = spark.createDataFrame(
        [(signatures[0], other) for other in [*signatures, None]],
        "one binary, other binary",
    )
    *estimates, null_estimate = (
        row[0]
        for row in pairs.select(minhash.estimate_jaccard("one", "other")).collect()
    )
    assert estimates == pytest.approx(
        [jaccard(shingles(base), shingles(text)) for text in texts], abs=0.12
    )
    assert estimates[:2] == [1, 1] and null_estimate is None
