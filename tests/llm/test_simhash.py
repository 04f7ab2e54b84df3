import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    perturb_text,
    reference_components,
    with_conflicting_columns,
)
from tests.measuring import measured
from tillroll.llm import linking, simhash
from tillroll.session import settings


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(hashes: list[int], distance: int) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(range(len(hashes)), 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= distance
    ]
    return reference_components(range(len(hashes)), edges)


def test_words_within_hamming_distance_two_share_a_codeword(spark):
    flip_masks = [
        0,
        *(
            first ^ second
            for first, second in combinations([0, *(1 << bit for bit in range(23))], 2)
        ),
    ]
    words = np.random.default_rng(0).integers(0, 2**23, (100, 1)) ^ flip_masks
    decoded_df = simhash.with_codewords(
        spark.createDataFrame(pa.table({"value": np.unique(words)})), F.col("value")
    )
    codewords = dict(
        decoded_df.groupBy("value").agg(F.collect_list("codeword")).collect()
    )
    assert {len(candidates) for candidates in codewords.values()} == {1, 6} and max(
        map(max, codewords.values())
    ) < 4096
    assert all(
        set(codewords[row[0]]) & set(codewords[other]) for row in words for other in row
    )


def test_fingerprints_and_components_match_brute_force_on_edge_cases(spark):
    base_text = generate_text(1, 600)
    texts = [*EDGE_CASE_TEXTS, "one two", "a b c d", generate_text(2, 70_000)]
    texts += [perturb_text(base_text, seed, seed % 3) for seed in range(40)]
    rows = [*enumerate(texts), (3, "one"), (None, "one")]
    result_df = simhash.near_duplicates(
        with_conflicting_columns(documents(spark, rows), "simhash", "kept")
    )
    hashes = list(map(plain_fingerprint, texts))
    components = brute_force_components(hashes, 2)
    assert sorted(result_df.collect()) == [
        (i, f"{hashes[i]:016x}", root, root == i) for i, root in components.items()
    ]
    assert len(set(components.values())) < len(set(hashes))


@pytest.mark.parametrize("distance, links_per_task", [(2, 0), (5, 10**6), (8, 10**6)])
def test_clusters_match_brute_force_for_random_bit_flips(
    spark, as_if_large, monkeypatch, distance, links_per_task
):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", links_per_task)
    rng, hashes = random.Random(distance), []

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(150):
        hashes += [
            value := rng.getrandbits(64),
            flip_bits(value, distance),
            flip_bits(value, distance + 1),
        ]
    hashes += [flip_bits(hashes[0], rng.randint(0, distance + 2)) for _ in range(300)]
    table = pa.table(
        {
            "doc_id": range(len(hashes)),
            "simhash": np.array(hashes, np.uint64).view(np.int64),
        }
    )
    result_df = simhash.cluster_fingerprints(
        spark.createDataFrame(table), distance, per_block=16
    )
    assert dict(
        result_df.select("doc_id", "component_id").collect()
    ) == brute_force_components(hashes, distance)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, broadcast_limit
):
    rows = [
        (2, "a b c"),
        (1, "A B C"),
        (1, "A B C"),
        (3, None),
        (4, ""),
        (5, "d e f"),
        (None, "g h i"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "repeated", "kept")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        deduped_df = simhash.drop_near_duplicates(docs)
        assert deduped_df.columns == docs.columns
        assert sorted(deduped_df.select("doc_id", "_held").collect()) == [
            (1, "clash"),
            (3, "clash"),
            (5, "clash"),
        ]


def test_deduplication_does_not_shuffle_text(spark):
    docs = documents(spark, [(i, generate_text(i // 2, 20)) for i in range(200)])
    # The threshold is too low for Spark to choose a broadcast join automatically.
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        deduped_df = simhash.drop_near_duplicates(docs)
        with measured(spark) as metrics:
            assert sorted(row.doc_id for row in deduped_df.collect()) == list(
                range(0, 200, 2)
            )
    assert metrics.rows_shuffled == 0


def test_handles_empty_input_and_rejects_out_of_range_distance(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        simhash.cluster_fingerprints(spark.range(0), 9)
