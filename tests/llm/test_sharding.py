from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.measuring import measured
from tillroll.llm import sharding


def test_lookup_table_is_balanced_and_shard_removal_remaps_few_slots():
    before = sharding.build_lookup_table(range(64))
    assert set(Counter(before).values()) == {1024, 1025}
    assert before == sharding.build_lookup_table([*reversed(range(64)), 5])
    after = sharding.build_lookup_table(set(range(64)) - {17})
    assert (
        sum(old != new for old, new in zip(before, after) if old != 17)
        < 0.01 * sharding.SLOTS
    )


@pytest.mark.parametrize(
    "shards, slots", [(range(4), 1000), (range(4), 2**31 - 1), ([], 7), (range(8), 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, slots)


def test_assigns_shards_evenly_from_lookup_table_without_shuffle(spark, as_if_large):
    with measured(spark) as metrics:
        rows = sharding.assign_shards(
            spark.range(20_000), range(10), key="id"
        ).collect()
    lookup = sharding.build_lookup_table(range(10))
    assert (
        metrics.rows_shuffled == 0
        and len(rows) == 20_000
        and all(row.shard == lookup[row.slot] for row in rows)
    )
    assert all(
        1800 < count < 2200 for count in Counter(row.shard for row in rows).values()
    )


def test_write_shards_round_trips_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "a"),
        (None, "b"),
        (99, generate_text(1, 200_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard", "slot", "pos", "col"
    )
    actual = sharding.write_shards(docs, str(tmp_path / "odd"), range(4)).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(dict(rows))
    assert {path.name for path in tmp_path.glob("odd/shard=*")} == {
        f"shard={row.shard}" for row in actual
    }
    assert (
        sharding.write_shards(
            docs.limit(0), str(tmp_path / "empty"), range(4)
        ).collect()
        == []
    )
