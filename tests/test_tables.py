"""Tests for commits, the payment table, and catalog, database and CSV storage."""

import uuid
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    delivery,
    frame,
    key,
    payments,
    explain_plan,
    collect_sorted_tuples,
)
from tillroll.functions.packed_keys import packed, unpack_keys
from tillroll.operators.keys import find_new_rows
from tillroll.plans.ingest.deliveries import QUARANTINE, salvage
from tillroll.session import settings
from tillroll.sources import catalog, csv_files, inputs, layout, store
from tillroll.sources.payment_table import KEYS, PAYMENTS, PaymentTable
from tillroll.sources.store import DELETED, ConcurrentCommitError, Dataset, Store
from tillroll.workspace import materialize, scratch_scope

NUMBERS = Dataset("numbers", "id bigint")
PRICES = Dataset("prices", "id bigint, price bigint", key=("id",))


@pytest.fixture
def table(spark, tmp_path) -> PaymentTable:
    return PaymentTable(spark, str(tmp_path / "table"))


def test_uncommitted_writes_are_not_visible_to_other_readers(spark, tmp_path):
    number_store = Store(spark, str(tmp_path))
    with number_store.commit("fill") as commit:
        commit.append(NUMBERS, spark.range(3))
        assert (commit.read(NUMBERS).count(), number_store.read(NUMBERS).count()) == (
            3,
            0,
        )
    assert number_store.read(NUMBERS).count() == 3


def test_conflicting_commit_fails_and_leaves_store_unchanged(spark, tmp_path):
    number_store = Store(spark, str(tmp_path))
    with pytest.raises(ConcurrentCommitError), number_store.commit(
        "slow"
    ) as slow_commit:
        slow_commit.append(NUMBERS, spark.range(5))
        with Store(spark, str(tmp_path)).commit("fast") as fast_commit:
            fast_commit.append(NUMBERS, spark.range(1))
    assert collect_sorted_tuples(number_store.read(NUMBERS)) == [(0,)]
    assert number_store.history() == [{"commit": 1, "action": "fast"}]


def test_layer_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_LAYERS", 3)
    price_store = Store(spark, str(tmp_path))
    changes = [
        [(1, 10, False), (2, 20, False), (None, 5, False)],
        [(2, None, True)],
        [(1, 11, False)],
        [(None, 6, False)],
    ]
    for rows in changes:
        with price_store.commit("change") as commit:
            commit.upsert(
                PRICES, frame(spark, f"{PRICES.schema}, {DELETED} boolean", rows)
            )
    assert collect_sorted_tuples(price_store.read(PRICES)) == [(None, 6), (1, 11)]
    assert (
        len(price_store.layers(PRICES)) == 1
        and len(price_store.superseded(PRICES)) == 4
    )


def test_layer_compaction_skips_large_layer_and_preserves_tombstones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_LAYERS", 2)
    price_store = Store(spark, str(tmp_path))
    with price_store.commit("fill") as commit:
        commit.upsert(
            PRICES, spark.range(50_000).selectExpr("id", "xxhash64(id) AS price")
        )
    (large_layer,) = price_store.layers(PRICES)
    for change in (1, None, True), (2, 20, False), (0, 5, False):
        with price_store.commit("change") as commit:
            commit.upsert(
                PRICES, frame(spark, f"{PRICES.schema}, {DELETED} boolean", [change])
            )
    assert price_store.layers(PRICES)[:-1] == [large_layer]
    assert collect_sorted_tuples(
        price_store.read(PRICES, among=lambda df: df.where("id < 3"))
    ) == [(0, 5), (2, 20)]


def test_append_inserts_first_row_per_new_key_and_is_idempotent(spark, table):
    table.seed(payments(spark, (1, "2025-01-01", 10)))
    batch_df = delivery(
        spark,
        0,
        (0, 2, "2026-01-01", 99),
        (5, None, None, None),
        (5, 3, "2020-01-01", 1),
    )
    results = [table.append(batch_df, "arrival_id", "feed") for _ in range(2)]
    assert [
        (result["rows_read"], result["rows_inserted"], result["rows_skipped"])
        for result in results
    ] == [(3, 1, 2), (3, 0, 3)]
    assert (
        table.store.history()[1:] == results and len(table.store.layers(PAYMENTS)) == 2
    )
    assert collect_sorted_tuples(
        table.read_with_sources(), "transaction_id", "user_id", "source", "source_id"
    ) == [
        (key(0), 1, "seed", None),
        (key(5), None, "feed", 1),
    ]
    with pytest.raises(ValueError, match="has payments already"):
        table.seed(batch_df)


def test_append_deduplicates_after_key_layer_compaction(spark, table, monkeypatch):
    monkeypatch.setattr(store, "MAX_LAYERS", 2)
    for batch_no in range(4):
        batch_df = delivery(
            spark, 0, *((i, batch_no, None, 1) for i in range(batch_no + 1))
        )
        assert table.append(batch_df, "arrival_id", "feed")["rows_inserted"] == 1
    assert len(table.store.layers(KEYS)) == 2
    assert collect_sorted_tuples(table.store.read(KEYS)) == collect_sorted_tuples(
        table.read(), "transaction_id"
    )


def test_adopted_files_are_read_in_place_until_compaction_and_never_modified(
    spark, table, tmp_path
):
    payments(spark, (1, "2025-01-01", 10)).write.parquet(str(tmp_path / "history"))
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "history").iterdir()
    }
    table.adopt(str(tmp_path / "history"))
    assert {path.parent.name for path in Path(table.store.path).rglob("*.parquet")} == {
        KEYS.name
    }

    table.append(
        delivery(spark, 7, (0, 2, None, 1), (1, 3, "2025-01-02", 1)),
        "arrival_id",
        "feed",
    )
    for reads_adopted_files in (True, False):
        assert (
            any("/history/" in path for path in table.read().inputFiles())
            == reads_adopted_files
        )
        assert collect_sorted_tuples(
            table.read_days(date(2025, 1, 1), date(2025, 1, 2)), "user_id"
        ) == [(1,), (3,)]
        assert collect_sorted_tuples(
            table.read_added_by("feed"), "user_id", "source_id"
        ) == [(3, 8)]
        table.compact()
    assert {
        path: path.read_bytes() for path in (tmp_path / "history").iterdir()
    } == original_contents


def test_medium_batch_prefilters_stored_keys_before_shuffle(spark):
    stored_df = spark.range(50_000).selectExpr("string(id) AS transaction_id")
    incoming_df = spark.range(49_000, 52_000).selectExpr(
        "string(id) AS transaction_id", "id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        new_df = find_new_rows(incoming_df, stored_df, ["id"])
        assert "bit_or" in explain_plan(new_df)
        assert collect_sorted_tuples(new_df, "id") == [
            (i,) for i in range(50_000, 52_000)
        ]


def test_key_packing_round_trips_and_only_canonical_uuids_use_sixteen_bytes(spark):
    keys = [
        key(1),
        key(1).upper(),
        key(1).replace("-", ""),
        f"{key(1)}\n",
        "sixteen letters!",
        " é",
        "",
        None,
    ]
    keys += [key(1)[:-2] + suffix for suffix in ("0g", "é", "--", "0 ")]
    df = frame(
        spark, "transaction_id string", [(transaction_id,) for transaction_id in keys]
    )
    assert collect_sorted_tuples(
        unpack_keys(packed(df).repartition(2))
    ) == collect_sorted_tuples(df)
    assert collect_sorted_tuples(packed(df).where("length(transaction_id) <= 16")) == [
        (b"",),
        (uuid.UUID(key(1)).bytes,),
    ]


def test_invalid_rows_are_quarantined_with_raw_values(spark, table):
    rows = [
        (1, key(1), "u7", "1", "", "x"),
        (2, key(1).upper(), "7", "1", "", "5"),
        (3, key(1), "8", "1", "", "6"),
    ]
    outcomes_df = salvage(
        frame(spark, inputs.INPUT_SCHEMAS["staged_rows"], rows), table
    )
    assert collect_sorted_tuples(outcomes_df, "row_id", "outcome") == [
        (1, "quarantined"),
        (2, "inserted"),
        (3, "repeat"),
    ]
    assert collect_sorted_tuples(table.store.read(QUARANTINE)) == [
        (1, *rows[0], ["user_id", "transaction_amount"])
    ]
    assert collect_sorted_tuples(table.read(), "user_id") == [(7,)]


def test_date_range_read_prunes_partitions_and_includes_later_appends(spark, table):
    table.seed(
        payments(
            spark,
            (1, "2025-02-28", 1),
            (2, "2025-03-31 23:59:59.999999", 2),
            (3, None, 3),
        )
    )
    table.append(
        delivery(spark, 0, (8, 4, "2025-03-15", 4), (9, 5, "2025-04-01", 5)),
        "arrival_id",
        "feed",
    )
    # Corrupt the other months' files so the read fails unless their partitions are pruned.
    for month in "2025-02-01", "2025-04-01":
        (partition_file,) = Path(table.store.path).glob(
            f"**/{layout.MONTH}={month}/*.parquet"
        )
        partition_file.write_bytes(b"no Parquet")
    assert collect_sorted_tuples(
        table.read_days(date(2025, 3, 15), date(2025, 3, 31)), "user_id"
    ) == [(2,), (4,)]


def test_compaction_preserves_rows_and_snapshots_without_increasing_files_per_month(
    spark, table, awkward_dir, as_if_large
):
    stored_df = inputs.stored(spark, awkward_dir)
    table.seed(
        stored_df.withColumn("night", F.expr("pmod(hash(transaction_id), 3)")),
        split_by="night",
    )
    snapshot_df = table.read()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result = table.compact(rows_per_file=100)

    files_per_month = Counter(
        Path(path).parent.name for path in table.read().inputFiles()
    )
    assert (
        set(files_per_month.values()) >= {1, 3} and max(files_per_month.values()) == 3
    )
    assert (result["files_before"], result["files_after"]) == (
        3,
        files_per_month.total(),
    )
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(snapshot_df)
        == collect_sorted_tuples(stored_df)
    )
    assert len(table.superseded()) == 1


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.seed(
        payments(spark, (1, "2025-01-01", 1), (2, "2025-02-01", 2), (3, None, 3))
    )
    table.append(
        delivery(spark, 0, (8, 4, "2025-02-02", 4), (9, 5, None, 5)),
        "arrival_id",
        "feed",
    )
    rows_before = collect_sorted_tuples(table.read())
    files_before = set(table.read().inputFiles())
    result = table.compact()
    assert (result["months"], result["files_before"], result["files_after"]) == (
        ["2025-02-01", "undated"],
        4,
        2,
    )
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert (
        "2025-01-01" in unchanged_file
        and collect_sorted_tuples(table.read()) == rows_before
        and len(table.superseded()) == 4
    )
    assert table.compact()["months"] == [] and len(table.store.history()) == 3


def test_compaction_is_not_committed_on_data_loss(spark, table, monkeypatch):
    df = payments(spark, (1, "2025-01-01", 0), (2, "2025-01-02", 0))
    table.seed(df.withColumn("night", F.col("user_id")), split_by="night")
    original_clustered = layout.clustered
    monkeypatch.setattr(
        layout,
        "clustered",
        lambda *args: original_clustered(*args).where("user_id = 1"),
    )
    with pytest.raises(RuntimeError, match="differs"):
        table.compact()
    assert table.read().count() == 2 and len(table.store.history()) == 1


def test_managed_table_rejects_invalid_rows_and_drop_deletes_data(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    df = payments(spark, (1, "2025-03-09 02:30:00.000001", "0.01"))
    table_name = f"{database}.payments"
    catalog.create_database(spark, database, str(tmp_path))
    catalog.create_table(spark, table_name)
    catalog.fill_table(table_name, df)
    catalog.create_table(spark, table_name)
    assert catalog.fill_table(table_name, df.union(df))["rows_inserted"] == 0
    for wrong_schema_df in (
        df.drop("user_id"),
        df.withColumn("note", F.lit("")),
        df.withColumn("user_id", F.lit("1")),
    ):
        with pytest.raises(ValueError, match="columns"):
            catalog.fill_table(table_name, wrong_schema_df)
    with pytest.raises(Exception, match="no transaction_id"):
        catalog.fill_table(
            table_name,
            materialize(
                df.union(df.withColumn("transaction_id", F.lit(None).cast("string")))
            ),
        )
    assert collect_sorted_tuples(spark.table(table_name)) == collect_sorted_tuples(df)

    catalog.drop_table(spark, table_name)
    catalog.drop_table(spark, table_name)
    assert not spark.catalog.tableExists(table_name) and not any(tmp_path.iterdir())


def test_drop_table_preserves_data_from_other_runs(spark, tmp_path):
    df = payments(spark, (1, None, 5))
    df.write.saveAsTable("older_payments")
    with pytest.raises(PermissionError):
        catalog.drop_table(spark, "older_payments")

    catalog.create_table(spark, "placed_payments", str(tmp_path))
    catalog.fill_table("placed_payments", df)
    catalog.drop_table(spark, "placed_payments")
    assert (
        collect_sorted_tuples(PaymentTable(spark, str(tmp_path)).read())
        == collect_sorted_tuples(spark.table("older_payments"))
        == collect_sorted_tuples(df)
    )


def test_csv_export_uses_canonical_format_and_does_not_overwrite(spark, tmp_path):
    df = payments(
        spark, (1, "2025-03-04 09:05", "-0.5"), (None, None, None, None)
    ).coalesce(1)
    assert csv_files.export_verified(df, str(tmp_path / "out")) == 2
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    expected_lines = [
        csv_files.HEADER,
        f"{key(0)},1,1,2025-03-04 09:05:00.000000,-0.50",
        f"{key(1)},,,,",
    ]
    assert csv_path.read_text().splitlines() == expected_lines
    with pytest.raises(Exception, match="already exists"):
        csv_files.write_csv(df, str(tmp_path / "out"))


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "not ours").touch()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope():
            assert all(
                str(tmp_path) in path
                for path in materialize(spark.range(3)).inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["not ours"]
