"""Tests for loading CSV files from a landing folder. The invalid files are synthetic."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import to_arrow_table, write_tables
from tests.comparison import run_sql
from tests.measuring import measured
from tests.rows import frame, key, payments, collect_sorted_tuples
from tillroll.definitions import sql_definitions
from tillroll.plans.ingest import loader as loading
from tillroll.plans.ingest import queries
from tillroll.plans.ingest.loader import Loader
from tillroll.retry import FailOnce, InjectedFailure, with_retries
from tillroll.session import settings
from tillroll.sources.csv_files import HEADER
from tillroll.sources.inputs import INPUT_SCHEMAS
from tillroll.sources.landing import SMALL_FILE_BYTES, LandingFolder
from tillroll.sources.landing_zone import LandingZone
from tillroll.sources.payment_table import PAYMENTS, PaymentTable
from tillroll.streaming.jobs import load_files


def line(
    number: int,
    user: int = 1,
    time: str = "2025-01-15 10:00:00",
    amount: str = "100.50",
) -> str:
    return f"{key(number)},{user},101,{time},{amount}"


def drop(folder: Path, name: str, *lines: str, at: int = 1_000) -> None:
    """Write a file with no trailing newline and set its modification time to `at` (epoch seconds)."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines), encoding="utf-8")
    os.utime(path, (at, at))


def land_files(spark, *files: list[str], lines_per_piece: int = 1000) -> LandingZone:
    file_rows = [
        (file_id, "../day 1.csv", datetime(2026, 1, 1), HEADER)
        for file_id in range(len(files))
    ]
    lines = [(file_id, text) for file_id, file in enumerate(files) for text in file]
    return LandingZone(spark).receive(
        frame(spark, INPUT_SCHEMAS["upload_files"], file_rows),
        frame(
            spark,
            INPUT_SCHEMAS["upload_lines"],
            [(line_id, *row) for line_id, row in enumerate(lines)],
        ),
        lines_per_piece,
    )


def list_landed_ids(zone: LandingZone) -> list[int]:
    return sorted(
        int(path.name.split("_")[1])
        for path in Path(zone.path.removeprefix("file:")).glob("*/*.csv")
    )


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.fixture
def table(spark, tmp_path) -> PaymentTable:
    return PaymentTable(spark, str(tmp_path / "table"))


def test_each_file_loads_atomically_or_is_rejected_with_reason(folder, table):
    reordered_header = "transaction_id,product_id,user_id,timestamp,transaction_amount"
    drop(
        folder,
        "z-first[1].csv",
        HEADER,
        line(1, user=123),
        line(1, user=999),
        "",
        line(2, user=456),
        at=10,
    )
    drop(
        folder,
        "branch=2/second.csv",
        reordered_header + "\r",
        f"{key(2).upper()},0,0\r",
        f"{key(3)},5,7\r",
        at=20,
    )
    drop(folder, "bad.csv", HEADER, line(4), line(1, amount="abc"), at=5)
    drop(
        folder,
        "short.csv",
        "transaction_id,user_id,product_id,transaction_amount",
        "1,2,3,100",
    )
    drop(folder, "wide.csv", HEADER + ",note", line(5))
    drop(folder, "late-header.csv", "", HEADER, line(6))
    drop(folder, "packed.csv.gz", HEADER, line(7))
    drop(folder, "bare.csv", HEADER)
    drop(folder, "empty.csv")
    report = Loader(str(folder), table).run()

    assert collect_sorted_tuples(table.read(), "transaction_id", "user_id") == [
        (key(1), 123),
        (key(2), 456),
        (key(3), 7),
    ]
    assert collect_sorted_tuples(
        report, "file_name", "status", "rows_read", "rows_inserted", "rows_skipped"
    ) == [
        ("bad.csv", "invalid_rows", 0, 0, 0),
        ("bare.csv", "loaded", 0, 0, 0),
        ("empty.csv", "missing_columns", 0, 0, 0),
        ("late-header.csv", "missing_columns", 0, 0, 0),
        ("packed.csv.gz", "wrong_suffix", 0, 0, 0),
        ("second.csv", "loaded", 2, 1, 1),
        ("short.csv", "missing_columns", 0, 0, 0),
        ("wide.csv", "extra_columns", 0, 0, 0),
        ("z-first[1].csv", "loaded", 3, 2, 1),
    ]
    errors = dict(collect_sorted_tuples(report, "file_name", "error"))
    assert errors["short.csv"] == "missing required columns: timestamp"
    assert errors["bad.csv"] == "1 line(s) at fault: transaction_amount"
    assert len([path for path in folder.rglob("*") if path.is_file()]) == 9


def test_file_is_reprocessed_only_after_modification(folder, table):
    loader = Loader(str(folder), table)
    assert loader.run().isEmpty()
    drop(folder, "day.csv", HEADER, line(1, amount="free"))
    loader.run()
    loader.run()
    assert len(table.store.history()) == 1
    drop(folder, "day.csv", HEADER, line(1), at=2_000)
    assert collect_sorted_tuples(
        loader.run(), "load_no", "status", "rows_inserted"
    ) == [(1, "invalid_rows", 0), (2, "loaded", 1)]


def test_date_stamped_files_are_separate_uploads(folder, table):
    reordered_header = "user_id,transaction_id,product_id,timestamp,transaction_amount"
    drop(folder, "upload_2026_01_15_sales.csv", HEADER, line(1))
    drop(folder, "upload_2026_01_16_sales.csv", HEADER, line(2, amount="?"))
    drop(folder, "upload_2026_01_15_east.csv", HEADER, line(3))
    drop(folder, "upload_2026_01_15_west.csv", HEADER, line(4), line(5))
    drop(folder, "upload_2026_01_17_west.csv", reordered_header, f"6,{key(6)}")
    drop(folder, "zü 10:30 +5%20{a,b}*?#.csv", HEADER, line(7))
    report = Loader(str(folder), table, retries=0).run()
    assert collect_sorted_tuples(
        report, "file_name", "status", "rows_read", "rows_inserted", "rows_skipped"
    ) == [
        ("upload_2026_01_15_east.csv", "loaded", 1, 1, 0),
        ("upload_2026_01_15_sales.csv", "loaded", 1, 1, 0),
        ("upload_2026_01_15_west.csv", "loaded", 2, 2, 0),
        ("upload_2026_01_16_sales.csv", "invalid_rows", 0, 0, 0),
        ("upload_2026_01_17_west.csv", "loaded", 1, 1, 0),
        ("zü 10:30 +5%20{a,b}*?#.csv", "loaded", 1, 1, 0),
    ]
    assert table.read().count() == 6


@pytest.mark.parametrize("streaming", [False, True])
def test_empty_in_progress_and_corrected_files_are_reported(
    folder, table, tmp_path, streaming
):
    loader = Loader(str(folder), table, retries=0)

    def load_and_report() -> list[tuple]:
        if streaming:
            load_files(loader).catch_up(str(tmp_path / "progress"))
        else:
            loader.run()
        return collect_sorted_tuples(loader.report(), "load_no", "file_name", "status")

    drop(folder, "_x.csv", HEADER, line(1))
    drop(folder, "day.csv")
    assert load_and_report() == [
        (1, "_x.csv", "waiting"),
        (1, "day.csv", "missing_columns"),
    ]
    drop(folder, "day.csv", HEADER, line(2, amount="free"))
    assert load_and_report()[2:] == [(2, "day.csv", "invalid_rows")]
    drop(folder, "day.csv", HEADER, line(2))
    assert load_and_report()[3:] == [(3, "day.csv", "loaded")]
    assert collect_sorted_tuples(table.read(), "transaction_id") == [(key(2),)]


def test_file_is_scanned_once_even_when_empty_or_older_files_arrive(
    spark, folder, table
):
    drop(
        folder,
        "large.csv",
        HEADER,
        *(line(1, amount=" " * 500 + "1") for _ in range(10_000)),
        at=5_000,
    )
    loader = Loader(str(folder), table, retries=0)
    size = (folder / "large.csv").stat().st_size
    with measured(spark) as first_run:
        loader.run()
    drop(folder, "empty.csv")
    drop(folder, "old.csv", HEADER, line(2), at=1)
    with measured(spark) as second_run:
        loader.run()
    assert (
        size <= first_run.bytes_read < 1.2 * size
        and second_run.bytes_read < size / 10
        and second_run.rows_read < 100
    )
    assert table.read().count() == 2


def test_backlog_loads_in_ordered_commits_and_is_cleaned_up_once(
    spark, table, monkeypatch
):
    monkeypatch.setattr(loading, "UPLOADS_PER_COMMIT", 2)
    zone = land_files(
        spark, [line(1, user=1)], [line(2, user=2)], [line(1, user=3), line(3, user=3)]
    )
    cleanup_calls = []

    def clean_up(loaded_df) -> None:
        cleanup_calls.append(collect_sorted_tuples(loaded_df, "file_name"))
        zone.remove(loaded_df)

    loader = Loader(zone.path, table, after_commit=clean_up, retries=0)
    assert collect_sorted_tuples(
        loader.run(), "file_id", "load_no", "rows_inserted"
    ) == [(0, 1, 1), (1, 1, 1), (2, 2, 1)]
    loader.run()
    assert cleanup_calls == [[("../day 1.csv",)] * 3, []] and collect_sorted_tuples(
        table.read(), "user_id"
    ) == [(1,), (2,), (3,)]


def test_task_count_does_not_scale_with_small_file_count(spark, tmp_path):
    def count_load_tasks(num_files: int) -> int:
        landing = tmp_path / f"landing{num_files}"
        table = PaymentTable(spark, str(tmp_path / f"table{num_files}"))
        for file_index in range(num_files):
            drop(
                landing,
                f"{file_index}.csv",
                HEADER,
                *map(line, range(file_index, 3000, num_files)),
            )
        with measured(spark) as metrics:
            Loader(str(landing), table, retries=0).run()
        assert table.read().count() == 3000
        return metrics.tasks

    assert count_load_tasks(3000) < 1.5 * count_load_tasks(100)


def test_small_file_reader_matches_text_scan(spark, tmp_path):
    contents = [
        b"\xef\xbb\xbf" * 2 + b"a\r\nb\rc\n\n\r\r\nd",
        b"\xff\xc3\n\x0b\x0c\x1c\x00\xc2\x85\n",
        b"\n",
        b"",
    ]
    for file_index, content in enumerate(contents):
        (tmp_path / f"{file_index}.csv").write_bytes(content)
    landing = LandingFolder(spark, str(tmp_path))
    files_df = landing.files().selectExpr("path", "path AS file")
    scanned_df = landing.lines(
        [file.path for file in files_df.collect()]
    ).withColumnRenamed("path", "file")
    columns = (
        "file",
        "rank() OVER (PARTITION BY file ORDER BY block, position)",
        "hex(line_text)",
    )
    expected = collect_sorted_tuples(scanned_df, *columns)
    assert (
        len(expected) == 10
        and collect_sorted_tuples(landing.small_file_lines(files_df), *columns)
        == expected
    )


def test_small_and_large_files_load_together_in_arrival_order(spark, folder, table):
    drop(folder, "first.csv", HEADER, line(1, user=1), at=1)
    drop(
        folder,
        "large.csv",
        HEADER,
        line(1, user=2),
        *[line(2, user=2)] * (SMALL_FILE_BYTES // 50),
        at=2,
    )
    drop(
        folder,
        "last.csv",
        HEADER,
        line(2, user=3),
        line(3, user=3),
        line(3, user=4),
        at=3,
    )
    Loader(str(folder), table, retries=0).run()
    assert collect_sorted_tuples(table.read(), "transaction_id", "user_id") == [
        (key(1), 1),
        (key(2), 2),
        (key(3), 3),
    ]


def test_csv_roundtrip_raises_if_rows_would_be_lost(spark, tmp_path):
    df = payments(spark, (1, "2025-01-01", 1), (2, "1601-01-01", 1))
    df.write.parquet(str(tmp_path / "stored_transactions.parquet"))
    with pytest.raises(ValueError, match="does not load: 1 line.* timestamp"):
        queries.csv_roundtrip(spark, str(tmp_path))


def test_deduplication_keeps_first_row_across_file_splits(spark, folder, table):
    drop(
        folder,
        "long.csv",
        HEADER,
        *(line(number % 700, user=number) for number in range(3000)),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        Loader(str(folder), table).run()
    assert collect_sorted_tuples(table.read(), "transaction_id", "user_id") == [
        (key(number), number) for number in range(700)
    ]


def test_multipart_upload_is_treated_as_one_file(spark, table, as_if_large):
    valid_lines = [line(number % 100, user=number) for number in range(300)]
    zone = land_files(
        spark,
        [*(line(500 + n) for n in range(300)), line(0, amount="?")],
        valid_lines,
        lines_per_piece=50,
    )
    assert list_landed_ids(zone).count(0) > 1 and list_landed_ids(zone).count(1) > 1

    report = Loader(zone.path, table, after_commit=zone.remove).run()
    assert collect_sorted_tuples(report, "file_id", "status", "rows_read") == [
        (0, "invalid_rows", 0),
        (1, "loaded", 300),
    ]
    assert collect_sorted_tuples(table.read(), "user_id") == [
        (user,) for user in range(100)
    ]
    assert set(list_landed_ids(zone)) == {0}


def test_failures_cause_no_partial_loads_or_lost_files(spark, table):
    zone = land_files(spark, [line(1), line(2)], [line(3, time="soon")])

    def run_loader(**hooks) -> None:
        Loader(
            zone.path, PaymentTable(spark, table.store.path), retries=0, **hooks
        ).run()

    with pytest.raises(InjectedFailure):
        run_loader(before_commit=FailOnce("early"), after_commit=zone.remove)
    assert (table.read().count(), list_landed_ids(zone)) == (0, [0, 1])
    with pytest.raises(InjectedFailure):
        run_loader(after_commit=FailOnce("late"))
    assert (table.read().count(), list_landed_ids(zone)) == (2, [0, 1])
    run_loader(after_commit=zone.remove)
    assert (table.read().count(), list_landed_ids(zone)) == (2, [1])


def test_failing_operation_is_retried_three_times():
    attempts = []

    def always_fail() -> None:
        attempts.append(None)
        raise OSError

    with pytest.raises(OSError):
        with_retries(always_fail, delay_seconds=0)
    assert len(attempts) == 4


def test_restarted_stream_loads_files_of_any_age(folder, table, tmp_path):
    query = load_files(Loader(str(folder), table)).start(
        str(tmp_path / "progress"), interval="200 milliseconds"
    )
    drop(folder, ".unfinished", HEADER, line(1, user=1), at=1_800_000_000)
    (folder / ".unfinished").rename(folder / "new.csv")
    for _ in range(600):
        if table.store.layers(PAYMENTS) or query.awaitTermination(0.2):
            break
    query.stop()

    drop(
        folder,
        "old.csv",
        HEADER,
        line(1, user=2),
        line(2, user=2, time="15 January 2025 3pm"),
        at=1_000,
    )
    load_files(Loader(str(folder), table, infer_times=True)).catch_up(
        str(tmp_path / "progress")
    )
    assert collect_sorted_tuples(table.read(), "user_id", "hour(transaction_time)") == [
        (1, 10),
        (2, 15),
    ]


def test_stream_resumes_when_files_of_uncheckpointed_batch_are_deleted(
    spark, table, tmp_path
):
    zone = land_files(spark, [line(1)])
    fail_once = FailOnce("after the clean-up")

    def clean_up(loaded_df) -> None:
        zone.remove(loaded_df)
        fail_once()

    job = load_files(Loader(zone.path, table, after_commit=clean_up, retries=0))
    with pytest.raises(StreamingQueryException):
        job.catch_up(str(tmp_path / "progress"))
    job.catch_up(str(tmp_path / "progress"))
    assert (
        table.read().count(),
        len(table.store.history()),
        list_landed_ids(zone),
    ) == (1, 1, [])


def test_timestamp_inference_loads_otherwise_valid_files_with_free_form_timestamps(
    spark, tmp_path
):
    timestamps = ["2025-03-14", "14-Mar-25", "20.01.2026 13h28", "14-Mar-25", "March 5"]
    uploads = {
        "upload_files": [
            (file_id, "a.csv", datetime(2026, 1, 1), HEADER) for file_id in range(3)
        ],
        "upload_lines": [
            (i, (i + 1) // 2, line(i, time=timestamp))
            for i, timestamp in enumerate(timestamps)
        ],
    }
    write_tables(tmp_path, empty=True)
    for name, rows in uploads.items():
        pq.write_table(
            to_arrow_table(rows, INPUT_SCHEMAS[name]), tmp_path / f"{name}.parquet"
        )
    assert collect_sorted_tuples(
        queries.ingest_free_form_times(spark, str(tmp_path)),
        "transaction_id",
        "transaction_time",
    ) == [
        (key(0), datetime(2025, 3, 14)),
        (key(1), datetime(2025, 3, 14)),
        (key(2), datetime(2026, 1, 20, 13, 28)),
    ]


def test_timestamp_inference_loads_superset_of_strict_load(spark, sample_dir):
    lenient_ids = (
        queries.ingest_free_form_times(spark, sample_dir)
        .select("transaction_id")
        .toArrow()[0]
        .to_pylist()
    )
    strict_ids = run_sql(sample_dir, sql_definitions()["ingest_csv_files"])[
        "transaction_id"
    ].to_pylist()
    assert len(lenient_ids) == len(set(lenient_ids)) and set(lenient_ids) > set(
        strict_ids
    )
