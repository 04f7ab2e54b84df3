"""End-to-end CLI tests, from file ingestion to reports."""

import json

import pytest

from tests.rows import key, payments, collect_sorted_tuples
from tillroll.cli import main
from tillroll.sources.csv_files import HEADER


def test_loads_file_batch_and_generates_reports(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        main(command.format(table=f"--table {tmp_path}/table", at=tmp_path).split())
        return capsys.readouterr().out

    run_cli("cadence --folder {at}/landing --rows 300")
    assert "|loaded|300" in run_cli("load --landing {at}/landing {table}")
    assert (
        json.loads(run_cli("nightly {table} --night 2024-01-03 --rows 20"))[
            "rows_inserted"
        ]
        == 20
    )
    assert json.loads(run_cli("export {table} --folder {at}/export")) == {"rows": 320}

    run_cli("summary {table} --start 2024-01-02 --end 2024-01-02 --output {at}/summary")
    user_ids = [
        user_id
        for (user_id,) in collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/summary"), "user_id"
        )
    ]
    assert 15 <= len(user_ids) <= 20
    assert f"|{user_ids[0]}" in run_cli(f"risk {{table}} --users {user_ids[0]}")
    assert "2024-01-02" in run_cli(f"trend {{table}} --users {user_ids[0]}")


def test_named_table_create_fill_upload_and_summary(spark, tmp_path, capsys):
    def run_cli(command: str) -> str:
        main(command.format(at=tmp_path).split())
        return capsys.readouterr().out

    payments(spark, (7, "2025-01-01", 10)).write.parquet(str(tmp_path / "copy"))
    long_name = f"_{'march-' * 30}.csv"
    uploads = {
        long_name: f"{HEADER}\n{key(0)},7,1,2025-03-01,99\n{key(1)},7,1,2025-03-01,30",
        "empty.csv": "",
        "notes.txt": f"{HEADER}\n{key(2)},7,1,2025-03-01,99",
    }
    for name, text in uploads.items():
        (tmp_path / name).write_text(text)

    run_cli("create-table --name shared_payments")
    for inserted in 1, 0:
        assert (
            json.loads(run_cli("fill --name shared_payments --parquet {at}/copy"))[
                "rows_inserted"
            ]
            == inserted
        )
    file_args = " ".join(f"{{at}}/{name}" for name in uploads)
    run_cli(
        f"upload --files {file_args} --landing {{at}}/landing --table shared_payments --output {{at}}/report"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report"),
        "file_name",
        "outcome",
        "rows_inserted",
    ) == [
        (long_name, "loaded", 1),
        ("empty.csv", "rejected", 0),
        ("notes.txt", "refused", 0),
    ]
    assert [path.read_text() for path in tmp_path.glob("landing/*/*.csv")] == [""]
    assert {name: (tmp_path / name).read_text() for name in uploads} == uploads

    run_cli(
        "summary --table shared_payments --start 2025-01-01 --end 2025-12-31 --output {at}/summary"
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/summary"), "user_id", "mean_transaction"
    ) == [(7, 20)]
    assert (
        spark.sql("SELECT sum(transaction_amount) FROM shared_payments").first()[0]
        == 40
    )


def test_queries_run_by_name(spark, sample_dir, capsys):
    main(["query", "--name", "monthly_data_quality", "--data", sample_dir])
    assert "month_label" in capsys.readouterr().out
    with pytest.raises(ValueError, match="no query"):
        main(["query", "--name", "nothing", "--data", sample_dir])


def test_missing_table_raises_instead_of_returning_empty_report(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["risk", "--table", f"{tmp_path}/paymnets"])
