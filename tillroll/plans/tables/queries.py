"""Jobs that load, partition, export and migrate the payment table, run against a folder of input tables."""

import uuid
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import day_of
from tillroll.operators.joins import lookup_join
from tillroll.operators.keys import deduplicate_by_key
from tillroll.plans.ingest import handing_in
from tillroll.plans.reports.summary import summarize_table
from tillroll.plans.tables import backfill
from tillroll.schema import KEY, PAYMENT_COLUMNS
from tillroll.sources import catalog, csv_files, inputs, stand_ins
from tillroll.sources.landing import LandingFolder
from tillroll.sources.named_files import write_lines
from tillroll.sources.working_copy import create_empty_table, create_working_copy
from tillroll.streaming.replay import split_into_deliveries
from tillroll.workspace import materialize, create_scratch_folder, new_scratch_path


def append_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the incoming rows into the stored payments twice to exercise idempotency, and return the table."""
    table = create_empty_table(spark).seed(inputs.stored(spark, data_dir))
    for _ in range(2):
        table.append(inputs.incoming(spark, data_dir), "arrival_id", "delivery")
    return table.read()


def bulk_backfill(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 1, 1),
    seed: int = 0,
) -> DataFrame:
    """Double the table with a year of synthetic payments and return the inserted rows. The rerun is a no-op."""
    table = create_working_copy(spark, data_dir)
    row_count = inputs.stored(spark, data_dir).count()
    for _ in range(2):
        backfill.backfill(table, as_of, row_count, seed)
    inserted = table.read_added_by(backfill.BACKFILL)
    return inserted.selectExpr(
        "source_id AS row_no",
        *PAYMENT_COLUMNS,
        f"{table.read().count()}L AS table_rows",
    )


def nightly_append(
    spark: SparkSession,
    data_dir: str,
    first_night: date = date(2026, 1, 1),
    seed: int = 0,
) -> DataFrame:
    """Run the nightly batch for two nights, rerunning the first, and return daily row counts and insert statistics."""
    table = create_working_copy(spark, data_dir)
    for run_date in (first_night, first_night, first_night + timedelta(days=1)):
        backfill.nightly(table, run_date, seed=seed)
    nightly_filter = f"FILTER (WHERE source = '{backfill.NIGHTLY}')"
    by_day = (
        table.read_with_sources()
        .where("transaction_time IS NOT NULL")
        .groupBy(day_of().alias("spend_date"))
    )
    return by_day.agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count(*) {nightly_filter} AS added_rows"),
        F.expr(f"min(transaction_amount) {nightly_filter} AS min_added"),
        F.expr(f"max(transaction_amount) {nightly_filter} AS max_added"),
    )


def cadence_batch_export(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Write a synthetic CSV batch the size of the stored table, with one payment per minute, and read it back."""
    folder = new_scratch_path(spark, "cadence")
    csv_files.write_csv(
        stand_ins.generate_one_per_minute(
            spark, inputs.stored(spark, data_dir).count(), seed
        ),
        folder,
    )
    return csv_files.read_csv(spark, folder)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored payments to CSV, verify that the export is lossless, and return the data lines."""
    folder = new_scratch_path(spark, "export")
    csv_files.export_verified(inputs.stored(spark, data_dir), folder)
    lines = spark.read.text(folder).where(F.col("value") != csv_files.HEADER)
    return lines.selectExpr(
        f"substring_index(value, ',', 1) AS {KEY}", "value AS csv_line"
    )


def clustered_lookup(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 3, 15),
    end: date = date(2025, 4, 30),
) -> DataFrame:
    """Look up the requested users' payments in a date range from a copy partitioned by month and sorted by user."""
    table = create_empty_table(spark).seed(inputs.stored(spark, data_dir))
    user_ids = inputs.requests(spark, data_dir).select("user_id")
    matched = lookup_join(
        table.read_days(start, end),
        user_ids.distinct(),
        ["user_id"],
        spread=[KEY],
        lookup_rows=user_ids.count(),
    )
    return matched.select(*PAYMENT_COLUMNS)


def summary_after_appends(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2025, 12, 15),
    end: date = date(2026, 1, 15),
) -> DataFrame:
    """Append three deliveries, then immediately summarize a date range, scanning only its month partitions."""
    table = create_empty_table(spark).seed(inputs.stored(spark, data_dir))
    for delivery in split_into_deliveries(inputs.incoming(spark, data_dir)):
        table.append(delivery, "arrival_id", "delivery")
    return summarize_table(table, start, end)


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the incoming payments to separate files per arrival day, as nightly appends do, then compact the table."""
    payments = deduplicate_by_key(inputs.incoming(spark, data_dir), ["arrival_id"])
    by_arrival_day = payments.withColumn("arrival_day", day_of("arrived_at")).hint(
        "rebalance", "arrival_day"
    )
    table = create_empty_table(spark).seed(by_arrival_day, split_by="arrival_day")
    table.compact()
    return table.read()


def table_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test a migration in a new database: create, load, drop, recreate and reload a catalog table, then return it."""
    table_name = _create_database_for_table(spark)
    stored = inputs.stored(spark, data_dir)
    catalog.create_table(spark, table_name)
    catalog.fill_table(table_name, stored)
    catalog.drop_table(spark, table_name)
    catalog.create_table(spark, table_name)
    recreated = spark.table(table_name)
    if recreated.dtypes != stored.dtypes or not recreated.isEmpty():
        raise RuntimeError(
            f"{table_name} did not come back empty and with the payment schema"
        )
    catalog.fill_table(table_name, stored)
    return spark.table(table_name)


def upload_to_named_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a catalog table, upload the source files to it, and report the outcome for each file."""
    table_name = _create_database_for_table(spark)
    landing_dir = create_scratch_folder(spark, "landing")
    catalog.create_table(spark, table_name)
    for _ in range(2):
        catalog.fill_table(table_name, inputs.stored(spark, data_dir))
    report = handing_in.upload(
        _write_source_files(spark, data_dir),
        catalog.NamedTable(spark, table_name),
        landing_dir,
    )
    remaining_files = (
        LandingFolder(spark, landing_dir)
        .files()
        .selectExpr("file_id", "size IS NOT NULL AS copy_left")
    )
    return report.join(remaining_files, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        "outcome",
        "rows_inserted",
        "copy_left IS TRUE AS copy_left",
        f"{spark.table(table_name).count()}L AS table_rows",
    )


def _create_database_for_table(spark: SparkSession) -> str:
    database = f"tillroll_{uuid.uuid4().hex}"
    catalog.create_database(spark, database, create_scratch_folder(spark, "catalog"))
    return f"{database}.payments"


def _write_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each upload as a single source file and return the file metadata with its path in `source`."""
    (files, lines), folder = inputs.uploads(spark, data_dir), create_scratch_folder(
        spark, "senders"
    )
    content = files.selectExpr(
        "string(file_id) AS name", "NULL AS line_id", "nvl(header_line, '') AS text"
    ).union(lines.selectExpr("string(file_id)", "line_id", "line_text"))
    write_lines(content, folder, order="line_id")
    return files.withColumn("source", F.concat(F.lit(f"{folder}/"), "file_id"))
