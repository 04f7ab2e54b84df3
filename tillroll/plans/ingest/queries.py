"""Ingestion and validation jobs that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fields import parse_amount, parse_id, parse_key
from tillroll.functions.timestamps import parse_timestamp
from tillroll.operators.keys import deduplicate_by_key
from tillroll.plans.ingest import deliveries, parsing, uploads
from tillroll.plans.ingest.loader import UPLOAD, Loader
from tillroll.retry import FailOnce
from tillroll.schema import PAYMENT_COLUMNS
from tillroll.sources import inputs
from tillroll.sources.csv_files import write_csv
from tillroll.sources.landing_zone import LandingZone
from tillroll.sources.layout import checksum_aggs
from tillroll.sources.working_copy import create_empty_table, create_working_copy
from tillroll.workspace import new_scratch_path


def ingest_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploads to a landing zone, load them into a copy of the stored payments and return that table."""
    return _load_uploads(spark, data_dir).table.read()


def ingest_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads and report each file's status, error, and counts of rows read, inserted and skipped."""
    report = _load_uploads(spark, data_dir).report()
    return report.select(
        "file_id",
        "file_name",
        "status",
        "rows_read",
        "rows_inserted",
        "rows_skipped",
        "error",
    )


def ingest_free_form_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads like `ingest_csv_files`, with timestamp format inference enabled."""
    return _load_uploads(spark, data_dir, infer_times=True).table.read()


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored payments to CSV and reload them into a new table through the full ingestion pipeline.

    Raises if the tables' checksums differ or a file is rejected, as happens when a stored value fails validation.
    """
    stored = inputs.stored(spark, data_dir)
    export_dir = new_scratch_path(spark, "export")
    write_csv(stored, export_dir)
    loader = Loader(export_dir, create_empty_table(spark))
    if rejected := loader.run().where("status != 'loaded'").first():
        raise ValueError(
            f"the exported file {rejected.file_name} does not load: {rejected.error}"
        )
    expected, actual = (
        df.agg(*checksum_aggs()).first() for df in (stored, loader.table.read())
    )
    if actual != expected:
        raise RuntimeError(
            f"the new table adds up to {actual}, but the old one to {expected}"
        )
    return loader.table.read()


def ingest_retry_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by injecting one failure before the commit and one before cleanup; the third attempt succeeds.

    Returns the inserted rows with their source `file_id`. The result matches that of a load with no failures.
    """
    zone = LandingZone(spark).receive(*inputs.uploads(spark, data_dir))
    table = create_working_copy(spark, data_dir)
    fail_commit_once = FailOnce("before the commit")
    fail_cleanup_once = FailOnce("before the clean-up")

    def clean_up(loaded_files: DataFrame) -> None:
        fail_cleanup_once()
        zone.remove(loaded_files)

    Loader(
        zone.path,
        table,
        before_commit=fail_commit_once,
        after_commit=clean_up,
        retry_delay_seconds=0,
    ).run()
    return table.read_added_by(UPLOAD).withColumnRenamed("source_id", "file_id")


def check_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's file name and header without parsing its rows."""
    return uploads.validate_files(*inputs.uploads(spark, data_dir))


def bind_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split uploaded lines into the five raw fields using each file's header."""
    return uploads.extract_fields(*inputs.uploads(spark, data_dir))


def rejected_file_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invalid columns in each rejected upload, with the error count and first occurrence."""
    return uploads.summarize_file_errors(*inputs.uploads(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that duplicate the content of an earlier upload, regardless of file name."""
    return uploads.find_duplicate_files(*inputs.uploads(spark, data_dir))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged timestamps using the predefined formats, distinguishing missing from invalid values."""
    return _parse_staged_timestamps(spark, data_dir).select(
        "row_id", "status", "transaction_time"
    )


def parse_free_form_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse like `parse_timestamps`, falling back to format inference. Recovered values have status `inferred`."""
    return parsing.with_inferred_time(
        _parse_staged_timestamps(spark, data_dir)
    ).selectExpr(
        "row_id",
        "IF(inferred_time IS NULL, status, 'inferred') AS status",
        "coalesce(transaction_time, inferred_time) AS transaction_time",
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged amounts into exact decimals, distinguishing missing from invalid values."""
    parsed = inputs.staged(spark, data_dir).withColumn(
        "transaction_amount", parse_amount("amount_text")
    )
    status = parsing.field_status("amount_text", "transaction_amount")
    return parsed.select("row_id", status.alias("status"), "transaction_amount")


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize staged keys to their canonical form and parse user and product IDs as integers."""
    return inputs.staged(spark, data_dir).select(
        "row_id",
        parse_key("key_text").alias("transaction_id"),
        parse_id("user_text").alias("user_id"),
        parse_id("product_text").alias("product_id"),
    )


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged row against the table's types, ranges and required key, and list its invalid columns."""
    parsed = parsing.with_payment_columns(inputs.staged(spark, data_dir))
    return parsed.select(
        "row_id",
        F.expr("faults = 0 AS is_valid"),
        parsing.fault_names().alias("bad_columns"),
    )


def quarantine_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid new staged rows, quarantine invalid rows and return each row's outcome."""
    return deliveries.salvage(
        inputs.staged(spark, data_dir), create_working_copy(spark, data_dir)
    )


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming rows by key, keeping the first arrival. `copies` holds the row count per key."""
    incoming = inputs.incoming(spark, data_dir).select(*PAYMENT_COLUMNS, "arrival_id")
    return deduplicate_by_key(incoming, ["arrival_id"], F.count("*").alias("copies"))


def duplicate_conflict_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate-key rows that conflict with the retained row and would be silently dropped by a load."""
    return deliveries.find_conflicts(
        inputs.incoming(spark, data_dir), inputs.stored(spark, data_dir)
    )


def delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, duplicate, undated and late row counts and the maximum arrival delay for each batch."""
    return deliveries.compute_batch_health(
        inputs.incoming(spark, data_dir), inputs.stored(spark, data_dir)
    )


def _parse_staged_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = inputs.staged(spark, data_dir).withColumn(
        "transaction_time", parse_timestamp("time_text")
    )
    return parsed.withColumn(
        "status", parsing.field_status("time_text", "transaction_time")
    )


def _load_uploads(
    spark: SparkSession, data_dir: str, infer_times: bool = False
) -> Loader:
    zone = LandingZone(spark).receive(*inputs.uploads(spark, data_dir))
    loader = Loader(
        zone.path,
        create_working_copy(spark, data_dir),
        infer_times,
        after_commit=zone.remove,
    )
    loader.run()
    return loader
