"""Readers for the service's input tables: named Parquet tables in a data folder, each with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import PAYMENT_SCHEMA, TEXT_SCHEMA

INPUT_SCHEMAS = {
    "stored_transactions": PAYMENT_SCHEMA,
    "incoming_transactions": f"arrival_id bigint, batch_id bigint, arrived_at timestamp_ntz, {PAYMENT_SCHEMA}",
    "upload_files": "file_id bigint, file_name string, received_at timestamp_ntz, header_line string",
    "upload_lines": "line_id bigint, file_id bigint, line_text string",
    "staged_rows": f"row_id bigint, {TEXT_SCHEMA}",
    "lookup_requests": (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, user_id bigint, start_date date, end_date date"
    ),
    "user_verdicts": "user_id bigint, reviewed_at timestamp_ntz, is_automated boolean",
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments stored before any new load. Keys are canonical and unique; other columns are nullable."""
    return read_input(spark, data_dir, "stored_transactions")


def incoming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed incoming payments, including duplicates. The unique `arrival_id` defines their order."""
    return read_input(spark, data_dir, "incoming_transactions")


def uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read uploaded file metadata with headers, and the data lines, whose order is defined by `line_id`."""
    return read_input(spark, data_dir, "upload_files"), read_input(
        spark, data_dir, "upload_lines"
    )


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged rows with five unparsed string fields. The unique `row_id` defines their order."""
    return read_input(spark, data_dir, "staged_rows")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read report requests, each for a single user. Retried requests appear as exact duplicates."""
    return read_input(spark, data_dir, "lookup_requests")


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analyst verdicts on whether a user is automated. Verdicts may be duplicated or conflicting."""
    return read_input(spark, data_dir, "user_verdicts")
