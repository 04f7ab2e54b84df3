"""Payment schemas for typed rows and raw text."""

from collections.abc import Mapping


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())


KEY = "transaction_id"

PAYMENT_TYPES = {
    "transaction_id": "string",
    "user_id": "bigint",
    "product_id": "bigint",
    "transaction_time": "timestamp_ntz",
    "transaction_amount": "decimal(10,2)",
}
PAYMENT_COLUMNS = tuple(PAYMENT_TYPES)
PAYMENT_SCHEMA = to_ddl(PAYMENT_TYPES)

# The same five fields as CSV header names, and as raw string columns before parsing.
CSV_NAMES = (
    "transaction_id",
    "user_id",
    "product_id",
    "timestamp",
    "transaction_amount",
)
TEXT_COLUMNS = ("key_text", "user_text", "product_text", "time_text", "amount_text")
TEXT_SCHEMA = to_ddl(dict.fromkeys(TEXT_COLUMNS, "string"))

TOTAL_TYPE = "decimal(20,2)"
