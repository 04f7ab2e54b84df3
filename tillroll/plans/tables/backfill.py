"""On-demand backfills and nightly loads of synthetic payments."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from tillroll.plans.ingest import parsing
from tillroll.schema import PAYMENT_COLUMNS, PAYMENT_TYPES, TEXT_COLUMNS
from tillroll.sources import stand_ins
from tillroll.sources.payment_table import PaymentTable

BACKFILL, NIGHTLY = "backfill", "nightly"


def backfill(
    table: PaymentTable, as_of: datetime, rows: int = 10_000, seed: int = 0
) -> dict:
    """Append synthetic payments for the year up to `as_of`. Idempotent for the same arguments."""
    return append_validated(
        table, stand_ins.generate_past_year(table.spark, as_of, rows, seed), BACKFILL
    )


def nightly(table: PaymentTable, as_of: date, rows: int = 150, seed: int = 0) -> dict:
    """Append synthetic payments for the day before `as_of`. Idempotent, so a scheduler can safely retry."""
    return append_validated(
        table, stand_ins.generate_previous_day(table.spark, as_of, rows, seed), NIGHTLY
    )


def append_validated(table: PaymentTable, batch: DataFrame, source: str) -> dict:
    """Validate a batch numbered by `row_no` against the upload field rules, and append it only if every row passes.

    The batch is not materialized. As with any append, it is evaluated more than once and must be deterministic.
    """
    payment_struct = f"struct({', '.join(PAYMENT_COLUMNS)})"
    string_casts = (
        f"string({name}) AS {text_col}"
        for name, text_col in zip(PAYMENT_COLUMNS, TEXT_COLUMNS)
    )
    parsed = parsing.with_payment_columns(
        batch.selectExpr("row_no", f"{payment_struct} AS offered", *string_casts)
    )
    schema_matches = PAYMENT_TYPES.items() <= set(batch.dtypes)
    is_changed = f"NOT offered <=> {payment_struct}" if schema_matches else "true"
    invalid_count, changed_count = parsed.selectExpr(
        "count_if(faults != 0)", f"count_if({is_changed})"
    ).first()
    if invalid_count:
        first_invalid = parsed.selectExpr(
            "min(IF(faults != 0, struct(row_no, faults), NULL)) AS first"
        ).select("first.*")
        invalid_row = first_invalid.select(
            "row_no", parsing.fault_names().alias("columns")
        ).first()
        raise ValueError(
            f"row {invalid_row.row_no} of the {source} batch is invalid in {', '.join(invalid_row.columns)}"
        )
    # If parsing changed no values, append the original batch to avoid parsing it again.
    return table.append(
        batch if schema_matches and not changed_count else parsed, "row_no", source
    )
