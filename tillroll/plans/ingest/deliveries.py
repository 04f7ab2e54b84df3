"""Batch loading and auditing under first-write-wins deduplication: inserted rows, skipped rows and conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.keys import (
    deduplicate_by_key,
    find_new_rows,
    prefilter_stored_rows,
)
from tillroll.plans.ingest import parsing
from tillroll.schema import (
    KEY,
    PAYMENT_COLUMNS,
    PAYMENT_SCHEMA,
    TEXT_COLUMNS,
    TEXT_SCHEMA,
)
from tillroll.sources.payment_table import PaymentTable
from tillroll.sources.store import Dataset
from tillroll.workspace import materialize

QUARANTINE = Dataset(
    "quarantine",
    f"load_no bigint, row_id bigint, {TEXT_SCHEMA}, bad_columns array<string>",
)
ROW_OUTCOMES = Dataset(
    "row_outcomes", f"load_no bigint, row_id bigint, outcome string, {PAYMENT_SCHEMA}"
)

_VALUE_COLUMNS = PAYMENT_COLUMNS[1:]


def salvage(staged: DataFrame, table: PaymentTable) -> DataFrame:
    """Insert a batch's valid new rows and write its invalid rows to `QUARANTINE` in a single commit.

    Returns each row's typed values and `outcome`: `quarantined`, `already_stored`, `repeat` or `inserted`.
    Validation runs before deduplication, so an invalid row never blocks a later valid row with the same key.
    """
    with table.store.commit("salvage") as commit:
        load_no = F.expr(f"{commit.number}L AS load_no")
        parsed = materialize(
            parsing.with_payment_columns(staged).selectExpr(
                "row_id",
                "faults",
                *(
                    f"IF(faults = 0, {name}, NULL) AS {name}"
                    for name in PAYMENT_COLUMNS
                ),
                *(
                    f"IF(faults = 0, NULL, {text_col}) AS {text_col}"
                    for text_col in TEXT_COLUMNS
                ),
            )
        )
        invalid = parsed.where("faults != 0").withColumn(
            "bad_columns", parsing.fault_names()
        )
        commit.append(
            QUARANTINE, invalid.select(load_no, "row_id", *TEXT_COLUMNS, "bad_columns")
        )

        valid = parsed.where("faults = 0").select("row_id", *PAYMENT_COLUMNS)
        inserted = table.stage(
            commit, valid, ["row_id"], "salvage", "row_id"
        ).selectExpr(KEY, "source_id AS winner")
        inserted_count = commit.summary["rows_inserted"]
        joined = lookup_join(
            valid,
            inserted,
            [KEY],
            "left",
            spread=["row_id"],
            lookup_rows=inserted_count,
        )
        outcome_sql = """CASE
            WHEN winner IS NULL THEN 'already_stored'
            WHEN winner = row_id THEN 'inserted'
            ELSE 'repeat'
            END"""
        outcomes = joined.selectExpr(
            "row_id", f"{outcome_sql} AS outcome", *PAYMENT_COLUMNS
        ).union(invalid.selectExpr("row_id", "'quarantined'", *PAYMENT_COLUMNS))
        commit.append(ROW_OUTCOMES, outcomes.select(load_no, "*"))
    return (
        table.store.read(ROW_OUTCOMES)
        .where(f"load_no = {commit.number}")
        .drop("load_no")
    )


def find_conflicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming rows that differ from the row retained for their key, with the differing column names.

    `kept_arrival_id` is null if the retained row was already stored. Exact duplicates are not conflicts.
    """
    row_count = incoming.count()
    value_struct = F.struct(*_VALUE_COLUMNS)
    incoming_values = incoming.select("arrival_id", KEY, value_struct.alias("offered"))
    stored_values = prefilter_stored_rows(
        stored.select(KEY, value_struct.alias("held")), incoming, row_count
    )
    retained = (
        deduplicate_by_key(
            incoming_values, ["arrival_id"], F.count("*").alias("copies")
        )
        .join(stored_values, KEY, "left")
        .where("held IS NOT NULL OR copies > 1")
        .selectExpr(
            KEY,
            "coalesce(held, offered) AS kept",
            "IF(held IS NULL, arrival_id, NULL) AS kept_arrival_id",
        )
    )
    diff_sql = ", ".join(
        f"IF(offered.{name} <=> kept.{name}, NULL, '{name}')" for name in _VALUE_COLUMNS
    )
    return (
        lookup_join(
            incoming_values,
            retained,
            [KEY],
            spread=["arrival_id"],
            lookup_rows=row_count,
        )
        .where("offered != kept")
        .selectExpr(
            "arrival_id",
            KEY,
            "kept_arrival_id",
            f"array_compact(array({diff_sql})) AS changed_columns",
        )
    )


def compute_batch_health(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count rows read, inserted and skipped per `batch_id`, plus inserted rows that are undated, late or future-dated.

    A row's age is the number of calendar days from transaction to arrival. Rows more than one day old are late.
    """
    candidates = incoming.selectExpr(
        KEY,
        "arrival_id",
        "batch_id",
        "bigint(datediff(date(arrived_at), date(transaction_time))) AS age",
    )
    insert_stats = (
        find_new_rows(candidates, stored, ["arrival_id"])
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("rows_inserted"),
            F.expr("count_if(age IS NULL) AS undated_rows"),
            F.expr("count_if(age > 1) AS late_rows"),
            F.expr("count_if(age < 0) AS future_rows"),
            F.max("age").alias("max_age_days"),
        )
    )
    return (
        incoming.groupBy("batch_id")
        .agg(F.min("arrived_at").alias("arrived_at"), F.count("*").alias("rows_read"))
        .join(insert_stats, "batch_id", "left")
        .fillna(0, ["rows_inserted", "undated_rows", "late_rows", "future_rows"])
        .selectExpr(
            "batch_id",
            "arrived_at",
            "rows_read",
            "rows_inserted",
            "rows_read - rows_inserted AS rows_skipped",
            "undated_rows",
            "late_rows",
            "future_rows",
            "max_age_days",
        )
    )
