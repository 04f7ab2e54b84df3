"""Parse CSV headers and lines into typed payments using only narrow transformations (no shuffle)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.csv_text import is_blank, split_fields, unquote_sql
from tillroll.functions.fields import parse_amount, parse_id, parse_key, unless_missing
from tillroll.functions.timestamps import infer_timestamp, parse_timestamp
from tillroll.schema import CSV_NAMES, KEY, PAYMENT_COLUMNS, TEXT_COLUMNS

# Bits of the `faults` bitmask: one per field, plus `malformed` for bad quoting or too many fields.
ERROR_FLAGS = (*CSV_NAMES, "malformed")

POSITION_COLUMNS = tuple(f"{text_col}_position" for text_col in TEXT_COLUMNS)


def with_header_layout(files: DataFrame, header_col: str) -> DataFrame:
    """Parse the header and add `missing_columns`, `extra_columns`, `has_layout` and the `POSITION_COLUMNS`.

    Column names must match exactly but may appear in any order; duplicates count as extra columns. A null, blank
    or malformed header is treated as having no columns.
    """
    expected = _to_sql_array(CSV_NAMES)
    positions = (
        f"int(array_position(_names, '{name}')) - 1 AS {pos}"
        for name, pos in zip(CSV_NAMES, POSITION_COLUMNS)
    )
    return (
        files.withColumn(
            "_fields", F.when(~is_blank(header_col), split_fields(header_col))
        )
        .selectExpr(
            "*",
            f"transform(coalesce(_fields, array()), field -> {unquote_sql('field')}) AS _names",
        )
        .selectExpr(
            "*",
            f"array_except({expected}, _names) AS missing_columns",
            f"filter(_names, (name, at) -> NOT array_contains({expected}, name) OR array_position(_names, name) <= at)"
            " AS extra_columns",
            *positions,
        )
        .withColumn(
            "has_layout", F.expr("size(missing_columns) + size(extra_columns) = 0")
        )
        .drop("_fields", "_names")
    )


def split_csv_fields(lines: DataFrame) -> DataFrame:
    """Drop blank lines and split `line_text` into the `TEXT_COLUMNS` using each line's `POSITION_COLUMNS`.

    Lines with a stray quote or too many fields are flagged as `malformed`, with all text columns null. Missing
    fields, empty fields and null markers also become null.
    """
    fields = (
        f"IF(malformed, NULL, get(_fields, {pos})) AS {name}"
        for name, pos in zip(TEXT_COLUMNS, POSITION_COLUMNS)
    )
    return (
        lines.where(~is_blank("line_text"))
        .withColumn("_fields", split_fields("line_text"))
        .selectExpr(
            "*",
            f"_fields IS NULL OR size(_fields) > {len(CSV_NAMES)} AS malformed",
            *fields,
        )
        .withColumns({name: F.expr(unquote_sql(name)) for name in TEXT_COLUMNS})
        .withColumns({name: unless_missing(name) for name in TEXT_COLUMNS})
        .drop("_fields", *POSITION_COLUMNS)
    )


def with_payment_columns(df: DataFrame, infer_times: bool = False) -> DataFrame:
    """Parse the `TEXT_COLUMNS` into the five typed payment columns and add the `faults` bitmask.

    A field is invalid if it is present but fails to parse; the key is also invalid if missing. `infer_times` accepts
    timestamps in any format that `infer_timestamp` recognizes.
    """
    parsed = df.withColumns(
        {
            KEY: parse_key("key_text"),
            "user_id": parse_id("user_text"),
            "product_id": parse_id("product_text"),
            "transaction_time": parse_timestamp("time_text"),
            "transaction_amount": parse_amount("amount_text"),
        }
    )
    if infer_times:
        parsed = with_inferred_time(parsed)
        parsed = parsed.withColumn(
            "transaction_time", F.coalesce("transaction_time", "inferred_time")
        )
    raw_cols = {
        f"_{text_col}": unless_missing(text_col) for text_col in TEXT_COLUMNS[1:]
    }
    conditions = [f"{KEY} IS NULL"]
    conditions += [
        f"{name} IS NULL AND {raw_col} IS NOT NULL"
        for name, raw_col in zip(PAYMENT_COLUMNS[1:], raw_cols)
    ]
    bitmask_sql = " + ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )
    if "malformed" in df.columns:
        bitmask_sql = (
            f"IF(malformed, {1 << ERROR_FLAGS.index('malformed')}, {bitmask_sql})"
        )
    return (
        parsed.withColumns(raw_cols)
        .withColumn("faults", F.expr(bitmask_sql))
        .drop(*raw_cols, "inferred_time")
    )


def with_inferred_time(df: DataFrame) -> DataFrame:
    """Add `inferred_time`, inferred from `time_text` where `transaction_time` is null."""
    return df.withColumn(
        "inferred_time",
        F.when(F.isnull("transaction_time"), infer_timestamp("time_text")),
    )


def field_status(text_col: str, value_col: str) -> Column:
    """Return a field's parse status: `ok`, `missing` or `invalid`."""
    return (
        F.when(F.isnotnull(value_col), "ok")
        .when(F.isnull(unless_missing(text_col)), "missing")
        .otherwise("invalid")
    )


def fault_names(bitmask_col: str = "faults") -> Column:
    return F.expr(
        f"filter({_to_sql_array(ERROR_FLAGS)}, (name, bit) -> getbit({bitmask_col}, bit) = 1)"
    )


def _to_sql_array(names: tuple[str, ...]) -> str:
    return "array({})".format(", ".join(f"'{name}'" for name in names))
