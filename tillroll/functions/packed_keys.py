"""Compact binary key encoding to reduce shuffle size, since shuffle compression is ineffective on random hex digits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fields import key_bytes_sql
from tillroll.schema import KEY

_UUID_BYTES = 16
_DIGIT_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def packed(df: DataFrame) -> DataFrame:
    """Encode canonical UUID keys as 16 bytes. Other keys are padded beyond that length to distinguish them.

    Null keys are encoded as empty binary. Otherwise, a join would pack every scanned key just for its null check.
    """
    padded_key = f"binary(space({_UUID_BYTES + 1}) || {KEY})"
    return df.withColumn(
        KEY, F.expr(f"coalesce({key_bytes_sql(KEY)}, {padded_key}, X'')")
    )


def unpack_keys(df: DataFrame) -> DataFrame:
    """Restore the exact original keys of a DataFrame encoded by `packed`."""
    groups = ", ".join(
        f"substr(_digits, {start}, {length})" for start, length in _DIGIT_GROUPS
    )
    decoded_key = f"""CASE
        WHEN length({KEY}) = {_UUID_BYTES} THEN concat_ws('-', {groups})
        WHEN length({KEY}) > 0 THEN string(substr({KEY}, {_UUID_BYTES + 2}))
        END"""
    return (
        df.withColumn("_digits", F.lower(F.hex(KEY)))
        .withColumn(KEY, F.expr(decoded_key))
        .drop("_digits")
    )
