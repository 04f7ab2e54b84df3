"""Read and write payments in the canonical CSV format, which is lossless and the fastest for the loader to parse."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import CSV_NAMES, PAYMENT_COLUMNS, PAYMENT_TYPES, to_ddl
from tillroll.sources.layout import checksum_aggs

HEADER = ",".join(CSV_NAMES)

_OPTIONS = {
    "header": True,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
_SCHEMA = to_ddl(dict(zip(CSV_NAMES, PAYMENT_TYPES.values())))


def write_csv(payments: DataFrame, folder: str) -> None:
    """Write one CSV file with a header per task to a new folder. Nulls are written as empty fields."""
    payments.select(*PAYMENT_COLUMNS).toDF(*CSV_NAMES).write.options(**_OPTIONS).csv(
        folder
    )


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read `write_csv` output, failing on a mismatched header or malformed value. Use the loader for uploads."""
    reader = spark.read.schema(_SCHEMA).options(
        **_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(folder).toDF(*PAYMENT_COLUMNS)


def export_verified(payments: DataFrame, folder: str) -> int:
    """Export with `write_csv`, verify the round trip using checksums, and return the row count."""
    write_csv(payments, folder)
    expected = payments.agg(*checksum_aggs()).first()
    actual = read_csv(payments.sparkSession, folder).agg(*checksum_aggs()).first()
    if actual != expected:
        raise RuntimeError(
            f"the export in {folder} reads back as {actual}, but the source is {expected}"
        )
    return actual.row_count
