"""Payment tables registered in the Spark catalog, shared by migrations, loads, reports and SQL queries.

Each catalog entry is a view over the table's current files and also records its location. SQL can therefore read the
table, but every write goes through `PaymentTable`, which enforces the unique key.
"""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import PAYMENT_COLUMNS, PAYMENT_TYPES
from tillroll.sources.filesystem import HadoopPath
from tillroll.sources.payment_table import PaymentTable, MaterializedView
from tillroll.sources.store import is_link

FILL_SOURCE = "fill"

_FOLDER = "tillroll.folder"
_MANAGED = "tillroll.managed"
# Managed table folders created by this run. These are the only ones it is allowed to delete.
_managed_folders: dict[str, HadoopPath] = {}


class NamedTable(PaymentTable):
    """A payment table registered by `create_table`. Each commit also refreshes its catalog view."""

    def __init__(
        self, spark: SparkSession, name: str, views: Sequence[MaterializedView] = ()
    ):
        properties = _get_table_properties(spark, name)
        if _FOLDER not in properties:
            raise ValueError(f"{name} is not a payment table")
        super().__init__(spark, properties[_FOLDER], views)
        self.name = name

    def _published(self) -> None:
        folders = self._folders()
        commits_dir = f"{self.store.path}/commits/"
        paths = [
            HadoopPath(self.spark, folder).read_text()
            for folder in folders
            if is_link(folder)
        ]
        if relative_paths := ",".join(
            folder.removeprefix(commits_dir)
            for folder in folders
            if not is_link(folder)
        ):
            paths.append(f"{commits_dir}{{{relative_paths}}}")
        self.spark.sql(
            f"ALTER VIEW IDENTIFIER({_to_sql_literal(self.name)}) AS {_build_select_sql(paths)}"
        )


def open_table(spark: SparkSession, name_or_folder: str) -> PaymentTable:
    """Open a table by catalog name if it is registered, otherwise by folder path."""
    if re.fullmatch(
        r"\w+(\.\w+)?", name_or_folder, re.ASCII
    ) and spark.catalog.tableExists(name_or_folder):
        return NamedTable(spark, name_or_folder)
    return PaymentTable(spark, name_or_folder)


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:name) LOCATION :location",
        args={"name": name, "location": location},
    )


def create_table(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a payment table if the name does not already exist in the catalog.

    `location` may already contain a table. If omitted, a managed table is created under the database location.
    """
    if spark.catalog.tableExists(name):
        return
    database, _, table = name.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    folder = HadoopPath(spark, location or f"{database_uri}/{table}-{uuid.uuid4().hex}")
    properties = (
        f"'{_FOLDER}' = {_to_sql_literal(folder.uri)}, '{_MANAGED}' = {not location}"
    )
    spark.sql(
        f"CREATE VIEW IDENTIFIER({_to_sql_literal(name)}) TBLPROPERTIES ({properties}) AS {_build_select_sql([])}"
    )
    if not location:
        _managed_folders[folder.uri] = folder
    with NamedTable(spark, name).store.commit("create") as commit:
        commit.summary["name"] = name


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a payment table, if it exists.

    Dropping a managed table deletes its data, so only the run that created it may drop it here. An external table
    (one with an explicit location) can be dropped by any run, and its files are retained.
    """
    if not spark.catalog.tableExists(name):
        return
    properties = _get_table_properties(spark, name)
    is_managed = properties.get(_MANAGED) != "false"
    if is_managed and properties.get(_FOLDER) not in _managed_folders:
        raise PermissionError(
            f"{name} holds data from another run; drop it in SQL if it is really to go"
        )
    spark.sql("DROP VIEW IDENTIFIER(:name)", args={"name": name})
    if is_managed:
        _managed_folders.pop(properties[_FOLDER]).delete()


def fill_table(name: str, payments: DataFrame) -> dict:
    """Append payments whose keys are not yet in the table. Nothing is inserted on a schema mismatch or a null key."""
    if sorted(payments.columns) != sorted(PAYMENT_COLUMNS):
        raise ValueError(f"expected exactly the columns {', '.join(PAYMENT_COLUMNS)}")
    return NamedTable(payments.sparkSession, name).append(
        payments.withColumn("row_no", F.lit(0)), "row_no", FILL_SOURCE
    )


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", args={"name": name}).collect()
    )


def _build_select_sql(paths: list[str]) -> str:
    """Build a query for the payments in `paths`. A leading empty SELECT defines the schema even with no paths."""
    null_columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS {name}"
        for name, sql_type in PAYMENT_TYPES.items()
    )
    scan_template = f"SELECT {', '.join(PAYMENT_COLUMNS)} FROM parquet.`{{}}` WITH ('recursiveFileLookup' = 'true')"
    scans = (scan_template.format(path.replace("`", "``")) for path in paths)
    return " UNION ALL ".join([f"SELECT {null_columns} WHERE false", *scans])


def _to_sql_literal(text: str) -> str:
    return "'{}'".format(re.sub(r"['\\]", r"\\\g<0>", text))
