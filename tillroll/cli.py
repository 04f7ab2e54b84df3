"""Command-line interface: `python -m tillroll <command>` or `spark-submit tillroll/__main__.py <command>`.

Each command is a function whose parameters define its options and whose docstring provides its help text.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.ingest import handing_in
from tillroll.plans.ingest.loader import Loader
from tillroll.plans.reports.dashboard import write_pages
from tillroll.plans.reports.publish import load_and_publish
from tillroll.plans.reports.risk import risk_profile, write_documents
from tillroll.plans.reports.summary import summarize_table
from tillroll.plans.reports.trend import spend_trend
from tillroll.plans.selection import Users
from tillroll.plans.tables import backfill as batches
from tillroll.session import create_session
from tillroll.sources import catalog, csv_files, stand_ins
from tillroll.sources.payment_table import PaymentTable
from tillroll.streaming.jobs import load_files

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans.ingest",
    "plans.tables",
    "plans.reports",
    "plans.signals",
    "plans.estimates",
    "plans.models",
    "streaming",
)
_MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"tillroll.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def adopt(spark: SparkSession, table: str, parquet: str) -> None:
    """Initialize a table from existing Parquet payments without copying them. Keys must be unique."""
    catalog.open_table(spark, table).adopt(parquet)


def fill(spark: SparkSession, name: str, parquet: str) -> dict:
    """Copy Parquet payments into a catalog table, skipping keys that already exist."""
    return catalog.fill_table(name, spark.read.parquet(parquet))


def upload(
    spark: SparkSession,
    files: Sequence[str],
    landing: str,
    table: str,
    infer_times: bool = False,
) -> DataFrame:
    """Copy CSV files into a landing folder, load them and remove the loaded copies. Source files are not modified."""
    target = catalog.open_table(spark, table)
    report_df = handing_in.upload(
        handing_in.build_upload_manifest(spark, files), target, landing, infer_times
    )
    return report_df.orderBy("file_id").select(
        "file_name", "outcome", "rows_read", "rows_inserted", "error"
    )


def load(
    spark: SparkSession, landing: str, table: str, infer_times: bool = False
) -> DataFrame:
    """Load new CSV files from a landing folder and return the table's load report, latest first."""
    report_df = Loader(landing, catalog.open_table(spark, table), infer_times).run()
    return report_df.drop("files").orderBy("load_no", ascending=False)


def watch(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
    infer_times: bool = False,
) -> None:
    """Load CSV files as they arrive in a landing folder."""
    loader = Loader(landing, catalog.open_table(spark, table), infer_times)
    load_files(loader).start(checkpoint, interval).awaitTermination()


def publish(
    spark: SparkSession, landing: str, table: str, start: date, end: date
) -> DataFrame:
    """Load a landing folder, then publish the summary, risk profiles and trend alongside the table."""
    return load_and_publish(
        Loader(landing, catalog.open_table(spark, table)), start, end
    ).overview()


def summary(
    spark: SparkSession, table: str, start: date, end: date, users: Users = None
) -> DataFrame:
    """Return each user's maximum, minimum and mean payment in a date range."""
    return summarize_table(_require_table(spark, table), start, end, users)


def risk(spark: SparkSession, table: str, users: Users = None) -> DataFrame:
    """Return each user's spend rank, volatility, total spend, largest payment and shortest time between payments."""
    return risk_profile(_require_table(spark, table).read(), users)


def risk_documents(
    spark: SparkSession, table: str, folder: str, users: Users = None
) -> None:
    """Write each user's risk profile as a JSON document."""
    write_documents(risk(spark, table, users), folder)


def trend(spark: SparkSession, table: str, users: Users = None) -> DataFrame:
    """Return each user's daily spend and seven-day rolling average, in date order."""
    return spend_trend(_require_table(spark, table).read(), users, ordered=True)


def dashboards(
    spark: SparkSession, table: str, folder: str, users: Users = None
) -> DataFrame:
    """Write an interactive HTML page for each user."""
    return write_pages(_require_table(spark, table).read(), folder, users)


def backfill(
    spark: SparkSession, table: str, as_of: datetime, rows: int = 10_000, seed: int = 0
) -> dict:
    """Append a year of synthetic payments."""
    return batches.backfill(catalog.open_table(spark, table), as_of, rows, seed)


def nightly(
    spark: SparkSession, table: str, night: date, rows: int = 150, seed: int = 0
) -> dict:
    """Append synthetic payments for the day before the run date. Reruns are idempotent."""
    return batches.nightly(catalog.open_table(spark, table), night, rows, seed)


def cadence(
    spark: SparkSession, folder: str, rows: int = 10_000_000, seed: int = 0
) -> None:
    """Write a synthetic CSV batch with one payment per minute, for load testing."""
    csv_files.write_csv(stand_ins.generate_one_per_minute(spark, rows, seed), folder)


def export(spark: SparkSession, table: str, folder: str) -> dict:
    """Export a table as CSV files and verify them."""
    return {
        "rows": csv_files.export_verified(_require_table(spark, table).read(), folder)
    }


def compact(spark: SparkSession, table: str) -> dict:
    """Compact a table's fragmented monthly partitions into fewer files."""
    return _require_table(spark, table).compact()


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a named query on a folder of input tables."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data)


_COMMANDS = (
    adopt,
    fill,
    upload,
    load,
    watch,
    publish,
    summary,
    risk,
    risk_documents,
    trend,
    dashboards,
    backfill,
    nightly,
    cadence,
    export,
    compact,
    catalog.create_table,
    catalog.drop_table,
    query,
)
_OPTIONS = {
    "landing": {"help": "folder in which CSV files arrive"},
    "table": {"help": "name or folder of the payment table"},
    "files": {
        "nargs": "+",
        "help": "paths of the files, in the order in which they count",
    },
    "parquet": {"help": "path of the existing payments"},
    "folder": {"help": "new folder to write to"},
    "checkpoint": {"help": "folder for the stream's progress"},
    "interval": {
        "help": 'how often to look, such as "30 seconds"; without it, load what is there and stop'
    },
    "infer_times": {
        "action": "store_true",
        "help": "also accept times outside the fixed list of forms",
    },
    "start": {"type": date.fromisoformat, "help": "first day of the summary"},
    "end": {"type": date.fromisoformat, "help": "last day of the summary"},
    "users": {"type": int, "nargs": "+", "help": "user ids; all users by default"},
    "as_of": {"type": datetime.fromisoformat, "help": "end of the year to fill"},
    "night": {"type": date.fromisoformat, "help": "date of the run"},
    "rows": {"type": int, "help": "number of payments (default %(default)s)"},
    "seed": {"type": int, "help": "the same seed gives the same payments"},
    "name": {"help": "name of the query or catalog table"},
    "location": {
        "help": "folder for the table's files; managed by the catalog by default"
    },
    "data": {"help": "folder of input tables"},
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    result = command(create_session(), **options)
    if output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(json.dumps(result))


def _require_table(spark: SparkSession, path: str) -> PaymentTable:
    """Open an existing table or raise. A missing table would otherwise read as empty and hide a mistyped path."""
    table = catalog.open_table(spark, path)
    if not table.store.exists():
        raise FileNotFoundError(f"there is no payment table in {path}")
    return table


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Load payment files and report on every user."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in _COMMANDS:
        description = inspect.getdoc(function)
        signature = inspect.signature(function)
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=function)
        for parameter in list(signature.parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **_OPTIONS[parameter.name],
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                help="new folder for the result as Parquet; else its first rows are shown",
            )
    return parser
