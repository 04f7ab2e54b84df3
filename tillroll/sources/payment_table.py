"""Append-only payment table, deduplicated by key. The first row to arrive for each key is kept.

Each append is partitioned by month and sorted by user and time, so reads can skip other months and users. Keys are
also stored in a separate sorted index, so a small append reads only one Parquet page per incoming key.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import chain
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import month_of, within_days
from tillroll.operators.keys import find_new_rows
from tillroll.operators.lookup import MAX_IN_LIST_VALUES, Wanted
from tillroll.schema import KEY, PAYMENT_COLUMNS, PAYMENT_SCHEMA, PAYMENT_TYPES
from tillroll.session import limit_shuffle_task_rows, parallelism
from tillroll.sources import layout
from tillroll.sources.filesystem import HadoopPath, count_input_files
from tillroll.sources.store import Commit, Dataset, Store, is_link
from tillroll.workspace import materialize

# Each written row records its lineage: the source job type and an id within that source (a file id or arrival id).
PAYMENTS = Dataset(
    "payments", f"{PAYMENT_SCHEMA}, source string, source_id bigint, {layout.DAY} date"
)
# Compacted month partitions. Each one supersedes all earlier rows for its month.
COMPACTED = Dataset("compacted_payments", PAYMENTS.schema)
KEYS = Dataset("payment_keys", f"{KEY} string", order=(KEY,))
SEED_SOURCE = "seed"

# Lower and upper target sizes for key index files. Files exceed the lower size only once every task has a file.
KEYS_PER_FILE = 250_000, 4_000_000
# Sentinel month values: one for linked or otherwise unsorted files, and one for rows with a null timestamp.
_MIXED = "mixed"
_UNDATED = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Increment:
    """The payments inserted by a commit."""

    rows: DataFrame
    row_count: int

    @cached_property
    def users(self) -> Wanted:
        return Wanted.of(self.rows, "user_id", self.row_count)


class MaterializedView(Protocol):
    """A dataset derived from the payments and updated in the same commit, so the two stay consistent."""

    def update(self, commit: Commit, increment: Increment) -> None: ...


class PaymentTable:
    """A payment table stored in a folder. Reads return no rows until the first commit creates the folder.

    Keys must be canonical. Every writer must pass the same `views` that the table was created with.
    """

    def __init__(
        self, spark: SparkSession, path: str, views: Sequence[MaterializedView] = ()
    ):
        self.spark = spark
        self.store = Store(spark, path, self._published)
        self._views = views

    def read(self) -> DataFrame:
        return self.read_with_sources().select(*PAYMENT_COLUMNS)

    def read_with_sources(self) -> DataFrame:
        return self._scan(self._folders()).drop(layout.DAY)

    def read_added_by(self, source: str) -> DataFrame:
        """Return the payments inserted by `source`, with their `source_id`. Linked files are not scanned."""
        managed_df = self._scan(
            [folder for folder in self._folders() if not is_link(folder)]
        )
        return managed_df.where(F.col("source") == source).drop("source", layout.DAY)

    def read_days(self, start: date, end: date, *extra_cols: str) -> DataFrame:
        """Return payments in an inclusive date range, with any `extra_cols`. Other month partitions are pruned."""
        in_range = within_days(start, end)
        folders_by_month = self._folders_by_month()
        unsorted_df = self._scan(folders_by_month.pop(_MIXED, [])).where(in_range)
        months = [
            month
            for month in folders_by_month
            if start.replace(day=1).isoformat() <= month <= end.isoformat()
        ]
        partitioned_df = self._scan(
            [folder for month in months for folder in folders_by_month[month]]
        )
        partitioned_df = partitioned_df.where(
            f"{layout.DAY} BETWEEN DATE '{start.isoformat()}' AND DATE '{end.isoformat()}'"
        )
        return partitioned_df.union(unsorted_df).select(*PAYMENT_COLUMNS, *extra_cols)

    def adopt(self, parquet_path: str) -> "PaymentTable":
        """Initialize the table by linking existing Parquet files with unique keys. Only the keys are copied.

        The files are read in place, with their original layout, and must not change until the table is compacted.
        """
        file_columns = (
            self.spark.read.option("recursiveFileLookup", True)
            .parquet(parquet_path)
            .columns
        )
        missing = set(PAYMENT_COLUMNS) - set(file_columns)
        if missing:
            raise ValueError(
                f"{parquet_path} lacks the columns: {', '.join(sorted(missing))}"
            )
        return self._start(lambda commit: commit.link(PAYMENTS, parquet_path))

    def seed(
        self, payments: DataFrame, *, split_by: str | None = None
    ) -> "PaymentTable":
        """Initialize the table with a copy of `payments`. Deduplication is skipped, so keys must be unique.

        If `split_by` is given, partition by that column instead of by month.
        """
        df = _with_source(payments, SEED_SOURCE, "NULL", *filter(None, [split_by]))
        if split_by:
            return self._start(lambda commit: commit.append(PAYMENTS, df, split_by))
        return self._start(
            lambda commit: commit.append(
                PAYMENTS, layout.partition_by_month(df), layout.MONTH
            )
        )

    def append(self, df: DataFrame, order_col: str, source: str) -> dict:
        """Insert the first row for each new key in one commit, ordered by the unique numeric column `order_col`.

        Returns the commit summary with `rows_read`, `rows_inserted` and `rows_skipped`. The call is idempotent,
        so it is safe to retry.
        """
        with self.store.commit(source) as commit:
            self.stage(
                commit,
                df.select(*PAYMENT_COLUMNS, order_col),
                [order_col],
                source,
                source_id=order_col,
            )
        return commit.summary

    def stage(
        self,
        commit: Commit,
        df: DataFrame,
        order_cols: Sequence[str],
        source: str,
        source_id: str,
        rows_read: int | None = None,
    ) -> DataFrame:
        """Stage a deduplicated append as part of a larger commit, and return the inserted rows."""
        if rows_read is None:
            rows_read = df.count()
        if self.store.layers(PAYMENTS) and not self.store.layers(KEYS):
            raise ValueError(
                f"{self.store.path} has payments but not their keys; seed a new table from it"
            )
        existing_keys = self.store.read(
            KEYS,
            (
                Wanted.of(df, KEY, rows_read).pick
                if rows_read <= MAX_IN_LIST_VALUES
                else None
            ),
        )
        new_df = _with_source(
            find_new_rows(df, existing_keys, order_cols, rows_read), source, source_id
        )
        with limit_shuffle_task_rows(
            new_df.sparkSession, rows_read
        ), layout.size_partitions_for_files(new_df.sparkSession):
            inserted_df = commit.append(
                PAYMENTS, layout.partition_by_month(new_df), layout.MONTH
            )
        rows_inserted = self._follow_up(commit, inserted_df)
        commit.summary.update(
            rows_read=rows_read,
            rows_inserted=rows_inserted,
            rows_skipped=rows_read - rows_inserted,
        )
        return inserted_df

    def compact(
        self, rows_per_file: int = layout.ROWS_PER_FILE, max_folders: int = 1
    ) -> dict:
        """Compact only the months that have rows in unsorted files or span more than `max_folders` appends.

        A month's file count never increases, and the result is published only if every month's row count, total and
        checksum are unchanged. Returns the rewritten `months`, with their `files_before` and `files_after`.
        """
        with self.store.commit("compact") as commit:
            folders_by_month = self._folders_by_month()
            unsorted_folders = folders_by_month.pop(_MIXED, [])
            unsorted_months = (
                self._scan(unsorted_folders)
                .select(month_of().cast("string"))
                .distinct()
                .collect()
            )
            months = {month or _UNDATED for (month,) in unsorted_months}
            months |= {
                month
                for month, folders in folders_by_month.items()
                if len(folders) > max_folders
            }
            if not months:
                return {"months": [], "files_before": 0, "files_after": 0}
            current_df = self._scan(
                [
                    *unsorted_folders,
                    *(folder for month in months for folder in folders_by_month[month]),
                ]
            )
            stats_before = materialize(layout.compute_monthly_inventory(current_df))
            compacted_df = commit.append(
                COMPACTED,
                layout.clustered(current_df, stats_before, rows_per_file),
                layout.MONTH,
            )
            stats_after = layout.compute_monthly_inventory(compacted_df)
            if set(stats_before.drop("files").collect()) != set(
                stats_after.drop("files").collect()
            ):
                raise RuntimeError(
                    f"the compacted copy of {self.store.path} differs from the table and was discarded"
                )
            commit.summary["months"] = sorted(
                month.replace(_UNDATED, "undated") for month in months
            )
            commit.summary.update(
                files_before=count_input_files(current_df),
                files_after=count_input_files(compacted_df),
            )
        return commit.summary

    def superseded(self) -> list[str]:
        """Return the payment and key folders that new readers no longer need. Cleanup is left to the table owner."""
        active_folders = set(chain.from_iterable(self._folders_by_month().values()))
        all_folders = {
            folder
            for layer in self._layers()
            for folder in self._months_of(layer).values()
        }
        return sorted(
            folder for folder in all_folders - active_folders if not is_link(folder)
        ) + self.store.superseded(KEYS)

    def _published(self) -> None:
        """Hook called after each commit is published."""

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.store.read_layers(PAYMENTS, folders)

    def _layers(self) -> list[str]:
        # List compactions first: a concurrent compaction may be missed, but never an append that preceded it.
        return sorted(self.store.layers(COMPACTED) + self.store.layers(PAYMENTS))

    def _folders(self) -> list[str]:
        if not self.store.layers(COMPACTED):
            return self.store.layers(PAYMENTS)
        return list(chain.from_iterable(self._folders_by_month().values()))

    def _folders_by_month(self) -> dict[str, list[str]]:
        folders_by_month = defaultdict(list)
        for layer in self._layers():
            partitions = self._months_of(layer)
            if layer.endswith(COMPACTED.name):
                folders_by_month.update({month: [] for month in (_MIXED, *partitions)})
            for month, folder in partitions.items():
                folders_by_month[month].append(folder)
        return folders_by_month

    def _months_of(self, layer: str) -> dict[str, str]:
        folders = HadoopPath(self.spark, layer).glob(f"{layout.MONTH}=*")
        return {folder.rpartition("=")[2]: folder for folder in folders} or {
            _MIXED: layer
        }

    def _start(self, initial_load: Callable[[Commit], DataFrame]) -> "PaymentTable":
        with self.store.commit(SEED_SOURCE) as commit:
            if self._layers():
                raise ValueError(f"{self.store.path} has payments already; use append")
            self._follow_up(commit, initial_load(commit))
        return self

    def _follow_up(self, commit: Commit, inserted_df: DataFrame) -> int:
        """Update the key index and materialized views with the inserted rows, and return the row count."""
        view_names = sorted(type(view).__name__ for view in self._views)
        last_summary = self.store.last_summary(KEYS)
        if last_summary and last_summary["views"] != view_names:
            raise ValueError(
                f"{self.store.path} keeps the views {last_summary['views']}, not {view_names}"
            )
        commit.summary["views"] = view_names
        increment = Increment(inserted_df.drop(layout.DAY), inserted_df.count())
        if increment.row_count or not last_summary:
            max_files, min_files = (
                increment.row_count // size + 1 for size in KEYS_PER_FILE
            )
            num_files = max(min(max_files, parallelism(self.spark)), min_files)
            commit.append(
                KEYS, inserted_df.select(KEY).repartitionByRange(num_files, KEY)
            )
        if increment.row_count:
            with limit_shuffle_task_rows(self.spark, increment.row_count):
                for view in self._views:
                    view.update(commit, increment)
        return increment.row_count


def enforce_payment_schema(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the payment columns and `extra_exprs`. Schema mismatches raise immediately; null keys fail on write."""
    actual_types = dict(df.dtypes)
    mismatched = [
        f"{name} {sql_type}"
        for name, sql_type in PAYMENT_TYPES.items()
        if actual_types.get(name) != sql_type
    ]
    if mismatched:
        raise ValueError(f"payments need the columns: {', '.join(mismatched)}")
    required_key = f"coalesce({KEY}, raise_error('a payment has no {KEY}')) AS {KEY}"
    return df.selectExpr(required_key, *PAYMENT_COLUMNS[1:], *extra_exprs)


def _with_source(
    df: DataFrame, source: str, source_id: str, *extra_exprs: str
) -> DataFrame:
    validated_df = enforce_payment_schema(
        df, f"CAST({source_id} AS BIGINT) AS source_id", *extra_exprs
    )
    return validated_df.withColumn("source", F.lit(source))
