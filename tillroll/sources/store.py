"""Parquet storage with atomic commits across multiple datasets.

    <path>/commits/0000000001/<dataset>.link      path to external, read-only files
    <path>/commits/0000000002/<dataset>/          rows appended by the commit
    <path>/commits/0000000009/<dataset>.from-2/   rows that supersede those from commit 2 onward
    <path>/commits/0000000009/summary.json        commit metadata
    <path>/staging/<random>/                      in-progress commit, not visible to readers

A commit is published with a single folder rename, so the file system must support atomic renames, as it must for
streaming checkpoints. Published files are never modified or deleted, so active readers keep a consistent snapshot.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.filesystem import HadoopPath, limit_listing_parallelism
from tillroll.workspace import scratch_scope

# When a sorted dataset exceeds this many layers, its newest layers are compacted into one.
MAX_LAYERS = 16
# Parquet keeps min/max statistics per page, so a point lookup in a sorted file reads this many rows.
PAGE_ROWS = 512
# Hex keys account for most of a table's size. Zstandard nearly halves them, while Snappy does not compress them.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

DELETED = "_deleted"
_VERSION = "_commit"
_FROM, _LINK = ".from-", ".link"
_SUMMARY = "summary.json"

RowFilter = Callable[[DataFrame], DataFrame]


class ConcurrentCommitError(RuntimeError):
    """Another writer committed first. No changes were applied, so the operation can be retried."""


@dataclass(frozen=True)
class Dataset:
    """A named dataset with a fixed schema. With a `key`, it supports upserts and reads return the latest row per key.

    Files are sorted by `key`, or by `order` if there is no key, so filters on the leading sort column skip most pages.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()

    @property
    def file_schema(self) -> str:
        return (
            f"{self.schema}, {_VERSION} bigint, {DELETED} boolean"
            if self.key
            else self.schema
        )

    @property
    def sorted_by(self) -> tuple[str, ...]:
        return self.key or self.order


class Store:
    """A collection of datasets under one path. Each read sees a snapshot of the commits published at call time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        after_publish: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._after_publish = after_publish
        self._commits = HadoopPath(spark, f"{path}/commits")
        self._entries: list[str] = []

    def exists(self) -> bool:
        return self._catch_up() > 1

    def layers(self, dataset: Dataset) -> list[str]:
        """Return the folders in the dataset's current snapshot, oldest first."""
        active_layers = []
        for folder in self._published(dataset.name):
            if from_commit := folder.rpartition("/")[2].partition(_FROM)[2]:
                active_layers = [
                    layer
                    for layer in active_layers
                    if _parse_commit_number(layer) < int(from_commit)
                ]
            active_layers.append(folder)
        return active_layers

    def superseded(self, dataset: Dataset) -> list[str]:
        """Return the folders that new readers no longer need. Cleanup is left to the owner's retention policy."""
        return sorted(set(self._published(dataset.name)) - set(self.layers(dataset)))

    def read(self, dataset: Dataset, among: RowFilter | None = None) -> DataFrame:
        """Read the current snapshot. The optional `among` filter may reference only key columns."""
        return self.read_layers(dataset, self.layers(dataset), among)

    def read_layers(
        self, dataset: Dataset, folders: list[str], among: RowFilter | None = None
    ) -> DataFrame:
        """Read the given layers, or partitions within them, as a single DataFrame."""
        df = self._latest(dataset, folders, among)
        return df.where(f"NOT {DELETED}").drop(_VERSION, DELETED) if dataset.key else df

    def history(self) -> list[dict]:
        """Return all commit summaries, oldest first."""
        return [self._summary(path) for path in self._published(_SUMMARY)]

    def last_summary(self, dataset: Dataset) -> dict | None:
        """Return the summary of the latest commit that wrote to the dataset, if any."""
        folders = self._published(dataset.name)
        return (
            self._summary(f"{folders[-1].rpartition('/')[0]}/{_SUMMARY}")
            if folders
            else None
        )

    @contextmanager
    def commit(self, action: str) -> Iterator["Commit"]:
        """Open a commit, and atomically publish any staged writes and summary updates when the block exits.

        Concurrency is optimistic: the commit number is chosen on entry, and publishing fails if another writer has
        committed since. DataFrames created inside the block are invalid after it exits.
        """
        commit_number = self._catch_up()
        staging = HadoopPath(self.spark, f"{self.path}/staging/{uuid.uuid4().hex}")
        initial_summary = {"commit": commit_number, "action": action}
        commit = Commit(self, commit_number, staging.uri, dict(initial_summary))
        try:
            with scratch_scope():
                yield commit
            if commit._written or commit.summary != initial_summary:
                HadoopPath(self.spark, f"{staging.uri}/{_SUMMARY}").write_text(
                    json.dumps(commit.summary)
                )
                self._publish(staging, commit_number)
        finally:
            staging.delete()

    def _latest(
        self, dataset: Dataset, folders: list[str], among: RowFilter | None = None
    ) -> DataFrame:
        """Read rows with the file schema. For a keyed dataset, return the latest row per key, including tombstones."""
        if not folders:
            # The always-false filter lets the optimizer eliminate the empty relation and any joins on it.
            return self.spark.createDataFrame([], dataset.file_schema).where("false")
        paths = (
            HadoopPath(self.spark, folder).read_text() if is_link(folder) else folder
            for folder in folders
        )
        with limit_listing_parallelism(self.spark, len(folders)):
            df = (
                self.spark.read.schema(dataset.file_schema)
                .option("recursiveFileLookup", True)
                .parquet(*paths)
            )
        columns = df.columns
        if among:
            df = among(df)
        if dataset.key and len(folders) > 1:
            latest = F.max_by(
                F.struct(*(name for name in columns if name not in dataset.key)),
                _VERSION,
            )
            df = (
                df.groupBy(*dataset.key)
                .agg(latest.alias("_latest"))
                .select(*dataset.key, "_latest.*")
            )
        return df.select(columns)

    def _publish(self, staging: HadoopPath, commit_number: int) -> None:
        self._commits.make_folder()
        target = HadoopPath(self.spark, f"{self._commits.uri}/{commit_number:010d}")
        try:
            staging.rename(target)
        except Exception as error:
            if target.exists() and staging.exists():
                raise ConcurrentCommitError(
                    f"commit {commit_number} of {self.path} was made by another writer"
                ) from error
            raise
        if self._after_publish:
            self._after_publish()

    def _summary(self, path: str) -> dict:
        return json.loads(HadoopPath(self.spark, path).read_text())

    def _published(self, name: str) -> list[str]:
        self._catch_up()
        names = name, name + _LINK
        return [
            entry
            for entry in self._entries
            if entry.rpartition("/")[2].partition(_FROM)[0] in names
        ]

    def _catch_up(self) -> int:
        """Add new commits to the cached listing, and return the next commit number."""
        # A streaming thread may call this concurrently, so replace the list instead of mutating it.
        entries = self._entries or self._commits.glob("*/*")
        next_commit = _parse_commit_number(entries[-1]) + 1 if entries else 1
        while new_entries := self._commits.glob(f"{next_commit:010d}/*"):
            entries = entries + new_entries
            next_commit = next_commit + 1
        self._entries = entries
        return next_commit


@dataclass(frozen=True)
class Commit:
    """Staged, unpublished writes, at most one per dataset. Each write except `upsert` returns a scan of its rows."""

    store: Store
    number: int
    folder: str
    summary: dict
    _written: dict[str, list[str]] = field(default_factory=dict)

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset, including this commit's staged changes."""
        return self.store.read_layers(
            dataset, self._written.get(dataset.name) or self.store.layers(dataset)
        )

    def append(
        self, dataset: Dataset, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append rows as a new layer. An empty partitioned write adds no layer."""
        folder = self._write(dataset, "", rows, partition_by)
        if partition_by and not folder.count(f"{partition_by}=*"):
            folder.delete()
            return self.store.read_layers(dataset, [])
        self._add_layer(dataset, folder.uri)
        return self.store.read_layers(dataset, [folder.uri])

    def link(self, dataset: Dataset, path: str) -> DataFrame:
        """Append existing Parquet files by reference. The files must not change; missing columns are read as null."""
        link = HadoopPath(self.store.spark, f"{self.folder}/{dataset.name}{_LINK}")
        link.write_text(HadoopPath(self.store.spark, path).uri)
        self._add_layer(dataset, link.uri)
        return self.store.read_layers(dataset, [link.uri])

    def replace(self, dataset: Dataset, rows: DataFrame) -> DataFrame:
        folder = self._write(
            dataset, f"{_FROM}1", self._versioned(rows) if dataset.key else rows
        )
        self._written[dataset.name] = [folder.uri]
        return self.read(dataset)

    def upsert(self, dataset: Dataset, rows: DataFrame) -> None:
        """Insert or update rows by key, or delete them where the optional `DELETED` column is true."""
        self._add_layer(dataset, self._write(dataset, "", self._versioned(rows)).uri)

    def _add_layer(self, dataset: Dataset, folder: str) -> None:
        """Add a layer, and compact the newest layers if a sorted dataset exceeds `MAX_LAYERS`.

        To limit write amplification, compaction stops at a layer more than twice the size of all newer ones combined.
        """
        layers = [*self.store.layers(dataset), folder]
        if dataset.sorted_by and len(layers) > MAX_LAYERS:
            sizes = [HadoopPath(self.store.spark, layer).size() for layer in layers]
            start_idx = max(
                (
                    i
                    for i in range(1, len(layers) - 1)
                    if sizes[i - 1] > 2 * sum(sizes[i:])
                ),
                default=0,
            )
            df = self.store._latest(dataset, layers[start_idx:])
            if dataset.key and not start_idx:
                df = df.where(f"NOT {DELETED}")
            from_commit = (
                _parse_commit_number(layers[start_idx - 1]) + 1 if start_idx else 1
            )
            layers[start_idx:] = [
                self._write(
                    dataset,
                    f"{_FROM}{from_commit}",
                    df.repartitionByRange(*dataset.sorted_by),
                ).uri
            ]
        self._written[dataset.name] = layers

    def _versioned(self, rows: DataFrame) -> DataFrame:
        is_deleted = F.col(DELETED) if DELETED in rows.columns else F.lit(False)
        return rows.withColumns(
            {_VERSION: F.expr(f"{self.number}L"), DELETED: is_deleted}
        )

    def _write(
        self,
        dataset: Dataset,
        suffix: str,
        rows: DataFrame,
        partition_by: str | None = None,
    ) -> HadoopPath:
        folder = HadoopPath(self.store.spark, f"{self.folder}/{dataset.name}{suffix}")
        if dataset.sorted_by:
            rows = rows.sortWithinPartitions(*dataset.sorted_by)
        writer = rows.write.options(**_COMPRESSION).option(
            "parquet.page.row.count.limit", PAGE_ROWS
        )
        writer.parquet(folder.uri, partitionBy=partition_by)
        return folder


def is_link(layer: str) -> bool:
    return layer.endswith(_LINK)


def _parse_commit_number(entry: str) -> int:
    return int(entry.split("/")[-2])
