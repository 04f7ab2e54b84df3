"""Stage uploads in a landing folder under unique names, and clean up the copies once they are loaded."""

import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import epoch_micros
from tillroll.operators.ordered import OrderedGroups
from tillroll.session import parallelism
from tillroll.sources.filesystem import HadoopPath
from tillroll.sources.landing import MANIFEST, MANIFEST_COLUMNS, INTERNAL_PREFIX
from tillroll.sources.named_files import new_file, resolve_filesystem, write_lines
from tillroll.workspace import materialize, create_scratch_folder

LINES_PER_PART = 100_000

_PART_FILE_NAME_EXPR = "concat('upload_', file_id, '_', piece, '.csv')"


class LandingZone:
    """Delivers uploads to a landing `folder`, which defaults to a new scratch folder.

    Each upload is a row with a unique `file_id`, the original `file_name` and a `received_at` timestamp. Each call
    publishes its uploads atomically by renaming a staging folder. The zone only deletes files that it wrote.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        root = HadoopPath(spark, folder or create_scratch_folder(spark, "landing"))
        root.make_folder()
        self.path = root.uri
        self._deliveries: dict[str, DataFrame] = {}

    def receive(
        self, files: DataFrame, lines: DataFrame, lines_per_part: int = LINES_PER_PART
    ) -> "LandingZone":
        """Write each file's `header_line` and lines. Files too large for a task are split into parts loaded as one."""
        groups = OrderedGroups.of(
            lines, ["file_id"], ["line_id"], min_slice=lines_per_part
        )
        part_lines = groups.slice_number("piece").rows
        headers = files.withColumn("piece", F.expr("0L"))
        if groups.has_cuts:
            headers = files.join(
                part_lines.select("file_id", "piece").distinct(), "file_id", "left"
            ).fillna(0, "piece")
        content = headers.selectExpr(
            f"{_PART_FILE_NAME_EXPR} AS name",
            "NULL AS line_id",
            "nvl(header_line, '') AS text",
        ).union(
            part_lines.join(files, "file_id", "left_semi").selectExpr(
                _PART_FILE_NAME_EXPR, "line_id", "line_text"
            )
        )
        manifest = headers.withColumn("refused", F.lit(False))
        return self._deliver(
            manifest, lambda folder: write_lines(content, folder, order="line_id")
        )

    def copy_in(self, files: DataFrame) -> "LandingZone":
        """Copy each file from its qualified `source` path into the zone, rejecting names that do not end in `.csv`."""
        manifest = files.withColumns(
            {"piece": F.expr("0L"), "refused": ~F.col("file_name").endswith(".csv")}
        )
        accepted = manifest.where("NOT refused").selectExpr(
            "source", f"{_PART_FILE_NAME_EXPR} AS name"
        )

        def copy_to(folder: str) -> DataFrame:
            def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                target_fs, root = resolve_filesystem(folder)
                for batch in batches:
                    for source, name in zip(*batch.to_pydict().values()):
                        source_fs, path = resolve_filesystem(source)
                        with source_fs.open_input_file(path) as src, new_file(
                            target_fs, f"{root}/{name}"
                        ) as dst:
                            shutil.copyfileobj(src, dst)
                    yield batch.select(["name"])

            return materialize(
                accepted.repartition(parallelism(self._spark), "name").mapInArrow(
                    copy, "name string"
                )
            )

        return self._deliver(manifest, copy_to)

    def delivered(self, path_column: str) -> Column:
        """Return a predicate that is true when `path_column` points into one of this zone's delivery folders."""
        return F.split_part(path_column, F.lit("/"), F.lit(-2)).isin(
            list(self._deliveries)
        )

    def remove(self, loaded: DataFrame) -> None:
        """Delete the files in the `path` column of `loaded` that this zone wrote. Idempotent."""
        if not self._deliveries:
            return
        uri = self.path

        def remove_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_filesystem(uri)
            for batch in batches:
                for relative_path in batch.column(0).to_pylist():
                    with suppress(FileNotFoundError):
                        filesystem.delete_file(root + relative_path)
                yield batch

        delivered_files = reduce(DataFrame.union, self._deliveries.values())
        to_delete = delivered_files.join(
            loaded, F.concat(F.lit(uri), "own_path") == F.col("path"), "left_semi"
        )
        to_delete.mapInArrow(remove_files, to_delete.schema).write.format("noop").mode(
            "append"
        ).save()

    def close(self) -> None:
        """After a load, delete this zone's delivery folders that no longer contain CSV files."""
        for delivery_id in list(self._deliveries):
            folder = HadoopPath(self._spark, f"{self.path}/{delivery_id}")
            if not folder.count("*.csv"):
                folder.delete()
                del self._deliveries[delivery_id]

    def _deliver(
        self, manifest: DataFrame, write_files: Callable[[str], DataFrame]
    ) -> "LandingZone":
        delivery_id = uuid.uuid4().hex
        staging_dir = HadoopPath(
            self._spark, f"{self.path}/{INTERNAL_PREFIX}{delivery_id}"
        )
        try:
            entries = manifest.withColumns(
                {
                    "name": F.expr(_PART_FILE_NAME_EXPR),
                    "received": epoch_micros("received_at"),
                }
            )
            entries.select(*MANIFEST_COLUMNS).write.parquet(
                f"{staging_dir.uri}/{MANIFEST}"
            )
            written_files = write_files(staging_dir.uri)
            staging_dir.rename(HadoopPath(self._spark, f"{self.path}/{delivery_id}"))
        finally:
            staging_dir.delete()
        self._deliveries[delivery_id] = written_files.selectExpr(
            f"'/{delivery_id}/' || name AS own_path"
        )
        return self
