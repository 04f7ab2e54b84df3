"""Read pending uploads from a landing folder.

The folder accepts any file under any name. Each is a separate upload, with its modification time as the received time.
Following Spark's convention, a name that starts with `_` or `.` marks a file that is still being written, so such a
file is listed as `unfinished`.

A `LandingZone` instead delivers a folder of copies with a manifest, which records each copy's original file name, its
arrival order, and the upload it is a part of. Only the extension is ever parsed from a file name.

Tasks list files and read headers with PyArrow, since Spark's sources skip empty and in-progress files. They also use
it to read small files, for which Spark's text source takes longer to plan and open a scan than to parse the lines.
"""

import posixpath
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from tillroll.session import parallelism
from tillroll.sources.filesystem import HadoopPath, limit_listing_parallelism
from tillroll.sources.named_files import resolve_filesystem

# Folders with this prefix are internal to `LandingZone` and are not treated as uploads.
INTERNAL_PREFIX = "_tillroll_"
MANIFEST = f"{INTERNAL_PREFIX}manifest"
# A manifest has one row per copied file, keyed by `name`. A `refused` upload has a row but no file.
MANIFEST_COLUMNS = ("name", "refused", "file_id", "file_name", "received", "piece")

# Files up to this size are read fully into memory, `_FILE_BATCH_SIZE` at a time per task.
SMALL_FILE_BYTES = 128 * 1024
_FILE_BATCH_SIZE = 128

_METADATA_FILE_PATTERN = re.compile(rf"_SUCCESS|\..*\.crc|{INTERNAL_PREFIX}.*")
_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified": pa.int64(),
        "size": pa.int64(),
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "received": pa.int64(),
        "piece": pa.int64(),
    }
)
_FOLDER = fs.FileType.Directory
_PEEK_BYTES = 4096
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")
# Hadoop's local file checksums fail on names containing a colon, and on files edited after they were written.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class LandingFolder:
    """Lists and reads the files in a landing folder and its subfolders."""

    def __init__(self, spark: SparkSession, folder: str):
        location = HadoopPath(spark, folder)
        if not location.exists():
            raise FileNotFoundError(f"there is no landing folder {folder}")
        self._spark, self.uri = spark, location.uri

    def files(self) -> DataFrame:
        """Return one row per file. Tasks redo the listing on every evaluation, without opening any upload.

        `path`, `modified` and `size` describe the file. `upload`, `file_id`, `file_name`, `received` and `arrival`
        describe its upload, and `piece` is its part number. `received` and `arrival` define the upload order.
        """
        uri = self.uri

        def list_root(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _list_folder(*resolve_filesystem(uri), "")

        def list_recursively(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                folders = batch.filter(batch["is_folder"])["path"].to_pylist()
                yield from list_recursively(
                    _list_folder(*resolve_filesystem(uri), folder) for folder in folders
                )

        schema = from_arrow_schema(_LISTING_SCHEMA)
        root_entries = self._spark.range(1, numPartitions=1).mapInArrow(
            list_root, schema
        )
        entries = root_entries.repartition(parallelism(self._spark), "path").mapInArrow(
            list_recursively, schema
        )
        return (
            entries.where("NOT is_folder")
            .withColumn("root", F.lit(f"{uri}/"))
            .selectExpr(
                "root || path AS path",
                "modified",
                "size",
                "coalesce(piece, 0) AS piece",
                "root || IF(file_id IS NULL, path, regexp_replace(path, '[^/]+$', string(file_id))) AS upload",
                "coalesce(file_id, xxhash64(root, path, modified, size)) AS file_id",
                "coalesce(file_name, substring_index(path, '/', -1)) AS file_name",
                "coalesce(received, modified) AS received",
                "file_id AS arrival",
                "path RLIKE '(^|/)[_.]' AS unfinished",
            )
        )

    def arrivals(self) -> DataFrame:
        """Stream the `path` of each new non-empty file. Every trigger produces a micro-batch, even if empty."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = (
            self._spark.readStream.format("binaryFile")
            .schema(schema)
            .option("recursiveFileLookup", True)
        )
        heartbeat = (
            self._spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return (
            reader.load(self.uri)
            .select("path")
            .union(heartbeat.where("value < 0").selectExpr("string(value)"))
        )

    def first_line(self, path: Column) -> Column:
        """Return the first line of each file, or null for a null path. Like `lines`, strips one byte-order mark."""
        uri = self.uri

        def read_first_lines(paths: pa.Array) -> pa.Array:
            filesystem, root = resolve_filesystem(uri)
            lines = [
                file and _read_first_line(filesystem, root + file.removeprefix(uri))
                for file in paths.to_pylist()
            ]
            return pa.array(lines, pa.string())

        return F.arrow_udf(read_first_lines, "string").asNondeterministic()(path)

    def lines(self, paths: list[str]) -> DataFrame:
        """Read lines from the given files only. `block` and `position` define the line order within each `path`.

        Large files are split across tasks. A retried task reads the same bytes and produces the same positions.
        """
        # Hadoop cannot glob a name with a colon, and Spark treats glob characters literally only in single-path scans.
        literal = {
            path
            for path in paths
            if _GLOB_METACHAR_PATTERN.search(path)
            and ":" in path.removeprefix(self.uri)
        }
        with limit_listing_parallelism(self._spark, len(paths)):
            scan = self._scan(
                [
                    _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path)
                    for path in paths
                    if path not in literal
                ]
            )
        lines = reduce(
            DataFrame.union,
            (self._scan([path], __globPaths__=False) for path in literal),
            scan,
        )
        return lines.selectExpr(
            "IF(contains(url, '%'), url_decode(replace(url, '+', '%2B')), url) AS path",
            "block",
            "monotonically_increasing_id() AS position",
            "value AS line_text",
        )

    def small_file_lines(self, files: DataFrame) -> DataFrame:
        """Like `lines`, given one row per file of at most `SMALL_FILE_BYTES`. The other input columns replace `path`.

        Each file is read by the task that processes its row, which avoids collecting paths and joining lines.
        """
        uri = self.uri
        metadata_schema = files.drop("path").schema

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_filesystem(uri)
            for batch in batches:
                for start in range(0, len(batch), _FILE_BATCH_SIZE):
                    file_batch = batch.slice(start, _FILE_BATCH_SIZE)
                    paths = (
                        root + path.removeprefix(uri)
                        for path in file_batch["path"].to_pylist()
                    )
                    lines = pa.array(
                        [_read_lines(filesystem, path) for path in paths],
                        pa.list_(pa.binary()),
                    )
                    line_metadata = file_batch.drop_columns("path").take(
                        pc.list_parent_indices(lines)
                    )
                    yield line_metadata.append_column("line", lines.flatten())

        lines = files.mapInArrow(
            read_files,
            StructType([*metadata_schema, StructField("line", BinaryType())]),
        )
        return lines.selectExpr(
            *metadata_schema.names,
            "0L AS block",
            "monotonically_increasing_id() AS position",
            "string(line) AS line_text",
        )

    def _scan(self, paths: list[str], **options: bool) -> DataFrame:
        text = self._spark.read.options(
            recursiveFileLookup=True, **_NO_CHECKSUM_OPTIONS, **options
        ).text(paths)
        return text.selectExpr(
            "_metadata.file_path AS url", "_metadata.file_block_start AS block", "value"
        )


def _list_folder(filesystem: fs.FileSystem, root: str, folder: str) -> pa.RecordBatch:
    """List one folder's entries, enriched with metadata from its manifest if it has one."""
    infos = {
        info.base_name: info
        for info in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{folder}", bool(folder))
        )
    }
    entries = {
        name: {
            "is_folder": info.type == _FOLDER,
            "modified": (info.mtime_ns or 0) // 1000,
            "size": info.size,
        }
        for name, info in infos.items()
        if not _METADATA_FILE_PATTERN.fullmatch(name)
    }
    if MANIFEST in infos:
        for upload in pq.read_table(
            infos[MANIFEST].path, filesystem=filesystem, use_threads=False
        ).to_pylist():
            if upload["refused"] or upload["name"] in entries:
                entries.setdefault(upload["name"], {"is_folder": False}).update(upload)
    rows = [
        {**entry, "path": posixpath.join(folder, name)}
        for name, entry in entries.items()
    ]
    return pa.RecordBatch.from_pylist(rows, _LISTING_SCHEMA)


def _read_lines(filesystem: fs.FileSystem, path: str) -> list[bytes]:
    """Read lines as Spark's text source does: undecoded, split on CR, LF or CRLF, with one byte-order mark stripped."""
    with filesystem.open_input_file(path) as file:
        return file.read().removeprefix(BOM_UTF8).splitlines()


def _read_first_line(filesystem: fs.FileSystem, path: str) -> str:
    line = bytearray()
    with filesystem.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_PEEK_BYTES):
            head, *rest = re.split(rb"[\r\n]", chunk, maxsplit=1)
            line += head
            if rest:
                break
    return line.decode("utf-8-sig", errors="replace")
