"""Write text files whose names come from a column, which Spark's built-in writers do not support.

Tasks write through PyArrow, so the folder must be on a shared file system that PyArrow can access.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame

from tillroll.session import parallelism
from tillroll.sources.filesystem import HadoopPath
from tillroll.workspace import materialize

_MANIFEST_SCHEMA = pa.schema([("name", pa.string()), ("size_bytes", pa.int64())])


def write_lines(lines: DataFrame, folder: str, order: str | None = None) -> DataFrame:
    """Write each row's `text` as a line of the file `name` in `folder`. Return each file's `name` and `size_bytes`.

    Lines are sorted by the `order` column. If it is omitted, each row is a whole file and there is no shuffle.
    Files are written atomically, so failed or duplicate task attempts are safe.
    """
    spark = lines.sparkSession
    uri = HadoopPath(spark, folder).uri
    if order:
        lines = lines.repartition(parallelism(spark), "name").sortWithinPartitions(
            "name", order
        )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = resolve_filesystem(uri)
        written_files = [
            {
                "name": name,
                "size_bytes": _write_file(
                    system, f"{root}/{name}", (chunk for _, chunk in chunks)
                ),
            }
            for name, chunks in groupby(_iter_file_chunks(batches), key=itemgetter(0))
        ]
        yield pa.RecordBatch.from_pylist(written_files, _MANIFEST_SCHEMA)

    return materialize(
        lines.selectExpr("name", r"text || '\n'").mapInArrow(
            write, "name string, size_bytes bigint"
        )
    )


def resolve_filesystem(hadoop_uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a qualified Hadoop URI."""
    return fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", hadoop_uri), safe=":/@")
    )


@contextmanager
def new_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is atomically published at `path` on successful exit."""
    folder = posixpath.dirname(path)
    system.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    system.move(temp_path, path)


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Concatenate consecutive lines with the same file name in each batch, avoiding a Python call per line."""
    for batch in batches:
        names, lines = batch.columns
        runs = pc.run_end_encode(names)
        lines_per_run = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], lines)
        chunks = pc.binary_join(lines_per_run, pa.scalar("", lines.type))
        yield from zip(runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks))


def _write_file(system: fs.FileSystem, path: str, chunks: Iterator[pa.Buffer]) -> int:
    with new_file(system, path) as stream:
        return sum(stream.write(chunk) for chunk in chunks)
