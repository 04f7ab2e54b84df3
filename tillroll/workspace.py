"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there as Parquet rather than cached, so they survive executor loss,
support column pruning, and give the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import settings
from tillroll.sources.filesystem import HadoopPath

_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` ends, or otherwise on application exit."""
    folder = HadoopPath(spark, f"{_get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.make_folder()
    cleanup_stack = _cleanup.get()
    if cleanup_stack is None:
        folder.delete_on_exit()
    else:
        cleanup_stack.callback(folder.delete)
    return folder.uri


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path that does not exist yet, inside a new folder from `create_scratch_folder`."""
    return f"{create_scratch_folder(spark, name)}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created inside the block on exit, so they do not accumulate in long-running jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a path that must not exist yet, and return a DataFrame that reads it back.

    The job's shuffle files are cleaned up immediately. Otherwise they would accumulate until the next garbage collection.
    """
    with settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to scratch space."""
    return write_table(df, new_scratch_path(df.sparkSession, "step"))


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a temporary folder for local mode when no checkpoint folder is set. Leaves the session config unchanged."""
    return f"file://{tempfile.mkdtemp(prefix='tillroll-')}"
