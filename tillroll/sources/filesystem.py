"""File and folder utilities for any file system that Spark is configured to use."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import parallelism, settings

_PARALLEL_LISTING_THRESHOLD = 32


def limit_listing_parallelism(
    spark: SparkSession, path_count: int
) -> AbstractContextManager:
    """Return a context that caps file listing tasks at `parallelism`. Large scans otherwise start one per path."""
    if path_count <= _PARALLEL_LISTING_THRESHOLD:
        return nullcontext()
    return settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                parallelism(spark)
            )
        },
    )


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their paths from the JVM."""
    return len(df._jdf.inputFiles())


class HadoopPath:
    """A path resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._configuration = spark._jsc.hadoopConfiguration()
        jvm_path = self._java("Path")(path)
        self._system = jvm_path.getFileSystem(self._configuration)
        self._path = self._system.makeQualified(jvm_path)

    @property
    def uri(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a Hadoop glob."""
        return sorted(match.getPath().toString() for match in self._matches(pattern))

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match a Hadoop glob."""
        return len(self._matches(pattern))

    def size(self) -> int:
        """Return the total size in bytes of all files in this folder and its subfolders."""
        return self._system.getContentSummary(self._path).getLength()

    def write_text(self, text: str) -> None:
        """Create a small file; fails if it exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, target: "HadoopPath") -> None:
        """Rename atomically; fails if the target exists."""
        no_overwrite = self._spark.sparkContext._gateway.new_array(
            self._java("Options$Rename"), 0
        )
        context = self._java("FileContext").getFileContext(
            self._path.toUri(), self._configuration
        )
        context.rename(self._path, target._path, no_overwrite)

    def delete(self) -> None:
        """Recursively delete this folder. Use only on folders created by this run."""
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Delete this folder when the application exits. Use only on folders created by this run."""
        self._system.deleteOnExit(self._path)

    def _matches(self, pattern: str):
        return self._system.globStatus(self._java("Path")(self._path, pattern)) or []

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")
