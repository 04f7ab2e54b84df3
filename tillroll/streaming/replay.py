"""Replay a table as a stream of deliveries, to rebuild streaming output or test failure recovery."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import KEY
from tillroll.sources.filesystem import HadoopPath
from tillroll.streaming.jobs import StreamJob
from tillroll.workspace import create_scratch_folder

NUM_DELIVERIES = 3


def assign_delivery_by_arrival(
    rows: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> Column:
    """Return a zero-based delivery number that buckets rows into contiguous `arrival_id` ranges of similar size."""
    quantiles = [n / num_deliveries for n in range(1, num_deliveries + 1)]
    (upper_bounds,) = rows.select(
        F.percentile_approx("arrival_id", quantiles, 100)
    ).first()
    return F.expr(
        " + ".join(
            [
                "0",
                *(f"int(arrival_id > {bound}L)" for bound in (upper_bounds or [])[:-1]),
            ]
        )
    )


def assign_delivery_out_of_order(num_deliveries: int = NUM_DELIVERIES) -> Column:
    """Return a delivery number based on a hash of the key, so all deliveries overlap in event time."""
    return F.expr(f"pmod(hash({KEY}), {num_deliveries})")


def split_into_deliveries(
    rows: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split `rows` into one batch DataFrame per delivery, using `assign_delivery_by_arrival`."""
    delivery_number = assign_delivery_by_arrival(rows, num_deliveries)
    return [rows.where(delivery_number == n) for n in range(num_deliveries)]


class StreamReplay:
    """Replays a DataFrame as a file-based `stream`, one delivery at a time."""

    def __init__(self, rows: DataFrame, delivery_number: Column):
        self._spark = rows.sparkSession
        self._root = create_scratch_folder(self._spark, "replay")
        self.checkpoint = f"{self._root}/checkpoint"
        rows.withColumn("delivery", delivery_number).write.parquet(
            f"{self._root}/waiting", partitionBy="delivery"
        )
        HadoopPath(self._spark, f"{self._root}/released").make_folder()
        reader = self._spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(f"{self._root}/released")

    def releases(self) -> Iterator[int]:
        """Atomically move the next delivery into the source folder on each iteration, and yield its number."""
        folders = HadoopPath(self._spark, f"{self._root}/waiting").glob("delivery=*")
        for number, folder in sorted(
            (int(folder.rpartition("=")[2]), folder) for folder in folders
        ):
            HadoopPath(self._spark, folder).rename(
                HadoopPath(self._spark, f"{self._root}/released/{number}")
            )
            yield number

    def through(self, job: StreamJob) -> None:
        """Run a job over the stream, stopping after each delivery and resuming from the checkpoint for the next."""
        for _ in self.releases():
            job.catch_up(self.checkpoint)
