"""Collect Spark task I/O and shuffle metrics for a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    rows_read: int = 0
    bytes_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0
    tasks: int = 0
    bytes_to_disk: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield metrics, populated on exit, for all jobs the application starts during the block, including streaming."""
    context = spark.sparkContext._jsc.sc()
    metrics = JobMetrics()
    first_job_id = context.dagScheduler().numTotalJobs()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(
        None,
        map(
            tracker.getJobInfo,
            range(first_job_id, context.dagScheduler().numTotalJobs()),
        ),
    )
    # Spark evicts skipped stages from the status store first; they contribute no metrics.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    for stage in map(context.statusStore().lastStageAttempt, retained_stage_ids):
        metrics.rows_read += stage.inputRecords()
        metrics.bytes_read += stage.inputBytes()
        metrics.rows_shuffled += stage.shuffleWriteRecords()
        metrics.rows_written += stage.outputRecords()
        metrics.tasks += stage.numCompleteTasks()
        metrics.bytes_to_disk += (
            stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        )
