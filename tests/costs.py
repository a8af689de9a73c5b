"""Capture Spark input and shuffle metrics for a block of code."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the block's `rows_read` and `rows_shuffled`."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    yield metrics
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # In a long-running session, skipped stages are quickly evicted from the status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )
