"""Collect shuffle metrics for the Spark jobs run inside a `with` block."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    rows: int = 0
    bytes: int = 0
    most_rows_in_a_task: int = 0


@contextmanager
def counting_shuffles(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics that are populated when the block exits."""
    totals, tag = ShuffleMetrics(), uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        yield totals
    finally:
        spark.sparkContext.removeJobTag(tag)

    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = jvm_context.statusStore().taskList(stage_id, 0, 10_000).iterator()
        while tasks.hasNext():
            task_metrics = tasks.next().taskMetrics()
            if task_metrics.isDefined():
                write_metrics = task_metrics.get().shuffleWriteMetrics()
                records_read = task_metrics.get().shuffleReadMetrics().recordsRead()
                totals.rows += write_metrics.recordsWritten()
                totals.bytes += write_metrics.bytesWritten()
                totals.most_rows_in_a_task = max(
                    totals.most_rows_in_a_task, records_read
                )
