"""Collect row-count metrics from the Spark jobs that an action triggers."""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class QueryCost(NamedTuple):
    shuffled: int
    written: int


def measure_cost(spark: SparkSession, action: Callable[[], object]) -> QueryCost:
    """Return total shuffle write and output records across all stages, including scratch table writes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setJobGroup("other", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = list(
        map(
            store.lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    )
    return QueryCost(
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.outputRecords() for stage in stages),
    )


def measure_rows_per_task(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the rows read by each task that uses execution memory to aggregate, join or sort."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setJobGroup("other", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    row_counts = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = store.taskList(stage_id, 0, 10_000)
        for task_metrics in (
            tasks.apply(i).taskMetrics().get() for i in range(tasks.size())
        ):
            if task_metrics.peakExecutionMemory():
                read_metrics = (
                    task_metrics.inputMetrics(),
                    task_metrics.shuffleReadMetrics(),
                )
                row_counts.append(
                    sum(metrics.recordsRead() for metrics in read_metrics)
                )
    return row_counts
