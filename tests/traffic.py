"""Collect shuffle and disk spill metrics for the Spark jobs run by a test."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of ``shuffled_bytes``, ``shuffled_rows`` and ``spilled_bytes`` for jobs run in the block.

    The counter is populated only after the block exits.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            last_attempt = status_store.lastStageAttempt(stage_id)
            metrics["shuffled_bytes"] += last_attempt.shuffleWriteBytes()
            metrics["shuffled_rows"] += last_attempt.shuffleWriteRecords()
            metrics["spilled_bytes"] += last_attempt.diskBytesSpilled()
