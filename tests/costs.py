"""Helpers that measure I/O and shuffle costs using Spark's stage metrics."""

from random import Random
from uuid import uuid4

from tests.support import settings

# Smaller than every history table, so Spark plans joins as it would for large tables.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "12k"}


def incompressible_text(seed, length=2000):
    """Generate random text that resists compression, so it stands out in shuffle metrics."""
    return Random(seed).randbytes(length // 2).hex()


def measure_input_rows(spark, action):
    return _sum_stage_metric(spark, action, lambda stage: stage.inputRecords())


def measure_shuffle_rows(spark, action):
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteRecords())


def measure_shuffle_bytes(spark, action):
    return _sum_stage_metric(spark, action, lambda stage: stage.shuffleWriteBytes())


def measure_output_bytes(spark, action):
    return _sum_stage_metric(spark, action, lambda stage: stage.outputBytes())


def measure_shuffle_and_output_bytes(spark, action):
    return _sum_stage_metric(
        spark, action, lambda stage: stage.shuffleWriteBytes() + stage.outputBytes()
    )


def _sum_stage_metric(spark, action, get_metric):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Skipped stages may already have been evicted from the status store.
    retained_ids = filter(tracker.getStageInfo, stage_ids)
    return sum(
        get_metric(status_store.lastStageAttempt(stage_id)) for stage_id in retained_ids
    )
