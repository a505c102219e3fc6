"""Collect shuffle and memory metrics for the Spark jobs run by a block of code."""

from contextlib import contextmanager
from types import SimpleNamespace

from squallmark.session import generate_scratch_name


@contextmanager
def measured(spark):
    """Measure the enclosed jobs' shuffle writes and the peak memory of any single scan task."""
    sc = spark.sparkContext
    job_tag = generate_scratch_name()
    metrics = SimpleNamespace(shuffled_rows=0, shuffled_bytes=0, scan_memory=0)
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    status_store = jvm_sc.statusStore()
    for stage_id in {
        sid for job_id in job_ids for sid in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id) is None:
            # Spark evicts skipped stages first, and they add nothing to the metrics.
            continue
        stage = status_store.lastStageAttempt(stage_id)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        if stage.inputRecords() and not stage.shuffleReadRecords():
            tasks = status_store.taskList(stage_id, stage.attemptId(), stage.numTasks())
            for index in range(tasks.size()):
                peak_memory = (
                    tasks.apply(index).taskMetrics().get().peakExecutionMemory()
                )
                metrics.scan_memory = max(metrics.scan_memory, peak_memory)
