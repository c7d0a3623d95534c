"""Helpers for collecting Spark stage metrics for a block of code."""

from contextlib import contextmanager
from typing import NamedTuple


class StageMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    rows_written: int
    memory_bytes: int


def _get_completed_stages(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages_newest_first = (
        context.statusStore().stageList(None, False, False, no_quantiles, []).iterator()
    )
    while stages_newest_first.hasNext():
        stage = stages_newest_first.next()
        if stage.numCompleteTasks():
            record_counts = (
                stage.inputRecords(),
                stage.shuffleWriteRecords(),
                stage.outputRecords(),
            )
            yield stage.stageId(), StageMetrics(
                *record_counts, stage.peakExecutionMemory()
            )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    baseline_stage_id, _ = next(_get_completed_stages(spark), (-1, None))
    stage_metrics = []
    yield stage_metrics
    for stage_id, metrics in _get_completed_stages(spark):
        if stage_id <= baseline_stage_id:
            break
        stage_metrics.append(metrics)
