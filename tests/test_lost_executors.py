"""Jobs return complete results when shuffle output is lost mid-run, as happens on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from shelflife.analysis.queries import user_action_timeline
from shelflife.panel.queries import sku_order_merge_job
from tests.support import assert_same_rows, run_sql_definition, session_settings


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output once per job, while a stage is only partially complete."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    affected_job_ids = set()
    tracker = sc.statusTracker()
    spark_env = sc._jsc.sc().env()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            for job in filter(
                None,
                map(
                    tracker.getJobInfo,
                    set(tracker.getActiveJobsIds()) - affected_job_ids,
                ),
            ):
                stage = tracker.getStageInfo(max(job.stageIds))
                if (
                    len(job.stageIds) > 1
                    and stage
                    and 0 < stage.numCompletedTasks < stage.numTasks
                ):
                    affected_job_ids.add(job.jobId)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    if not affected_job_ids:
        pytest.skip("every stage finished before it could be disturbed")


@pytest.mark.parametrize("query", [sku_order_merge_job, user_action_timeline])
def test_salted_joins_and_partitioned_ranks_recompute_deterministically(
    spark, awkward_dir, as_if_large, query
):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "96",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_conf), losing_shuffle_output(spark):
        result = query(spark, awkward_dir).toArrow()
    assert_same_rows(result, run_sql_definition(awkward_dir, query.__name__))
