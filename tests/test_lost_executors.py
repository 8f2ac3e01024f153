"""Check that jobs return the same results despite repeated loss of executor shuffle files and cached blocks."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from cartlake.jobs import JOBS
from tests.comparing import assert_matches_definition


@contextmanager
def losing_executors(spark, stages_between_losses=4):
    """Repeatedly simulate losing all shuffle files and cached blocks on Spark's only worker as stages progress."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    block_manager = sc._jvm.org.apache.spark.SparkEnv.get().blockManager()

    def inject_executor_losses():
        loss_count, next_loss_stage_id = 0, 0
        while not stop_event.wait(0.005):
            latest_stage_id = max(sc.statusTracker().getActiveStageIds(), default=-1)
            if latest_stage_id >= next_loss_stage_id:
                sc._jsc.sc().dagScheduler().workerRemoved(
                    "worker", block_manager.blockManagerId().host(), "test"
                )
                for rdd_id in list(sc._jsc.getPersistentRDDs()):
                    block_manager.master().removeRdd(rdd_id, False)
                loss_count = loss_count + 1
                next_loss_stage_id = latest_stage_id + stages_between_losses
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(inject_executor_losses)
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count_future.result() > 1


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    "name",
    [
        "silver_to_gold",
        "orders_upsert",
        "gold_star_schema",
        "order_status_history",
        "products_bought_together",
    ],
)
def test_job_recovers_from_executor_loss(spark, awkward_tables, name):
    with losing_executors(spark):
        assert_matches_definition(
            JOBS[name](spark, awkward_tables), JOBS[name], awkward_tables
        )
