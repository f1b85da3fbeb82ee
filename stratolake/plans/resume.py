"""Stopping a running backfill part-way and restarting it.

The backfill's progress lives in the lake (one record per finished month),
and every write is a committed dynamic partition overwrite, so a stop at any
moment leaves finished months recorded, the interrupted month either fully
old or fully new per day, and nothing half-visible.  Restarting with the
same input finishes the remaining months and yields the same tables as an
uninterrupted run.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from stratolake.plans import jobs
from stratolake.sources import lake as lk


def _progress_records(spark: SparkSession, lake: lk.Lake) -> int:
    return len({r["run"] for r in jobs.progress_records(spark, lake)})


def backfill_with_interruption(spark: SparkSession, docs: DataFrame, lake: lk.Lake, stop_after_batches: int = 1,
                               months_per_batch: int = 1) -> jobs.BackfillResult:
    """Run a backfill, cancel its Spark jobs once some months are done, then run it again to completion.

    The stop is a real cancellation of the running job group, so it can land
    in the middle of a month's write.  Progress is polled from the lake's
    progress records by a second thread, whose jobs are outside the group.
    """
    group = f"backfill-{uuid.uuid4().hex[:8]}"
    outcome: dict = {}

    def first_run():
        spark.sparkContext.setJobGroup(group, "backfill (to be interrupted)", interruptOnCancel=True)
        try:
            outcome["result"] = jobs.backfill(spark, docs, lake, months_per_batch=months_per_batch)
        except Exception as error:  # the cancellation surfaces here as a failed job
            outcome["error"] = error

    worker = threading.Thread(target=first_run, daemon=True)
    worker.start()
    while worker.is_alive():
        if _progress_records(spark, lake) >= stop_after_batches:
            time.sleep(0.5)
            spark.sparkContext.cancelJobGroup(group)
            break
        time.sleep(0.2)
    # Two writers must never share the lake: wait until the first has really ended.
    worker.join()
    return jobs.backfill(spark, docs, lake, months_per_batch=months_per_batch)
