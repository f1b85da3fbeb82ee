"""Stopping the silver stream part-way and resuming it from its checkpoint."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.functions.timeparse import utc_date
from stratolake.streaming.landing_log import append_to_log, backlog_files_per_trigger
from stratolake.streaming.silver_stream import StreamLake, start_silver_stream


def stop_and_resume(spark: SparkSession, landings: DataFrame, log_path: str, lake: StreamLake,
                    files_per_trigger: int = 1, timeout_s: float = 900.0) -> None:
    """Land the earlier half of the landings, stop the stream after its first batch, land the rest, resume.

    The split is by arrival date (the median UTC landing day), so the
    second half arrives while the stream is stopped.  The stop interrupts
    whatever batch is running; the restart reads the checkpoint, re-runs an
    unfinished batch (its writes replace whole partitions) and continues with
    the files that arrived meanwhile.  A batch reads at least
    ``files_per_trigger`` files, and more from a long log.
    """
    arrival = utc_date(F.col("ingested_at"))
    cutoff = landings.select(F.percentile_approx(F.unix_date(arrival), 0.5).alias("d")).collect()[0]["d"]
    early = F.unix_date(arrival) <= F.lit(cutoff)
    append_to_log(landings.where(early), log_path, "ingested_at")
    query = start_silver_stream(spark, log_path, lake, backlog_files_per_trigger(spark, log_path, files_per_trigger))
    deadline = time.monotonic() + timeout_s
    while query.isActive and time.monotonic() < deadline:
        if query.lastProgress is not None:
            break
        time.sleep(0.2)
    query.stop()
    append_to_log(landings.where(~early), log_path, "ingested_at")
    files_per_trigger = backlog_files_per_trigger(spark, log_path, files_per_trigger)
    start_silver_stream(spark, log_path, lake, files_per_trigger).awaitTermination()
