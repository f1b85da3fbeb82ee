"""Runs of consecutive calendar days (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(rows: DataFrame, flag: Column, key: str = "city", day: str = "date") -> DataFrame:
    """Tag each flagged row with ``run_id``: flagged days of one key on consecutive dates share it.

    Classic gaps-and-islands: within a key, ``date - row_number`` is constant
    along a run of consecutive dates and changes at every gap.  The window is
    keyed by ``key`` and holds at most one row per calendar day of that key.
    """
    flagged = rows.where(flag)
    order = Window.partitionBy(key).orderBy(day)
    return flagged.withColumn("run_id", F.date_sub(F.col(day), F.row_number().over(order)))


def summarise_runs(runs: DataFrame, min_days: int, key: str = "city", day: str = "date", extra=()) -> DataFrame:
    """One row per run of at least ``min_days`` days: start, end, length and extra aggregates."""
    out = runs.groupBy(key, "run_id").agg(
        F.min(day).alias("start_date"),
        F.max(day).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"),
        *extra,
    )
    return out.where(F.col("days") >= min_days).drop("run_id")
