"""Data-quality reports and gates of the silver job.

All checks of a day are computed in one aggregation over the day's
candidate rows (partial aggregation on every map task, then a tiny shuffle
of one row per day per task), instead of one Spark job per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of the silver gate rules, in the order they are reported.
RULES = ("invalid_json", "outside_day", "temperature_range", "windspeed_range")


class QualityGateError(RuntimeError):
    """A day broke a silver gate; nothing was written for it."""


def day_report(candidates: DataFrame, key: str = "folder_day") -> DataFrame:
    """One row per day with every count the silver job reports or gates on.

    ``candidates`` comes from ``readings.candidate_rows``.  Counts after
    dedup use rows that are the first of their hour in their document.
    """
    positioned = F.col("pos").isNotNull()
    kept = positioned & F.col("first_at_hour")
    return candidates.groupBy(key).agg(
        F.count_if(~F.col("valid_json")).alias("invalid_documents"),
        F.count_if(positioned).alias("candidate_rows"),
        F.count_if(kept).alias("rows"),
        F.count_if(kept & F.col("timestamp").isNull()).alias("timestamp_nulls"),
        F.count_if(kept & F.col("temperature_2m").isNull()).alias("temperature_nulls"),
        F.count_if(kept & F.col("windspeed_10m").isNull()).alias("windspeed_nulls"),
        F.count_if(kept & F.col("temperature_range")).alias("temperature_violations"),
        F.count_if(kept & F.col("windspeed_range")).alias("windspeed_violations"),
        F.count_if(kept & F.col("outside_day")).alias("outside_day"),
        F.count_if(kept & F.col("repeated_hour")).alias("duplicate_keys"),
        F.count_if(positioned & ~F.col("first_at_hour")).alias("surplus_rows"),
    )


def failing_rules(report: DataFrame) -> DataFrame:
    """Add ``reasons``: the gate rules a day breaks, in rule order (empty when it passes)."""
    checks = {
        "invalid_json": F.col("invalid_documents") > 0,
        "outside_day": F.col("outside_day") > 0,
        "temperature_range": F.col("temperature_violations") > 0,
        "windspeed_range": F.col("windspeed_violations") > 0,
    }
    flags = [F.when(checks[name], F.lit(name)) for name in RULES]
    return report.withColumn("reasons", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def null_profile(report: DataFrame) -> DataFrame:
    """Per day: NULL counts of timestamp, temperature and wind speed among silver rows."""
    return report.where((F.col("invalid_documents") == 0) & (F.col("rows") > 0)).select(
        F.col("folder_day").alias("date"),
        "rows",
        "timestamp_nulls",
        "temperature_nulls",
        "windspeed_nulls",
    )


def range_violation_report(report: DataFrame) -> DataFrame:
    """Per day: range and outside-day violations and whether the day would fail."""
    return report.where((F.col("invalid_documents") == 0) & (F.col("rows") > 0)).select(
        F.col("folder_day").alias("date"),
        "temperature_violations",
        "windspeed_violations",
        "outside_day",
        ((F.col("temperature_violations") > 0) | (F.col("windspeed_violations") > 0) | (F.col("outside_day") > 0)).alias("fails"),
    )


def duplicate_key_report(report: DataFrame) -> DataFrame:
    """Per day: (city, hour) keys seen more than once before dedup, and the surplus rows."""
    return report.where((F.col("invalid_documents") == 0) & (F.col("candidate_rows") > 0)).select(
        F.col("folder_day").alias("date"), "duplicate_keys", "surplus_rows"
    )
