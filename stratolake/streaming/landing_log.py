"""An append-only log of landings on shared storage, the streaming jobs' source.

The fetcher appends each landing (or fetch attempt) as it happens; the
streaming jobs read the log folder with ``readStream`` and remember in their
checkpoint which files they have processed, so a restart neither skips nor
repeats files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratolake.functions.timeparse import utc_date

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("request_id", T.LongType()),
    ]
)

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("hourly", T.ArrayType(T.StringType())),
        T.StructField("logical_date", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("elapsed_ms", T.IntegerType()),
        T.StructField("response_bytes", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


BACKLOG_BATCHES = 4


def append_to_log(rows: DataFrame, path: str, time_column: str) -> None:
    """Append rows to a log folder partitioned by arrival month (UTC).

    ``rebalance`` on the month keeps a month in one or a few files (AQE
    splits a large month across tasks), rows are sorted by arrival time
    inside each file, so a stream reading a few files per trigger sees
    landings roughly in arrival order.
    """
    arrival = F.date_format(utc_date(F.col(time_column)), "yyyy-MM")
    out = rows.withColumn("arrival_month", arrival).hint("rebalance", "arrival_month")
    out = out.sortWithinPartitions("arrival_month", time_column)
    out.write.mode("append").partitionBy("arrival_month").parquet(path)


def backlog_files_per_trigger(spark: SparkSession, path: str, least: int = 1) -> int:
    """Files per micro-batch with which a stream reads the whole log in BACKLOG_BATCHES batches, or fewer.

    Every batch revises the days that it touches, so a number of batches that
    grew with the log would make the work grow with its square.
    """
    files = len(spark.read.schema("arrival_month STRING").parquet(path).inputFiles())
    return max(least, -(-files // BACKLOG_BATCHES))


def read_log_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """The log folder as a stream, a few files per micro-batch, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )
