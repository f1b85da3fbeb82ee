"""The lake on shared storage: bronze folder, silver and gold partitions, compact months.

Layout under a lake root::

    bronze/weather/city=<city>/year=YYYY/month=MM/day=DD/   one text file per city-day (the body)
    bronze_compact/weather/year=YYYY/month=MM/               compacted months (Parquet)
    silver/weather/date=YYYY-MM-DD/                          hourly rows (Parquet)
    silver/quarantine/folder_day=YYYY-MM-DD/                 rows diverted by the quarantine job
    silver/invalid_documents/folder_day=YYYY-MM-DD/          documents it found not to be valid JSON
    gold/weather/date=YYYY-MM-DD/                            daily rows (Parquet)

Every write is a dynamic partition overwrite: only the partitions present in
the written rows are replaced, and Spark's commit protocol moves them into
place only when the whole job commits, so a failed or stopped write leaves
the previous partitions intact.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratolake.functions.timeparse import folder_day
from stratolake.schemas import GOLD_SCHEMA, SILVER_SCHEMA

# Schema of a bronze file read back: the body line plus the folder's partition
# values, all text so that names like "02" or "1234" are not retyped.
BRONZE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

COMPACT_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
    ]
)


# Options of writes that create many small files.  On a local disk without Hadoop's native
# library, the default file system starts two processes per new file to set permissions and
# keeps a checksum file beside each; the raw one does neither.  Other stores ignore the options.
SMALL_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


@dataclass(frozen=True)
class Lake:
    """Paths of one lake."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/weather"

    @property
    def bronze_compact(self) -> str:
        return f"{self.root}/bronze_compact/weather"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/weather"

    @property
    def silver_all_measures(self) -> str:
        return f"{self.root}/silver/weather_all_measures"

    @property
    def all_measures_history(self) -> str:
        return f"{self.root}/silver/all_measures_history"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver/quarantine"

    @property
    def invalid_documents(self) -> str:
        return f"{self.root}/silver/invalid_documents"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/weather"

    @property
    def daily_kpis(self) -> str:
        return f"{self.root}/gold/daily_kpis"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"


def _is_missing_path(error: AnalysisException) -> bool:
    return (error.getCondition() or "") == "PATH_NOT_FOUND"


def as_date(day) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def write_partitions(rows: DataFrame, path: str, partition_by: str | list[str], fmt: str = "parquet", sort_within=()) -> None:
    """Replace exactly the partitions present in ``rows`` (dynamic overwrite).

    ``rebalance`` on the partition columns gathers each partition value into
    few tasks, so a day becomes one or a few files instead of one file per
    writing task; AQE splits a value whose data is skewed and merges small
    ones.  Unlike ``repartition(partition column)`` it never forces a huge
    day through a single task.  Rows are sorted by the partition columns
    first, which is the order the writer needs, then by ``sort_within`` for
    data skipping inside files.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    out = rows.hint("rebalance", *cols).sortWithinPartitions(*cols, *sort_within)
    (
        out.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **SMALL_FILES)
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )


def land_bronze(kept: DataFrame, lake: Lake) -> None:
    """Write each kept landing's body, unchanged, as its city-day's bronze file.

    ``kept`` has city, year, month, day and body, one row per city-day.
    Re-landing a city-day replaces its file; other city-days stay.  Rows are
    clustered by city and month, so each city-day gets a single file and a new
    lake's first commit moves a city's month as one folder, not day by day.
    The number of tasks is set, since files cost time by their number: by their
    few bytes, Spark would merge them into fewer tasks.
    """
    rows = kept.select(F.col("body").alias("value"), "city", "year", "month", "day")
    tasks = 4 * kept.sparkSession.sparkContext.defaultParallelism
    rows = rows.repartition(tasks, "city", "year", "month")
    writer = rows.write.options(partitionOverwriteMode="dynamic", **SMALL_FILES).partitionBy("city", "year", "month", "day")
    try:
        writer.mode("errorifexists").text(lake.bronze)
    except AnalysisException as error:
        if error.getCondition() != "PATH_ALREADY_EXISTS":
            raise
        writer.mode("overwrite").text(lake.bronze)


def city_day_id() -> Column:
    """A document's id: a hash of its city-day, the same whether it is read from its file or from a compact month."""
    return F.xxhash64("city", "year", "month", "day")


def add_to_compact_month(kept: DataFrame, lake: Lake, day) -> None:
    """Add a day's new landings to its month's compact copy, if there is one; readers take the newest per city."""
    if read_compact_month(kept.sparkSession, lake, day) is None:
        return
    rows = kept.select(
        "city",
        F.lit(as_date(day)).alias("date"),
        city_day_id().alias("doc_id"),
        "body",
        F.current_timestamp().alias("landed_at"),
        "year",
        "month",
    )
    rows.write.mode("append").partitionBy("year", "month").parquet(lake.bronze_compact)


def _file_documents(raw: DataFrame) -> DataFrame:
    """Bronze files as documents; the line end that the text writer adds is taken off, others belong to the body."""
    return raw.select(
        city_day_id().alias("doc_id"),
        "city",
        folder_day().alias("folder_day"),
        F.regexp_replace("value", "\\n\\z", "").alias("body"),
        "year",
        "month",
    )


def read_bronze_day(spark: SparkSession, lake: Lake, day) -> DataFrame | None:
    """The bronze documents of one day (one per city), or None when the day has no folder.

    A compacted month is read from its compact copy; otherwise the day's
    city folders are listed through a glob on the day, never the whole tree.
    Returns doc_id (see ``city_day_id``), city, folder_day and body.
    """
    d = as_date(day)
    y, m, dd = f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"
    compact = read_compact_month(spark, lake, d)
    if compact is not None:
        newest = F.max_by("body", F.struct("landed_at", "doc_id")).alias("body")
        docs = compact.where(F.col("date") == F.lit(d)).groupBy("city", "date").agg(newest)
        docs = docs.select("city", F.col("date").alias("folder_day"), "body", F.lit(y).alias("year"), F.lit(m).alias("month"), F.lit(dd).alias("day"))
        return docs.select(city_day_id().alias("doc_id"), "city", "folder_day", "body", "year", "month")
    return _read_bronze_files(spark, lake, f"{lake.bronze}/city=*/year={y}/month={m}/day={dd}")


def read_bronze_month(spark: SparkSession, lake: Lake, month) -> DataFrame | None:
    """The documents in a month's small files, compacted or not, or None when there is none."""
    d = as_date(month)
    return _read_bronze_files(spark, lake, f"{lake.bronze}/city=*/year={d.year:04d}/month={d.month:02d}")


def read_bronze_all(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """Every bronze document of the folder (for backfills), or None when there is none."""
    return _read_bronze_files(spark, lake, lake.bronze)


def _read_bronze_files(spark: SparkSession, lake: Lake, path: str) -> DataFrame | None:
    try:
        raw = spark.read.schema(BRONZE_FILE_SCHEMA).option("basePath", lake.bronze).text(path, wholetext=True)
    except AnalysisException as error:
        if _is_missing_path(error):
            return None
        raise
    return _file_documents(raw)


def compact_month_path(lake: Lake, day) -> str:
    d = as_date(day)
    return f"{lake.bronze_compact}/year={d.year:04d}/month={d.month:02d}"


def read_compact_month(spark: SparkSession, lake: Lake, day) -> DataFrame | None:
    """The compact copy of a day's month, if that month has been compacted."""
    try:
        return spark.read.schema(COMPACT_SCHEMA).option("basePath", lake.bronze_compact).parquet(
            compact_month_path(lake, day)
        )
    except AnalysisException as error:
        if _is_missing_path(error):
            return None
        raise


def read_partition(spark: SparkSession, path: str, column: str, value, schema: T.StructType) -> DataFrame | None:
    """One partition (``column=value``) of a partitioned Parquet dataset, or None when absent."""
    try:
        rows = spark.read.schema(schema).option("basePath", path).parquet(f"{path}/{column}={value}")
        return rows.select(*schema.fieldNames())
    except AnalysisException as error:
        if _is_missing_path(error):
            return None
        raise


def read_dataset(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A whole partitioned Parquet dataset, or None when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as error:
        if _is_missing_path(error):
            return None
        raise


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame | None:
    return read_dataset(spark, lake.silver, SILVER_SCHEMA)


def read_gold(spark: SparkSession, lake: Lake) -> DataFrame | None:
    return read_dataset(spark, lake.gold, GOLD_SCHEMA)
