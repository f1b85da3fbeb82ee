"""Quarantine instead of failing: divert rule-breaking rows and keep the rest.

Candidate rows are built exactly as the silver job builds them.  A row is
diverted with every rule it breaks; valid rows of every day go to silver,
so a day is never failed for range.  Documents that are not valid JSON
contribute no rows and are listed on their own.

A rerun replaces what earlier runs reported for the days it processes, and
leaves other days alone.  A write replaces only partitions that it has rows
for, so each processed day also gets one marker row without reasons, which
readers skip; a corrected day thus ends with its marker alone.  Silver has no
markers: a day left without any valid row keeps its earlier silver rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratolake.operators.readings import candidate_rows
from stratolake.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from stratolake.settings import ensure_checkpoint_dir
from stratolake.sources import lake as lk

# Row rules of the quarantine, in the order they are reported.
ROW_RULES = ("temperature_range", "windspeed_range", "outside_day")

QUARANTINE_COLUMNS = (*SILVER_COLUMNS, "folder_day", "reasons")

QUARANTINE_SCHEMA = T.StructType(
    list(SILVER_SCHEMA.fields)
    + [T.StructField("folder_day", T.DateType()), T.StructField("reasons", T.ArrayType(T.StringType()))]
)

INVALID_DOCUMENTS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("folder_day", T.DateType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])


@dataclass
class QuarantineSplit:
    valid: DataFrame
    invalid: DataFrame
    invalid_documents: DataFrame


def _tagged(staged: DataFrame) -> DataFrame:
    """Deduplicated candidate rows with the list of row rules each breaks."""
    kept = staged.where(F.col("pos").isNotNull() & F.col("first_at_hour"))
    reasons = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in ROW_RULES]), lambda x: x.isNotNull())
    return kept.withColumn("reasons", reasons)


def quarantine_invalid_rows(spark: SparkSession, docs: DataFrame, lake: lk.Lake) -> QuarantineSplit:
    """Write valid rows to silver by date and invalid rows to the quarantine by folder day.

    The documents are parsed once into a checkpoint that all three outputs
    read.  Returns the split as read back from the lake.
    """
    ensure_checkpoint_dir(spark)
    staged = candidate_rows(docs).checkpoint()
    tagged = _tagged(staged)
    lk.write_partitions(tagged.where(F.size("reasons") == 0).select(*SILVER_COLUMNS), lake.silver, "date")
    days = staged.select("folder_day").distinct()
    bad = staged.where(~F.col("valid_json")).select("doc_id", "city", "folder_day", F.array(F.lit("invalid_json")).alias("reasons"))
    _replace_days(tagged.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS), days, lake.quarantine)
    _replace_days(bad, days, lake.invalid_documents)
    valid = lk.read_dataset(spark, lake.silver, SILVER_SCHEMA)
    return QuarantineSplit(
        valid if valid is not None else spark.createDataFrame([], SILVER_SCHEMA),
        _reported(spark, lake.quarantine, QUARANTINE_SCHEMA),
        _reported(spark, lake.invalid_documents, INVALID_DOCUMENTS_SCHEMA).drop("reasons"),
    )


def _replace_days(found: DataFrame, days: DataFrame, path: str) -> None:
    """Write what was found, and a marker row for every processed day."""
    lk.write_partitions(found.unionByName(days, allowMissingColumns=True), path, "folder_day")


def _reported(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything found so far, without the marker rows."""
    rows = lk.read_dataset(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.where(F.col("reasons").isNotNull())


# DuckDB SQL for the quarantined rows, appended to ``lake_build.LAKE_BUILD_SQL``.
QUARANTINE_INVALID_ROWS_SQL = """
SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m, date, folder_day, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN temperature_2m < -80 OR temperature_2m > 80 OR isnan(temperature_2m) THEN 'temperature_range' END,
      CASE WHEN windspeed_10m < 0 OR windspeed_10m > 150 OR isnan(windspeed_10m) THEN 'windspeed_range' END,
      CASE WHEN date <> folder_day THEN 'outside_day' END], lambda x: x IS NOT NULL) AS reasons
  FROM deduped
) WHERE len(reasons) > 0
"""
