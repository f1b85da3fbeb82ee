"""Landings: which raw response the bronze folder keeps for each city-day.

A city-day may be landed many times (re-polls, late re-landings).  The
folder keeps the latest one: greatest ``ingested_at``, then greatest
``doc_id``.  City names are compared as exact text, so a variant spelling
(case, trailing space) is a different city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.timeparse import folder_day

CITY_DAY = ("city", "year", "month", "day")


def with_folder_day(landings: DataFrame) -> DataFrame:
    """Add ``folder_day`` (DATE) from the landing's year, month and day parts."""
    return landings.withColumn("folder_day", folder_day())


def latest_landings(landings: DataFrame, keys=CITY_DAY) -> DataFrame:
    """Keep one landing per city-day: the latest by ingested_at, then doc_id.

    ``row_number() = 1`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so every map task forwards only its own latest landing per
    key: a city-day re-polled thousands of times costs one row per task in
    the exchange, not all its bodies.
    """
    order = Window.partitionBy(*keys).orderBy(F.col("ingested_at").desc(), F.col("doc_id").desc())
    return landings.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def bronze_latest_documents(landings: DataFrame) -> DataFrame:
    """One row per city-day: the kept landing, how many landings it had and how many were replaced."""
    kept = landings.groupBy(*CITY_DAY).agg(
        F.max_by(F.struct("ingested_at", "doc_id"), F.struct("ingested_at", "doc_id")).alias("kept"),
        F.count(F.lit(1)).alias("landings"),
    )
    return kept.select(
        "city",
        folder_day().alias("date"),
        F.col("kept.doc_id").alias("doc_id"),
        F.col("kept.ingested_at").alias("ingested_at"),
        "landings",
        (F.col("landings") - 1).alias("replaced"),
    )
