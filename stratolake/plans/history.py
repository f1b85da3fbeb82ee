"""Merging the older hourly archive with bronze-derived silver.

Legacy rows are deduplicated per (city, hour); then whole city-days are
taken from exactly one source: bronze wherever bronze has any row for the
city-day, the archive otherwise.  The choice is an anti join on (city, date)
against the distinct bronze city-days, so no city-day ever mixes sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratolake.operators.rollup import daily_rollup, exact_avg
from stratolake.schemas import GOLD_COLUMNS, MEASURES, REQUESTED_VARIABLES, SILVER_COLUMNS, SILVER_SCHEMA
from stratolake.settings import staged
from stratolake.sources.lake import Lake, read_dataset, write_partitions

# Silver files of a merge also say where each row comes from; files of the silver job leave it out.
ORIGIN_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField("origin", T.StringType())])

# Requested measures that the hourly archive lacks; a second archive table holds them, one row per reading.
ADDED_MEASURES = tuple(v for v in REQUESTED_VARIABLES if v not in MEASURES)

ALL_MEASURES_SCHEMA = T.StructType([
    *SILVER_SCHEMA.fields,
    *[T.StructField(m, T.DoubleType()) for m in ADDED_MEASURES],
    T.StructField("origin", T.StringType()),
])


def legacy_order() -> list:
    """Preference among archive rows of one hour: latest load, then source and values descending."""
    return [
        F.col("loaded_at").desc(),
        F.col("source").desc(),
        F.col("temperature_2m").desc_nulls_last(),
        F.col("precipitation").desc_nulls_last(),
        F.col("windspeed_10m").desc_nulls_last(),
    ]


def legacy_kept(legacy: DataFrame) -> DataFrame:
    """One archive row per (city, hour): latest load, then source and values descending.

    ``row_number() = 1`` plans with a partial group limit before the shuffle,
    so repeated rows of a hot hour are cut down on each map task.
    """
    order = Window.partitionBy("city", "timestamp").orderBy(*legacy_order())
    return legacy.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1).drop("_rank")


def merge_legacy_archive(silver: DataFrame, legacy: DataFrame) -> DataFrame:
    """Silver over the merged history: bronze city-days win, the archive fills the rest."""
    bronze = silver.select(*SILVER_COLUMNS).withColumn("origin", F.lit("bronze"))
    archive = legacy_kept(legacy).select("city", "timestamp", *MEASURES).withColumn("date", F.to_date("timestamp"))
    covered = bronze.select("city", "date").distinct()
    fill = archive.join(covered, ["city", "date"], "left_anti").select(*SILVER_COLUMNS).withColumn("origin", F.lit("legacy"))
    return bronze.unionByName(fill)


def write_merged_history(merged: DataFrame, lake) -> None:
    """Write merged rows into the lake's silver folder, replacing the dates they cover.

    Every written date holds the full merged content of that date, so a
    rerun of the merge replaces each date with identical rows: rerunning
    changes nothing, and no city-day ever mixes sources.
    """
    write_partitions(merged, lake.silver, "date", sort_within=("city", "timestamp"))


def merge_history_into_silver(spark: SparkSession, lake: Lake, legacy: DataFrame) -> None:
    """Complete the lake's silver with the archive, so that every reader of silver sees the full history.

    Rewrites the dates that the archive has rows for, and those that hold
    archive rows of an earlier run.  Archive rows are stored with their origin
    and never count as bronze: each run replaces them by the archive as it is
    now, or by bronze rows where a city-day has got some.  A date that would
    be left without any row keeps its old ones.
    """
    stored = read_dataset(spark, lake.silver, ORIGIN_SCHEMA)
    if stored is None:
        stored = spark.createDataFrame([], ORIGIN_SCHEMA)
    archived = legacy.select(F.to_date("timestamp").alias("date")).unionByName(stored.where("origin = 'legacy'").select("date"))
    dates = [r["date"] for r in archived.distinct().collect()]
    bronze = stored.where(F.col("date").isin(dates) & (F.coalesce("origin", F.lit("bronze")) == "bronze"))
    write_merged_history(staged(merge_legacy_archive(bronze, legacy), "merged-history"), lake)


def _added_measures_kept(measures: DataFrame) -> DataFrame:
    """The archive's added measures side by side, one row per (city, hour).

    Of several readings the latest load wins even if it is NULL, then the
    greatest value.  Each is one aggregate, so repeated rows of a hot city
    shrink before the shuffle.
    """
    latest = [F.max(F.when(F.col("variable") == m, F.struct("loaded_at", "value")))["value"].alias(m) for m in ADDED_MEASURES]
    return measures.where(F.col("variable").isin(*ADDED_MEASURES)).groupBy("city", "timestamp").agg(*latest)


def all_measures_history(silver: DataFrame, legacy: DataFrame, measures: DataFrame) -> DataFrame:
    """Hourly history of all six requested measures: bronze city-days win, both archive tables fill the rest.

    ``silver`` carries all six measures.  An hour that only one archive table
    has keeps NULL for the measures of the other.
    """
    usual = legacy_kept(legacy).select("city", "timestamp", *MEASURES)
    both = usual.unionByName(_added_measures_kept(measures), allowMissingColumns=True)
    # Each table has one row per hour by now, so the maximum is the one value there is.
    hours = both.groupBy("city", "timestamp").agg(*[F.max(m).alias(m) for m in (*MEASURES, *ADDED_MEASURES)])
    archive = hours.withColumn("date", F.to_date("timestamp")).join(silver.select("city", "date").distinct(), ["city", "date"], "left_anti")
    merged = silver.withColumn("origin", F.lit("bronze")).unionByName(archive.withColumn("origin", F.lit("legacy")))
    return merged.select(*ALL_MEASURES_SCHEMA.names)


def archive_overlap_check(silver: DataFrame, legacy: DataFrame) -> DataFrame:
    """How far archive and bronze readings disagree, per city and measure, over the hours that both have.

    An hour counts for a measure when both values are finite numbers.
    """
    old = legacy_kept(legacy).select("city", "timestamp", *[F.col(m).alias(f"archive_{m}") for m in MEASURES])
    pairs = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("bronze"), F.col(f"archive_{m}").alias("archive")) for m in MEASURES]
    met = silver.join(old, ["city", "timestamp"]).select("city", F.inline(F.array(*pairs)))
    finite = (F.abs("bronze") < float("inf")) & (F.abs("archive") < float("inf"))
    difference = F.abs(F.col("bronze") - F.col("archive"))
    return met.where(finite).groupBy("city", "measure").agg(
        F.count(F.lit(1)).alias("common_hours"),
        exact_avg(F.col("bronze")).alias("bronze_mean"),
        exact_avg(F.col("archive")).alias("archive_mean"),
        exact_avg(difference).alias("mean_absolute_difference"),
        F.max(difference).alias("max_absolute_difference"),
    )


def legacy_conflict_report(legacy: DataFrame) -> DataFrame:
    """Archive city-hours holding two or more distinct rows, with the temperature the merge keeps."""
    columns = legacy.columns
    distinct_rows = legacy.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_hour = distinct_rows.groupBy("city", "timestamp").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).where(F.col("distinct_rows") >= 2)
    kept = legacy_kept(legacy).select("city", "timestamp", F.col("temperature_2m").alias("kept_temperature"))
    return per_hour.join(kept, ["city", "timestamp"]).select("city", "timestamp", "rows", "distinct_rows", "kept_temperature")


def gold_from_merged_history(merged: DataFrame) -> DataFrame:
    """Daily gold over the merged history, tagged with the city-day's single origin."""
    return daily_rollup(merged, keys=("city", "date", "origin")).select(*GOLD_COLUMNS, "origin")


def year_over_year_months(merged_gold: DataFrame) -> DataFrame:
    """Each city's monthly mean temperature next to the same month a year earlier."""
    months = merged_gold.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.avg("avg_temperature").alias("avg")
    ).where(F.col("avg").isNotNull())
    prior = months.select(
        "city", F.add_months("month", 12).alias("month"), F.col("avg").alias("prior_avg")
    )
    return months.join(prior, ["city", "month"]).select(
        "city", "month", "avg", "prior_avg", (F.col("avg") - F.col("prior_avg")).alias("change")
    )


# DuckDB SQL, appended to ``lake_build.LAKE_BUILD_SQL`` (for ``silver``).
LEGACY_KEPT_SQL = """
, legacy_kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city, timestamp ORDER BY loaded_at DESC, source DESC,
             temperature_2m DESC NULLS LAST, precipitation DESC NULLS LAST, windspeed_10m DESC NULLS LAST) AS rn
    FROM legacy_hourly
  ) WHERE rn = 1
), merged AS (
  SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m, date, 'bronze' AS origin FROM silver
  UNION ALL
  SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m, CAST(timestamp AS DATE) AS date, 'legacy' AS origin
  FROM legacy_kept k
  WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.city = k.city AND s.date = CAST(k.timestamp AS DATE))
), merged_gold AS (
  SELECT city, avg(CAST(temperature_2m AS DECIMAL(38, 10))) AS avg_temperature, max(temperature_2m) AS max_temperature,
         CASE WHEN bool_or(NOT isfinite(precipitation)) THEN sum(precipitation)
              ELSE CAST(sum(CAST(CASE WHEN isfinite(precipitation) THEN precipitation END AS DECIMAL(38, 10))) AS DOUBLE) END
           AS total_precipitation,
         avg(CAST(windspeed_10m AS DECIMAL(38, 10))) AS avg_windspeed, date, origin
  FROM merged GROUP BY city, date, origin
)
"""

SILVER_WITH_HISTORY_SQL = LEGACY_KEPT_SQL + "SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m, date FROM merged"

MERGE_LEGACY_ARCHIVE_SQL = LEGACY_KEPT_SQL + "SELECT * FROM merged"

GOLD_FROM_MERGED_HISTORY_SQL = LEGACY_KEPT_SQL + "SELECT * FROM merged_gold"

YEAR_OVER_YEAR_MONTHS_SQL = LEGACY_KEPT_SQL + """
, months AS (
  SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, avg(avg_temperature) AS avg
  FROM merged_gold GROUP BY ALL HAVING avg(avg_temperature) IS NOT NULL
)
SELECT m.city, m.month, m.avg, p.avg AS prior_avg, m.avg - p.avg AS change
FROM months m JOIN months p ON p.city = m.city AND p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
"""

LEGACY_CONFLICT_REPORT_SQL = """
WITH kept AS (
  SELECT city, timestamp, temperature_2m FROM (
    SELECT *, row_number() OVER (PARTITION BY city, timestamp ORDER BY loaded_at DESC, source DESC,
             temperature_2m DESC NULLS LAST, precipitation DESC NULLS LAST, windspeed_10m DESC NULLS LAST) AS rn
    FROM legacy_hourly
  ) WHERE rn = 1
), grouped AS (
  SELECT city, timestamp, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows FROM (
    SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m, source, loaded_at, count(*) AS n
    FROM legacy_hourly GROUP BY ALL
  ) GROUP BY city, timestamp HAVING count(*) >= 2
)
SELECT g.city, g.timestamp, g.rows, g.distinct_rows, k.temperature_2m AS kept_temperature
FROM grouped g JOIN kept k USING (city, timestamp)
"""

# Appended to the lake build over all requested measures.
ALL_MEASURES_HISTORY_SQL = LEGACY_KEPT_SQL + """
, added AS (
  SELECT city, timestamp, max(value) FILTER (variable = 'apparent_temperature') AS apparent_temperature,
         max(value) FILTER (variable = 'relativehumidity_2m') AS relativehumidity_2m,
         max(value) FILTER (variable = 'surface_pressure') AS surface_pressure
  FROM (
    SELECT *, row_number() OVER (PARTITION BY city, timestamp, variable ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM legacy_measures WHERE variable IN ('apparent_temperature', 'relativehumidity_2m', 'surface_pressure')
  ) WHERE rn = 1 GROUP BY city, timestamp
), archive AS (
  SELECT city, timestamp, k.temperature_2m, k.precipitation, k.windspeed_10m, CAST(timestamp AS DATE) AS date,
         a.apparent_temperature, a.relativehumidity_2m, a.surface_pressure
  FROM legacy_kept k FULL JOIN added a USING (city, timestamp)
)
SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m, date,
       apparent_temperature, relativehumidity_2m, surface_pressure, 'bronze' AS origin FROM silver
UNION ALL
SELECT *, 'legacy' FROM archive r WHERE NOT EXISTS (SELECT 1 FROM silver s WHERE s.city = r.city AND s.date = r.date)
"""

ARCHIVE_OVERLAP_CHECK_SQL = LEGACY_KEPT_SQL + """
, met AS (
""" + " UNION ALL ".join(
    f"SELECT s.city, '{m}' AS measure, s.{m} AS b, k.{m} AS a FROM silver s JOIN legacy_kept k USING (city, timestamp)" for m in MEASURES
) + """
)
SELECT city, measure, count(*) AS common_hours, avg(b) AS bronze_mean, avg(a) AS archive_mean,
       avg(abs(b - a)) AS mean_absolute_difference, max(abs(b - a)) AS max_absolute_difference
FROM met WHERE isfinite(a) AND isfinite(b) GROUP BY city, measure
"""
