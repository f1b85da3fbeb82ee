"""Rain events over the hourly readings, and the dashboard's daily key figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratolake.functions.timeparse import month_start
from stratolake.operators.rollup import exact_avg, exact_sum
from stratolake.sources import lake as lk
from stratolake.sources.catalog import register_dataset

MAX_GAP_HOURS = 6
TIE = 1e-9


def _joined(spells: DataFrame, keys: list[str], gap_hours: int) -> DataFrame:
    """Join spells of rain within ``keys`` that are at most ``gap_hours`` apart."""
    order = Window.partitionBy(*keys).orderBy("start_time")
    apart = F.col("start_time") - F.lag("end_time").over(order) > F.make_dt_interval(hours=F.lit(gap_hours))
    numbered = spells.withColumn("event", F.sum(F.when(apart, 1).otherwise(0)).over(order))
    return numbered.groupBy(*keys, "event").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("wet_hours").alias("wet_hours"),
        exact_sum(F.col("total_precipitation")).alias("total_precipitation"),
        F.max("peak_precipitation").alias("peak_precipitation"),
        F.min_by("peak_time", F.struct(-F.col("peak_precipitation"), "peak_time")).alias("peak_time"),
    )


def rain_events(silver: DataFrame, max_gap_hours: int = MAX_GAP_HOURS) -> DataFrame:
    """Each city's rain events: wet hours of which each is at most ``max_gap_hours`` after the one before.

    A city's wet hours are first joined month by month, so that one city's
    readings spread over many tasks; what is left of them, a few spells per
    month, is then joined across the months.
    """
    wet = silver.where((F.col("precipitation") > 0) & ~F.isnan("precipitation")).select(
        "city",
        month_start(F.col("date")).alias("month"),
        F.col("timestamp").alias("start_time"),
        F.col("timestamp").alias("end_time"),
        F.lit(1).cast("long").alias("wet_hours"),
        F.col("precipitation").alias("total_precipitation"),
        F.col("precipitation").alias("peak_precipitation"),
        F.col("timestamp").alias("peak_time"),
    )
    monthly = _joined(wet, ["city", "month"], max_gap_hours)
    return _joined(monthly.drop("event"), ["city"], max_gap_hours).select(
        "city", "start_time", "end_time", "wet_hours", "total_precipitation", "peak_precipitation", "peak_time"
    )


def daily_kpis(gold: DataFrame) -> DataFrame:
    """One row per day over all cities, with the change of the mean temperature from the day before.

    Cities within ``TIE`` of the day's best value tie, and the first name wins.
    The window over a day holds one row per city.
    """
    day = Window.partitionBy("date")
    best = gold.withColumns({"highest": F.max("max_temperature").over(day), "lowest": F.min("avg_temperature").over(day)})
    rain = F.col("total_precipitation")
    days = best.groupBy("date").agg(
        F.count(F.lit(1)).alias("cities"),
        exact_avg(F.col("avg_temperature")).alias("avg_temperature"),
        F.min(F.when(F.col("max_temperature") >= F.col("highest") - TIE, F.col("city"))).alias("hottest_city"),
        F.max("highest").alias("highest_temperature"),
        F.min(F.when(F.col("avg_temperature") <= F.col("lowest") + TIE, F.col("city"))).alias("coldest_city"),
        F.min("lowest").alias("lowest_avg_temperature"),
        exact_avg(F.col("avg_windspeed")).alias("avg_windspeed"),
        F.count_if((rain > 0) & ~F.isnan(rain)).alias("rainy_cities"),
    )
    before = days.select(F.date_add("date", 1).alias("date"), F.col("avg_temperature").alias("before"))
    return days.join(before, "date", "left").select(
        "date", "cities", "avg_temperature", (F.col("avg_temperature") - F.col("before")).alias("temperature_change"),
        "hottest_city", "highest_temperature", "coldest_city", "lowest_avg_temperature", "avg_windspeed", "rainy_cities",
    )


def publish_daily_kpis(spark: SparkSession, lake: lk.Lake, table: str = "daily_kpis") -> DataFrame:
    """Write the key figures of the lake's gold days and register them as a table; returns the table.

    Running it again replaces the days that gold has.
    """
    gold = lk.read_gold(spark, lake)
    if gold is not None:
        figures = daily_kpis(gold).withColumn("year", F.year("date"))
        lk.write_partitions(figures, lake.daily_kpis, "year", sort_within=("date",))
    register_dataset(spark, lake.daily_kpis, table, KPI_DDL, "year", "daily_kpis")
    return spark.table(table).drop("year")


KPI_DDL = (
    "date DATE, cities BIGINT, avg_temperature DOUBLE, temperature_change DOUBLE, hottest_city STRING, highest_temperature DOUBLE, "
    "coldest_city STRING, lowest_avg_temperature DOUBLE, avg_windspeed DOUBLE, rainy_cities BIGINT, year INT"
)

# DuckDB SQL, appended to ``lake_build.LAKE_BUILD_SQL``.
RAIN_EVENTS_SQL = """
, wet AS (
  SELECT city, timestamp, precipitation,
         coalesce(timestamp - lag(timestamp) OVER (PARTITION BY city ORDER BY timestamp) > INTERVAL 6 HOUR, true) AS starts
  FROM silver WHERE precipitation > 0 AND NOT isnan(precipitation)
), numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY city ORDER BY timestamp) AS event FROM wet
)
SELECT city, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS wet_hours, sum(precipitation) AS total_precipitation,
       max(precipitation) AS peak_precipitation, arg_min(timestamp, {'a': -precipitation, 'b': timestamp}) AS peak_time
FROM numbered GROUP BY city, event
"""
DASHBOARD_DAILY_KPIS_SQL = """
, best AS (
  SELECT *, max(max_temperature) OVER (PARTITION BY date) AS highest, min(avg_temperature) OVER (PARTITION BY date) AS lowest FROM gold
), days AS (
  SELECT date, count(*) AS cities, avg(avg_temperature) AS avg_temperature,
         min(city) FILTER (WHERE max_temperature >= highest - 1e-9) AS hottest_city, max(highest) AS highest_temperature,
         min(city) FILTER (WHERE avg_temperature <= lowest + 1e-9) AS coldest_city, min(lowest) AS lowest_avg_temperature,
         avg(avg_windspeed) AS avg_windspeed,
         count(*) FILTER (WHERE total_precipitation > 0 AND NOT isnan(total_precipitation)) AS rainy_cities
  FROM best GROUP BY date
)
SELECT d.date, d.cities, d.avg_temperature, d.avg_temperature - b.avg_temperature AS temperature_change, d.hottest_city, d.highest_temperature,
       d.coldest_city, d.lowest_avg_temperature, d.avg_windspeed, d.rainy_cities
FROM days d LEFT JOIN days b ON b.date = d.date - 1
"""
