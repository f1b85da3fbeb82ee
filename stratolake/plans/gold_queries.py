"""The analytical questions asked of the daily gold table.

Each function takes the gold DataFrame (city, avg_temperature,
max_temperature, total_precipitation, avg_windspeed, date) and parameters,
and returns a DataFrame.  Sorts put NULLs last and break ties by city (then
date), so answers are deterministic.  Filters on ``date`` and ``city`` reach
the Parquet scan as partition or pushed filters when gold is read from files;
top-1 questions plan as TakeOrderedAndProject, without a global sort.

Each ``*_SQL`` constant is the same question in DuckDB SQL over the gold
relation built by ``lake_build.LAKE_BUILD_SQL``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.operators.rollup import exact_avg
from stratolake.schemas import GOLD_COLUMNS, HOT_DAY_THRESHOLD

DEFAULT_DAY = dt.date(2025, 6, 15)
DEFAULT_CITY = "Varanpur"


def _day(day) -> F.Column:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def gold_all(gold: DataFrame) -> DataFrame:
    """The whole gold table."""
    return gold.select(*GOLD_COLUMNS)


def day_snapshot(gold: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Each city's mean and maximum temperature on a day."""
    return gold.where(F.col("date") == _day(day)).select("city", "avg_temperature", "max_temperature")


def hottest_city(gold: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """The city with the highest daily maximum on a day (NULLs last, ties by city)."""
    return (
        gold.where(F.col("date") == _day(day))
        .orderBy(F.desc_nulls_last("max_temperature"), F.asc("city"))
        .limit(1)
        .select("city", "max_temperature")
    )


def coldest_city(gold: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """The city with the lowest daily mean (not minimum) on a day (NULLs last, ties by city)."""
    return (
        gold.where(F.col("date") == _day(day))
        .orderBy(F.asc_nulls_last("avg_temperature"), F.asc("city"))
        .limit(1)
        .select("city", "avg_temperature")
    )


def cities_by_temperature(gold: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """A day's cities from warmest to coldest by daily mean."""
    return (
        gold.where(F.col("date") == _day(day))
        .orderBy(F.desc_nulls_last("avg_temperature"), F.asc("city"))
        .select("city", "avg_temperature")
    )


def cities_by_windspeed(gold: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """A day's cities from windiest to calmest by daily mean wind speed."""
    return (
        gold.where(F.col("date") == _day(day))
        .orderBy(F.desc_nulls_last("avg_windspeed"), F.asc("city"))
        .select("city", "avg_windspeed")
    )


def rainy_city_days(gold: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Every city-day with precipitation above a threshold; cities repeat per day."""
    return gold.where(F.col("total_precipitation") > F.lit(float(threshold))).select("city", "total_precipitation")


def overall_avg_temperature(gold: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """The mean of the cities' daily means on a day; one row, NULL when none."""
    return gold.where(F.col("date") == _day(day)).agg(F.avg("avg_temperature").alias("overall_avg_temp"))


def record_temperature(gold: DataFrame) -> DataFrame:
    """The highest daily maximum ever recorded; one row, NULL when none."""
    return gold.agg(F.max("max_temperature").alias("highest_temp"))


def temperature_trend(gold: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """One city's daily mean temperature by date (exact city match)."""
    return gold.where(F.col("city") == F.lit(city)).orderBy("date").select("date", "avg_temperature")


def windspeed_trend(gold: DataFrame, city: str = DEFAULT_CITY) -> DataFrame:
    """One city's daily mean wind speed by date (exact city match)."""
    return gold.where(F.col("city") == F.lit(city)).orderBy("date").select("date", "avg_windspeed")


def compare_cities(gold: DataFrame, day=DEFAULT_DAY) -> DataFrame:
    """Mean temperature and mean wind speed side by side for a day's cities."""
    return gold.where(F.col("date") == _day(day)).select("city", "avg_temperature", "avg_windspeed")


def hot_city_days(gold: DataFrame, threshold: float = HOT_DAY_THRESHOLD) -> DataFrame:
    """Every city-day whose maximum exceeds a threshold; cities repeat per day."""
    return gold.where(F.col("max_temperature") > F.lit(float(threshold))).select("city", "max_temperature")


def city_averages(gold: DataFrame) -> DataFrame:
    """Each city's mean of daily means, each day weighted equally."""
    return gold.groupBy("city").agg(
        F.avg("avg_temperature").alias("avg_temp"), F.avg("avg_windspeed").alias("avg_wind")
    )


def warmest_day(gold: DataFrame) -> DataFrame:
    """The date whose cities' daily means average highest (NULLs last, ties to the earliest)."""
    return (
        gold.groupBy("date")
        .agg(exact_avg(F.col("avg_temperature")).alias("daily_avg_temp"))
        .orderBy(F.desc_nulls_last("daily_avg_temp"), F.asc("date"))
        .limit(1)
    )


def city_days_by_temperature(gold: DataFrame) -> DataFrame:
    """Every city-day from warmest to coldest by daily mean, ties by city then date."""
    return gold.orderBy(F.desc_nulls_last("avg_temperature"), F.asc("city"), F.asc("date")).select(
        "city", "avg_temperature"
    )


# DuckDB SQL for the questions above, with the default parameters filled in.
GOLD_ALL_SQL = "SELECT city, avg_temperature, max_temperature, total_precipitation, avg_windspeed, date FROM gold"
DAY_SNAPSHOT_SQL = "SELECT city, avg_temperature, max_temperature FROM gold WHERE date = DATE '2025-06-15'"
HOTTEST_CITY_SQL = (
    "SELECT city, max_temperature FROM gold WHERE date = DATE '2025-06-15' "
    "ORDER BY max_temperature DESC NULLS LAST, city LIMIT 1"
)
COLDEST_CITY_SQL = (
    "SELECT city, avg_temperature FROM gold WHERE date = DATE '2025-06-15' "
    "ORDER BY avg_temperature ASC NULLS LAST, city LIMIT 1"
)
CITIES_BY_TEMPERATURE_SQL = (
    "SELECT city, avg_temperature FROM gold WHERE date = DATE '2025-06-15' "
    "ORDER BY avg_temperature DESC NULLS LAST, city"
)
CITIES_BY_WINDSPEED_SQL = (
    "SELECT city, avg_windspeed FROM gold WHERE date = DATE '2025-06-15' "
    "ORDER BY avg_windspeed DESC NULLS LAST, city"
)
RAINY_CITY_DAYS_SQL = "SELECT city, total_precipitation FROM gold WHERE total_precipitation > 0"
OVERALL_AVG_TEMPERATURE_SQL = "SELECT avg(avg_temperature) AS overall_avg_temp FROM gold WHERE date = DATE '2025-06-15'"
RECORD_TEMPERATURE_SQL = "SELECT max(max_temperature) AS highest_temp FROM gold"
TEMPERATURE_TREND_SQL = "SELECT date, avg_temperature FROM gold WHERE city = 'Varanpur' ORDER BY date"
WINDSPEED_TREND_SQL = "SELECT date, avg_windspeed FROM gold WHERE city = 'Varanpur' ORDER BY date"
COMPARE_CITIES_SQL = "SELECT city, avg_temperature, avg_windspeed FROM gold WHERE date = DATE '2025-06-15'"
HOT_CITY_DAYS_SQL = "SELECT city, max_temperature FROM gold WHERE max_temperature > 30"
CITY_AVERAGES_SQL = "SELECT city, avg(avg_temperature) AS avg_temp, avg(avg_windspeed) AS avg_wind FROM gold GROUP BY city"
WARMEST_DAY_SQL = (
    "SELECT date, avg(CAST(avg_temperature AS DECIMAL(38, 18))) AS daily_avg_temp FROM gold GROUP BY date "
    "ORDER BY daily_avg_temp DESC NULLS LAST, date LIMIT 1"
)
CITY_DAYS_BY_TEMPERATURE_SQL = (
    "SELECT city, avg_temperature FROM gold ORDER BY avg_temperature DESC NULLS LAST, city, date"
)
