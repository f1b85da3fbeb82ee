"""Landings under the configured city names, so that a different spelling no longer splits a city's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.plans.lake_build import lake_build_sql


def _plain(city: Column) -> Column:
    """A name without outer spaces and letter case; accents stay."""
    return F.lower(F.trim(city))


def renamed_spellings(landings: DataFrame, locations: DataFrame) -> DataFrame:
    """Landed spellings that are no configured name but match exactly one: spelling and city.

    The comparison ignores outer spaces and letter case.  A spelling that
    matches several configured names could mean any of them, so it isn't renamed.
    """
    configured = locations.select("city").distinct()
    only = configured.groupBy(_plain(F.col("city")).alias("plain")).agg(F.min("city").alias("city"), F.count(F.lit(1)).alias("names"))
    landed = landings.select(F.col("city").alias("spelling")).distinct()
    unknown = landed.join(configured.select(F.col("city").alias("spelling")), "spelling", "left_anti")
    return unknown.withColumn("plain", _plain(F.col("spelling"))).join(only.where("names = 1"), "plain").select("spelling", "city")


def with_configured_names(landings: DataFrame, renamed: DataFrame) -> DataFrame:
    """The landings with every renamed spelling replaced; the landing table itself never changes."""
    names = renamed.select(F.col("spelling").alias("city"), F.col("city").alias("configured"))
    return landings.join(names, "city", "left").withColumn("city", F.coalesce("configured", "city")).drop("configured")


# DuckDB SQL for gold under the configured names.
_RENAMED_LANDINGS_SQL = """(
  SELECT b.* REPLACE (coalesce(x.city, m.city, b.city) AS city)
  FROM bronze_weather b
  LEFT JOIN (SELECT DISTINCT city FROM locations) x ON x.city = b.city
  LEFT JOIN (SELECT lower(trim(city, ' ')) AS plain, min(city) AS city FROM (SELECT DISTINCT city FROM locations)
             GROUP BY 1 HAVING count(*) = 1) m ON m.plain = lower(trim(b.city, ' '))
)"""
CONFORM_CITY_NAMES_SQL = (
    lake_build_sql(landings=_RENAMED_LANDINGS_SQL)
    + "SELECT city, avg_temperature, max_temperature, total_precipitation, avg_windspeed, date FROM gold"
)
