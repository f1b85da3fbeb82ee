"""Requests that would recover what the daily schedule missed and never fetches again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.timeparse import utc_date
from stratolake.operators.landings import with_folder_day
from stratolake.operators.readings import parse_documents
from stratolake.operators.streaks import consecutive_runs, summarise_runs
from stratolake.plans.fetch_reports import request_plan
from stratolake.plans.lake_build import kept_documents


def usable_city_days(landings: DataFrame) -> DataFrame:
    """City-days (city, date) whose kept landing has a reading of that day."""
    parsed = parse_documents(kept_documents(landings), measures=())
    return parsed.where(F.exists("_ts", lambda t: F.to_date(t) == F.col("folder_day"))).select("city", F.col("folder_day").alias("date"))


def recovery_request_plan(locations: DataFrame, landings: DataFrame) -> DataFrame:
    """The fewest date-range requests that cover every missing or unusable day of the active cities.

    A city should have every day from its configuration, or the first landed
    day if that is later, to the last landed day.  Neighbouring days go into
    one request.
    """
    landed = with_folder_day(landings).agg(F.min("folder_day").alias("first"), F.max("folder_day").alias("last")).first()
    first, last = (F.lit(day).cast("date") for day in landed)
    start = F.greatest(utc_date(F.col("added_at")), first)
    calendar = locations.where(F.col("active") & (start <= last)).select("city", F.explode(F.sequence(start, last)).alias("date"))
    missing = calendar.distinct().join(usable_city_days(landings), ["city", "date"], "left_anti")
    ranges = summarise_runs(consecutive_runs(missing, F.lit(True)), min_days=1)
    requests = request_plan(locations, None).drop("start_date", "end_date")
    return requests.join(ranges, "city").select(
        "city", "latitude", "longitude", "start_date", "end_date", F.col("days").cast("long").alias("days"), "hourly"
    )


# DuckDB SQL for the plan, appended to ``lake_build.LAKE_BUILD_SQL``.
RECOVERY_REQUEST_PLAN_SQL = """
, span AS (SELECT min(folder_day) AS first, max(folder_day) AS last FROM landed),
calendar AS (
  SELECT DISTINCT city, CAST(unnest(generate_series(greatest(CAST(added_at AT TIME ZONE 'UTC' AS DATE), first), last, INTERVAL 1 DAY)) AS DATE) AS date
  FROM locations, span WHERE active
), missing AS (
  SELECT * FROM calendar c WHERE NOT EXISTS (
    SELECT 1 FROM typed t WHERE t.city = c.city AND t.folder_day = c.date AND CAST(t.timestamp AS DATE) = c.date)
), runs AS (
  SELECT city, min(date) AS start_date, max(date) AS end_date, count(*) AS days
  FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INT) AS run FROM missing) GROUP BY city, run
)
SELECT city, lat AS latitude, lon AS longitude, start_date, end_date, days,
       ['temperature_2m', 'apparent_temperature', 'relativehumidity_2m', 'precipitation', 'windspeed_10m', 'surface_pressure'] AS hourly
FROM runs JOIN locations USING (city) WHERE active
"""
