"""Reports over fetch attempts, configured locations and scheduler runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.functions.timeparse import bronze_key, folder_day, process_date as _process_date
from stratolake.schemas import REQUESTED_VARIABLES


def _as_date(day) -> F.Column:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def location_table(locations: DataFrame) -> DataFrame:
    """The configured locations: city, country and coordinates, inactive ones included."""
    return locations.select("city", "country", "lat", "lon")


def request_plan(locations: DataFrame, day) -> DataFrame:
    """One archive request per active location for a day, asking for the six hourly variables."""
    d = _as_date(day)
    return locations.where(F.col("active")).select(
        "city",
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        d.alias("start_date"),
        d.alias("end_date"),
        F.array(*[F.lit(v) for v in REQUESTED_VARIABLES]).alias("hourly"),
    )


def bronze_partition_key(requests: DataFrame) -> DataFrame:
    """The bronze object key each request's response is stored under."""
    return requests.select("request_id", bronze_key(F.col("city"), F.col("start_date")).alias("bronze_key"))


def process_date(runs: DataFrame) -> DataFrame:
    """The weather day each scheduler run processes: the day before its logical date."""
    return runs.select("run_id", "logical_date", _process_date(F.col("logical_date")).alias("process_date"))


def _latest_status() -> F.Column:
    return F.max_by(F.col("http_status"), F.struct("requested_at", "request_id"))


def ingest_manifest(requests: DataFrame, day) -> DataFrame:
    """Per city: attempts for a day, failures, whether it landed and the last status."""
    ok = F.col("http_status") == 200
    return (
        requests.where(F.col("start_date") == _as_date(day))
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed_attempts"),
            F.coalesce(F.max(ok), F.lit(False)).alias("landed"),
            _latest_status().alias("last_status"),
        )
    )


def fetch_failure_report(requests: DataFrame) -> DataFrame:
    """Per requested day: attempts, successes, failures by kind and city-days that never succeeded."""
    status = F.col("http_status")
    per_city = requests.groupBy("start_date", "city").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == 200).alias("ok"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.count_if(status == 429).alias("throttled"),
        F.count_if(status.isNull()).alias("timeouts"),
    )
    return per_city.groupBy("start_date").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("ok").alias("ok"),
        F.sum("server_errors").alias("server_errors"),
        F.sum("throttled").alias("throttled"),
        F.sum("timeouts").alias("timeouts"),
        F.count(F.lit(1)).alias("city_days"),
        F.count_if(F.col("ok") == 0).alias("city_days_never_ok"),
    )


def request_latency_percentiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per requested day: median and tail latency of successful fetches.

    ``percentile_approx`` returns actual values whose rank error is at most
    1/accuracy of the count (0.1 percent at the default), using a mergeable
    sketch built map-side.
    """
    ok = requests.where((F.col("http_status") == 200) & F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("requests"), q.alias("_q"), F.max("elapsed_ms").alias("max_ms")
    ).select(
        "start_date",
        "requests",
        F.col("_q")[0].cast("int").alias("p50_ms"),
        F.col("_q")[1].cast("int").alias("p95_ms"),
        F.col("_q")[2].cast("int").alias("p99_ms"),
        F.col("max_ms").cast("int").alias("max_ms"),
    )


def active_cities_without_data(locations: DataFrame, landings: DataFrame) -> DataFrame:
    """Active configured cities with no landing at all (exact city match)."""
    landed = landings.select("city").distinct()
    return locations.where(F.col("active")).join(landed, "city", "left_anti").select("city", "country", "added_at")


def unlanded_planned_cities(locations: DataFrame, landings: DataFrame, requests: DataFrame, day) -> DataFrame:
    """Planned cities of a day with no landing for that day, and their fetch attempts."""
    d = day if not isinstance(day, str) else dt.date.fromisoformat(day)
    plan = request_plan(locations, d).select("city")
    landed = landings.where(
        (F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}") & (F.col("day") == f"{d.day:02d}")
    ).select("city").distinct()
    tried = requests.where(F.col("start_date") == F.lit(d)).groupBy("city").agg(
        F.count(F.lit(1)).alias("attempts"), _latest_status().alias("last_status")
    )
    missing = plan.join(landed, "city", "left_anti").join(tried, "city", "left")
    return missing.select("city", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status")


def dag_run_audit(runs: DataFrame, landings: DataFrame) -> DataFrame:
    """Per processed day: runs, whether one succeeded, the last state, run types and landed cities."""
    per_day = runs.groupBy(_process_date(F.col("logical_date")).alias("process_date")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.col("state") == "success").alias("succeeded"),
        F.max_by(F.col("state"), F.struct("started_at", "run_id")).alias("last_state"),
        F.sort_array(F.collect_set("run_type")).alias("run_types"),
    )
    landed = (
        landings.select(folder_day().alias("process_date"), "city")
        .distinct()
        .groupBy("process_date")
        .agg(F.count(F.lit(1)).alias("landed_cities"))
    )
    return per_day.join(landed, "process_date", "left").select(
        "process_date", "runs", "succeeded", "last_state", "run_types",
        F.coalesce("landed_cities", F.lit(0)).cast("bigint").alias("landed_cities"),
    )


# DuckDB SQL for the reports above, defaults filled in (day 2025-06-15).
LOCATION_TABLE_SQL = "SELECT city, country, lat, lon FROM locations"

REQUEST_PLAN_SQL = """
SELECT city, lat AS latitude, lon AS longitude, DATE '2025-06-15' AS start_date, DATE '2025-06-15' AS end_date,
       ['temperature_2m', 'apparent_temperature', 'relativehumidity_2m', 'precipitation', 'windspeed_10m',
        'surface_pressure'] AS hourly
FROM locations WHERE active
"""

BRONZE_PARTITION_KEY_SQL = """
SELECT request_id, 'bronze/weather/city=' || city || '/year=' || strftime(start_date, '%Y') || '/month='
       || strftime(start_date, '%m') || '/day=' || strftime(start_date, '%d') || '/weather.json' AS bronze_key
FROM fetch_requests
"""

PROCESS_DATE_SQL = "SELECT run_id, logical_date, CAST(logical_date - INTERVAL 1 DAY AS DATE) AS process_date FROM dag_runs"

INGEST_MANIFEST_SQL = """
SELECT city, count(*) AS attempts,
       count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_attempts,
       coalesce(bool_or(http_status = 200), false) AS landed,
       max(http_status) FILTER (WHERE rn = 1) AS last_status
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY requested_at DESC, request_id DESC) AS rn
      FROM fetch_requests WHERE start_date = DATE '2025-06-15')
GROUP BY city
"""

FETCH_FAILURE_REPORT_SQL = """
SELECT start_date, sum(attempts)::BIGINT AS attempts, sum(ok)::BIGINT AS ok, sum(server_errors)::BIGINT AS server_errors,
       sum(throttled)::BIGINT AS throttled, sum(timeouts)::BIGINT AS timeouts, count(*) AS city_days,
       count(*) FILTER (WHERE ok = 0) AS city_days_never_ok
FROM (
  SELECT start_date, city, count(*) AS attempts, count(*) FILTER (WHERE http_status = 200) AS ok,
         count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
         count(*) FILTER (WHERE http_status = 429) AS throttled, count(*) FILTER (WHERE http_status IS NULL) AS timeouts
  FROM fetch_requests GROUP BY start_date, city
) GROUP BY start_date
"""

ACTIVE_CITIES_WITHOUT_DATA_SQL = """
SELECT city, country, added_at FROM locations
WHERE active AND city NOT IN (SELECT city FROM bronze_weather)
"""

UNLANDED_PLANNED_CITIES_SQL = """
WITH plan AS (SELECT city FROM locations WHERE active),
landed AS (SELECT DISTINCT city FROM bronze_weather WHERE year = '2025' AND month = '06' AND day = '15'),
tried AS (
  SELECT city, count(*) AS attempts, max(http_status) FILTER (WHERE rn = 1) AS last_status
  FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY requested_at DESC, request_id DESC) AS rn
        FROM fetch_requests WHERE start_date = DATE '2025-06-15')
  GROUP BY city
)
SELECT p.city, coalesce(t.attempts, 0) AS attempts, t.last_status
FROM plan p LEFT JOIN tried t USING (city)
WHERE p.city NOT IN (SELECT city FROM landed)
"""

DAG_RUN_AUDIT_SQL = """
WITH runs AS (
  SELECT CAST(logical_date - INTERVAL 1 DAY AS DATE) AS process_date, count(*) AS runs,
         bool_or(state = 'success') AS succeeded,
         max(state) FILTER (WHERE rn = 1) AS last_state,
         list_sort(list_distinct(list(run_type))) AS run_types
  FROM (SELECT *, row_number() OVER (PARTITION BY logical_date ORDER BY started_at DESC, run_id DESC) AS rn FROM dag_runs)
  GROUP BY logical_date
), landed AS (
  SELECT make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS process_date, count(DISTINCT city) AS landed_cities
  FROM bronze_weather GROUP BY ALL
)
SELECT r.process_date, runs, succeeded, last_state, run_types, coalesce(landed_cities, 0) AS landed_cities
FROM runs r LEFT JOIN landed USING (process_date)
"""
