"""Reports over the landed responses (the ``bronze_weather`` landing table).

All are aggregations with map-side partial aggregation; where a distinct
count is needed it is computed in two levels (first per key and day, then
per key) rather than with a per-row distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.jsondoc import compact_json, is_valid_json
from stratolake.functions.timeparse import folder_day, month_start, utc_date
from stratolake.operators.landings import CITY_DAY
from stratolake.operators.landings import bronze_latest_documents as _bronze_latest_documents
from stratolake.operators.quality import duplicate_key_report as _duplicate_key_report
from stratolake.operators.quality import null_profile as _null_profile
from stratolake.operators.quality import range_violation_report as _range_violation_report
from stratolake.operators.readings import explode_positions, parse_documents, typed_readings as _typed_readings
from stratolake.plans.lake_build import kept_documents, silver_from_landings


def bronze_latest_documents(landings: DataFrame) -> DataFrame:
    """One row per city-day: the landing the bronze folder keeps and how many it replaced."""
    return _bronze_latest_documents(landings)


def typed_readings(landings: DataFrame) -> DataFrame:
    """Every position of every kept document, typed, before dedup and checks."""
    return _typed_readings(kept_documents(landings))


def null_profile(landings: DataFrame) -> DataFrame:
    """The silver job's NULL report for every landed day (failing days included)."""
    return _null_profile(silver_from_landings(landings).report)


def range_violation_report(landings: DataFrame) -> DataFrame:
    """Per landed day: range and outside-day violations and whether the day fails."""
    return _range_violation_report(silver_from_landings(landings).report)


def duplicate_key_report(landings: DataFrame) -> DataFrame:
    """Per landed day: (city, hour) keys occurring more than once before dedup."""
    return _duplicate_key_report(silver_from_landings(landings).report)


def failed_day_report(landings: DataFrame) -> DataFrame:
    """Days whose kept landings break a silver gate, with the rules broken and the counts behind them."""
    report = silver_from_landings(landings).report
    return report.where(F.size("reasons") > 0).select(
        F.col("folder_day").alias("date"), "reasons", "invalid_documents", "outside_day",
        "temperature_violations", "windspeed_violations",
    )


def _city_days(landings: DataFrame) -> DataFrame:
    """One row per (city, folder_day) with its landing and invalid-body counts."""
    return landings.groupBy(*CITY_DAY).agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_if(~is_valid_json(F.col("body"))).alias("invalid_json"),
    ).select("city", folder_day().alias("folder_day"), "landings", "invalid_json")


def city_coverage_summary(landings: DataFrame) -> DataFrame:
    """Per city: first and last folder day, distinct days, landings, replaced and invalid landings."""
    per_day = _city_days(landings)
    return per_day.groupBy("city").agg(
        F.min("folder_day").alias("first_day"),
        F.max("folder_day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("landings").alias("landings"),
        (F.sum("landings") - F.count(F.lit(1))).alias("replaced"),
        F.sum("invalid_json").alias("invalid_json"),
    )


def city_day_gaps(landings: DataFrame) -> DataFrame:
    """Per city, every calendar date strictly between its first and last folder day with no landing.

    Works on distinct (city, day) pairs, so a city's window holds at most one
    row per calendar day however often it was re-polled.
    """
    days = landings.select("city", folder_day().alias("folder_day")).distinct()
    order = Window.partitionBy("city").orderBy("folder_day")
    gaps = days.withColumn("next_day", F.lead("folder_day").over(order)).where(
        F.datediff("next_day", "folder_day") > 1
    )
    return gaps.select(
        "city",
        F.explode(F.sequence(F.date_add("folder_day", 1), F.date_sub("next_day", 1))).alias("missing_date"),
    )


def late_arrival_report(landings: DataFrame) -> DataFrame:
    """Per folder day: landings on time (lag <= 1 day), late (2-7), very late (> 7), worst lag."""
    lag = F.datediff(utc_date(F.col("ingested_at")), folder_day())
    lagged = landings.select(folder_day().alias("folder_day"), lag.alias("lag_days"))
    return lagged.groupBy("folder_day").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_if(F.col("lag_days") <= 1).alias("on_time"),
        F.count_if(F.col("lag_days").between(2, 7)).alias("late"),
        F.count_if(F.col("lag_days") > 7).alias("very_late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def schema_drift_report(landings: DataFrame) -> DataFrame:
    """Which top-level and hourly keys appear in valid JSON-object bodies, how often, and when."""
    body = F.col("body")
    docs = landings.where(is_valid_json(body)).select(
        folder_day().alias("folder_day"),
        F.array_distinct(F.json_object_keys(body)).alias("top"),
        F.when(
            F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), "$.hourly", "variant")).startswith("OBJECT"),
            F.array_distinct(F.json_object_keys(F.get_json_object(body, "$.hourly"))),
        ).alias("hourly"),
    ).where(F.col("top").isNotNull())
    top = docs.select(F.lit("top").alias("level"), F.explode("top").alias("field"), "folder_day")
    hourly = docs.select(F.lit("hourly").alias("level"), F.explode("hourly").alias("field"), "folder_day")
    return top.unionByName(hourly).groupBy("level", "field").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("folder_day").alias("first_day"),
        F.max("folder_day").alias("last_day"),
    )


def json_round_trip(landings: DataFrame) -> DataFrame:
    """Each landing's body checked and re-encoded on one line, unknown fields kept."""
    return landings.select("doc_id", is_valid_json(F.col("body")).alias("valid"), compact_json(F.col("body")).alias("compact"))


def approx_distinct_cities_per_month(landings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per folder month: exact landings and a HyperLogLog++ estimate of distinct cities.

    ``rsd`` 0.02 keeps two standard errors under 5 percent, so the estimate
    is within 5 percent of the true count with probability about 0.95 or
    better; the sketch is merged map-side, so its size does not grow with rows.
    """
    return landings.groupBy(month_start(folder_day()).alias("month")).agg(
        F.count(F.lit(1)).alias("landings"),
        F.approx_count_distinct("city", rsd).alias("approx_cities"),
    )


def document_mean_temperature(docs: DataFrame) -> DataFrame:
    """Per document: mean of non-null, non-NaN temperatures over deduplicated parseable hours."""
    rows = explode_positions(parse_documents(docs, keep=("doc_id",)), keep=("doc_id",))
    usable = rows.where(
        F.col("timestamp").isNotNull()
        & F.col("first_at_hour")
        & F.col("temperature_2m").isNotNull()
        & ~F.isnan("temperature_2m")
    )
    return usable.groupBy("doc_id").agg(F.avg("temperature_2m").alias("avg"))


def landing_revision_report(landings: DataFrame) -> DataFrame:
    """For city-days landed twice or more: the kept and the replaced landing's mean temperature."""
    order = Window.partitionBy(*CITY_DAY).orderBy(F.col("ingested_at").desc(), F.col("doc_id").desc())
    top2 = landings.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= 2)
    counts = landings.groupBy(*CITY_DAY).agg(F.count(F.lit(1)).alias("landings")).where(F.col("landings") >= 2)
    pairs = top2.join(counts, list(CITY_DAY))
    means = document_mean_temperature(pairs.select("doc_id", "body"))
    ranked = pairs.select(*CITY_DAY, "doc_id", "_rank", "landings").join(means, "doc_id", "left")
    out = ranked.groupBy(*CITY_DAY).agg(
        F.max("landings").alias("landings"),
        F.max(F.when(F.col("_rank") == 1, F.col("doc_id"))).alias("kept_doc_id"),
        F.max(F.when(F.col("_rank") == 2, F.col("doc_id"))).alias("previous_doc_id"),
        F.max(F.when(F.col("_rank") == 1, F.col("avg"))).alias("kept_avg"),
        F.max(F.when(F.col("_rank") == 2, F.col("avg"))).alias("previous_avg"),
    )
    return out.select(
        "city",
        folder_day().alias("date"),
        "landings",
        "kept_doc_id",
        "previous_doc_id",
        "kept_avg",
        "previous_avg",
        (~F.col("kept_avg").eqNullSafe(F.col("previous_avg"))).alias("changed"),
    )


# DuckDB SQL for the reports above.  Those marked as lake reports are
# appended to ``lake_build.LAKE_BUILD_SQL`` and use its CTEs.
FOLDER_DAY_SQL = "make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT))"

TYPED_READINGS_SQL = (
    "SELECT doc_id, pos, city, timestamp, temperature_2m, precipitation, windspeed_10m, folder_day FROM typed"
)

NULL_PROFILE_SQL = """
SELECT folder_day AS date, count(*) AS rows, CAST(0 AS BIGINT) AS timestamp_nulls,
       count(*) FILTER (WHERE temperature_2m IS NULL) AS temperature_nulls,
       count(*) FILTER (WHERE windspeed_10m IS NULL) AS windspeed_nulls
FROM deduped WHERE folder_day NOT IN (SELECT folder_day FROM kept WHERE NOT valid_json)
GROUP BY folder_day
"""

RANGE_VIOLATION_REPORT_SQL = """
SELECT date, temperature_violations, windspeed_violations, outside_day,
       (temperature_violations + windspeed_violations + outside_day) > 0 AS fails
FROM (
  SELECT folder_day AS date,
         count(*) FILTER (WHERE temperature_2m < -80 OR temperature_2m > 80 OR isnan(temperature_2m)) AS temperature_violations,
         count(*) FILTER (WHERE windspeed_10m < 0 OR windspeed_10m > 150 OR isnan(windspeed_10m)) AS windspeed_violations,
         count(*) FILTER (WHERE date <> folder_day) AS outside_day
  FROM deduped WHERE folder_day NOT IN (SELECT folder_day FROM kept WHERE NOT valid_json)
  GROUP BY folder_day
)
"""

DUPLICATE_KEY_REPORT_SQL = """
SELECT folder_day AS date, count(*) FILTER (WHERE n > 1) AS duplicate_keys, CAST(sum(n) - count(*) AS BIGINT) AS surplus_rows
FROM (SELECT folder_day, city, timestamp, count(*) AS n FROM typed WHERE timestamp IS NOT NULL GROUP BY ALL)
WHERE folder_day NOT IN (SELECT folder_day FROM kept WHERE NOT valid_json)
GROUP BY folder_day
"""

BRONZE_LATEST_DOCUMENTS_SQL = f"""
SELECT city, date, doc_id, ingested_at, landings, landings - 1 AS replaced FROM (
  SELECT city, {FOLDER_DAY_SQL} AS date, doc_id, ingested_at,
         count(*) OVER (PARTITION BY city, year, month, day) AS landings,
         row_number() OVER (PARTITION BY city, year, month, day ORDER BY ingested_at DESC, doc_id DESC) AS rn
  FROM bronze_weather
) WHERE rn = 1
"""

CITY_DAY_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT city, {FOLDER_DAY_SQL} AS fd FROM bronze_weather),
r AS (SELECT city, fd, lead(fd) OVER (PARTITION BY city ORDER BY fd) AS nx FROM d)
SELECT city, CAST(unnest(generate_series(CAST(fd + 1 AS TIMESTAMP), CAST(nx - 1 AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS missing_date
FROM r WHERE nx - fd > 1
"""

CITY_COVERAGE_SUMMARY_SQL = f"""
SELECT city, min(fd) AS first_day, max(fd) AS last_day, count(DISTINCT fd) AS days, count(*) AS landings,
       count(*) - count(DISTINCT fd) AS replaced, count(*) FILTER (WHERE NOT json_valid(body)) AS invalid_json
FROM (SELECT city, {FOLDER_DAY_SQL} AS fd, body FROM bronze_weather) GROUP BY city
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT fd AS folder_day, count(*) AS landings, count(*) FILTER (WHERE lag <= 1) AS on_time,
       count(*) FILTER (WHERE lag BETWEEN 2 AND 7) AS late, count(*) FILTER (WHERE lag > 7) AS very_late,
       CAST(max(lag) AS INT) AS max_lag_days
FROM (SELECT {FOLDER_DAY_SQL} AS fd,
             CAST(CAST(timezone('UTC', ingested_at) AS DATE) - {FOLDER_DAY_SQL} AS INT) AS lag
      FROM bronze_weather)
GROUP BY fd
"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH docs AS (
  SELECT {FOLDER_DAY_SQL} AS fd, list_distinct(json_keys(body)) AS top,
         CASE WHEN json_type(body, '$.hourly') = 'OBJECT' THEN list_distinct(json_keys(body, '$.hourly')) END AS hourly
  FROM bronze_weather WHERE json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT 'top' AS level, field, count(*) AS documents, min(fd) AS first_day, max(fd) AS last_day
FROM (SELECT fd, unnest(top) AS field FROM docs) GROUP BY field
UNION ALL
SELECT 'hourly' AS level, field, count(*) AS documents, min(fd) AS first_day, max(fd) AS last_day
FROM (SELECT fd, unnest(hourly) AS field FROM docs) GROUP BY field
"""

LANDING_REVISION_REPORT_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, year, month, day ORDER BY ingested_at DESC, doc_id DESC) AS rn,
         count(*) OVER (PARTITION BY city, year, month, day) AS landings
  FROM bronze_weather
), two AS (SELECT * FROM ranked WHERE landings >= 2 AND rn <= 2),
arr AS (
  SELECT doc_id,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS t_arr,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.hourly.temperature_2m') AS VARCHAR[]) END AS temp_arr
  FROM two
), pos AS (SELECT doc_id, t_arr, temp_arr, unnest(range(0, coalesce(len(t_arr), 0))) AS pos FROM arr),
typed_pos AS (
  SELECT doc_id, pos,
         CASE WHEN regexp_full_match(t_arr[pos + 1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_STRPTIME(t_arr[pos + 1], '%Y-%m-%dT%H:%M') END AS ts,
         TRY_CAST(temp_arr[pos + 1] AS DOUBLE) AS t
  FROM pos
), first_pos AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY doc_id, ts ORDER BY pos) AS k FROM typed_pos WHERE ts IS NOT NULL)
  WHERE k = 1
), means AS (
  SELECT doc_id, avg(t) FILTER (WHERE t IS NOT NULL AND NOT isnan(t)) AS avg FROM first_pos GROUP BY doc_id
), pairs AS (
  SELECT city, {FOLDER_DAY_SQL} AS date, max(landings) AS landings,
         max(doc_id) FILTER (WHERE rn = 1) AS kept_doc_id, max(doc_id) FILTER (WHERE rn = 2) AS previous_doc_id,
         max(avg) FILTER (WHERE rn = 1) AS kept_avg, max(avg) FILTER (WHERE rn = 2) AS previous_avg
  FROM two LEFT JOIN means USING (doc_id)
  GROUP BY city, year, month, day
)
SELECT *, kept_avg IS DISTINCT FROM previous_avg AS changed FROM pairs
"""

FAILED_DAY_REPORT_SQL = """
, invalid AS (SELECT folder_day, count(*) FILTER (WHERE NOT valid_json) AS invalid_documents FROM kept GROUP BY folder_day),
counts AS (
  SELECT folder_day,
         count(*) FILTER (WHERE date <> folder_day) AS outside_day,
         count(*) FILTER (WHERE temperature_2m < -80 OR temperature_2m > 80 OR isnan(temperature_2m)) AS temperature_violations,
         count(*) FILTER (WHERE windspeed_10m < 0 OR windspeed_10m > 150 OR isnan(windspeed_10m)) AS windspeed_violations
  FROM deduped GROUP BY folder_day
), days AS (
  SELECT i.folder_day, i.invalid_documents, coalesce(c.outside_day, 0) AS outside_day,
         coalesce(c.temperature_violations, 0) AS temperature_violations,
         coalesce(c.windspeed_violations, 0) AS windspeed_violations
  FROM invalid i LEFT JOIN counts c USING (folder_day)
)
SELECT folder_day AS date,
       list_filter([CASE WHEN invalid_documents > 0 THEN 'invalid_json' END, CASE WHEN outside_day > 0 THEN 'outside_day' END,
                    CASE WHEN temperature_violations > 0 THEN 'temperature_range' END,
                    CASE WHEN windspeed_violations > 0 THEN 'windspeed_range' END], lambda x: x IS NOT NULL) AS reasons,
       invalid_documents, outside_day, temperature_violations, windspeed_violations
FROM days
WHERE invalid_documents + outside_day + temperature_violations + windspeed_violations > 0
"""
