"""Silver and gold for every landed day, as one distributed plan.

``backfill`` semantics: every day named by a landing is processed by the
silver rules using only its own folder's latest landings; a day that breaks
a gate contributes nothing, the others are kept.  Days are not looped over
on the driver: the per-day gates are one aggregation keyed by day, and the
failing days are removed with an anti join against that small per-day table
(AQE turns it into a broadcast join once its real size is known, and keeps a
shuffle join when it is not small).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.operators.landings import latest_landings, with_folder_day
from stratolake.operators.quality import day_report, failing_rules
from stratolake.operators.readings import candidate_rows
from stratolake.operators.rollup import daily_rollup
from stratolake.schemas import GOLD_COLUMNS, MEASURES, SILVER_COLUMNS


def kept_documents(landings: DataFrame) -> DataFrame:
    """The bronze folder's content: one latest landing per city-day, with ``folder_day``."""
    kept = latest_landings(landings.select("doc_id", "city", "year", "month", "day", "body", "ingested_at"))
    return with_folder_day(kept).select("doc_id", "city", "folder_day", "body", "ingested_at", "year", "month")


def silver_columns(measures=MEASURES) -> list[str]:
    extra = [m for m in measures if m not in SILVER_COLUMNS]
    return [*SILVER_COLUMNS, *extra]


@dataclass
class SilverBuild:
    """The pieces of a silver build: candidate rows, the per-day report and the silver rows."""

    candidates: DataFrame
    report: DataFrame
    silver: DataFrame


def build_silver(docs: DataFrame, measures=MEASURES) -> SilverBuild:
    """Apply the silver rules to kept documents of any number of days.

    ``docs`` has doc_id, city, folder_day and body, at most one document per
    (city, folder_day).  The result's silver holds the deduplicated rows of
    the days that pass every gate.
    """
    cand = candidate_rows(docs, measures)
    report = failing_rules(day_report(cand))
    failing = report.where(F.size("reasons") > 0).select("folder_day")
    rows = cand.where(F.col("pos").isNotNull() & F.col("first_at_hour"))
    silver = rows.join(failing, "folder_day", "left_anti").select(*silver_columns(measures))
    return SilverBuild(cand, report, silver)


def silver_from_landings(landings: DataFrame, measures=MEASURES) -> SilverBuild:
    """Silver of every landed day, straight from the landing table."""
    return build_silver(kept_documents(landings), measures)


def landings_of_day(landings: DataFrame, day) -> DataFrame:
    """Landings whose folder names ``day``: a filter on the text parts, pushed into the scan.

    Gold rows of day D come only from D's folder (gates are per day), so
    questions about one day need to read and parse only that day.
    """
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return landings.where(
        (F.col("year") == f"{d.year:04d}") & (F.col("month") == f"{d.month:02d}") & (F.col("day") == f"{d.day:02d}")
    )


def gold_from_landings(landings: DataFrame, day=None) -> DataFrame:
    """Gold of every landed day that passes its gates (only ``day`` when given).

    The documents are scanned and parsed once: every city-day is rolled up
    together with a flag that tells whether it breaks a gate, and days with a
    flagged city are dropped afterwards.  That window holds one row per city
    of a day.
    """
    if day is not None:
        landings = landings_of_day(landings, day)
    rows = candidate_rows(kept_documents(landings)).where("pos IS NULL OR first_at_hour")
    breaks = ~F.col("valid_json") | (F.col("pos").isNotNull() & (F.col("outside_day") | F.col("temperature_range") | F.col("windspeed_range")))
    keys = ("city", "date", "folder_day")
    city_days = daily_rollup(rows.withColumn("breaks", breaks), keys, F.bool_or("breaks").alias("breaks"))
    failed = F.bool_or("breaks").over(Window.partitionBy("folder_day"))
    return city_days.withColumn("failed", failed).where(~F.col("failed") & F.col("date").isNotNull()).select(*GOLD_COLUMNS)


def lake_build_sql(measures=MEASURES, landings: str = "bronze_weather") -> str:
    """Reference SQL (DuckDB dialect) for the lake build over the raw table ``bronze_weather``.

    Queries over gold prefix it as a WITH clause.  It states the same rules
    in plain SQL: latest landing per city-day, strict hour parsing, lowest
    position per (city, hour), whole-day gates on invalid JSON, range and
    outside-day rows; exact decimal sums.  ``silver`` carries ``measures``.
    ``landings`` names the landing table or a part of it.
    """
    arrays = ",\n".join(
        f"         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.hourly.{m}') AS VARCHAR[]) END AS {m}_arr"
        for m in measures
    )
    array_names = ", ".join(f"{m}_arr" for m in measures)
    typed = ",\n".join(f"         TRY_CAST({m}_arr[pos + 1] AS DOUBLE) AS {m}" for m in measures)
    silver_cols = ", ".join(silver_columns(measures))
    return f"""
WITH landed AS (
  SELECT doc_id, city, body,
         make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS folder_day,
         row_number() OVER (PARTITION BY city, year, month, day ORDER BY ingested_at DESC, doc_id DESC) AS rn
  FROM {landings}
), kept AS (
  SELECT doc_id, city, folder_day, json_valid(body) AS valid_json,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS t_arr,
{arrays}
  FROM landed WHERE rn = 1
), positions AS (
  SELECT doc_id, city, folder_day, t_arr, {array_names},
         unnest(range(0, coalesce(len(t_arr), 0))) AS pos
  FROM kept
), typed AS (
  SELECT doc_id, city, folder_day, CAST(pos AS INT) AS pos,
         CASE WHEN regexp_full_match(t_arr[pos + 1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
              THEN CAST(TRY_STRPTIME(t_arr[pos + 1], '%Y-%m-%dT%H:%M') AS TIMESTAMP) END AS timestamp,
{typed}
  FROM positions
), deduped AS (
  SELECT *, CAST(timestamp AS DATE) AS date FROM (
    SELECT *, row_number() OVER (PARTITION BY folder_day, city, timestamp ORDER BY pos) AS k
    FROM typed WHERE timestamp IS NOT NULL
  ) WHERE k = 1
), failed_days AS (
  SELECT folder_day FROM kept WHERE NOT valid_json
  UNION
  SELECT folder_day FROM deduped
  WHERE date <> folder_day
     OR temperature_2m < -80 OR temperature_2m > 80 OR isnan(temperature_2m)
     OR windspeed_10m < 0 OR windspeed_10m > 150 OR isnan(windspeed_10m)
), silver AS (
  SELECT {silver_cols}, folder_day
  FROM deduped WHERE folder_day NOT IN (SELECT folder_day FROM failed_days)
), gold AS (
  SELECT city, avg(CAST(temperature_2m AS DECIMAL(38, 10))) AS avg_temperature, max(temperature_2m) AS max_temperature,
         CASE WHEN bool_or(NOT isfinite(precipitation)) THEN sum(precipitation)
              ELSE CAST(sum(CAST(CASE WHEN isfinite(precipitation) THEN precipitation END AS DECIMAL(38, 10))) AS DOUBLE) END
           AS total_precipitation,
         avg(CAST(windspeed_10m AS DECIMAL(38, 10))) AS avg_windspeed, date
  FROM silver GROUP BY city, date
)
"""


LAKE_BUILD_SQL = lake_build_sql()
