"""The daily jobs: land bronze, build silver, build gold, register, refresh, replay, backfill.

Each job writes with dynamic partition overwrite, so it replaces only the
day (or days) it built, and a failure before the write leaves old
partitions as they were.  Quality gates run on a reliably checkpointed copy
of the day's parsed rows, so the body is parsed once, the gates and the
write see the same rows, and a lost executor does not force a re-parse from
the raw text.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratolake.operators.landings import CITY_DAY, latest_landings
from stratolake.operators.quality import QualityGateError, day_report, failing_rules
from stratolake.operators.readings import candidate_rows
from stratolake.operators.rollup import daily_rollup
from stratolake.plans.lake_build import silver_columns
from stratolake.schemas import GOLD_SCHEMA, MEASURES, REQUESTED_VARIABLES, SILVER_SCHEMA
from stratolake.settings import ensure_checkpoint_dir
from stratolake.sources import lake as lk
from stratolake.plans.fetch_reports import request_plan
from stratolake.sources.catalog import register_gold
from stratolake.sources.fetch import fetch_responses


LOG = logging.getLogger(__name__)


def _log_report(report: dict) -> None:
    LOG.info(
        "silver %s: rows=%s nulls(timestamp=%s, temperature=%s, windspeed=%s) duplicate_keys=%s surplus_rows=%s "
        "violations(temperature=%s, windspeed=%s, outside_day=%s) invalid_documents=%s reasons=%s",
        report.get("folder_day"), report.get("rows"), report.get("timestamp_nulls"), report.get("temperature_nulls"),
        report.get("windspeed_nulls"), report.get("duplicate_keys"), report.get("surplus_rows"),
        report.get("temperature_violations"), report.get("windspeed_violations"), report.get("outside_day"),
        report.get("invalid_documents"), list(report.get("reasons") or []),
    )


@dataclass
class DayOutcome:
    """What a day job did: ``written``, ``skipped`` (nothing to write) or ``failed``."""

    day: dt.date
    status: str
    rows: int = 0
    reasons: list = field(default_factory=list)
    report: dict = field(default_factory=dict)


def _day_filter(day: dt.date):
    return (F.col("year") == f"{day.year:04d}") & (F.col("month") == f"{day.month:02d}") & (F.col("day") == f"{day.day:02d}")


def bronze_land_day(landings: DataFrame, lake: lk.Lake, day) -> DataFrame:
    """Land one day's latest responses as bronze files and return the landing manifest.

    ``landings`` has the columns of the landing table.  One file per city-day
    (exact city text); an earlier file of that city-day is replaced and other
    days and cities are untouched.  Bodies are not parsed here.
    """
    d = lk.as_date(day)
    todays = landings.where(_day_filter(d))
    kept = latest_landings(todays.select(*CITY_DAY, "doc_id", "ingested_at", "body"))
    lk.land_bronze(kept, lake)
    lk.add_to_compact_month(kept, lake, d)
    return todays.groupBy("city").agg(
        F.max_by(F.struct("doc_id", "ingested_at"), F.struct("ingested_at", "doc_id")).alias("_kept"),
        F.count(F.lit(1)).alias("landings"),
    ).select("city", F.col("_kept.doc_id").alias("doc_id"), F.col("_kept.ingested_at").alias("ingested_at"), "landings")


def ingest_day(spark: SparkSession, locations: DataFrame, lake: lk.Lake, day, transport, concurrency: int | None = None) -> DataFrame:
    """Fetch one day for every active location on executors and land the responses as bronze."""
    return ingest_plan(spark, request_plan(locations, lk.as_date(day)), lake, day, transport, concurrency)


def fetch_to_gold_day(spark: SparkSession, plan: DataFrame, lake: lk.Lake, day, transport, table: str = "gold") -> DataFrame:
    """Run a day in one call: fetch the planned requests, land them, build silver and gold, and register the table.

    The first failure stops the rest; silver, gold and the table then keep
    what they had.  Returns the day's rows read through the table.
    """
    for city in ingest_plan(spark, plan, lake, day, transport).select("city").orderBy("city").toLocalIterator():
        LOG.info("fetched %s for %s", city["city"], day)
    silver_job(spark, lake, day)
    gold_job(spark, lake, day)
    register(spark, lake, table)
    return spark.table(table).where(F.col("date") == F.lit(lk.as_date(day)))


def ingest_plan(spark: SparkSession, plan: DataFrame, lake: lk.Lake, day, transport, concurrency: int | None = None) -> DataFrame:
    """Send a day's planned requests on executors and land the responses as bronze.

    The responses are fetched once into a reliable checkpoint (so landing and
    the returned list never repeat requests), then written as the day's
    bronze files.  An HTTP error or a non-JSON body fails the job before
    anything is landed.  Returns the cities done with their status and
    request time.
    """
    ensure_checkpoint_dir(spark)
    d = lk.as_date(day)
    fetched = fetch_responses(plan, transport, concurrency, on_error="raise").checkpoint()
    y, m, dd = f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"
    landed = fetched.select("city", F.lit(y).alias("year"), F.lit(m).alias("month"), F.lit(dd).alias("day"), "body")
    lk.land_bronze(landed, lake)
    lk.add_to_compact_month(landed, lake, d)
    return fetched.select("city", "start_date", "status", "elapsed_ms")


def _build_day(spark: SparkSession, docs: DataFrame, day: dt.date, measures) -> tuple[DataFrame, dict]:
    """Parse a day's documents once (checkpointed) and compute its one-row report."""
    ensure_checkpoint_dir(spark)
    staged = candidate_rows(docs, measures).checkpoint()
    rows = failing_rules(day_report(staged)).collect()
    report = rows[0].asDict() if rows else {}
    return staged, report


def silver_job(spark: SparkSession, lake: lk.Lake, day, measures=MEASURES, target: str | None = None,
               fail_on_duplicates: bool = False) -> DayOutcome:
    """Turn one day of bronze into validated silver and write that day's partition.

    Fails (``QualityGateError``) before writing on malformed JSON, a row
    outside the day, or a range violation; succeeds without writing when the
    day has no documents or no rows.  The NULL profile and duplicate-key
    counts are in the returned report.  With ``fail_on_duplicates`` the
    day also fails when a (city, hour) key repeats before dedup.
    """
    d = lk.as_date(day)
    docs = lk.read_bronze_day(spark, lake, d)
    if docs is None:
        return DayOutcome(d, "skipped", reasons=["no documents"])
    staged, report = _build_day(spark, docs, d, measures)
    if report:
        _log_report(report)
    if not report:
        return DayOutcome(d, "skipped", reasons=["no documents"])
    if report["reasons"]:
        raise QualityGateError(f"silver gate failed for {d}: {', '.join(report['reasons'])}")
    if fail_on_duplicates and report["duplicate_keys"] > 0:
        raise QualityGateError(f"silver gate failed for {d}: {report['duplicate_keys']} repeated (city, hour) keys")
    if report["rows"] == 0:
        return DayOutcome(d, "skipped", reasons=["no rows"], report=report)
    kept = staged.where(F.col("pos").isNotNull() & F.col("first_at_hour")).select(*silver_columns(measures))
    lk.write_partitions(kept, target or lake.silver, "date", sort_within=("city", "timestamp"))
    return DayOutcome(d, "written", rows=report["rows"], report=report)


def gold_job(spark: SparkSession, lake: lk.Lake, day) -> DayOutcome:
    """Roll one day of silver up to one row per city and write that day's gold partition."""
    d = lk.as_date(day)
    silver = lk.read_partition(spark, lake.silver, "date", d.isoformat(), SILVER_SCHEMA)
    if silver is None or silver.isEmpty():
        return DayOutcome(d, "skipped", reasons=["no silver rows"])
    lk.write_partitions(daily_rollup(silver), lake.gold, "date", sort_within=("city",))
    return DayOutcome(d, "written")


def read_gold_day(spark: SparkSession, lake: lk.Lake, day) -> DataFrame:
    """The gold rows of one day as written (empty when none)."""
    d = lk.as_date(day)
    gold = lk.read_partition(spark, lake.gold, "date", d.isoformat(), GOLD_SCHEMA)
    return gold if gold is not None else spark.createDataFrame([], GOLD_SCHEMA)


def read_silver_day(spark: SparkSession, lake: lk.Lake, day, measures=MEASURES, path: str | None = None) -> DataFrame:
    """The silver rows of one day as written (empty when none)."""
    d = lk.as_date(day)
    schema = SILVER_SCHEMA if tuple(measures) == MEASURES else silver_all_schema()
    rows = lk.read_partition(spark, path or lake.silver, "date", d.isoformat(), schema)
    return rows if rows is not None else spark.createDataFrame([], schema)


def silver_all_schema() -> T.StructType:
    """Silver schema with all six requested measures (the three extra ones last)."""
    extra = [T.StructField(m, T.DoubleType()) for m in REQUESTED_VARIABLES if m not in MEASURES]
    return T.StructType(list(SILVER_SCHEMA.fields) + extra)


def register(spark: SparkSession, lake: lk.Lake, table: str = "gold") -> str:
    """Create or refresh table ``gold`` over the lake's gold folder."""
    return register_gold(spark, lake.gold, table)


def refresh_day(spark: SparkSession, landings: DataFrame, lake: lk.Lake, day, table: str = "gold") -> DataFrame:
    """Land, build silver, build gold and register one day; the first failure stops the rest.

    Returns the day's rows read back through the registered table.
    """
    d = lk.as_date(day)
    bronze_land_day(landings, lake, d).count()
    silver_job(spark, lake, d)
    gold_job(spark, lake, d)
    register(spark, lake, table)
    return spark.table(table).where(F.col("date") == F.lit(d))


def replay_day(spark: SparkSession, lake: lk.Lake, day) -> DataFrame:
    """Rebuild one day's silver and gold from the stored bronze folder; bronze is never written."""
    d = lk.as_date(day)
    silver_job(spark, lake, d)
    gold_job(spark, lake, d)
    return read_gold_day(spark, lake, d)


# ---------------------------------------------------------------- backfill


@dataclass
class BackfillResult:
    """Days written, days skipped or failed with reasons, and the per-day report."""

    written: list
    failed: dict
    report: list


def progress_records(spark: SparkSession, lake: lk.Lake) -> list[dict]:
    """Every recorded batch, oldest first."""
    try:
        rows = spark.read.text(lake.progress).collect()
    except AnalysisException as error:
        if (error.getCondition() or "") == "PATH_NOT_FOUND":
            return []
        raise
    return sorted((json.loads(r["value"]) for r in rows), key=lambda r: r["at"])


def finished_days(spark: SparkSession, lake: lk.Lake) -> dict[str, dict]:
    """The newest record of each day: the fingerprint of its documents, its outcome and its report."""
    return {day: record for batch in progress_records(spark, lake) for day, record in batch["days"].items()}


def _fingerprints(docs: DataFrame, measures) -> dict[dt.date, str]:
    """What each day would be built from: its documents and the measures, as text that changes with either."""
    prints = docs.groupBy("folder_day").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.xxhash64("city", "body").cast("decimal(38,0)")).alias("content")
    )
    return {r["folder_day"]: f"{r['documents']}:{r['content']}:{','.join(measures)}" for r in prints.collect()}


def documents_of(docs: DataFrame, days: list[dt.date]) -> DataFrame:
    """The days' documents; year and month, where the documents have them, are filtered in the scan."""
    part = docs.where(F.col("folder_day").isin(days))
    if {"year", "month"} <= set(docs.columns):
        months = sorted({(d.year, d.month) for d in days})
        by_year = [
            (F.col("year") == f"{year:04d}") & F.col("month").isin([f"{m:02d}" for y, m in months if y == year])
            for year in sorted({y for y, _ in months})
        ]
        part = part.where(reduce(Column.__or__, by_year))
    return part


def backfill(spark: SparkSession, docs: DataFrame, lake: lk.Lake, measures=MEASURES, months_per_batch: int = 1) -> BackfillResult:
    """Build silver and gold for every day present in ``docs``, a few calendar months per batch.

    ``docs`` are the bronze folder's documents (doc_id, city, folder_day,
    body), e.g. from ``lake.read_bronze_all`` or ``lake_build.kept_documents``.
    Days are processed independently by the silver and gold rules; a failing
    day writes nothing and is listed with its reasons.  Each finished batch
    records its days with a fingerprint of their documents.  A later run
    skips a day only if its documents and measures are still the same, so new
    days and newer landings are built wherever they fall.  An interrupted
    batch is redone from scratch, which gives the same files because every
    write replaces whole days.  ``months_per_batch`` trades the work lost on a
    stop against per-batch overhead and never changes the result.
    """
    ensure_checkpoint_dir(spark)
    run = _fingerprints(docs, measures)
    done = finished_days(spark, lake)
    open_days = [d for d in sorted(run) if done.get(d.isoformat(), {}).get("fingerprint") != run[d]]
    batches: dict[int, list] = {}
    for d in open_days:
        batches.setdefault((12 * d.year + d.month - 1) // months_per_batch, []).append(d)
    for _, days in sorted(batches.items()):
        staged = candidate_rows(documents_of(docs, days), measures).checkpoint()
        report = [r.asDict() for r in failing_rules(day_report(staged)).collect()]
        for row in report:
            _log_report(row)
        written = [r["folder_day"] for r in report if not r["reasons"] and r["rows"] > 0]
        if written:
            rows = staged.where(
                F.col("pos").isNotNull() & F.col("first_at_hour") & F.col("folder_day").isin(written)
            ).select(*silver_columns(measures))
            lk.write_partitions(rows, lake.silver, "date", sort_within=("city", "timestamp"))
            lk.write_partitions(daily_rollup(rows), lake.gold, "date", sort_within=("city",))
        outcome = {
            r["folder_day"].isoformat(): {
                "fingerprint": run[r["folder_day"]],
                "written": r["folder_day"] in written,
                "reasons": list(r["reasons"]),
                "report": {k: (v.isoformat() if isinstance(v, dt.date) else v) for k, v in r.items()},
            }
            for r in report
        }
        record = json.dumps({"run": uuid.uuid4().hex, "at": time.time_ns(), "days": outcome}, default=str)
        spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("append").text(lake.progress)
    days = sorted(finished_days(spark, lake).items())
    return BackfillResult(
        [d for d, r in days if r["written"]], {d: r["reasons"] for d, r in days if r["reasons"]}, [r["report"] for _, r in days]
    )


# DuckDB SQL for what the jobs write, appended to ``lake_build.LAKE_BUILD_SQL``
# (default day 2025-06-15).
SILVER_DAY_SQL = (
    "SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m, date FROM silver "
    "WHERE folder_day = DATE '2025-06-15'"
)
GOLD_DAY_SQL = (
    "SELECT city, avg_temperature, max_temperature, total_precipitation, avg_windspeed, date FROM gold "
    "WHERE date = DATE '2025-06-15'"
)
GOLD_ALL_DAYS_SQL = "SELECT city, avg_temperature, max_temperature, total_precipitation, avg_windspeed, date FROM gold"
LANDING_MANIFEST_SQL = """
SELECT city, max(doc_id) FILTER (WHERE rn = 1) AS doc_id, max(ingested_at) FILTER (WHERE rn = 1) AS ingested_at,
       count(*) AS landings
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY ingested_at DESC, doc_id DESC) AS rn
      FROM bronze_weather WHERE year = '2025' AND month = '06' AND day = '15')
GROUP BY city
"""

SILVER_ALL_MEASURES_DAY_SQL = (
    "SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m, date, apparent_temperature, "
    "relativehumidity_2m, surface_pressure FROM silver WHERE folder_day = DATE '2025-06-15'"
)
