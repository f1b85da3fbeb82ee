"""Runnable forms of the lake's jobs and queries.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` is the
folder that holds the raw input tables (``bronze_weather.parquet``,
``locations.parquet``, ...).  Each reads what it needs, derives the lake
with Spark, and returns the answer as a DataFrame.  Jobs that write (land
bronze, build silver and gold, register the catalog) write into a fresh lake
folder under the session's shared folder (``spark.checkpoint.dir``) and
return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratolake.plans import bronze_reports as br
from stratolake.plans import fetch_reports as fr
from stratolake.plans import gold_analytics as ga
from stratolake.plans import gold_queries as gq
from stratolake.plans import history
from stratolake.plans.lake_build import gold_from_landings, silver_from_landings
from stratolake.plans import jobs, models
from stratolake.plans.city_names import renamed_spellings, with_configured_names
from stratolake.plans.compaction import compact_bronze_month as _compact_bronze_month
from stratolake.plans.lake_build import kept_documents
from stratolake.plans import gold_versions, lost_days, neighbour_fill
from stratolake.plans.late_landings import catch_up
from stratolake.plans.quarantine import quarantine_invalid_rows as _quarantine_invalid_rows
from stratolake.plans import recovery, weather_reports
from stratolake.schemas import GOLD_SCHEMA, REQUESTED_VARIABLES, SILVER_SCHEMA
from stratolake.settings import ensure_checkpoint_dir, fresh_lake, staged
from stratolake.operators.landings import latest_landings
from stratolake.operators.rollup import daily_rollup
from stratolake.sources.fetch import fetch_responses, replay_transport
from stratolake.sources.lake import Lake, land_bronze, read_dataset, read_gold, read_silver, write_partitions
from stratolake.streaming.alerts import error_rates, start_alert_stream, start_error_rate_stream
from stratolake.streaming.landing_log import append_to_log, backlog_files_per_trigger
from stratolake.streaming.silver_stream import (
    StreamLake,
    latest_conditions,
    start_silver_stream,
    stream_gold,
    stream_silver,
)
from stratolake.sources import tables


def gold_table(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Gold of every landed day that passes its gates, derived from ``bronze_weather``.

    With ``day`` only that day's landings are read and parsed.
    """
    return gold_from_landings(tables.bronze_weather(spark, tables_dir), day)


def hottest_city_latest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hottest city on the most recent day present in gold."""
    gold = gold_table(spark, tables_dir)
    latest = gold.agg(F.max("date").alias("d")).collect()[0]["d"]
    return gq.hottest_city(gold_table(spark, tables_dir, latest), latest) if latest else gq.hottest_city(gold)


def gold_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.gold_all(gold_table(spark, tables_dir))


def day_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.day_snapshot(gold_table(spark, tables_dir, gq.DEFAULT_DAY))


def hottest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.hottest_city(gold_table(spark, tables_dir, gq.DEFAULT_DAY))


def coldest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.coldest_city(gold_table(spark, tables_dir, gq.DEFAULT_DAY))


def cities_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.cities_by_temperature(gold_table(spark, tables_dir, gq.DEFAULT_DAY))


def cities_by_windspeed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.cities_by_windspeed(gold_table(spark, tables_dir, gq.DEFAULT_DAY))


def rainy_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.rainy_city_days(gold_table(spark, tables_dir))


def overall_avg_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.overall_avg_temperature(gold_table(spark, tables_dir, gq.DEFAULT_DAY))


def record_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.record_temperature(gold_table(spark, tables_dir))


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.temperature_trend(gold_table(spark, tables_dir))


def windspeed_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.windspeed_trend(gold_table(spark, tables_dir))


def compare_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.compare_cities(gold_table(spark, tables_dir, gq.DEFAULT_DAY))


def hot_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.hot_city_days(gold_table(spark, tables_dir))


def city_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.city_averages(gold_table(spark, tables_dir))


def warmest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.warmest_day(gold_table(spark, tables_dir))


def city_days_by_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gq.city_days_by_temperature(gold_table(spark, tables_dir))


def _landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.bronze_weather(spark, tables_dir)


def typed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.typed_readings(_landings(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.null_profile(_landings(spark, tables_dir))


def range_violation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.range_violation_report(_landings(spark, tables_dir))


def failed_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.failed_day_report(_landings(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.duplicate_key_report(_landings(spark, tables_dir))


def bronze_latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.bronze_latest_documents(_landings(spark, tables_dir))


def city_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.city_day_gaps(_landings(spark, tables_dir))


def city_coverage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.city_coverage_summary(_landings(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.late_arrival_report(_landings(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.schema_drift_report(_landings(spark, tables_dir))


def json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.json_round_trip(_landings(spark, tables_dir))


def approx_distinct_cities_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.approx_distinct_cities_per_month(_landings(spark, tables_dir))


def landing_revision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.landing_revision_report(_landings(spark, tables_dir))


def location_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.location_table(tables.locations(spark, tables_dir))


def request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.request_plan(tables.locations(spark, tables_dir), gq.DEFAULT_DAY)


def bronze_partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.bronze_partition_key(tables.fetch_requests(spark, tables_dir))


def process_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.process_date(tables.dag_runs(spark, tables_dir))


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.ingest_manifest(tables.fetch_requests(spark, tables_dir), gq.DEFAULT_DAY)


def fetch_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.fetch_failure_report(tables.fetch_requests(spark, tables_dir))


def request_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.request_latency_percentiles(tables.fetch_requests(spark, tables_dir))


def active_cities_without_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.active_cities_without_data(tables.locations(spark, tables_dir), _landings(spark, tables_dir))


def unlanded_planned_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.unlanded_planned_cities(
        tables.locations(spark, tables_dir),
        _landings(spark, tables_dir),
        tables.fetch_requests(spark, tables_dir),
        gq.DEFAULT_DAY,
    )


def dag_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fr.dag_run_audit(tables.dag_runs(spark, tables_dir), _landings(spark, tables_dir))


def recovery_request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovery.recovery_request_plan(tables.locations(spark, tables_dir), _landings(spark, tables_dir))


def lost_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lost_days.lost_city_days(tables.fetch_requests(spark, tables_dir), _landings(spark, tables_dir))


def gold_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold_versions.gold_version_history(_landings(spark, tables_dir))


def silver_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of every landed day that passes its gates, derived from ``bronze_weather``."""
    return silver_from_landings(_landings(spark, tables_dir)).silver


def temperature_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.temperature_anomaly(gold_table(spark, tables_dir))


def heat_wave_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.heat_wave_streaks(gold_table(spark, tables_dir))


def dry_spell_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.dry_spell_streaks(gold_table(spark, tables_dir))


def hourly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.hourly_climatology(silver_table(spark, tables_dir))


def rain_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_reports.rain_events(silver_table(spark, tables_dir))


def daily_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.daily_peak_hour(silver_table(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.approx_temperature_quantiles(silver_table(spark, tables_dir))


def completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.completeness_report(silver_table(spark, tables_dir))


def gold_with_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.gold_with_locations(gold_table(spark, tables_dir), tables.locations(spark, tables_dir))


def country_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.country_daily_summary(gold_table(spark, tables_dir), tables.locations(spark, tables_dir))


def monthly_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.monthly_city_summary(gold_table(spark, tables_dir))


def rollup_country_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.rollup_country_city_month(gold_table(spark, tables_dir), tables.locations(spark, tables_dir))


def rolling_7day_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.rolling_7day_temperature(gold_table(spark, tables_dir))


def daily_city_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.daily_city_rank(gold_table(spark, tables_dir))


def top_rainiest_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.top_rainiest_cities(gold_table(spark, tables_dir))


def gap_fill_interpolation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.gap_fill_interpolation(silver_table(spark, tables_dir))


def nearby_city_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.nearby_city_pairs(tables.locations(spark, tables_dir))


def city_proximity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return ga.city_proximity_clusters(tables.locations(spark, tables_dir))


def nearby_city_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ga.nearby_city_correlation(gold_table(spark, tables_dir), tables.locations(spark, tables_dir))


def fill_missing_days_from_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = staged(gold_table(spark, tables_dir), "gold")
    return neighbour_fill.fill_missing_days_from_neighbours(gold, tables.locations(spark, tables_dir))


def archive_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.archive_overlap_check(silver_table(spark, tables_dir), tables.legacy_hourly(spark, tables_dir))


def all_measures_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all six measures into a new lake, by date, and read it back."""
    silver = staged(silver_from_landings(_landings(spark, tables_dir), REQUESTED_VARIABLES).silver, "all-measures")
    merged = history.all_measures_history(silver, tables.legacy_hourly(spark, tables_dir), tables.legacy_measures(spark, tables_dir))
    path = _new_lake(spark, "all_measures").all_measures_history
    write_partitions(merged, path, "date", sort_within=("city", "timestamp"))
    written = read_dataset(spark, path, history.ALL_MEASURES_SCHEMA)
    return written if written is not None else spark.createDataFrame([], history.ALL_MEASURES_SCHEMA)


def merge_legacy_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the archive into silver, write it into a new lake's silver folder and read it back."""
    lake = _new_lake(spark, "merge_legacy")
    history.write_merged_history(_merged_history(spark, tables_dir), lake)
    schema = T.StructType(list(SILVER_SCHEMA.fields) + [T.StructField("origin", T.StringType())])
    merged = read_dataset(spark, lake.silver, schema)
    return merged if merged is not None else spark.createDataFrame([], schema)


def silver_history_merge_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a new lake, complete its silver with the archive and return all silver rows."""
    lake = _backfilled_lake(spark, tables_dir, "silver_history")
    history.merge_history_into_silver(spark, lake, tables.legacy_hourly(spark, tables_dir))
    silver = read_silver(spark, lake)
    return silver if silver is not None else spark.createDataFrame([], SILVER_SCHEMA)


def _merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = staged(silver_table(spark, tables_dir), "silver")
    return history.merge_legacy_archive(silver, tables.legacy_hourly(spark, tables_dir))


def legacy_conflict_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.legacy_conflict_report(tables.legacy_hourly(spark, tables_dir))


def gold_from_merged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.gold_from_merged_history(_merged_history(spark, tables_dir))


def year_over_year_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.year_over_year_months(gold_from_merged_history(spark, tables_dir))


# ------------------------------------------------------------------ jobs that write a lake


# Months per backfill batch in the runnable forms (a stop loses at most one batch).
BACKFILL_MONTHS = 4

# Landings after this time count as late in ``catch_up_late_landings``.
LATE_FROM = "2025-11-28 00:00:00+00:00"


def _new_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(fresh_lake(spark, label))


def bronze_land_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the default day into a new lake's bronze folder; return the landing manifest."""
    lake = _new_lake(spark, "bronze_land_day")
    return jobs.bronze_land_day(_landings(spark, tables_dir), lake, gq.DEFAULT_DAY)


def silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and build silver for the default day; return the day's silver rows as written."""
    lake = _new_lake(spark, "silver_job")
    jobs.bronze_land_day(_landings(spark, tables_dir), lake, gq.DEFAULT_DAY)
    jobs.silver_job(spark, lake, gq.DEFAULT_DAY)
    return jobs.read_silver_day(spark, lake, gq.DEFAULT_DAY)


def gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, build silver and build gold for the default day; return its gold rows as written."""
    lake = _new_lake(spark, "gold_job")
    jobs.bronze_land_day(_landings(spark, tables_dir), lake, gq.DEFAULT_DAY)
    jobs.silver_job(spark, lake, gq.DEFAULT_DAY)
    jobs.gold_job(spark, lake, gq.DEFAULT_DAY)
    return jobs.read_gold_day(spark, lake, gq.DEFAULT_DAY)


def silver_all_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver of the default day with all six requested measures, as written."""
    lake = _new_lake(spark, "silver_all_measures")
    jobs.bronze_land_day(_landings(spark, tables_dir), lake, gq.DEFAULT_DAY)
    jobs.silver_job(spark, lake, gq.DEFAULT_DAY, measures=REQUESTED_VARIABLES, target=lake.silver_all_measures)
    return jobs.read_silver_day(spark, lake, gq.DEFAULT_DAY, REQUESTED_VARIABLES, lake.silver_all_measures)


def refresh_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, build and register the default day; return its rows through table ``gold``."""
    lake = _new_lake(spark, "refresh_day")
    return jobs.refresh_day(spark, _landings(spark, tables_dir), lake, gq.DEFAULT_DAY)


def fetch_to_gold_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch the default day from landed responses, land it, build it and return its rows through table ``gold``."""
    day = gq.DEFAULT_DAY
    landed = kept_documents(_landings(spark, tables_dir)).where(F.col("folder_day") == F.lit(day))
    answers = landed.select("city", F.col("body").alias("archived_body"))
    plan = fr.request_plan(tables.locations(spark, tables_dir), day).join(answers, "city")
    return jobs.fetch_to_gold_day(spark, plan, _new_lake(spark, "fetch_to_gold_day"), day, replay_transport)


def replay_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the default day once, then rebuild it twice from stored bronze; return its gold rows."""
    lake = _new_lake(spark, "replay_day")
    jobs.bronze_land_day(_landings(spark, tables_dir), lake, gq.DEFAULT_DAY)
    jobs.replay_day(spark, lake, gq.DEFAULT_DAY)
    return jobs.replay_day(spark, lake, gq.DEFAULT_DAY)


def _gold_written(spark: SparkSession, lake: Lake) -> DataFrame:
    """The lake's gold as written, or an empty gold table when no day was written."""
    gold = read_gold(spark, lake)
    return gold if gold is not None else spark.createDataFrame([], GOLD_SCHEMA)


def _backfilled_lake(spark: SparkSession, tables_dir: str, label: str) -> Lake:
    lake = _new_lake(spark, label)
    jobs.backfill(spark, kept_documents(_landings(spark, tables_dir)), lake, months_per_batch=BACKFILL_MONTHS)
    return lake


def backfill_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver and gold for every landed day; return all gold rows as written."""
    return _gold_written(spark, _backfilled_lake(spark, tables_dir, "backfill"))


def catch_up_late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a lake from the landings up to a day, apply the later ones, and return the gold rows that changed."""
    landings, until = _landings(spark, tables_dir), F.lit(LATE_FROM).cast("timestamp")
    lake = _new_lake(spark, "late_landings")
    jobs.backfill(spark, kept_documents(landings.where(F.col("ingested_at") <= until)), lake, months_per_batch=BACKFILL_MONTHS)
    return catch_up(spark, landings, lake, until, BACKFILL_MONTHS).changes


def conform_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a lake with cities named as configured; logs every renamed spelling and returns all gold rows."""
    landings = _landings(spark, tables_dir)
    renamed = staged(renamed_spellings(landings, tables.locations(spark, tables_dir)), "renamed-cities")
    for row in renamed.orderBy("spelling").toLocalIterator():
        jobs.LOG.info("landings of %r count as %r", row["spelling"], row["city"])
    lake = _new_lake(spark, "configured_names")
    jobs.backfill(spark, kept_documents(with_configured_names(landings, renamed)), lake, months_per_batch=BACKFILL_MONTHS)
    return _gold_written(spark, lake)


def dashboard_daily_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a lake and publish its daily key figures as table ``daily_kpis``; returns the table."""
    return weather_reports.publish_daily_kpis(spark, _backfilled_lake(spark, tables_dir, "dashboard"))


def catalog_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a lake, register its gold folder as table ``gold`` and return the table."""
    lake = _backfilled_lake(spark, tables_dir, "catalog")
    jobs.register(spark, lake)
    return spark.table("gold")


def resume_backfill_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop a backfill part-way (cancelling its Spark jobs), restart it, return the finished gold."""
    from stratolake.plans.resume import backfill_with_interruption

    lake = _new_lake(spark, "resume_backfill")
    backfill_with_interruption(spark, kept_documents(_landings(spark, tables_dir)), lake, months_per_batch=BACKFILL_MONTHS)
    return _gold_written(spark, lake)


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divert invalid rows of every day to the quarantine; return the quarantined rows."""
    lake = _new_lake(spark, "quarantine")
    ensure_checkpoint_dir(spark)
    return _quarantine_invalid_rows(spark, kept_documents(_landings(spark, tables_dir)), lake).invalid


def compact_bronze_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land a month into bronze, compact it, and return the compact copy read back."""
    lake = _new_lake(spark, "compact")
    landings = _landings(spark, tables_dir).where((F.col("year") == "2025") & (F.col("month") == "06"))
    kept = latest_landings(landings)
    land_bronze(kept, lake)
    return _compact_bronze_month(spark, lake, "2025-06", kept_documents(landings))


# ------------------------------------------------------------------ streaming jobs

# Least number of log files consumed per micro-batch in the runnable streaming forms.
FILES_PER_TRIGGER = 4


def _silver_stream_lake(spark: SparkSession, tables_dir: str, label: str) -> StreamLake:
    """Append the landing table to a new landing log and run the silver stream over it to the end."""
    root = fresh_lake(spark, label)
    log = f"{root}/landing_log"
    append_to_log(_landings(spark, tables_dir), log, "ingested_at")
    lake = StreamLake(f"{root}/stream")
    start_silver_stream(spark, log, lake, backlog_files_per_trigger(spark, log, FILES_PER_TRIGGER)).awaitTermination()
    return lake


def streaming_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver maintained from the landings read as a stream; the final silver."""
    return stream_silver(spark, _silver_stream_lake(spark, tables_dir, "streaming_silver"))


def streaming_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold revised from the landings read as a stream; the final gold."""
    return stream_gold(spark, _silver_stream_lake(spark, tables_dir, "streaming_rollup"))


def streaming_latest_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the most recent reading among kept landings, after streaming all landings."""
    return latest_conditions(spark, _silver_stream_lake(spark, tables_dir, "streaming_latest"))


def streaming_quality_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for every landing that breaks a rule, streamed into a Parquet sink."""
    root = fresh_lake(spark, "streaming_alerts")
    log = f"{root}/landing_log"
    append_to_log(_landings(spark, tables_dir), log, "ingested_at")
    files = backlog_files_per_trigger(spark, log, FILES_PER_TRIGGER)
    start_alert_stream(spark, log, f"{root}/alerts", f"{root}/_checkpoint", files).awaitTermination()
    return spark.read.parquet(f"{root}/alerts").select("doc_id", "city", "folder_day", "ingested_at", "reasons")


def streaming_request_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly fetch error rates from the attempts read as a stream."""
    root = fresh_lake(spark, "streaming_errors")
    log = f"{root}/fetch_log"
    append_to_log(tables.fetch_requests(spark, tables_dir), log, "requested_at")
    start_error_rate_stream(spark, log, f"{root}/partials", f"{root}/_checkpoint", FILES_PER_TRIGGER).awaitTermination()
    return error_rates(spark, f"{root}/partials")


def resume_stream_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the silver stream part-way, let more landings arrive, restart it; the final silver."""
    from stratolake.streaming.resume import stop_and_resume

    root = fresh_lake(spark, "resume_stream")
    lake = StreamLake(f"{root}/stream")
    stop_and_resume(spark, _landings(spark, tables_dir), f"{root}/landing_log", lake, FILES_PER_TRIGGER)
    return stream_silver(spark, lake)


# ------------------------------------------------------------------ models


def next_day_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out next-day mean temperature forecasts per city-day, with the persistence baseline."""
    ensure_checkpoint_dir(spark)
    gold = staged(gold_table(spark, tables_dir), "gold")
    return models.next_day_temperature_forecast(gold, tables.locations(spark, tables_dir))


def rain_tomorrow_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rain-tomorrow probabilities per city-day."""
    ensure_checkpoint_dir(spark)
    silver = staged(silver_table(spark, tables_dir), "silver")
    gold = staged(daily_rollup(silver), "gold")
    return models.rain_tomorrow_classifier(gold, silver, tables.locations(spark, tables_dir))


def city_climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate types of cities from their seasonal profiles (k-means)."""
    ensure_checkpoint_dir(spark)
    return models.city_climate_clusters(gold_table(spark, tables_dir), tables.locations(spark, tables_dir))


def sensor_fault_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and days of kept landings that look like feed faults, against each city's history."""
    readings = br.typed_readings(_landings(spark, tables_dir))
    return models.sensor_fault_detection(readings, _merged_history(spark, tables_dir))


def api_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch the default day's request plan on executors, answered from the landed responses.

    The offline transport replays each city's kept landing for the day, so
    the plan, executor-side fetching and response checks all run without a
    network; cities without a landing come back as HTTP 404 rows.
    """
    day = gq.DEFAULT_DAY
    plan = fr.request_plan(tables.locations(spark, tables_dir), day)
    landed = kept_documents(_landings(spark, tables_dir)).where(F.col("folder_day") == F.lit(day))
    archived = plan.join(landed.select("city", F.col("body").alias("archived_body")), "city", "left")
    fetched = fetch_responses(archived, replay_transport, on_error="keep")
    return fetched.select("city", "start_date", "status", "body", "error", "elapsed_ms")
