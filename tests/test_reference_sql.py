"""Queries agree with their reference SQL (DuckDB) on the small, dirty tables.

The ``odd`` tables hold NULLs, repeated rows and repeated keys; sf0.001 is a
clean small sample.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from stratolake import runs
from stratolake.plans import bronze_reports as br
from stratolake.plans import fetch_reports as fr
from stratolake.plans import gold_analytics as ga
from stratolake.plans import gold_queries as gq
from stratolake.plans import history
from stratolake.plans.lake_build import LAKE_BUILD_SQL

TABLES = ("locations", "bronze_weather", "fetch_requests", "legacy_hourly", "legacy_measures", "dag_runs")

GOLD_QUESTIONS = [
    "gold_all", "day_snapshot", "hottest_city", "coldest_city", "cities_by_temperature", "cities_by_windspeed",
    "rainy_city_days", "overall_avg_temperature", "record_temperature", "temperature_trend", "windspeed_trend",
    "compare_cities", "hot_city_days", "city_averages", "warmest_day", "city_days_by_temperature",
]
LAKE_REPORTS = ["typed_readings", "null_profile", "range_violation_report", "duplicate_key_report", "failed_day_report"]
BRONZE_REPORTS = [
    "bronze_latest_documents", "city_day_gaps", "city_coverage_summary", "late_arrival_report",
    "schema_drift_report", "landing_revision_report",
]
FETCH_REPORTS = [
    "location_table", "request_plan", "bronze_partition_key", "process_date", "ingest_manifest",
    "fetch_failure_report", "active_cities_without_data", "unlanded_planned_cities", "dag_run_audit",
]
ANALYTICS = [
    "temperature_anomaly", "heat_wave_streaks", "dry_spell_streaks", "hourly_climatology", "daily_peak_hour",
    "completeness_report", "gold_with_locations", "country_daily_summary", "monthly_city_summary",
    "rollup_country_city_month", "rolling_7day_temperature", "daily_city_rank", "top_rainiest_cities",
    "gap_fill_interpolation", "nearby_city_correlation",
]
HISTORY = ["merge_legacy_archive", "gold_from_merged_history", "year_over_year_months"]


def reference_sql(name: str) -> str:
    upper = f"{name.upper()}_SQL"
    if name in GOLD_QUESTIONS:
        return LAKE_BUILD_SQL + getattr(gq, upper)
    if name in LAKE_REPORTS:
        return LAKE_BUILD_SQL + getattr(br, upper)
    if name in BRONZE_REPORTS:
        return getattr(br, upper)
    if name in FETCH_REPORTS:
        return getattr(fr, upper)
    if name in ANALYTICS:
        return LAKE_BUILD_SQL + getattr(ga, upper)
    if name in HISTORY:
        return LAKE_BUILD_SQL + getattr(history, upper)
    if name == "legacy_conflict_report":
        return history.LEGACY_CONFLICT_REPORT_SQL
    return getattr(ga, upper)


ALL = GOLD_QUESTIONS + LAKE_REPORTS + BRONZE_REPORTS + FETCH_REPORTS + ANALYTICS + HISTORY + [
    "legacy_conflict_report", "nearby_city_pairs", "city_proximity_clusters",
]


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck(tables_dir):
    return _duck(tables_dir)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(records):
    def key(row):
        return repr(tuple(round(x, 4) + 0.0 if isinstance(x, float) else x for x in row))

    return sorted((tuple(_norm(x) for x in r) for r in records), key=key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def _compare(spark, con, folder, name):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = getattr(runs, name)(spark, folder)
    expected = con.execute(reference_sql(name)).fetchall()
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in con.description]
    got_rows, expected_rows = _rows(got.collect()), _rows(expected)
    assert len(got_rows) == len(expected_rows)
    for g, e in zip(got_rows, expected_rows):
        assert _same(g, e), (g, e)


@pytest.mark.parametrize("name", ALL)
def test_matches_reference_sql(spark, duck, tables_dir, name):
    _compare(spark, duck, tables_dir, name)


@pytest.mark.parametrize("name", ["day_snapshot", "hottest_city", "overall_avg_temperature", "warmest_day"])
def test_small_tables_without_the_default_day(spark, small_dir, name):
    """The sample has no landing on the default day: day questions give no row (or one NULL row)."""
    _compare(spark, _duck(small_dir), small_dir, name)
