"""The physical plans are the ones intended: pruning, pushdown, partial work before shuffles."""

from __future__ import annotations

import contextlib
import io
import os
import re

from stratolake.operators.landings import latest_landings
from stratolake.operators.rollup import daily_rollup
from stratolake.plans import gold_analytics as ga
from stratolake.plans import gold_queries as gq
from stratolake.plans import jobs
from stratolake.plans.lake_build import gold_from_landings, kept_documents
from stratolake.plans.neighbour_fill import fill_missing_days_from_neighbours
from stratolake.sources import tables
from stratolake.sources.lake import Lake, read_gold


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_latest_landing_limits_each_key_before_the_shuffle(spark, data_dir):
    landings = tables.bronze_weather(spark, os.path.join(data_dir, "odd"))
    plan = plan_text(latest_landings(landings))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_day_questions_push_the_day_into_the_scan(spark, data_dir):
    landings = tables.bronze_weather(spark, os.path.join(data_dir, "odd"))
    plan = plan_text(gq.hottest_city(gold_from_landings(landings, "2025-06-15"), "2025-06-15"))
    assert "EqualTo(year,2025)" in plan and "EqualTo(month,06)" in plan and "EqualTo(day,15)" in plan
    assert "TakeOrderedAndProject" in plan


def test_lake_build_stays_in_the_jvm_with_partial_aggregation(spark, data_dir):
    landings = tables.bronze_weather(spark, os.path.join(data_dir, "odd"))
    plan = plan_text(gold_from_landings(landings))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("HashAggregate") >= 2 or "partial_" in plan
    assert "ReadSchema: struct<doc_id:bigint,city:string,year:string,month:string,day:string,body:string,ingested_at" in plan


def test_questions_on_written_gold_prune_partitions(spark, data_dir, scratch_dir):
    landings = tables.bronze_weather(spark, os.path.join(data_dir, "odd"))
    lake = Lake(os.path.join(scratch_dir, "lake"))
    jobs.backfill(spark, kept_documents(landings), lake, months_per_batch=12)
    gold = read_gold(spark, lake)
    plan = plan_text(gq.hottest_city(gold, "2025-06-15"))
    assert "PartitionFilters: [isnotnull(date" in plan and "(date#" in plan
    trend = plan_text(gq.temperature_trend(gold, "Varanpur"))
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,Varanpur)]" in trend
    rollup = plan_text(daily_rollup(spark.read.parquet(lake.silver)))
    assert "partial_" in rollup


def test_gold_scans_the_landings_once(spark, data_dir):
    plan = plan_text(gold_from_landings(tables.bronze_weather(spark, os.path.join(data_dir, "odd"))))
    assert plan.count("ReadSchema") == 1


def test_neighbouring_cities_are_not_shuffled_by_day(spark):
    gold = spark.sql("SELECT city, date_add(DATE '2025-01-20', CAST(d AS INT)) AS date, CAST(d * k AS DOUBLE) AS avg_temperature "
                     "FROM VALUES ('A', 1), ('B', -2), ('C', 0) AS c(city, k) CROSS JOIN (SELECT id AS d FROM range(30))")
    locations = spark.createDataFrame([("A", 10.0, 20.0), ("B", 10.1, 20.0), ("C", 10.0, 20.1), ("D", 50.0, 20.0)], "city STRING, lat DOUBLE, lon DOUBLE")
    found = ga.nearby_city_correlation(gold, locations)
    assert not re.search(r"hashpartitioning\([^)]*\bdate#", plan_text(found))
    rows = {(r.city_a, r.city_b): (r.common_days, r.correlation and round(r.correlation, 9)) for r in found.collect()}
    assert rows == {("A", "B"): (30, -1.0), ("A", "C"): (30, None), ("B", "C"): (30, None)}


def _join_keys(spark, build) -> list[str]:
    """The keys of all joins that shuffle, when Spark broadcasts nothing on its own."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return re.findall(r"\) SortMergeJoin[^\n]*\nLeft keys \[\d+\]: \[([^\]]*)\]", plan_text(build()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_neighbours_meet_by_month_not_by_day(spark):
    gold = spark.createDataFrame([], "city STRING, date DATE, avg_temperature DOUBLE")
    locations = spark.createDataFrame([], "city STRING, lat DOUBLE, lon DOUBLE")
    keys = _join_keys(spark, lambda: fill_missing_days_from_neighbours(gold, locations))
    assert any("neighbour#" in k and "month#" in k for k in keys)
    assert not any("neighbour#" in k and "date#" in k for k in keys)
