"""What later landings, other batch sizes and foreign tables do to an existing lake."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratolake.functions.jsondoc import compact_json, is_valid_json, to_double
from stratolake.operators.components import connected_components
from stratolake.operators.rollup import exact_sum
from stratolake.plans import jobs
from stratolake.plans.bronze_reports import schema_drift_report
from stratolake.plans.lake_build import kept_documents
from stratolake.plans.quarantine import quarantine_invalid_rows
from stratolake.sources.catalog import register_gold
from stratolake.sources.lake import Lake, read_bronze_all, read_gold
from helpers import landing, landings_frame


def body(day: str, temperature: float, indent=None) -> str:
    hourly = {"time": [f"{day}T00:00"], "temperature_2m": [temperature], "precipitation": [0.0], "windspeed_10m": [1.0]}
    return json.dumps({"hourly": hourly}, indent=indent)


@pytest.fixture()
def lake(scratch_dir):
    return Lake(scratch_dir)


def gold(spark, lake):
    return {(r.city, r.date.isoformat()): r.avg_temperature for r in read_gold(spark, lake).collect()}


def test_rerun_builds_new_days_and_newer_landings_of_finished_months(spark, lake):
    rows = [landing(1, "Alpha", "2025-01-10", body("2025-01-10", 1.0)), landing(2, "Alpha", "2025-02-10", body("2025-02-10", 2.0))]
    jobs.backfill(spark, kept_documents(landings_frame(spark, rows)), lake)
    rows += [
        landing(3, "Alpha", "2025-01-11", body("2025-01-11", 3.0)),
        landing(4, "Alpha", "2025-02-10", body("2025-02-10", 9.0), ingested_at=dt.datetime(2025, 4, 1)),
    ]
    result = jobs.backfill(spark, kept_documents(landings_frame(spark, rows)), lake, months_per_batch=4)
    assert result.written == ["2025-01-10", "2025-01-11", "2025-02-10"]
    assert gold(spark, lake) == {("Alpha", "2025-01-10"): 1.0, ("Alpha", "2025-01-11"): 3.0, ("Alpha", "2025-02-10"): 9.0}


def test_indented_body_survives_landing_and_reading(spark, lake):
    text = body("2025-06-01", 4.0, indent=2) + "\n"
    jobs.bronze_land_day(landings_frame(spark, [landing(1, "Alpha", "2025-06-01", text)]), lake, "2025-06-01").count()
    assert [r.body for r in read_bronze_all(spark, lake).collect()] == [text]
    assert [r.avg_temperature for r in jobs.replay_day(spark, lake, "2025-06-01").collect()] == [4.0]


def test_corrected_day_leaves_the_quarantine(spark, lake):
    # Made-up readings: 99 degrees breaks the range, and the second document is cut off.
    first = [landing(1, "Alpha", "2025-06-01", body("2025-06-01", 99.0)), landing(2, "Beta", "2025-06-01", '{"hourly'),
             landing(3, "Alpha", "2025-06-02", body("2025-06-02", 98.0)), landing(4, "Beta", "2025-06-02", '{"hou')]
    split = quarantine_invalid_rows(spark, kept_documents(landings_frame(spark, first)), lake)
    assert {(r.temperature_2m, *r.reasons) for r in split.invalid.collect()} == {(99.0, "temperature_range"), (98.0, "temperature_range")}
    assert {r.doc_id for r in split.invalid_documents.collect()} == {2, 4}
    fixed = [landing(5, "Alpha", "2025-06-01", body("2025-06-01", 9.0)), landing(6, "Beta", "2025-06-01", body("2025-06-01", 8.0))]
    split = quarantine_invalid_rows(spark, kept_documents(landings_frame(spark, fixed)), lake)
    assert [r.temperature_2m for r in split.invalid.collect()] == [98.0]
    assert [r.doc_id for r in split.invalid_documents.collect()] == [4]
    assert {r.temperature_2m for r in split.valid.collect()} == {8.0, 9.0}


def test_foreign_table_of_the_same_name_stays(spark, lake):
    spark.range(3).write.mode("overwrite").saveAsTable("kept_by_others")
    with pytest.raises(ValueError, match="not registered as a gold table"):
        register_gold(spark, lake.gold, "kept_by_others")
    assert spark.table("kept_by_others").count() == 3
    spark.sql("DROP TABLE kept_by_others")


def test_json_validity_covers_the_whole_text(spark):
    # Made-up texts, most of them broken on purpose.
    expected = {'{"a":1}': True, ' [1, 2]\n': True, '{"a":1} trailing': False, "1,2": False, "1],[2": False, '{"a":1,"a":2}': False, "": False, '"x"': True}
    rows = spark.createDataFrame([(t,) for t in expected], "t string").select("t", is_valid_json(F.col("t")).alias("ok"), compact_json(F.col("t")).alias("c"))
    got = {r.t: r for r in rows.collect()}
    assert {t: r.ok for t, r in got.items()} == expected
    assert got['{"a":1} trailing'].c is None and got['{"a":1}'].c == '{"a":1}'


def test_only_numeric_text_converts(spark):
    texts = {"24.1": 24.1, " -3 ": -3.0, "1e2": 100.0, ".5": 0.5, "12f": None, "0x1p3": None, "3d": None, "n/a": None, "": None}
    rows = spark.createDataFrame([(t,) for t in [*texts, "NaN"]], "t string").select("t", to_double(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in rows if r.t != "NaN"} == texts
    assert next(r.v for r in rows if r.t == "NaN") != next(r.v for r in rows if r.t == "NaN")


def test_text_under_hourly_adds_no_fields(spark):
    rows = [landing(1, "Alpha", "2025-06-01", '{"hourly": "{\\"x\\": 1}"}'), landing(2, "Beta", "2025-06-01", '{"hourly": {"time": []}}')]
    found = {(r.level, r.field): r.documents for r in schema_drift_report(landings_frame(spark, rows)).collect()}
    assert found == {("top", "hourly"): 2, ("hourly", "time"): 1}


def test_tiny_amounts_are_not_lost(spark):
    total = spark.createDataFrame([(4e-11,), (0.0,)], "p double").agg(exact_sum(F.col("p")).alias("s")).first().s
    assert total == pytest.approx(4e-11)
    assert spark.createDataFrame([(1e-25,)], "p double").agg(exact_sum(F.col("p")).alias("s")).first().s > 0


def test_long_chain_is_one_component(spark):
    edges = spark.range(1000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    labels = connected_components(spark.range(1002), edges).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in labels} == {(0, 1001), (1001, 1)}
