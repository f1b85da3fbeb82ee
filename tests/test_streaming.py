"""The streaming jobs end where the batch build ends, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from helpers import landing, landings_frame
from pyspark.sql import functions as F

from stratolake.functions.jsondoc import to_double, to_doubles
from stratolake.operators.rollup import daily_rollup
from stratolake.plans.lake_build import silver_from_landings
from stratolake.streaming.alerts import landing_alerts
from stratolake.streaming.landing_log import append_to_log, backlog_files_per_trigger
from stratolake.streaming.silver_stream import (
    StreamLake,
    current_landings,
    failed_days,
    gold_rows,
    latest_conditions,
    silver_rows,
    start_silver_stream,
    stream_gold,
    stream_silver,
)


def body(day: str, temps) -> str:
    times = ", ".join(f'"{day}T{h:02d}:00"' for h in range(len(temps)))
    return f'{{"hourly": {{"time": [{times}], "temperature_2m": {list(temps)}, "windspeed_10m": {[3.0] * len(temps)}}}}}'


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_late_replacement_and_failing_day(spark, scratch_dir):
    early = [
        landing(1, "Alpha", "2025-01-01", body("2025-01-01", [1.0, 2.0]), ingested_at=dt.datetime(2025, 1, 2)),
        landing(2, "Beta", "2025-01-01", body("2025-01-01", [5.0]), ingested_at=dt.datetime(2025, 1, 2)),
        landing(3, "Alpha", "2025-01-02", body("2025-01-02", [7.0]), ingested_at=dt.datetime(2025, 1, 3)),
    ]
    late = [
        # Weeks later: a revised Alpha 2025-01-01 and a broken Alpha 2025-01-02.
        landing(4, "Alpha", "2025-01-01", body("2025-01-01", [3.0]), ingested_at=dt.datetime(2025, 2, 20)),
        landing(5, "Alpha", "2025-01-02", body("2025-01-02", [-999.0]), ingested_at=dt.datetime(2025, 3, 1)),
    ]
    log = os.path.join(scratch_dir, "log")
    lake = StreamLake(os.path.join(scratch_dir, "stream"))
    append_to_log(landings_frame(spark, early), log, "ingested_at")
    start_silver_stream(spark, log, lake).awaitTermination()
    assert len(rows_of(stream_silver(spark, lake))) == 4
    append_to_log(landings_frame(spark, late), log, "ingested_at")
    start_silver_stream(spark, log, lake).awaitTermination()
    start_silver_stream(spark, log, lake).awaitTermination()
    everything = landings_frame(spark, early + late)
    assert rows_of(stream_silver(spark, lake)) == rows_of(silver_from_landings(everything).silver)
    assert [r.date.isoformat() for r in failed_days(spark, lake).collect()] == ["2025-01-02"]
    latest = {r.city: r.temperature_2m for r in latest_conditions(spark, lake).collect()}
    assert latest == {"Alpha": -999.0, "Beta": 5.0}


def test_alerts_name_every_broken_rule(spark):
    rows = [
        landing(1, "Alpha", "2025-01-01", '{"hourly": '),
        landing(2, "Alpha", "2025-01-01", body("2025-01-01", [100.0])),
        landing(3, "Beta", "2025-01-01", body("2025-01-02", [1.0])),
        landing(4, "Beta", "2025-01-03", body("2025-01-03", [1.0])),
    ]
    alerts = {r.doc_id: list(r.reasons) for r in landing_alerts(landings_frame(spark, rows)).collect()}
    assert alerts == {1: ["invalid_json"], 2: ["temperature_range"], 3: ["outside_day"]}


def test_alerts_parse_each_body_once(spark):
    rows = landings_frame(spark, [landing(1, "Alpha", "2025-01-01", body("2025-01-01", [1.0]))])
    assert landing_alerts(rows)._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_number_of_batches_does_not_grow_with_the_log(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    for month in range(1, 10):
        row = landing(month, "Alpha", "2025-01-01", body("2025-01-01", [1.0]), ingested_at=dt.datetime(2025, month, 15))
        append_to_log(landings_frame(spark, [row]), log, "ingested_at")
    assert backlog_files_per_trigger(spark, log) == 3
    assert backlog_files_per_trigger(spark, log, least=4) == 4


def test_late_landing_leaves_the_stored_readings_of_its_day_alone(spark, scratch_dir):
    def stored():
        return {os.path.join(d, f) for d, _, fs in os.walk(lake.readings) for f in fs if f.endswith(".parquet")}

    log = os.path.join(scratch_dir, "log")
    lake = StreamLake(os.path.join(scratch_dir, "stream"))
    first = [landing(i, city, "2025-01-01", body("2025-01-01", [float(i)]), ingested_at=dt.datetime(2025, 1, 2)) for i, city in enumerate("AB")]
    append_to_log(landings_frame(spark, first), log, "ingested_at")
    start_silver_stream(spark, log, lake).awaitTermination()
    before = stored()
    # Its only time is made-up junk, so the city is left without readings.
    late = landing(9, "A", "2025-01-01", '{"hourly": {"time": ["junk"], "temperature_2m": [3]}}', ingested_at=dt.datetime(2025, 2, 2))
    append_to_log(landings_frame(spark, [late]), log, "ingested_at")
    start_silver_stream(spark, log, lake).awaitTermination()
    assert before < stored()
    assert [r.city for r in stream_silver(spark, lake).collect()] == ["B"]
    assert [r.city for r in latest_conditions(spark, lake).collect()] == ["B"]


def test_readings_log_holds_one_row_per_landing(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    lake = StreamLake(os.path.join(scratch_dir, "stream"))
    rows = [landing(i, city, "2025-01-01", body("2025-01-01", [1.0, 2.0, 3.0])) for i, city in enumerate("AB")]
    append_to_log(landings_frame(spark, rows), log, "ingested_at")
    start_silver_stream(spark, log, lake).awaitTermination()
    assert spark.read.parquet(lake.readings).count() == 2
    assert stream_silver(spark, lake).count() == 6


def test_gold_comes_from_stored_hours_and_equals_the_rollup(spark, scratch_dir):
    log = os.path.join(scratch_dir, "log")
    lake = StreamLake(os.path.join(scratch_dir, "stream"))
    # Made-up temperatures: usual ones, a repeating fraction, one with many digits, and none.
    temps = {"A": [0.1, 0.2, 0.3], "B": [1.0, 0.0, 0.0], "C": [1 / 3, 2.5], "D": []}
    rows = [landing(i, city, "2025-01-01", body("2025-01-01", t)) for i, (city, t) in enumerate(temps.items())]
    nulls = '{"hourly": {"time": ["2025-01-01T00:00", "2025-01-01T00:00", "2025-01-01T01:00"], "precipitation": [null, 3, "0.2"]}}'
    rows.append(landing(9, "E", "2025-01-01", nulls))
    append_to_log(landings_frame(spark, rows), log, "ingested_at")
    start_silver_stream(spark, log, lake).awaitTermination()
    expected = rows_of(daily_rollup(stream_silver(spark, lake)))
    assert [r[0] for r in expected] == ["A", "B", "C", "E"]
    assert rows_of(stream_gold(spark, lake)) == expected
    assert [r.total_precipitation for r in stream_gold(spark, lake).where("city = 'E'").collect()] == [0.2]
    landings = current_landings(spark, lake)
    assert rows_of(gold_rows(landings)) == expected and silver_rows(landings).count() == 10


def test_whole_arrays_convert_like_single_numbers(spark):
    # Made-up texts that look like numbers, some of which are none.
    texts = [[None, "1", " 2.5 ", "1e3", "", "1 2", ".", "1."], ["12f", "NaN", "-inf", "0x1p3", "7"], [], None]
    rows = spark.createDataFrame([(t,) for t in texts], "a array<string>")
    got = rows.select(to_doubles(F.col("a")).cast("string").alias("x"), F.transform("a", to_double).cast("string").alias("y"))
    assert all(r.x == r.y for r in got.collect())
