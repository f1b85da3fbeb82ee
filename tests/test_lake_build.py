"""Silver and gold rules on small hand-built lakes."""

from __future__ import annotations

import datetime as dt
import math

from helpers import landing, landings_frame, sorted_rows

from stratolake.plans.lake_build import gold_from_landings, silver_from_landings

DAY = "2026-02-16"

# Three made-up responses for one day: a repeated hour with conflicting values,
# an unparseable time, quoted numbers, junk text, short and missing arrays,
# an unknown top-level field and a city name with a space.
DELHI = (
    '{"hourly": {"time": ["2026-02-16T00:00", "2026-02-16T01:00", "2026-02-16T01:00", "junk"], '
    '"temperature_2m": [10.0, 32.0, 99.0, 5.0], "precipitation": [0.0, 0.5, 9.0, 1.0], '
    '"windspeed_10m": [4.0, 8.0, 1.0, 1.0]}}'
)
BANGALORE = (
    '{"extra": 1, "hourly": {"time": ["2026-02-16T00:00", "2026-02-16T01:00", "2026-02-16T02:00"], '
    '"temperature_2m": [20, "24", 25.0], "precipitation": [0.0], "windspeed_10m": ["n/a", 10.0, 12.0]}}'
)
NEW_TOWN = '{"hourly": {"time": ["2026-02-16T00:00"], "temperature_2m": [null], "windspeed_10m": [150.0]}}'


def hand_lake(spark, extra=()):
    rows = [
        landing(1, "Delhi", DAY, DELHI),
        landing(2, "Bangalore", DAY, BANGALORE),
        landing(3, "New Town", DAY, NEW_TOWN),
        *extra,
    ]
    return landings_frame(spark, rows)


def test_hand_lake_silver_and_gold(spark):
    build = silver_from_landings(hand_lake(spark))
    silver = build.silver
    assert silver.count() == 6
    gold = sorted_rows(gold_from_landings(hand_lake(spark)), "city")
    day = dt.date(2026, 2, 16)
    assert gold == [
        dict(city="Bangalore", avg_temperature=23.0, max_temperature=25.0, total_precipitation=0.0, avg_windspeed=11.0, date=day),
        dict(city="Delhi", avg_temperature=21.0, max_temperature=32.0, total_precipitation=0.5, avg_windspeed=6.0, date=day),
        dict(city="New Town", avg_temperature=None, max_temperature=None, total_precipitation=None, avg_windspeed=150.0, date=day),
    ]
    report = build.report.collect()[0]
    assert (report["temperature_nulls"], report["windspeed_nulls"], report["timestamp_nulls"]) == (1, 1, 0)
    assert report["duplicate_keys"] == 1 and report["surplus_rows"] == 1
    assert list(report["reasons"]) == []


def test_latest_landing_replaces_earlier(spark):
    later = landing(9, "Delhi", DAY, NEW_TOWN, ingested_at=dt.datetime(2026, 3, 1))
    gold = {r["city"]: r for r in gold_from_landings(hand_lake(spark, [later])).collect()}
    assert gold["Delhi"]["avg_windspeed"] == 150.0
    assert gold["Delhi"]["avg_temperature"] is None


def test_invalid_json_fails_the_whole_day(spark):
    truncated = landing(4, "Kolkata", DAY, '{"hourly": {"time": ["2026-02-16T00:00"')
    other_day = landing(5, "Delhi", "2026-02-17", DELHI.replace("2026-02-16", "2026-02-17"))
    build = silver_from_landings(hand_lake(spark, [truncated, other_day]))
    days = {r["date"] for r in build.silver.select("date").distinct().collect()}
    assert days == {dt.date(2026, 2, 17)}
    reasons = {r["folder_day"]: list(r["reasons"]) for r in build.report.collect()}
    assert reasons[dt.date(2026, 2, 16)] == ["invalid_json"]


def test_range_and_outside_day_gates(spark):
    hot = landing(4, "Kolkata", DAY, '{"hourly": {"time": ["2026-02-16T00:00"], "temperature_2m": [80.25]}}')
    nan = landing(5, "Kolkata", "2026-02-18", '{"hourly": {"time": ["2026-02-18T00:00"], "windspeed_10m": ["NaN"]}}')
    spill = landing(6, "Kolkata", "2026-02-19", '{"hourly": {"time": ["2026-02-19T23:00", "2026-02-20T00:00"]}}')
    edge = landing(
        7,
        "Kolkata",
        "2026-02-21",
        '{"hourly": {"time": ["2026-02-21T00:00", "2026-02-21T01:00"], "temperature_2m": [-80, 80], '
        '"windspeed_10m": [0, 150], "precipitation": [-1, 2]}}',
    )
    build = silver_from_landings(landings_frame(spark, [hot, nan, spill, edge]))
    reasons = {r["folder_day"].isoformat(): list(r["reasons"]) for r in build.report.collect()}
    assert reasons["2026-02-16"] == ["temperature_range"]
    assert reasons["2026-02-18"] == ["windspeed_range"]
    assert reasons["2026-02-19"] == ["outside_day"]
    assert reasons["2026-02-21"] == []
    assert {r["date"].isoformat() for r in build.silver.collect()} == {"2026-02-21"}


def test_nan_text_converts_to_nan(spark):
    from stratolake.plans.lake_build import kept_documents
    from stratolake.operators.readings import typed_readings

    doc = landing(1, "A", DAY, '{"hourly": {"time": ["2026-02-16T00:00", ""], "temperature_2m": ["NaN", " 3 "]}}')
    rows = sorted_rows(typed_readings(kept_documents(landings_frame(spark, [doc]))), "pos")
    assert math.isnan(rows[0]["temperature_2m"]) and rows[1]["timestamp"] is None
