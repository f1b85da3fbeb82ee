"""Late landings, archive merges, city names, recovery requests and weather reports on small made-up rows."""

from __future__ import annotations

import datetime as dt
import io
import os
import random
import urllib.error

import pytest
from helpers import landing, landings_frame

from stratolake.plans import gold_analytics, gold_queries, history, jobs, recovery, weather_reports
from stratolake.plans.city_names import renamed_spellings, with_configured_names
from stratolake.plans.lake_build import kept_documents
from stratolake.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from stratolake.sources import fetch
from stratolake.sources.lake import Lake, read_gold, read_silver

LOCATIONS = "city STRING, country STRING, lat DOUBLE, lon DOUBLE, active BOOLEAN, added_at TIMESTAMP"


def body(day: str, *temperatures) -> str:
    times = ", ".join(f'"{day}T{h:02d}:00"' for h in range(len(temperatures)))
    return f'{{"hourly": {{"time": [{times}], "temperature_2m": {list(temperatures)}}}}}'


@pytest.fixture()
def lake(scratch_dir):
    return Lake(os.path.join(scratch_dir, "lake"))


def files(lake) -> dict[str, float]:
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for top in (lake.silver, lake.gold) for d, _, fs in os.walk(top) for f in fs if f.endswith(".parquet")}


def archive(spark, *rows):
    made = [(city, dt.datetime.fromisoformat(hour), value, None, None, "archive_v1", dt.datetime(2025, 2, 1)) for city, hour, value in rows]
    return spark.createDataFrame(made, "city STRING, timestamp TIMESTAMP_NTZ, temperature_2m DOUBLE, precipitation DOUBLE, windspeed_10m DOUBLE, source STRING, loaded_at TIMESTAMP")


def test_archive_rows_in_silver_give_way_to_bronze(spark, lake):
    def silver():
        return {(r["city"], r["timestamp"].isoformat()): r["temperature_2m"] for r in read_silver(spark, lake).collect()}

    bronze = [landing(1, "A", "2025-01-01", body("2025-01-01", 1.0)), landing(2, "A", "2025-01-03", body("2025-01-03", 3.0))]
    jobs.backfill(spark, kept_documents(landings_frame(spark, bronze)), lake)
    old = [("A", "2025-01-01T05:00", 90.0), ("B", "2025-01-01T05:00", 91.0), ("B", "2024-12-31T05:00", 92.0)]
    history.merge_history_into_silver(spark, lake, archive(spark, *old))
    expected = {("A", "2025-01-01T00:00:00"): 1.0, ("B", "2025-01-01T05:00:00"): 91.0, ("B", "2024-12-31T05:00:00"): 92.0, ("A", "2025-01-03T00:00:00"): 3.0}
    assert silver() == expected
    history.merge_history_into_silver(spark, lake, archive(spark, *old))
    assert silver() == expected and read_silver(spark, lake).count() == len(expected)
    # B gets bronze rows for one day, and the archive's other row is corrected.
    bronze.append(landing(3, "B", "2025-01-01", body("2025-01-01", 5.0)))
    jobs.backfill(spark, kept_documents(landings_frame(spark, bronze)), lake)
    history.merge_history_into_silver(spark, lake, archive(spark, *old[:2], ("B", "2024-12-31T05:00", 80.0)))
    assert silver() == {("A", "2025-01-01T00:00:00"): 1.0, ("B", "2025-01-01T00:00:00"): 5.0, ("B", "2024-12-31T05:00:00"): 80.0, ("A", "2025-01-03T00:00:00"): 3.0}


def test_history_of_a_lake_without_silver(spark, lake):
    history.merge_history_into_silver(spark, lake, archive(spark, ("B", "2024-12-31T05:00", 2.0)))
    assert read_silver(spark, lake).count() == 1


def locations(spark, *cities, added="2024-01-01", active=True):
    return spark.createDataFrame([(c, None, 1.0, 2.0, active, dt.datetime.fromisoformat(added)) for c in cities], LOCATIONS)


def test_only_unambiguous_spellings_are_renamed(spark):
    configured = locations(spark, "Alpha", "Twin", "TWIN", "Ére", "Solo")
    landed = ["Alpha", "alpha ", " ALPHA", "twin", "Twin", "éRE", "ere", "Unknown", "solo\t"]
    landings = landings_frame(spark, [landing(i, c, "2025-03-01", "{}") for i, c in enumerate(landed)])
    renamed = renamed_spellings(landings, configured)
    assert {tuple(r) for r in renamed.collect()} == {("alpha ", "Alpha"), (" ALPHA", "Alpha"), ("éRE", "Ére")}
    names = [r["city"] for r in with_configured_names(landings, renamed).orderBy("doc_id").collect()]
    assert names == ["Alpha", "Alpha", "Alpha", "twin", "Twin", "Ére", "ere", "Unknown", "solo\t"]


def test_recovery_asks_for_whole_ranges(spark):
    known = locations(spark, "A", "Never").unionByName(locations(spark, "New", added="2025-03-04T12:00")).unionByName(locations(spark, "Off", active=False))
    rows = [
        landing(1, "A", "2025-03-01", body("2025-03-01", 1.0)),
        landing(2, "A", "2025-03-02", '{"hourly": '),  # made-up broken text
        landing(3, "A", "2025-03-03", body("2025-03-09", 1.0)),  # hours of another day only
        landing(4, "A", "2025-03-04", body("2025-03-04", 1.0)),
        landing(5, "New", "2025-03-06", body("2025-03-06", 1.0)),
    ]
    plan = recovery.recovery_request_plan(known, landings_frame(spark, rows)).collect()
    found = {(r["city"], r["start_date"].day, r["end_date"].day, r["days"]) for r in plan}
    assert found == {("A", 2, 3, 2), ("A", 5, 6, 2), ("Never", 1, 6, 6), ("New", 4, 5, 2)}
    assert recovery.recovery_request_plan(known, landings_frame(spark, [])).count() == 0


def test_rain_events_cross_midnight_and_months(spark):
    draw = random.Random(4)
    start = dt.datetime(2025, 1, 28)
    rows = []
    for city in ("A", "B"):
        for h in range(400):
            rain = draw.choice([None, 0.0, 0.0, 0.0, float("nan"), 0.1, 0.3, 0.3])
            if draw.random() < 0.4:
                rows.append((city, start + dt.timedelta(hours=h), None, rain, None, (start + dt.timedelta(hours=h)).date()))
    for gap in (1, 6):
        expected = []
        for city in ("A", "B"):
            event = []
            for _, at, _, rain, _, _ in [r for r in rows if r[0] == city and (r[3] or 0) > 0] + [(city, dt.datetime(2030, 1, 1), 0, 0, 0, 0)]:
                if event and at - event[-1][0] > dt.timedelta(hours=gap):
                    peak = max(r for _, r in event)
                    expected.append((city, event[0][0], event[-1][0], len(event), pytest.approx(sum(r for _, r in event)), peak, min(t for t, r in event if r == peak)))
                    event = []
                event.append((at, rain))
        found = weather_reports.rain_events(spark.createDataFrame(rows, SILVER_SCHEMA).repartition(4), gap)
        assert sorted(map(tuple, found.collect())) == sorted(expected, key=lambda e: e[:2])


def gold(spark, *rows):
    return spark.createDataFrame([(c, t, m, r, w, dt.date.fromisoformat(d)) for c, t, m, r, w, d in rows], GOLD_SCHEMA)


def test_key_figures_of_a_day(spark):
    rows = gold(
        spark, ("B", 1.0, 9.0, 0.0, 2.0, "2025-03-01"), ("A", 1.0 + 1e-12, 9.0 - 1e-12, 1.0, None, "2025-03-01"),
        ("A", None, None, None, None, "2025-03-02"), ("A", 5.0, 6.0, float("nan"), 1.0, "2025-03-03"), ("A", 4.0, 6.0, 2.0, 1.0, "2025-03-04"),
    )
    found = {r["date"].day: r for r in weather_reports.daily_kpis(rows).collect()}
    assert (found[1]["hottest_city"], found[1]["coldest_city"], found[1]["rainy_cities"], found[1]["cities"], found[1]["avg_windspeed"]) == ("A", "A", 1, 2, 2.0)
    assert (found[2]["hottest_city"], found[2]["highest_temperature"], found[2]["temperature_change"]) == (None, None, None)
    assert found[3]["temperature_change"] is None and found[3]["rainy_cities"] == 0 and found[4]["temperature_change"] == -1.0


def test_true_ties_do_not_depend_on_row_order(spark):
    values = [0.1, 0.2, 0.3, 1e-3, 7.7]
    first = [(str(i), v, v, v, v, "2025-03-01") for i, v in enumerate(values)]
    second = [(str(i), v, v, v, v, "2025-03-02") for i, v in enumerate(reversed(values))]
    assert gold_queries.warmest_day(gold(spark, *second, *first).coalesce(1)).first()["date"].day == 1
    wet = [("B", 0, 0, v, 0, f"2025-03-0{i + 1}") for i, v in enumerate(values)] + [("A", 0, 0, v, 0, f"2025-03-0{i + 1}") for i, v in enumerate(reversed(values))]
    wet = [(c, 0.0, 0.0, v, 0.0, d) for c, _, _, v, _, d in wet]
    assert [r["city"] for r in gold_analytics.top_rainiest_cities(gold(spark, *wet).coalesce(1)).collect()] == ["A", "B"]


def test_a_bare_nan_fails_the_fetch(spark):
    plan = spark.createDataFrame([("A", '{"x": NaN}'), ("B", '{"x": "NaN"}'), ("C", '{"x": 1}')], "city STRING, archived_body STRING")
    errors = {r["city"]: r["error"] for r in fetch.fetch_responses(plan, fetch.replay_transport, on_error="keep").collect()}
    assert errors["A"] and errors["B"] is None and errors["C"] is None


def test_http_transport_sends_the_request(monkeypatch):
    asked = []

    class Answer(io.BytesIO):
        status = 200

    def urlopen(request, timeout):
        asked.append((request if isinstance(request, str) else request.full_url, timeout))
        if len(asked) == 2:
            raise urllib.error.HTTPError("u", 503, "busy", None, io.BytesIO(b"later"))
        return Answer('{"é": 1}'.encode())

    monkeypatch.setattr(fetch.urllib.request, "urlopen", urlopen)
    day = dt.date(2025, 3, 1)
    request = {"city": "A", "latitude": 1.5, "longitude": -2.0, "start_date": day, "end_date": day, "hourly": ["temperature_2m", "precipitation"]}
    send = fetch.http("https://archive.example/v1")
    assert send(request) == (200, '{"é": 1}') and send(request) == (503, "later")
    url, timeout = asked[0]
    assert timeout == 30 and url.startswith("https://archive.example/v1?")
    for part in ("latitude=1.5", "longitude=-2.0", "start_date=2025-03-01", "end_date=2025-03-01", "temperature_2m"):
        assert part in url
