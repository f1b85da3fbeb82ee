"""Laws of the day jobs: replace one day only, keep old data on failure, register new days."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import landing, landings_frame

from stratolake.operators.quality import QualityGateError
from stratolake.plans import jobs
from stratolake.plans.lake_build import kept_documents
from stratolake.sources.lake import Lake, land_bronze, read_gold, read_silver


def body(day: str, temps, winds=None) -> str:
    winds = winds or [5.0] * len(temps)
    times = ", ".join(f'"{day}T{h:02d}:00"' for h in range(len(temps)))
    return (
        f'{{"hourly": {{"time": [{times}], "temperature_2m": {list(temps)}, '
        f'"precipitation": {[0.0] * len(temps)}, "windspeed_10m": {list(winds)}}}}}'
    )


@pytest.fixture()
def lake(scratch_dir):
    return Lake(os.path.join(scratch_dir, "lake"))


def test_writing_a_day_keeps_other_days(spark, lake):
    a = landing(1, "Alpha", "2025-03-01", body("2025-03-01", [1.0, 3.0]))
    b1 = landing(2, "Alpha", "2025-03-02", body("2025-03-02", [10.0]))
    b2 = landing(3, "Alpha", "2025-03-02", body("2025-03-02", [20.0]), ingested_at=dt.datetime(2025, 3, 9))
    frame = landings_frame(spark, [a, b1])
    for day in ("2025-03-01", "2025-03-02"):
        jobs.bronze_land_day(frame, lake, day).count()
        jobs.silver_job(spark, lake, day)
        jobs.gold_job(spark, lake, day)
    jobs.bronze_land_day(landings_frame(spark, [a, b1, b2]), lake, "2025-03-02").count()
    jobs.replay_day(spark, lake, "2025-03-02")
    jobs.replay_day(spark, lake, "2025-03-02")
    gold = {r["date"].isoformat(): r["avg_temperature"] for r in read_gold(spark, lake).collect()}
    assert gold == {"2025-03-01": 2.0, "2025-03-02": 20.0}
    assert read_silver(spark, lake).count() == 3


def test_failed_gate_keeps_the_old_partition(spark, lake):
    good = landing(1, "Alpha", "2025-03-01", body("2025-03-01", [1.0]))
    jobs.bronze_land_day(landings_frame(spark, [good]), lake, "2025-03-01").count()
    jobs.silver_job(spark, lake, "2025-03-01")
    bad = landing(2, "Alpha", "2025-03-01", body("2025-03-01", [-999.0]), ingested_at=dt.datetime(2025, 3, 5))
    jobs.bronze_land_day(landings_frame(spark, [good, bad]), lake, "2025-03-01").count()
    with pytest.raises(QualityGateError):
        jobs.silver_job(spark, lake, "2025-03-01")
    assert [r["temperature_2m"] for r in read_silver(spark, lake).collect()] == [1.0]


def test_missing_or_empty_day_is_skipped(spark, lake):
    assert jobs.silver_job(spark, lake, "2025-04-01").status == "skipped"
    junk_only = landing(1, "Alpha", "2025-04-02", '{"hourly": {"time": ["junk", ""]}}')
    jobs.bronze_land_day(landings_frame(spark, [junk_only]), lake, "2025-04-02").count()
    assert jobs.silver_job(spark, lake, "2025-04-02").status == "skipped"
    assert jobs.gold_job(spark, lake, "2025-04-02").status == "skipped"


def test_truncated_body_fails_and_writes_nothing(spark, lake):
    # Made-up truncated response, as an interrupted upload would leave it.
    broken = landing(1, "Alpha", "2025-04-03", '{"hourly": {"time": ["2025-04-03T00:00"')
    jobs.bronze_land_day(landings_frame(spark, [broken]), lake, "2025-04-03").count()
    with pytest.raises(QualityGateError):
        jobs.silver_job(spark, lake, "2025-04-03")
    assert read_silver(spark, lake) is None


def test_catalog_sees_days_written_later(spark, lake):
    a = landing(1, "Alpha", "2025-05-01", body("2025-05-01", [1.0]))
    b = landing(2, "Alpha", "2025-05-02", body("2025-05-02", [2.0]))
    frame = landings_frame(spark, [a, b])
    jobs.refresh_day(spark, frame, lake, "2025-05-01", table="gold_catalog_test")
    assert spark.table("gold_catalog_test").count() == 1
    rows = jobs.refresh_day(spark, frame, lake, "2025-05-02", table="gold_catalog_test").collect()
    assert [r["avg_temperature"] for r in rows] == [2.0]
    jobs.register(spark, lake, "gold_catalog_test")
    assert spark.table("gold_catalog_test").count() == 2


def test_backfill_lists_failed_days_and_resumes(spark, lake):
    rows = [
        landing(1, "Alpha", "2025-01-10", body("2025-01-10", [1.0, 2.0])),
        landing(2, "Alpha", "2025-02-10", body("2025-02-10", [90.0])),
        landing(3, "Beta", "2025-03-10", body("2025-03-10", [4.0])),
    ]
    docs = kept_documents(landings_frame(spark, rows))
    first = jobs.backfill(spark, docs, lake)
    assert first.failed == {"2025-02-10": ["temperature_range"]}
    again = jobs.backfill(spark, docs, lake)
    assert again.written == first.written == ["2025-01-10", "2025-03-10"]
    assert sorted(r["avg_temperature"] for r in read_gold(spark, lake).collect()) == [1.5, 4.0]


def test_landing_writes_one_file_per_city_day_and_nothing_beside_it(spark, lake):
    rows = [landing(i, city, day, f"{city} {day}") for i, (city, day) in enumerate([("A", "2025-06-01"), ("A", "2025-06-02"), ("B", "2025-06-01")])]
    land_bronze(landings_frame(spark, rows), lake)
    land_bronze(landings_frame(spark, [landing(9, "A", "2025-06-02", "again")]), lake)
    files = {os.path.relpath(d, lake.bronze): names for d, _, names in os.walk(lake.bronze) if "day=" in d}
    assert {folder: len(names) for folder, names in files.items()} == {
        f"city={city}/year=2025/month=06/day={day}": 1 for city, day in (("A", "01"), ("A", "02"), ("B", "01"))
    }
    assert {r.value for r in spark.read.text(lake.bronze).collect()} == {"A 2025-06-01", "again", "B 2025-06-01"}


def test_duplicate_gate_counts_keys_before_dedup(spark, lake):
    # One made-up document repeating the same hour three times.
    doc = '{"hourly": {"time": ["2025-08-01T05:00", "2025-08-01T05:00", "2025-08-01T05:00"], "temperature_2m": [1, 2, 3]}}'
    jobs.bronze_land_day(landings_frame(spark, [landing(1, "Alpha", "2025-08-01", doc)]), lake, "2025-08-01").count()
    outcome = jobs.silver_job(spark, lake, "2025-08-01")
    assert outcome.report["duplicate_keys"] == 1 and outcome.report["surplus_rows"] == 2
    assert [r["temperature_2m"] for r in read_silver(spark, lake).collect()] == [1.0]
    with pytest.raises(QualityGateError):
        jobs.silver_job(spark, lake, "2025-08-01", fail_on_duplicates=True)


def test_process_day_is_yesterday_in_utc():
    from stratolake.functions.timeparse import yesterday_utc

    assert yesterday_utc(dt.datetime(2024, 3, 1, 0, 30, tzinfo=dt.timezone.utc)) == dt.date(2024, 2, 29)
    assert yesterday_utc(dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone(dt.timedelta(hours=9)))) == dt.date(2023, 12, 30)


def test_merged_history_rerun_changes_nothing(spark, lake):
    from stratolake.plans import history

    silver = spark.createDataFrame(
        [("Alpha", dt.datetime(2025, 1, 1, 0), 1.0, 0.0, 2.0, dt.date(2025, 1, 1))],
        "city string, timestamp timestamp_ntz, temperature_2m double, precipitation double, windspeed_10m double, date date",
    )
    legacy = spark.createDataFrame(
        [
            ("Alpha", dt.datetime(2025, 1, 1, 1), 9.0, 0.0, 2.0, "archive_v1", dt.datetime(2025, 2, 1)),
            ("Alpha", dt.datetime(2024, 12, 31, 5), 3.0, 0.0, 2.0, "archive_v1", dt.datetime(2025, 2, 1)),
            ("Alpha", dt.datetime(2024, 12, 31, 5), 4.0, 0.0, 2.0, "manual_fix", dt.datetime(2025, 2, 3)),
        ],
        "city string, timestamp timestamp_ntz, temperature_2m double, precipitation double, windspeed_10m double, "
        "source string, loaded_at timestamp",
    )
    merged = history.merge_legacy_archive(silver, legacy)
    history.write_merged_history(merged, lake)
    first = sorted(tuple(r) for r in spark.read.parquet(lake.silver).collect())
    history.write_merged_history(merged, lake)
    assert sorted(tuple(r) for r in spark.read.parquet(lake.silver).collect()) == first
    by_day = {(r.date.isoformat(), r.origin, r.temperature_2m) for r in spark.read.parquet(lake.silver).collect()}
    assert by_day == {("2025-01-01", "bronze", 1.0), ("2024-12-31", "legacy", 4.0)}


def test_ingest_day_fetches_once_and_lands_bronze(spark, lake):
    from stratolake.sources.fetch import FetchError

    locations = spark.createDataFrame(
        [("Alpha", "X", 1.0, 2.0, True), ("Beta", None, 3.0, 4.0, True), ("Gamma", "X", 5.0, 6.0, False)],
        "city string, country string, lat double, lon double, active boolean",
    )
    # Made-up archive answers keyed by city, served by an in-process transport.
    answers = {"Alpha": body("2025-09-01", [10.0]), "Beta": body("2025-09-01", [20.0])}

    def transport(request):
        return 200, answers[request["city"]]

    done = jobs.ingest_day(spark, locations, lake, "2025-09-01", transport)
    assert sorted((r.city, r.status) for r in done.collect()) == [("Alpha", 200), ("Beta", 200)]
    jobs.silver_job(spark, lake, "2025-09-01")
    assert sorted(r.temperature_2m for r in read_silver(spark, lake).collect()) == [10.0, 20.0]

    def failing(request):
        return 503, "Service Unavailable"

    with pytest.raises(Exception) as raised:
        jobs.ingest_day(spark, locations, lake, "2025-09-02", failing).collect()
    assert "HTTP 503" in str(raised.value) or isinstance(raised.value, FetchError)


def test_registering_before_any_gold_day_gives_an_empty_table(spark, lake):
    jobs.register(spark, lake, "gold_empty_test")
    assert spark.table("gold_empty_test").count() == 0


def test_refresh_of_a_day_without_landings_returns_no_rows(spark, lake):
    frame = landings_frame(spark, [landing(1, "Alpha", "2025-05-01", body("2025-05-01", [1.0]))])
    rows = jobs.refresh_day(spark, frame, lake, "2025-05-09", table="gold_quiet_day_test").collect()
    assert rows == []
