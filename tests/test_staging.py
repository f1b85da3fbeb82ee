"""Landings are parsed once where several steps read the silver they give."""

from __future__ import annotations

import json

from helpers import landing, landings_frame
from stratolake import runs
from test_plans import plan_text


def _tables(spark, folder: str) -> str:
    """One made-up day of one city, and an empty archive."""
    hours = {"time": ["2025-06-15T00:00", "2025-06-15T01:00"], "temperature_2m": [10.0, 12.0], "precipitation": [0.0, 1.0], "windspeed_10m": [3.0, 4.0]}
    landings_frame(spark, [landing(1, "Alpha", "2025-06-15", json.dumps({"hourly": hours}))]).write.parquet(f"{folder}/bronze_weather.parquet")
    archive = "city STRING, timestamp TIMESTAMP_NTZ, temperature_2m DOUBLE, precipitation DOUBLE, windspeed_10m DOUBLE, source STRING, loaded_at TIMESTAMP"
    spark.createDataFrame([], archive).write.parquet(f"{folder}/legacy_hourly.parquet")
    spark.createDataFrame([("Alpha", 1.0, 2.0, 3.0)], "city STRING, lat DOUBLE, lon DOUBLE, elevation_m DOUBLE").write.parquet(f"{folder}/locations.parquet")
    return folder


def test_merged_history_does_not_parse_landings_again(spark, scratch_dir):
    compared = runs.year_over_year_months(spark, _tables(spark, scratch_dir))
    assert "bronze_weather" not in plan_text(compared)


def test_rain_model_does_not_parse_landings_again(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(runs.models, "rain_tomorrow_classifier", lambda gold, silver, locations: (gold, silver))
    gold, silver = runs.rain_tomorrow_classifier(spark, _tables(spark, scratch_dir))
    assert gold.count() == 1 and silver.count() == 2
    assert "bronze_weather" not in plan_text(gold) + plan_text(silver)
