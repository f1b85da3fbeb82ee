"""The gold versions equal a replay that rebuilds the day at every instant with a landing."""

from __future__ import annotations

import math
import os

import duckdb

from stratolake import runs
from stratolake.plans.lake_build import lake_build_sql


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    return math.isnan(a) and math.isnan(b) or a == b or abs(a - b) <= 1e-9


def _replayed(folder: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE TABLE bronze_weather AS SELECT * FROM '{folder}/bronze_weather.parquet'")
    instants = con.execute("SELECT DISTINCT year, month, day, epoch_us(ingested_at) AS at FROM bronze_weather ORDER BY ALL").fetchall()
    current, versions = {}, []
    for year, month, day, at in instants:
        known = f"(SELECT * FROM bronze_weather WHERE year = '{year}' AND month = '{month}' AND day = '{day}' AND epoch_us(ingested_at) <= {at})"
        found = con.execute(
            lake_build_sql(landings=known) + "SELECT city, avg_temperature, max_temperature, total_precipitation, avg_windspeed FROM gold"
        ).fetchall()
        if not found:
            continue
        date, new = f"{year}-{month}-{day}", {row[0]: row[1:] for row in found}
        shown = current.setdefault(date, {})
        for city in [c for c in shown if c not in new or not all(map(_close, shown[c][1], new[c]))]:
            since, values = shown.pop(city)
            versions.append((city, date, since, at, values))
        for city, values in new.items():
            shown[city] = (shown[city][0] if city in shown else at, values)
    versions += [(city, date, since, None, values) for date, cities in current.items() for city, (since, values) in cities.items()]
    return sorted(versions, key=lambda v: v[:3])


def test_versions_equal_a_replay_of_every_refresh(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    found = runs.gold_version_history(spark, folder).selectExpr(
        "city", "string(date)", "unix_micros(valid_from)", "unix_micros(valid_to)",
        "avg_temperature", "max_temperature", "total_precipitation", "avg_windspeed",
    )
    got = sorted(((*r[:4], r[4:]) for r in map(tuple, found.collect())), key=lambda v: v[:3])
    expected = _replayed(folder)
    assert [v[:4] for v in got] == [v[:4] for v in expected]
    assert any(v[3] is not None for v in expected)
    for mine, replayed in zip(got, expected):
        assert all(map(_close, mine[4], replayed[4])), (mine, replayed)
