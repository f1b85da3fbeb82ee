"""Approximate and spatial operators checked against brute force on small made-up inputs."""

from __future__ import annotations

import json
import math
import os
import random

from pyspark.sql import functions as F

from stratolake.operators.components import connected_components
from stratolake.operators.proximity import neighbour_pairs
from stratolake.plans import bronze_reports as br
from stratolake.plans import fetch_reports as fr
from stratolake.plans import gold_analytics as ga
from stratolake.settings import ensure_checkpoint_dir
from stratolake.sources import tables


def _haversine(a, b):
    (la1, lo1), (la2, lo2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_neighbour_pairs_equal_all_pairs(spark):
    rnd = random.Random(3)
    points = [(f"c{i:03d}", rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)) for i in range(150)]
    # Clusters near a pole, across the antimeridian and on the equator.
    points += [("p1", 89.9, 10.0), ("p2", 89.9, -170.0), ("a1", 0.1, 179.9), ("a2", 0.1, -179.9)]
    points += [(f"e{i}", 0.0, i * 0.3) for i in range(10)]
    frame = spark.createDataFrame(points, "city string, lat double, lon double")
    got = {(r.city_a, r.city_b) for r in neighbour_pairs(frame, 50.0).collect()}
    want = {
        (min(a[0], b[0]), max(a[0], b[0]))
        for i, a in enumerate(points)
        for b in points[i + 1:]
        if _haversine(a[1:], b[1:]) <= 50.0
    }
    assert got == want and ("p1", "p2") in got and ("a1", "a2") in got


def test_connected_components_label_by_smallest(spark):
    ensure_checkpoint_dir(spark)
    vertices = spark.createDataFrame([(v,) for v in "abcdefg"], "id string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "a"), ("f", "e")], "src string, dst string")
    labels = {r.id: r.component for r in connected_components(vertices, edges).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g"}


def test_temperature_quantiles_within_rank_tolerance(spark):
    rnd = random.Random(5)
    rows = [("X", float(rnd.randint(-300, 400)) / 10) for _ in range(5000)] + [("Y", 1.0), ("Y", float("nan"))]
    silver = spark.createDataFrame(rows, "city string, temperature_2m double")
    got = {r.city: r for r in ga.approx_temperature_quantiles(silver).collect()}
    values = sorted(v for c, v in rows if c == "X")
    n = len(values)
    for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
        v = getattr(got["X"], name)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
    assert got["Y"].readings == 1 and got["Y"].p50 == 1.0
    assert got["X"].min_temp == values[0] and got["X"].max_temp == values[-1]


def test_latency_percentiles_are_actual_values_near_their_rank(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    requests = tables.fetch_requests(spark, folder)
    got = fr.request_latency_percentiles(requests).collect()
    ok = requests.where((F.col("http_status") == 200) & F.col("elapsed_ms").isNotNull())
    by_day = {}
    for r in ok.select("start_date", "elapsed_ms").collect():
        by_day.setdefault(r.start_date, []).append(r.elapsed_ms)
    for row in got:
        values = sorted(by_day[row.start_date])
        n = len(values)
        assert row.requests == n and row.max_ms == values[-1]
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_distinct_cities_estimate_within_five_percent(spark, data_dir):
    landings = tables.bronze_weather(spark, os.path.join(data_dir, "sf0.1"))
    got = br.approx_distinct_cities_per_month(landings).collect()
    exact = {
        r.month: r.n
        for r in landings.groupBy(F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)).alias("month"))
        .agg(F.countDistinct("city").alias("n"))
        .collect()
    }
    for row in got:
        assert abs(row.approx_cities - exact[row.month]) <= 0.05 * exact[row.month]


def test_json_round_trip_keeps_the_value(spark, data_dir):
    landings = tables.bronze_weather(spark, os.path.join(data_dir, "odd"))
    bodies = {r.doc_id: r.body for r in landings.select("doc_id", "body").collect()}
    for row in br.json_round_trip(landings).collect():
        try:
            original = json.loads(bodies[row.doc_id])
        except ValueError:
            assert not row.valid and row.compact is None
            continue
        assert row.valid and "\n" not in row.compact
        assert json.loads(row.compact) == original
