"""Results do not depend on the session time zone or on how the input is partitioned."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from stratolake.operators.rollup import exact_avg, exact_sum
from stratolake.plans import bronze_reports as br
from stratolake.plans.lake_build import gold_from_landings
from stratolake.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_gold_is_the_same_however_rows_are_partitioned(spark, data_dir):
    landings = tables.bronze_weather(spark, os.path.join(data_dir, "odd"))
    baseline = _rows(gold_from_landings(landings))
    shuffled = _rows(gold_from_landings(landings.repartition(7, "doc_id")))
    assert baseline == shuffled


def test_time_zone_of_the_session_does_not_matter(spark, data_dir):
    landings = tables.bronze_weather(spark, os.path.join(data_dir, "odd"))
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        gold_utc = _rows(gold_from_landings(landings))
        late_utc = _rows(br.late_arrival_report(landings))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert _rows(gold_from_landings(landings)) == gold_utc
        assert _rows(br.late_arrival_report(landings)) == late_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_sums_do_not_depend_on_row_order(spark):
    values = [3e9 + 0.1, 0.1, 0.7, 1.2345678901234567e-7, -2e12, 5e15, 0.2]
    rows = [(i, v) for i, order in enumerate((values, values[::-1], sorted(values))) for v in order]
    found = spark.createDataFrame(rows, "g INT, v DOUBLE").coalesce(1).groupBy("g").agg(exact_sum(F.col("v")).alias("s"), exact_avg(F.col("v")).alias("a"))
    assert {(r.s, r.a) for r in found.collect()} == {(math.fsum(values), math.fsum(values) / len(values))}
