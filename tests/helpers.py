"""Builders of small landing tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LANDING_DDL = (
    "doc_id BIGINT, path STRING, city STRING, year STRING, month STRING, day STRING, "
    "body STRING, ingested_at TIMESTAMP, request_id BIGINT"
)


def landing(doc_id, city, day: str, body: str, ingested_at=None, request_id=None):
    y, m, d = day.split("-")
    if ingested_at is None:
        ingested_at = dt.datetime.fromisoformat(day) + dt.timedelta(days=1, hours=2)
    path = f"bronze/weather/city={city}/year={y}/month={m}/day={d}/weather.json"
    return (doc_id, path, city, y, m, d, body, ingested_at, request_id)


def landings_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, LANDING_DDL)


def sorted_rows(df: DataFrame, *keys):
    rows = [r.asDict() for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((r[k] is None, r[k]) for k in keys))
