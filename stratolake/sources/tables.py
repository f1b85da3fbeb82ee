"""The raw input tables, one Parquet dataset each, in a folder given by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("locations", "bronze_weather", "fetch_requests", "legacy_hourly", "legacy_measures", "dag_runs")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table; columns and filters are pruned and pushed by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def bronze_weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bronze_weather")


def locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "locations")


def fetch_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_requests")


def legacy_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_hourly")


def legacy_measures(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "legacy_measures")


def dag_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dag_runs")
