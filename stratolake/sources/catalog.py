"""Registering lake folders as catalog tables."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

GOLD_DDL = (
    "city STRING, avg_temperature DOUBLE, max_temperature DOUBLE, total_precipitation DOUBLE, "
    "avg_windspeed DOUBLE, date DATE"
)


# Marks tables that this module registered, which it may point elsewhere later.
OWNED = "stratolake.registered"


def _registered_at(spark: SparkSession, table: str, kind: str) -> str:
    """The folder of a table that this module registered; raises for any other table."""
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if properties.get(OWNED) != kind or about.get("Type") != "EXTERNAL":
        raise ValueError(f"table {table} exists and was not registered as a {kind} table; drop or rename it, or choose another name")
    return about["Location"]


def _bare(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def _same_path(a: str, b: str) -> bool:
    return _bare(a) == _bare(b)


def register_gold(spark: SparkSession, gold_path: str, table: str = "gold") -> str:
    """Create or refresh the external table over the gold folder; see ``register_dataset``."""
    return register_dataset(spark, gold_path, table, GOLD_DDL, "date", "gold")


def register_dataset(spark: SparkSession, path: str, table: str, ddl: str, partition: str, kind: str) -> str:
    """Create or refresh an external table over a partitioned folder and discover all partitions.

    Running it again after new partitions were written makes them visible;
    running it twice changes nothing.  An earlier table of the same name and
    kind is pointed at this folder; its files stay.  Any other table of that
    name is left alone and raises ``ValueError``.
    """
    if spark.catalog.tableExists(table) and not _same_path(_registered_at(spark, table, kind), path):
        spark.sql(f"DROP TABLE {table}")
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({partition}) LOCATION '{path}' "
            f"TBLPROPERTIES ('{OWNED}' = '{kind}')"
        )
    try:
        spark.catalog.recoverPartitions(table)
    except Py4JJavaError as error:
        # Nothing written yet: the table stays registered and empty.
        if "FileNotFoundException" not in error.java_exception.getClass().getName():
            raise
    spark.catalog.refreshTable(table)
    return table
