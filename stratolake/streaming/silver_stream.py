"""Silver and gold kept current from a stream of landings.

Each micro-batch (``foreachBatch``):

1. keeps the latest landing per city-day of the batch (greatest
   ``ingested_at``, then ``doc_id``) and parses it;
2. appends its typed hours and gate counts to the *readings log*, in a partition
   of the batch, so a replayed batch replaces itself.  Bodies are parsed and
   hours converted once: a late landing adds its own row and rewrites nobody else's;
3. rebuilds silver and gold for the touched days only, from each city's latest
   landing in the log, by the silver and gold job rules, and records
   each touched day's gate status.

Silver and gold are read through the day status: a day whose current
landings fail a gate shows no rows, even if an earlier version of it passed.
Progress (which log files were consumed) is in the stream's checkpoint, and
every write replaces whole partitions, so a restart resumes without losing
or double-applying landings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stratolake.operators.landings import latest_landings
from stratolake.operators.quality import failing_rules
from stratolake.operators.readings import out_of_bounds, parse_documents
from stratolake.operators.rollup import EXACT_LIMIT, daily_rollup
from stratolake.functions.jsondoc import to_doubles
from stratolake.functions.timeparse import folder_day
from stratolake.schemas import GOLD_SCHEMA, MEASURES, SILVER_COLUMNS, SILVER_SCHEMA, TEMPERATURE_BOUNDS, WINDSPEED_BOUNDS
from stratolake.sources import lake as lk
from stratolake.streaming.landing_log import LANDING_SCHEMA, read_log_stream

LANDING_KEYS = ("doc_id", "city", "folder_day", "ingested_at")

HOURS_TYPE = T.ArrayType(T.StructType([f for f in SILVER_SCHEMA.fields if f.name in ("timestamp", *MEASURES)]))
GATE_COUNTS = ("invalid_documents", "rows", "temperature_violations", "windspeed_violations", "outside_day")

FIGURES_TYPE = T.StructType([f for f in GOLD_SCHEMA.fields if f.name not in ("city", "date")])

# One row per landing, not one per hour: its typed hours, how many of them break each gate,
# and its gold figures where ``usual_figures`` gives them.
READINGS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("hours", HOURS_TYPE),
        *[T.StructField(name, T.LongType()) for name in GATE_COUNTS],
        T.StructField("figures", FIGURES_TYPE),
        T.StructField("folder_day", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("passes", T.BooleanType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("rows", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


@dataclass(frozen=True)
class StreamLake:
    """Folders of the streaming silver job."""

    root: str

    @property
    def readings(self) -> str:
        return f"{self.root}/readings"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def status(self) -> str:
        return f"{self.root}/day_status"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def usual_figures(hours: Column) -> Column:
    """The figures of ``daily_rollup`` over one landing's hours, or NULL if a measure is unusual.

    Usual measures have up to four decimal places, so they are added up as whole
    numbers: as exact as the decimals of ``daily_rollup``, without a row per hour.
    """
    def scaled(value):
        return F.rint(value * 10_000)

    def usual(value):
        return value.isNull() | ((F.abs(value) < EXACT_LIMIT) & (scaled(value) / 10_000 == value))

    def total(values):
        added = F.aggregate(values, F.lit(0).cast("long"), lambda sum_, v: sum_ + scaled(v).cast("long"))
        return (added.cast("decimal(19,0)") * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(19,4)")

    def mean(values):  # with 22 decimal places, like the mean of ``exact_avg``
        return F.when(F.size(values) > 0, (total(values) / F.size(values).cast("decimal(17,0)")).cast("double"))

    temperature, rain, wind = (F.filter(hours.getField(m), lambda v: v.isNotNull()) for m in MEASURES)
    figures = F.struct(
        mean(temperature).alias("avg_temperature"),
        F.array_max(temperature).alias("max_temperature"),
        F.when(F.size(rain) > 0, total(rain).cast("double")).alias("total_precipitation"),
        mean(wind).alias("avg_windspeed"),
    )
    return F.when(reduce(Column.__and__, [F.forall(hours.getField(m), usual) for m in MEASURES]), figures)


def landing_hours(docs: DataFrame) -> DataFrame:
    """One row per document: its typed hours (the first of repeated ones), gate counts and figures."""
    parsed = parse_documents(docs, keep=LANDING_KEYS)

    def first_at_hour(reading, pos):
        return F.array_position("_ts", reading["timestamp"]) == pos + 1

    def count(condition):
        return F.size(F.filter("hours", condition)).cast("long")

    values = [F.coalesce(to_doubles(F.col("_h").getField(m)), F.array().cast("array<double>")) for m in MEASURES]
    zipped = F.arrays_zip("_ts", *values).cast(HOURS_TYPE)
    hours = F.coalesce(F.filter(zipped, first_at_hour), F.array().cast(HOURS_TYPE))
    return parsed.select(*LANDING_KEYS, "valid_json", hours.alias("hours")).select(
        *LANDING_KEYS,
        "hours",
        (~F.col("valid_json")).cast("long").alias("invalid_documents"),
        F.size("hours").cast("long").alias("rows"),
        count(lambda r: out_of_bounds(r["temperature_2m"], TEMPERATURE_BOUNDS)).alias("temperature_violations"),
        count(lambda r: out_of_bounds(r["windspeed_10m"], WINDSPEED_BOUNDS)).alias("windspeed_violations"),
        count(lambda r: F.to_date(r["timestamp"]) != F.col("folder_day")).alias("outside_day"),
        usual_figures(F.col("hours")).alias("figures"),
    )


def current_landings(spark: SparkSession, lake: StreamLake, days: list | None = None) -> DataFrame:
    """Every city-day's latest landing in the log, of some days or all."""
    landings = lk.read_dataset(spark, lake.readings, READINGS_SCHEMA)
    if landings is None:
        landings = spark.createDataFrame([], READINGS_SCHEMA)
    if days is not None:
        landings = landings.where(F.col("folder_day").isin(days))
    return latest_landings(landings, ("city", "folder_day"))


def silver_rows(landings: DataFrame) -> DataFrame:
    """The hourly rows of landings whose days pass every gate, so that each hour lies in its folder's day."""
    return landings.select("city", F.col("folder_day").alias("date"), F.inline("hours")).select(*SILVER_COLUMNS)


def gold_rows(landings: DataFrame) -> DataFrame:
    """``daily_rollup`` of the landings' silver rows, taken from their stored figures where they have them."""
    stored = landings.where(F.col("figures").isNotNull() & (F.col("rows") > 0))
    stored = stored.select("city", "figures.*", F.col("folder_day").alias("date"))
    return stored.unionByName(daily_rollup(silver_rows(landings.where(F.col("figures").isNull()))))


def apply_landings(batch: DataFrame, batch_id: int, lake: StreamLake) -> None:
    """Fold one micro-batch of landings into the readings log, silver, gold and day status."""
    spark = batch.sparkSession
    incoming = latest_landings(batch.select("doc_id", "city", "year", "month", "day", "body", "ingested_at"))
    incoming = incoming.select("doc_id", "city", "body", "ingested_at", folder_day().alias("folder_day"))
    days = sorted(r["folder_day"] for r in batch.select(folder_day().alias("folder_day")).distinct().collect())
    if not days:
        return
    # A landing without any usable hour has its row too, so that it replaces earlier ones.
    arrived = landing_hours(incoming).withColumn("batch_id", F.lit(batch_id).cast("long"))
    lk.write_partitions(arrived, lake.readings, ["folder_day", "batch_id"])

    current = current_landings(spark, lake, days).persist()
    try:
        counts = current.groupBy("folder_day").agg(*[F.sum(name).alias(name) for name in GATE_COUNTS])
        report = [r.asDict() for r in failing_rules(counts).collect()]
        passing = [r["folder_day"] for r in report if not r["reasons"] and r["rows"] > 0]
        if passing:
            kept = current.where(F.col("folder_day").isin(passing))
            lk.write_partitions(silver_rows(kept), lake.silver, "date")
            lk.write_partitions(gold_rows(kept), lake.gold, "date")
    finally:
        current.unpersist()
    status = [
        (not r["reasons"] and r["rows"] > 0, list(r["reasons"]), int(r["rows"]), int(batch_id), r["folder_day"])
        for r in report
    ]
    seen = {r["folder_day"] for r in report}
    status += [(False, [], 0, int(batch_id), d) for d in days if d not in seen]
    lk.write_partitions(spark.createDataFrame(status, STATUS_SCHEMA), lake.status, "date")


def start_silver_stream(spark: SparkSession, log_path: str, lake: StreamLake, files_per_trigger: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the streaming silver job over a landing log folder."""
    landings = read_log_stream(spark, log_path, LANDING_SCHEMA, files_per_trigger)
    writer = (
        landings.writeStream.foreachBatch(lambda df, bid: apply_landings(df, bid, lake))
        .option("checkpointLocation", lake.checkpoint)
        .queryName(f"silver-stream-{abs(hash(lake.root)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def day_status(spark: SparkSession, lake: StreamLake) -> DataFrame | None:
    return lk.read_dataset(spark, lake.status, STATUS_SCHEMA)


def failed_days(spark: SparkSession, lake: StreamLake) -> DataFrame:
    """Days whose current landings fail a gate, with the failing rules."""
    status = day_status(spark, lake)
    if status is None:
        return spark.createDataFrame([], "date date, reasons array<string>")
    return status.where(F.size("reasons") > 0).select("date", "reasons")


def _visible(spark: SparkSession, rows: DataFrame | None, lake: StreamLake, schema) -> DataFrame:
    status = day_status(spark, lake)
    if rows is None or status is None:
        return spark.createDataFrame([], schema)
    return rows.join(status.where("passes").select("date"), "date", "left_semi").select(*schema.fieldNames())


def stream_silver(spark: SparkSession, lake: StreamLake) -> DataFrame:
    """The current silver: rows of days whose current landings pass every gate."""
    return _visible(spark, lk.read_dataset(spark, lake.silver, SILVER_SCHEMA), lake, SILVER_SCHEMA)


def stream_gold(spark: SparkSession, lake: StreamLake) -> DataFrame:
    """The current gold, revised whenever a day's landings changed."""
    return _visible(spark, lk.read_dataset(spark, lake.gold, GOLD_SCHEMA), lake, GOLD_SCHEMA)


def latest_conditions(spark: SparkSession, lake: StreamLake) -> DataFrame:
    """Per city, its most recent hourly reading among the currently kept landings (no gates).

    Ties on the hour go to the later landing (ingested_at, then doc_id).
    """
    later = F.struct("timestamp", "ingested_at", "doc_id")
    rows = current_landings(spark, lake).select("city", "ingested_at", "doc_id", F.inline("hours"))
    best = rows.groupBy("city").agg(F.max_by(F.struct("timestamp", *MEASURES), later).alias("_r"))
    return best.select("city", *[F.col(f"_r.{c}").alias(c) for c in ("timestamp", *MEASURES)])


# DuckDB SQL for the final state of the streams, appended to
# ``lake_build.LAKE_BUILD_SQL``: the stream ends where the batch build ends.
STREAM_SILVER_SQL = "SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m, date FROM silver"
STREAM_GOLD_SQL = "SELECT city, avg_temperature, max_temperature, total_precipitation, avg_windspeed, date FROM gold"
LATEST_CONDITIONS_SQL = """
SELECT city, timestamp, temperature_2m, precipitation, windspeed_10m FROM (
  SELECT t.city, t.timestamp, t.temperature_2m, t.precipitation, t.windspeed_10m,
         row_number() OVER (PARTITION BY t.city ORDER BY t.timestamp DESC, b.ingested_at DESC, t.doc_id DESC, t.pos) AS rn
  FROM typed t JOIN bronze_weather b ON b.doc_id = t.doc_id
  WHERE t.timestamp IS NOT NULL
) WHERE rn = 1
"""
