"""Quality alerts raised per arriving landing, and fetch error rates per hour.

Alerts are stateless: each landing is checked on its own (replaced landings
included), so the stream appends to a Parquet sink whose commit log makes
every alert appear exactly once, also across restarts.

Error rates are hourly windows of request time.  Each micro-batch writes its
partial window counts under its own batch id (replaced if the batch is
re-run after a failure); the current rates are the sums over batches, so
windows stay correct when attempts arrive late or out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratolake.functions.jsondoc import hourly_arrays, is_valid_json, to_double
from stratolake.functions.timeparse import folder_day, parse_hour
from stratolake.operators.readings import out_of_bounds
from stratolake.schemas import TEMPERATURE_BOUNDS, WINDSPEED_BOUNDS
from stratolake.sources import lake as lk
from stratolake.streaming.landing_log import FETCH_SCHEMA, LANDING_SCHEMA, read_log_stream

# Landing rules, in the order they are reported.
ALERT_RULES = ("invalid_json", "temperature_range", "windspeed_range", "outside_day")


def _evaluated(rows: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``keep`` and new columns that are computed once per row, however often later expressions and filters use them."""
    return rows.select(*keep, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def landing_alerts(landings: DataFrame) -> DataFrame:
    """One row per landing that breaks a rule: doc_id, city, folder_day, ingested_at, reasons."""
    keys = ["doc_id", "city", "ingested_at", "folder_day"]
    docs = _evaluated(
        landings.withColumn("folder_day", folder_day()), keys, _valid=is_valid_json(F.col("body")), _h=hourly_arrays(F.col("body"))
    )

    def reading(hour, i):
        temperature, windspeed = (to_double(F.get(F.col(f"_h.{name}"), i)) for name in ("temperature_2m", "windspeed_10m"))
        return F.struct(parse_hour(hour).alias("ts"), temperature.alias("temperature"), windspeed.alias("windspeed"))

    docs = _evaluated(docs, [*keys, "_valid"], _readings=F.transform("_h.time", reading))

    def some(test):
        return F.exists("_readings", lambda r: r["ts"].isNotNull() & F.coalesce(test(r), F.lit(False)))

    checks = {
        "temperature_range": some(lambda r: out_of_bounds(r["temperature"], TEMPERATURE_BOUNDS)),
        "windspeed_range": some(lambda r: out_of_bounds(r["windspeed"], WINDSPEED_BOUNDS)),
        "outside_day": some(lambda r: F.to_date(r["ts"]) != F.col("folder_day")),
    }
    row_rules = F.filter(F.array(*[F.when(checks[r], F.lit(r)) for r in ALERT_RULES[1:]]), lambda x: x.isNotNull())
    reasons = F.when(~F.col("_valid"), F.array(F.lit("invalid_json"))).otherwise(row_rules)
    return docs.select("doc_id", "city", "folder_day", "ingested_at", reasons.alias("reasons")).where(F.size("reasons") > 0)


def start_alert_stream(spark: SparkSession, log_path: str, sink: str, checkpoint: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Stream alerts for every arriving landing into a Parquet sink (exactly once)."""
    alerts = landing_alerts(read_log_stream(spark, log_path, LANDING_SCHEMA, files_per_trigger))
    return (
        alerts.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def hourly_partials(attempts: DataFrame) -> DataFrame:
    """Attempts, failures and timeouts per one-hour window of request time."""
    status = F.col("http_status")
    return attempts.groupBy(F.window("requested_at", "1 hour").getField("start").alias("window_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.coalesce(status == 200, F.lit(False))).alias("failures"),
        F.count_if(status.isNull()).alias("timeouts"),
    )


def _write_partials(batch: DataFrame, batch_id: int, path: str) -> None:
    partials = hourly_partials(batch).withColumn("batch_id", F.lit(batch_id))
    lk.write_partitions(partials, path, "batch_id")


def start_error_rate_stream(spark: SparkSession, log_path: str, partials_path: str, checkpoint: str,
                            files_per_trigger: int = 1) -> StreamingQuery:
    """Stream fetch attempts into per-batch hourly partial counts."""
    attempts = read_log_stream(spark, log_path, FETCH_SCHEMA, files_per_trigger)
    return (
        attempts.writeStream.foreachBatch(lambda df, bid: _write_partials(df, bid, partials_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def error_rates(spark: SparkSession, partials_path: str) -> DataFrame:
    """Current error rate per hourly window: failures / attempts over all batches."""
    partials = spark.read.parquet(partials_path)
    totals = partials.groupBy("window_start").agg(
        F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures"), F.sum("timeouts").alias("timeouts")
    )
    return totals.select(
        "window_start", "attempts", "failures", "timeouts", (F.col("failures") / F.col("attempts")).alias("error_rate")
    )


# DuckDB SQL for the alerts and error rates over the whole tables.
LANDING_ALERTS_SQL = """
WITH docs AS (
  SELECT doc_id, city, ingested_at, make_date(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT)) AS folder_day,
         json_valid(body) AS valid,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.hourly.time') AS VARCHAR[]) END AS t_arr,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.hourly.temperature_2m') AS VARCHAR[]) END AS temp_arr,
         CASE WHEN json_valid(body) THEN TRY_CAST(json_extract(body, '$.hourly.windspeed_10m') AS VARCHAR[]) END AS wind_arr
  FROM bronze_weather
), positions AS (
  SELECT doc_id, folder_day, t_arr, temp_arr, wind_arr, unnest(range(0, coalesce(len(t_arr), 0))) AS pos FROM docs
), typed AS (
  SELECT doc_id, folder_day,
         CASE WHEN regexp_full_match(t_arr[pos + 1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
              THEN CAST(TRY_STRPTIME(t_arr[pos + 1], '%Y-%m-%dT%H:%M') AS TIMESTAMP) END AS ts,
         TRY_CAST(temp_arr[pos + 1] AS DOUBLE) AS t, TRY_CAST(wind_arr[pos + 1] AS DOUBLE) AS w
  FROM positions
), flags AS (
  SELECT doc_id, bool_or(t < -80 OR t > 80 OR isnan(t)) AS tr, bool_or(w < 0 OR w > 150 OR isnan(w)) AS wr,
         bool_or(CAST(ts AS DATE) <> folder_day) AS od
  FROM typed WHERE ts IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, city, folder_day, ingested_at, reasons FROM (
  SELECT d.doc_id, d.city, d.folder_day, d.ingested_at,
         CASE WHEN NOT d.valid THEN ['invalid_json']
              ELSE list_filter([CASE WHEN f.tr THEN 'temperature_range' END, CASE WHEN f.wr THEN 'windspeed_range' END,
                                CASE WHEN f.od THEN 'outside_day' END], lambda x: x IS NOT NULL) END AS reasons
  FROM docs d LEFT JOIN flags f USING (doc_id)
) WHERE len(reasons) > 0
"""

ERROR_RATES_SQL = """
SELECT window_start, attempts, failures, timeouts, failures / attempts AS error_rate FROM (
  SELECT date_trunc('hour', requested_at) AS window_start, count(*) AS attempts,
         count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failures,
         count(*) FILTER (WHERE http_status IS NULL) AS timeouts
  FROM fetch_requests GROUP BY 1
)
"""
