"""Unbroken daily temperatures: a city's missing days estimated from its neighbours.

A neighbour's value is shifted by how much the two cities usually differ.
Only known values enter an estimate, never other estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.operators.proximity import neighbour_pairs
from stratolake.operators.rollup import exact_avg
from stratolake.plans.gold_analytics import NEARBY_CITY_PAIRS_SQL


def _by_month(known: DataFrame) -> DataFrame:
    """One row per city and month with the values of its days, NULL where a day has none."""
    days = [F.max(F.when(F.dayofmonth("date") == d, F.col("avg_temperature"))) for d in range(1, 32)]
    return known.groupBy("city", F.trunc("date", "month").alias("month")).agg(F.array(*days).alias("values"))


def fill_missing_days_from_neighbours(gold: DataFrame, locations: DataFrame, radius_km: float = 50.0, min_days: int = 10) -> DataFrame:
    """One row per city and calendar day from its first to its last known mean temperature.

    A neighbour needs ``min_days`` dates in common with the city.  A missing
    day without any neighbour's value stays NULL and is not marked as estimated.
    Cities meet their neighbours month by month, so a pair of cities costs a
    row per month in the shuffles, not one per day.
    """
    known = gold.where(F.col("avg_temperature").isNotNull()).select("city", "date", "avg_temperature")
    values = _by_month(known)
    pairs = neighbour_pairs(locations, radius_km)
    both_ways = pairs.select(F.col("city_a").alias("city"), F.col("city_b").alias("neighbour")).union(pairs.select("city_b", "city_a"))
    theirs = values.select(F.col("city").alias("neighbour"), "month", F.col("values").alias("others"))
    usual = (
        values.join(both_ways, "city")
        .join(theirs, ["neighbour", "month"])
        .select("city", "neighbour", F.explode(F.zip_with("values", "others", lambda own, other: own - other)).alias("difference"))
        .where(F.col("difference").isNotNull())
        .groupBy("city", "neighbour")
        .agg(exact_avg(F.col("difference")).alias("offset"), F.count(F.lit(1)).alias("days"))
        .where(F.col("days") >= min_days)
    )
    spans = known.groupBy("city").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    each_month = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("INTERVAL 1 MONTH")))
    months = spans.select("city", "first", "last", each_month.alias("month")).join(values, ["city", "month"], "left")
    own = F.coalesce("values", F.array_repeat(F.lit(None).cast("double"), 31))
    shifted = F.zip_with(own, "others", lambda mine, other: F.when(mine.isNull(), other + F.col("offset")))
    guesses = months.join(usual, "city").join(theirs, ["neighbour", "month"]).select("city", "month", shifted.alias("guesses"))
    # Rows of one city and month stay together, so grouping them by day needs no further shuffle.
    rows = months.select("city", "month", "first", "last", own.alias("values")).unionByName(guesses, allowMissingColumns=True).repartition("city", "month")
    day = F.date_add("month", F.col("at"))
    return (
        rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(30))).alias("at"))
        .groupBy("city", "month", "at")
        .agg(
            F.max(F.get("values", F.col("at"))).alias("known"),
            exact_avg(F.get("guesses", F.col("at"))).alias("guess"),
            F.count(F.get("guesses", F.col("at"))).alias("neighbours"),
            F.max("first").alias("first"),
            F.max("last").alias("last"),
        )
        .where(day.between(F.col("first"), F.col("last")) & (F.trunc(day, "month") == F.col("month")))
        .select("city", day.alias("date"), F.coalesce("known", "guess").alias("avg_temperature"), (F.col("neighbours") > 0).alias("estimated"), "neighbours")
    )


# DuckDB SQL, appended to ``lake_build.LAKE_BUILD_SQL``.
FILL_MISSING_DAYS_FROM_NEIGHBOURS_SQL = f"""
, pairs AS ({NEARBY_CITY_PAIRS_SQL}),
near AS (SELECT city_a AS city, city_b AS other FROM pairs UNION ALL SELECT city_b, city_a FROM pairs),
known AS (SELECT city, date, avg_temperature AS t FROM gold WHERE avg_temperature IS NOT NULL),
usual AS (
  SELECT n.city, n.other, avg(a.t - b.t) AS shift
  FROM near n JOIN known a ON a.city = n.city JOIN known b ON b.city = n.other AND b.date = a.date
  GROUP BY n.city, n.other HAVING count(*) >= 10
), calendar AS (
  SELECT city, CAST(unnest(range(min(date), max(date) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date FROM known GROUP BY city
), estimates AS (
  SELECT c.city, c.date, avg(k.t + u.shift) AS t, count(*) AS n
  FROM calendar c JOIN usual u ON u.city = c.city JOIN known k ON k.city = u.other AND k.date = c.date
  GROUP BY c.city, c.date
)
SELECT c.city, c.date, coalesce(k.t, e.t) AS avg_temperature, k.t IS NULL AND e.t IS NOT NULL AS estimated,
       CASE WHEN k.t IS NULL THEN coalesce(e.n, 0) ELSE 0 END AS neighbours
FROM calendar c LEFT JOIN known k ON k.city = c.city AND k.date = c.date LEFT JOIN estimates e ON e.city = c.city AND e.date = c.date
"""
