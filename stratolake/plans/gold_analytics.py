"""Analyses of gold and silver beyond the fixed daily questions.

Per-city statistics are computed with a grouped aggregate and joined back,
not with whole-city windows; windows are used only where the partition is a
city's calendar (at most one row per day) or a single city-day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratolake.functions.timeparse import month_start
from stratolake.operators.rollup import exact_avg, exact_sum
from stratolake.operators.components import connected_components
from stratolake.operators.proximity import neighbour_pairs
from stratolake.operators.streaks import consecutive_runs, summarise_runs
from stratolake.schemas import GOLD_COLUMNS, HOT_DAY_THRESHOLD


def temperature_anomaly(gold: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """City-days whose mean temperature is ``z_limit`` or more population std-devs from the city's mean."""
    present = gold.where(F.col("avg_temperature").isNotNull()).select("city", "date", "avg_temperature")
    stats = present.groupBy("city").agg(
        F.avg("avg_temperature").alias("_mu"), F.stddev_pop("avg_temperature").alias("_sigma")
    )
    z = F.when(F.col("_sigma") != 0, (F.col("avg_temperature") - F.col("_mu")) / F.col("_sigma"))
    return present.join(stats, "city").select(
        "city", "date", "avg_temperature", z.alias("z"), F.coalesce(F.abs(z) >= z_limit, F.lit(False)).alias("anomalous")
    )


def heat_wave_streaks(gold: DataFrame, threshold: float = HOT_DAY_THRESHOLD, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with maximum above ``threshold``."""
    runs = consecutive_runs(gold, F.col("max_temperature") > F.lit(float(threshold)))
    return summarise_runs(runs, min_days, extra=[F.max("max_temperature").alias("peak")]).select(
        "city", "start_date", "end_date", "days", "peak"
    )


def dry_spell_streaks(gold: DataFrame, min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with exactly zero precipitation."""
    runs = consecutive_runs(gold, F.col("total_precipitation") == 0)
    return summarise_runs(runs, min_days).select("city", "start_date", "end_date", "days")


def hourly_climatology(silver: DataFrame) -> DataFrame:
    """Per city and hour of day: readings, mean temperature and mean wind speed."""
    return silver.groupBy("city", F.hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        exact_avg(F.col("temperature_2m")).alias("avg_temperature"),
        exact_avg(F.col("windspeed_10m")).alias("avg_windspeed"),
    )


def daily_peak_hour(silver: DataFrame) -> DataFrame:
    """Per city-day: the hottest and coldest readings and their (earliest) times."""
    temps = silver.where(F.col("temperature_2m").isNotNull())
    t, ts = F.col("temperature_2m"), F.col("timestamp")
    return temps.groupBy("city", "date").agg(
        F.max(t).alias("max_temperature"),
        F.min_by(ts, F.struct(-t, ts)).alias("peak_time"),
        F.min(t).alias("min_temperature"),
        F.min_by(ts, F.struct(t, ts)).alias("min_time"),
    )


def approx_temperature_quantiles(silver: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per city: 10th, 50th and 90th percentile hourly temperature (rank error <= 1/accuracy)."""
    temps = silver.where(F.col("temperature_2m").isNotNull() & ~F.isnan("temperature_2m"))
    q = F.percentile_approx("temperature_2m", [0.1, 0.5, 0.9], accuracy)
    out = temps.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"), F.min("temperature_2m").alias("min_temp"),
        F.max("temperature_2m").alias("max_temp"),
    )
    return out.select(
        "city", "readings", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
        "min_temp", "max_temp",
    )


def completeness_report(silver: DataFrame, hours_per_day: int = 24) -> DataFrame:
    """Per city-day: hours present, hours missing and hours with each measure."""
    out = silver.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count("temperature_2m").alias("temperature_hours"),
        F.count("precipitation").alias("precipitation_hours"),
        F.count("windspeed_10m").alias("windspeed_hours"),
    )
    return out.select(
        "city", "date", "hours",
        F.greatest(F.lit(hours_per_day) - F.col("hours"), F.lit(0)).cast("bigint").alias("missing_hours"),
        "temperature_hours", "precipitation_hours", "windspeed_hours",
    )


def _with_country(gold: DataFrame, locations: DataFrame) -> DataFrame:
    """Gold rows with their city's location fields (exact city match; NULL when none)."""
    places = locations.select("city", "country", "lat", "lon")
    return gold.join(places, "city", "left")


def gold_with_locations(gold: DataFrame, locations: DataFrame) -> DataFrame:
    """Every gold row with its city's country and coordinates."""
    return _with_country(gold, locations).select(*GOLD_COLUMNS, "country", "lat", "lon")


def country_daily_summary(gold: DataFrame, locations: DataFrame) -> DataFrame:
    """Per country and day: cities reporting, mean of city means, highest maximum, total rain."""
    return _with_country(gold, locations).groupBy("country", "date").agg(
        F.count(F.lit(1)).alias("cities"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("total_precipitation").alias("total_precipitation"),
    )


def monthly_city_summary(gold: DataFrame) -> DataFrame:
    """Per city and calendar month: days, mean of daily means, highest maximum, total rain, rainy days."""
    return gold.groupBy("city", month_start(F.col("date")).alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.max("max_temperature").alias("max_temperature"),
        F.sum("total_precipitation").alias("total_precipitation"),
        F.count_if(F.col("total_precipitation") > 0).alias("rainy_days"),
    )


def rollup_country_city_month(gold: DataFrame, locations: DataFrame) -> DataFrame:
    """Month totals at four levels in one pass: (country, city), country, all countries, grand total."""
    rows = _with_country(gold, locations).withColumn("month", month_start(F.col("date")))
    sets = [["country", "city", "month"], ["country", "month"], ["month"], []]
    out = rows.groupingSets(sets, "country", "city", "month").agg(
        F.grouping_id("country", "city", "month").alias("_gid"),
        F.count(F.lit(1)).alias("days"),
        F.avg("avg_temperature").alias("avg_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    )
    level = (
        F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 2, "country").when(F.col("_gid") == 6, "month")
        .otherwise("all")
    )
    return out.select(level.alias("level"), "country", "city", "month", "days", "avg_temperature", "max_temperature")


def rolling_7day_temperature(gold: DataFrame, days: int = 7) -> DataFrame:
    """Each city's trailing calendar-window mean of daily means (missing days simply absent)."""
    window = Window.partitionBy("city").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return gold.select(
        "city", "date", "avg_temperature",
        F.avg("avg_temperature").over(window).alias("rolling_avg_7d"),
        F.count("avg_temperature").over(window).alias("days_in_window"),
    )


def daily_city_rank(gold: DataFrame) -> DataFrame:
    """Per day, cities ranked by daily mean (warmest first, ties share a rank)."""
    ranked = gold.where(F.col("avg_temperature").isNotNull())
    by_day = Window.partitionBy("date")
    return ranked.select(
        "city", "date", "avg_temperature",
        F.rank().over(by_day.orderBy(F.desc("avg_temperature"))).cast("int").alias("temp_rank"),
        F.count(F.lit(1)).over(by_day).alias("cities_ranked"),
    )


def top_rainiest_cities(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the most total precipitation, ranked 1..k (ties by city)."""
    totals = gold.groupBy("city").agg(exact_sum(F.col("total_precipitation")).alias("total")).where(F.col("total").isNotNull())
    top = totals.orderBy(F.desc("total"), F.asc("city")).limit(k)
    return top.select(
        "city", "total", F.row_number().over(Window.orderBy(F.desc("total"), F.asc("city"))).cast("int").alias("rank")
    )


def gap_fill_interpolation(silver: DataFrame) -> DataFrame:
    """A full 24-hour temperature series per silver city-day, gaps filled linearly in time.

    The window is one city-day (24 grid hours plus any off-grid readings).
    """
    days = silver.select("city", "date").distinct()
    grid = days.select(
        "city", "date",
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_h"),
    ).select("city", "date", F.timestamp_add("HOUR", F.col("_h"), F.col("date").cast("timestamp_ntz")).alias("timestamp"),
             F.lit(True).alias("_grid"))
    readings = silver.select("city", "date", "timestamp", "temperature_2m")
    both = grid.join(readings, ["city", "date", "timestamp"], "full_outer")
    known_ts = F.when(F.col("temperature_2m").isNotNull(), F.col("timestamp"))
    known_t = F.col("temperature_2m")
    day = Window.partitionBy("city", "date").orderBy("timestamp")
    before = day.rowsBetween(Window.unboundedPreceding, -1)
    after = day.rowsBetween(1, Window.unboundedFollowing)
    framed = both.select(
        "*",
        F.last(known_ts, ignorenulls=True).over(before).alias("_t0"),
        F.last(F.when(known_t.isNotNull(), known_t), ignorenulls=True).over(before).alias("_v0"),
        F.first(known_ts, ignorenulls=True).over(after).alias("_t1"),
        F.first(F.when(known_t.isNotNull(), known_t), ignorenulls=True).over(after).alias("_v1"),
    ).where(F.col("_grid"))
    span = F.timestamp_diff("SECOND", F.col("_t0"), F.col("_t1"))
    part = F.timestamp_diff("SECOND", F.col("_t0"), F.col("timestamp"))
    interpolated = F.col("_v0") + (F.col("_v1") - F.col("_v0")) * part / span
    filled = known_t.isNull() & F.col("_t0").isNotNull() & F.col("_t1").isNotNull()
    return framed.select(
        "city", "timestamp",
        F.when(known_t.isNotNull(), known_t).when(filled, interpolated).alias("temperature_2m"),
        filled.alias("filled"),
    )


def nearby_city_pairs(locations: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Unordered pairs of configured cities within ``radius_km`` (haversine)."""
    return neighbour_pairs(locations, radius_km)


def city_proximity_clusters(locations: DataFrame, radius_km: float = 50.0) -> DataFrame:
    """Connected components of the within-radius graph; each labelled by its smallest city."""
    pairs = neighbour_pairs(locations, radius_km)
    vertices = locations.select(F.col("city").alias("id"))
    labels = connected_components(vertices, pairs.select(F.col("city_a").alias("src"), F.col("city_b").alias("dst")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(F.col("id").alias("city"), F.col("component").alias("cluster"), "cluster_size")


def nearby_city_correlation(gold: DataFrame, locations: DataFrame, radius_km: float = 50.0, min_days: int = 10) -> DataFrame:
    """Pearson correlation of daily mean temperatures of neighbouring cities over common days.

    Cities meet their neighbours with a month of temperatures in one row, so
    that pairs are never shuffled by day.
    """
    by_day = [F.max(F.when(F.dayofmonth("date") == day, F.col("avg_temperature"))) for day in range(1, 32)]
    months = gold.where(F.col("avg_temperature").isNotNull()).groupBy("city", F.trunc("date", "month").alias("month")).agg(F.array(*by_day).alias("t"))
    pairs = neighbour_pairs(locations.select("city", "lat", "lon").join(months, "city"), radius_km, equal=("month",), carry=("t",))
    days = pairs.select("city_a", "city_b", F.inline(F.arrays_zip(F.col("t_a").alias("ta"), F.col("t_b").alias("tb"))).alias("ta", "tb"))
    joined = days.where(F.col("ta").isNotNull() & F.col("tb").isNotNull())
    out = joined.groupBy("city_a", "city_b").agg(
        F.count(F.lit(1)).alias("common_days"),
        F.covar_pop("ta", "tb").alias("_c"),
        F.stddev_pop("ta").alias("_sa"),
        F.stddev_pop("tb").alias("_sb"),
    ).where(F.col("common_days") >= min_days)
    # ``corr`` itself would fail with a division by zero on a constant series.
    r = F.when((F.col("_sa") > 0) & (F.col("_sb") > 0), F.col("_c") / F.col("_sa") / F.col("_sb"))
    return out.select("city_a", "city_b", "common_days", r.alias("correlation"))


# DuckDB SQL for the analyses above, appended to ``lake_build.LAKE_BUILD_SQL``
# (which provides the ``silver`` and ``gold`` relations), defaults filled in.
TEMPERATURE_ANOMALY_SQL = """
SELECT city, date, avg_temperature, z, coalesce(abs(z) >= 3, false) AS anomalous FROM (
  SELECT g.city, g.date, g.avg_temperature,
         CASE WHEN s.sigma <> 0 THEN (g.avg_temperature - s.mu) / s.sigma END AS z
  FROM gold g JOIN (
    SELECT city, avg(avg_temperature) AS mu, stddev_pop(avg_temperature) AS sigma
    FROM gold WHERE avg_temperature IS NOT NULL GROUP BY city
  ) s USING (city)
  WHERE g.avg_temperature IS NOT NULL
)
"""

HEAT_WAVE_STREAKS_SQL = """
SELECT city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS days, max(max_temperature) AS peak
FROM (SELECT city, date, max_temperature,
             date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INT) AS grp
      FROM gold WHERE max_temperature > 30)
GROUP BY city, grp HAVING count(*) >= 3
"""

DRY_SPELL_STREAKS_SQL = """
SELECT city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INT) AS days
FROM (SELECT city, date, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INT) AS grp
      FROM gold WHERE total_precipitation = 0)
GROUP BY city, grp HAVING count(*) >= 7
"""

HOURLY_CLIMATOLOGY_SQL = """
SELECT city, CAST(hour(timestamp) AS INT) AS hour, count(*) AS readings,
       avg(CAST(temperature_2m AS DECIMAL(38, 10))) AS avg_temperature,
       avg(CAST(windspeed_10m AS DECIMAL(38, 10))) AS avg_windspeed
FROM silver GROUP BY ALL
"""

DAILY_PEAK_HOUR_SQL = """
, t AS (SELECT * FROM silver WHERE temperature_2m IS NOT NULL),
p AS (SELECT city, date, timestamp AS peak_time, temperature_2m AS max_temperature FROM (
        SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY temperature_2m DESC, timestamp) AS rn FROM t)
      WHERE rn = 1),
m AS (SELECT city, date, timestamp AS min_time, temperature_2m AS min_temperature FROM (
        SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY temperature_2m ASC, timestamp) AS rn FROM t)
      WHERE rn = 1)
SELECT city, date, max_temperature, peak_time, min_temperature, min_time FROM p JOIN m USING (city, date)
"""

COMPLETENESS_REPORT_SQL = """
SELECT city, date, count(*) AS hours, CAST(greatest(24 - count(*), 0) AS BIGINT) AS missing_hours,
       count(temperature_2m) AS temperature_hours, count(precipitation) AS precipitation_hours,
       count(windspeed_10m) AS windspeed_hours
FROM silver GROUP BY city, date
"""

GOLD_WITH_LOCATIONS_SQL = """
SELECT g.city, g.avg_temperature, g.max_temperature, g.total_precipitation, g.avg_windspeed, g.date,
       l.country, l.lat, l.lon
FROM gold g LEFT JOIN locations l ON g.city = l.city
"""

COUNTRY_DAILY_SUMMARY_SQL = """
SELECT l.country, g.date, count(*) AS cities, avg(g.avg_temperature) AS avg_temperature,
       max(g.max_temperature) AS max_temperature, sum(g.total_precipitation) AS total_precipitation
FROM gold g LEFT JOIN locations l ON g.city = l.city
GROUP BY l.country, g.date
"""

MONTHLY_CITY_SUMMARY_SQL = """
SELECT city, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
       avg(avg_temperature) AS avg_temperature, max(max_temperature) AS max_temperature,
       sum(total_precipitation) AS total_precipitation, count(*) FILTER (WHERE total_precipitation > 0) AS rainy_days
FROM gold GROUP BY ALL
"""

ROLLUP_COUNTRY_CITY_MONTH_SQL = """
SELECT CASE grouping(l.country, g.city, month) WHEN 0 THEN 'city' WHEN 2 THEN 'country' WHEN 6 THEN 'month' ELSE 'all' END AS level,
       l.country, g.city, month, count(*) AS days, avg(g.avg_temperature) AS avg_temperature,
       max(g.max_temperature) AS max_temperature
FROM (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM gold) g
LEFT JOIN locations l ON g.city = l.city
GROUP BY GROUPING SETS ((l.country, g.city, month), (l.country, month), (month), ())
"""

ROLLING_7DAY_TEMPERATURE_SQL = """
SELECT city, date, avg_temperature,
       avg(avg_temperature) OVER w AS rolling_avg_7d, count(avg_temperature) OVER w AS days_in_window
FROM gold
WINDOW w AS (PARTITION BY city ORDER BY date_diff('day', DATE '1970-01-01', date) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DAILY_CITY_RANK_SQL = """
SELECT city, date, avg_temperature,
       CAST(rank() OVER (PARTITION BY date ORDER BY avg_temperature DESC) AS INT) AS temp_rank,
       count(*) OVER (PARTITION BY date) AS cities_ranked
FROM gold WHERE avg_temperature IS NOT NULL
"""

TOP_RAINIEST_CITIES_SQL = """
SELECT city, total, rank FROM (
  SELECT city, total, CAST(row_number() OVER (ORDER BY total DESC, city) AS INT) AS rank
  FROM (SELECT city, sum(total_precipitation) AS total FROM gold GROUP BY city) WHERE total IS NOT NULL
) WHERE rank <= 10
"""

GAP_FILL_INTERPOLATION_SQL = """
, days AS (SELECT DISTINCT city, date FROM silver),
grid AS (SELECT city, date, CAST(date AS TIMESTAMP) + to_hours(h) AS timestamp, true AS on_grid
         FROM days CROSS JOIN range(0, 24) r(h)),
both_sides AS (
  SELECT coalesce(grid.city, s.city) AS city, coalesce(grid.date, s.date) AS date,
         coalesce(grid.timestamp, s.timestamp) AS timestamp, grid.on_grid, s.temperature_2m
  FROM grid FULL OUTER JOIN (SELECT city, date, timestamp, temperature_2m FROM silver) s
    ON grid.city = s.city AND grid.date = s.date AND grid.timestamp = s.timestamp
), framed AS (
  SELECT *,
    last_value(CASE WHEN temperature_2m IS NOT NULL THEN timestamp END IGNORE NULLS) OVER before AS t0,
    last_value(temperature_2m IGNORE NULLS) OVER before AS v0,
    first_value(CASE WHEN temperature_2m IS NOT NULL THEN timestamp END IGNORE NULLS) OVER after AS t1,
    first_value(temperature_2m IGNORE NULLS) OVER after AS v1
  FROM both_sides
  WINDOW before AS (PARTITION BY city, date ORDER BY timestamp ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         after AS (PARTITION BY city, date ORDER BY timestamp ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT city, timestamp,
       CASE WHEN temperature_2m IS NOT NULL THEN temperature_2m
            WHEN t0 IS NOT NULL AND t1 IS NOT NULL THEN v0 + (v1 - v0) * epoch(timestamp - t0) / epoch(t1 - t0) END AS temperature_2m,
       (temperature_2m IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL) AS filled
FROM framed WHERE on_grid
"""

# Brute-force all-pairs distances: fine for checking a small locations table.
NEARBY_CITY_PAIRS_SQL = """
SELECT city_a, city_b, distance_km FROM (
  SELECT a.city AS city_a, b.city AS city_b,
         2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM locations a JOIN locations b ON a.city < b.city
) WHERE distance_km <= 50
"""

CITY_PROXIMITY_CLUSTERS_SQL = """
WITH RECURSIVE pairs AS (""" + NEARBY_CITY_PAIRS_SQL + """),
edges AS (SELECT city_a AS s, city_b AS d FROM pairs UNION SELECT city_b, city_a FROM pairs),
reach(s, d) AS (SELECT s, d FROM edges UNION SELECT reach.s, edges.d FROM reach JOIN edges ON reach.d = edges.s),
labelled AS (
  SELECT l.city, least(l.city, coalesce(min(reach.d), l.city)) AS cluster
  FROM locations l LEFT JOIN reach ON reach.s = l.city GROUP BY l.city
)
SELECT city, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM labelled
"""

NEARBY_CITY_CORRELATION_SQL = """
, pairs AS (""" + NEARBY_CITY_PAIRS_SQL + """),
t AS (SELECT city, date, avg_temperature FROM gold WHERE avg_temperature IS NOT NULL),
joined AS (
  SELECT p.city_a, p.city_b, a.avg_temperature AS ta, b.avg_temperature AS tb
  FROM pairs p JOIN t a ON a.city = p.city_a JOIN t b ON b.city = p.city_b AND b.date = a.date
)
SELECT city_a, city_b, count(*) AS common_days,
       CASE WHEN stddev_pop(ta) > 0 AND stddev_pop(tb) > 0 THEN corr(ta, tb) END AS correlation
FROM joined GROUP BY city_a, city_b HAVING count(*) >= 10
"""
