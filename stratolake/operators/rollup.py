"""Daily rollup of hourly silver rows into gold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.schemas import GOLD_COLUMNS

# Decimal types that hold values exactly, each in its range: usual measures,
# values from EXACT_LIMIT up to HUGE, and values with more decimal places.
EXACT_DECIMAL = "decimal(38,18)"
LARGE_DECIMAL = "decimal(38,8)"
FINE_DECIMAL = "decimal(38,28)"
EXACT_LIMIT = 1e9
HUGE = 1e20


def _fits(c: Column, limit: float, decimal: str) -> Column:
    return ~F.isnan(c) & (F.abs(c) < limit) & (c.cast(decimal).cast("double") == c)


def _decimal_sum(c: Column, condition: Column, decimal: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, c).cast(decimal)).cast("double"), F.lit(0.0))


def exact_sum(c: Column) -> Column:
    """Sum of non-null values, added up in decimals so that it does not depend on row order.

    Falls back to the double sum when a value is NaN, infinite, beyond HUGE
    or has digits below the 28th decimal place, so none is lost and NaN and
    infinity propagate.
    """
    usual = _fits(c, EXACT_LIMIT, EXACT_DECIMAL)
    large = (F.abs(c) >= EXACT_LIMIT) & _fits(c, HUGE, LARGE_DECIMAL)
    fine = ~usual & _fits(c, 1.0, FINE_DECIMAL)
    exact = _decimal_sum(c, usual, EXACT_DECIMAL) + _decimal_sum(c, large, LARGE_DECIMAL) + _decimal_sum(c, fine, FINE_DECIMAL)
    return F.when(F.count_if(c.isNotNull() & ~(usual | large | fine)) > 0, F.sum(c)).when(F.count(c) > 0, exact)


def exact_avg(c: Column) -> Column:
    """Mean of non-null values from an exact decimal sum (order-independent, ties stay ties)."""
    usual = _fits(c, EXACT_LIMIT, EXACT_DECIMAL)
    exact = F.avg(F.when(usual, c).cast(EXACT_DECIMAL)).cast("double")
    return F.when(F.count_if(c.isNotNull() & ~usual) > 0, exact_sum(c) / F.count(c)).otherwise(exact)


def daily_rollup(silver: DataFrame, keys=("city", "date"), *extra: Column) -> DataFrame:
    """One row per (city, date): mean and max temperature, total rain, mean wind.

    Aggregates ignore NULLs and a sum of nothing is NULL, not 0.  Every hour
    counts once and no minimum number of hours is required.  Sums and means
    are exact (decimal), so the same readings give bit-identical gold however
    the rows were partitioned.  The plan is a partial aggregate on each map
    task followed by a final one, so only one row per key per task crosses
    the shuffle.  ``extra`` aggregates follow the usual columns.
    """
    gold = silver.groupBy(*keys).agg(
        exact_avg(F.col("temperature_2m")).alias("avg_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        exact_sum(F.col("precipitation")).alias("total_precipitation"),
        exact_avg(F.col("windspeed_10m")).alias("avg_windspeed"),
        *extra,
    )
    others = [c for c in gold.columns if c not in GOLD_COLUMNS]
    return gold.select(*GOLD_COLUMNS, *others)
