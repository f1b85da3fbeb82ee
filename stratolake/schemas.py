"""Column names, measures, bounds and schemas shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The three hourly measures the daily pipeline keeps.
MEASURES = ("temperature_2m", "precipitation", "windspeed_10m")

# The six hourly variables requested from the archive API, in request order.
REQUESTED_VARIABLES = (
    "temperature_2m",
    "apparent_temperature",
    "relativehumidity_2m",
    "precipitation",
    "windspeed_10m",
    "surface_pressure",
)

# Plausible bounds (inclusive) of the range gate: degrees Celsius and km/h.
TEMPERATURE_BOUNDS = (-80.0, 80.0)
WINDSPEED_BOUNDS = (0.0, 150.0)

# The hot-day threshold of the standard daily questions (degrees Celsius).
HOT_DAY_THRESHOLD = 30.0

# Mean Earth radius for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0

SILVER_COLUMNS = ("city", "timestamp", *MEASURES, "date")

GOLD_COLUMNS = (
    "city",
    "avg_temperature",
    "max_temperature",
    "total_precipitation",
    "avg_windspeed",
    "date",
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("windspeed_10m", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("total_precipitation", T.DoubleType()),
        T.StructField("avg_windspeed", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)


def hourly_body_schema(measures=MEASURES) -> T.StructType:
    """Typed view of a response body that keeps only ``hourly`` arrays.

    Elements are read as text so that quoted numbers and junk survive the
    parse; conversion to double happens afterwards with ``try_cast``.
    """
    fields = [T.StructField("time", T.ArrayType(T.StringType()))]
    fields += [T.StructField(m, T.ArrayType(T.StringType())) for m in measures]
    return T.StructType([T.StructField("hourly", T.StructType(fields))])
