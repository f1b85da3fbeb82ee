"""Flatten response bodies into typed hourly readings.

Each kept document carries parallel arrays under ``hourly``.  One row is
emitted per position of ``hourly.time``; a measure is NULL where its array is
missing or shorter, or its element is null or non-numeric text.  Quoted
numbers convert and the text ``NaN`` gives NaN.

Within one day each city has exactly one kept document, so the (city, hour)
duplicates the silver rules remove can only come from the same document.
The "keep the lowest position" rule is therefore evaluated inside the
document's own arrays, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.functions.jsondoc import hourly_arrays, is_valid_json, to_double
from stratolake.functions.timeparse import parse_hour
from stratolake.schemas import MEASURES, TEMPERATURE_BOUNDS, WINDSPEED_BOUNDS


def parse_documents(docs: DataFrame, measures=MEASURES, keep=("doc_id", "city", "folder_day")) -> DataFrame:
    """Parse each body: validity, typed hourly text arrays and the parsed hour array."""
    valid = is_valid_json(F.col("body"))
    parsed = docs.select(*keep, valid.alias("valid_json"), F.when(valid, hourly_arrays(F.col("body"), measures)).alias("_h"))
    return parsed.withColumn("_ts", F.transform(F.col("_h.time"), parse_hour))


def explode_positions(parsed: DataFrame, measures=MEASURES, keep=("doc_id", "city", "folder_day"), outer: bool = False) -> DataFrame:
    """One row per position of ``hourly.time`` with typed measures and dedup flags.

    Adds ``pos`` (0-based), ``timestamp`` (NULL when unparseable),
    ``first_at_hour`` (no earlier position of the document has the same hour)
    and ``repeated_hour`` (the hour occurs more than once in the document).
    With ``outer`` a document with no positions still yields one row whose
    ``pos`` is NULL, so document-level facts survive the explode.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    rows = parsed.select(*keep, "valid_json", "_h", "_ts", explode(F.col("_ts")).alias("pos", "timestamp"))
    pos = F.col("pos")
    ts = F.col("timestamp")
    cols = [*keep, "valid_json", "pos", "timestamp"]
    cols += [to_double(F.get(F.col("_h").getField(m), pos)).alias(m) for m in measures]
    cols += [
        (F.array_position(F.col("_ts"), ts) == pos + 1).alias("first_at_hour"),
        (F.size(F.filter(F.col("_ts"), lambda x: x == ts)) > 1).alias("repeated_hour"),
    ]
    return rows.select(*cols)


def typed_readings(docs: DataFrame, measures=MEASURES) -> DataFrame:
    """Every position of every valid document, typed; unparseable times stay as NULL."""
    rows = explode_positions(parse_documents(docs, measures), measures)
    return rows.where("valid_json").select("doc_id", "pos", "city", "timestamp", *measures, "folder_day")


def out_of_bounds(value: Column, bounds: tuple[float, float]) -> Column:
    """True when a measure is outside inclusive bounds or NaN; NULL never counts."""
    lo, hi = bounds
    return F.coalesce((value < lo) | (value > hi) | F.isnan(value), F.lit(False))


def with_rule_flags(rows: DataFrame) -> DataFrame:
    """Add the silver gate flags to candidate rows: range and outside-day breaks."""
    return rows.select(
        "*",
        out_of_bounds(F.col("temperature_2m"), TEMPERATURE_BOUNDS).alias("temperature_range"),
        out_of_bounds(F.col("windspeed_10m"), WINDSPEED_BOUNDS).alias("windspeed_range"),
        F.coalesce(F.col("date") != F.col("folder_day"), F.lit(False)).alias("outside_day"),
    )


def candidate_rows(docs: DataFrame, measures=MEASURES, keep=("doc_id", "city", "folder_day")) -> DataFrame:
    """Document rows for the silver rules, keeping document-level facts.

    One row per parseable position (``pos`` set) plus one placeholder row per
    document without any position (``pos`` NULL) so that invalid documents
    still reach the per-day gates.  Adds ``date`` and the rule flags.
    """
    return parsed_candidate_rows(parse_documents(docs, measures, keep), measures, keep)


def parsed_candidate_rows(parsed: DataFrame, measures=MEASURES, keep=("doc_id", "city", "folder_day")) -> DataFrame:
    """``candidate_rows`` of documents that ``parse_documents`` has parsed already."""
    rows = explode_positions(parsed, measures, keep, outer=True)
    rows = rows.where(F.col("pos").isNull() | F.col("timestamp").isNotNull())
    rows = rows.withColumn("date", F.to_date(F.col("timestamp")))
    return with_rule_flags(rows)
