"""Finding rows of a large table by id without moving the whole table.

A join by id shuffles every row of both sides, texts included.  Here a bitmap
of the wanted ids' hashes goes to all tasks first, and only rows that hit it
take part in the join.  The join still decides, so chance hits do no harm; with
more ids than the bitmap can tell apart, it sees most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 25
_BITS_A_ROW = 1 << 15  # what one value of ``bitmap_construct_agg`` holds


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_BITS))


def _with_hits(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows with ``_hit``: whether their key may be among the ids."""
    part = F.shiftright(_place(key), 15).cast("int").alias("_part")
    marks = ids.select(part, _place(key).bitwiseAND(_BITS_A_ROW - 1).alias("at")).groupBy("_part").agg(F.bitmap_construct_agg("at").alias("_marks"))
    at = _place(key).bitwiseAND(_BITS_A_ROW - 1)
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(at, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_part", part).join(F.broadcast(marks), "_part", "left").select(*rows.columns, hit.alias("_hit"))


def may_have_id(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """All rows whose key is among the ids, and few others."""
    return _with_hits(rows, ids, key).where("_hit").drop("_hit")


def without_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows whose key is not among the ids; a row without a key stays.  Reads both tables twice."""
    marked = _with_hits(rows, ids, key)
    others = marked.where("_hit").join(ids.select(key), key, "left_anti").select(*rows.columns)
    return marked.where("NOT _hit").select(*rows.columns).unionByName(others)
