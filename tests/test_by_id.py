"""Finding rows by id without shuffling the table that holds them."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratolake.operators.by_id import may_have_id, without_ids


def test_rows_by_id_are_exact_and_only_hits_are_shuffled(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 1000 != 7, F.col("id") - 5000).alias("doc_id"), F.repeat(F.lit("x"), 50).alias("text"))
    ids = spark.range(-9000, 9000, 7).select(F.col("id").alias("doc_id"))
    wanted = {r["doc_id"] for r in ids.collect()}
    have = [r["doc_id"] for r in rows.collect()]
    found = [r["doc_id"] for r in may_have_id(rows, ids).collect()]
    expected = sorted(i for i in have if i in wanted)
    assert sorted(i for i in found if i in wanted) == expected
    assert len(found) < 1.1 * len(expected)
    left = [r["doc_id"] for r in without_ids(rows, ids).collect()]
    assert sorted(map(str, left)) == sorted(str(i) for i in have if i not in wanted)


def test_without_any_ids_all_rows_stay(spark):
    rows = spark.range(5).select(F.col("id").alias("doc_id"))
    assert without_ids(rows, rows.where("doc_id > 9")).count() == 5
    assert may_have_id(rows, rows.where("doc_id > 9")).count() == 0
