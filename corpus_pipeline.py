"""Turn raw documents into tokenized training text.

Each stage takes the documents that the one before it kept, and returns them
with the same columns; the last returns token ids.  Between stages the
documents are written to the shared folder and read again, so a lost executor
costs at most one stage's work.  Rows without an id pass the filters by id
unjudged and leave with the deduplication stages.  Null and empty texts are
clean and alike to nothing, so they stay and get no tokens.  Empty tables give
an empty result; without labels or benchmark items nothing is dropped for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm import bpe, decontamination, ngram_join, substring_dedup, toxicity
from stratolake.operators.by_id import without_ids
from stratolake.settings import staged
from stratolake.sources import tables

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a tagger trained on the labelled ones scores as toxic."""
    labels = tables.read_table(spark, sf_dir, "labels").where(~toxicity.is_held_out())
    scores = toxicity.tag(docs, toxicity.train(docs, labels))
    rejected = scores.where(F.col("score") >= toxicity.TOXIC_FROM).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    first = F.coalesce(F.bool_or(F.col("component_id") == F.col("doc_id")), F.lit(False))
    copies = ngram_join.similar_groups(docs).groupBy("doc_id").agg(first.alias("first")).where("NOT first").select("doc_id")
    return without_ids(docs.where("doc_id IS NOT NULL"), staged(copies, "copies")).select(COLUMNS)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that repeat earlier text; drop documents of which nothing is left.

    A character that a cut would split goes as a whole.
    """
    left = substring_dedup.without_repeats(docs, whole_characters=True)
    left = left.where("n_removed = 0 OR n_removed < n_bytes").select("doc_id", "n_removed", "kept")
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return (
        docs.join(left, "doc_id")
        .withColumn("text", text)
        .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast("long"))
        .select(COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    found = decontamination.contamination(docs, tables.read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit), and the digest of the text they decode to."""
    coded = bpe.round_trip(docs, bpe.default_vocabulary_file())
    return coded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        "tokens",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_group),
    ("repeated text", cut_repeated_text),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
