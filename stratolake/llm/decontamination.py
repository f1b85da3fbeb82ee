"""Find benchmark passages in training texts with a positional inverted index.

A benchmark item is cut into windows of consecutive words.  The index holds the
postings (term, document, position) of each window's two rarest terms, so common
words need none.  The two lists of a window are intersected where their
positions, less the terms' offsets in the window, lie close together; the few
places left are then read in the text itself.  A place matches exactly if the
window's words stand there in order, and nearly if all of them stand within a
window's length of its rarest term.

Everything runs as DataFrame operations, and benchmark terms stay in tables, so
a larger benchmark takes no more scans of the texts.

Defined results: null, empty and wordless texts have no words and no hits; an
item without words matches nothing; items with equal windows all count;
repeated item rows count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.columns import BETWEEN_TERMS, lower_ascii, split_words
from stratolake.settings import staged
from stratolake.sources import tables

WINDOW_WORDS = 13


def _terms(text: Column) -> Column:
    return split_words(lower_ascii(text), BETWEEN_TERMS)


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows with the items they come from: window_id, terms, item_ids."""
    words = items.where(F.col("item_id").isNotNull()).select("item_id", _terms(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    windows = words.select("item_id", "words", F.explode(starts).alias("at")).select("item_id", F.slice("words", F.col("at"), size).alias("terms"))
    return windows.groupBy("terms").agg(F.collect_set("item_id").alias("item_ids")).withColumn("window_id", F.xxhash64("terms"))


def rarest_terms(windows: DataFrame, words: DataFrame) -> DataFrame:
    """The windows whose terms all occur in the training texts, with their two rarest terms.

    Adds ``rare``: one or two structs (count, term, offset), the rarest first.
    """
    vocabulary = windows.select(F.explode("terms").alias("term")).distinct()
    counts = words.select(F.explode("words").alias("term")).groupBy("term").count().join(vocabulary, "term")
    placed = windows.select("window_id", F.posexplode("terms").alias("offset", "term")).join(counts, "term", "left")
    known = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "term", "offset")
    ranked = placed.groupBy("window_id").agg(F.slice(F.array_sort(F.collect_list(known)), 1, 2).alias("rare"))
    return windows.join(ranked, "window_id").where(F.col("rare")[0]["count"] > 0)


def postings(words: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place (term, doc_id, position) of the windows' rare terms."""
    terms = windows.select(F.inline("rare")).select("term").distinct()
    return words.select("doc_id", F.posexplode("words").alias("position", "term")).join(terms, "term")


def intersect(index: DataFrame, windows: DataFrame, reach: int) -> DataFrame:
    """Places (doc_id, window_id, position, offset) of a window's rarest term with its second rarest less than ``reach`` away.

    Positions are joined by ranges of ``reach`` words, so each place meets only those around it.
    """

    def places(rank: int) -> DataFrame:
        # A window of one word has one rare term, which then meets itself.
        rare = F.coalesce(F.get("rare", F.lit(rank)), F.get("rare", F.lit(0)))
        return index.join(windows.select("window_id", rare["term"].alias("term"), rare["offset"].alias("offset")), "term")

    part = F.floor(F.col("position") / reach)
    first = places(0).select("doc_id", "window_id", "position", "offset", part.alias("part"))
    around = F.explode(F.array(part - 1, part, part + 1)).alias("part")
    second = places(1).select("doc_id", "window_id", F.col("position").alias("other"), around)
    met = first.join(second, ["doc_id", "window_id", "part"]).where(F.abs(F.col("position") - F.col("other")) < reach)
    return met.select("doc_id", "window_id", "position", "offset").distinct()


def _read_place(words: Column, place: Column, reach: int) -> Column:
    """What stands at a place: start, length, item_ids, exact, and near (never both)."""
    start, length = place["position"] - place["offset"], F.size(place["terms"])
    exact = (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, length) == place["terms"])
    before = F.least(place["position"], F.lit(reach - 1))
    around = F.slice(words, place["position"] - before + 1, before + reach)
    near = ~exact & (F.size(F.array_except(place["terms"], around)) == 0)
    return F.struct(start.alias("start"), length.alias("length"), place["item_ids"].alias("item_ids"), exact.alias("exact"), near.alias("near"))


def _covered(spans: Column) -> Column:
    """Words inside the union of the spans (start, length)."""
    none = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("reached"))

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        new = F.greatest(end - F.greatest(span["start"], seen["reached"]), F.lit(0))
        return F.struct((seen["covered"] + new).alias("covered"), F.greatest(end, seen["reached"]).alias("reached"))

    return F.aggregate(F.array_sort(spans), none, add, lambda seen: seen["covered"])


def _items(places: Column) -> Column:
    return F.array_sort(F.array_distinct(F.flatten(F.transform(places, lambda p: p["item_ids"]))).cast("array<string>"))


def contamination(documents: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per document the words inside benchmark windows and the items they come from.

    Returns doc_id, n_words, n_hit, item_ids (sorted as text), near_item_ids
    (further items of which a window's words all stand close together, but not
    in order) and contaminated: whether at least a twentieth of the words are
    hit.  Near matches don't count as hits.
    """
    words = documents.select("doc_id", _terms(F.col("text")).alias("words"))
    windows = staged(rarest_terms(staged(item_windows(items, size), "windows"), words), "rare-terms")
    index = staged(postings(words, windows), "postings")
    places = intersect(index, windows, size).join(windows.select("window_id", "terms", "item_ids"), "window_id")
    by_document = places.groupBy("doc_id").agg(F.collect_list(F.struct("position", "offset", "terms", "item_ids")).alias("places"))
    # The texts are split after the join, since they are smaller to shuffle than lists of words.
    met = documents.select("doc_id", "text").join(by_document, "doc_id", "left").select("doc_id", _terms(F.col("text")).alias("words"), "places")
    read = met.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.transform("places", lambda p: _read_place(F.col("words"), p, size)), F.array()).alias("found"),
    )
    exact = F.filter("found", lambda p: p["exact"])
    spans = F.array_distinct(F.transform(exact, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"))))
    judged = read.select(
        "doc_id",
        "n_words",
        _covered(spans).cast("long").alias("n_hit"),
        _items(exact).alias("item_ids"),
        _items(F.filter("found", lambda p: p["near"])).alias("near"),
    )
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        F.array_except("near", "item_ids").alias("near_item_ids"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain benchmark passages, how much of them, and from how many items."""
    found = contamination(tables.read_table(spark, tables_dir, "documents"), tables.read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
