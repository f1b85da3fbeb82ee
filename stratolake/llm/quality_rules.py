"""Quality rules whose thresholds are proven to reject few good texts.

Every text gets a few measures.  A rule rejects texts whose measure exceeds a
cutoff.  Cutoffs come from texts labelled good or bad, for each stratum
(language) by itself.  One half of the labels proposes sets of cutoffs, from
strict to lenient.  The other half, which had no say in them, tests each set as
a whole: it is safe if the exact binomial bound shows that all its rules
together reject at most ``MAX_FALSE_REJECTION`` of the stratum's good texts.
All tested sets share the error probability ``ERROR`` (Bonferroni), so all
guarantees hold together.  Of a stratum's safe sets the one that separates bad
from good texts best is used; where there is none, as with too few labels,
nothing is rejected.

Everything runs as DataFrame operations; texts are read once.

Defined results: a null text counts as one without words and fails the base
check; rows with a null stratum form one of their own; rows without a label, or
with a null one, are judged but teach nothing; repeated rows are judged alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratolake.llm.columns import split_words
from stratolake.settings import staged
from stratolake.sources import tables

REPEAT_WORDS = 8
MAX_FALSE_REJECTION = 0.03
ERROR = 0.05
LEAST_CATCH = 0.05
# Good texts that each rule of a proposed set may reject, as a share of the proposing half.
ALLOWANCES = [0.01, 0.005, 0.002, 0.0]
QUANTILES = [0.5, 0.6, 0.7, 0.75, 0.8, 0.84, 0.88, 0.9, 0.92, 0.94, 0.95, 0.96, 0.97, 0.98, 0.985, 0.99, 0.995]
MEASURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def text_measures(documents: DataFrame) -> DataFrame:
    """Add the text's counts: words, their characters, symbols, lines, repeated lines and repeated words."""
    size = REPEAT_WORDS
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select("*", split_words(text).alias("_words"), lines.alias("_lines")).select(
        *documents.columns,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    starts = F.when(F.size("_hashes") >= size, F.sequence(F.lit(1), F.size("_hashes") - size + 1)).otherwise(F.array().cast("array<int>"))
    windows = counted.withColumn("_windows", F.transform(starts, lambda i: F.xxhash64(F.slice("_hashes", i, size)))).drop("_hashes")
    # Only texts with a repeated window need the sorted list that shows which ones.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    listed = F.when(repeats, F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ranked = windows.withColumn("_sorted", listed).drop("_windows")

    def again(entry: Column, k: Column) -> Column:
        follows = F.get("_sorted", k + 1)["h"] == entry["h"]
        precedes = F.get("_sorted", k - 1)["h"] == entry["h"]
        return F.when(F.coalesce(follows, F.lit(False)) | F.coalesce(precedes, F.lit(False)), entry["i"])

    places = F.array_sort(F.filter(F.transform("_sorted", again), lambda i: i.isNotNull()))
    placed = ranked.withColumn("_places", places).drop("_sorted")
    # Each repeated window covers its words up to the next one's start.
    covers = F.transform("_places", lambda p, k: F.least(F.lit(size), F.coalesce(F.get("_places", k + 1) - p, F.lit(size))))
    total = F.aggregate(covers, F.lit(0), lambda a, b: a + b)
    return placed.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("long")).drop("_places")


def fails_base_check() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def _log_factorial(n: Column) -> Column:
    """ln(n!), by Stirling's series from 20 on."""
    n = n.cast("double")
    series = n * F.log(n) - n + 0.5 * F.log(2 * math.pi * n) + 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    return F.when(n < 20, F.log(F.factorial(n.cast("int")).cast("double"))).otherwise(series)


def chance_of_at_most(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial over n trials, for k up to the mean.

    Terms shrink from k downwards; those more than twelve standard deviations
    away are below double precision.
    """
    at_k = F.exp(
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log1p(-rate)
    )
    reach = F.least(k, F.ceil(12 * F.sqrt(n * rate) + 60)).cast("int")
    steps = F.when(reach > 0, F.sequence(F.lit(0), reach - 1)).otherwise(F.array().cast("array<int>"))

    def add(seen: Column, j: Column) -> Column:
        term = seen["term"] * (k - j) / (n - k + j + 1) * ((1 - rate) / rate)
        return F.struct(term.alias("term"), (seen["total"] + term).alias("total"))

    one = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    return F.when(k > n * rate, F.lit(1.0)).otherwise(at_k * F.aggregate(steps, one, add, lambda seen: seen["total"]))


def proposed_cutoffs(labelled: DataFrame, measures: list[str]) -> DataFrame:
    """Sets of cutoffs, one per stratum and allowance: of, allowance, rules ARRAY<STRUCT<measure, cutoff>>."""
    each = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures))
    values = labelled.select("stratum", "good", each.alias("each")).select("stratum", "good", F.inline("each"))
    tried = values.groupBy(F.col("stratum").alias("of"), F.col("measure").alias("by")).agg(
        F.array_distinct(F.percentile_approx("value", QUANTILES, 10_000)).alias("cutoffs")
    )
    above = F.size(F.filter("cutoffs", lambda c: c < F.col("value")))
    counts = (
        values.join(tried, F.col("stratum").eqNullSafe(F.col("of")) & (F.col("measure") == F.col("by")))
        .groupBy("stratum", "measure", "cutoffs", above.alias("above"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    # A text above k cutoffs is rejected by the first k: add up from the highest count down.
    group = Window.partitionBy("stratum", "measure")
    down = group.orderBy(F.desc("above"))
    shares = [F.try_divide(F.sum(c).over(down), F.sum(c).over(group)).alias(c) for c in ("good", "bad")]
    rejected = counts.select("stratum", "measure", F.get("cutoffs", F.col("above") - 1).alias("cutoff"), *shares).where(F.col("cutoff").isNotNull())
    gain = F.col("bad") - F.coalesce("good", F.lit(0.0))
    return (
        rejected.withColumn("allowance", F.explode(F.array(*map(F.lit, ALLOWANCES))))
        .where((F.col("bad") >= LEAST_CATCH) & (gain > 0) & (F.coalesce("good", F.lit(0.0)) <= F.col("allowance")))
        .groupBy(F.col("stratum").alias("of"), "allowance", "measure")
        .agg(F.max_by("cutoff", F.struct(gain, F.col("cutoff"))).alias("cutoff"))
        .groupBy("of", "allowance")
        .agg(F.array_sort(F.collect_list(F.struct("measure", "cutoff"))).alias("rules"))
    )


def safe_cutoffs(labelled: DataFrame, measures: list[str]) -> DataFrame:
    """The best safe set of cutoffs of every stratum that has one: stratum, measure, cutoff.

    ``labelled`` has stratum, good (BOOLEAN), proposes (BOOLEAN, the half) and
    one column per measure.
    """
    sets = proposed_cutoffs(labelled.where("proposes"), measures)
    value = F.create_map(*(x for m in measures for x in (F.lit(m), F.col(m))))
    tested = labelled.where("NOT proposes").join(sets, F.col("stratum").eqNullSafe(F.col("of"))).withColumn(
        "rejected", F.exists("rules", lambda rule: F.coalesce(F.try_element_at(value, rule["measure"]) > rule["cutoff"], F.lit(False)))
    )
    counts = tested.groupBy("stratum", "allowance", "rules").agg(
        F.count_if("good").alias("good"), F.count_if(F.col("good") & F.col("rejected")).alias("good_rejected"),
        F.count_if(~F.col("good")).alias("bad"), F.count_if(~F.col("good") & F.col("rejected")).alias("bad_rejected"),
    )
    # One row per stratum and allowance.
    proven = counts.withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))).where(
        chance_of_at_most(F.col("good_rejected"), F.col("good"), MAX_FALSE_REJECTION) <= ERROR / F.col("tests")
    )
    gain = F.coalesce(F.try_divide("bad_rejected", "bad"), F.lit(0.0)) - F.try_divide("good_rejected", "good")
    best = proven.groupBy("stratum").agg(F.max_by("rules", F.struct(gain, -F.col("allowance"))).alias("rules"))
    return best.select("stratum", F.inline("rules"))


def apply_cutoffs(measured: DataFrame, cutoffs: DataFrame, measures: list[str]) -> Column:
    """Whether a row passes the rules of its stratum; a measure without a cutoff there rejects nothing.

    The cutoffs come to the driver: one number per stratum and measure.
    """
    found: dict[str, dict[str | None, float]] = {}
    for row in cutoffs.collect():
        found.setdefault(row.measure, {})[row.stratum] = row.cutoff
    passes = F.lit(True)
    for measure in measures:
        own = found.get(measure)
        if own:
            unnamed = F.lit(own.pop(None, None)).cast("double")
            table = F.create_map(*(F.lit(x) for pair in sorted(own.items()) for x in pair)).cast("map<string,double>")
            cutoff = F.when(F.col("stratum").isNull(), unnamed).otherwise(F.try_element_at(table, F.col("stratum")))
            passes = passes & F.coalesce(F.col(measure) <= cutoff, F.lit(True))
    return passes


def judge(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure every document, learn the cutoffs from ``labels`` (doc_id, quality) and add base_failed and kept."""
    counted = text_measures(documents.select("doc_id", "text", F.col("lang").alias("stratum"))).drop("text")
    measured = staged(counted.withColumn("base_failed", fails_base_check()), "measures").withColumns(
        {name: F.try_divide(part, whole) for name, (part, whole) in MEASURES.items()}
    )
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 1).alias("good"))
    taught = measured.where(~F.col("base_failed")).join(known, "doc_id").withColumn("proposes", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    passes = apply_cutoffs(measured, safe_cutoffs(taught, list(MEASURES)), list(MEASURES))
    return measured.withColumn("kept", ~F.col("base_failed") & passes)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = judge(tables.read_table(spark, tables_dir, "documents"), tables.read_table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
