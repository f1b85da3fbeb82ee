"""Byte-level language model by context-tree weighting.

Each byte is coded as eight binary choices.  Every context of up to ``DEPTH``
earlier bytes keeps, for each choice, how often it went either way in the
training texts; the Krichevsky-Trofimov estimate turns the counts into a
probability.  A context's weighted probability mixes its own estimate with
those of its longer contexts in equal parts, which gives every depth its share
by how well it predicted the training texts.

Spark counts the byte sequences of all training texts and weighs the contexts
from the longest to the shortest.  The model is a table and holds every context
seen; where a text has an unseen one, the next shorter one predicts.  The scores
of the ``FREQUENT_SEQUENCES`` most frequent sequences go to every task, and all
other sequences of the texts meet the table in a join.

Texts are scored as lower-cased words joined by single spaces with a line feed
at the end.  Beside the model's score stands a smoothed word-frequency score.
Words are told apart by 64-bit hashes.

Defined results: null, empty and blank texts consist of the end alone; rows
without an id are left out; without training texts every choice has
probability one half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.textbytes import lower_ascii, mix, prefix_sums, span_hashes, text_slices, word_spans
from stratolake.settings import staged
from stratolake.sources import tables

DEPTH = 4
FREQUENT_SEQUENCES = 300_000
FREQUENT_WORDS = 200_000
SMOOTHING = 0.1
_SLOTS = 1 << 21
_UNSEEN = 8 * math.log10(0.5)


def _stream(data: np.ndarray, bounds: np.ndarray, spans: tuple[np.ndarray, ...], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The coded sequences of ``depth`` context bytes and one more, and the row of each."""
    starts, ends, rows = spans
    rows_count = len(bounds) - 1
    lengths = ends - starts
    coded = np.bincount(rows, lengths + 1, rows_count).astype(np.int64)
    coded[coded == 0] = 1
    opens = np.r_[0, np.cumsum(coded + depth)]
    out = np.full(opens[-1], 10, np.uint8)
    if len(starts):
        before = np.r_[0, np.cumsum(lengths + 1)]
        of_row = np.r_[0, np.cumsum(np.bincount(rows, lengths + 1, rows_count))].astype(np.int64)
        target = opens[rows] + depth + before[:-1] - of_row[rows]
        inner = np.arange(lengths.sum()) - np.repeat(np.r_[0, np.cumsum(lengths)][:-1], lengths)
        out[np.repeat(target, lengths) + inner] = data[np.repeat(starts, lengths) + inner]
        followed = np.flatnonzero(rows[1:] == rows[:-1])
        out[target[followed] + lengths[followed]] = 32
    grams = np.zeros(max(len(out) - depth, 0), np.uint64)
    for k in range(depth + 1):
        grams = (grams << np.uint64(8)) | out[k : k + len(grams)]
    place = np.arange(len(grams)) - np.repeat(opens[:-1], coded + depth)[: len(grams)]
    owner = np.repeat(np.arange(rows_count), coded + depth)[: len(grams)]
    whole = place < coded[owner]
    return grams[whole], owner[whole]


def _node(depth: int, key: Column) -> Column:
    """Number of the node that the key has at ``depth``; a key ends with the context and a place in the binary tree over bytes."""
    return key.bitwiseAND(F.lit((1 << (8 * depth + 8)) - 1)).bitwiseOR(F.lit(depth << 56))


def _choices(depths: list[int]) -> Column:
    """The eight choices that code the last byte of the sequence ``key``: choice, way taken, and depth and node of each context."""
    context, last = F.col("key").bitwiseAND(F.lit(~255)), F.col("key").bitwiseAND(F.lit(255))
    return F.array(
        *(
            F.struct(
                F.lit(k).alias("choice"),
                F.shiftright(last, 7 - k).bitwiseAND(F.lit(1)).alias("way"),
                F.lit(depth).alias("depth"),
                _node(depth, context.bitwiseOR(F.shiftright(last.bitwiseOR(F.lit(256)), 8 - k))).alias("node"),
            )
            for k in range(8)
            for depth in depths
        )
    )


def _log_gamma(x: Column) -> Column:
    """ln of the gamma function for x >= 1/2, by Stirling's series eight steps up."""
    steps = F.log(x * (x + 1) * (x + 2) * (x + 3)) + F.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    y = x + 8
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y) - steps


def _weigh(grams: DataFrame, depth: int) -> DataFrame:
    """The model: for every node the probability of a 1 where no longer context is known (node, one)."""
    ones, total = F.col("ones").cast("double"), F.col("total").cast("double")
    estimate = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5) - math.log(math.pi) - _log_gamma(total + 1)
    counted = [F.sum("total").alias("total"), F.sum("ones").alias("ones")]
    choices = grams.select("times", F.inline(_choices([depth]))).select("node", F.col("times").alias("total"), (F.col("times") * F.col("way")).alias("ones"))
    longest = choices.groupBy("node").agg(*counted).withColumn("weighted", estimate).withColumn("own", F.lit(1.0))
    levels = [staged(longest, "contexts")]
    for shorter in reversed(range(depth)):
        summed = levels[0].groupBy(_node(shorter, F.col("node")).alias("node")).agg(*counted, F.sum("weighted").alias("longer"))
        ahead = F.col("longer") - F.col("estimate")
        mixed = F.greatest("longer", "estimate") + F.log1p(F.exp(-F.abs(ahead))) - math.log(2)
        level = summed.withColumn("estimate", estimate).withColumns({"weighted": mixed, "own": 1 / (1 + F.exp(ahead))})
        levels.insert(0, staged(level.drop("longer", "estimate"), "contexts"))
    # ``sure`` is what the shorter contexts add to the prediction, ``left`` the share they leave to longer ones.
    one = (F.col("ones") + 0.5) / (F.col("total") + 1)
    above, model = None, None
    for held, level in enumerate(levels):
        level = level.select("node", one.alias("p"), "own")
        if above is None:
            level = level.withColumns({"sure": F.lit(0.0), "left": F.lit(1.0)})
        else:
            level = level.withColumn("parent", _node(held - 1, F.col("node"))).join(above, "parent")
        known = level.select("node", (F.col("sure") + F.col("left") * F.col("p")).alias("one"))
        model = known if model is None else model.unionByName(known)
        above = level.select(
            F.col("node").alias("parent"),
            (F.col("sure") + F.col("left") * F.col("own") * F.col("p")).alias("sure"),
            (F.col("left") * (1 - F.col("own"))).alias("left"),
        )
    return staged(model, "model")


def _log10(grams: DataFrame, model: DataFrame, depths: list[int]) -> DataFrame:
    """log10 probability of each distinct sequence's last byte after the bytes before it: key, log10.

    Sequences of which the model knows no node are left out; theirs is ``_UNSEEN``.
    """
    choices = grams.select("key", F.inline(_choices(depths)))
    # Contexts of up to one byte are few and every sequence has them, so they go to all tasks.
    few = F.broadcast(model.where(F.col("node") < F.lit(2 << 56)))
    # A sequence makes dozens of choices, which Spark's size estimate of ``choices`` leaves out: it would broadcast them through the driver.
    many = choices.where("depth >= 2").hint("merge")
    found = many.join(model, "node").unionByName(choices.where("depth < 2").join(few, "node"))
    longest = found.repartition("key").groupBy("key", "choice", "way").agg(F.max_by("one", "depth").alias("one"))
    chance = F.when(F.col("way") == 1, F.col("one")).otherwise(1 - F.col("one"))
    return longest.groupBy("key").agg((F.sum(F.log10(chance)) + (8 - F.count(F.lit(1))) * math.log10(0.5)).alias("log10"))


class _Scores:
    """Scores of the frequent sequences, NaN for others; those last asked for are remembered in a table of fixed size."""

    def __init__(self, frequent: np.ndarray, logs: np.ndarray):
        self._frequent, self._logs = frequent, logs
        self._keys = np.full(_SLOTS, np.iinfo(np.uint64).max, np.uint64)
        self._values = np.zeros(_SLOTS)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        slots = (mix(grams) & np.uint64(_SLOTS - 1)).astype(np.int64)
        values = self._values[slots]
        missing = np.flatnonzero(self._keys[slots] != grams)
        if len(missing):
            new, at = np.unique(grams[missing], return_inverse=True)
            scores = np.full(len(new), np.nan)
            if len(self._frequent):
                found = np.minimum(np.searchsorted(self._frequent, new), len(self._frequent) - 1)
                scores = np.where(self._frequent[found] == new, self._logs[found], np.nan)
            values[missing] = scores[at]
            places = (mix(new) & np.uint64(_SLOTS - 1)).astype(np.int64)
            self._keys[places], self._values[places] = new, scores
        return values


def _count(texts: DataFrame, depth: int | None = None) -> DataFrame:
    """How often each byte sequence, or without a depth each word, occurs: key, times."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, times = [], []
            for _, _, data, bounds in text_slices(batch.column("text")):
                data = lower_ascii(data)
                spans = word_spans(data, bounds)
                if depth is None:
                    found = span_hashes(prefix_sums(data), spans[0], spans[1]) if len(spans[0]) else np.zeros(0, np.uint64)
                else:
                    found, _ = _stream(data, bounds, spans, depth)
                some, count = np.unique(found, return_counts=True)
                keys.append(some)
                times.append(count)
            if keys:
                some, at = np.unique(np.concatenate(keys), return_inverse=True)
                total = np.bincount(at, np.concatenate(times), len(some)).astype(np.int64)
                yield pa.record_batch([pa.array(some.astype(np.int64)), pa.array(total)], names=["key", "times"])

    return texts.select("text").mapInArrow(convert, "key BIGINT, times BIGINT").groupBy("key").agg(F.sum("times").alias("times"))


def train(texts: DataFrame, depth: int = DEPTH) -> tuple[DataFrame, DataFrame]:
    """Fit a model with contexts of up to ``depth`` bytes (at most 6) to all the texts.

    Returns the model and the scores of its most frequent sequences (key, log10).
    """
    grams = staged(_count(texts, depth), "byte-sequences")
    model = _weigh(grams, depth)
    return model, _log10(grams.orderBy(F.desc("times"), "key").limit(FREQUENT_SEQUENCES), model, [depth])


def _uses(keys: np.ndarray, rows: np.ndarray, count: int) -> pa.ListArray:
    """For each of ``count`` rows the list of its distinct keys and how often it has them."""
    by = np.lexsort((keys, rows))
    keys, rows = keys[by], rows[by]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    places = np.flatnonzero(new)
    pairs = [pa.array(keys[places].astype(np.int64)), pa.array(np.diff(np.r_[places, len(keys)]).astype(np.int64))]
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(rows[places], np.arange(count + 1)).astype(np.int32)), pa.StructArray.from_arrays(pairs, names=["key", "uses"])
    )


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The fold kept from training: a tenth of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 10 == 0


def score(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score every document after learning from ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score, n_coded (bytes
    coded) and score (log10 of the text's probability under the model).
    """
    documents = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    words = staged(_count(training), "word-counts")
    total = words.agg(F.coalesce(F.sum("times"), F.lit(0)).alias("words"), F.count(F.lit(1)).alias("distinct")).first()
    ends = training.count()
    train_tokens, distinct = total["words"] + ends, total["distinct"] + (ends > 0)
    top = words.orderBy(F.desc("times"), "key").limit(FREQUENT_WORDS).toArrow()
    frequent, times = top.column("key").to_numpy().astype(np.uint64), top.column("times").to_numpy()
    order = np.argsort(frequent)
    model, sequences = train(training)
    scores_of = sequences.toArrow().sort_by("key")
    known = scores_of.column("key").to_numpy().astype(np.uint64), scores_of.column("log10").to_numpy()
    shared = documents.sparkSession.sparkContext.broadcast((known, frequent[order], times[order]))
    names = ["doc_id", "n_words", "n_frequent", "frequent_score", "n_coded", "frequent_sequences", "rare", "rare_sequences"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, common, uses = shared.value
        logs, scores = np.log10(uses + SMOOTHING), _Scores(*known)
        for batch in batches:
            for start, stop, data, bounds in text_slices(batch.column("text")):
                count, data = stop - start, lower_ascii(data)
                spans = word_spans(data, bounds)
                rows = spans[2]
                hashes = span_hashes(prefix_sums(data), spans[0], spans[1]) if len(rows) else np.zeros(0, np.uint64)
                held = np.zeros(len(hashes), bool)
                if len(common):
                    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    held = common[at] == hashes
                    base = np.bincount(rows[held], logs[at[held]], count)
                else:
                    base = np.zeros(count)
                grams, of = _stream(data, bounds, spans, DEPTH)
                values = scores(grams)
                rare = np.isnan(values)
                columns = [
                    batch.column("doc_id").slice(start, count).cast(pa.int64()),
                    pa.array(np.bincount(rows, minlength=count)),
                    pa.array(np.bincount(rows[held], minlength=count)),
                    pa.array(base.astype(np.float64)),
                    pa.array(np.bincount(of, minlength=count)),
                    pa.array(np.bincount(of[~rare], values[~rare], count).astype(np.float64)),
                    # Rare words and sequences leave as (key, uses) lists and meet their counts and scores in joins.
                    _uses(hashes[~held], rows[~held], count),
                    _uses(grams[rare], of[rare], count),
                ]
                yield pa.record_batch(columns, names=names)

    schema = (
        "doc_id BIGINT, n_words BIGINT, n_frequent BIGINT, frequent_score DOUBLE, n_coded BIGINT, frequent_sequences DOUBLE, "
        "rare ARRAY<STRUCT<key: BIGINT, uses: BIGINT>>, rare_sequences ARRAY<STRUCT<key: BIGINT, uses: BIGINT>>"
    )
    scored = staged(documents.mapInArrow(convert, schema), "scores")
    rare = scored.select("doc_id", F.inline("rare")).join(words, "key", "left")
    seen = F.coalesce("times", F.lit(0))
    looked_up = rare.groupBy("doc_id").agg(
        F.sum(F.col("uses") * F.log10(seen + SMOOTHING)).alias("rare_score"),
        F.sum(F.when(seen > 0, F.col("uses")).otherwise(0)).alias("n_rare_known"),
    )
    used = scored.select("doc_id", F.inline("rare_sequences"))
    scores = _log10(used.select("key").distinct(), model, list(range(DEPTH + 1)))
    predicted = used.join(scores, "key", "left").groupBy("doc_id").agg(
        F.sum(F.col("uses") * F.coalesce("log10", F.lit(_UNSEEN))).alias("rare_sequences_score")
    )
    tokens = F.col("n_words") + 1
    whole = float(np.log10(train_tokens + SMOOTHING * (distinct + 1)))
    return (
        scored.drop("rare", "rare_sequences")
        .join(looked_up, "doc_id", "left")
        .join(predicted, "doc_id", "left")
        .select(
            "doc_id",
            tokens.alias("n_tokens"),
            (F.col("n_frequent") + F.coalesce("n_rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) + float(np.log10(ends + SMOOTHING)) - tokens * whole
            ).alias("base_score"),
            "n_coded",
            (F.col("frequent_sequences") + F.coalesce("rare_sequences_score", F.lit(0.0))).alias("score"),
        )
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model that has not seen the held-out tenth."""
    documents = tables.read_table(spark, tables_dir, "documents")
    scored = score(documents, documents.where(~is_held_out()))
    bits = -F.col("score") / F.log10(F.lit(2.0)) / F.col("n_coded")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", bits.alias("bits_per_byte")
    )
