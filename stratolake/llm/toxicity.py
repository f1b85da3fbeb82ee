"""Toxic-span tagging with a linear-chain conditional random field, summed up to document scores.

Words are tagged clean or toxic.  A word's features are the word itself and
its beginnings and endings, hashed; the chain adds weights for neighbouring
tags.  Documents carry one label each, so token labels for training come from
word statistics: in a toxic document a word counts as toxic if one of its
features occurs in toxic documents nearly alone.

Scoring runs forward and backward over every word of every text.  The words'
toxic probabilities (marginals) add up to the expected number of toxic words,
and a logistic curve fitted on the training documents turns that into a score
from 0 to 1.  Words above one half form the reported spans.

Training uses at most ``TRAIN_DOCUMENTS`` labelled documents of each class,
chosen by a hash of their id; the fitted model has a fixed size.

Defined results: null and empty texts have no words and get the model's score
for zero toxic words; rows without an id are scored like any other; documents
without a label, or with a null one, are never used for training.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.textbytes import lower_ascii, prefix_sums, span_hashes, text_slices
from stratolake.sources import tables

TRAIN_DOCUMENTS = 1000
FEATURE_BITS = 20
COMMON_IN_TOXIC = 0.02  # rarer features may only mark copies of one toxic text
AFFIX_BYTES = (3, 4, 5, 6, 7, 8, 10)
TOXIC_FROM = 0.7
_SEGMENT = 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Tagger:
    """Feature weights, the 2x2 tag-to-tag weights, and the logistic curve of the document score."""

    weights: np.ndarray
    links: np.ndarray
    curve: np.ndarray


def _tokens(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each run of letters and digits, and the lower-cased bytes they index."""
    inside = _LETTER[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def _lower(data: np.ndarray) -> np.ndarray:
    """Lower case for ASCII and Western European letters, keeping every offset."""
    data = lower_ascii(data)
    wide = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[wide] += 0x20
    return data


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A column of hashed features per word: itself, then each beginning and ending that is shorter than it."""
    sums, size = prefix_sums(data), ends - starts
    columns = [span_hashes(sums, starts, ends)]
    for k in AFFIX_BYTES:
        shorter = size > k
        cut = np.minimum(k, size)
        columns.append(np.where(shorter, span_hashes(sums, starts, starts + cut) + np.uint64(11), np.uint64(0)))
        if k <= 8:
            columns.append(np.where(shorter, span_hashes(sums, ends - cut, ends) + np.uint64(23), np.uint64(0)))
    hashed = np.stack(columns) >> np.uint64(64 - FEATURE_BITS)
    hashed[np.stack(columns) == 0] = 0
    return hashed.astype(np.int32)


def _marginals(emission: np.ndarray, rows: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Toxic probability of each word and, per word, the joint probabilities of its tag and the next one's.

    ``emission`` is the weight of the toxic tag.  Sequences are cut into equal
    segments that all advance together: first each segment's transfer matrix,
    then the chain over the segments, then the words inside.
    """
    count = len(emission)
    if not count:
        return np.zeros(0), np.zeros((0, 2, 2))
    first_of_row = np.r_[True, rows[1:] != rows[:-1]]
    pace = np.arange(count) - np.flatnonzero(first_of_row)[np.cumsum(first_of_row) - 1]
    opens = pace % _SEGMENT == 0
    segment = np.cumsum(opens) - 1
    segments = segment[-1] + 1
    step = pace % _SEGMENT
    held = np.zeros((segments, _SEGMENT), dtype=bool)
    held[segment, step] = True
    potential = np.ones((segments, _SEGMENT, 2))
    potential[segment, step, 1] = np.exp(np.clip(emission, -30, 30))
    link = np.exp(links)
    begins = first_of_row[opens]

    def advance(state: np.ndarray, t: int) -> np.ndarray:
        """State (..., tag) before word t to the state after it, kept near one."""
        moved = (state @ link) * potential[:, t, None, :] if state.ndim == 3 else (state @ link) * potential[:, t]
        moved /= moved.sum(axis=-1 if state.ndim == 2 else (-1, -2), keepdims=True)
        keep = held[:, t].reshape(-1, *[1] * (state.ndim - 1))
        return np.where(keep, moved, state)

    transfer = np.broadcast_to(np.eye(2), (segments, 2, 2)).copy()
    for t in range(_SEGMENT):
        transfer = advance(transfer, t)
    start = np.array([1.0, 0.0])
    entering, leaving = np.empty((segments, 2)), np.empty((segments, 2))
    place = np.arange(segments) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
    order = np.argsort(place, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(place[order])) + 1)
    for depth, at in enumerate(levels):
        if depth == 0:
            entering[at] = start
        else:
            came = np.einsum("si,sij->sj", entering[at - 1], transfer[at - 1])
            entering[at] = came / came.sum(axis=1, keepdims=True)
    ends = np.r_[begins[1:], True]
    for at in reversed(levels):
        inner = at[~ends[at]]
        leaving[at[ends[at]]] = 0.5
        back = np.einsum("sij,sj->si", transfer[inner + 1], leaving[inner + 1])
        leaving[inner] = back / back.sum(axis=1, keepdims=True)
    forward, backward = np.empty((segments, _SEGMENT, 2)), np.empty((segments, _SEGMENT, 2))
    state = entering
    for t in range(_SEGMENT):
        state = forward[:, t] = advance(state, t)
    state = leaving
    for t in reversed(range(_SEGMENT)):
        backward[:, t] = state
        moved = (potential[:, t] * state) @ link.T
        state = np.where(held[:, t, None], moved / moved.sum(axis=1, keepdims=True), state)
    ahead, behind = forward[segment, step], backward[segment, step]
    tag = ahead * behind
    tag /= tag.sum(axis=1, keepdims=True)
    pairs = np.zeros((count, 2, 2))
    inner = np.flatnonzero(~first_of_row[1:])
    pairs[inner] = ahead[inner, :, None] * link * (potential[segment, step] * behind)[inner + 1, None, :]
    pairs[inner] /= pairs[inner].sum(axis=(1, 2), keepdims=True)
    return tag[:, 1], pairs


def _toxic_words(marginals: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Expected toxic words per document; the faint doubt about each of many clean words doesn't add up."""
    return np.bincount(rows, np.where(marginals > 0.25, marginals, 0.0), count)


def _curve_inputs(expected: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(expected)), np.log(expected + 0.1), np.minimum(expected, 2.0)], axis=1)


def fit_tagger(texts: list[str | None] | pa.Array, toxic: list[int], epochs: int = 8) -> Tagger:
    """Fit the tagger on labelled documents held in memory."""
    labels = np.asarray(toxic, dtype=bool)
    column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
    slices = []
    counts = np.zeros((2, 1 << FEATURE_BITS))
    for start, stop, data, bounds in text_slices(column):
        data = _lower(data) if len(data) else data
        starts, ends, rows = _tokens(data, bounds)
        features = _features(data, starts, ends)
        slices.append((features, rows, start, stop))
        for of_toxic in (False, True):
            chosen = labels[start + rows] == of_toxic
            seen = np.unique((rows[chosen][None, :].astype(np.int64) << FEATURE_BITS) + features[:, chosen])
            counts[int(of_toxic)] += np.bincount(seen & ((1 << FEATURE_BITS) - 1), minlength=1 << FEATURE_BITS)
    rate = (counts + 0.5) / (np.array([[np.sum(~labels)], [np.sum(labels)]]) + 1.0)
    telling = (rate[1] > 12 * rate[0]) & (counts[1] >= max(4, COMMON_IN_TOXIC * labels.sum()))
    telling[0] = False

    weights = np.where(telling, 1.0, 0.0)
    links = np.array([[0.0, -2.0], [0.0, -2.0]])
    squares, link_squares = np.full(len(weights), 1e-3), np.full((2, 2), 1e-3)
    for _ in range(epochs):
        for features, rows, start, _ in slices:
            if not len(rows):
                continue
            wanted = telling[features].any(axis=0) & labels[start + rows]
            tagged, pairs = _marginals(weights[features].sum(axis=0), rows, links)
            slope = np.bincount(features.ravel(), np.tile(wanted - tagged, len(features)), len(weights)) - 1e-3 * weights
            slope[0] = 0.0
            squares += slope**2
            weights += 0.5 * slope / np.sqrt(squares)
            follows = np.flatnonzero(rows[1:] == rows[:-1])
            observed = np.zeros((2, 2))
            np.add.at(observed, (wanted[follows].astype(int), wanted[follows + 1].astype(int)), 1.0)
            slope = observed - pairs.sum(axis=0) - 1e-3 * links
            link_squares += slope**2
            links = links + 0.2 * slope / np.sqrt(link_squares)

    expected = np.zeros(len(labels))
    for features, rows, start, stop in slices:
        tagged, _ = _marginals(weights[features].sum(axis=0), rows, links)
        expected[start:stop] = _toxic_words(tagged, rows, stop - start)
    inputs, curve = _curve_inputs(expected), np.zeros(3)
    for _ in range(60):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        slope = inputs.T @ (labels - guess) - 0.05 * curve
        bend = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + 0.05 * np.eye(3)
        curve = curve + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return Tagger(weights.astype(np.float32), links, curve)


def train(documents: DataFrame, labels: DataFrame) -> Tagger:
    """Fit a tagger on up to ``TRAIN_DOCUMENTS`` documents of each class of ``labels`` (doc_id, toxic).

    One task fits it, so the texts never pass through the driver.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    chosen = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_DOCUMENTS) for kind in (0, 1)
    ]
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if len(batch)]
        if parts:
            rows = pa.Table.from_batches(parts).combine_chunks()
            fitted = fit_tagger(rows.column("text").combine_chunks(), rows.column("toxic").to_pylist())
            yield pa.record_batch([pa.array([pickle.dumps(fitted)], pa.binary())], names=["tagger"])

    fitted = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(fit, "tagger BINARY").first()
    return pickle.loads(fitted.tagger) if fitted else fit_tagger([], [])


def tag(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Score every text: doc_id, score, and the toxic spans as byte offsets (start, end) into the UTF-8 text."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("spans", pa.list_(span))])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, stop, data, bounds in text_slices(batch.column("text")):
                data = _lower(data) if len(data) else data
                starts, ends, rows = _tokens(data, bounds)
                tagged, _ = _marginals(model.weights[_features(data, starts, ends)].sum(axis=0), rows, model.links)
                expected = _toxic_words(tagged, rows, stop - start)
                score = 1 / (1 + np.exp(-np.clip(_curve_inputs(expected) @ model.curve, -30, 30)))
                found = np.flatnonzero(tagged > 0.5)
                offsets = np.searchsorted(rows[found], np.arange(stop - start + 1))
                spans = pa.StructArray.from_arrays(
                    [pa.array((p[found] - bounds[rows[found]]).astype(np.int32)) for p in (starts, ends)], fields=list(span)
                )
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(start, stop - start).cast(pa.int64()),
                        pa.array(score),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans),
                    ],
                    schema=schema,
                )

    return documents.select("doc_id", "text").mapInArrow(convert, "doc_id BIGINT, score DOUBLE, spans ARRAY<STRUCT<start: INT, end: INT>>")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The fold kept from training: a third of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a tagger that has seen no held-out label."""
    documents = tables.read_table(spark, tables_dir, "documents")
    labels = tables.read_table(spark, tables_dir, "labels")
    scored = tag(documents, train(documents, labels.where(~is_held_out())))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "spans",
    )
