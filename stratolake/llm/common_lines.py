"""Removal of lines that many documents share, such as licence notes and page furniture.

Lines are compared by key: without blanks at both ends, and A-Z in lower case.
Each document sends the 64-bit hashes of its distinct keys, and a count of
documents per hash follows.  The hashes are dealt to shards of bounded size, and
a minimal perfect hash gives every one of a shard's lines a slot in two compact
arrays: fingerprints, which tell a line of the index from any other, and counts.

Documents probe the arrays instead of joining their lines.  They are dealt into
groups; a group asks once for each hash, however many of its documents have the
line, and gets back the hashes that are too common.  So a line that every
document has costs one row per group.

Defined results: a null or empty text is one empty line; lines with short keys
always stay; every row counts as a document, repeated rows and rows without an
id too; an empty table gives an empty one.  Other columns of the input are
ignored, whatever their names.  Two lines whose 64-bit hashes are equal count as
one line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.textbytes import lower_ascii, mix, prefix_sums, span_hashes, text_slices, word_spans
from stratolake.settings import staged
from stratolake.sources import tables

SHARD_LINES = 1 << 20
_LEVEL_STEP = 0x9E3779B97F4A7C55
_NEWLINE = ord("\n")


# ------------------------------------------------------------------ minimal perfect hash


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    shifted = keys + np.uint64((level + 1) * _LEVEL_STEP % (1 << 64))
    return (mix(shifted) % np.uint64(size)).astype(np.int64)


def build_levels(keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bits of a minimal perfect hash of distinct 64-bit keys, and the size of each of its levels.

    A level sets the bit of every key that has its place to itself and passes
    the others on; a key's slot is the number of set bits before its own.
    """
    bits, sizes = [np.zeros(0, bool)], []
    while len(keys):
        size = 2 * len(keys) + 1
        at = _places(keys, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        bits.append(alone)
        sizes.append(size)
        keys = keys[~alone[at]]
    return np.concatenate(bits), sizes


def find_slots(keys: np.ndarray, bits: np.ndarray, sizes: list[int]) -> np.ndarray:
    """The slot of each key; keys outside the indexed set get any slot, or -1."""
    ranks, slots, start = np.cumsum(bits) - 1, np.full(len(keys), -1), 0
    left = np.arange(len(keys))
    for level, size in enumerate(sizes):
        at = start + _places(keys[left], level, size)
        hit = bits[at]
        slots[left[hit]] = ranks[at[hit]]
        left, start = left[~hit], start + size
    return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.uint32)


# ------------------------------------------------------------------ lines of texts


def _lines(data: np.ndarray, bounds: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and key hash of every line, and whether its key is long enough to count."""
    breaks = np.flatnonzero(data == _NEWLINE)
    starts, ends = np.sort(np.r_[bounds[:-1], breaks + 1]), np.sort(np.r_[breaks, bounds[1:]])
    per_row = 1 + np.diff(np.searchsorted(breaks, bounds))
    rows = np.repeat(np.arange(len(per_row)), per_row)
    word_starts, word_ends, _ = word_spans(data, bounds)
    first, after = np.searchsorted(word_starts, starts), np.searchsorted(word_ends, ends, "right")
    keyed = np.flatnonzero(after > first)
    hashes, counts = np.zeros(len(starts), np.uint64), np.zeros(len(starts), bool)
    if len(keyed):
        low, high = word_starts[first[keyed]], word_ends[after[keyed] - 1]
        hashes[keyed] = span_hashes(prefix_sums(lower_ascii(data)), low, high)
        chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        counts[keyed] = chars[high] - chars[low] >= max(1, min_chars)
    return starts, ends, rows, hashes, counts


def document_lines(documents: DataFrame, min_chars: int = 1) -> DataFrame:
    """The distinct line hashes of every document: place (an even deal of the rows) and lines ARRAY<BIGINT>."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, bounds in text_slices(batch.column("text")):
                _, _, rows, hashes, counts = _lines(data, bounds, min_chars)
                rows, hashes = rows[counts], hashes[counts]
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                offsets = np.searchsorted(rows[new], np.arange(stop - start + 1)).astype(np.int32)
                lines = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[new].view(np.int64)))
                yield pa.record_batch([batch.column("place").slice(start, stop - start), lines], names=["place", "lines"])

    return documents.select(_place().alias("place"), "text").mapInArrow(convert, "place BIGINT, lines ARRAY<BIGINT>")


def _place():
    return F.xxhash64("doc_id", "text")


# ------------------------------------------------------------------ index


def line_index(counted: DataFrame, shards: int) -> DataFrame:
    """The sharded index of line hashes: one row per shard with its perfect hash and both arrays.

    ``counted`` has line and documents, one row per line.  Counts take as few
    bytes as the shard's largest one needs.
    """

    def build(shard: pa.Table) -> pa.Table:
        keys = shard.column("line").to_numpy().view(np.uint64)
        bits, sizes = build_levels(keys)
        slots = find_slots(keys, bits, sizes)
        prints, counts = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int64)
        prints[slots], counts[slots] = _fingerprints(keys), shard.column("documents").to_numpy()
        counts = counts.astype(np.min_scalar_type(counts.max()))
        packed = [np.packbits(bits).tobytes(), prints.tobytes(), counts.tobytes()]
        return pa.table(
            [shard.column("shard").slice(0, 1), pa.array([sizes], pa.list_(pa.int64())), *([p] for p in packed), pa.array([counts.itemsize], pa.int32())],
            names=["shard", "sizes", "bits", "fingerprints", "counts", "count_bytes"],
        )

    return counted.withColumn("shard", F.pmod("line", F.lit(shards))).groupBy("shard").applyInArrow(
        build, "shard BIGINT, sizes ARRAY<BIGINT>, bits BINARY, fingerprints BINARY, counts BINARY, count_bytes INT"
    )


def common_among(asked: DataFrame, index: DataFrame, shards: int, min_documents: int) -> DataFrame:
    """The rows of ``asked`` (group, line) whose line the index counts in ``min_documents`` documents or more."""

    def probe(rows: pa.Table, shard: pa.Table) -> pa.Table:
        wanted = rows.select(["group", "line"])
        if not len(rows) or not len(shard):
            return wanted.slice(0, 0)
        held = shard.to_pylist()[0]
        keys = rows.column("line").to_numpy().view(np.uint64)
        bits = np.unpackbits(np.frombuffer(held["bits"], np.uint8), count=sum(held["sizes"])).view(bool)
        slots = find_slots(keys, bits, held["sizes"])
        known = (slots >= 0) & (np.frombuffer(held["fingerprints"], np.uint32)[slots] == _fingerprints(keys))
        counts = np.frombuffer(held["counts"], f"<u{held['count_bytes']}")[slots]
        return wanted.filter(pa.array(known & (counts >= min_documents)))

    by_shard = asked.withColumn("shard", F.pmod("line", F.lit(shards))).groupBy("shard")
    return by_shard.cogroup(index.groupBy("shard")).applyInArrow(probe, "group BIGINT, line BIGINT")


# ------------------------------------------------------------------ removal


def without_common_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Drop lines whose key has ``min_chars`` code points and occurs in ``min_documents`` documents or more.

    Returns doc_id, n_lines (before), n_dropped and kept, the other lines joined by line feeds.
    """
    spark = documents.sparkSession
    lines = staged(document_lines(documents, min_chars), "lines")
    total = lines.agg(F.sum(F.size("lines"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_LINES))
    group = F.pmod("place", F.lit(shards)).alias("group")
    asked = staged(
        lines.select(group, F.explode("lines").alias("line")).groupBy("group", "line").agg(F.count(F.lit(1)).alias("documents")), "line-groups"
    )
    index = line_index(asked.groupBy("line").agg(F.sum("documents").alias("documents")), shards)
    common = common_among(asked, index, shards, min_documents)
    texts = documents.select(F.pmod(_place(), F.lit(shards)).alias("group"), F.lit(None).cast("long").alias("line"), "doc_id", "text")
    dealt = texts.unionByName(common, allowMissingColumns=True).repartition(shards, "group")
    # Each task first reads the common lines of its groups, then their documents.
    return dealt.sortWithinPartitions(F.col("line").isNull()).mapInArrow(
        _drop_lines(min_chars), "doc_id BIGINT, n_lines BIGINT, n_dropped BIGINT, kept STRING"
    )


def _drop_lines(min_chars: int):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(0, np.uint64)
        for batch in batches:
            answers = batch.column("line").drop_null()
            if len(answers):
                common = np.union1d(common, answers.to_numpy().view(np.uint64))
            batch = batch.slice(len(answers))
            for start, stop, data, bounds in text_slices(batch.column("text")):
                starts, ends, rows, hashes, counts = _lines(data, bounds, min_chars)
                stays = ~(counts & np.isin(hashes, common))
                # A kept line takes the line feed before it along, except the first kept one of its text.
                kept = np.flatnonzero(stays)
                follows = np.r_[False, rows[kept][1:] == rows[kept][:-1]][: len(kept)]
                begins = starts[kept] - follows
                sizes = ends[kept] - begins
                offsets = np.r_[0, np.cumsum(sizes)].astype(np.int64)
                text = data[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)]
                per_row = np.searchsorted(rows[kept], np.arange(stop - start + 1))
                column = pa.Array.from_buffers(pa.large_string(), stop - start, [None, pa.py_buffer(offsets[per_row]), pa.py_buffer(text)])
                yield pa.record_batch(
                    [
                        batch.column("doc_id").slice(start, stop - start).cast(pa.int64()),
                        pa.array(np.bincount(rows, minlength=stop - start)),
                        pa.array(np.bincount(rows[~stays], minlength=stop - start)),
                        column.cast(pa.string()),
                    ],
                    names=["doc_id", "n_lines", "n_dropped", "kept"],
                )

    return convert


def document_lines_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many lines ten or more documents share, and the digest of what is left."""
    left = without_common_lines(tables.read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
