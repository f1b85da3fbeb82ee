"""Byte-pair encoding and decoding of a text column with a given vocabulary.

Each word's symbols form a doubly linked list and its mergeable neighbours a
priority queue ordered by merge rank, then position.  A merge leaves outdated
queue entries behind; they are recognised by their symbols and skipped.
Decoding looks every id up in the vocabulary and joins the strings.

The vocabulary file has a fixed size and reaches the executors as a broadcast.
Texts are cut at white space, which no token crosses, and each task remembers
the ids of the words it has seen, so a word is merged about once per task.

Defined results: a null text encodes as an empty one (no tokens, decoded text
empty); repeated rows give repeated results; an empty table gives an empty one.
Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratolake.llm.textbytes import text_slices
from stratolake.sources import tables

REMEMBERED_WORDS = 200_000
_CONTROLS_SPLIT_TREATS_AS_SPACE = re.compile("[\x1c-\x1f]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class _Remembered(dict):
    """Results of ``compute`` by key, forgotten together once there are too many."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class WordPairTokenizer:
    """Encoder and decoder for a lower-casing byte-level BPE vocabulary with word-end symbols."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self._end = spec["model"].get("end_of_word_suffix") or ""
        self._specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: s for s, i in vocabulary.items()} | {i: s for s, i in self._specials.items()}
        self._strings = np.array([strings.get(i, "").encode() for i in range(max(strings) + 1)], dtype=object)
        self._merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        symbols = _byte_symbols()
        self._inner = [vocabulary[s] for s in symbols]
        self._last = [vocabulary[s + self._end] for s in symbols]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(split["pattern"]["Regex"])
        self._special = re.compile("(" + "|".join(map(re.escape, self._specials)) + ")")
        self._of_piece = _Remembered(self._merge_piece)
        self._of_word = _Remembered(self._encode_part)

    def _merge_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "surrogatepass")
        symbols = [self._inner[b] for b in data[:-1]] + [self._last[data[-1]]]
        return struct.pack(f"<{len(merged := self.merge(symbols))}I", *merged)

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to one word's symbol ids, lowest rank first and leftmost among equals."""
        merges, count = self._merges, len(symbols)
        queue = []
        for i in range(count - 1):
            pair = (symbols[i], symbols[i + 1])
            if pair in merges:
                queue.append((merges[pair], i, pair))
        if not queue:
            return symbols
        heapq.heapify(queue)
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        while queue:
            (_, merged), i, (left, right) = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= count or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            following, previous = after[j], before[i]
            after[i] = following
            if following < count:
                before[following] = i
                pair = (merged, symbols[following])
                if pair in merges:
                    heapq.heappush(queue, (merges[pair], i, pair))
            if previous >= 0:
                pair = (symbols[previous], merged)
                if pair in merges:
                    heapq.heappush(queue, (merges[pair], previous, pair))
        return [s for s in symbols if s >= 0]

    def _encode_part(self, text: str) -> bytes:
        """Ids of a text; it may be a single word or hold any white space."""
        out = []
        for part in self._special.split(text) if "<" in text else [text]:
            if part in self._specials:
                out.append(struct.pack("<I", self._specials[part]))
            elif part:
                # One character at a time: the vocabulary's lower case knows no word-final sigma.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out.extend(map(self._of_piece.__getitem__, self._pieces.findall(plain)))
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if _CONTROLS_SPLIT_TREATS_AS_SPACE.search(text):
            return self._encode_part(text)
        return b"".join(map(self._of_word.__getitem__, text.split()))

    def decode(self, ids: bytes) -> bytes:
        """The tokens' vocabulary strings joined by spaces, in UTF-8."""
        return b" ".join(self._strings[np.frombuffer(ids, "<u4")].tolist())


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordPairTokenizer:
    return WordPairTokenizer(definition)


def round_trip(texts: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode it again: (key, tokens BINARY, decoded STRING).

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers, the
    layout of packed training files.
    """
    with open(vocabulary_file, encoding="utf-8") as source:
        shared = texts.sparkSession.sparkContext.broadcast(source.read())
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = pa.schema([("key", pa.int64()), ("tokens", pa.binary()), ("decoded", pa.string())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for start, stop, _, _ in text_slices(batch.column("text"), 1 << 20):
                part = batch.slice(start, stop - start)
                ids = [tokenizer.encode(t) for t in part.column("text").to_pylist()]
                decoded = pa.array([tokenizer.decode(i) for i in ids], pa.binary()).cast(pa.string())
                yield pa.record_batch([part.column("key").cast(pa.int64()), pa.array(ids, pa.binary()), decoded], schema=schema)

    return rows.mapInArrow(convert, "key BIGINT, tokens BINARY, decoded STRING").withColumnRenamed("key", key)


def token_digests(texts: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document the token count and SHA-256 digests of its ids and of its decoded text."""
    coded = round_trip(texts, vocabulary_file)
    return coded.select(
        "doc_id",
        (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def default_vocabulary_file() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return counts and digests for comparing tokenizations."""
    return token_digests(tables.read_table(spark, tables_dir, "documents"), default_vocabulary_file())
