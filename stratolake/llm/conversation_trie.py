"""Prefix trie of conversations: which openings are shared, and how much text sharing them saves.

A node is a distinct sequence of first turns.  The trie is found by truncation
peeling: starting at the greatest depth, conversations that end there join the
nodes that are still open, equal sequences merge into one node, the last turn is
stripped, and the stripped sequences are grouped again one level up.  Every
level's figures come from the level below, so one descent finds all nodes and
sums their subtrees.

Conversations are sorted by their turns and dealt out by range, so a node spans
several tasks only if it is an opening of a task's first or last conversation.
Each task peels its own range and passes on what it knows of those border nodes:
at most two rows per task and level.  A second peeling merges them.  A group of
equal conversations, or an opening that most conversations share, is thus spread
over many tasks.

Defined results: a null role or text counts as an empty one; a conversation
without turns (or with null ones) belongs to the root alone; every row counts as
a conversation, repeated rows too; rows without an id are left out; an empty
table has no nodes.  Other columns of the input are ignored, whatever their
names.  Turns are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.llm.textbytes import mix
from stratolake.settings import staged

TASK_TURNS = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C55)
_NOBODY = np.iinfo(np.int64).max

# Columns of a node's sums.
N_CONVS, N_CHILDREN, N_LEAVES, SAVED = range(4)

_NODE = pa.schema([
    ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    # Set on border nodes, and (the parent's key alone) on nodes right below one.
    ("key", pa.int64()), ("parent_key", pa.int64()), ("last_chars", pa.int64()), ("ends", pa.string()), ("ends_from", pa.int64()),
])
_NODE_DDL = ", ".join(f"{f.name} {'STRING' if f.type == pa.string() else 'BIGINT'}" for f in _NODE)
NODE_COLUMNS = _NODE.names[:8]


def gather_turns(turns: DataFrame) -> DataFrame:
    """A turn table (conv_id, turn, role, text) as one row per conversation: conv_id and its turns in order.

    A null turn number comes first; equal ones go by role, then text.
    """
    filled = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    ordered = F.sort_array(F.collect_list(F.struct("turn", *filled)))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: t.dropFields("turn")).alias("turns"))


@dataclass
class Openings:
    """First turns of conversations: a key for equal ones, code points of the last text, and where the opening one turn shorter is."""

    key: np.ndarray
    chars: np.ndarray
    shorter: np.ndarray


@dataclass
class Level:
    """The nodes of one depth.  ``parent`` is a node's place in the level above."""

    depth: int
    opening: np.ndarray
    conv_id: np.ndarray
    sums: np.ndarray
    border: np.ndarray
    ended: np.ndarray
    ended_node: np.ndarray
    parent: np.ndarray


def peel(openings: Openings, opening: np.ndarray, depth: np.ndarray, conv_id: np.ndarray, sums: np.ndarray, border_keys=()) -> list[Level]:
    """All nodes above the given entries, deepest level first.

    An entry is an opening with the smallest id and the sums of what ends
    there.  Border nodes aren't passed on to their parents: their sums stay
    apart for a later peeling, which needs an entry for each of them.
    """
    levels: list[Level] = []
    by_depth = np.argsort(depth, kind="stable")
    deepest = int(depth.max(initial=-1))
    edges = np.searchsorted(depth[by_depth], np.arange(deepest + 2))
    for d in range(deepest, -1, -1):
        ended = by_depth[edges[d] : edges[d + 1]]
        at, least, total = opening[ended], conv_id[ended], sums[ended]
        if levels:
            below = levels[-1]
            rising = np.flatnonzero(~below.border)
            stripped = below.sums[rising]
            stripped[:, N_CHILDREN] = 1
            at = np.r_[at, openings.shorter[below.opening[rising]]]
            least, total = np.r_[least, below.conv_id[rising]], np.r_[total, stripped]
        keys, first, node = np.unique(openings.key[at], return_index=True, return_inverse=True)
        order = np.argsort(node, kind="stable")
        cuts = np.searchsorted(node[order], np.arange(len(keys)))
        merged = np.add.reduceat(total[order], cuts)
        border = np.isin(keys, border_keys)
        merged[~border & (merged[:, N_CHILDREN] == 0), N_LEAVES] = 1
        merged[:, SAVED] += np.where(border, 0, (merged[:, N_CONVS] - 1) * openings.chars[at[first]])
        if levels:
            below.parent[rising] = node[len(ended) :]
        levels.append(
            Level(d, at[first], np.minimum.reduceat(least[order], cuts), merged, border, ended, node[: len(ended)], np.full(len(keys), -1))
        )
    return levels


def _rows(openings: Openings, levels: list[Level], ends: list[dict[int, tuple]]) -> Iterator[pa.RecordBatch]:
    """The levels as rows of ``_NODE``; ``ends`` has digest, ids and smallest id of the conversations that end at a node."""
    nobody = (hashlib.sha256(b"").hexdigest(), None, None)
    for level, above, ended in zip(levels, [*levels[1:], None], ends):
        key = openings.key[level.opening].view(np.int64)
        below_border = np.zeros(len(key), bool)
        parent_key, parent = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
        if above:
            parent_key = openings.key[openings.shorter[level.opening]].view(np.int64)
            parent = above.conv_id[level.parent]
            below_border = level.border | above.border[level.parent]
        digest, ids, ids_from = zip(*(ended.get(i, nobody) for i in range(len(key))))
        yield pa.record_batch(
            [
                pa.array(level.conv_id),
                pa.array(np.full(len(key), level.depth)),
                pa.array(parent, mask=below_border | (above is None)),
                *(pa.array(column) for column in level.sums.T),
                pa.array(digest, pa.string()),
                pa.array(key, mask=~level.border),
                pa.array(parent_key, mask=~below_border),
                pa.array(openings.chars[level.opening]),
                pa.array([text if border else None for text, border in zip(ids, level.border)], pa.string()),
                pa.array(ids_from, pa.int64()),
            ],
            schema=_NODE,
        )


def _ended_ids(level: Level, conv_id: np.ndarray) -> dict[int, tuple]:
    """By node, the conversations that end there: digest and text of their ids, and the smallest."""
    real = conv_id[level.ended] != _NOBODY
    ids, nodes = conv_id[level.ended][real], level.ended_node[real]
    order = np.lexsort((ids, nodes))
    nodes, cuts = np.unique(nodes[order], return_index=True)
    texts = (",".join(map(str, part.tolist())) for part in np.split(ids[order], cuts[1:]))
    return {n: (hashlib.sha256(t.encode()).hexdigest(), t, int(t.split(",", 1)[0])) for n, t in zip(nodes.tolist(), texts)} if len(nodes) else {}


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel one sorted range of conversations; openings of its first and last one are border nodes."""
    table = pa.Table.from_batches([b for b in batches if len(b)] or [], schema=_PATH).combine_chunks()
    if not len(table):
        return
    conv_id = table.column("conv_id").to_numpy()
    hashes, sizes = (table.column(name).chunk(0) for name in ("hashes", "sizes"))
    turns = hashes.value_lengths().to_numpy().astype(np.int64)
    # Every conversation has a place for each of its openings, the one without turns first.
    roots = np.r_[0, np.cumsum(turns + 1)]
    last = roots[1:] - 1
    roots = roots[:-1]
    depth = np.arange(last[-1] + 1) - np.repeat(roots, turns + 1)
    chars, terms = np.zeros(len(depth), np.int64), np.zeros(len(depth), np.uint64)
    chars[depth > 0] = sizes.flatten().to_numpy()
    terms[depth > 0] = mix(hashes.flatten().to_numpy().view(np.uint64) + depth[depth > 0].astype(np.uint64) * _STEP)
    sums = np.cumsum(terms)
    openings = Openings(sums - np.repeat(sums[roots], turns + 1), chars, np.arange(len(depth)) - 1)

    border = np.r_[roots[0] : last[0] + 1, roots[-1] : last[-1] + 1]
    figures = np.zeros((len(last) + len(border), 4), np.int64)
    figures[: len(last), N_CONVS] = 1
    ids = np.r_[conv_id, np.full(len(border), _NOBODY)]
    opening = np.r_[last, border]
    levels = peel(openings, opening, depth[opening], ids, figures, np.unique(openings.key[border]))
    yield from _rows(openings, levels, [_ended_ids(level, ids) for level in levels])


def _peel_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the border nodes of all ranges, which come in the order of the conversations that end at them."""
    parts, digests = [], {}
    for batch in batches:
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if ids is not None:
                if key in digests:
                    digests[key].update(b",")
                digests.setdefault(key, hashlib.sha256()).update(ids.encode())
        parts.append(batch.drop_columns(["ends", "ends_sha256"]))
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    key, parent, chars, depth, conv_id = (
        table.column(name).fill_null(0).to_numpy() for name in ("key", "parent_key", "last_chars", "depth", "conv_id")
    )
    by_key = np.argsort(key)
    shorter = by_key[np.searchsorted(key[by_key], np.where(depth > 0, parent, key))]
    openings = Openings(key.view(np.uint64), chars, shorter)
    sums = np.stack([table.column(name).to_numpy() for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")], axis=1)
    levels = peel(openings, np.arange(len(key)), depth, conv_id, sums)
    for level, rows in zip(levels, _rows(openings, levels, [{} for _ in levels])):
        keys = key[level.opening]
        nobody = hashlib.sha256(b"")
        digest = pa.array([digests.get(k, nobody).hexdigest() for k in keys.tolist()], pa.string())
        columns = dict(zip(rows.schema.names, rows.columns)) | {"ends_sha256": digest, "key": pa.array(keys)}
        yield pa.record_batch(list(columns.values()), schema=_NODE)


_PATH = pa.schema([("conv_id", pa.int64()), ("hashes", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes of the trie of ``conversations`` (conv_id, turns ARRAY<STRUCT<role, text>>).

    Per node: conv_id, its smallest member; depth; the parent's conv_id;
    n_convs, its members; n_children; n_leaves below or at it; saved_tokens,
    the code points that storing shared turns once saves in its subtree; and
    ends_sha256, the digest of the ids that end at it, in order and
    comma-joined.
    """
    def filled(turn, name):
        return F.coalesce(turn[name], F.lit(""))

    turns = F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>"))
    paths = staged(
        conversations.where("conv_id IS NOT NULL").select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.transform(turns, lambda t: F.xxhash64(filled(t, "role"), filled(t, "text"))).alias("hashes"),
            F.transform(turns, lambda t: F.char_length(filled(t, "text")).cast("long")).alias("sizes"),
        ),
        "conversation-paths",
    )
    spark = conversations.sparkSession
    n_turns = paths.agg(F.sum(F.size("hashes") + 1)).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_turns // TASK_TURNS))
    order = ["hashes", "conv_id"]
    peeled = staged(paths.repartitionByRange(ranges, *order).sortWithinPartitions(*order).mapInArrow(_peel_range, _NODE_DDL), "trie-ranges")
    # One task, but at most two rows for each range and level.
    border = peeled.where("key IS NOT NULL").repartition(1).sortWithinPartitions("ends_from")
    shared = staged(border.mapInArrow(_peel_borders, _NODE_DDL), "trie-borders")
    inner = peeled.where("key IS NULL")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_id"))
    below = inner.where("parent_key IS NOT NULL").join(parents, "parent_key").withColumn("parent_conv_id", F.col("parent_id"))
    whole = [part.select(NODE_COLUMNS) for part in (shared, inner.where("parent_key IS NULL"), below)]
    return whole[0].unionByName(whole[1]).unionByName(whole[2])
