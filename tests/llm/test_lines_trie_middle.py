"""Common lines, conversation tries and fill-in-the-middle examples against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratolake.llm import common_lines, conversation_trie, fill_in_middle
from stratolake.llm.textbytes import mix

DOCUMENTS = "doc_id BIGINT, text STRING, line STRING, key BIGINT, n BIGINT"
CONVERSATIONS = "conv_id BIGINT, turns ARRAY<STRUCT<role: STRING, text: STRING>>, depth STRING"
BLANKS = " \t\n\v\f\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def rows_without_common_lines(texts, min_documents: int, min_chars: int = 1):
    seen = Counter(k for t in texts for k in {key_of(line) for line in (t or "").split("\n")} if len(k) >= min_chars)
    expected = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if seen[key_of(line)] < min_documents]
        expected.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return expected


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    lines = ["Notice", " notice\t", "NOTICE\r", "É", "é", "", " ", "\x0b", "日本語 text", "a\x00b", "x" * 300_000, *map(str, range(30))]
    return [None, "", "\n", "\n\n", "notice", "notice\n", "\nnotice"] + ["\n".join(draw.choices(lines, k=draw.randint(1, 12))) for _ in range(60)]


def test_common_lines_go_everywhere(spark, texts):
    # The extra columns' names clash with ones that the operator adds.
    rows = spark.createDataFrame([(i, t, "x", 5, 6) for i, t in enumerate(texts)], DOCUMENTS).repartition(5)
    for min_documents, min_chars in ((10, 1), (5, 2), (1, 1)):
        found = common_lines.without_common_lines(rows, min_documents, min_chars)
        assert sorted(map(tuple, found.collect())) == rows_without_common_lines(texts, min_documents, min_chars)
    assert common_lines.without_common_lines(rows.where("doc_id < 0")).count() == 0


def test_repeated_rows_and_rows_without_id_count(spark):
    rows = spark.createDataFrame([(None, "a\nb")] * 3 + [(1, "a\nc")] * 2, "doc_id BIGINT, text STRING")
    found = common_lines.without_common_lines(rows, 3)
    assert Counter(map(tuple, found.collect())) == {(None, 2, 2, ""): 3, (1, 2, 1, "c"): 2}


def test_every_line_gets_its_own_slot():
    for size in (0, 1, 2, 1000):
        keys = mix(np.arange(size, dtype=np.uint64))
        bits, sizes = common_lines.build_levels(keys)
        assert sorted(common_lines.find_slots(keys, bits, sizes)) == list(range(size))


def test_index_answers_for_lines_it_has_never_seen(spark):
    counted = spark.range(1000).select(F.xxhash64("id").alias("line"), (F.col("id") % 300 + 1).alias("documents"))
    index = common_lines.line_index(counted, 3)
    asked = spark.range(2000).select(F.lit(0).cast("long").alias("group"), F.xxhash64("id").alias("line"))
    assert common_lines.common_among(asked, index, 3, 290).count() == 33


def nodes_of(conversations):
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        turns = tuple((t[0] or "", t[1] or "") for t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append((conv_id, d == len(turns)))
            if d:
                below[turns[: d - 1]].add(turns[:d])
    sums, expected = {}, []
    for node in sorted(members, key=len, reverse=True):
        ids = sorted(i for i, _ in members[node])
        leaves = sum(sums[n][0] for n in below[node]) or 1
        saved = sum(sums[n][1] for n in below[node]) + (len(ids) - 1) * (len(node[-1][1]) if node else 0)
        sums[node] = leaves, saved
        ends = ",".join(str(i) for i in sorted(i for i, ended in members[node] if ended))
        parent = min(i for i, _ in members[node[:-1]]) if node else None
        expected.append((ids[0], len(node), parent, len(ids), len(below[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return Counter(expected)


@pytest.mark.parametrize("task_turns", [20, 500_000])
def test_trie_has_all_nodes(spark, monkeypatch, task_turns):
    monkeypatch.setattr(conversation_trie, "TASK_TURNS", task_turns)
    draw = random.Random(task_turns)
    # Made-up turns: few different ones, so that many openings are shared.
    turns = [("user", "a"), ("user", "bé"), ("assistant", "a"), (None, "long " * 50), ("user", None), ("", "")]
    rows = [(i, draw.choices(turns, k=draw.randint(0, 6)), "x") for i in range(150)]
    rows += [(i, [("user", "hot")] * 3, "x") for i in range(200, 300)] + [(i, [("user", "deep")] * (i - 300), "x") for i in range(300, 340)]
    rows += [(500, None, "x"), (7, [("user", "a")], "x"), (7, [("user", "a")], "x")]
    found = conversation_trie.prefix_trie(spark.createDataFrame(rows, CONVERSATIONS).repartition(4))
    assert Counter(map(tuple, found.collect())) == nodes_of((i, t) for i, t, _ in rows)


def test_trie_of_odd_tables(spark):
    rows = spark.createDataFrame([(None, [("user", "a")], "x")], CONVERSATIONS)
    assert conversation_trie.prefix_trie(rows).count() == 0
    alone = conversation_trie.prefix_trie(spark.createDataFrame([(-4, [], "x")], CONVERSATIONS)).collect()
    assert Counter(map(tuple, alone)) == nodes_of([(-4, [])])


def test_turns_are_gathered_in_order(spark):
    turns = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 0, None, None), (1, 2, "user", "b"), (2, 5, "user", "z")]
    found = conversation_trie.gather_turns(spark.createDataFrame(turns, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()} == {
        1: [("user", "a"), ("", ""), ("user", "b"), ("user", "c")], 2: [("user", "z")],
    }


def test_examples_hold_the_whole_text(spark):
    texts = [None, "", "x", "<P> here", "a<S", "S><M", "ends with <", "日本語\n\x00🙂" * 50, "y" * 400_000]
    texts += ["".join(random.Random(i).choices("<>PSM é\n", k=i % 40)) for i in range(300)]
    rows = spark.createDataFrame([(i, t, "x", 5, 6) for i, t in enumerate(texts)], DOCUMENTS).repartition(3)
    made = fill_in_middle.rearrange(rows).withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert sorted(r.doc_id for r in made) == list(range(len(texts)))
    for r in made:
        text = texts[r.doc_id] or ""
        assert (r.n, r.restored) == (len(text), text)
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        assert text and not any(marker in text for marker in ("<P>", "<S>", "<M>"))
        cut, end = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, middle, suffix = "<P>" + text[:cut], "<M>" + text[cut:end], "<S>" + text[end:]
        assert r.output == (prefix + suffix if r.form == "psm" else suffix + prefix) + middle
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange(rows.where("doc_id < 0")).count() == 0


def test_cuts_fall_between_units(spark):
    rows = spark.createDataFrame([(i, "one two  three\nfour " * 3) for i in range(40)] + [(99, " leading")], "doc_id BIGINT, text STRING")
    made = {r.doc_id: r for r in fill_in_middle.rearrange(rows, unit=r"\S+\s*", moved_percent=100).collect()}
    assert made[99].form == "plain" and made[99].n == 0
    for i in range(40):
        text, cut = rows.first().text, made[i].prefix_chars
        assert made[i].n == 12 and (cut in (0, len(text)) or (text[cut - 1].isspace() and not text[cut].isspace()))
