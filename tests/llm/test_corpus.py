"""Corpus operators against brute force and round trips, on small made-up rows with odd ones among them."""

from __future__ import annotations

import datetime as dt
import functools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratolake.llm import bpe, byte_model, decontamination, html_text, kd_shards, quality_rules
from stratolake.llm import toxicity, warc_bundles

DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    long = made_up_text(1, 3000)
    base = made_up_text(2, 120)
    return {
        1: base, 2: base, 3: base + " changed end", 4: "x " + base[40:], 5: None, 6: "", 7: " \n\t ", 8: "one", 9: "one", 10: long,
        11: made_up_text(3, 50) + long[5000:5600] + made_up_text(4, 50), 12: "Shti " * 80, 13: "a\x00b ĳ 日本語 <|endoftext|>", 14: "é" * 200,
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    # The extra column's name clashes with one that the operators add.
    return spark.createDataFrame([(i, t, None, "s", None, "kept out") for i, t in texts.items()], DDL).repartition(3)


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], DDL)


def test_tokens_match_the_public_library(documents, texts, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.round_trip(documents, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.round_trip(nothing, path).count() == 0


def scan_all_windows(texts: dict[int, str | None]) -> dict[int, tuple[int, int, int, bytes]]:
    seen, expected = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\x01" * 100
            seen.add(data[at : at + 100])
        expected[i] = (len(data), sum(gone), bytes(gone).count(b"\x00\x01") + (gone[:1] == b"\x01"), bytes(b for b, g in zip(data, gone) if not g))
    return expected


def test_phrases_and_near_phrases_are_found(spark, documents, texts, nothing):
    quoted = " ".join(texts[1].split()[10:40])
    items = spark.createDataFrame([(1, quoted), (2, "ONE"), (3, None), (4, "!?"), (2, "ONE")], "item_id BIGINT, text STRING")
    found = {r.doc_id: (r.n_hit, r.item_ids, r.contaminated) for r in decontamination.contamination(documents, items).collect()}
    terms = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", quoted))
    assert found[1] == found[2] == found[3] == (terms, ["1"], True)
    assert found[8] == (1, ["2"], True) and found[5] == found[10] == (0, [], False)
    assert decontamination.contamination(nothing, items).count() == 0


def test_contamination_equals_a_plain_search(spark):
    """Few different words, so that windows repeat, overlap and stand nearby in another order."""
    draw = random.Random(5)
    texts = {i: [draw.choice("abcdefgh") for _ in range(draw.choice([0, 1, 3, 9, 60]))] for i in range(120)}
    items = {i: [draw.choice("abcdefghz") for _ in range(draw.choice([0, 1, 2, 4, 6]))] for i in range(40)}
    size, expected = 4, {}
    for doc, words in texts.items():
        hit, exact, near = set(), set(), set()
        for item, terms in items.items():
            for window in {tuple(terms[k : k + size]) for k in range(max(len(terms) - size + 1, 1))} - {()}:
                for at in range(len(words)):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        exact.add(str(item))
                counts = {t: sum(w.count(t) for w in texts.values()) for t in window}
                rarest = min(window, key=lambda t: (counts[t], t))
                if any(w == rarest and set(window) <= set(words[max(at - size + 1, 0) : at + size]) for at, w in enumerate(words)):
                    near.add(str(item))
        expected[doc] = (len(words), len(hit), sorted(exact), sorted(near - exact), bool(hit) and 20 * len(hit) >= len(words))
    documents = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id BIGINT, text STRING")
    found = decontamination.contamination(documents, benchmark, size).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    assert any(e[2] for e in expected.values()) and any(e[3] for e in expected.values())


def test_tagger_learns_insults_and_leaves_clean_texts(spark):
    # Made-up insults in made-up prose.
    texts = [made_up_text(i, 40) + (" blorgon you zarkface " if i % 3 == 0 else " you ") + made_up_text(i + 999, 20) for i in range(300)]
    tagger = toxicity.fit_tagger(texts[:240], [int(i % 3 == 0) for i in range(240)])
    rows = spark.createDataFrame([*enumerate(texts[240:]), (900, None), (901, "")], "doc_id BIGINT, text STRING")
    found = {r.doc_id: r for r in toxicity.tag(rows, tagger).collect()}
    assert all((found[i].score >= 0.7) == (i % 3 == 0) for i in range(60))
    data = texts[240].encode()
    assert {data[s.start : s.end] for s in found[0].spans} == {b"blorgon", b"zarkface"}
    assert found[900].score == found[901].score < 0.5


def test_cutoffs_reject_bad_and_spare_good_texts(spark):
    rows = [(i, made_up_text(i, 30).replace(" ", "# " if i % 5 == 0 else " "), "en" if i % 2 else None) for i in range(2000)]
    documents = spark.createDataFrame([*rows, (5000, None, "en"), (5001, "short", "en")], "doc_id BIGINT, text STRING, lang STRING")
    labels = documents.select("doc_id", F.when(F.col("doc_id") < 1900, (F.col("doc_id") % 5 != 0).cast("int")).alias("quality"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(documents, labels).collect()}
    assert not kept[5000] and not kept[5001]
    assert all(not kept[i] for i in range(1900, 2000, 5)) and sum(kept[i] for i in range(2000) if i % 5) >= 0.97 * 1600


def test_cutoffs_of_other_strata_reject_nothing(spark):
    # Long words mark bad texts in one language and are usual in the other, which has too few labels for a cutoff.
    def text(i: int, long: bool) -> str:
        return " ".join(w * 4 if long else w for w in made_up_text(i, 30).split())

    rows = [(i, text(i, i % 5 == 0), "en", int(i % 5 != 0)) for i in range(2000)] + [(i, text(i, True), "de", 1) for i in range(2000, 2040)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, quality INT")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(documents.drop("quality"), documents.select("doc_id", "quality")).collect()}
    assert sum(kept[i] for i in range(0, 2000, 5)) < 40 and all(kept[i] for i in range(2000, 2040))


def test_model_prefers_the_text_it_knows(documents, nothing):
    scores = {r.doc_id: r for r in byte_model.score(documents, documents.where("doc_id = 1")).collect()}
    assert scores[1].score / scores[1].n_coded > scores[10].score / scores[10].n_coded
    assert scores[5].n_tokens == scores[7].n_tokens == 1 and scores[1].n_known == scores[1].n_tokens
    assert byte_model.score(nothing, nothing).count() == 0


def test_every_sequence_counts_however_rare(spark, monkeypatch):
    monkeypatch.setattr(byte_model, "FREQUENT_SEQUENCES", 20)
    texts = {i: made_up_text(500 + i, 40) for i in range(6)} | {6: "unseen Words 123", 7: None}
    counts, longer = {}, {}

    def choices(text):
        data = b"\n" * 4 + " ".join(WORD.findall(text or "")).lower().encode() + b"\n"
        for i in range(4, len(data)):
            for k in range(8):
                yield data[i - 4 : i], (256 | data[i]) >> (8 - k), data[i] >> (7 - k) & 1

    for i in range(4):
        for context, node, way in choices(texts[i]):
            for d in range(5):
                counts.setdefault((context[4 - d :], node), [0, 0])[way] += 1
                if d:
                    longer.setdefault((context[5 - d :], node), set()).add((context[4 - d :], node))

    @functools.cache
    def weigh(key):
        zeros, ones = counts[key]
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
        if len(key[0]) == 4:
            return own, 1.0
        deeper = sum(weigh(k)[0] for k in longer[key])
        both = np.logaddexp(own, deeper)
        return both - math.log(2), math.exp(own - both)

    def chance(context, node, d=0):
        key = (context[4 - d :], node)
        if key not in counts:
            return 0.5
        one = (counts[key][1] + 0.5) / (sum(counts[key]) + 1)
        if d == 4 or (context[3 - d :], node) not in counts:
            return one
        own = weigh(key)[1]
        return own * one + (1 - own) * chance(context, node, d + 1)

    rows = spark.createDataFrame(list(texts.items()), "doc_id BIGINT, text STRING")
    found = {r.doc_id: r.score for r in byte_model.score(rows, rows.where("doc_id < 4")).collect()}
    for i, text in texts.items():
        assert found[i] == pytest.approx(sum(math.log10(p if way else 1 - p) for c, n, way in choices(text) for p in [chance(c, n)]), rel=1e-6)


def test_only_short_contexts_are_broadcast(documents):
    model, _ = byte_model.train(documents)
    scores = byte_model._log10(byte_model._count(documents, byte_model.DEPTH), model, [0, 1, 2, 3, 4])
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1 and plan.count("SortMergeJoin") == 1


def test_shards_are_even_and_numbered(spark, nothing):
    rows = spark.range(5000).select("id", (F.col("id") % 97 + 1).alias("size"), F.when(F.col("id") % 3 > 0, F.lit(7)).alias("kind"))
    found = kd_shards.kd_shards(rows, ["kind", "size"], "size", "id", 6).groupBy("shard").agg(F.sum("size"), F.count("*"), F.max("slot"), F.countDistinct("slot")).collect()
    sizes = [r[1] for r in found]
    assert len(found) == 6 and max(sizes) - min(sizes) < 0.02 * sum(sizes) and all(r[2] == r[3] + 1 == r[4] for r in found)
    assert kd_shards.kd_shards(nothing.select("doc_id", F.lit(1).alias("size")), ["size"], "size", "doc_id", 4).count() == 0


def test_page_text_has_no_furniture(spark):
    # A made-up page with an unclosed tag.
    page = "<html><title>t</title><body><nav><a href=x>Home</a></nav><div class='ad'>Buy now</div><article><h1>A &amp; B</h1><p>First\n part<p>Last</article><footer>(c)</footer>"
    rows = spark.createDataFrame([(1, None, page), (2, "u", None), (3, "u", ""), (4, "u", "<p")], "page_id BIGINT, url STRING, html STRING")
    assert {r.page_id: r.text for r in html_text.extract(rows).collect()} == {1: "A & B\nFirst part\nLast", 2: "", 3: "", 4: ""}


# Made-up pages; lines that start with + are the text that a reader would mark.
MARKED_PAGES = [
    """<body><div class=zq7><a href=/1>Cheap flights</a> <a href=/2>Cheap hotels</a></div>
    <article><h2><a href="/story">+The river came back this spring</a></h2>
    <p title=it's>+Nobody had expected the water to return so soon, and the old mill stood in it up to the second window by noon.</p>
    <p data-x="a>b" title='"'>+The miller said that he would wait, as his father had waited, until the cellar was dry again.</p>
    <ul class=qx><li><a href=/3>Ten more rivers</a></li><li><a href=/4>All our stories</a></li></ul></article>
    <div class=kk2><a href=/5>Buy boots</a> <a href=/6>Buy more boots</a></div>""",
    """<main><h1>+On bread</h1><p>+Bread needs time more than it needs flour, and most of that time it needs to be left alone.</p></main>
    <footer>About us</footer><p title="never closed>gone""",
]


def test_marked_pages_give_the_marked_text():
    for page in MARKED_PAGES:
        marked = re.findall(r"\+([^<]+)", page)
        assert html_text.main_text(page.replace("+", "")) == "\n".join(marked)


def test_all_rules_together_spare_good_texts(spark):
    # Made-up measures: each of four rules alone could reject 2.5 per cent of the good texts, and others for each rule.
    rows = [(i, "en", i % 4 > 0, i % 2 == 0, *[float(i % 4 == 0 or i // 8 % 40 == k) for k in range(4)]) for i in range(24_000)]
    names = ["a", "b", "c", "d"]
    labelled = spark.createDataFrame(rows, "doc_id INT, stratum STRING, good BOOLEAN, half BOOLEAN, " + ", ".join(f"{n} DOUBLE" for n in names))
    labelled = labelled.withColumn("proposes", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    passes = quality_rules.apply_cutoffs(labelled, quality_rules.safe_cutoffs(labelled, names), names)
    assert labelled.where(F.col("good") & ~passes).count() <= 0.03 * 18_000


def test_archive_gives_back_every_payload(spark, scratch_dir):
    pages = {1: "same", 2: "same", 3: None, 4: "", 5: "é" * 300_000, 6: "\r\n\r\nWARC/1.1"}
    rows = spark.createDataFrame([(i, None if i == 1 else "http://x/\n", h) for i, h in pages.items()], "page_id BIGINT, url STRING, html STRING")
    index = warc_bundles.write_archive(rows, scratch_dir, dt.datetime(2025, 1, 1))
    found = {r.page_id: r for r in warc_bundles.read_archive(index).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    for i, html in pages.items():
        assert bytes(found[found[i].refers_to or i].payload) == (html or "").encode() and found[i].payload_bytes == len((html or "").encode())
    for path in {r.path for r in index.collect()}:
        assert {(r.frame_start, r.frame_size) for r in index.where(F.col("path") == path).collect()} == {f[:2] for f in warc_bundles.seek_table(path)}
