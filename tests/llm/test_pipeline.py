"""All five stages of the corpus pipeline on small made-up rows, odd ones among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from stratolake.llm import bpe

DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def prose(seed: int, words: int) -> str:
    """Made-up prose of 60 words, each of which stands in clean and toxic texts alike."""
    spell, draw = random.Random(1), random.Random(seed)
    vocabulary = ["".join(spell.choice("abcdeéß") for _ in range(spell.randint(1, 7))) for _ in range(60)]
    return " ".join(draw.choices(vocabulary, k=words))


@pytest.fixture(scope="module")
def texts():
    # Made-up insults and made-up prose.
    found = {i: prose(i, 40) + (" blorgon you zarkface " if i % 3 == 0 else " you ") + prose(i + 999, 20) for i in range(300)}
    passage = "é" + prose(5000, 40)
    copied = prose(5001, 200)
    quoted = prose(5002, 30)
    return found | {
        400: None, 401: "", 402: "one", 403: "one",
        410: copied, 411: copied, 412: copied + " end",
        420: prose(5003, 30) + " " + passage, 421: "kept � sign " + prose(5004, 30) + " è" + passage[1:] + "� tail",
        430: quoted, 431: prose(5005, 30),
    }


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    quoted = texts[430]
    spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts.items()] + [(None, "lost", None, None, None)], DDL).write.parquet(f"{path}/documents.parquet")
    labels = [(i, None, int(i % 3 == 0)) for i in range(300)] + [(999, 1, 1), (402, None, None)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, quoted), (2, None), (3, "")], "item_id BIGINT, text STRING").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_drop_what_they_should_and_nothing_else(spark, texts, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, folder), "test")
        assert docs.columns == corpus_pipeline.COLUMNS
        left[name] = {r.doc_id: r for r in docs.collect()}
    clean = {i for i in texts if i >= 300 or i % 3}
    assert set(left["toxicity"]) == clean | {None}
    assert set(left["near copies"]) == clean - {403, 411, 412}
    kept = left["repeated text"]
    assert set(kept) == set(left["near copies"])
    assert kept[421].text.startswith("kept � sign ") and kept[421].text.endswith("� tail") and kept[421].n_chars == len(kept[421].text)
    assert texts[420][-100:] not in kept[421].text and kept[420].text == texts[420] and kept[400].text is None
    assert set(left["benchmark passages"]) == set(kept) - {430}
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(tokens) == set(left["benchmark passages"])
    assert tokens[400].n_tokens == tokens[401].n_tokens == 0 and tokens[402].n_tokens > 0


def test_empty_tables_give_an_empty_result(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert bpe.default_vocabulary_file()
