"""Language detection on held-out documents and on small texts made up here."""

from __future__ import annotations

import random

import pytest
from odd_documents import SCHEMA, odd_rows
from pyspark.sql import functions as F

from blendwise.llm import languages

WORDS = {"en": "the old river runs past a quiet town and its mill while people walk home through fields",
         "de": "der alte Fluss fließt an einer stillen Stadt vorbei und ihre Mühle steht während Leute über Felder gehen",
         "el": "ο παλιός ποταμός περνά από μια ήσυχη πόλη και ο μύλος της στέκει ενώ οι άνθρωποι γυρίζουν σπίτι"}


@pytest.fixture(scope="module")
def learned(spark):
    rng = random.Random(3)
    rows = [(lang, " ".join(rng.choices(words.split(), k=30))) for lang, words in WORDS.items() for _ in range(40)]
    return languages.learn(spark.createDataFrame([*rows, (None, "x y z"), ("fr", None), ("es", "")], "lang string, text string"))


def test_texts_of_each_language(spark, learned):
    rng = random.Random(4)
    assert sorted(learned.content) == sorted(WORDS)
    rows = [(lang, " ".join(rng.choices(words.split(), k=k))) for lang, words in WORDS.items() for k in (8, 60, 4000)]
    rows += [(lang, text.upper()) for lang, text in WORDS.items()]
    for r in languages.with_language(spark.createDataFrame(rows, "doc_id string, text string"), learned).collect():
        assert r["lang_pred"] == r["doc_id"] and r["score"] > 0.6 and not r["rejected"]


def test_copies_give_one_piece(spark):
    rows = [("en", "copied text of one document")] * 50 + [("en", f"text {i}") for i in range(20)]
    content = languages.learn(spark.createDataFrame(rows, "lang string, text string")).content["en"].decode()
    assert sorted(content.split("\n")) == sorted({text for _, text in rows})


def test_texts_without_letters_and_odd_documents(spark, learned):
    texts = [None, "", " \n", "12 + 3", "?!", "é", "x"]
    found = languages.with_language(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), learned)
    out = {r["doc_id"]: r for r in found.collect()}
    assert [out[i]["lang_pred"] == "und" and out[i]["score"] == 0 for i in out] == [i < 5 for i in out]
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    odd = languages.with_language(docs, learned)
    assert odd.columns == ["doc_id", "lang_pred", "score", "rejected"]
    assert odd.where("score between 0 and 1").count() == docs.count()
    assert languages.with_language(docs.limit(0), learned).collect() == []
    nothing = languages.learn(docs.limit(0))
    assert {r["lang_pred"] for r in languages.with_language(docs, nothing).collect()} == {"und"}


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.with_language(docs.where(held_out), languages.learn(docs.where(~held_out)))
    right = [r["lang_pred"] == r["lang"] for r in found.join(docs.where("lang is not null"), "doc_id").collect()]
    assert len(right) > 100 and sum(right) >= 0.97 * len(right)
