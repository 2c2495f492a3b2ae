"""Phrase counts against a direct parse, held-out accuracy, and odd texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from wayfold.llm.language_id import _automaton, _phrases, fit_languages, identify_language


def _direct(sample, text):
    """Phrases of the greedy parse, by substring search."""
    count, phrase = 1, ""
    for c in text:
        if phrase + c in sample:
            phrase += c
        else:
            count, phrase = count + 1, c if c in sample else ""
    return count


def test_phrase_counts_match_substring_search():
    rng = random.Random(1)
    sample = "".join(rng.choices("abcd", k=400))
    texts = ["".join(rng.choices("abcde", k=64)) for _ in range(50)] + [sample[100:164], "e" * 64]
    table = _automaton([ord(c) - 97 for c in sample], 6)
    pieces = np.array([[ord(c) - 97 for c in t] for t in texts], np.int32).T
    assert _phrases(pieces, table).tolist() == [_direct(sample, t) for t in texts]


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.where(~held_out))
    found = identify_language(docs.where(held_out), model).where("lang is not null").collect()
    assert len(found) > 150
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    assert all(0 < r.score <= 1 for r in found)


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en", 0.5), (2, "der Hund und die Katze", "de", 0.5), (3, None, "en", 0.5),
            (4, "", "en", 0.5), (5, "12 34 !?", None, 0.5), (6, "der Hund und " * 30_000, None, 0.5), (None, "the cat", None, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, fit_languages(docs)).collect()}
    assert {i: x[0] for i, x in got.items()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "de", None: "en"}
    assert got[5][1] == 0 and got[6][1] > 0.99
    nothing = fit_languages(docs.where("false"))
    assert {r.lang_pred for r in identify_language(docs, nothing).collect()} == {"und"}
    assert identify_language(docs.where("false"), fit_languages(docs)).count() == 0


def test_copies_and_common_headers_leave_room_for_other_texts(spark):
    # Made-up texts: many copies of one that comes first, and texts that share a long header.
    header = "0 aaa bbb " * 60
    rows = [("0 aaa", "en")] * 50 + [(header + "der Hund und die Katze " * 60 + str(i), "de") for i in range(9)]
    rows += [("the cat and the dog " * 20, "en"), ("where is the other house " * 20, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = fit_languages(docs, texts_per_language=6, order=F.lit(0))
    asked = spark.createDataFrame([("the other dog",), ("die Katze und der Hund",), ("where is the cat",)], "text string")
    assert [r.lang_pred for r in identify_language(asked, model).collect()] == ["en", "de", "en"]


def test_languages_of_many_letters_are_told_apart(spark):
    # Made-up words of one or two letters, from a large set of letters for each language.
    rng = random.Random(4)
    first = {"han": 0x4E00, "hangul": 0xAC00, "more han": 0x6E00}
    text = lambda name, n: " ".join(chr(first[name] + rng.randrange(600)) * rng.randrange(1, 3) for _ in range(n))
    docs = spark.createDataFrame([(text(name, 200), name) for name in first for _ in range(30)], "text string, lang string")
    held_out = [(text(name, 30), name) for name in first for _ in range(30)]
    found = identify_language(spark.createDataFrame(held_out, "text string, lang string"), fit_languages(docs)).collect()
    assert all(r.lang_pred == r.lang for r in found)
