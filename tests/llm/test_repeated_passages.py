"""Removed passages against a brute-force search for repeated windows."""

import random
import re

import pytest

from wayfold.llm.repeated_passages import drop_repeated_passages


def _expected(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    least = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            least.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if least[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def _rows():
    """Made-up texts: shared passages at many offsets, whole copies, loops, odd spacing and nulls."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "ß", " ", "\x1c"]
    passages = [rng.choices(vocabulary, k=k) for k in (49, 50, 51, 99, 100, 130, 260)]
    texts = [None, "", "  \n ", "one", " ".join(["a"] * 400), " ".join(["a"] * 80), "a b " * 70]
    for _ in range(70):
        parts = []
        for _ in range(rng.randrange(1, 4)):
            parts += rng.choices(vocabulary, k=rng.randrange(0, 30)) + rng.choice(passages)
        texts.append(rng.choice([" ", "\n", " \t"]).join(parts))
    texts += texts[-3:]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("window", [50, 12, 120])
def test_matches_brute_force(spark, window):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, place int, run string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(docs, window).collect()}
    assert got == _expected(rows, window)


def test_rows_without_or_sharing_an_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert got == [(0, 0), (0, 0), (4, 0), (4, 0), (9, 60)]


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
