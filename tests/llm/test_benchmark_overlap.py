"""Benchmark passages found in documents, against a direct search for every window."""

import random
import re

from wayfold.llm.benchmark_overlap import find_benchmark_overlap


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, items, window=10):
    windows = {}
    for i, t in items:
        w = _words(t)
        for k in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[k : k + window]), set()).add(i)
    out = []
    for i, t in docs:
        w, hit, names = _words(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    names |= windows[tuple(w[k : k + n])]
        out.append((i, len(w), len(hit), sorted(str(x) for x in names if x is not None)))
    return sorted(out, key=repr)


def _tables():
    """Made-up items and documents: leaked passages with changed case and punctuation, tiny items, nulls."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(50)] + ["été", "É", "x"]
    items = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([40, 30, 25, 12, 11, 10, 9, 7, 5, 4, 3])]
    items += [(20, None), (21, ""), (22, " -- "), (None, items[1][1]), (0, items[0][1]), (101, items[0][1] + " x y")]
    docs = []
    for i in range(120):
        words = rng.choices(vocabulary, k=rng.randrange(0, 40))
        for _ in range(rng.randrange(3)):
            leak = (rng.choice(items)[1] or "").split()
            a = rng.randrange(len(leak) + 1)
            words += leak[a : a + rng.randrange(5, 30)]
        text = rng.choice([" ", ", ", "\n"]).join(words)
        docs.append((i, rng.choice([text, text.upper().replace("É", "é")])))
    return docs + [(200, None), (201, ""), (None, items[0][1]), (3, items[2][1])], items


def test_matches_direct_search(spark):
    docs, items = _tables()
    got = find_benchmark_overlap(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int"),
    )
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=repr) == _expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_overlap(docs, items).collect()] == [(1, 3, 0, [])]
    assert find_benchmark_overlap(docs.where("false"), items).count() == 0
