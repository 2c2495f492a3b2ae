"""Groups of similar documents against a brute-force comparison of all pairs."""

import random
import re

from wayfold.llm.shingle_join import similar_groups, small_set_boundary


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(rows):
    sets = {i: _shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                group[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def _rows():
    """Made-up texts: originals, edited copies, shared passages, tiny texts, nulls and repeats."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "ß"]
    passage = rng.choices(vocabulary, k=40)
    texts = [None, "", " \n\t", "one", "One", "one two", "a b c d e", "A b\nc d  e", "a b c d e f"]
    for size in (6, 7, 8, 9, 10, 11, 12, 13, 15, 30, 120, 400):
        for _ in range(4):
            words = rng.choices(vocabulary, k=size)
            texts.append(" ".join(words))
            for edits in (0, 1, 1, 2, 3):
                copy = list(words)
                for _ in range(edits):
                    at = rng.randrange(len(copy))
                    copy[at : at + 1] = rng.choice([[], ["new"], [copy[at], "more"], [rng.choice(vocabulary)]])
                texts.append(" ".join(copy))
    for _ in range(60):
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randrange(5, 60)) + passage))
    texts.append("x" * 300_000)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, n int, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == _expected(rows)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_boundary_grows_with_the_threshold():
    assert 4 <= small_set_boundary(75) < small_set_boundary(90)
