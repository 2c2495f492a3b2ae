"""Phrase mining against plain counting, on made-up texts."""

import random
import re
from collections import Counter

import pytest

from wayfold.llm.phrases import mine_phrases


def _plain(docs, top, least, cover):
    counts = {}
    for lang, text in docs:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i:j] for p, a in chosen.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= cover * f[p[i:j]]
        }
        n, rows = sum(a for p, a in f.items() if len(p) == 1), []
        for p, a in chosen.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


def _texts(seed):
    """Made-up texts of few words, so that phrases repeat, with set phrases, all signs and odd rows."""
    rng = random.Random(seed)
    words = ["the", "The", "a", "of", "ñandú", "x#y", *(f"w{i}" for i in range(40))]
    fixed = ["once upon a time", "New York city", "red  herring", "ipso\tfacto"]
    docs = [(None, "the end the end the end"), ("xx", None), ("xx", ""), (None, None), ("de", ". , ;")]
    for _ in range(900):
        parts = [rng.choice(fixed) if rng.random() < 0.15 else rng.choices(words, [1 / (k + 1) for k in range(len(words))])[0]
                 for _ in range(rng.randint(1, 60))]
        docs.append((rng.choice(["en", "en", "en", "de", None]), "".join(p + rng.choice([" "] * 8 + [", ", ".", "\n", "!\t"]) for p in parts)))
    return docs


@pytest.mark.parametrize("top,least,cover", [(2000, 5, 80), (7, 5, 80), (40, 3, 50), (3, 30, 100)])
def test_phrases_equal_plain_counts(spark, top, least, cover):
    docs = _texts(top)
    frame = spark.createDataFrame([(*d, 0) for d in docs], "lang string, text string, n long")
    assert sorted(map(tuple, mine_phrases(frame, top, least, cover).collect())) == sorted(_plain(docs, top, least, cover))


def test_no_texts_give_no_phrases(spark):
    frame = spark.createDataFrame([], "lang string, text string")
    assert mine_phrases(frame).count() == 0
