"""Dropped lines against a plain-Python version, and the merging of runs."""

import random
import re

from pyspark.sql import functions as F

from wayfold.llm.line_runs import LineRuns, drop_repeated_lines

_SPACE = " \t\n\v\f\r"


def _key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(_SPACE))


def _expected(rows):
    holders = {}
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(_key(line)) >= 40:
                holders.setdefault(_key(line), set()).add(i)
    out = {}
    for i, t in rows:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(h := holders.get(_key(x), ())) < 5 or max(h) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def _rows():
    """Made-up texts: common lines in odd case and spacing, lines at the length limit, nulls and long texts."""
    rng = random.Random(2)
    common = [f"Line {k} of the notice that many documents carry" for k in range(12)]
    common += ["É" * 39, "É" * 40, "x" * 40, "K" * 40, "K" * 40, "Déjà vu, THE SAME LINE again and again, été"]
    texts = [None, "", "\n", "\n\n", common[0] + "\n" + common[0]]
    for k in range(90):
        lines = [rng.choice(common) for _ in range(rng.randrange(5))] + [f"only here {k} " + "y" * rng.randrange(60)]
        rng.shuffle(lines)
        texts.append("\n".join(rng.choice(["", " ", "\t", "\r"]) + rng.choice([x, x.swapcase() if x.isascii() else x])
                               + rng.choice(["", "\r", "  "]) for x in lines))
    texts.append("\n".join([common[1]] * 3000))
    rng.shuffle(texts)
    return [(k * 7, t) for k, t in enumerate(texts)]


def test_matches_plain_version(spark):
    rows = _rows()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, place int, dropped string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_repeated_lines(docs).collect()}
    assert got == _expected(rows)


def test_runs_merge_by_level(spark):
    runs = LineRuns(merge_at=3)
    for batch in range(10):
        runs.add(
            spark.range(batch * 10, batch * 10 + 10).select(
                F.col("id").alias("doc_id"), (F.col("id") % 4).alias("key_a"), F.lit(0).cast("long").alias("key_b")
            )
        )
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(r.key_a, r.last_doc) for r in runs.frequent(5).collect()} == {(0, 96), (1, 97), (2, 98), (3, 99)}
    assert runs.frequent(26).count() == 0


def test_empty_table_and_missing_ids(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "a line that is long enough to be compared with others"
    docs = spark.createDataFrame([(None, text)] * 3 + [(i, text) for i in range(5)], "doc_id long, text string")
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_dropped) for r in drop_repeated_lines(docs).collect())
    assert got == [(-1, 0)] * 3 + [(0, 1), (1, 1), (2, 1), (3, 1), (4, 0)]
