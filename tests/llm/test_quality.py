"""Quality scores against plain statistics and densities, on held-out labels, and on odd rows."""

import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wayfold.llm.jobs import document_quality
from wayfold.llm.quality import document_statistics, fit_quality, quality_scores, score_quality, text_statistics

# Made-up texts: plain, shouted, with signs, repeating, with accents, tiny, blank and missing ones.
TEXTS = [
    "The first line, with words.\nThe second line; with 25 words!", "SHOUTED WORDS!! IN CAPITALS!!", "a$$$ b### c&&& a$$$",
    "word word word word Word", "Été à Zürich — où?", "\n\n a \n\n", "x", "", None, "same\nsame\nother", "long text, " * 100_000,
]


def _plain(text):
    text = text or ""
    words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if x]
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    letters = sum(c.isascii() and c.isalpha() or not c.isascii() for c in text)

    def share(part, whole):
        return math.sqrt(part / max(whole, 1))

    return [
        math.log1p(len(text)), share(letters, len(text)), share(len(re.findall("[A-Z]", text)), letters),
        share(len(re.findall("[0-9]", text)), len(text)), share(len(re.findall("[.!?]", text)), len(text)),
        share(len(re.findall("[,;:]", text)), len(text)),
        share(len([c for c in text if "!" <= c <= "~" and not c.isalnum() and c not in ".!?,;:"]), len(text)),
        math.log1p(len(text) / max(len(words), 1)), math.log1p(len(set(lower))) / math.log1p(max(len(words), 1)),
        share(sum(a == b for a, b in zip(lower, lower[1:])), len(words)),
        math.log1p(len(words) / max(len(lines), 1)), math.log1p(len(set(lines))) / math.log1p(max(len(lines), 1)),
    ]


def test_statistics_equal_plain_counts():
    got = text_statistics(pa.array(TEXTS, pa.string()))
    assert got == pytest.approx(np.array([_plain(t) for t in TEXTS]))


def test_scores_compare_two_shrunken_normal_densities(spark):
    rng = np.random.default_rng(3)
    values = {label: rng.normal(label, 1 + label, (200, 12)) for label in (0, 1)}
    rows = [(v.tolist(), label) for label, x in values.items() for v in x] + [([9.0] * 12, None), ([9.0] * 12, 7)]
    model = fit_quality(spark.createDataFrame(rows, "statistics array<double>, label int"), shrinkage=0.25)
    both = sum(np.cov(x.T, bias=True) for x in values.values()) / 2
    both += np.diag(np.diag(both) * 1e-3 + 1e-6)
    x, density = rng.normal(0.5, 2, (50, 12)), {}
    for label, own in values.items():
        covariance = 0.75 * np.cov(own.T, bias=True) + 0.25 * both
        d = x - own.mean(axis=0)
        density[label] = -0.5 * ((d @ np.linalg.inv(covariance) * d).sum(axis=1) + np.linalg.slogdet(covariance)[1])
    assert quality_scores(x, model) == pytest.approx(1 / (1 + np.exp((density[0] - density[1]) / 12)))


def test_held_out_documents_are_told_apart(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    found = document_quality(spark, tables)
    assert found.count() == spark.read.parquet(os.path.join(tables, "documents.parquet")).count()
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    held = found.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(held) > 50 and sum(r.predicted == r.quality for r in held) >= 0.97 * len(held)


def test_odd_rows_all_get_a_score(spark):
    rows = [(i // 2 if i % 3 else None, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    measured = document_statistics(docs)
    model = fit_quality(measured.withColumn("label", F.coalesce(F.col("doc_id") % 2, F.lit(0))))
    scores = score_quality(measured, model).collect()
    assert sorted(str(r.doc_id) for r in scores) == sorted(str(r[0]) for r in rows)
    assert all(0 <= r.score <= 1 for r in scores)
    assert fit_quality(measured.withColumn("label", F.lit(1))) is None
    assert {r.score for r in score_quality(measured, None).collect()} == {0.5}
    assert score_quality(document_statistics(docs.limit(0)), model).count() == 0
