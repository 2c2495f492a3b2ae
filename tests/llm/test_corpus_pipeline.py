"""Stages of the corpus preparation on documents whose ids are missing or repeated."""

import os

from pyspark.sql import functions as F

from corpus_pipeline import known_language, one_of_each_group, without_benchmark, without_repeated_lines

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in rows], _SCHEMA)


def _found(docs):
    return sorted((r.doc_id or 0, r.text, r.source, r.n_chars) for r in docs.collect())


def test_lines_are_cut_without_losing_or_mixing_rows(spark, scratch):
    line = "a line that is long enough to be compared with others"
    rows = [(i, f"{line}\ntext {i}", f"s{i}") for i in range(1, 7)]
    rows += [(None, "no id", "a"), (None, "no id either", "b"), (3, "second of three", "c"), (3, "third of three", "d")]
    expected = [(i or 0, t if i == 6 else t.replace(line + "\n", ""), s) for i, t, s in rows]
    got = _found(without_repeated_lines(spark, _documents(spark, rows), scratch))
    assert got == sorted((i, t, s, len(t)) for i, t, s in expected)


def test_one_row_of_each_group_stays(spark, scratch):
    words = lambda name: " ".join(f"{name}{k}" for k in range(60))
    rows = [(5, words("a"), "x"), (2, words("a") + " end", "y"), (2, words("a") + " end", "y"), (None, words("a"), "z")]
    rows += [(None, words("b"), "x"), (None, words("b"), "x"), (7, words("c"), "x"), (7, words("d"), "y")]
    got = _found(one_of_each_group(spark, _documents(spark, rows), scratch))
    assert [(i, t.split()[0]) for i, t, _, _ in got] == [(0, "b0"), (2, "a0"), (7, "c0"), (7, "d0")]


def test_benchmark_passages_are_found_without_an_id(spark, scratch):
    item = " ".join(f"item{k}" for k in range(12))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    rows = [(None, f"see {item} here", "x"), (None, "clean", "x"), (4, item, "x"), (4, "clean too", "y")]
    got = _found(without_benchmark(spark, _documents(spark, rows), scratch))
    assert [t for _, t, _, _ in got] == ["clean", "clean too"]


def test_documents_without_any_label_are_kept_if_they_hold_a_letter(spark, scratch):
    docs = _documents(spark, [(1, "some words", "x"), (2, "12 ?!", "x"), (3, "漢", "x")]).selectExpr(
        "doc_id", "text", "cast(null as string) lang", "source", "n_chars"
    )
    assert sorted(r.doc_id for r in known_language(spark, docs, scratch).collect()) == [1, 3]


def test_columns_of_any_name_pass_through_every_stage(spark, scratch):
    spark.createDataFrame([(1, "an item")], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    names = ["row", "content", "lang_pred", "score", "document", "component_id", "carried"]
    rows = [(i, f"some words of text {i} here", f"s{i}") for i in range(1, 4)]
    docs = _documents(spark, rows).select("*", *(F.concat(F.lit(n), "source").alias(n) for n in names))
    expected = sorted(map(tuple, docs.collect()))
    for apply in (known_language, without_repeated_lines, one_of_each_group, without_benchmark):
        docs = apply(spark, docs, scratch)
        assert docs.columns[5:] == names
        assert sorted(map(tuple, docs.collect())) == expected
