"""From raw documents to token ids: the standard preparation of a training corpus.

Each stage takes the documents its predecessor kept.  ``run`` writes every stage's result to the
shared work folder, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm.benchmark_overlap import find_benchmark_overlap
from wayfold.llm.jobs import tokenizer_file
from wayfold.llm.language_id import UNDETERMINED, fit_languages, identify_language
from wayfold.llm.line_runs import drop_repeated_lines
from wayfold.llm.pieces import encode_pieces, load_pieces
from wayfold.llm.shingle_join import similar_groups
from wayfold.llm.wordhash import small_batches
from wayfold.session import read_table, stage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised.

    If no document has a label to learn from, those that hold a letter are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*(c for c in docs.columns if c != "text"))
    found = identify_language(docs.select("text", others.alias("others")), model)
    return found.where(F.col("lang_pred") != UNDETERMINED).select("others.*", "text").select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines common to several documents from all but one of them."""
    others = F.struct(*(c for c in docs.columns if c not in ("text", "n_chars")))
    return (
        drop_repeated_lines(docs, carry=others)
        .select("carried.*", "text", F.char_length("text").cast("long").alias("n_chars"))
        .select(*docs.columns)
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal ones: that of the least id, if any has one.

    Rows are numbered first, since ids may be missing or repeated.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document"))
    rows = stage(numbered, "numbered-documents")
    groups = similar_groups(rows, id_column="row", text_column="document.text")
    kept = (
        groups.select(F.col("doc_id").alias("row"), "component_id")
        .join(rows.select("row", "document.doc_id"), "row")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("row"))
    )
    return rows.join(kept, "row", "left_semi").select("document.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item.

    They are told by their text, since ids may be missing or repeated.
    """
    content = F.xxhash64("text")
    texts = docs.select(content.alias("content"), "text")
    leaking = find_benchmark_overlap(texts, read_table(spark, sf_dir, "benchmark"), id_column="content").where("n_hit > 0")
    return (
        docs.select(content.alias("content"), F.struct("*").alias("document"))
        .join(leaking.select(F.col("doc_id").alias("content")), "content", "left_anti")
        .select("document.*")
    )


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document that is left."""
    return encode_pieces(docs, load_pieces(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, function in STAGES:
            docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
