"""Packaged corpus jobs: ``job(spark, tables_dir) -> DataFrame`` with standard parameters.

Each job applies one operator to a whole table.  Where an operator returns texts or lists, the
job condenses them into counts and digests, one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfold.llm.benchmark_overlap import find_benchmark_overlap
from wayfold.llm.language_id import LanguageModel, fit_languages, identify_language
from wayfold.llm.line_runs import drop_repeated_lines
from wayfold.llm.phrases import mine_phrases
from wayfold.llm.pieces import decode_pieces, encode_pieces, load_pieces
from wayfold.llm.quality import document_statistics, fit_quality, score_quality
from wayfold.llm.repeated_passages import drop_repeated_passages
from wayfold.llm.secrets import CONFIRMED_KINDS, PATTERN_KINDS, find_secrets
from wayfold.llm.shingle_join import similar_groups
from wayfold.llm.token_files import read_token_checksums, write_token_files
from wayfold.llm.vector_graph import near_duplicate_vectors
from wayfold.llm.web_archive import read_index, write_archive
from wayfold.session import new_work_path, read_table, stage


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column | str) -> Column:
    return F.sha2(F.encode(text, "utf-8"), 256)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings, at a cosine of 0.95, and which one of each group stays."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with whether they decode to the text again."""
    docs, table = read_table(spark, tables_dir, "documents"), load_pieces(tokenizer_file("piece_bpe_32k.model"))
    decoded = decode_pieces(encode_pieces(docs, table), table)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", _sha256("text").alias("decoded_sha256")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document once 50-word passages held by earlier documents are removed."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines left in each document once lines common to several documents are reduced to one place."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def token_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to training files, and check what the files hold."""
    path = new_work_path(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_checksums(spark, path)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and where all of them stand."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    names = F.array(*(F.lit(k) for k in PATTERN_KINDS + CONFIRMED_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == PATTERN_KINDS.index(kind))).cast("long")

    def listed(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
        )

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        _sha256(listed("found")).alias("base_sha256"),
        listed(F.sort_array(F.concat("found", "confirmed"))).alias("spans"),
    )


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, and read the ordered capture index back from the archives."""
    path = new_work_path(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    return read_index(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "range", "place"
    )


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _language_model(docs: DataFrame) -> LanguageModel:
    return fit_languages(docs.where(~_held_out()))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    return identify_language(docs.select("doc_id", "text"), _language_model(docs)).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and a digest of the items it leaks."""
    found = find_benchmark_overlap(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal documents that each document belongs to."""
    return similar_groups(read_table(spark, tables_dir, "documents"))


#: Documents that score at least this much are predicted to be good.
GOOD_FROM = 0.3


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    measured = stage(document_statistics(read_table(spark, tables_dir, "documents")), "document-statistics")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(measured.where(~_held_out()).join(labels, "doc_id"))
    return score_quality(measured, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best phrases of two to four words in each language of the documents."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
