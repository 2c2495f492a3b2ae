"""Token-id files for training: documents as id lists in Parquet, in order of their ids.

Files hold one row per document.  Token ids are dictionary-encoded, document ids and counts
delta-encoded.  Row groups are small enough to read one at a time, and their page indexes let a
reader fetch a range of documents, or counts alone, without touching other pages.

Words recur, so a worker encodes each distinct one once and looks it up from then on.  Texts are
cut only where the tokenizer never joins what stands on both sides.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfold.llm.id_memory import IdMemory, flat_lists
from wayfold.llm.wordhash import (
    WHITE_SPACE,
    gather_runs,
    small_batches,
    span_hashes,
    text_slices,
    utf8_buffers,
    word_rule,
)

#: Documents per folder of files; each folder is sorted by one task.
DOCUMENTS_PER_SHARD = 10_000

#: Unknown words given to the tokenizer at a time.
WORDS_PER_CALL = 1000

#: Settings of the Parquet writer: version 2 has the delta encodings, and always writes page indexes.
PARQUET_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}

_FILE_SCHEMA = "doc_id long, n_tokens long, ids array<int>, shard int"

_SPACE = np.uint8(0x20)

_FOLDED = word_rule(WHITE_SPACE, fold_ascii=True).values


def _kinds() -> np.ndarray:
    """For every byte: 0 white space, 1 ASCII letter, 2 non-ASCII, 3 plain sign or digit, 4 sign that binds."""
    kinds = np.full(256, 3, np.uint8)
    kinds[list(WHITE_SPACE)] = 0
    kinds[[*range(65, 91), *range(97, 123)]] = 1
    kinds[128:] = 2
    # Apostrophes begin contractions, and the others enclose special tokens.
    kinds[list(b"'<|>")] = 4
    return kinds


_KIND = _kinds()


def _end_in_letter() -> np.ndarray:
    """For every code point, whether a letter or digit is last in what the tokenizer reads it as.

    Some letters are read as a letter and a combining mark, and marks join the signs after them.
    """
    last = np.zeros(0x110000, bool)
    known = [i for i in range(128, len(last)) if chr(i).isalnum()]
    last[known] = [unicodedata.normalize("NFC", chr(i)).lower()[-1].isalnum() for i in known]
    return last


def _code_points_before(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The non-ASCII code points that end just before the given positions of UTF-8 ``data``."""
    a, b, c, d = (data[at - k].astype(np.int32) for k in (4, 3, 2, 1))
    d = d & 0x3F
    three = (b & 0x0F) << 12 | (c & 0x3F) << 6 | d
    four = (a & 0x07) << 18 | (b & 0x3F) << 12 | (c & 0x3F) << 6 | d
    return np.where(c >= 0xC0, (c & 0x1F) << 6 | d, np.where(b >= 0xE0, three, four))


class WordEncoder:
    """Encodes texts with a tokenizer file through a memory of words.

    It suits tokenizers that read A-Z as a-z, split at white space and between letters and
    signs, and mark the last token of a word with ``</w>``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [(i, t.content) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special]
        self.separator, self.separator_text = special[0]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.end_in_letter = _end_in_letter()
        self.memory = IdMemory()

    def _encode_joined(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, np.int64)

    def _encode_words(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after the other, and how many each has."""
        letters = np.r_[0, np.cumsum(_KIND[data] == 1)]
        plain = letters[end] - letters[begin] == end - begin
        ids, sizes = self._encode_plain(data, begin[plain], end[plain])
        others = np.flatnonzero(~plain)
        other_ids, other_sizes = flat_lists(
            self._encode_others([data[begin[k] : end[k]].tobytes().decode("utf-8") for k in others.tolist()])
        )
        in_order = np.argsort(np.r_[np.flatnonzero(plain), others])
        sizes = np.r_[sizes, other_sizes]
        first = np.cumsum(sizes) - sizes
        return gather_runs(np.r_[ids, other_ids], first[in_order], sizes[in_order]), sizes[in_order]

    def _encode_plain(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of ASCII letters: they share calls, and their last tokens part them."""
        sizes = end - begin + 1
        stops = np.cumsum(sizes)
        joined = gather_runs(np.append(data, _SPACE), begin, sizes)
        joined[stops - 1] = _SPACE
        cuts = [0, *stops[WORDS_PER_CALL - 1 :: WORDS_PER_CALL].tolist(), len(joined)]
        parts = [self._encode_joined(joined[a:b].tobytes().decode("ascii")) for a, b in zip(cuts, cuts[1:])]
        ids = np.concatenate(parts)
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def _encode_others(self, words: list[str]) -> list:
        """Ids of each word.  Many words share a call, parted by their last tokens or a special token."""
        out: list = [()] * len(words)
        whole = [w.isalpha() and unicodedata.normalize("NFC", w).lower().isalpha() for w in words]
        letters = [k for k, w in enumerate(words) if whole[k]]
        signs = [k for k, w in enumerate(words) if not whole[k] and "<" not in w]
        for k in range(0, len(letters), WORDS_PER_CALL):
            group = letters[k : k + WORDS_PER_CALL]
            ids = self._encode_joined(" ".join(words[i] for i in group))
            for i, part in zip(group, np.split(ids, np.flatnonzero(self.ends_word[ids]) + 1)):
                out[i] = part.tolist()
        for k in range(0, len(signs), WORDS_PER_CALL):
            group = signs[k : k + WORDS_PER_CALL]
            ids = self._encode_joined(self.separator_text.join(words[i] for i in group))
            for i, part in zip(group, np.split(ids, np.flatnonzero(ids == self.separator))):
                out[i] = part[part != self.separator].tolist()
        for i in (k for k, w in enumerate(words) if "<" in w):
            out[i] = self.tokenizer.encode(words[i], add_special_tokens=False).ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin (one more entry than texts)."""
        data, bounds = utf8_buffers(texts)
        kind = _KIND[data]
        before = np.r_[np.uint8(0), kind[:-1]][: len(kind)]
        before[bounds[:-1][bounds[:-1] < len(data)]] = 0
        new_word = (before == 0) | ((kind == 3) & (before == 1)) | ((kind == 1) & (before == 3))
        # Signs stay with a non-ASCII sign before them, as the tokenizer has joint pieces for both.
        after = np.flatnonzero((kind == 3) & (before == 2))
        new_word[after] = self.end_in_letter[_code_points_before(data, after)]
        begin = np.flatnonzero((kind != 0) & new_word)
        ends = np.flatnonzero((kind != 0) & np.r_[(new_word | (kind == 0))[1:], True][: len(kind)] ) + 1
        ids, sizes = self.memory.ids_of(
            span_hashes(data, begin, ends, _FOLDED),
            lambda at: self._encode_words(data, begin[at], ends[at]),
        )
        return ids, np.r_[0, np.cumsum(sizes)][np.searchsorted(begin, bounds)]


_encoders: dict[str, WordEncoder] = {}


def encode_texts(docs: DataFrame, tokenizer_path: str, end_id: int, cuts: list[int]) -> DataFrame:
    """``doc_id, shard, n_tokens, ids`` of ``docs`` (``doc_id, text``), each list ending with ``end_id``.

    ``shard`` is how many of the sorted ``cuts`` lie at or below the id, and 0 without an id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_path not in _encoders:
            _encoders[tokenizer_path] = WordEncoder(tokenizer_path)
        encoder = _encoders[tokenizer_path]
        for batch in batches:
            for rows in text_slices(batch, "text"):
                ids, bounds = encoder.encode(rows["text"])
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                doc_ids = pc.fill_null(rows["doc_id"], np.iinfo(np.int64).min).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.array(np.searchsorted(cuts, doc_ids, side="right").astype(np.int32)),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                    ],
                    names=["doc_id", "shard", "n_tokens", "ids"],
                )

    return docs.mapInArrow(run, "doc_id long, shard int, n_tokens long, ids array<int>")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the ids of every document's whole text to ``path``, in ascending ``doc_id`` order.

    Folders ``shard=0``, ``shard=1``, ... hold consecutive ranges of ``doc_id``, and each file is
    sorted.  A null or empty text is the end id alone; rows without an id come first.  Other
    columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    shards = texts.count() // DOCUMENTS_PER_SHARD + 1
    cuts = texts.agg(F.percentile_approx("doc_id", [k / shards for k in range(1, shards + 1)])).first()[0] or []
    files = (
        encode_texts(texts, tokenizer_path, end_id, sorted(set(cuts[:-1])))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "doc_id", "n_tokens")
    )
    with small_batches(docs.sparkSession):
        files.write.options(**PARQUET_OPTIONS).partitionBy("shard").parquet(path)


def _with_starts(spark: SparkSession, path: str, documents: DataFrame) -> DataFrame:
    """``documents`` (with ``shard, doc_id, n_tokens``) and ``start``, the ids of all documents before each."""
    totals = spark.read.schema(_FILE_SCHEMA).parquet(path).groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard").orderBy("doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    return (
        documents.withColumn("inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
        .join(offsets, "shard")
        .withColumn("start", F.col("offset") + F.col("inside"))
    )


def read_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, n_tokens, start`` of every document: ``start`` counts the ids of all documents before it.

    Only the columns of document ids and counts are read.
    """
    counts = spark.read.schema(_FILE_SCHEMA).parquet(path).select("shard", "doc_id", "n_tokens")
    return _with_starts(spark, path, counts).select("doc_id", "n_tokens", "start")


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the ids themselves.

    ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["ids"]
            bounds, ids = lists.offsets.to_pylist(), lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], batch["doc_id"], pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                names=["shard", "doc_id", "n_tokens", "ids_crc32"],
            )

    stored = spark.read.schema(_FILE_SCHEMA).parquet(path).select("shard", "doc_id", "ids")
    read = stored.mapInArrow(run, "shard int, doc_id long, n_tokens long, ids_crc32 long")
    return _with_starts(spark, path, read).select("doc_id", "start", "n_tokens", "ids_crc32")
