"""Token files against the tokenizer itself, and their layout."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from wayfold.llm import token_files
from wayfold.llm.token_files import read_token_checksums, read_token_counts, write_token_files


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _texts():
    """Made-up texts with contractions, combining marks, special tokens, odd spacing and long runs."""
    rng = random.Random(6)
    parts = ["don't", "it's.'s", "a'.", "I'LL", "é", "≠x", "ÀÉ", "Σας.Σ", "<|endoftext|>", "<|x", "a<|startoftext|>b", "x|>",
             "12.5", "***", "a1b2", "漢字", "😀ok", "\x1c", "\x00", " ", " z", "ſ", "K", "end.", "word,word", "'", "''s", ".'re"]
    texts = [None, "", " \n", "a" * 3000, "word " * 30_000]
    return texts + [rng.choice(["", " ", "\n"]).join(rng.choices(parts, k=rng.randrange(1, 20))) for _ in range(300)]


def test_files_hold_the_ids_of_the_tokenizer(spark, scratch, tokenizer_path, data_dir, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_SHARD", 100)
    texts = _texts()
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    rows = [(7 * i - 50, t, 0, "x") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    path = os.path.join(scratch, "tokens")
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int, ids string")
    write_token_files(docs, path, tokenizer_path, end_id=1)

    library, expected, start = Tokenizer.from_file(tokenizer_path), {}, 0
    for i, text in sorted((r[0], r[1]) for r in rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected[i] = (len(ids), start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r.doc_id: (r.n_tokens, r.start, r.ids_crc32) for r in read_token_checksums(spark, path).collect()} == expected
    assert {r.doc_id: (r.n_tokens, r.start) for r in read_token_counts(spark, path).collect()} == {
        i: x[:2] for i, x in expected.items()
    }

    files = sorted(glob.glob(f"{path}/shard=*/*.parquet"), key=lambda f: int(f.split("shard=")[1].split("/")[0]))
    assert len(files) > 3
    assert [i for f in files for i in pq.ParquetFile(f).read(["doc_id"])["doc_id"].to_pylist()] == sorted(expected)
    group = pq.ParquetFile(files[0]).metadata.row_group(0)
    columns = {group.column(k).path_in_schema.split(".")[0]: group.column(k) for k in range(group.num_columns)}
    assert all(c.has_offset_index for c in columns.values())
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "RLE_DICTIONARY" in columns["ids"].encodings


def test_signs_after_other_signs_keep_their_joint_pieces(tokenizer_path):
    # Made-up texts: quotes, ellipses, emoji and combining marks before ASCII signs, and letters read as two.
    texts = ["“so”, he said…. “No…” …\"", "😀: 😀) ©. €5 …1 ½, ٣.", "की, कि. हिन्दी! \u0958, \u0958 e\u0301, İ. é, 漢, 漢字.", "”", "”,", ","]
    texts += [f"a{x}{y}b {x}{y}" for x in "…”’»—™°।్́😀漢é½" for y in ".,:;!?)\"'-*/1"]
    library = Tokenizer.from_file(tokenizer_path)
    ids, bounds = token_files.WordEncoder(tokenizer_path).encode(pa.array(texts))
    found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
    assert found == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_empty_table_and_missing_id(spark, scratch, tokenizer_path):
    docs = spark.createDataFrame([(None, "a b")], "doc_id long, text string")
    path = os.path.join(scratch, "none")
    write_token_files(docs.where("false"), path, tokenizer_path, 1)
    assert read_token_counts(spark, path).count() == 0
    path = os.path.join(scratch, "tokens")
    write_token_files(docs, path, tokenizer_path, 1)
    assert [tuple(r) for r in read_token_counts(spark, path).collect()] == [(None, 3, 0)]
