"""The packaged corpus jobs against plain Python, on one small made-up set of tables."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from wayfold.llm import jobs

BLANKS = r"[^\x20\x09-\x0D]+"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _texts():
    """Made-up documents that share passages, lines and benchmark items, with near copies and odd rows."""
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdeéXYZ", k=rng.randint(2, 6)))
    prose = lambda n: "".join(word() + rng.choice("      \n\t") for _ in range(n)).strip()
    passage, line, item = prose(70), "A line that many of the documents hold, at length", " ".join(word() for _ in range(12))
    texts = [prose(rng.randint(1, 200)) for _ in range(40)]
    texts += [f"{prose(20)} {passage} {prose(30)}" for _ in range(4)] + [f"{prose(9)}\n {line.upper()}\t\n{prose(9)}" for _ in range(7)]
    texts += [f"{prose(5)} {item.replace('a', 'A').replace('X', 'x')} {prose(5)}", texts[3], texts[3] + " more", texts[4] + " x y z", None, "", " \n ", "short"]
    return texts, [("b1", item), ("b2", prose(11)), ("b3", texts[5].split()[0]), ("b4", None), ("b5", "")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    texts, items = _texts()
    rng = np.random.default_rng(0)
    vectors = [rng.normal(size=8) for _ in range(60)]
    vectors += [v + rng.normal(size=8) * 0.02 for v in vectors[:20]] + [vectors[0]] * 3
    units = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [1.0] * 4)]
    pages = [(i, h) for i, h in enumerate(["<p>" + "x" * 2000] * 3 + ["<p>é" + "y" * 990, "<p>", "<p>", None, "z" * 1000])]
    for name, rows, schema in (
        ("documents", list(enumerate(texts)), "doc_id long, text string"),
        ("benchmark", items, "item_id string, text string"),
        ("embeddings", units, "vec_id long, embedding array<double>"),
        ("pages", [(i, f"http://made.up/{i}", h) for i, h in pages], "page_id long, url string, html string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder), dict(enumerate(texts)), items, dict(units), dict(pages)


def _groups(links, ids):
    """The least id that each id is linked to through any chain."""
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def _rows(frame, *columns):
    return {r[0]: tuple(r)[1:] for r in frame.select(*columns).collect()}


def test_similar_embeddings(spark, tables):
    unit = {i: np.pad(np.array(v) / np.linalg.norm(v), (0, 8 - len(v))) for i, v in tables[3].items() if v and any(v)}
    links = [(a, b) for a in unit for b in unit if a != b and unit[a] @ unit[b] >= 0.95]
    least = _groups(links, tables[3])
    expected = {i: (sum(a == i for a, _ in links), least[i], least[i] == i) for i in tables[3]}
    assert _rows(jobs.similar_embeddings(spark, tables[0]), "vec_id", "n_links", "component_id", "kept") == expected


def test_repeated_passages(spark, tables):
    words = {i: re.findall(BLANKS, t or "") for i, t in tables[1].items()}
    first, expected = {}, {}
    for i, w in words.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k : k + 50]), i)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        expected[i] = (len(w), len(gone), _sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert sum(x[1] for x in expected.values()) >= 200
    assert _rows(jobs.repeated_passages(spark, tables[0]), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_lines(spark, tables):
    key = lambda line: _lower(re.sub(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line))
    lines, holders, expected = {i: (t or "").split("\n") for i, t in tables[1].items()}, {}, {}
    for i, own in lines.items():
        for line in own:
            holders.setdefault(key(line), set()).add(i)
    for i, own in lines.items():
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        expected[i] = (len(own), len(own) - len(kept), _sha("\n".join(kept)))
    assert sum(x[1] for x in expected.values()) == 6
    assert _rows(jobs.repeated_lines(spark, tables[0]), "doc_id", "n_lines", "n_dropped", "kept_sha256") == expected


def test_token_archive_keeps_rows_that_share_an_id_or_have_none(spark, tables, scratch):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file("word_bpe_49k.json"))

    def expected(rows):
        start = 0
        for i, text in rows:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
            yield i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())
            start += len(ids)

    assert sorted(map(tuple, jobs.token_archive(spark, tables[0]).collect())) == list(expected(tables[1].items()))
    rows = [(None, "a"), (3, "b"), (3, "b c d"), (9, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    assert sorted(map(tuple, jobs.token_archive(spark, scratch).collect()), key=lambda r: r[1]) == list(expected(rows))


def test_benchmark_leaks(spark, tables):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
    expected = {}
    for i, text in tables[1].items():
        own, hit, leaked = words(text), set(), []
        for item, content in tables[2]:
            w = words(content)
            n = min(10, len(w))
            windows = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
            found = {k + j for k in range(len(own) - n + 1) if tuple(own[k : k + n]) in windows for j in range(n)}
            leaked += [item] if found else []
            hit |= found
        expected[i] = (len(own), len(hit), len(leaked), _sha(",".join(sorted(leaked))), bool(hit))
    columns = ("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert sum(x[4] for x in expected.values()) >= 2
    assert _rows(jobs.benchmark_leaks(spark, tables[0]), *columns) == expected


def test_page_archive(spark, tables):
    payloads = {i: (h or "").encode() for i, h in tables[4].items()}
    expected = {}
    for i, p in payloads.items():
        last = max(k for k, other in payloads.items() if other == p) if len(p) >= 1000 else i
        expected[i] = (len(p), hashlib.sha1(p).hexdigest(), *(("response", None) if last == i else ("revisit", last)))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert _rows(jobs.page_archive(spark, tables[0]), *columns) == expected


def test_similar_documents(spark, tables):
    sets = {}
    for i, text in tables[1].items():
        w = re.findall(BLANKS, _lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = _groups(links, sets)
    assert len(links) >= 3
    found = _rows(jobs.similar_documents(spark, tables[0]), "doc_id", "n_shingles", "component_id")
    assert found == {i: (len(s), least[i]) for i, s in sets.items()}
