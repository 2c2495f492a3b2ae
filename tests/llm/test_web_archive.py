"""Archives written and read back, and the merge of sorted runs."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from wayfold.llm import web_archive
from wayfold.llm.web_archive import merge_runs, read_index, read_records, url_key, write_archive


@pytest.mark.parametrize("count", [0, 1, 2, 3, 5, 8, 13])
def test_merge_matches_sorting(count):
    rng = random.Random(count)
    runs = [sorted((rng.randrange(20), k) for k in range(rng.randrange(30))) for _ in range(count)]
    assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_round_trip(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "ENTRIES_PER_RANGE", 40)
    monkeypatch.setattr(web_archive, "RECORDS_PER_FILE", 17)
    rng = random.Random(9)
    tricky = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né😀\n" * 30
    bodies = [None, "", "short", "x" * 999, "x" * 1000, "é" * 499, "é" * 500, tricky, "\r\n", "z" * 2_000_000]
    urls = [None, "", "http://www.b.example.com/x?q=1", "http://a.example.com/", "http://[bad", "http://a.example.com/a b\r\nc", "é"]
    rows = [(i, rng.choice(urls), rng.choice(bodies[:9]), i % 5, "x") for i in range(150)] + [(150, urls[2], bodies[9], 0, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int, digest string")
    path = os.path.join(scratch, "archive")
    write_archive(pages, path, captured_at=F.timestamp_seconds(F.lit(1_700_000_000) + F.col("size")))
    index = read_index(spark, path).collect()

    texts = {r[0]: (r[2] or "").encode() for r in rows}
    last = {t: i for i, t in sorted((i, t) for i, t in texts.items())}
    assert len(index) == len(rows)
    for r in index:
        text = texts[r.page_id]
        holder = last[text] if len(text) >= 1000 else r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(text), hashlib.sha1(text).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if holder == r.page_id else ("revisit", holder))
        with open(r.file.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            (record,) = read_records(file.read(r.length))
        assert record[2]["warc-record-id"] == f"<urn:page:{r.page_id}>"
    ordered = sorted(index, key=lambda r: (r["range"], r.place))
    keys = [(r.url_key, r.captured, r.page_id) for r in ordered]
    assert keys == sorted(keys) and len({r["range"] for r in index}) > 2


def test_large_pages_do_not_make_files_too_large_to_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "LARGE_PAYLOAD_BYTES", 5_000)
    monkeypatch.setattr(web_archive, "LARGE_FILE_BYTES", 100_000)
    rows = [(i, "http://a.example.com/", chr(97 + i % 26) * (i * 300)) for i in range(100)]
    path = os.path.join(scratch, "large")
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path)
    files = [os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) > 20 and max(files) < 200_000
    assert sorted((r.page_id, r.payload_bytes) for r in read_index(spark, path).collect()) == [(i, i * 300) for i in range(100)]


def test_revisits_name_the_date_of_the_record_they_refer_to(spark, scratch):
    path = os.path.join(scratch, "dates")
    write_archive(spark.createDataFrame([(i, None, "x" * 2000) for i in range(9)], "page_id long, url string, html string"), path)
    files = [os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-")]
    fields = [r[2] for f in files for r in read_records(open(f, "rb").read())]
    dates = {f["warc-date"] for f in fields}
    assert len(dates) == 1 and {f["warc-refers-to-date"] for f in fields if f["warc-type"] == "revisit"} == dates


def test_damaged_archive_and_url_keys():
    with pytest.raises(ValueError):
        list(read_records(b"WARC/1.1\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n"))
    assert url_key("http://www.News.example.com/A?b=1") == "com,example,news)/a?b=1"


def test_empty_table(spark, scratch):
    path = os.path.join(scratch, "empty")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_index(spark, path).count() == 0
