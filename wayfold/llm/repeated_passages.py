"""Removal of passages that an earlier document already holds.

A passage is a window of a fixed number of consecutive words.  Comparing every window of a
corpus would shuffle a row per word, so lengths are worked up by doubling:

1. Every window selects one short run of words inside it (the run with the least hash), and
   neighbouring windows mostly select the same one.  Only selected runs are compared.
2. Where a run occurs in one document alone, no window that selected it can be repeated.  The
   others are extended to runs of twice the length, and so on, until none survives or the
   runs are as long as the window.
3. Of each surviving window, the occurrence in the least document stays.

Windows that select the same run in equal text select it at the same place, so no repeated
window is missed.  Each level first merges what the texts of one slice have in common, so a
passage held by a third of all documents costs a row per slice, not per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm.wordhash import WHITE_SPACE, Words, mix, select_runs, split_words, text_slices, word_rule

#: Length of the first, shortest runs, in words; shorter ones repeat by chance.
FIRST_RUN = 25

_WORDS = word_rule(WHITE_SPACE, fold_ascii=False)


def _levels(window: int) -> list[int]:
    """Run lengths to compare before the full window: each twice the one before."""
    out, length = [], min(FIRST_RUN, window)
    while length < window:
        out.append(length)
        length *= 2
    return out


def _surviving(words: Words, places: pa.ChunkedArray, length: int, window: int) -> np.ndarray:
    """The starts of the windows whose selected run is among the repeated ``places`` of their text."""
    starts, selected, _ = select_runs(words, length, window)
    marked = np.zeros(len(words.hashes), bool)
    for first, found in zip(words.first.tolist(), places.to_pylist()):
        if found:
            marked[first + np.asarray(found)] = True
    return starts[marked[selected]]


_ROWS = "run long, decided boolean, doc_id long, content long, place int"


def _run_rows(rows: pa.RecordBatch, words: Words, runs: np.ndarray, starts: np.ndarray, last: bool) -> pa.RecordBatch:
    """A row for each run of a slice, given by its start, settling what the slice itself shows.

    Of each run, the least document's rows are left to be compared with other slices.  The
    other documents' rows are decided here and carry a key of their own, so that frequent
    runs do not pile up under one key.  Before the last level, a run in two documents is
    decided for both.
    """
    text = words.text_of_word()[starts]
    ids = rows["doc_id"].to_numpy()[text]
    order = np.lexsort((ids, runs[starts]))
    starts, text, ids = starts[order], text[order], ids[order]
    hashes = runs[starts]
    begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][: len(hashes)])
    sizes = np.diff(np.r_[begins, len(hashes)])
    later = ids > np.repeat(ids[begins], sizes)
    decided = later if last or not len(begins) else np.repeat(np.logical_or.reduceat(later, begins), sizes)
    own = mix(ids.astype(np.uint64) + mix(starts.astype(np.uint64)))
    keys = np.where(later, own, hashes).view(np.int64)
    # Rows of one document go out together, which compresses its repeated columns in the shuffle.
    back = np.argsort(starts, kind="stable")
    keys, decided, starts, text, ids = keys[back], decided[back], starts[back], text[back], ids[back]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(keys),
            pa.array(decided),
            pa.array(ids),
            pa.array(rows["content"].to_numpy()[text]),
            pa.array((starts - words.first[text]).astype(np.int32)),
        ],
        names=["run", "decided", "doc_id", "content", "place"],
    )


def _level_rows(length: int, before: int | None, window: int):
    """The runs of ``length`` words to compare: those selected by windows that survived ``before``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = split_words(rows["text"], _WORDS)
                starts, selected, runs = select_runs(words, length, window)
                if before:
                    selected = selected[np.isin(starts, _surviving(words, rows["places"], before, window))]
                yield _run_rows(rows, words, runs, np.unique(selected), last=length == window)

    return run


def _join_places(texts: DataFrame, places: DataFrame) -> DataFrame:
    # Both sides of every level shuffle on the same key, so Spark moves the texts once.
    return texts.join(places, ["doc_id", "content"], "left")


def _without(window: int):
    """Each text without the words that its repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = split_words(rows["text"], _WORDS)
                steps = np.zeros(len(words.begin) + 1, np.int64)
                for first, found in zip(words.first.tolist(), rows["places"].to_pylist()):
                    if found:
                        at = first + np.asarray(found)
                        np.add.at(steps, at, 1)
                        np.add.at(steps, at + window, -1)
                keep = np.cumsum(steps[:-1]) == 0
                kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"],
                        pa.array(np.diff(words.first)),
                        pa.array(np.diff(words.first) - np.diff(kept)),
                        _joined(words, keep, kept),
                    ],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    return run


def _joined(words: Words, keep: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by one space."""
    begin, end = words.begin[keep], words.end[keep]
    sizes = end - begin + 1
    ends = np.cumsum(sizes)
    data = np.full(int(ends[-1]) if len(ends) else 0, 0x20, np.uint8)
    # Copy whole words: byte j of a word sits at its new start plus j.
    source = np.arange(len(data)) - np.repeat(ends - sizes, sizes) + np.repeat(begin, sizes)
    inside = np.ones(len(data), bool)
    inside[ends - 1] = False
    data[inside] = words.data[source[inside]]
    bounds = np.r_[0, ends][kept]
    # A text's last space is dropped by ending it one byte early.
    lasts = np.unique(bounds[1:][np.diff(kept) > 0]) - 1
    solid = np.ones(len(data), bool)
    solid[lasts] = False
    offsets = bounds - np.searchsorted(lasts, bounds)
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[solid])
    ).cast(pa.string())


def _plain(docs: DataFrame, column: str, name: str, kind: str) -> Column:
    """The column under the given name and type; untouched if it has them, so that equal shuffles are shared."""
    if column == name and docs.schema[column].dataType.simpleString() == kind:
        return F.col(column)
    return F.col(column).cast(kind).alias(name)


def drop_repeated_passages(
    docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Remove every word covered by a window of words that also starts in a document of smaller id.

    Words are what lies between white space, compared unchanged.  Repeats are judged on the
    whole input, not on what is left.  Windows are compared by 64-bit hashes.

    Returns ``doc_id, n_words, n_removed, text`` for every row of ``docs``, the text being the
    kept words joined by one space.  A null text has no words.  Repeats inside one document or
    between rows sharing an id stay, and a row without an id is kept whole.  Other columns of
    ``docs`` are not read.
    """
    texts = docs.select(
        _plain(docs, id_column, "doc_id", "bigint"),
        F.xxhash64(text_column).alias("content"),
        _plain(docs, text_column, "text", "string"),
    )
    named = texts.where(F.col("doc_id").isNotNull())
    rows, before = named, None
    for length in [*_levels(window), window]:
        compared = rows.mapInArrow(_level_rows(length, before, window), _ROWS)
        same = Window.partitionBy("run")
        least, most = F.min("doc_id").over(same), F.max("doc_id").over(same)
        repeated = (F.col("doc_id") > least) if length == window else (most > least)
        places = (
            compared.select("doc_id", "content", "place", (F.col("decided") | repeated).alias("repeated"))
            .where("repeated")
            .groupBy("doc_id", "content")
            .agg(F.collect_list("place").alias("places"))
        )
        rows, before = _join_places(named, places), length
    unnamed = texts.where(F.col("doc_id").isNull()).withColumn("places", F.lit(None).cast("array<int>"))
    return rows.unionByName(unnamed).mapInArrow(
        _without(window), "doc_id long, n_words long, n_removed long, text string"
    )
