"""Word boundaries and n-gram hashes of many texts at once, with numpy over Arrow buffers.

Used inside Spark tasks by the operators that compare passages of text.  All hashes are
64-bit and depend only on the words, so they agree between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession

from wayfold.session import scoped_conf

#: Bytes of text worked on at a time; bounds a task's memory whatever the batch size.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    x ^= x >> np.uint64(32)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


@dataclass(frozen=True)
class WordRule:
    """Which UTF-8 bytes belong to words, and the value each contributes to a word's hash."""

    is_word: np.ndarray
    values: np.ndarray


def word_rule(separators: bytes, fold_ascii: bool) -> WordRule:
    """Words are runs of bytes outside ``separators`` (ASCII only); ``fold_ascii`` reads A-Z as a-z."""
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    values = _BYTE_VALUES.copy()
    if fold_ascii:
        values[65:91] = values[97:123]
        is_word[65:91] = is_word[97:123]
    return WordRule(is_word, values)


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])


@dataclass
class Words:
    """The words of several texts, in order; text ``i`` holds words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def texts(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts()), np.diff(self.first))


_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES * 2)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, base, np.uint64))])
            for base in (_BASE, _INVERSE)
        )
    return _powers


def small_batches(spark: SparkSession) -> scoped_conf:
    """Send texts to Python a thousand at a time while a block runs, which bounds what a task holds of them."""
    return scoped_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def text_slices(table: pa.RecordBatch | pa.Table, column: str) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows holding about ``SLICE_BYTES`` of text each; a text is never cut."""
    sizes = pc.fill_null(pc.binary_length(table[column]), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield table.slice(start, stop - start)
        start = stop
    # Python workers outlive their tasks and would keep what Arrow has freed.
    pa.default_memory_pool().release_unused()


def utf8_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each begins (one more entry than texts); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, bounds - bounds[0]


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """The hashes of the byte spans from ``begin`` to ``end``; equal bytes hash alike wherever they stand."""
    powers, inverses = _power_tables(len(data) + 1)
    terms = values[data]
    terms *= powers[: len(data)]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    return mix((sums[end] - sums[begin]) * inverses[begin])


def split_words(texts: pa.Array | pa.ChunkedArray, rule: WordRule) -> Words:
    """Find and hash the words of every text."""
    data, bounds = utf8_buffers(texts)
    inside = rule.is_word[data]
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside.copy()
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    begin = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside.copy()
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(data, begin, end, rule.values)
    return Words(data, begin, end, np.searchsorted(begin, bounds), hashes)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two adjoining (or overlapping) word runs, from the hashes of both."""
    return mix(left * np.uint64(0xE7037ED1A0B428DB) + (right ^ (right >> np.uint64(31))))


def run_hashes(hashes: np.ndarray, length: int, have: int = 1) -> np.ndarray:
    """Hashes of all runs of ``length`` words, from those of runs of ``have`` words.

    Lengths double step by step; the last step joins two overlapping runs.  Entry ``i``
    is the run that begins at word ``i``; runs may cross from one text into the next, and
    callers use only those that do not.
    """
    while have < length and len(hashes):
        step = min(have, length - have)
        hashes = join_hashes(hashes[:-step], hashes[step:])
        have += step
    return hashes


def whole_runs(first: np.ndarray, length: int, n_runs: int) -> np.ndarray:
    """Which of ``n_runs`` runs of ``length`` words lie inside one text."""
    ends = np.repeat(first[1:], np.diff(first))[:n_runs]
    return np.arange(len(ends)) + length <= ends


def select_runs(words: Words, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The starts of all windows, the run of ``length`` words that each selects, and the run hashes.

    A window selects its run with the least hash, the first of equals.  Equal windows select
    the same run wherever they stand, and neighbouring windows mostly share theirs.
    """
    runs = run_hashes(words.hashes, length)
    starts = np.flatnonzero(whole_runs(words.first, window, max(0, len(words.hashes) - window + 1)))
    if not len(starts):
        return starts, starts, runs
    offsets = sliding_window_view(runs, window - length + 1)[starts].argmin(axis=1)
    return starts, starts + offsets, runs


def gather_runs(values: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``first``, one after the other."""
    ends = np.cumsum(sizes)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - sizes), sizes)]
