"""Search of benchmark passages in training documents, by winnowed fingerprints.

A document leaks an item when it holds a window of the item's words.  Hashing every window of
the corpus into a join would shuffle a row per word.  Instead both sides keep one fingerprint
per window: the short run of words with the least hash in it.  Two texts that share a window
share its fingerprint, so no shared passage of a window's length or more is missed.  Documents
send on only the windows whose fingerprint may occur in the benchmark; there each hit is
extended to the whole window before it counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm import bitmaps
from wayfold.llm.wordhash import mix, run_hashes, select_runs, split_words, text_slices, word_rule
from wayfold.session import stage

#: Words per fingerprint; shorter ones occur by chance, longer ones select more places.
FINGERPRINT = 5

#: Words are runs of digits, letters a-z and non-ASCII characters.
_WORDS = word_rule(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), fold_ascii=True)

_WINDOWS = pa.list_(
    pa.struct([("fingerprint", pa.int64()), ("window", pa.int64()), ("place", pa.int32()), ("length", pa.int32())])
)
_SCAN = "n_words long, windows array<struct<fingerprint: long, window: long, place: int, length: int>>"


def _windows(key_columns: list[str], lengths: list[int] | None, window: int, shared=None):
    """Per text, its word count and its windows with their fingerprints.

    ``lengths`` are the window lengths to look for.  Without it, the texts are items: one of
    fewer than ``window`` words is a single window.  ``shared`` is a bitmap of the fingerprints
    worth sending on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                words = split_words(rows["text"], _WORDS)
                sizes = np.diff(words.first)
                text, parts = words.text_of_word(), []
                for length in lengths or range(1, window + 1):
                    starts, selected, runs = select_runs(words, min(length, FINGERPRINT), length)
                    # Runs of different windows never meet, so the length is part of the fingerprint.
                    prints = mix(runs[selected] + np.uint64(length))
                    use = np.ones(len(starts), bool)
                    if lengths is None and length < window:
                        use = sizes[text[starts]] == length
                    if shared is not None:
                        use &= bitmaps.has(shared.value, bitmaps.slot(prints))
                    whole = run_hashes(words.hashes, length)[starts[use]]
                    parts.append((starts[use], prints[use], whole, np.full(use.sum(), length)))
                starts, prints, whole, length = (np.concatenate(x) for x in zip(*parts))
                order = np.argsort(text[starts], kind="stable")
                starts = starts[order]
                offsets = np.searchsorted(text[starts], np.arange(len(sizes) + 1))
                values = pa.StructArray.from_arrays(
                    [
                        pa.array(prints[order].view(np.int64)),
                        pa.array(whole[order].view(np.int64)),
                        pa.array((starts - words.first[text[starts]]).astype(np.int32)),
                        pa.array(length[order].astype(np.int32)),
                    ],
                    fields=list(_WINDOWS.value_type),
                )
                yield pa.RecordBatch.from_arrays(
                    [*(rows[c] for c in key_columns), pa.array(sizes), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)],
                    names=[*key_columns, "n_words", "windows"],
                )

    return run


def _covered(windows) -> F.Column:
    """How many words the windows cover together, from an array of places and lengths."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))

    def add(seen, w):
        end = F.greatest(seen["end"], w["place"] + w["length"])
        return F.struct(
            (seen["total"] + end - F.greatest(seen["end"], w["place"])).alias("total"), end.alias("end")
        )

    return F.aggregate(F.sort_array(windows), start, add, lambda seen: seen["total"])


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Count the words of each document that lie in a benchmark item's windows.

    Words are runs of digits, letters and non-ASCII characters, with A-Z read as a-z.  An item
    is cut into all its windows of ``window`` consecutive words; an item of fewer words, but
    not none, is one window.

    Returns ``doc_id, n_words, n_hit, items`` for every row of ``docs``; ``items`` are the ids of
    the items found, as strings in order.  A null text has no words; an item whose id is null
    counts towards ``n_hit`` but is not named.  Other columns are not read.
    """
    items = stage(
        benchmark.select(F.col(item_column).cast("string").alias("item_id"), F.col(item_text_column).alias("text"))
        .mapInArrow(_windows(["item_id"], None, window), "item_id string, " + _SCAN)
        .select("item_id", F.inline("windows"))
        .select("item_id", "fingerprint", "window", "length")
        .distinct(),
        "benchmark-windows",
    )
    lengths = sorted(r.length for r in items.select("length").distinct().collect())
    prints = items.select(bitmaps.slot_column(F.col("fingerprint")).alias("slot"))
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps.build_bitmap(prints))

    keys = ["doc_id", "content"]
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(text_column).alias("content"),
        F.col(text_column).alias("text"),
    )
    scanned = stage(
        texts.mapInArrow(_windows(keys, lengths or [window], window, shared), "doc_id long, content long, " + _SCAN),
        "document-windows",
    )
    found = scanned.select(*keys, F.inline("windows")).distinct().join(items, ["fingerprint", "window", "length"])
    hits = found.groupBy(F.col("doc_id").alias("hit_id"), F.col("content").alias("hit_content")).agg(
        _covered(F.collect_set(F.struct("place", "length"))).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("items"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("content") == F.col("hit_content"))
    return scanned.join(hits, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
