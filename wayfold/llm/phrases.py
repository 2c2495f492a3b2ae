"""Phrases of two to four words that stand together far more often than their parts.

A phrase scores ``2,000,000 a / (l + r)``: its own count against those of the two parts it is cut into,
at the cut that gives the least.  Phrases grow best first from their most promising beginnings and
endings.  If ``p`` begins a longer phrase, that phrase occurs at most as often as ``p``, and its cut behind
the first word bounds its score by ``2,000,000 f(p) / (f(p) + f(first word))``; the same holds for endings
and the last word.  Each language has a threshold, and only what may still reach it is grown and counted.
If fewer phrases than asked for reach it, the threshold is lowered and growth goes on from there.

Tasks count in memory and send one row per phrase and few million words.  What may grow is sent to them as
bitmaps of a fixed size.  These may let through too much, but never hold anything back, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfold.llm.bitmaps import build_bitmap, has, slot, slot_column
from wayfold.llm.wordhash import (
    gather_runs, join_hashes, run_hashes, small_batches, span_hashes, split_words, text_slices, word_rule,
)
from wayfold.session import stage

#: The language of texts without one.
UNDETERMINED = "und"

#: Rows that a task gathers before it adds them up, and distinct ones it keeps before it sends them on.
GATHERED, KEPT = 500_000, 250_000

_SCALE = 2_000_000
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORDS = word_rule(b" \t.,;:!?\n\x0b\x0c\r", fold_ascii=True)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


class _Piecewise:
    """The words of some texts as keys that differ between languages, and how far each piece goes on."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.words = words = split_words(rows["text"], _WORDS)
        languages = rows["lang"].dictionary_encode()
        names = [n.encode() for n in languages.dictionary.to_pylist()]
        ends = np.cumsum([0, *map(len, names)])
        hashes = span_hashes(np.frombuffer(b"".join(names), np.uint8), ends[:-1], ends[1:])
        self.language = languages.indices.to_numpy()[words.text_of_word()]
        self.names = languages.dictionary
        self.keys = join_hashes(hashes[self.language], words.hashes) if len(names) else words.hashes
        piece = np.cumsum(_ENDS[words.data])[words.begin] if len(words.begin) else words.begin
        joined = (piece[1:] == piece[:-1]) & (np.diff(words.text_of_word()) == 0)
        last = np.flatnonzero(np.r_[~joined, True])
        # Words from each one to the end of its piece.
        self.left = last[np.searchsorted(last, np.arange(len(piece)))] - np.arange(len(piece)) + 1 if len(piece) else piece

    def runs(self, length: int) -> np.ndarray:
        """The keys of all runs of ``length`` words; those that leave their piece are not to be used."""
        return run_hashes(self.keys, length)


def _add_up(rows: Iterator[pa.Table], total: str) -> Iterator[pa.RecordBatch]:
    """Add up the column ``total`` of equal rows, as far as they meet in memory."""

    def combined(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        keys = [c for c in table.column_names if c != total]
        return table.group_by(keys, use_threads=False).aggregate([(total, "sum")]).rename_columns([*keys, total])

    held, size = [], 0
    for table in rows:
        held.append(table)
        size += len(table)
        if size >= GATHERED:
            held = [combined(held)]
            size = len(held[0])
            if size >= KEPT:
                yield from held[0].to_batches(max_chunksize=20_000)
                held, size = [], 0
    if size:
        yield from combined(held).to_batches(max_chunksize=20_000)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def tables() -> Iterator[pa.Table]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                texts = _Piecewise(rows)
                keys, first, counts = np.unique(texts.keys, return_index=True, return_counts=True)
                begin, end = texts.words.begin[first], texts.words.end[first]
                letters = gather_runs(_LOWER[texts.words.data], begin, end - begin)
                offsets = np.r_[0, np.cumsum(end - begin)]
                strings = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(offsets), pa.py_buffer(letters))
                yield pa.table(
                    {"lang": texts.names.take(pa.array(texts.language[first])), "w1": _signed(keys),
                     "word": strings.cast(pa.string()), "n": pa.array(counts)}
                )

    yield from _add_up(tables(), "n")


def _count_runs(length: int, wanted: Callable[[_Piecewise], np.ndarray]):
    """Count the runs of ``length`` words that lie in one piece and that ``wanted`` picks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def tables() -> Iterator[pa.Table]:
            for batch in batches:
                for rows in text_slices(batch, "text"):
                    texts = _Piecewise(rows)
                    keys = texts.runs(length)
                    if len(texts.keys) < length:
                        continue
                    at = np.flatnonzero((texts.left[: len(keys)] >= length) & wanted(texts)[: len(keys)])
                    parts = {f"w{k + 1}": _signed(texts.keys[at + k]) for k in range(length)}
                    yield pa.table({**parts, "key": _signed(keys[at]), "a": pa.array(np.ones(len(at), np.int64))})

        yield from _add_up(tables(), "a")

    return run


def _counted(texts: DataFrame, length: int, least: int, wanted: Callable[[_Piecewise], np.ndarray]) -> DataFrame:
    """``w1 .. wN, key, a`` of every run that ``wanted`` picks and that occurs ``least`` times."""
    parts = [f"w{k + 1}" for k in range(length)]
    schema = ", ".join(f"{c} long" for c in (*parts, "key", "a"))
    counts = texts.mapInArrow(_count_runs(length, wanted), schema).groupBy(*parts, "key")
    return counts.agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def _bitmap(phrases: DataFrame, chosen: Column | None = None) -> np.ndarray:
    rows = phrases if chosen is None else phrases.where(chosen)
    return build_bitmap(rows.select(slot_column(F.col("key")).alias("slot")))


def _exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def _score(a: Column, left: Column, right: Column) -> Column:
    """The floored score, in decimals where products pass 64 bits."""
    return F.call_function("div", _exact(a) * F.lit(_SCALE).cast("decimal(10,0)"), _exact(left) + _exact(right))


def _cuts(*cuts: tuple[str, str]) -> Column:
    """The cut of the least score, the earliest of equals, as ``struct(score, k, l, r)``; null if a part is."""
    scored = [
        F.struct(
            _score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
            F.col(left).alias("l"), F.col(right).alias("r"),
        )
        for k, (left, right) in enumerate(cuts, 1)
    ]
    return F.least(*scored) if len(scored) > 1 else scored[0]


def _may_reach(end: str) -> Column:
    """Whether phrases that go on from this one may reach the threshold; ``end`` counts its outermost word."""
    return _score(F.col("a"), F.col("a"), F.col(end)) >= F.col("threshold")


def _parts_of(phrases: DataFrame, names: list[str], **columns: str) -> DataFrame:
    """``phrases`` as parts of longer ones: their words under ``names``, and chosen columns renamed."""
    words = [c for c in ("w1", "w2", "w3") if c in phrases.columns]
    return phrases.select(*(F.col(w).alias(n) for w, n in zip(words, names)), *(F.col(c).alias(n) for n, c in columns.items()))


def _without_covered(phrases: DataFrame, longer: DataFrame, cover: int) -> DataFrame:
    """Leave out phrases that lie in one of ``longer``, one word longer, with ``cover`` percent of their count.

    Still longer ones need no look: what they cover, the phrase between covers as well.
    """
    words = [c for c in ("w1", "w2", "w3") if c in phrases.columns]
    ends = [f"w{k + 2}" for k in range(len(words))]
    both = _parts_of(longer, words, around="a").unionByName(
        longer.select(*(F.col(e).alias(w) for e, w in zip(ends, words)), F.col("a").alias("around"))
    )
    most = both.groupBy(*words).agg(F.max("around").alias("around"))
    covered = _exact(F.col("around")) * 100 >= _exact(F.col("a")) * cover
    return phrases.join(most, words, "left").where(~F.coalesce(covered, F.lit(False))).drop("around")


def _grow(texts: DataFrame, pairs: DataFrame, thresholds: DataFrame, least: int, cover: int) -> DataFrame:
    """All phrases that reach their language's threshold and are not covered: ``lang, w1 .. w4, a, cut``."""
    shares = texts.sparkSession.sparkContext.broadcast
    pairs = stage(pairs.join(thresholds, "lang"), "pairs")
    frequent, begins, ends = shares(_bitmap(pairs)), shares(_bitmap(pairs, _may_reach("f1"))), shares(_bitmap(pairs, _may_reach("f2")))

    def three(found: _Piecewise) -> np.ndarray:
        slots = slot(found.runs(2))
        usual = has(frequent.value, slots)
        return usual[:-1] & usual[1:] & (has(begins.value, slots[:-1]) | has(ends.value, slots[1:]))

    triples = (
        _counted(texts, 3, least, three)
        .join(_parts_of(pairs, ["w1", "w2"], lang="lang", threshold="threshold", f1="f1", f12="a"), ["w1", "w2"])
        .join(_parts_of(pairs, ["w2", "w3"], f23="a", f3="f2"), ["w2", "w3"])
    )
    triples = stage(triples.withColumn("cut", _cuts(("f1", "f23"), ("f12", "f3"))), "triples")
    begins3, ends3 = shares(_bitmap(triples, _may_reach("f1"))), shares(_bitmap(triples, _may_reach("f3")))

    def four(found: _Piecewise) -> np.ndarray:
        usual, slots = has(frequent.value, slot(found.runs(2))), slot(found.runs(3))
        return usual[:-2] & usual[1:-1] & usual[2:] & (has(begins3.value, slots[:-1]) | has(ends3.value, slots[1:]))

    # One that only covers another may lack a part that cannot reach the threshold; it has no cut then.
    fours = (
        _counted(texts, 4, least, four)
        .join(_parts_of(triples, ["w1", "w2", "w3"], lang="lang", threshold="threshold", f1="f1", f12="f12", f123="a"), ["w1", "w2", "w3"], "left")
        .join(_parts_of(triples, ["w2", "w3", "w4"], f234="a", f34="f23", f4="f3"), ["w2", "w3", "w4"], "left")
    )
    complete = F.col("f123").isNotNull() & F.col("f234").isNotNull()
    fours = stage(fours.withColumn("cut", F.when(complete, _cuts(("f1", "f234"), ("f12", "f34"), ("f123", "f4")))), "quadruples")

    none = F.lit(None).cast("long")
    kept = [
        _without_covered(pairs, triples, cover).withColumns({"w3": none, "w4": none}),
        _without_covered(triples, fours, cover).withColumn("w4", none),
        fours,
    ]
    reached = [p.where("cut.score >= threshold").select("lang", "w1", "w2", "w3", "w4", "a", "cut") for p in kept]
    return reached[0].union(reached[1]).union(reached[2])


def mine_phrases(
    docs: DataFrame,
    top: int = 2000,
    least: int = 30,
    cover: int = 80,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """The ``top`` best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A-Z is lower-cased.  Texts are split at ``. , ; : ! ?`` and line ends into pieces, and these at spaces
    and tabs into words; a phrase lies within one piece.  ``a`` counts all its occurrences, at least
    ``least``; ``l`` and ``r`` those of the two parts at its cut; ``n`` all words of the language.  A phrase
    inside a longer one with at least ``cover`` percent of its count is left out.  Ranks go by score, count
    and phrase.  Null texts have no words, and a null language is ``und``.  Words are told apart by 64-bit
    hashes.
    """
    texts = docs.select(
        F.coalesce(F.col(language_column).cast("string"), F.lit(UNDETERMINED)).alias("lang"), F.col(text_column).alias("text")
    )
    with small_batches(docs.sparkSession):
        words = texts.mapInArrow(_count_words, "lang string, w1 long, word string, n long")
        words = stage(words.groupBy("lang", "w1", "word").agg(F.sum("n").alias("n")), "words")
        frequent = words.where(F.col("n") >= least)
        usual = docs.sparkSession.sparkContext.broadcast(_bitmap(frequent.withColumn("key", F.col("w1"))))

        def two(found: _Piecewise) -> np.ndarray:
            frequent = has(usual.value, slot(found.keys))
            return frequent[:-1] & frequent[1:]

        pairs = (
            _counted(texts, 2, least, two)
            .join(frequent.select("w1", "lang", F.col("n").alias("f1")), "w1")
            .join(frequent.select(F.col("w1").alias("w2"), F.col("n").alias("f2")), "w2")
        )
        pairs = stage(pairs.withColumn("cut", _cuts(("f1", "f2"))), "scored-pairs")

        # The first threshold is the score of a pair that four times as many as asked for reach.
        order = Window.partitionBy("lang").orderBy(F.col("cut.score").desc())
        ranked = pairs.select("lang", "cut.score", F.row_number().over(order).alias("place")).where(F.col("place") <= 4 * top)
        enough = F.when(F.count(F.lit(1)) == 4 * top, F.min("score")).otherwise(0)
        thresholds = stage(ranked.groupBy("lang").agg(enough.alias("threshold")), "thresholds")
        while True:
            found = stage(_grow(texts, pairs, thresholds, least, cover), "phrases")
            counts = found.groupBy("lang").agg(F.count(F.lit(1)).alias("found"))
            judged = thresholds.join(counts, "lang", "left").withColumn(
                "open", (F.col("threshold") > 0) & (F.coalesce("found", F.lit(0)) < top)
            )
            if judged.where("open").isEmpty():
                break
            lower = F.when(F.col("open"), F.call_function("div", F.col("threshold"), F.lit(4).cast("long")))
            thresholds = stage(judged.select("lang", lower.otherwise(F.col("threshold")).alias("threshold")), "thresholds")

    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase")
    spelled = found
    for k in range(1, 5):
        spelled = spelled.join(frequent.select(F.col("w1").alias(f"w{k}"), F.col("word").alias(f"word{k}")), f"w{k}", "left")
    phrase = F.concat_ws(" ", *(f"word{k}" for k in range(1, 5)))
    ranked = (
        spelled.select("lang", phrase.alias("phrase"), "a", "cut")
        .withColumn("rank", F.row_number().over(best).cast("long"))
        .where(F.col("rank") <= top)
    )
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
