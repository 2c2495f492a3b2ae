"""Removal of lines that many documents repeat, with a store of sorted runs.

Documents arrive in batches.  A batch adds one run: for each line key, in how many of its
documents the line occurs and the largest id among them.  Runs are sorted by key and never
changed.  When a level has gathered enough runs, they are merged into one run of the next
level, so a long series of batches leaves few runs and rewrites each entry only a few times.
Batches are cleaned by a merge join of their lines with the runs.

Everything is built-in DataFrame functions.  Texts themselves are shuffled once, at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.session import stage

#: Space, tab, line feed, vertical tab, form feed and carriage return.
_WHITE_SPACE = " \t\n\v\f\r"

_KEY = ["key_a", "key_b"]


def _fold_ascii(text: Column) -> Column:
    """A-Z as a-z, other letters unchanged; ``lower`` does that, and faster, for ASCII text."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    slow = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(ascii_only, F.lower(text)).otherwise(slow)


def line_keys(docs: DataFrame, least_length: int) -> DataFrame:
    """``doc_id, content, place`` and a 128-bit key of every line of at least ``least_length`` characters."""
    lines = docs.select("doc_id", "content", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    stripped = lines.withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
    keyed = stripped.where(F.char_length("line") >= least_length).withColumn("line", _fold_ascii(F.col("line")))
    return keyed.select(
        "doc_id", "content", "place", F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b")
    )


class LineRuns:
    """Levelled runs of line keys with document counts."""

    def __init__(self, merge_at: int = 4):
        self.merge_at = merge_at
        self.levels: list[list[DataFrame]] = []

    def _sorted_run(self, entries: DataFrame) -> DataFrame:
        run = entries.groupBy(*_KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        return stage(run.sortWithinPartitions(*_KEY), "line-run")

    def add(self, lines: DataFrame) -> None:
        """Add the run of a batch whose documents are in no other batch; merge levels that are full."""
        found = lines.groupBy(*_KEY).agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        run, level = self._sorted_run(found), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.merge_at:
                return
            run = self._sorted_run(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            level += 1

    def frequent(self, least_docs: int) -> DataFrame:
        """The keys found in at least ``least_docs`` documents, with the largest id holding each."""
        runs = [run for level in self.levels for run in level]
        merged = runs[0] if len(runs) == 1 else self._sorted_run(reduce(DataFrame.unionByName, runs))
        return merged.where(F.col("n_docs") >= least_docs).select(*_KEY, "last_doc")


def _id_ranges(docs: DataFrame, batches: int) -> list[Column]:
    """Conditions that deal the documents into batches by id, as they would arrive."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return [F.lit(True)]
    width = (high - low) // batches + 1
    return [
        (F.col("doc_id") >= low + k * width) & (F.col("doc_id") < low + (k + 1) * width) for k in range(batches)
    ]


def drop_repeated_lines(
    docs: DataFrame,
    least_length: int = 40,
    least_docs: int = 5,
    batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Column | None = None,
) -> DataFrame:
    """Drop lines that occur in many documents from all but the document of largest id.

    Lines are split at line feeds and compared without surrounding white space and with A-Z
    read as a-z.  A line of at least ``least_length`` characters found in at least
    ``least_docs`` documents loses every occurrence outside the largest ``doc_id`` holding it.

    Returns ``doc_id, n_lines, n_dropped, text`` for every row of ``docs``.  A null or empty text is
    one empty line.  Rows sharing an id count as one document; a row without an id is kept
    whole and counts for no line.  Other columns of ``docs`` are not read, but ``carry``, if given,
    is added to each row as the column ``carried``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    carried = [] if carry is None else [carry.alias("carried")]
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("content"), text.alias("text"), *carried
    )
    runs, added = LineRuns(), []
    for batch in _id_ranges(texts, batches):
        added.append(stage(line_keys(texts.where(batch), least_length), "lines"))
        runs.add(added[-1])
    dropped = (
        reduce(DataFrame.unionByName, added)
        .join(runs.frequent(least_docs), _KEY)
        .where(F.col("doc_id") < F.col("last_doc"))
        .groupBy("doc_id", "content")
        .agg(F.collect_set("place").alias("dropped"))
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line, place: ~F.array_contains("dropped", place))
    return texts.join(dropped, ["doc_id", "content"], "left").select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        *(["carried"] if carried else []),
    )
