"""Exact join of documents by the Jaccard similarity of their word shingles.

Two documents are linked when their shingle sets overlap enough.  The result names, for
every document, the group it belongs to; the millions of pairs inside a large group are never
listed.

1. **Equal sets** collapse into one representative, so copies cost one row each.
2. **Small sets** are joined by enumeration: a set emits every subset that a similar set
   could share with it whole.  Sets meeting in a subset are compared by size alone.
3. **Large sets** are joined through inverted lists.  Shingles are put in one global order,
   frequent ones last.  Similar sets must share a shingle in the first part of both, so only
   those parts are listed.  Each list first compares its members with two centres among the
   sets of about their size; members that are still in different groups are then compared
   with each other.

The boundary between small and large is where enumerating subsets starts to cost more rows
than listing.  Candidates are dropped only by bounds that no similar pair can break, and the
survivors are verified on their full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm import bitmaps
from wayfold.llm.wordhash import (
    WHITE_SPACE,
    Words,
    mix,
    run_hashes,
    small_batches,
    split_words,
    text_slices,
    word_rule,
)
from wayfold.operators.graph import component_labels
from wayfold.session import stage

#: Documents per part of the shingle counts; keeps a part to a few MB.
DOCUMENTS_PER_PART = 4096

#: A list entry is shuffled, compared and verified; it is worth this many enumerated subsets.
LIST_ENTRY_COST = 12

#: Parity bits kept per set to bound the overlap of two sets before reading them.
SKETCH_WORDS = 16

_WORDS = word_rule(WHITE_SPACE, fold_ascii=True)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a text of fewer words is one shingle."""
    runs = run_hashes(words.hashes, size)
    short = {n: run_hashes(words.hashes, n) for n in range(1, size)}
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            out.append(short[b - a][a : a + 1] if b > a else runs[:0])
    return out


def _allowed_loss(size: int, percent: int) -> int:
    """How many elements a set of ``size`` can have that a similar set lacks."""
    return size - -(-percent * size // 100)


def _subset_count(size: int, percent: int) -> int:
    return sum(math.comb(size, lost) for lost in range(_allowed_loss(size, percent) + 1))


def small_set_boundary(percent: int) -> int:
    """The largest set size for which enumerating subsets costs no more than listing."""
    size = 1
    while _subset_count(size + 1, percent) <= LIST_ENTRY_COST * (_allowed_loss(size + 1, percent) + 1):
        size += 1
    return size


_PACKED = pa.schema([("part", pa.int32()), ("once", pa.binary()), ("often", pa.binary()), ("counts", pa.binary())])


def _count_keys(shingle: int, part_bits: int):
    """Rows of packed shingle keys per part: those seen once in a slice, and those seen more often with counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sets = shingle_sets(split_words(rows["text"], _WORDS), shingle)
                keys, counts = np.unique(np.concatenate(sets) >> np.uint64(32 - part_bits), return_counts=True)
                parts = keys >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(parts)) + 1
                out = {"part": [], "once": [], "often": [], "counts": []}
                for k, n in zip(np.split(keys, cuts), np.split(counts, cuts)):
                    if len(k):
                        low, single = (k & np.uint64(0xFFFFFFFF)).astype(np.uint32), n == 1
                        out["part"].append(int(k[0] >> np.uint64(32)))
                        out["once"].append(low[single].tobytes())
                        out["often"].append(low[~single].tobytes())
                        out["counts"].append(n[~single].astype(np.uint32).tobytes())
                yield pa.RecordBatch.from_pydict(out, _PACKED)

    return run


def _sum_keys(table: pa.Table) -> pa.Table:
    """The bitmap slots of one part's repeated shingles, with the power of two that their count reaches."""
    read = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), np.uint32)
    once, often, counts = read("once"), read("often"), read("counts")
    keys = np.concatenate([once, often])
    order = np.argsort(keys, kind="stable")
    weights = np.concatenate([np.ones(len(once), np.int64), counts.astype(np.int64)])[order]
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    total = np.add.reduceat(weights, starts) if len(starts) else weights
    again = total > 1
    full = (np.uint64(table["part"][0].as_py()) << np.uint64(32)) | keys[starts][again].astype(np.uint64)
    return pa.table(
        {"slot": bitmaps.slot(mix(full)).astype(np.int64), "level": np.log2(total[again]).astype(np.int32)}
    )


def _shingle_counts(docs: DataFrame, shingle: int, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps of the shingles found in several documents, and of the frequent ones.

    Counts cover every document.  The count that makes a shingle frequent is the least power
    of two, from 16 on, at which the frequent ones fill a sixteenth of the bitmap at most.
    """
    keys = docs.mapInArrow(_count_keys(shingle, part_bits), "part int, once binary, often binary, counts binary")
    repeated = stage(keys.groupBy("part").applyInArrow(_sum_keys, "slot long, level int"), "shingle-counts")
    left, level = 1 << (bitmaps.BITS - 4), 4
    for row in repeated.where(F.col("level") >= 4).groupBy("level").count().orderBy(F.desc("level")).collect():
        left -= row["count"]
        if left < 0:
            level = row.level + 1
            break
    return bitmaps.build_bitmap(repeated), bitmaps.build_bitmap(repeated.where(F.col("level") >= level))


def _digest(values: np.ndarray) -> bytes:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest()


def _parity_sketch(values: np.ndarray) -> np.ndarray:
    """For every slot, whether an odd number of elements fall in it."""
    slots = (values & np.uint64(SKETCH_WORDS * 64 - 1)).astype(np.int64)
    odd = np.bincount(slots, minlength=SKETCH_WORDS * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


_DESCRIBED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n", pa.int32()),
        ("set_hash", pa.binary()),
        ("listed", pa.list_(pa.int64())),
        ("places", pa.list_(pa.int32())),
        ("subsets", pa.list_(pa.binary())),
        ("kept", pa.list_(pa.int32())),
        ("sketch", pa.list_(pa.int64())),
    ]
)


def _describe_sets(shingle: int, percent: int, part_bits: int, shared):
    """One row per document: its set's size and hash, what it puts in lists or enumerates, and its sketch."""
    boundary = small_set_boundary(percent)

    def describe(values: np.ndarray) -> tuple:
        repeated, frequent = shared.value
        n = len(values)
        if not n:
            return 0, None, [], [], [], [], None
        slots = bitmaps.slot(mix(values >> np.uint64(32 - part_bits)))
        late = bitmaps.has(frequent, slots)
        order = np.concatenate([np.flatnonzero(~late), np.flatnonzero(late)])
        loss = _allowed_loss(n, percent)
        # A small set can also resemble one just above the boundary, so it is listed as well.
        first = order[: loss + 1] if n * 100 > boundary * percent else order[:0]
        places = np.flatnonzero(bitmaps.has(repeated, slots[first]))
        subsets = [c for k in range(loss + 1) for c in combinations(range(n), n - k)] if n <= boundary else []
        return (
            n,
            _digest(values),
            values[first[places]].view(np.int64),
            places,
            [_digest(values[list(c)]) for c in subsets],
            [len(c) for c in subsets],
            _parity_sketch(values),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                sets = shingle_sets(split_words(rows["text"], _WORDS), shingle)
                columns = zip(*map(describe, sets))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *(pa.array(c, f.type) for c, f in zip(columns, list(_DESCRIBED)[1:]))],
                    schema=_DESCRIBED,
                )

    return run


def _sets_of(shingle: int, shared):
    """The full sets of the documents whose id may be in the shared bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)
            wanted = batch.filter(pa.array(bitmaps.has(shared.value, bitmaps.slot(mix(ids)))))
            for rows in text_slices(wanted, "text"):
                sets = shingle_sets(split_words(rows["text"], _WORDS), shingle)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "shingles"],
                )

    return run


def _id_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy().view(np.uint64)
        yield pa.RecordBatch.from_arrays([pa.array(bitmaps.slot(mix(ids)).astype(np.int64))], names=["slot"])


def _verified(texts: DataFrame, pairs: DataFrame, sketches: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` that reach the similarity: first by a bound from the sketches, then by the full sets."""
    spark = texts.sparkSession
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(*(F.col(c).alias(c if c == "doc_id" else f"{c}_{side}") for c in sketches.columns))
                           .withColumnRenamed("doc_id", side), side)
    differing = F.aggregate(
        F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)).cast("int")),
        F.lit(0),
        lambda total, bits: total + bits,
    )
    possible = differing * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    pairs = stage(pairs.where(possible).select("a", "b", "n_a", "n_b"), "possible-pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    wanted = spark.sparkContext.broadcast(bitmaps.build_bitmap(ids.mapInArrow(_id_slots, "slot long")))
    sets = texts.mapInArrow(_sets_of(shingle, wanted), "doc_id long, shingles array<long>")
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent)
        .select("a", "b")
    )


def _subset_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between small sets that meet in an enumerated subset.

    Comparing each member with the smallest of its subset is enough: if two members are
    similar through the subset, both are similar to that smallest one.
    """
    rows = sets.select("doc_id", "n", F.explode(F.arrays_zip("subsets", "kept")).alias("s")).select(
        "doc_id", "n", F.col("s.subsets").alias("subset"), F.col("s.kept").alias("kept")
    )
    least = rows.groupBy("subset").agg(F.min(F.struct("n", "doc_id")).alias("least"))
    return (
        rows.join(least, "subset")
        .where(F.col("doc_id") != F.col("least.doc_id"))
        .where(F.col("kept") * 100 >= (F.col("n") + F.col("least.n") - F.col("kept")) * percent)
        .select(F.col("doc_id").alias("a"), F.col("least.doc_id").alias("b"))
    )


def _can_match(x: str, y: str, percent: int) -> Column:
    """Whether two list entries leave enough elements for the sets to be similar.

    If this shingle is the first that two sets share, all they share is from it on.
    """
    left = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
    return left * (100 + percent) >= (F.col(f"{x}.n") + F.col(f"{y}.n")) * percent


def _size_band(n: Column, percent: int) -> Column:
    """A number that similar sets share, or that differs by one: the power of the least size ratio in ``n``."""
    return F.floor(F.log(n) / math.log(100 / min(percent, 99)))


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs, smaller id first, of the entries ``x`` and ``y``."""
    return (
        rows.where(F.col("x.doc_id") != F.col("y.doc_id"))
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )


def _list_links(texts: DataFrame, sets: DataFrame, links: DataFrame, shingle: int, percent: int) -> DataFrame:
    """All links that connect groups through inverted lists, given the ``links`` already found."""
    sketches = sets.select("doc_id", "n", "sketch")
    entries = sets.select("doc_id", "n", F.explode(F.arrays_zip("listed", "places")).alias("e")).select(
        F.col("e.listed").alias("shingle"),
        F.struct("doc_id", "n", F.col("e.places").alias("place")).alias("x"),
        _size_band(F.col("n"), percent).alias("band"),
    )
    # The two centres of a band: the text with the fewest rare shingles, usually the original, and the least id.
    # Copies that all lost the same part are too small to resemble the original, but resemble each other.
    centres = entries.groupBy("shingle", "band").agg(
        F.min(F.struct("x.place", "x.doc_id", "x.n")).alias("plain"), F.min("x").alias("first")
    )
    several = entries.groupBy("shingle").agg(F.count("*").alias("size")).where("size > 1").select("shingle")
    lists = stage(entries.join(several, "shingle").join(centres, ["shingle", "band"]), "shingle-lists")
    stars = lists.select("x", F.explode(F.array(F.struct("plain.doc_id", "plain.n", "plain.place"), "first")).alias("y"))
    found = stage(
        links.unionByName(_verified(texts, _pairs(stars.where(_can_match("x", "y", percent))), sketches, shingle, percent)),
        "links",
    )

    labels = component_labels(found.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    members = (
        lists.select("shingle", "x", F.col("x.doc_id").alias("node"))
        .join(labels, "node", "left")
        .select("shingle", "x", F.coalesce("component", "node").alias("component"))
    )
    sizes = members.groupBy("shingle", "component").count()
    main = (
        sizes.groupBy("shingle")
        .agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("shingle", F.col("main.component").alias("main"))
    )
    mixed = stage(members.join(main, "shingle"), "mixed-lists")
    others = mixed.where(F.col("component") != F.col("main")).select("shingle", "x", F.col("component").alias("own"))
    apart = (
        others.join(mixed.select("shingle", F.col("x").alias("y"), "component"), "shingle")
        .where(F.col("own") != F.col("component"))
        .where(_can_match("x", "y", percent))
    )
    return found.unionByName(_verified(texts, _pairs(apart), sketches, shingle, percent))


def similar_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose word-shingle sets reach ``percent`` Jaccard similarity, directly or in a chain.

    Words are what lies between white space, with A-Z read as a-z.  A text of fewer than
    ``shingle`` words has its whole word sequence as its only element.

    Returns ``doc_id, n_shingles, component_id`` for every row of ``docs``; ``component_id`` is
    the least id in the group.  A null or empty text has no shingles and is a group of its own.
    Rows that share an id count as one document in links; a row without an id has no group.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    with small_batches(texts.sparkSession):
        part_bits = max(6, min(30, math.ceil(math.log2(texts.count() / DOCUMENTS_PER_PART + 1))))
        context = texts.sparkSession.sparkContext
        shared = context.broadcast(_shingle_counts(texts, shingle, part_bits))
        described = stage(
            texts.mapInArrow(
                _describe_sets(shingle, percent, part_bits, shared),
                "doc_id long, n int, set_hash binary, listed array<long>, places array<int>, "
                "subsets array<binary>, kept array<int>, sketch array<long>",
            ),
            "shingle-sets",
        )
        content = [c for c in described.columns if c not in ("doc_id", "set_hash")]
        sets = stage(
            described.where("n > 0 and doc_id is not null")
            .groupBy("set_hash")
            .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in content)),
            "distinct-sets",
        )
        links = _list_links(texts, sets, _subset_links(sets, percent), shingle, percent)
        groups = component_labels(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    group_of_set = (
        sets.select("set_hash", F.col("doc_id").alias("node"))
        .join(groups, "node", "left")
        .select("set_hash", F.coalesce("component", "node").alias("component"))
    )
    return (
        described.select("doc_id", "n", "set_hash")
        .join(group_of_set, "set_hash", "left")
        .select(
            "doc_id",
            F.col("n").cast("long").alias("n_shingles"),
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        )
    )
