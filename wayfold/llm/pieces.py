"""Encoding into SentencePiece ids and decoding back, on a relational lattice.

A text's segmentation falls apart into units that no piece of the vocabulary spans, mostly
words.  The units that recur most form a lexicon of bounded size, segmented once by Spark:

1. Every unit is exploded into its substrings of bounded length.
2. An equi-join with the piece table keeps the substrings that are pieces: the edges of the
   unit's lattice.
3. The edges are grouped by unit, and a higher-order ``aggregate`` folds them into the unit's
   segmentation.

The lexicon goes to every task, which looks its texts' units up and merges the rare ones itself,
by the same rule.  Texts are never shuffled.

For a byte-pair vocabulary the fold merges, step by step, the two neighbouring symbols whose
union is the best piece, which gives the ids of the SentencePiece library.  The state of the
fold is a bit mask of the symbol boundaries.
"""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfold.llm.id_memory import IdMemory, flat_lists
from wayfold.llm.wordhash import small_batches, span_hashes, text_slices, utf8_buffers
from wayfold.session import scoped_conf, stage

#: Units up to this length have their boundaries in one 64-bit mask; longer ones are merged in Python.
MASK_CHARACTERS = 61

#: Units in the lexicon; about 10 MB.
LEXICON = 200_000

_SPACE = "▁"
_UNKNOWN = 3


@dataclass(frozen=True)
class PieceTable:
    """The pieces of a byte-pair SentencePiece model, with a space where the model writes its mark for one."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    normal: list[int]

    @cached_property
    def rank(self) -> dict[str, tuple[float, int]]:
        """For each piece that text can be made of, its rank (least is best) and id."""
        return {self.pieces[i]: (-self.scores[i], i) for i in self.normal}

    @cached_property
    def kinds(self) -> np.ndarray:
        """For every code point: 0 space, 1 letter or mark, 2 other, 3 not in the vocabulary."""
        kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        for c in {c for piece in self.rank for c in piece}:
            kinds[ord(c)] = 0 if c == " " else 1 if c.isalpha() else 2
        return kinds

    @cached_property
    def joined(self) -> np.ndarray:
        """Whether some piece holds a character of one kind followed by one of the other."""
        joined = np.zeros((4, 4), bool)
        for piece in self.rank:
            kinds = self.kinds[[ord(c) for c in piece]]
            joined[kinds[:-1], kinds[1:]] = True
        return joined

    def merge(self, unit: str) -> list[int]:
        """The ids of one unit, by repeatedly merging the best pair of neighbours."""
        parts: list[str | None] = list(unit)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str, str]] = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(parts)
            if right < len(parts) and (found := self.rank.get(parts[left] + parts[right])):
                heapq.heappush(queue, (found[0], left, parts[left], parts[right]))

        for k in range(len(parts)):
            offer(k)
        while queue:
            _, left, a, b = heapq.heappop(queue)
            right = after[left]
            if parts[left] != a or right == len(parts) or parts[right] != b:
                continue
            parts[left], parts[right] = a + b, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left])
            offer(left)
        out: list[int] = []
        for part in parts:
            if part in self.rank:
                out.append(self.rank[part][1])
            elif part is not None:
                out.extend(self.byte_ids[b] for b in part.encode("utf-8"))
        return out


def load_pieces(path: str) -> PieceTable:
    """Read a SentencePiece model file.

    Raises ``ValueError`` for models whose rules are not covered: those that are not byte-pair
    models with byte fallback, or that rewrite text beyond marking spaces.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    trainer, rules, kind = model.trainer_spec, model.normalizer_spec, proto.ModelProto.SentencePiece
    if trainer.model_type != proto.TrainerSpec.BPE or not trainer.byte_fallback:
        raise ValueError(f"{path} is not a byte-pair model with byte fallback")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path} rewrites its input in a way that is not supported")
    if any(p.type == kind.USER_DEFINED for p in model.pieces):
        raise ValueError(f"{path} has user-defined pieces, which are not supported")
    table = PieceTable(
        [p.piece.replace(_SPACE, " ") for p in model.pieces],
        [p.score for p in model.pieces],
        [i for i, p in enumerate(model.pieces) if p.type == kind.BYTE],
        [i for i, p in enumerate(model.pieces) if p.type == kind.NORMAL],
    )
    if lacking := {c for piece in table.rank for c in piece} - set(table.rank):
        raise ValueError(f"{path} has characters without a piece of their own: {sorted(lacking)[:5]}")
    return table


@dataclass
class _Units:
    """The units of several texts; text ``i`` has units ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text(self, k: int) -> str:
        return self.data[self.begin[k] : self.end[k]].tobytes().decode("utf-8")


def _split_units(texts: pa.Array, table: PieceTable) -> _Units:
    """Cut texts wherever no piece can span; each non-empty text gets a leading space first."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), _SPACE, " ")
    prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
    data, bounds = utf8_buffers(pc.binary_join_element_wise(prefix, texts, ""))
    kinds = table.kinds[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)]
    at = np.flatnonzero((data & 0xC0) != 0x80)
    cut = np.ones(len(kinds), bool)
    cut[1:] = ~table.joined[kinds[:-1], kinds[1:]]
    cut[np.searchsorted(at, bounds[:-1][bounds[:-1] < len(data)])] = True
    begin = at[cut]
    end = np.r_[begin[1:], len(data)][: len(begin)]
    return _Units(data, begin, end, np.searchsorted(begin, bounds), span_hashes(data, begin, end))


def _recurring_units(shared):
    """The units that occur more than once in a slice of texts, with a hash and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                units = _split_units(rows["text"], shared.value)
                hashes, at, counts = np.unique(units.hashes, return_index=True, return_counts=True)
                again = counts > 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[again].view(np.int64)),
                        pa.array([units.text(k) for k in at[again].tolist()], pa.string()),
                        pa.array(counts[again]),
                    ],
                    names=["unit_hash", "unit", "n"],
                )

    return run


def segment_units(units: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """``unit_hash, ids`` of units made of known characters, of up to ``MASK_CHARACTERS`` each.

    ``pieces`` has ``piece, rank, id``; the least rank is merged first.
    """
    def bit(n: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), n)

    size = F.char_length("unit")
    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(0), size - 1),
            lambda start: F.transform(
                F.sequence(F.lit(1), F.least(F.lit(longest), size - start)),
                lambda length: F.struct(
                    start.alias("start"), length.alias("length"), F.substring("unit", start + 1, length).alias("piece")
                ),
            ),
        )
    )
    start, end = F.col("start"), F.col("start") + F.col("length")
    edge = F.struct(
        "rank",
        "start",
        "id",
        bit(start).bitwiseOR(bit(end)).alias("ends"),
        (bit(end) - bit(start + 1)).alias("inside"),
    )
    lattice = (
        units.select("unit_hash", size.alias("size"), F.explode(spans).alias("span"))
        .select("unit_hash", "size", "span.*")
        .join(F.broadcast(pieces), "piece")
        .groupBy("unit_hash")
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"), F.first("size").alias("size"))
    )

    def merge(mask, _):
        # The best edge between two boundaries with exactly one boundary left inside.
        fits = lambda e: (mask.bitwiseAND(e["ends"]) == e["ends"]) & (F.bit_count(mask.bitwiseAND(e["inside"])) == 1)
        best = F.get(F.filter("edges", fits), F.lit(0))
        return F.coalesce(mask.bitwiseAND(F.bitwise_not(best["inside"])), mask)

    boundaries = F.aggregate(F.sequence(F.lit(1), F.col("size")), bit(F.col("size") + 1) - 1, merge)
    used = F.filter(
        "edges",
        lambda e: (F.col("mask").bitwiseAND(e["ends"]) == e["ends"]) & (F.col("mask").bitwiseAND(e["inside"]) == 0),
    )
    in_order = F.sort_array(F.transform(used, lambda e: F.struct(e["start"].alias("start"), e["id"].alias("id"))))
    return lattice.withColumn("mask", boundaries).select(
        "unit_hash", F.transform(in_order, lambda e: e["id"]).alias("ids")
    )


_memories: dict[str, IdMemory] = {}


def _look_up(table_shared, lexicon_shared):
    """Replace the units of texts by their ids."""

    def memory() -> IdMemory:
        # A worker keeps what it learned from one task to the next.
        key, words = lexicon_shared.value
        if key not in _memories:
            _memories.clear()
            _memories[key] = IdMemory(*words)
        return _memories[key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = table_shared.value
        for batch in batches:
            for rows in text_slices(batch, "text"):
                units = _split_units(rows["text"], table)
                merge = lambda at: flat_lists([table.merge(units.text(k)) for k in at.tolist()])
                ids, sizes = memory().ids_of(units.hashes, merge)
                bounds = np.r_[0, np.cumsum(sizes)][units.first]
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], names=["doc_id", "ids"])

    return run


def _lexicon(texts: DataFrame, table: PieceTable, shared) -> tuple[str, tuple]:
    """A key and the most frequent units with their ids; at most ``LEXICON`` of them reach the driver."""
    spark = texts.sparkSession
    units = (
        texts.mapInArrow(_recurring_units(shared), "unit_hash long, unit string, n long")
        .where(F.char_length("unit") <= MASK_CHARACTERS)
        .groupBy("unit_hash", "unit")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "unit")
        .limit(LEXICON)
    )
    pieces = spark.createDataFrame(
        [(piece, rank, i) for piece, (rank, i) in table.rank.items()], "piece string, rank double, id int"
    )
    # The lattice is a hundred times its units, so these are spread before they are exploded.
    spread = stage(units, "frequent-units").repartition(64, "unit_hash")
    # Groups are small and many; hashing them avoids a sort of all edges.
    with scoped_conf(spark, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", str(1 << 16)):
        found = segment_units(spread, pieces, max(map(len, table.rank))).toArrow()
    hashes = found["unit_hash"].to_numpy().view(np.uint64)
    return uuid.uuid4().hex, (hashes, *flat_lists(found["ids"].to_pylist()))


def encode_pieces(docs: DataFrame, table: PieceTable, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row of ``docs``: the ids of its whole text.

    A null or empty text has no ids.  Other columns of ``docs`` are not read.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(table)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    lexicon = context.broadcast(_lexicon(texts, table, shared))
    with small_batches(docs.sparkSession):
        return stage(texts.mapInArrow(_look_up(shared, lexicon), "doc_id long, ids array<int>"), "piece-ids")


def decode_pieces(encoded: DataFrame, table: PieceTable, ids_column: str = "ids") -> DataFrame:
    """``encoded`` with a column ``text``: the text its ids stand for, null where they are null."""
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("string")
    def decode(ids):
        table = shared.value
        pieces = [p.encode("utf-8") for p in table.pieces]
        for value, i in enumerate(table.byte_ids):
            pieces[i] = bytes([value])
        join = lambda x: b"".join([pieces[i] for i in x.tolist()])[1:].decode("utf-8", "replace")
        return ids.map(join, na_action="ignore")

    return encoded.withColumn("text", decode(ids_column))
