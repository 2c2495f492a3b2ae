"""Language identification by cross-parsing entropy.

A text is parsed against a sample of each language: starting anywhere in the sample, follow
it as long as it agrees with the text, then start a new phrase.  Text of the sample's own
language needs few, long phrases.  The number of phrases, each costing the logarithm of the
sample's length, estimates how many bits the text takes given that language; the language
needing the fewest wins.

A suffix automaton of the sample holds every phrase that occurs in it.  Its transitions are
laid out as one table in which a missing transition already restarts the parse, so a step for
thousands of text pieces at once is one numpy lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from wayfold.llm.wordhash import text_slices, utf8_buffers

#: Returned for texts without a letter.
UNDETERMINED = "und"

#: Texts are parsed in pieces of this many symbols, side by side.
PIECE = 256

#: Letters with a symbol of their own; rarer ones are written as two symbols.
LETTERS = 120

_CODE_POINTS = 0x110000


def _lowered() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its lower-case form and whether it is a letter."""
    characters = [chr(i) for i in range(_CODE_POINTS)]
    lower = np.array([ord(x) if len(x := c.lower()) == 1 else ord(c) for c in characters], np.uint32)
    return lower, np.array([c.isalpha() for c in characters])


def _automaton(symbols: list[int], width: int) -> np.ndarray:
    """The parse table of the suffix automaton of ``symbols``.

    Entry ``state + symbol`` holds twice the next state, plus one if a new phrase begins there.
    States are multiples of ``width``; the last symbol is padding and changes nothing.
    """
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, new
        while p != -1 and symbol not in following[p]:
            following[p][symbol] = new
            p = link[p]
        if p == -1:
            continue
        q = following[p][symbol]
        if length[q] == length[p] + 1:
            link[new] = q
            continue
        copy = len(following)
        following.append(dict(following[q]))
        length.append(length[p] + 1)
        link.append(link[q])
        while p != -1 and following[p].get(symbol) == q:
            following[p][symbol] = copy
            p = link[p]
        link[q] = link[new] = copy
    restart = np.ones(width, np.int64)
    for symbol, state in following[0].items():
        restart[symbol] = state * width * 2 + 1
    table = np.tile(restart, (len(following), 1))
    for state, edges in enumerate(following):
        table[state, list(edges)] = np.array(list(edges.values()), np.int64) * width * 2
        table[state, width - 1] = state * width * 2
    return table.reshape(-1).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """Parse tables of the learned languages, over one set of symbols."""

    languages: list[str]
    tables: list[np.ndarray]
    phrase_bits: np.ndarray
    symbols: np.ndarray
    seconds: np.ndarray
    padding: int


def fit_languages(
    labelled: DataFrame,
    texts_per_language: int = 100,
    characters_per_text: int = 400,
    text_column: str = "text",
    language_column: str = "lang",
    order: Column | None = None,
) -> LanguageModel:
    """Learn every language in ``labelled`` from a bounded sample of its texts.

    At most ``texts_per_language`` different texts are read per language, the first by ``order`` (a
    hash of the text unless given), and a passage of ``characters_per_text`` characters from any
    place in each.  Rows without text or language teach nothing; no other column is read.
    """
    text = F.col(text_column)
    key = F.xxhash64(F.lit(1), text)
    places = F.greatest(F.char_length(text) - characters_per_text + 1, F.lit(1))
    different = (
        labelled.where(text.isNotNull() & (F.char_length(text) > 0))
        .select(
            F.col(language_column).cast("string").alias("language"),
            F.xxhash64(text).alias("hash"),
            key.alias("key"),
            (F.xxhash64(text) if order is None else order).alias("rank"),
            F.substring(text, F.pmod(key, places).cast("int") + 1, F.lit(characters_per_text)).alias("text"),
        )
        .where("language is not null")
        .groupBy("language", "hash", "key")
        .agg(F.min("rank").alias("rank"), F.first("text").alias("text"))
    )
    first = Window.partitionBy("language").orderBy("rank", "hash", "key")
    sample = (
        different.withColumn("at", F.row_number().over(first))
        .where(F.col("at") <= texts_per_language)
        .collect()
    )
    lower, letter = _lowered()
    texts: dict[str, list[str]] = {}
    for row in sorted(sample, key=lambda r: (r.language, r["at"])):
        texts.setdefault(row.language, []).append(row.text + " ")
    coded = {name: lower[np.frombuffer("".join(x).encode("utf-32-le"), np.uint32)] for name, x in texts.items()}
    # A letter ranks by its share in the language that uses it most.
    share = np.zeros(_CODE_POINTS)
    for characters in coded.values():
        np.maximum(share, np.bincount(characters, minlength=_CODE_POINTS) / len(characters), out=share)
    letters = np.flatnonzero(letter & (share > 0))
    letters = letters[np.argsort(-share[letters], kind="stable")]
    common, rare = letters[:LETTERS], letters[LETTERS:]
    # Symbol 0 is anything between words, 1 a letter that no sample has, the last one padding.
    symbols, seconds = letter.astype(np.uint16), np.zeros(_CODE_POINTS, np.uint16)
    symbols[common] = np.arange(2, len(common) + 2)
    side = int(np.ceil(np.sqrt(len(rare))))
    number = np.arange(len(rare))
    symbols[rare] = len(common) + 2 + number // max(side, 1)
    seconds[rare] = len(common) + 2 + side + number % max(side, 1)
    symbols, seconds = symbols[lower], seconds[lower]
    padding = len(common) + 2 + 2 * side
    joined = {name: _squeezed(_symbols_of(x, symbols, seconds)[0]) for name, x in coded.items()}
    return LanguageModel(
        list(joined),
        [_automaton(x.tolist(), padding + 1) for x in joined.values()],
        np.array([np.log2(len(x) + 1) for x in joined.values()]),
        symbols,
        seconds,
        padding,
    )


def _symbols_of(characters: np.ndarray, symbols: np.ndarray, seconds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a run of code points, and which of these are written as two."""
    second = seconds[characters]
    pairs = np.flatnonzero(second)
    return np.insert(symbols[characters], pairs + 1, second[pairs]), pairs


def _squeezed(symbols: np.ndarray) -> np.ndarray:
    """Without repeats of the symbol between words."""
    return symbols[np.r_[True, (symbols[1:] != 0) | (symbols[:-1] != 0)][: len(symbols)]]


def _phrases(pieces: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How many phrases the parse of each column of ``pieces`` needs."""
    state = np.zeros(pieces.shape[1], np.int32)
    count = np.ones(pieces.shape[1], np.int32)
    for symbols in pieces:
        step = table[state + symbols]
        count += step & 1
        state = step >> 1
    return count


def _predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray]:
    data, bounds = utf8_buffers(texts)
    characters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][bounds]
    code_points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    symbols, pairs = _symbols_of(code_points, model.symbols, model.seconds)
    characters = characters + np.searchsorted(pairs, characters)
    letters = np.diff(np.r_[0, np.cumsum(symbols != 0)][characters])
    keep = np.r_[True, (symbols[1:] != 0) | (symbols[:-1] != 0)][: len(symbols)]
    first = np.r_[0, np.cumsum(keep)][characters]
    symbols = symbols[keep]

    # Cut every text into pieces, one per column, filled up with padding.
    sizes = np.diff(first)
    pieces_of = -(-sizes // PIECE)
    text = np.repeat(np.arange(len(sizes)), pieces_of)
    begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(pieces_of) - pieces_of, pieces_of)) * PIECE
    at = begin[None, :] + np.arange(PIECE)[:, None]
    inside = at < first[text + 1][None, :]
    pieces = np.where(inside, symbols[np.minimum(at, max(len(symbols) - 1, 0))], model.padding) if len(text) else at
    pieces = pieces.astype(np.int32)

    bits = np.stack(
        [np.bincount(text, _phrases(pieces, t), len(sizes)) * b for t, b in zip(model.tables, model.phrase_bits)]
    )
    best = bits.argmin(axis=0)
    share = 1 / np.exp2(np.maximum(bits.min(axis=0) - bits, -1000)).sum(axis=0)
    known = letters > 0
    return [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)], np.where(known, share, 0.0)


def identify_language(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``; whole texts are read.

    ``score`` is the share of the winning language if every language were equally likely.  A
    null text, or one without a letter, is ``und`` with score 0, as is every text if no language
    was learned.  Columns of these two names are replaced, all others are kept.
    """
    docs = docs.drop("lang_pred", "score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text_column):
                languages, scores = _predict(rows[text_column], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                    names=[*rows.schema.names, "lang_pred", "score"],
                )

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *fields]))
