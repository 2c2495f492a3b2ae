"""Text quality by regularised quadratic discriminant analysis.

Every text is described by a few statistics of its signs, words and lines, transformed so that they
spread evenly.  Each class of labelled texts (good and bad) is taken as a normal distribution over
them.  A class's covariance is shrunk towards that of all classes, which keeps it sound with few or
uniform examples.  A text scores by how much likelier the good class makes it than the bad one: the
difference of two Mahalanobis log-densities, for which each class keeps its Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.llm.wordhash import WHITE_SPACE, Words, mix, split_words, text_slices, utf8_buffers, word_rule

#: What each text is measured by, in the order of its statistics.
STATISTICS = (
    "characters", "letters", "capitals", "digits", "sentence marks", "commas", "other signs", "word length",
    "different words", "repeated words", "words per line", "different lines",
)

_WORDS, _LINES = word_rule(WHITE_SPACE, fold_ascii=True), word_rule(b"\n", fold_ascii=False)


def _signs(*ranges: tuple[str, str]) -> np.ndarray:
    chosen = np.zeros(256, bool)
    for first, last in ranges:
        chosen[ord(first) : ord(last) + 1] = True
    return chosen


# Every character is counted at its first byte; those outside ASCII count as letters.
_FIRST_BYTE = np.r_[np.ones(128, bool), np.zeros(64, bool), np.ones(64, bool)]
_CAPITALS, _DIGITS = _signs(("A", "Z")), _signs(("0", "9"))
_LETTERS = _signs(("a", "z"), ("A", "Z")) | (_FIRST_BYTE & (np.arange(256) > 127))
_MARKS, _COMMAS = _signs((".", "."), ("!", "!"), ("?", "?")), _signs((",", ","), (";", ";"), (":", ":"))
_OTHER = _signs(("!", "~")) & ~(_LETTERS | _DIGITS | _MARKS | _COMMAS)


def _different(words: Words) -> np.ndarray:
    """How many different words each text has."""
    text = words.text_of_word()
    _, first = np.unique(mix(words.hashes + mix(text.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(text[first], minlength=words.texts())


def text_statistics(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of ``STATISTICS`` per text; all are finite, also for null and empty texts."""
    words, lines = split_words(texts, _WORDS), split_words(texts, _LINES)
    bounds = utf8_buffers(texts)[1]

    def count(chosen: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(chosen[words.data])][bounds]).astype(float)

    characters, letters = count(_FIRST_BYTE), count(_LETTERS)
    n_words, n_lines = np.diff(words.first), np.diff(lines.first)
    text = words.text_of_word()
    again = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    repeated = np.bincount(text[1:][again], minlength=words.texts())

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return np.sqrt(part / np.maximum(whole, 1))

    return np.column_stack(
        [
            np.log1p(characters),
            share(letters, characters),
            share(count(_CAPITALS), letters),
            *(share(count(signs), characters) for signs in (_DIGITS, _MARKS, _COMMAS, _OTHER)),
            np.log1p(characters / np.maximum(n_words, 1)),
            np.log1p(_different(words)) / np.log1p(np.maximum(n_words, 1)),
            share(repeated, n_words),
            np.log1p(n_words / np.maximum(n_lines, 1)),
            np.log1p(_different(lines)) / np.log1p(np.maximum(n_lines, 1)),
        ]
    )


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, statistics`` for every row of ``docs``, from its whole text; repeated and null ids stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text"):
                values = text_statistics(rows["text"])
                flat = pa.array(values.reshape(-1))
                lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], flat)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], names=["doc_id", "statistics"])

    chosen = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = chosen.schema["doc_id"].dataType.simpleString()
    return chosen.mapInArrow(run, f"doc_id {id_type}, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Per class, bad before good: how common it is, its mean and the inverse of its Cholesky factor."""

    shares: np.ndarray
    means: np.ndarray
    factors: np.ndarray


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of all statistics (and 1) by class, as rows ``label, place, total``."""
    size = len(STATISTICS) + 1
    totals = np.zeros((2, size, size))
    for batch in batches:
        values = np.column_stack([np.ones(batch.num_rows), batch["statistics"].flatten().to_numpy().reshape(-1, size - 1)])
        for label in (0, 1):
            own = values[batch["label"].to_numpy() == label]
            totals[label] += own.T @ own
    place = np.arange(size * size, dtype=np.int32)
    for label in (0, 1):
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(place), label, np.int32)), pa.array(place), pa.array(totals[label].reshape(-1))],
            names=["label", "place", "total"],
        )


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1) -> QualityModel | None:
    """Learn from all rows of ``labelled`` (``statistics`` and a ``label`` of 1 for good, 0 for bad).

    ``shrinkage`` is the part of each covariance taken from that of both classes together.  Other labels
    and nulls are passed over.  Without examples of both classes nothing can be learned: None.  Only sums
    reach the driver, of one size whatever the number of rows.
    """
    rows = labelled.where("label in (0, 1)").select("statistics", F.col("label").cast("int").alias("label"))
    sums = rows.mapInArrow(_moments, "label int, place int, total double").groupBy("label", "place").agg(F.sum("total").alias("total"))
    size = len(STATISTICS) + 1
    totals = np.zeros((2, size * size))
    for row in sums.collect():
        totals[row.label, row.place] = row.total
    totals = totals.reshape(2, size, size)
    counts = totals[:, 0, 0]
    if not counts.all():
        return None
    means = totals[:, 0, 1:] / counts[:, None]
    own = totals[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    both = np.tensordot(counts / counts.sum(), own, 1)
    # A statistic that never varies still needs some width.
    both += np.diag(np.diag(both) * 1e-3 + 1e-6)
    covariances = (1 - shrinkage) * own + shrinkage * both
    return QualityModel(counts / counts.sum(), means, np.linalg.inv(np.linalg.cholesky(covariances)))


def quality_scores(statistics: np.ndarray, model: QualityModel) -> np.ndarray:
    """The share of the good class in each text's densities, between 0 and 1.

    The difference of the log-densities is averaged over the statistics.  They depend on each other, and
    their sum would push nearly every score to 0 or 1.
    """
    log_density = []
    for mean, factor in zip(model.means, model.factors):
        distance = ((statistics - mean) @ factor.T) ** 2
        log_density.append(np.log(np.diag(factor)).sum() - distance.sum(axis=1) / 2)
    odds = (log_density[1] - log_density[0]) / statistics.shape[1] + np.log(model.shares[1] / model.shares[0])
    return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def score_quality(measured: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, score`` for every row of ``document_statistics``; 0.5 throughout if nothing was learned."""
    if model is None:
        return measured.select("doc_id", F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            scores = quality_scores(values, model)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores)], names=["doc_id", "score"])

    id_type = measured.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(run, f"doc_id {id_type}, score double")
