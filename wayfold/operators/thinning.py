"""Fewer samples for maps and small answers, with a known greatest error at every time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfold.operators.tracks import TRACK_COLUMNS
from wayfold.schemas import SAMPLES_DDL


def kept_samples(times: np.ndarray, places: np.ndarray, eps: float) -> np.ndarray:
    """Which samples of a track to keep so that no position is ever off by more than ``eps`` degrees.

    The first and last stay.  Between two kept samples the vehicle is taken to move evenly; the sample
    farthest from there, the earliest of equals, is kept as well if it is off by more than ``eps``, and
    both halves are looked at in turn.
    """
    keep = np.zeros(len(times), bool)
    keep[[0, -1]] = True
    spans = [(0, len(times) - 1)]
    while spans:
        a, b = spans.pop()
        if b - a < 2:
            continue
        passed = (times[a + 1 : b] - times[a]) / max(times[b] - times[a], 1)
        expected = places[a] + passed[:, None] * (places[b] - places[a])
        d = places[a + 1 : b] - expected
        error = np.sqrt(d[:, 0] * d[:, 0] + d[:, 1] * d[:, 1])
        worst = int(error.argmax())
        if error[worst] > eps:
            keep[a + 1 + worst] = True
            spans += [(a, a + 1 + worst), (a + 1 + worst, b)]
    return keep


def thin_tracks(tracks: DataFrame, eps: float = 0.0002) -> DataFrame:
    """Every repaired track with the samples that ``kept_samples`` keeps, and ``n_removed`` for the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lists = batch["trajectory"]
            sizes = lists.value_lengths().to_numpy()
            samples, ends = lists.flatten(), np.cumsum(sizes)
            times = samples.field("timestamp").to_numpy()
            places = samples.field("location").flatten().to_numpy().reshape(-1, 2)
            keep = np.concatenate([kept_samples(times[e - n : e], places[e - n : e], eps) for n, e in zip(sizes, ends)])
            offsets = np.r_[0, np.cumsum(keep)[ends - 1]].astype(np.int32)
            thinned = pa.ListArray.from_arrays(pa.array(offsets), samples.filter(pa.array(keep)))
            removed = pa.array(sizes - np.diff(offsets), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in TRACK_COLUMNS[:3]), thinned, removed], names=[*TRACK_COLUMNS, "n_removed"]
            )

    schema = f"dataset string, trajectory_id bigint, vehicle_id bigint, trajectory {SAMPLES_DDL}, n_removed bigint"
    return tracks.select(*TRACK_COLUMNS).mapInArrow(run, schema)
