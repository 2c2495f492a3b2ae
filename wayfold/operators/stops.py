"""Where and how long vehicles stop on their tracks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

STOPS = (
    "dataset string, trajectory_id bigint, vehicle_id bigint, arrival_ts bigint, departure_ts bigint, "
    "latitude double, longitude double, n_points bigint"
)

# Samples looked at together while following a stop to its end.
_STRIDE = 256


def find_stops(times: np.ndarray, places: np.ndarray, radius: float, least_stay: int) -> list[tuple[int, int]]:
    """Stops of one track as (first, end) positions of their samples; ``end`` is exclusive.

    ``times`` ascend; ``places`` holds latitude and longitude.  A stop is an anchor sample and all that
    follow it within ``radius``, if the last of them is at least ``least_stay`` after the anchor.  The
    search goes on behind a stop, or else with the sample after the anchor.
    """

    def leaves(anchor: int, first: int, end: int) -> int:
        """The first sample of a range that is out of reach of the anchor, or the range's end."""
        for low in range(first, end, _STRIDE):
            d = places[low : min(low + _STRIDE, end)] - places[anchor]
            out = np.flatnonzero(np.sqrt((d * d).sum(axis=1)) > radius)
            if len(out):
                return low + int(out[0])
        return end

    n = len(times)
    # The sample that an anchor must still be near to for a stop; most anchors fail there at once.
    due = np.maximum(np.searchsorted(times, times + least_stay, side="left"), np.arange(n))
    d = places[np.minimum(due, n - 1)] - places
    possible = np.flatnonzero((due < n) & (np.sqrt((d * d).sum(axis=1)) <= radius))
    stops, free = [], 0
    for anchor in possible.tolist():
        if anchor >= free and leaves(anchor, anchor + 1, int(due[anchor]) + 1) > due[anchor]:
            free = leaves(anchor, int(due[anchor]) + 1, n)
            stops.append((anchor, free))
    return stops


def vehicle_stops(tracks: DataFrame, radius: float = 0.002, least_stay: int = 300) -> DataFrame:
    """Every stop on every track, with its times, mean place and number of samples.

    ``radius`` is in degrees and ``least_stay`` in seconds; see ``find_stops``.  Each track is searched
    alone, in the task that reads it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["trajectory"]
            samples, offsets = lists.flatten(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]
            times = samples.field("timestamp").to_numpy(zero_copy_only=False)
            places = samples.field("location").flatten().to_numpy(zero_copy_only=False).reshape(-1, 2)
            track, first, end = [], [], []
            for k in range(batch.num_rows):
                own = slice(offsets[k], offsets[k + 1])
                for a, b in find_stops(times[own], places[own], radius, least_stay):
                    track.append(k)
                    first.append(offsets[k] + a)
                    end.append(offsets[k] + b)
            if not track:
                continue
            keys = batch.select(["dataset", "trajectory_id", "vehicle_id"]).take(pa.array(track, pa.int64()))
            first, end = np.array(first), np.array(end)
            means = np.array([places[a:b].mean(axis=0) for a, b in zip(first, end)])
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(times[first]), pa.array(times[end - 1]), pa.array(means[:, 0]),
                 pa.array(means[:, 1]), pa.array(end - first)],
                names=[*keys.schema.names, "arrival_ts", "departure_ts", "latitude", "longitude", "n_points"],
            )

    return tracks.select("dataset", "trajectory_id", "vehicle_id", "trajectory").mapInArrow(run, STOPS)
