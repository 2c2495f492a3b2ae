"""Trajectories that follow the same route over their whole length.

The route distance of two trajectories is the greatest distance from any sample of either one to the
nearest sample of the other (their Hausdorff distance).  If it is at most ``eps``, the edges of their
bounding boxes lie at most ``eps`` apart on all four sides.  An equi join on cells of these four edges
therefore finds every pair, and only trajectories that span the same region are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side of the join cells, in multiples of eps: larger cells copy trajectories less but meet more others.
_CELL_FACTOR = 8
# Samples compared with each other at a time; bounds a task's memory for very long trajectories.
_BLOCK = 1024
_EDGES = ["south", "west", "north", "east"]


def _pooled(tracks: DataFrame) -> DataFrame:
    """Each non-null trajectory_id with its different places and the edges of its bounding box."""
    places = (
        tracks.where("trajectory_id is not null")
        .select("trajectory_id", F.explode("trajectory.location").alias("place"))
        .groupBy("trajectory_id")
        .agg(
            F.collect_set("place").alias("places"),
            F.min(F.col("place")[0]).alias("south"),
            F.min(F.col("place")[1]).alias("west"),
            F.max(F.col("place")[0]).alias("north"),
            F.max(F.col("place")[1]).alias("east"),
        )
    )
    return places.select("trajectory_id", *_EDGES, F.flatten("places").alias("places"))


def route_distance(a: np.ndarray, b: np.ndarray, limit: float) -> float:
    """Hausdorff distance of two sets of places in degrees; infinite as soon as it must exceed ``limit``."""
    greatest = 0.0
    for these, others in ((a, b), (b, a)):
        for i in range(0, len(these), _BLOCK):
            block, nearest = these[i : i + _BLOCK], np.inf
            for j in range(0, len(others), _BLOCK):
                d = block[:, None, :] - others[None, j : j + _BLOCK, :]
                nearest = np.minimum(nearest, (d[..., 0] * d[..., 0] + d[..., 1] * d[..., 1]).min(axis=1))
            greatest = max(greatest, float(np.sqrt(nearest.max())))
            if greatest > limit:
                return np.inf
    return greatest


def same_route_pairs(tracks: DataFrame, eps: float) -> DataFrame:
    """Pairs of trajectories whose route distance is at most ``eps`` degrees: ``id_a < id_b, distance``.

    Tracks that share an id are pooled; time, direction, vehicle and repeated samples play no part.
    Tracks without an id have no partner.
    """
    side, reach = eps * _CELL_FACTOR, eps * (1 + 1e-9)
    pooled = _pooled(tracks)

    def cell(edge: str, offset: float) -> F.Column:
        return F.floor((F.col(edge) + F.lit(offset)) / F.lit(side))

    a = pooled.select(
        F.col("trajectory_id").alias("id_a"),
        F.col("places").alias("places_a"),
        *(F.col(e).alias(f"{e}_a") for e in _EDGES),
        *(cell(e, 0.0).alias(f"{e}_cell") for e in _EDGES),
    )
    b = pooled
    for e in _EDGES:
        b = b.withColumn(f"{e}_cell", F.explode(F.sequence(cell(e, -reach), cell(e, reach))))
    b = b.withColumnsRenamed({"trajectory_id": "id_b", "places": "places_b"})
    near = F.col("id_a") < F.col("id_b")
    for e in _EDGES:
        near &= F.abs(F.col(e) - F.col(f"{e}_a")) <= reach
    candidates = a.join(b, [f"{e}_cell" for e in _EDGES]).where(near)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.ListArray) -> list[np.ndarray]:
            flat = column.flatten().to_numpy().reshape(-1, 2)
            return np.split(flat, np.cumsum(column.value_lengths().to_numpy())[:-1] // 2)

        for batch in batches:
            if batch.num_rows:
                pairs = zip(sets(batch["places_a"]), sets(batch["places_b"]))
                distance = np.array([route_distance(x, y, eps) for x, y in pairs])
                found = pa.RecordBatch.from_arrays(
                    [batch["id_a"], batch["id_b"], pa.array(distance)], names=["id_a", "id_b", "distance"]
                )
                yield found.filter(pa.array(distance <= eps))

    return candidates.select("id_a", "id_b", "places_a", "places_b").mapInArrow(
        compare, "id_a bigint, id_b bigint, distance double"
    )
