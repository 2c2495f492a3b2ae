"""Near-duplicate embeddings, found by searching a pruned neighbour graph.

1. Equal vectors collapse into one, with the number of its copies.
2. Vectors are dealt into overlapping shards: each goes to its nearest cluster centres.
3. Every shard links each of its vectors to close but mutually distant ones (robust pruning, with
   a few random candidates so that no cluster is cut off).  A vector's lists from all its shards
   are united into one.
4. Every vector is searched for in its shards: a greedy walk from the shard's medoid reaches its
   neighbourhood, then the search expands through everything within range.
5. Links are verified by exact cosine.  A sample of vectors is compared with all others; if too
   many of its links are missing, the shards overlap more, the walk keeps more in view, and the
   search is repeated.

Pairs are counted inside the shards and never written out, so a large group costs no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfold.operators.graph import component_labels
from wayfold.session import stage

#: Vectors per shard, on average and before overlap.
SHARD_SIZE = 1000

#: Vectors that the cluster centres are fitted on.
CENTRE_SAMPLE = 20_000

#: Nearest and random candidates offered to the pruning, and links it keeps.
NEAR_CANDIDATES, RANDOM_CANDIDATES, KEPT_LINKS = 48, 32, 20

#: How much closer to a kept neighbour a candidate must be to be dropped, in distance.
PRUNE_FACTOR = 1.2

#: Closest vectors the greedy walk keeps in view at first.
BEAM = 24

#: Vectors compared with all others to measure recall.
AUDITED = 256


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors scaled to length 1, as bytes of doubles; those that are null, zero or not finite have none."""

    def unit(vector: list[float | None] | None) -> bytes | None:
        if not vector or None in vector:
            return None
        v = np.asarray(vector, np.float64)
        # Scaling by the largest component first keeps the norm from overflowing or vanishing.
        top = np.abs(v).max()
        if not np.isfinite(top) or top == 0:
            return None
        v = v / top
        return (v / np.linalg.norm(v) + 0.0).tobytes()

    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch["vec_id"], pa.array([unit(v) for v in batch["vector"].to_pylist()], pa.binary())],
            names=["vec_id", "unit"],
        )


def _matrix(units: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(len(units), -1)


def _centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Cluster centres of the sample by a few rounds of spherical k-means."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(8):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return centres


def _deal(centres: np.ndarray, overlap: int):
    """Each vector once per shard it belongs to, with the list of these shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = np.argsort(-(_matrix(batch["unit"]) @ centres.T), axis=1, kind="stable")[:, :overlap].astype(np.int32)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(near.reshape(-1)), near.shape[1]).cast(pa.list_(pa.int32()))
            for k in range(near.shape[1]):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists, pa.array(near[:, k])], names=[*batch.schema.names, "shards", "shard"]
                )

    return run


def prune(vector: np.ndarray, candidates: np.ndarray, vectors: np.ndarray) -> list[int]:
    """Links from ``vector``: the closest candidate first, then those not much closer to a link already made."""
    candidates = candidates[np.argsort(-(vectors[candidates] @ vector), kind="stable")]
    own = np.maximum(0, 2 - 2 * vectors[candidates] @ vector)
    between = np.maximum(0, 2 - 2 * vectors[candidates] @ vectors[candidates].T)
    open_, kept = np.ones(len(candidates), bool), []
    while len(kept) < KEPT_LINKS and open_.any():
        best = int(open_.argmax())
        kept.append(int(candidates[best]))
        open_ &= PRUNE_FACTOR**2 * between[best] > own
        open_[best] = False
    return kept


def _shard_links(shard: pa.Table) -> pa.Table:
    """The pruned neighbour lists of one shard, in both directions."""
    vectors, ids = _matrix(shard["unit"]), shard["vec_id"].to_numpy()
    rng = np.random.default_rng(int(shard["shard"][0].as_py()))
    near = min(NEAR_CANDIDATES, len(ids) - 1)
    source, target = [], []
    for first in range(0, len(ids), 512):
        similar = vectors[first : first + 512] @ vectors.T
        closest = np.argpartition(-similar, near, axis=1)[:, : near + 1]
        for k, row in enumerate(closest, first):
            candidates = np.union1d(row, rng.integers(0, len(ids), RANDOM_CANDIDATES))
            links = prune(vectors[k], candidates[candidates != k], vectors)
            source += [k] * len(links)
            target += links
    a, b = np.array(source, np.int64), np.array(target, np.int64)
    return pa.table({"vec_id": ids[np.r_[a, b]], "neighbour": ids[np.r_[b, a]]})


def _search(
    query: int, vectors: np.ndarray, first: np.ndarray, links: np.ndarray, start: int, least: float, beam: int
) -> np.ndarray:
    """All vectors within range that a walk from ``start`` reaches, the query included."""
    target = vectors[query]
    seen = np.zeros(len(vectors), bool)
    done = np.zeros(len(vectors), bool)
    seen[start] = True
    found, scores = np.array([start]), vectors[[start]] @ target
    while True:
        top = np.argsort(-scores, kind="stable")[:beam]
        view = found[np.union1d(top, np.flatnonzero(scores >= least))]
        view = view[~done[view]]
        if not len(view):
            return found[scores >= least]
        done[view] = True
        reached = np.unique(np.concatenate([links[first[v] : first[v + 1]] for v in view.tolist()]))
        reached = reached[~seen[reached]]
        seen[reached] = True
        found, scores = np.concatenate([found, reached]), np.concatenate([scores, vectors[reached] @ target])


def _shard_search(least: float, beam: int):
    """For each vector of a shard, the copies it links with there and the least id it is joined to."""

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        vectors, ids, copies = _matrix(shard["unit"]), shard["vec_id"].to_numpy(), shard["copies"].to_numpy()
        own = shard["shard"][0].as_py()
        lists = shard["neighbours"].to_pylist()
        sizes = [len(x or ()) for x in lists]
        links = np.array([n for x in lists for n in x or ()], np.int64)
        # United lists also name vectors of other shards; those are searched there.
        place = np.minimum(np.searchsorted(ids, links), len(ids) - 1)
        here = ids[place] == links
        links, first = place[here], np.r_[0, np.cumsum(here)][np.r_[0, np.cumsum(sizes)].astype(np.int64)]
        start = int((vectors @ vectors.mean(axis=0)).argmax())
        shards = np.array(shard["shards"].to_pylist())
        counted, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for k in range(len(ids)):
            found = _search(k, vectors, first, links, start, least, beam)
            found = found[found != k]
            if not len(found):
                continue
            # A pair that meets in several shards is counted in the least of them.
            common = (shards[found][:, :, None] == shards[k][None, None, :]).any(axis=2)
            meets = np.where(common, shards[found], np.iinfo(np.int32).max).min(axis=1)
            counted[k] = copies[found[meets == own]].sum()
            group = np.unique(label[np.r_[found, k]])
            label[np.isin(label, group)] = group[0]
        return pa.table({"vec_id": ids, "links": counted, "joined": ids[label]})

    return run


def _true_links(sample: list, least: float):
    """For each sampled vector, how many others are in range among the vectors of a batch."""
    sampled = np.stack([np.frombuffer(r.unit, np.float64) for r in sample])
    sample_ids = np.array([r.vec_id for r in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _matrix(batch["unit"]) @ sampled.T >= least
                near &= batch["vec_id"].to_numpy()[:, None] != sample_ids[None, :]
                total = near.astype(np.int64).T @ batch["copies"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(sample_ids), pa.array(total)], names=["vec_id", "links"])

    return run


def _links(vectors: DataFrame, centres: np.ndarray, overlap: int, least: float, beam: int) -> DataFrame:
    """``vec_id, links, joined`` per vector and shard, from building and searching the graph."""
    dealt = stage(
        vectors.mapInArrow(
            _deal(centres, overlap), "vec_id long, unit binary, copies long, shards array<int>, shard int"
        ),
        "vector-shards",
    )
    lists = (
        dealt.groupBy("shard")
        .applyInArrow(_shard_links, "vec_id long, neighbour long")
        .groupBy("vec_id")
        .agg(F.collect_set("neighbour").alias("neighbours"))
    )
    found = dealt.join(lists, "vec_id", "left").groupBy("shard")
    return stage(found.applyInArrow(_shard_search(least, beam), "vec_id long, links long, joined long"), "vector-links")


def _recall(vectors: DataFrame, found: DataFrame, least: float) -> float:
    """The share of its true links that was found, averaged over a sample of the vectors that have any."""
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(AUDITED).collect()
    true = vectors.mapInArrow(_true_links(sample, least), "vec_id long, links long")
    have = found.where(F.col("vec_id").isin([r.vec_id for r in sample]))
    wanted, got = (dict(x.groupBy("vec_id").agg(F.sum("links")).collect()) for x in (true, have))
    shares = [got.get(i, 0) / n for i, n in wanted.items() if n]
    return sum(shares) / len(shares) if shares else 1.0


def near_duplicate_vectors(
    embeddings: DataFrame,
    least: float = 0.95,
    least_recall: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine is at least ``least``, and name the group each belongs to.

    Returns ``vec_id, n_links, component_id`` for every row: how many other vectors it is linked
    with directly, and the least id it is linked to through any chain.  Vectors that are null,
    empty, zero or hold a null or non-finite component link with nothing.  A shorter vector counts as
    filled up with zeros.  Vectors must have an id, and ids must be unique.  Every reported link is
    exact; a sample is audited at every size, and at least ``least_recall`` of its links are found.
    """
    rows = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    units = stage(rows.mapInArrow(_unit_vectors, "vec_id long, unit binary"), "unit-vectors")
    width = units.agg(F.max(F.octet_length("unit"))).first()[0]
    if width:
        units = units.withColumn("unit", F.rpad("unit", width, F.lit(b"\0")))
    vectors = stage(
        units.where("unit is not null and vec_id is not null")
        .groupBy("unit")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .select("vec_id", "unit", "copies"),
        "distinct-vectors",
    )
    count = vectors.count()
    if not count:
        return units.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sample = vectors.orderBy(F.xxhash64("unit")).limit(CENTRE_SAMPLE).select("unit").toArrow()
    centres = _centres(_matrix(sample["unit"]), count // SHARD_SIZE + 1)
    overlap, beam = min(2, len(centres)), BEAM
    found = _links(vectors, centres, overlap, least, beam)
    # Once a walk keeps everything in view it misses nothing that it can reach.
    while _recall(vectors, found, least) < least_recall and beam <= count:
        overlap, beam = min(2 * overlap, len(centres)), 4 * beam
        found = _links(vectors, centres, overlap, least, beam)

    groups = component_labels(found.select(F.col("vec_id").alias("src"), F.col("joined").alias("dst")))
    per_vector = (
        found.groupBy("vec_id")
        .agg(F.sum("links").alias("links"))
        .join(vectors, "vec_id")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("unit", "links", "copies", F.coalesce("component", "vec_id").alias("component"))
    )
    return units.join(per_vector, "unit", "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
