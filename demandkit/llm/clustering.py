"""Group vectors around centroids, comparing their Walsh-Hadamard coefficients from coarse to fine.

The transform turns a vector into sums and differences of its components and
keeps distances up to a constant factor. In the order of their sign changes,
the first coefficients describe a vector coarsely and the last ones finely.
Squared differences only add up, so a centroid whose part of the sum already
exceeds the whole distance of another one is out. Those that stay are compared
on all coefficients. Everything is integer arithmetic, hence exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.storage import saved

#: Components are multiplied by this and rounded down.
SCALE = 64
#: Scaled components are held within this bound, so that no distance exceeds 64 bits.
LARGEST = 1 << 23
#: The share of the coefficients that is compared first; each further step doubles it.
_COARSE = 8
_PAIRS = 1 << 16  # of vectors and centroids compared at a time


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """Exact transform of each row; their length is a power of two. Coefficients come in order of sign changes."""
    coefficients = _transform(vectors)
    signs = _transform(np.eye(vectors.shape[1], dtype=np.int64))
    return coefficients[:, np.argsort((signs[1:] != signs[:-1]).sum(axis=0))]


def _transform(vectors: np.ndarray) -> np.ndarray:
    count, size = vectors.shape
    half, out = 1, vectors
    while half < size:
        pairs = out.reshape(count, -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half *= 2
    return out


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector (the smaller one of equals) and its squared distance."""
    targets = walsh_hadamard(centroids)
    step = max(1, _PAIRS // len(centroids))
    parts = [_nearest(walsh_hadamard(vectors[at:at + step]), targets) for at in range(0, len(vectors), step)]
    return tuple(np.concatenate(p) for p in zip(*parts))


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    (count, size), known = vectors.shape, len(centroids)
    vector, centroid = np.divmod(np.arange(count * known), known)
    total = np.zeros(count * known, dtype=np.int64)
    begin, end, bound = 0, max(1, size // _COARSE), None
    while begin < size:
        total += ((vectors[vector, begin:end] - centroids[centroid, begin:end]) ** 2).sum(axis=1)
        if bound is None:  # the whole distance of the centroid that leads so far
            leading = total.reshape(count, known).argmin(axis=1)
            bound = ((vectors - centroids[leading]) ** 2).sum(axis=1)
        stays = total <= bound[vector]
        vector, centroid, total = vector[stays], centroid[stays], total[stays]
        begin, end = end, 2 * end
    order = np.lexsort((centroid, total, vector))
    best = order[np.unique(vector[order], return_index=True)[1]]
    return centroid[best], total[best] // size


def cluster_vectors(vectors: DataFrame, size: int = 64, clusters: int = 16, rounds: int = 3, seed: str = "1") -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids, moved ``rounds`` times.

    Needs ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. ``size`` is a power of two. Vectors are left out if they are null,
    have another number of components, or hold a null or non-finite one. Others
    are scaled by ``SCALE`` and rounded down to integers, at most ``LARGEST``
    in size. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``, fewer if there are fewer vectors. In each round every centroid
    with vectors moves to their mean, rounded down.

    Returns per vector: ``vec_id``; ``cluster``, numbered from 0; ``distance``,
    squared; ``cluster_inertia`` and ``inertia``, the sum of the distances in
    its cluster and in all (null beyond 64 bits); and ``centroid``. Equal vectors get equal
    results; an empty table gives an empty one.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.floor(F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    numbers = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
               .where((F.size("vector") == size) & F.forall("vector", finite))
               .select("vec_id", F.transform("vector", whole).alias("vector")))
    numbers = saved(numbers, "vectors")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = numbers.orderBy(drawn, "vector").limit(clusters).collect()
    # Without vectors no task compares anything; one centroid stands in.
    centroids = np.array([r["vector"] for r in first] or [[0] * size], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(numbers, centroids)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                cluster, distance = nearest(np.stack(frame["vector"]), centroids)
                yield pd.DataFrame({"vec_id": frame["vec_id"], "cluster": cluster, "distance": distance})

    id_type = numbers.schema["vec_id"].dataType.simpleString()
    assigned = saved(numbers.mapInPandas(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    fits = lambda total: int(total) if total < 1 << 63 else None
    rows = [(c, fits(total), fits(sum(sums.values())), centroids[c].tolist()) for c, total in sums.items()]
    found = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", *found.columns[1:])


def _moved(numbers: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round. Each task sends one sum per cluster and component."""
    known, size = centroids.shape

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((known, size), dtype=np.int64), np.zeros(known, dtype=np.int64)
        for frame in frames:
            if len(frame):
                vectors = np.stack(frame["vector"])
                cluster, _ = nearest(vectors, centroids)
                np.add.at(sums, cluster, vectors)
                counts += np.bincount(cluster, minlength=known)
        used = np.flatnonzero(counts)
        if len(used):
            yield pd.DataFrame({"cluster": used, "sums": list(np.column_stack([sums, counts])[used])})

    total = (numbers.select("vector").mapInPandas(add_up, "cluster int, sums array<long>")
             .select("cluster", F.posexplode("sums").alias("place", "value"))
             .groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")))
    moved, sums = centroids.copy(), {(r["cluster"], r["place"]): int(r["value"]) for r in total.collect()}
    for c in {cluster for cluster, _ in sums}:
        moved[c] = [sums[c, place] // sums[c, size] for place in range(size)]
    return moved
