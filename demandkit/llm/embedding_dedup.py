"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Vectors are scaled to length one and projected on random Gaussian directions;
each projection is shifted and cut into steps of ``WIDTH``. ``PROJECTIONS``
steps together name a bucket, in each of ``TABLES`` tables. Vectors that meet
in a bucket are compared exactly; of equal vectors only the first takes part,
with their number as its weight. A crowded bucket is cut into blocks whose
pairs are spread over tasks, and only sums and spanning links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.components import connected_components
from demandkit.llm.storage import salted_join, saved

COSINE = 0.9
TABLES, PROJECTIONS, WIDTH = 48, 12, 2.0
#: Vectors compared in one piece: small buckets of a table together, or a block of a crowded one.
BLOCK = 512


def _unit(vectors: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one in double precision, and which rows have one."""
    rows = [None if v is None else np.asarray(v, dtype=np.float64) for v in vectors]
    fine = np.array([v is not None and len(v) > 0 and bool(np.isfinite(v).all()) and bool(v.any()) for v in rows], dtype=bool)
    out = np.stack([v / np.abs(v).max() for v, ok in zip(rows, fine) if ok]) if fine.any() else np.zeros((0, 1))
    return out / np.linalg.norm(out, axis=1, keepdims=True), fine


def _steps(unit: np.ndarray) -> np.ndarray:
    """Bucket of every vector in every table."""
    rng = np.random.default_rng(20_231)
    directions = rng.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    shifts = rng.random(TABLES * PROJECTIONS) * WIDTH
    steps = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(unit), TABLES, PROJECTIONS)
    odd = rng.integers(1, 2**62, PROJECTIONS) * 2 + 1
    with np.errstate(over="ignore"):
        return (steps * odd).sum(2)


def _hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        unit, fine = _unit(frame["embedding"])
        if len(unit):
            yield pd.DataFrame({"vec_id": frame["vec_id"][fine], "buckets": list(_steps(unit))})


def _roots(linked: np.ndarray) -> np.ndarray:
    """Smallest position that each position reaches over a symmetric link matrix."""
    root = np.arange(len(linked))
    while True:
        least = np.where(linked, root[None, :], len(linked)).min(1)
        new = np.minimum(root, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _identity(vector: Column) -> Column:
    """Two hashes that equal vectors share; null for vectors that can't be compared."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return F.when(fine, F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)))


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Count links between two blocks of a bucket, or within one, and link each component to its smallest vector."""
    rows = rows.sort_values("vec_id", kind="stable")
    ids, side, table = rows["vec_id"].to_numpy(), rows["side"].to_numpy(), int(rows["table"].iloc[0])
    unit, _ = _unit(rows["embedding"])
    linked = unit @ unit.T >= COSINE
    np.fill_diagonal(linked, False)
    if side.min() != side.max():
        linked &= side[:, None] != side[None, :]
    bucket = rows["bucket"].to_numpy()
    linked &= bucket[:, None] == bucket[None, :]
    ours, theirs = np.nonzero(linked)
    steps = _steps(unit)[:, :table]
    # A pair that met in an earlier table was counted there.
    fresh = np.ones(len(ours), dtype=bool)
    for at in range(0, len(ours), 1 << 16):
        part = slice(at, at + (1 << 16))
        fresh[part] = ~(steps[ours[part]] == steps[theirs[part]]).any(1)
    copies = rows["copies"].to_numpy()
    counts = np.bincount(ours[fresh], copies[theirs[fresh]], len(ids)).astype(np.int64)
    root = ids[_roots(linked)]
    wanted = (counts > 0) | (root != ids)
    return pd.DataFrame({"vec_id": ids[wanted], "links": counts[wanted], "root": root[wanted]})


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors whose cosine is 0.9 or more and group them by reachability.

    Needs ``vec_id`` (distinct, not null) and ``embedding``, arrays of one
    length; other columns are ignored. Returns per vector: ``vec_id``;
    ``n_links``, the other vectors linked directly; ``component_id``, the
    smallest ``vec_id`` reachable, itself included; and ``kept``, true for that
    vector. Vectors that are null, empty, zero or hold null or non-finite
    components are linked with nothing. Every link is checked exactly; a pair
    at the threshold itself goes unseen in about one case in a hundred, one at
    0.95 in far fewer than one in ten thousand. An empty table gives an empty
    result.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    named = vectors.select("vec_id", _identity(F.col("embedding")).alias("identity"))
    classes = saved(named.where("identity IS NOT NULL").groupBy("identity")
                    .agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies")), "classes")
    first = saved(vectors.join(classes.select(F.col("class_id").alias("vec_id"), "copies"), "vec_id"), "vectors")
    found = _links(first)
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = (classes.join(counts.withColumnRenamed("vec_id", "class_id"), "class_id", "left")
               .join(parts.withColumnRenamed("node", "class_id"), "class_id", "left")
               .select("identity", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "class_id").alias("component_id")))
    return (salted_join(named, saved(classes, "classes"), "identity", "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _links(vectors: DataFrame) -> DataFrame:
    """Per vector and meeting: how many vectors it is linked with for the first time, and the smallest it reaches.

    Takes ``vec_id``, ``embedding`` and ``copies``, the number of vectors that each stands for.
    """
    placed = saved(vectors.mapInPandas(_hashed, "vec_id long, buckets array<long>")
                   .select("vec_id", F.posexplode("buckets").alias("table", "bucket")), "buckets")
    crowds = saved(placed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
                   .select(F.struct("table", "bucket").alias("place"), F.ceil(F.col("crowd") / BLOCK).alias("blocks")), "crowds")
    members = salted_join(placed.select("vec_id", F.struct("table", "bucket").alias("place")), crowds, "place", "vec_id")
    # Small buckets share a cell. Each block of a crowded one meets itself and every other block once.
    cells = max(1, vectors.count() // BLOCK)
    alone = F.col("blocks") > 1
    meetings = members.select(
        "vec_id", "place.*", alone.alias("crowded"), F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("side"),
        F.when(alone, F.col("place.bucket")).otherwise(F.pmod(F.xxhash64("place.bucket"), F.lit(cells))).alias("cell"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    meetings = meetings.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other")
    return saved(meetings.join(vectors, "vec_id").groupBy("table", "crowded", "cell", "low", "high")
                 .applyInPandas(_compare, "vec_id long, links long, root long"), "links")
