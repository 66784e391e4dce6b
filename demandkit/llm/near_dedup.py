"""Near-duplicate documents from SetSketch registers of their word shingles.

1. Every document gets a SetSketch: per register, the smallest hash of its
   shingles, turned into an exponential variable and stored on an exponentially
   spaced, truncated scale. Registers are mergeable by maximum, and two sets
   agree in a register about as often as their Jaccard similarity.
2. Groups of adjacent registers are hashed into bands. In each bucket the
   member that shares most with the crowd is the pivot; the others are compared
   with it alone, so a bucket costs as many pairs as it has members.
3. The joint likelihood of both register lists rules out hopeless pairs; the
   others are confirmed on their full shingle sets.
4. Buckets whose members are still in several components may hide links that
   avoid the pivot. Their documents go through an exact prefix filter: a pair
   can only reach the threshold if it shares one of its few rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandkit.llm.components import connected_components
from demandkit.llm.shingles import mix, shingle_sets
from demandkit.llm.storage import bounded, salted_join, saved

REGISTERS = 120
#: Share of the pairs just at the threshold that may have no band in common.
MISSED = 1e-4
#: SetSketch scale: base, exponential rate and largest register value (two bytes each).
BASE, RATE, TOP = 1.001, 20.0, 65534
#: A pair is ruled out when its registers are e^-18 times less likely at the threshold than at their best.
RULED_OUT = 18.0
#: Texts or pairs that a worker handles at a time; it holds the sets or likelihoods of no more.
AT_ONCE = 1_000

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of one set of 64-bit hashes; an empty set has all zeros."""
    if not len(shingles):
        return np.zeros(REGISTERS, dtype=np.uint16)
    least = np.fromiter((np.min(shingles * m) for m in _MULTIPLIERS), np.uint64, REGISTERS)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def band_rows(percent: int) -> int:
    """Registers per band: as many as leave at most ``MISSED`` of the pairs at the threshold without a common band."""
    missed = lambda rows: (1 - (percent / 100) ** rows) ** (REGISTERS // rows)
    return max((rows for rows in range(1, REGISTERS + 1) if missed(rows) <= MISSED), default=1)


def _bands(sketch: np.ndarray, rows: int) -> np.ndarray:
    bands = REGISTERS // rows
    found = np.arange(1, bands + 1, dtype=np.uint64)
    for column in sketch[:bands * rows].reshape(bands, rows).T.astype(np.uint64):
        found = mix(found * np.uint64(0x9E3779B97F4A7C15) + column)
    return found.view(np.int64)


def _slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (frame.iloc[at:at + AT_ONCE] for frame in frames for at in range(0, len(frame), AT_ONCE))


def _sketches(frames: Iterator[pd.DataFrame], per_band: int) -> Iterator[pd.DataFrame]:
    for frame in _slices(frames):
        rows = []
        for shingles in shingle_sets(frame["text"]):
            sketch = registers(shingles)
            print_ = mix(shingles + np.uint64(7))
            rows.append((len(shingles), int(np.bitwise_xor.reduce(shingles, initial=0).view(np.int64)),
                         int(np.add.reduce(print_, initial=0, dtype=np.uint64).view(np.int64)),
                         _bands(sketch, per_band), sketch.tobytes()))
        n, low, high, bands, sketch = zip(*rows)
        yield pd.DataFrame({"doc_id": frame["doc_id"], "n_shingles": n, "set_low": low, "set_high": high,
                            "bands": bands, "sketch": sketch})


def _full_sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in _slices(frames):
        yield pd.DataFrame({"doc_id": frame["doc_id"],
                            "shingles": [s.view(np.int64) for s in shingle_sets(frame["text"])]})


def similarity_likelihood(ours: np.ndarray, theirs: np.ndarray, n_ours: np.ndarray, n_theirs: np.ndarray,
                          at: np.ndarray) -> np.ndarray:
    """Log-likelihood of each pair's registers (rows) at each Jaccard similarity in ``at`` (columns).

    ``n_ours`` and ``n_theirs`` are the known set sizes. A register is larger on
    one side with a probability that depends only on the similarity and the
    sizes' shares, so the counts of larger, smaller and equal registers are
    all that matters.
    """
    larger, smaller = (ours > theirs).sum(1)[:, None], (ours < theirs).sum(1)[:, None]
    share = (n_ours / (n_ours + n_theirs))[:, None]
    exceeds = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
    up, down = exceeds(share - (1 - share) * at), exceeds(1 - share - share * at)
    same = np.clip(1 - up - down, 1e-9, 1)
    return larger * np.log(up) + smaller * np.log(down) + (ours.shape[1] - larger - smaller) * np.log(same)


def _plausible(ours: pd.Series, theirs: pd.Series, n_ours: pd.Series, n_theirs: pd.Series, percent: int) -> pd.Series:
    at = np.linspace(0, 1, 101)
    reachable = at >= percent / 100 - 1e-9
    found = np.zeros(len(ours), dtype=bool)
    for start in range(0, len(ours), AT_ONCE):
        part = slice(start, start + AT_ONCE)
        sketches = [np.frombuffer(b"".join(s.iloc[part]), dtype=np.uint16).reshape(-1, REGISTERS) for s in (ours, theirs)]
        likelihood = similarity_likelihood(*sketches, n_ours.to_numpy()[part], n_theirs.to_numpy()[part], at)
        found[part] = likelihood[:, reachable].max(1) >= likelihood.max(1) - RULED_OUT
    return pd.Series(found)


def _linked(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (n_a + n_b - common)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of ``percent`` / 100 or more.

    Needs columns ``doc_id`` (distinct, not null) and ``text``; others are
    ignored. Returns per document: ``doc_id``; ``n_shingles``, the size of its
    set; ``component_id``, the smallest ``doc_id`` reachable over links, itself
    included; and ``kept``, true for that document. Null, empty and blank texts
    have empty sets and are linked with nothing; texts with equal sets are
    always linked. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    per_band = band_rows(percent)
    sketched = saved(docs.mapInPandas(
        lambda frames: _sketches(frames, per_band),
        "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, sketch binary"),
        "sketches")
    # Equal sets form a class; its smallest document stands for it in every comparison.
    identity = F.when(F.col("n_shingles") > 0, F.xxhash64("n_shingles", "set_low", "set_high"))
    members = sketched.select("doc_id", "n_shingles", identity.alias("identity"))
    classes = saved(members.where("identity IS NOT NULL").groupBy("identity")
                    .agg(F.min("doc_id").alias("class_id")), "classes")
    members = saved(salted_join(members, classes, "identity", "doc_id", "left")
                    .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "members")
    links = _class_links(docs, sketched, members, percent)
    found = saved(connected_components(links).withColumnRenamed("node", "class_id"), "components")
    return (salted_join(members, found, "class_id", "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _class_links(docs: DataFrame, sketched: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """All links needed between classes, as (a, b)."""
    heads = members.where("n_shingles > 0 AND doc_id = class_id").select("doc_id")
    banded = (sketched.join(bounded(heads), "doc_id")
              .select("doc_id", F.posexplode("bands").alias("band", "value"))
              .select("doc_id", F.xxhash64("band", "value").alias("bucket")))
    banded = saved(banded, "bands")
    crowds = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    shared = saved(salted_join(banded, saved(crowds, "crowds"), "bucket", "doc_id"), "buckets")
    # A document in many crowded buckets is like most of its neighbours: the best pivot.
    central = shared.groupBy("doc_id").agg(F.sum("crowd").alias("central"))
    shared = saved(shared.join(central, "doc_id"), "buckets")
    pivots = saved(shared.groupBy("bucket").agg(
        F.max(F.struct("central", (-F.col("doc_id")).alias("lowest"))).alias("top"))
        .select("bucket", (-F.col("top.lowest")).alias("pivot")), "pivots")
    with_pivot = saved(salted_join(shared, pivots, "bucket", "doc_id").select("bucket", "doc_id", "pivot"), "pivoted")
    pairs = saved(with_pivot.where("doc_id <> pivot")
                  .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct(), "pairs")

    sketches = saved(sketched.join(central.select("doc_id"), "doc_id").select("doc_id", "n_shingles", "sketch"),
                     "candidates")

    def plausible(ours: pd.Series, theirs: pd.Series, n_ours: pd.Series, n_theirs: pd.Series) -> pd.Series:
        return _plausible(ours, theirs, n_ours, n_theirs, percent)

    pairs = _beside(pairs, sketches).where(F.pandas_udf(plausible, "boolean")("sketch_a", "sketch_b", "n_shingles_a", "n_shingles_b"))
    pairs = saved(pairs.select("a", "b"), "plausible")
    links = saved(_confirmed(docs, pairs, percent), "confirmed")

    # Documents in a bucket that still spans several components.
    parts = saved(connected_components(links).withColumnRenamed("node", "doc_id"), "parts")
    parted = saved(salted_join(with_pivot, parts, "doc_id", "bucket", "left")
                   .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("part")), "parted")
    mixed = saved(parted.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                  .where("low < high").select("bucket"), "mixed")
    open_docs = saved(salted_join(parted, mixed, "bucket", "doc_id").select("doc_id", "part").distinct(), "open")
    rest = saved(_prefix_pairs(docs, open_docs, percent), "rest")
    return links.unionByName(_confirmed(docs, rest, percent))


def _beside(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Put the columns of both documents beside each pair (a, b), with suffixes _a and _b."""
    pairs = bounded(pairs)
    for side in ("a", "b"):
        renamed = rows.select(F.col("doc_id").alias(side),
                              *(F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "doc_id"))
        pairs = pairs.join(renamed, side)
    return pairs


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Full shingle sets of the wanted documents."""
    return docs.join(bounded(wanted.select("doc_id").distinct()), "doc_id").mapInPandas(
        _full_sets, "doc_id long, shingles array<long>")


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), a stored table, whose full sets reach the threshold."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = saved(_sets(docs, wanted), "sets")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (_beside(pairs, sets)
            .where(_linked(common, F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b"))


def _prefix_pairs(docs: DataFrame, open_docs: DataFrame, percent: int) -> DataFrame:
    """Pairs of open documents in different parts that could still reach the threshold.

    With all shingles in one global order, rarest first, sets of n and m
    shingles can only share the c = ceil(percent * (n + m) / (100 + percent))
    they need if their first n - c + 1 and m - c + 1 shingles have one in common.
    """
    tokens = (_sets(docs, open_docs).join(bounded(open_docs), "doc_id")
              .select("doc_id", "part", F.size("shingles").alias("n"), F.explode("shingles").alias("token")))
    tokens = saved(tokens, "tokens")
    counted = saved(tokens.groupBy("token").agg(
        F.count(F.lit(1)).alias("df"), F.min("part").alias("low"), F.max("part").alias("high")), "frequencies")
    ranked = tokens.join(counted, "token").withColumn(
        "place", F.row_number().over(Window.partitionBy("doc_id").orderBy("df", "token")))
    # The smallest partner still worth comparing has ``percent`` of this set's size.
    first = saved(ranked.where(f"100 * (place - 1) <= {100 - percent} * n AND low < high")
                  .select("token", "doc_id", "part", "n", "place"), "prefixes")
    # Only rows outside a token's largest part are paired with all of its rows.
    per_part = first.groupBy("token", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("n").alias("least_n"))
    largest = saved(per_part.groupBy("token").agg(
        F.max(F.struct("rows", "part")).alias("most"), F.min("least_n").alias("least_n"),
        F.count(F.lit(1)).alias("parts")).where("parts > 1")
        .select("token", F.col("most.part").alias("main"), "least_n"), "largest")
    first = saved(salted_join(first, largest, "token", "doc_id")
                  .where(_reachable(F.col("n"), F.col("least_n"), F.col("place"), percent)), "prefixes")
    left = first.where("part <> main").select("token", *(F.col(c).alias(f"{c}_a") for c in ("doc_id", "part", "n", "place")))
    right = first.select("token", *(F.col(c).alias(f"{c}_b") for c in ("doc_id", "part", "n", "place")))
    n, m = F.col("n_a"), F.col("n_b")
    return (left.join(right, (left["token"] == right["token"]) & (F.col("part_a") != F.col("part_b"))
                      & _reachable(n, m, F.col("place_a"), percent) & _reachable(m, n, F.col("place_b"), percent))
            .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"))
            .distinct())


def _reachable(n: Column, m: Column, place: Column, percent: int) -> Column:
    """Whether place lies within the first n - c + 1 shingles, with c as in ``_prefix_pairs``."""
    return (100 + percent) * (n - place + 1) >= percent * (n + m)
