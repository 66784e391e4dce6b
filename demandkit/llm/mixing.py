"""Mix document sources to target weights by pivotal dependent rounding.

A source that should supply ``f`` times its words takes every document
``floor(f)`` times, plus once more with a probability equal to the rest. Those
probabilities are settled in pairs: mass moves at random from one document to
the other, in proportion to their sizes, until one of the two is certain. Every
such step keeps the expected words of the pair, so a source misses its target
by half a document at most. Blocks of documents are settled in parallel; what
each leaves undecided, one document at most, goes up a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandkit.llm.storage import saved
from demandkit.operators.numbering import with_consecutive_ids

#: Documents that one task settles at a time, and leftovers that meet at each level of the tree.
BLOCK, FAN_IN = 2_000, 1_000
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and 0x09-0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the distinct ``source`` values, in code-point order with null last, the weights in turn."""
    ranked = with_consecutive_ids(sources.select("source").distinct(), [F.col("source").asc_nulls_last()], "rank", 0)
    turn = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod("rank", F.lit(len(weights))).cast("int"))
    return ranked.select("source", turn.alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, total: float, most: float) -> DataFrame:
    """Share ``total`` times all words over the sources by weight.

    No source gets more than ``most`` times its own words; what it can't take
    is shared by weight among the others until none is above. Returns
    ``source``, ``source_size``, ``documents`` (those with words) and ``target``.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.when(F.col("size") > 0, 1)).alias("documents"))
    table = saved(per_source.join(weights, per_source["source"].eqNullSafe(weights["source"]))
                  .select(per_source["source"], "source_size", "documents", "weight"), "sources")
    cap = most * F.col("source_size")
    wanted = table.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1
    while True:
        full = cap <= level * F.col("weight")
        free, taken, count = table.agg(F.sum(F.when(~full, F.col("weight"))), F.sum(F.when(full, cap)),
                                       F.count(F.when(full, 1))).first()
        if count == before or not free:
            break
        level, before = (total * wanted - (taken or 0)) / free, count
    return table.select("source", "source_size", "documents", F.least(cap, level * F.col("weight")).alias("target"))


def _settle(block: pd.DataFrame) -> pd.DataFrame:
    """Settle a block's undecided documents in pairs; one stays undecided at most."""
    block = block.sort_values(["draw", "doc_id"], kind="stable").reset_index(drop=True)
    chance, size = block["chance"].to_numpy(copy=True), block["size"].to_numpy()
    draws = np.random.default_rng(block["draw"].to_numpy(np.int64).view(np.uint32)[:8]).random(len(block))
    held = -1
    for i in range(len(block)):
        if not 0 < chance[i] < 1:
            continue
        if held < 0:
            held = i
            continue
        a, b = size[held], size[i]
        up = min((1 - chance[held]) * a, chance[i] * b)    # words that can move to the held document
        down = min(chance[held] * a, (1 - chance[i]) * b)  # ... and away from it
        moved = up if draws[i] * (up + down) < down else -down
        chance[held], chance[i] = _snapped(chance[held] + moved / a), _snapped(chance[i] - moved / b)
        held = held if 0 < chance[held] < 1 else i if 0 < chance[i] < 1 else -1
    return block.assign(chance=chance)


def _snapped(chance: float) -> float:
    return float(round(chance)) if abs(chance - round(chance)) < 1e-12 else chance


def mix_sources(sizes: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """How often the mix takes each document so that every source meets its target.

    ``sizes`` has ``doc_id``, ``source`` and ``size`` (words, not null);
    repeated rows count as separate documents. ``targets`` comes from
    ``source_targets``. Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` and ``copies``. A document without words can't
    change the mix and is taken once. Draws depend on the seed and the rows
    alone, so a rerun gives the same mix. An empty table gives an empty result.
    """
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    blocks = F.greatest(F.ceil(F.col("documents") / BLOCK), F.lit(1))
    rows = saved(_with_target(sizes, targets).select(
        "doc_id", "source", "size", draw.alias("draw"), F.floor(share).alias("whole"),
        (share - F.floor(share)).alias("chance"), F.pmod(draw, blocks).alias("block")), "shares")
    settled, undecided = rows.where("chance = 0"), rows.where("chance > 0")
    width = targets.agg(F.max(F.ceil(F.col("documents") / BLOCK))).first()[0] or 0
    while width:
        level = saved(undecided.groupBy("source", "block").applyInPandas(_settle, rows.schema), "settled")
        settled = settled.unionByName(level.where("chance IN (0, 1)"))
        undecided = level.where("chance > 0 AND chance < 1").withColumn("block", F.floor(F.col("block") / FAN_IN))
        width = 0 if width == 1 else -(-width // FAN_IN)
    # The last undecided document of a source goes to the nearer side, which misses the target by half of it at most.
    settled = settled.unionByName(undecided.withColumn("chance", F.round("chance")))
    return _with_target(settled, targets).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("whole") + F.col("chance")).cast("long").alias("copies"))


def _with_target(rows: DataFrame, targets: DataFrame) -> DataFrame:
    named = targets.withColumnRenamed("source", "of")
    return rows.join(named, F.col("source").eqNullSafe(F.col("of"))).drop("of")
