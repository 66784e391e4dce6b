"""Pack documents into training sequences of several permitted lengths by best fit.

Documents are spread over blocks, and each block is packed on its own: longest
piece first, into the open sequence it fills best. When none has room, a new one
is opened, its length depending on the piece's size. At the end each sequence
shrinks to the shortest permitted length that holds its contents. Which lengths
to open is searched for: the block is packed in several ways, and the cheapest
result counts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.storage import saved

LENGTHS = (1024, 2048, 4096, 8192)
#: Pieces per block on average: enough to fill hundreds of sequences, of which only the last few stay open.
BLOCK = 5_000


def pack(lengths: np.ndarray, permitted: tuple[int, ...] = LENGTHS,
         cost: Callable[[int], float] = float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit over one block: per piece its sequence, its offset there, and that sequence's length.

    ``cost`` prices a sequence of a given length; by default its padding counts
    as much as its contents. No piece may be longer than the longest length.
    """
    permitted = tuple(sorted(permitted))
    price = lambda packed: sum(cost(int(c)) for c in packed[2])
    # Place k holds the length to open for pieces that need the k-th permitted length.
    tries = [tuple(max(c, least) for c in permitted) for least in permitted]
    found = [_best_fit(lengths, permitted, opened) for opened in tries]
    at = min(range(len(tries)), key=lambda t: price(found[t]))
    opened, best = tries[at], found[at]
    for k in range(len(permitted)):
        for other in permitted[k:]:
            changed = (*opened[:k], other, *opened[k + 1:])
            if changed not in tries:
                tries.append(changed)
                packed = _best_fit(lengths, permitted, changed)
                if price(packed) < price(best):
                    opened, best = changed, packed
    sequence, offset, final = best
    return sequence, offset, final[sequence]


def _best_fit(lengths: np.ndarray, permitted: tuple[int, ...],
              opened: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per piece its sequence and offset, and per sequence its final length."""
    order = np.argsort(-lengths, kind="stable")
    opening = np.array(opened)[np.searchsorted(permitted, lengths)].tolist()
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    filled: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(permitted[-1] + 1)]
    present = 0  # bit r is set while an open sequence has r words of room
    for i in order.tolist():
        size = int(lengths[i])
        fitting = present >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                present ^= 1 << room
        else:
            room = opening[i]
            at = len(filled)
            filled.append(0)
        sequence[i], offset[i] = at, filled[at]
        filled[at] += size
        room -= size
        if not with_room[room]:
            present |= 1 << room
        with_room[room].append(at)
    return sequence, offset, np.array(permitted)[np.searchsorted(permitted, np.array(filled, dtype=np.int64))]


def pack_documents(sizes: DataFrame, permitted: tuple[int, ...] = LENGTHS, block: int = BLOCK) -> DataFrame:
    """Assign every word of every document to a place in a training sequence.

    ``sizes`` has ``doc_id`` and ``size``; repeated rows are packed as often as
    they occur. A document longer than the longest permitted length is cut into
    pieces of that length and a rest; null or empty ones take no place and give
    no row. Returns one row per piece: ``doc_id``, ``piece`` (from 0),
    ``piece_start`` and ``piece_size`` in words, ``sequence_id``,
    ``sequence_length`` and ``sequence_offset``. An empty table gives an empty
    result.
    """
    most = max(permitted)
    pieces = (sizes.where("size > 0").select("doc_id", "size", F.posexplode(F.sequence(
        F.lit(0).cast("long"), F.col("size") - 1, F.lit(most).cast("long"))).alias("piece", "piece_start"))
        .select("doc_id", "piece", "piece_start",
                F.least(F.lit(most).cast("long"), F.col("size") - F.col("piece_start")).alias("piece_size")))
    pieces = saved(pieces, "pieces")
    blocks = max(1, -(-pieces.count() // block))
    # Repeated rows of one document are told apart by a number, so that they spread over the blocks.
    spread = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(blocks))
    out = ("doc_id long, piece int, piece_start long, piece_size long, sequence_id string, "
           "sequence_length int, sequence_offset long")

    def pack_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset, length = pack(rows["piece_size"].to_numpy(), permitted)
        number = rows["block"].iloc[0]
        return rows.drop(columns="block").assign(
            sequence_id=[f"{number}-{s}" for s in sequence], sequence_length=length, sequence_offset=offset)

    return pieces.withColumn("block", spread).groupBy("block").applyInPandas(pack_block, out)
