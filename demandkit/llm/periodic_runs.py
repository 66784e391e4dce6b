"""Find passages in which the same words come round again and again, and keep one round of each.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are identical) that is at least ``REPEATS`` periods and ``LEAST_WORDS``
words long and that no neighbouring word extends. Its first word and the word
one period later begin suffixes of the text that agree up to the run's end.

Suffixes that agree in ever fewer words are united class by class, those that
agree longest first. Each class keeps its positions in order. Two positions
that become neighbours in a class, no further apart than their suffixes agree,
are a run's first word and the same word one round later.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, REPEATS = 24, 3

_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _has_repeated_window(codes: np.ndarray, size: int) -> bool:
    """Whether some ``size`` consecutive codes may occur twice; never false if they do."""
    windows = np.zeros(max(0, len(codes) - size + 1), dtype=np.uint64)
    spread = (codes.astype(np.uint64) + np.uint64(1)) * _STEP
    spread ^= spread >> np.uint64(29)
    for i in range(size):
        windows = windows * _STEP + spread[i:i + len(windows)]
    windows.sort()
    return bool((windows[1:] == windows[:-1]).any())


def _sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every suffix in their order, and every suffix's place in it (prefix doubling)."""
    count, width = len(codes), 1
    place = codes.astype(np.int64)
    while True:
        following = np.zeros(count, dtype=np.int64)
        following[:count - width] = place[width:] + 1
        key = place * (count + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        place = np.empty(count, dtype=np.int64)
        place[order] = np.cumsum(np.r_[False, key[1:] != key[:-1]])
        width *= 2
        if width >= count or place[order[-1]] == count - 1:
            return order, place


def _common_words(codes: list[int], order: list[int], place: list[int]) -> np.ndarray:
    """Number of words in which each suffix agrees with the one before it in the order."""
    count, agree, common = len(codes), 0, [0] * len(codes)
    for start in range(count):
        if place[start] == 0:
            agree = 0
            continue
        other = order[place[start] - 1]
        limit = count - max(start, other)
        while agree < limit and codes[start + agree] == codes[other + agree]:
            agree += 1
        common[place[start]] = agree
        agree = max(0, agree - 1)
    return np.array(common)


def find_runs(words: Sequence, least: int = LEAST_WORDS, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """All runs of a word sequence as (start, length, period), by start, then period.

    ``repeats`` is 2 or more. The work is O(n log² n) in the number of words,
    and sequences without a repeated passage leave after a single pass.
    """
    # A run of length L and period q makes suffixes agree in L - q words, which is never less than this.
    shortest = -(-least * (repeats - 1) // repeats)
    if len(words) < max(least, repeats):
        return []
    known: dict = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), dtype=np.int64, count=len(words))
    if not _has_repeated_window(codes, shortest):
        return []
    order, place = _sorted_suffixes(codes)
    codes, count = codes.tolist(), len(codes)
    common = _common_words(codes, order.tolist(), place.tolist())
    links = np.flatnonzero(common >= max(1, shortest))
    links = links[np.argsort(-common[links], kind="stable")]

    parent = list(range(count))
    classes: dict[int, list[int]] = {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    runs = set()  # classes that agree equally long can show a pair more than once
    for agree, a, b in zip(common[links].tolist(), order[links - 1].tolist(), order[links].tolist()):
        a, b = root(a), root(b)
        large, small = classes.pop(a, None) or [a], classes.pop(b, None) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b], classes[a] = a, large
        for x in small:
            insort(large, x)
        for x in small:
            at = bisect_left(large, x)
            for start, again in zip(large[max(0, at - 1):at + 1], large[max(1, at):at + 2]):
                period = again - start
                if (period * (repeats - 1) <= agree and agree + period >= least
                        and (start == 0 or codes[start - 1] != codes[again - 1])
                        and (again + agree == count or codes[start + agree] != codes[again + agree])):
                    runs.add((start, agree + period, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run holds after its first period."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of every document's words, and its text with each run cut to its first period.

    Needs ``doc_id`` and ``text``; other columns are ignored. A word is anything
    between spaces and the characters 0x09 to 0x0D, compared exactly. Returns one
    row per row of ``docs``: ``doc_id``; ``runs``, an array of ``start`` (number
    of the first word, from 0), ``length`` and ``period`` ordered by start, then
    period; and ``collapsed``, the words that stay, joined by one space. Null,
    empty and blank texts have no runs and an empty ``collapsed``. Whole texts
    are read, one at a time in memory. An empty table gives an empty result.
    """
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, texts = [], []
            for text in frame["text"]:
                words = (text or "").encode("utf-8", "surrogatepass").split()
                runs = find_runs(words)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(collapse(words, runs) if runs else words).decode("utf-8", "surrogatepass"))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "runs": found, "collapsed": texts})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(find, _SCHEMA)
