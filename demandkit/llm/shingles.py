"""Word shingles of whole texts as 64-bit hashes, computed in NumPy over many texts at once.

A word is a maximal run of bytes other than space and the bytes 0x09-0x0D, with
A-Z lower-cased. A text's set holds the hashes of its distinct runs of
``WORDS`` consecutive words; a text with fewer words has its whole word
sequence as its only shingle, and a text without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WORDS = 5

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = _U(0xD6E8FEB86659FD93)
#: Texts are hashed together until their UTF-8 bytes pass this size; a longer text goes alone.
_CHUNK_BYTES = 1 << 18

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A"):ord("Z") + 1] += _U(32)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(_LOWER + _U(1))


class _Powers:
    """Powers of the polynomial base and of its inverse, grown when a longer buffer needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, _CHUNK_BYTES * 2)
            self.up, self.down = (
                np.multiply.accumulate(np.r_[_U(1), np.full(size - 1, base, dtype=np.uint64)])
                for base in (_BASE, _BASE_INVERSE))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the position of each text's first word (with the total appended)."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers.upto(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up, out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    firsts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return words, np.searchsorted(starts, firsts)


def _chain(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words."""
    count = len(words) - length + 1
    runs = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        runs = runs * _STEP + words[i:i + count]
    return mix(runs)


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order; a null text counts as empty."""
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1])
        if size >= _CHUNK_BYTES:
            yield from _chunk_sets(chunk)
            chunk, size = [], 0
    if chunk:
        yield from _chunk_sets(chunk)


def _chunk_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    words, firsts = _word_hashes(texts)
    runs = _chain(words, WORDS) if len(words) >= WORDS else words[:0]
    for start, end in zip(firsts[:-1], firsts[1:]):
        if end - start >= WORDS:
            found = np.sort(runs[start:end - WORDS + 1])
            yield found[np.r_[True, found[1:] != found[:-1]]]
        elif end > start:
            yield _chain(words[start:end], int(end - start))
        else:
            yield words[:0]
