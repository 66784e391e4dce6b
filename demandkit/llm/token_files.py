"""Encode texts to token ids and keep them in compact files with access to single documents.

A shard holds the documents of one ``doc_id`` range in ascending order:

    magic, format version, SHA-256 of the dictionary        header
    one zstandard frame per document                        ids as little-endian unsigned integers
    doc_id, offset and number of ids of each document       index, three arrays of 64-bit integers
    number of documents, offset of the index                footer

All shards share one dictionary, trained on the serialised ids of a sample, so
that even a document of a few words compresses well and can be read alone.
"""

from __future__ import annotations

import functools
import hashlib
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from demandkit.llm.storage import file_store, saved

MAGIC, VERSION = b"IDSHARD\n", 1
_HEADER, _FOOTER = "<8sI32s", "<QQ"
#: The dictionary is trained on at most this many documents and has at most this many bytes.
SAMPLE_DOCUMENTS, DICTIONARY_BYTES = 2_000, 64 << 10
#: Documents per shard on average, and words that a task remembers the ids of.
SHARD_DOCUMENTS, REMEMBERED = 20_000, 600_000
_TEXTS, _WORDS = 256, 2_000  # encoded at a time


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, remembering the ids of words seen before.

    Byte-level BPE never merges across a space followed by a word, so a text
    without double spaces can be encoded word by word with the same result.
    Other texts, and those naming an added token, are encoded whole.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if max(self.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        self.end = np.array([end_id], self.dtype).tobytes()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {"": b""}
        # Byte-level vocabularies write a space as this letter; it only occurs where a word starts.
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True

    def _pack(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype=self.dtype).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn(self, words: set[str]) -> None:
        """Encode new words: most of them in long runs, cut again where a word's space shows."""
        # A comma or full stop after a letter is always encoded by itself.
        ended = {w for w in words if w[-1] in ",." and w[-2:-1].isalpha()}
        wanted = {w for w in words | {w[:-1] for w in ended} | {",", "."} if w not in ended and w not in self.known}
        joined = [w for w in wanted if w[0] == " " and w[-1] > " " and not w[-1].isspace()]
        for word in wanted.difference(joined):
            self.known[word] = self._whole(word)
        for at in range(0, len(joined), _WORDS):
            part = joined[at:at + _WORDS]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids)
            cuts = np.flatnonzero(self.spaced[ids]).tolist()
            if len(cuts) != len(part):
                self.known.update((w, self._whole(w)) for w in part)
                continue
            packed, width = ids.astype(self.dtype).tobytes(), self.dtype.itemsize
            for word, begin, end in zip(part, cuts, [*cuts[1:], len(ids)]):
                self.known[word] = packed[width * begin:width * end]
        for word in ended:
            self.known[word] = self.known[word[:-1]] + self.known[word[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Serialised ids of each text, with the end id appended."""
        return [ids for at in range(0, len(texts), _TEXTS) for ids in self._encode(texts[at:at + _TEXTS])]

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known = {"": b""}
        # A unit is a word with the space before it; texts that can't be cut this way have none.
        units = [t.replace(" ", "\0 ").split("\0") if t and "  " not in t and "\0" not in t
                 and not any(a in t for a in self.added) else None for t in texts]
        new = {w for u in units if u for w in set(u).difference(self.known)}
        if new:
            self._learn(new)
        return [(self._whole(t) if u is None else b"".join(map(self.known.__getitem__, u))) + self.end
                for t, u in zip(texts, units)]


@functools.lru_cache(maxsize=1)
def word_encoder(path: str, end_id: int) -> WordEncoder:
    """The process's encoder, so that later tasks know the words of earlier ones."""
    return WordEncoder(path, end_id)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary from the ids of at most ``SAMPLE_DOCUMENTS`` documents; empty if there are too few."""
    total = docs.count()
    wanted = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, total // SAMPLE_DOCUMENTS))) == 0)
    texts = [r[0] or "" for r in wanted.select(F.substring("text", 1, 20_000)).limit(SAMPLE_DOCUMENTS).collect()]
    samples = word_encoder(tokenizer, end_id).encode(texts)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # fewer documents than a dictionary can be trained on
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every whole text and write shards below ``folder`` in ascending ``doc_id`` order.

    Needs ``doc_id`` (distinct, not null) and ``text``; other columns are
    ignored. Null counts as empty; every document ends with ``end_id``.
    ``tokenizer`` is a tokenizer file that all executors can read. Returns one
    row per shard: ``shard`` (its place in the order), ``path``, ``documents``
    and ``ids``. Files of failed attempts are not among them. An empty table
    writes none.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    dictionary = train_dictionary(docs, tokenizer, end_id)
    shards = max(1, -(-docs.count() // SHARD_DOCUMENTS))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shared = None, zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        index, at, out, path = [], struct.calcsize(_HEADER), None, f"{folder}/{uuid.uuid4().hex}.ids"
        for frame in frames:
            if out is None:
                encoder, packer = word_encoder(tokenizer, end_id), zstandard.ZstdCompressor(3, dict_data=shared)
                store, inner = file_store(path)
                out = store.open_output_stream(inner, compression=None)
                out.write(struct.pack(_HEADER, MAGIC, VERSION, hashlib.sha256(dictionary).digest()))
            for doc_id, ids in zip(frame["doc_id"], encoder.encode([t or "" for t in frame["text"]])):
                packed = packer.compress(ids)
                out.write(packed)
                index.append((doc_id, at, len(ids) // encoder.dtype.itemsize))
                at += len(packed)
        if out is not None:
            table = np.array(index, dtype="<i8")
            out.write(table.T.tobytes())
            out.write(struct.pack(_FOOTER, len(index), at))
            out.close()
            yield pd.DataFrame({"first": [index[0][0]], "path": [path], "documents": [len(index)],
                                "ids": [int(table[:, 2].sum())], "width": [encoder.dtype.itemsize]})

    ordered = docs.repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id")
    written = saved(ordered.mapInPandas(write, "first long, path string, documents long, ids long, width int"), "shards")
    return written.withColumn("dictionary", F.lit(dictionary))


def open_shard(path: str, dictionary: bytes) -> tuple[object, np.ndarray]:
    """Open a shard for reading: the file, and its index as rows of doc_id, offset, number of ids, end offset."""
    store, inner = file_store(path)
    data = store.open_input_file(inner)
    magic, version, digest = struct.unpack(_HEADER, data.read(struct.calcsize(_HEADER)))
    if (magic, version) != (MAGIC, VERSION):
        raise ValueError(f"{path} is not a token file of version {VERSION}")
    if digest != hashlib.sha256(dictionary).digest():
        raise ValueError(f"{path} was written with another dictionary")
    data.seek(data.size() - struct.calcsize(_FOOTER))
    count, at = struct.unpack(_FOOTER, data.read(struct.calcsize(_FOOTER)))
    data.seek(at)
    columns = np.frombuffer(data.read(24 * count), dtype="<i8").reshape(3, count)
    return data, np.column_stack([columns.T, np.append(columns[1, 1:], at)])


def read_document(path: str, dictionary: bytes, doc_id: int, width: int = 2) -> np.ndarray | None:
    """The ids of one document, reading only the index and its own frame; None if the shard lacks it."""
    data, index = open_shard(path, dictionary)
    with data:
        place = np.searchsorted(index[:, 0], doc_id)
        if place == len(index) or index[place, 0] != doc_id:
            return None
        data.seek(int(index[place, 1]))
        frame = data.read(int(index[place, 3] - index[place, 1]))
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=shared).decompress(frame), dtype=f"<u{width}")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Read every document back: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``shards`` comes from
    ``write_token_files``.
    """
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    placed = shards.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, width, dictionary, start in zip(frame["path"], frame["width"], frame["dictionary"], frame["start"]):
                shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
                unpacker = zstandard.ZstdDecompressor(dict_data=shared)
                data, index = open_shard(path, dictionary)
                with data:
                    data.seek(struct.calcsize(_HEADER))
                    for at in range(0, len(index), 500):
                        part = index[at:at + 500]
                        ids = [np.frombuffer(unpacker.decompress(data.read(int(end - begin))), f"<u{width}").astype("<u4").tobytes()
                               for begin, end in part[:, [1, 3]]]
                        ends = start + np.cumsum(part[:, 2])
                        yield pd.DataFrame({"doc_id": part[:, 0], "start": ends - part[:, 2], "n_tokens": part[:, 2], "ids": ids})
                        start = int(ends[-1])

    return (placed.repartition(max(1, min(shards.count(), 10_000)))
            .mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary"))
