"""Format conversations for training, writing the turns that several of them begin with only once.

A conversation becomes one marked segment per turn:

    <s>role
    text</s>

Marks inside roles and texts are escaped by a backslash, which reading removes
again, so no text can end its own turn. Conversations that begin with the same
turns share a path of a prefix tree. Each tree is written depth first, as a
training sequence in which a token attends to its segment and to the segments
above it, and counts its position along that path. Positions and
intervals count code points; a tokenizer can cut at the marks and map them.

A file holds these rows in order:

- a segment: ``text``, its ``depth`` in the tree, its ``start`` in the file,
  the ``position`` of its first code point within each conversation that holds
  it, the intervals of the file it ``attends`` to, and the part of it that
  is learnt (``loss_start`` to ``loss_stop``, counted from its own start);
- the end of a conversation: ``conversation`` is true, ``conv_id`` names it, and
  its turns are the newest segments of the depths below ``depth``.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.storage import file_store, salted_join, saved

#: Texts of this role are learnt.
LEARNT_ROLE = "assistant"
#: Turns per file on average.
FILE_TURNS = 50_000

BEGIN, END = "<s>", "</s>"
_LINE = "<n>"  # stands for a line break inside a role
_MARK, _ESCAPED = re.compile(r"<(\\*(?:/?s|n)>)"), re.compile(r"<\\(\\*(?:/?s|n)>)")

_ROWS = pa.schema([
    ("conversation", pa.bool_()), ("conv_id", pa.int64()), ("depth", pa.int32()), ("text", pa.string()),
    ("start", pa.int64()), ("position", pa.int64()), ("loss_start", pa.int64()), ("loss_stop", pa.int64()),
    ("attends", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])


def escape(text: str) -> str:
    """The text with a backslash in everything that looks like a mark."""
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The segment of a turn, and where its text starts and stops."""
    header = f"{BEGIN}{escape(role).replace(chr(10), _LINE)}\n"
    body = escape(text)
    return f"{header}{body}{END}", len(header), len(header) + len(body)


def parse_turn(segment: str) -> tuple[str, str]:
    """Role and text of a segment."""
    role, text = segment[len(BEGIN):-len(END)].split("\n", 1)
    return unescape(role.replace(_LINE, "\n")), unescape(text)


def _in_order() -> list:
    """Order of the turns: by number, those without one last; equal numbers by role, then text."""
    return [F.col("turn").asc_nulls_last(), "role", "text"]


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, bytes]]:
    """Depth, row and prefix digest of every turn, for rows that hold one conversation after the other.

    The digest of 128 bits covers the turn and all turns before it.
    """
    before, depth, digest = None, 0, b""
    for batch in batches:
        for row in batch.to_pylist():
            if row["conv_id"] != before:
                before, depth, digest = row["conv_id"], 0, b""
            role, text = ((row[part] or "").encode("utf-8", "surrogatepass") for part in ("role", "text"))
            digest = hashlib.blake2b(b"%b%d:%b%b" % (digest, len(role), role, text), digest_size=16).digest()
            yield depth, row, digest
            depth += 1


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5_000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of up to ``size`` rows."""
    for part in itertools.batched(rows, size):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema=schema)


def _branches(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``branch`` of each conversation that shares turns: a key that sorts a tree depth first.

    A branch lists where on its way the conversation parts from others that
    came with it so far. It is never longer than the number of conversations
    that share the first turn.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("node", pa.binary())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((row["conv_id"], depth, digest) for depth, row, digest in _paths(batches)), schema)

    ordered = turns.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions("conv_id", *_in_order())
    nodes = saved(ordered.mapInArrow(digests, "conv_id long, depth int, node binary"), "nodes")
    shared = saved(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "shared")
    # Along a conversation, turns with equally many holders are shared by the same conversations.
    parted = (salted_join(nodes, shared, "node", "conv_id").groupBy("conv_id", "holders")
              .agg(F.min(F.struct("depth", "node")).alias("at")))
    return parted.groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list("at")), lambda at: at["node"]).alias("branch"))


class _TreeFile:
    """One file under way: the path of the tree down to the newest segment, and rows not written yet."""

    def __init__(self, path: str):
        self.path, self.tree, self.rows = path, [], []
        self.length = self.conversations = 0
        store, inner = file_store(path)
        self.out = pq.ParquetWriter(inner, _ROWS, compression="zstd", filesystem=store)

    def add_turn(self, depth: int, digest: bytes, role: str, text: str) -> None:
        """Write a turn below the first ``depth`` segments of the current path."""
        del self.tree[depth:]
        segment, loss_start, loss_stop = format_turn(role, text)
        if role != LEARNT_ROLE:
            loss_start = loss_stop = 0
        _, position, above = self.tree[-1] if self.tree else (b"", 0, ())
        start, self.length = self.length, self.length + len(segment)
        self._add((False, None, depth, segment, start, position, loss_start, loss_stop,
                   [{"start": a, "stop": b} for a, b in above]))
        if above and above[-1][1] == start:  # written right behind the segment above
            start, above = above[-1][0], above[:-1]
        self.tree.append((digest, position + len(segment), (*above, (start, self.length))))

    def end_conversation(self, conv_id: int | None, turns: int) -> None:
        self.conversations += 1
        self._add((True, conv_id, turns, *[None] * 6))

    def _add(self, row: tuple) -> None:
        self.rows.append(row)
        if len(self.rows) == 5_000:
            self._flush()

    def _flush(self) -> None:
        for batch in in_batches(iter(self.rows), _ROWS):
            self.out.write_batch(batch)
        self.rows = []

    def close(self) -> None:
        self._flush()
        self.out.close()


def write_chat_trees(conversations: DataFrame, folder: str) -> DataFrame:
    """Write all conversations as prefix trees to files below ``folder``.

    Needs ``conv_id`` (long), ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns are ordered by ``turn``, null last; equal ones by role, then
    text, and repeated rows stay. Null roles and texts count as empty. Rows
    without ``conv_id`` form one conversation, written apart from the trees. Each file can be read by itself:
    a tree that continues in the next file repeats the turns above that point
    there. Tasks hold one path of a tree, never a whole conversation's texts.

    Returns one row per file: ``path``, ``conversations`` and ``characters``.
    Files of failed attempts are not among them. An empty table writes none.
    """
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text")
    branches = saved(_branches(turns), "branches")
    files = max(1, -(-turns.count() // FILE_TURNS))
    written = pa.schema([("path", pa.string()), ("conversations", pa.int64()), ("characters", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file = last = None
        for depth, row, digest in _paths(batches):
            file = file or _TreeFile(f"{folder}/{uuid.uuid4().hex}.parquet")
            if depth == 0:
                if last:
                    file.end_conversation(*last)
                shares = True
            shares = shares and depth < len(file.tree) and file.tree[depth][0] == digest
            if not shares:
                file.add_turn(depth, digest, row["role"] or "", row["text"] or "")
            last = (row["conv_id"], depth + 1)
        if file:
            file.end_conversation(*last)
            file.close()
            yield from in_batches(iter([(file.path, file.conversations, file.length)]), written)

    placed = (salted_join(turns, branches, "conv_id", F.struct("turn", "text"), "left")
              .repartitionByRange(files, "branch", "conv_id").sortWithinPartitions("branch", "conv_id", *_in_order()))
    return saved(placed.mapInArrow(write, "path string, conversations long, characters long"), "files")


def read_rows(path: str) -> Iterator[dict]:
    """The rows of a file in order, a few at a time in memory."""
    store, inner = file_store(path)
    with store.open_input_file(inner) as source:
        for batch in pq.ParquetFile(source).iter_batches(1_000):
            yield from batch.to_pylist()
