"""Write pages to WARC archives and read archives back in parallel.

Every record is a gzip member of its own. To split an archive over tasks, each
task looks for members in its byte range and emits, for every candidate, the
offset of its successor. A payload may hold the same magic bytes, even a whole
record, so candidates prove nothing by themselves: only those on the chain that
starts at the file's first byte are records. Pointer jumping finds where that
chain enters each range in a number of rounds that grows with the logarithm of
the ranges, and the ranges are then read record by record from there.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandkit.llm.storage import file_store, new_folder, salted_join, saved

MAGIC = b"\x1f\x8b\x08"
#: Bytes of an archive that one task searches, bytes read at a time, and payload bytes handed on at a time.
RANGE_BYTES, READ_BYTES, BATCH_BYTES = 4 << 20, 1 << 16, 8 << 20
_GZIP = 31  # zlib's window setting for gzip members
_NAME, _HTML, _HTTP = "urn:page:", "text/html; charset=utf-8", "application/http"
#: The standard's name for revisits that were found by comparing payload digests.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1, as WARC digest headers carry it after the algorithm's name."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in headers.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(1, zlib.DEFLATED, _GZIP)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _headers(kind: str, date: str, page_id: int, url: str | None, digest: str, size: int) -> dict:
    return {"WARC-Type": kind, "WARC-Record-ID": f"<{_NAME}{page_id}>", "WARC-Date": date,
            "WARC-Target-URI": url or f"{_NAME}{page_id}", "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": size}


def response_record(date: str, page_id: int, url: str | None, digest: str, payload: bytes) -> bytes:
    """A page as a response record; under a web address its block is a whole HTTP message."""
    headers = _headers("response", date, page_id, url, digest, len(payload))
    if (url or "").lower().startswith(("http:", "https:")):
        message = f"HTTP/1.1 200 OK\r\nContent-Type: {_HTML}\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        return _record(headers | {"Content-Type": f"{_HTTP}; msgtype=response"}, message + payload)
    return _record(headers | {"Content-Type": _HTML}, payload)


def revisit_record(date: str, page_id: int, url: str | None, digest: str, size: int, refers_to: int) -> bytes:
    """A page whose payload is that of another page's response."""
    return _record(_headers("revisit", date, page_id, url, digest, size) | {
        "WARC-Profile": IDENTICAL_PAYLOAD, "WARC-Refers-To": f"<{_NAME}{refers_to}>"}, b"")


def _packed(frames: Iterator[pd.DataFrame], date: str) -> Iterator[pd.DataFrame]:
    """Each page as a finished response record."""
    for frame in frames:
        rows = []
        for page_id, url, html in zip(frame["page_id"], frame["url"], frame["html"]):
            payload = (html or "").encode("utf-8", "surrogatepass")
            digest = payload_digest(payload)
            rows.append((page_id, url, digest, len(payload), response_record(date, page_id, url, digest, payload)))
        yield pd.DataFrame(rows, columns=["page_id", "url", "digest", "size", "record"])


def write_archives(pages: DataFrame, folder: str, revisit_least: int = 0, at: dt.datetime | None = None) -> DataFrame:
    """Write one WARC record per page below ``folder`` and return the archives written.

    Needs ``page_id`` (distinct, not null), ``url`` and ``html``; other columns
    are ignored. The payload is the html in UTF-8; null counts as empty. Of
    records with equal payloads of at least ``revisit_least`` bytes only the one
    with the largest ``page_id`` is stored as a response; the others become
    revisits that refer to it. A page without ``url`` is filed under its own
    record's name. All records carry the time ``at``, by default now. Returns ``path`` and ``bytes`` of each archive;
    files of failed attempts are not among them. An empty table writes none.
    """
    date = (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    packed = saved(pages.select("page_id", "url", "html").mapInPandas(
        lambda frames: _packed(frames, date), "page_id long, url string, digest string, size long, record binary"), "records")
    facts = packed.select("page_id", "digest", "size")
    latest = saved(facts.where(F.col("size") >= revisit_least).groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"), "latest")
    revisits = salted_join(facts, latest, "digest", "page_id").where("page_id <> response").select("page_id", "response")
    roles = packed.join(saved(revisits, "revisits"), "page_id", "left")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = file_store(folder)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for frame in frames:
                for row in frame.itertuples():
                    record = row.record if pd.isna(row.response) else revisit_record(
                        date, row.page_id, row.url, row.digest, row.size, int(row.response))
                    out.write(record)
                    size += len(record)
        if size:
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size]})

    return saved(roles.mapInPandas(write, "path string, bytes long"), "archives")


def _successor(data, start: int) -> int | None:
    """End of the gzip member at ``start`` of an open file, or None if there is no whole WARC record."""
    data.seek(start)
    unpacker, at, checked = zlib.decompressobj(_GZIP), start, False
    while not unpacker.eof:
        piece = data.read(READ_BYTES >> 3 if at == start else READ_BYTES)
        if not piece:
            return None
        at += len(piece)
        try:
            text = unpacker.decompress(piece)
        except zlib.error:
            return None
        if not checked and text:
            if not text.startswith(b"WARC/"[:len(text)]):
                return None
            checked = True
    return at - len(unpacker.unused_data)


def _candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every candidate that starts in a range: where its chain first leaves the range."""
    for frame in frames:
        for path, start, stop in zip(frame["path"], frame["start"], frame["stop"]):
            store, inner = file_store(path)
            with store.open_input_file(inner) as data:
                data.seek(start)
                text = data.read(stop - start + len(MAGIC) - 1)
                found, at = [], text.find(MAGIC)
                while at >= 0:
                    found.append(start + at)
                    at = text.find(MAGIC, at + 1)
                leaves: dict[int, int] = {}
                for at in reversed(found):
                    after = _successor(data, at)
                    if after is not None:
                        leaves[at] = leaves.get(after, after if after >= stop else -1)
            kept = {k: v for k, v in leaves.items() if v >= 0}
            if kept:
                yield pd.DataFrame({"path": path, "at": list(kept.keys()), "leaves": list(kept.values())})


def _entries(archives: DataFrame, range_bytes: int) -> DataFrame:
    """Where the record chain enters each range: ``path``, ``at``, and the range's ``stop``."""
    ranges = archives.select("path", "bytes", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    ranges = ranges.withColumn("stop", F.least("bytes", F.col("start") + range_bytes))
    jumps = saved(_spread(ranges).mapInPandas(_candidates, "path string, at long, leaves long"), "candidates")
    reached = archives.select("path", F.lit(0).cast("long").alias("at"))
    # After k rounds a pointer skips 2^k ranges and everything within 2^k ranges of the start is reached.
    rounds = max(0, (archives.agg(F.max(F.ceil(F.col("bytes") / range_bytes))).first()[0] or 0) - 1).bit_length()
    for k in range(rounds):
        onward = reached.join(jumps, ["path", "at"]).select("path", F.col("leaves").alias("at"))
        reached = saved(reached.unionByName(onward).distinct(), "reached")
        if k < rounds - 1:
            then = jumps.select("path", F.col("at").alias("leaves"), F.col("leaves").alias("further"))
            jumps = saved(jumps.join(then, ["path", "leaves"]).select("path", "at", F.col("further").alias("leaves")), "jumps")
    inside = reached.join(archives, "path").where("at < bytes")
    return inside.select("path", "at", F.least("bytes", (F.floor(F.col("at") / range_bytes) + 1) * range_bytes).alias("stop"))


def _spread(ranges: DataFrame) -> DataFrame:
    """Deal ranges out to tasks of their own; each row stands for megabytes to read."""
    return ranges.repartition(max(1, min(ranges.count(), 10_000)))


def _parse(text: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = text.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    block = rest[:int(headers.get("Content-Length", 0))]
    return headers, block.partition(b"\r\n\r\n")[2] if headers.get("Content-Type", "").startswith(_HTTP) else block


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "at", "record_type", "record_id", "url", "refers_to", "payload_digest", "payload_length", "payload"]
    for frame in frames:
        for path, at, stop in zip(frame["path"], frame["at"], frame["stop"]):
            store, inner = file_store(path)
            rows, held = [], 0
            with store.open_input_file(inner) as data:
                data.seek(at)
                left = b""
                while at < stop:
                    unpacker, parts, used = zlib.decompressobj(_GZIP), [], 0
                    while not unpacker.eof:
                        piece = left or data.read(READ_BYTES)
                        if not piece:
                            raise ValueError(f"{path} ends inside the record at byte {at}")
                        left = b""
                        parts.append(unpacker.decompress(piece))
                        used += len(piece)
                    left = unpacker.unused_data
                    headers, payload = _parse(b"".join(parts))
                    record_id, url = headers.get("WARC-Record-ID"), headers.get("WARC-Target-URI")
                    rows.append((path, at, headers.get("WARC-Type"), record_id, None if f"<{url}>" == record_id else url,
                                 headers.get("WARC-Refers-To"),
                                 headers.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
                                 int(headers.get("X-Payload-Length", len(payload))), payload))
                    held += len(payload)
                    at += used - len(left)
                    if held > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=columns)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives (``path``, ``bytes``), each read once.

    Returns ``path``, ``at`` (its offset), ``record_type``, ``record_id``,
    ``url``, ``refers_to``, ``payload_digest``, ``payload_length`` (of the full
    payload, also for revisits written here) and ``payload``. Magic bytes
    inside payloads never start a record. A damaged archive stops the job.
    """
    entries = saved(_entries(archives, range_bytes), "entries")
    return _spread(entries).mapInPandas(
        _records, "path string, at long, record_type string, record_id string, url string, refers_to string, "
                  "payload_digest string, payload_length long, payload binary")


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write pages to archives on shared storage and read every record back."""
    return read_archives(write_archives(pages, new_folder(spark, "warc")))
