"""Web pages as WARC archives with an index in capture order.

Each task writes archives and sorts the captures of each one by URL key and time.  These
runs are then merged: every range of keys takes its part of all runs and merges them with
a tree of losers, so the index as a whole is in order and holds each URL's history.
Records are read back through the index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from math import ceil
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.batches import binary, pieces
from fxledger.llm.storage import open_at_any_place, write_file
from fxledger.sources.tables import shared_work_dir

#: Payload bytes after which an archive is closed.
ARCHIVE_BYTES = 32 << 20
#: Captures that a range of the index has on average.  One task holds and merges them.
RANGE_CAPTURES = 100_000

_INDEX = ("url_key string, captured string, page_id long, record_type string, "
          "archive string, offset long, length long")


def write_archives(pages: DataFrame, folder: str, captured: datetime, min_bytes: int = 0,
                   id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", captured_col: str | None = None) -> DataFrame:
    """Write a record for each row to WARC files below ``folder``; return their index.

    The payload is the text in UTF-8 (NULL: empty).  Of equal payloads of at least
    ``min_bytes``, the row with the smallest id is written as a response and the others as
    revisits of it.  Rows that repeat id and payload are written alike.  A row without id
    is a revisit if any row with an id has its payload.  ``captured_col`` may name a
    timestamp column; where it is missing or NULL, ``captured`` is the time of capture.

    The index has a row per record: ``url_key`` (host reversed, then path; empty without
    URL), ``captured``, ``page_id``, ``record_type``, ``archive``, ``offset`` and
    ``length`` of the compressed record.  Its rows are in order of the first three, within
    and across partitions, and stored.  A task that is run again writes archives of new names; only
    archives in the index count.
    """
    shared_work_dir(pages.sparkSession)
    time = F.lit(captured) if captured_col is None else F.coalesce(captured_col, F.lit(captured))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
        F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured"))
    digests = rows.select("page_id", F.sha1(F.col("payload").cast("binary")).alias("digest"),
                          F.octet_length("payload").alias("size"))
    first = (digests.where(F.col("size") >= min_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
             .where("copies > 1 AND refers_to IS NOT NULL"))
    revisits = (digests.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
                .select(F.col("page_id").alias("copy_id"), "digest", "refers_to").distinct())
    same = (F.col("page_id").eqNullSafe(F.col("copy_id"))
            & (F.sha1(F.col("payload").cast("binary")) == F.col("digest")))
    runs = (rows.join(revisits, same, "left").drop("copy_id", "digest")
            .mapInArrow(_writer(folder.rstrip("/")), _INDEX).checkpoint())
    # The place of a record tells equal captures apart, so ranges can be cut anywhere.
    order = ("url_key", "captured", "page_id", "archive", "offset")
    ranges = max(1, ceil(runs.count() / RANGE_CAPTURES))
    return (runs.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order[:3])
            .mapInArrow(_merge_runs, _INDEX).checkpoint())


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` lists, or any part of it, by their place in archives.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32) of the
    full payload, ``record_type`` and ``refers_to`` (NULL for responses).  Responses are
    hashed anew, and an error is raised if one does not match its header or the index.
    """
    # Each archive is read from front to back.
    by_place = index.repartition("archive").sortWithinPartitions("archive", "offset")
    return by_place.select("archive", "offset", "length", "page_id", "record_type").mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long")


def url_key(url: str | None) -> str:
    """A sort key that keeps a site together: reversed host, then path and query."""
    if not url:
        return ""
    try:
        parts = urlsplit(url.strip().lower())
        host = parts.netloc.rpartition("@")[2].removeprefix("www.")
    except ValueError:  # such as an unfinished IPv6 address
        return url.lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def merge_sorted(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Each inner node keeps the run that lost there.  After the overall winner has given a
    row, only the nodes on its way to the root are played again.
    """
    k = len(runs)
    sources = [iter(r) for r in runs]
    end = (1,)  # sorts after every (0, row)
    heads = [next(((0, row) for row in s), end) for s in sources]
    losers = [-1] * k
    for run in range(k):
        winner, node = run, (run + k) // 2
        while node and losers[node] >= 0:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[node] = winner
    while k and heads[winner := losers[0]] != end:
        yield heads[winner][1]
        heads[winner] = next(((0, row) for row in sources[winner]), end)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, captures, size, offset = [], [], 0, 0
        path = _new_archive(folder)
        for batch in pieces(batches, "payload"):
            columns = [batch.column(c).to_pylist() for c in
                       ("page_id", "url", "captured", "refers_to")]
            for page_id, url, captured, refers_to, payload in zip(
                    *columns, binary(batch.column("payload")).to_pylist()):
                record = gzip.compress(_record(page_id, url, captured, refers_to, payload),
                                       compresslevel=3, mtime=0)
                kind = "response" if refers_to is None else "revisit"
                captures.append((url_key(url), captured, page_id, kind, path, offset, len(record)))
                records.append(record)
                offset += len(record)
                size += len(payload)
            if size >= ARCHIVE_BYTES:
                write_file(path, b"".join(records))
                yield _index_rows(sorted(captures, key=_place))
                records, captures, size, offset = [], [], 0, 0
                path = _new_archive(folder)
        if records:
            write_file(path, b"".join(records))
            yield _index_rows(sorted(captures, key=_place))
    return write


def _new_archive(folder: str) -> str:
    return f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"


def _place(capture: tuple) -> tuple:
    """The order of captures; a missing id comes first, as it does in Spark."""
    return capture[0].encode(), capture[1], capture[2] is not None, capture[2] or 0


def _index_rows(captures: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(),
             pa.int64()]
    names = ["url_key", "captured", "page_id", "record_type", "archive", "offset", "length"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*captures), types)], names=names)


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range of keys.  Its index rows are held, but no page."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for capture in zip(*(c.to_pylist() for c in batch.columns)):
            runs.setdefault(capture[4], []).append((_place(capture), capture))
    held = []
    for _, capture in merge_sorted(list(runs.values())):
        held.append(capture)
        if len(held) == 10_000:
            yield _index_rows(held)
            held = []
    if held:
        yield _index_rows(held)


def _record(page_id: int | None, url: str | None, captured: str, refers_to: int | None,
            payload: bytes) -> bytes:
    """One WARC record.  Pages are named by a URN, so that ids can be read back."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + payload if refers_to is None else http
    name = "" if page_id is None else page_id
    target = re.sub(r"[\s\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:x-page:{name}>",
              "WARC-Date": captured,
              "WARC-Target-URI": target or f"urn:x-page:{name}",
              "WARC-Payload-Digest": f"sha1:{digest}",
              "X-Payload-Length": len(payload)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/"
                                   "identical-payload-digest"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, file = None, None
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
    for batch in batches:
        rows = []
        for archive, offset, length, page_id, kind in zip(*(c.to_pylist() for c in batch.columns)):
            if archive != path:
                if file:
                    file.close()
                path, file = archive, open_at_any_place(archive)
            file.seek(offset)
            row = _parsed(gzip.decompress(file.read(length)), path)
            if (row[0], row[3]) != (page_id, kind):
                raise ValueError(f"{path} holds another record at {offset} than its index says")
            rows.append(row)
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                  names=["page_id", "payload_bytes", "payload_digest",
                                         "record_type", "refers_to"])
    if file:
        file.close()


def _parsed(record: bytes, path: str) -> tuple:
    """Page, payload size and digest, type and page referred to of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version != "WARC/1.1" or len(rest) != int(fields["Content-Length"]) + 4:
        raise ValueError(f"{path} is damaged")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = rest[rest.index(b"\r\n\r\n") + 4:-4]
    if fields["WARC-Type"] == "response" and digest != base64.b32encode(
            hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"a payload in {path} does not match its digest")
    return (_page_of(fields["WARC-Record-ID"]), int(fields["X-Payload-Length"]), digest,
            fields["WARC-Type"], _page_of(fields.get("WARC-Refers-To", "")))


def _page_of(name: str) -> int | None:
    number = name.removeprefix("<urn:x-page:").rstrip(">")
    return int(number) if number else None
