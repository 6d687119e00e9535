"""Web archives with a two-level capture index.

Pages are dealt out by their reversed-host key (``org,example,www)/path``), so an archive
file holds neighbouring keys.  Beside it stands its index: sorted lines in compressed
blocks, then a sparse directory with each block's first key.  A look-up searches the list
of files, then a directory, then reads one block and one record by their byte ranges.
A payload that was seen before is written once; later records revisit it.
"""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import slices

# Payloads from this size on are written once.
REVISIT_FROM = 100
LINES_PER_BLOCK = 256
FILE_BYTES = 1 << 30
FILES = "path string, first_key string, last_key string, directory_at long, directory_size long"
CAPTURES = "page_id long, record_type string, refers_to long, payload binary"


def capture_key(url: Column, page_id: Column) -> Column:
    """The reversed host, the rest of the address, and the page's id in sortable hex digits."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "%20")
    host = F.lower(F.regexp_extract(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    number = F.lpad(F.hex(page_id.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest, F.lit(" "), number)


def record(page: dict, captured: str) -> bytes:
    """One WARC record: the page's response, or a revisit with the response's headers only."""
    body = page["html"].encode("utf-8")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode("ascii")
    again = page["refers_to"] is not None
    block = http if again else http + body
    fields = {
        "WARC-Type": "revisit" if again else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, page['key'])}>",
        "WARC-Date": captured,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if again:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "Refers-To-Page": str(page["refers_to"]), "Refers-To-Key": quote(page["refers_key"])}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("ascii") + block + b"\r\n\r\n"


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of a record and the payload behind its HTTP headers."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("ascii").split("\r\n")[1:])
    return fields, block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to, refers_key) of every page whose payload a page with a smaller id has."""
    marked = pages.select("page_id", "url", F.sha2(F.coalesce("html", F.lit("")), 256).alias("digest"), F.octet_length("html").alias("size"))
    marked = marked.where(F.col("size") >= REVISIT_FROM)
    first = marked.groupBy("digest").agg(F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return marked.join(first, "digest").where("page_id > first.page_id").select(
        "page_id", "digest", F.col("first.page_id").alias("refers_to"), capture_key(F.col("first.url"), F.col("first.page_id")).alias("refers_key"),
    ).distinct()


def write(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write (page_id, url, html) as archives with their indexes below ``folder``; return the list of files.

    Null html is an empty payload, a null url an empty address.  ``folder`` must be one
    that all executors share.  A task names its files anew each time it runs and only the
    files of tasks that ended well are in the list, so a lost executor leaves no half archive.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    revisits(pages).write.parquet(f"{folder}/revisits")
    again = spark.read.parquet(f"{folder}/revisits")
    rows = pages.withColumn("digest", F.sha2("html", 256)).join(again, ["page_id", "digest"], "left")
    rows = rows.withColumn("key", capture_key(F.col("url"), F.col("page_id"))).repartitionByRange("key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        archive = None
        for part in slices(batches, "html"):
            for page in part.to_pylist():
                if archive and archive.size > FILE_BYTES:
                    yield archive.close()
                    archive = None
                archive = archive or Archive(files, f"{root}/{uuid.uuid4().hex}")
                archive.add(page["key"], gzip.compress(record(page, captured), 5, mtime=0))
        if archive:
            yield archive.close()

    rows.mapInArrow(run, FILES).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


class Archive:
    """One archive file that is being written, and the index that grows with it."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.path, self.size, self.lines, self.blocks, self.at = path, 0, [], [], 0
        self.out, self.index = (files.open_output_stream(f"{path}.{end}", compression=None) for end in ("warc.gz", "cdx"))

    def add(self, key: str, data: bytes) -> None:
        self.out.write(data)
        self.lines.append((key, self.size, len(data)))
        self.size += len(data)
        if len(self.lines) == LINES_PER_BLOCK:
            self._end_block()

    def _end_block(self) -> None:
        if self.lines:
            data = zlib.compress(json.dumps(self.lines).encode("utf-8"))
            self.index.write(data)
            self.blocks.append((self.lines[0][0], self.at, len(data)))
            self.at += len(data)
            self.last, self.lines = self.lines[-1][0], []

    def close(self) -> pa.RecordBatch:
        """End both files and describe them in one row of the file list."""
        self._end_block()
        directory = zlib.compress(json.dumps(self.blocks).encode("utf-8"))
        self.index.write(directory)
        self.out.close()
        self.index.close()
        row = {"path": self.path, "first_key": self.blocks[0][0], "last_key": self.last, "directory_at": self.at, "directory_size": len(directory)}
        return pa.RecordBatch.from_pylist([row])


class Index:
    """Looks captures up by binary search and byte ranges."""

    def __init__(self, folder: str, files: list[dict]):
        self.fs = fs.FileSystem.from_uri(folder)[0]
        self.files = sorted(files, key=lambda f: f["first_key"])
        self.firsts = [f["first_key"] for f in self.files]
        self.opened = lru_cache(maxsize=16)(self.fs.open_input_file)
        self.directory = lru_cache(maxsize=16)(self._directory)
        self.block = lru_cache(maxsize=16)(self._block)
        self.original = lru_cache(maxsize=32)(lambda key: self.find(key)[1])

    def _directory(self, number: int) -> tuple[list[str], list]:
        f = self.files[number]
        blocks = json.loads(zlib.decompress(self.opened(f["path"] + ".cdx").read_at(f["directory_size"], f["directory_at"])))
        return [b[0] for b in blocks], blocks

    def _block(self, path: str, at: int, size: int) -> dict[str, tuple[int, int]]:
        return {k: (a, n) for k, a, n in json.loads(zlib.decompress(self.opened(path + ".cdx").read_at(size, at)))}

    def find(self, key: str) -> tuple[dict[str, str], bytes] | None:
        """The record's fields and its full payload, a revisit's from the record it refers to; None if there is none."""
        number = bisect_right(self.firsts, key) - 1
        if number < 0:
            return None
        firsts, blocks = self.directory(number)
        path = self.files[number]["path"]
        place = self.block(path, *blocks[bisect_right(firsts, key) - 1][1:]).get(key)
        if place is None:
            return None
        fields, payload = parsed(gzip.decompress(self.opened(path + ".warc.gz").read_at(place[1], place[0])))
        if fields["WARC-Type"] == "revisit":
            payload = self.original(unquote(fields["Refers-To-Key"]))
        return fields, payload


def look_up(requests: DataFrame, folder: str, files: DataFrame) -> DataFrame:
    """The capture of each requested (page_id, url): its record's type, the page it refers to, and its payload.

    Requests are sorted like the archives, so a task reads neighbouring ranges of few
    files.  The list of files, one row for each gigabyte or task, goes to every task.  A
    page that was never archived has nulls.
    """
    known = [f.asDict() for f in files.collect()]
    wanted = requests.select("page_id", capture_key(F.col("url"), F.col("page_id")).alias("key")).repartitionByRange("key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(folder, known)
        schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            out, size = [], 0
            for page_id, key in zip(*(batch.column(c).to_pylist() for c in ("page_id", "key")), strict=True):
                fields, payload = index.find(key) or ({}, None)
                refers_to = fields.get("Refers-To-Page")
                out.append({"page_id": page_id, "record_type": fields.get("WARC-Type"), "refers_to": refers_to and int(refers_to), "payload": payload})
                size += len(payload or b"")
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, size = [], 0
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return wanted.mapInArrow(run, CAPTURES)
