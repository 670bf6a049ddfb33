"""Write pages as WARC archives, give every record a gzip member of its own, and read them.

Spark's text writer makes archives that are one gzip stream each, which can only be read
from the start. The normaliser inflates such a stream once, writes every record as its own
member, and beside each archive an index of the members' places, so that any record can be read alone.
"""

from __future__ import annotations

import base64
import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import join_path, run_dir
from ledgerline.storage import has_files

RECORDS_PER_FILE = 2000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "archive string, offset bigint, length bigint"


def digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, response_id: int, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the page that holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = response_id != page_id
    block = http if again else http + payload
    target = "".join(c for c in url or "" if c > " ")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {target}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if again:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{response_id}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(data: bytes) -> dict[str, str]:
    """Header fields of a record or of an HTTP response, names in lower case."""
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines) if name}


def records(stream: Iterator[bytes]) -> Iterator[bytes]:
    """Cut the inflated bytes of an archive into whole records."""
    waiting = bytearray()
    size = None
    for data in stream:
        waiting += data
        while True:
            if size is None:
                end = waiting.find(b"\r\n\r\n")
                if end < 0:
                    break
                size = end + 8 + int(headers(bytes(waiting[:end]))["content-length"])
            if len(waiting) < size:
                break
            yield bytes(waiting[:size])
            del waiting[:size]
            size = None
    if waiting:
        raise ValueError("the archive ends within a record")


def _inflate(data: bytes) -> Iterator[bytes]:
    """The content of gzip data, of one member or several, about a megabyte at a time."""
    while data:
        gz = zlib.decompressobj(31)
        while not gz.eof:
            out = gz.decompress(data, 1 << 20)
            data = gz.unconsumed_tail
            if not out and not data and not gz.eof:
                raise ValueError("the gzip stream is cut off")
            yield out
        data = gz.unused_data


def write_archives(pages: DataFrame, out: str, min_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write a WARC record per page (page_id, url, html) into gzip archives below `out`.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads of at
    least `min_bytes` bytes the one with the largest page_id is the response and the others
    revisit it. Rows without a page_id can't be referred to and are left out.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.where("page_id is not null").select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    keys = named.select("page_id", F.sha1("html").alias("sha"), (F.octet_length("html") >= min_bytes).alias("shared"))
    latest = keys.where("shared").groupBy("sha").agg(F.max("page_id").alias("response_id"))
    plan = keys.where("shared").join(latest, "sha").select("page_id", "response_id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The text writer ends each row with a line feed, the last byte of a record.
            rows = [record(r["page_id"], r["url"], r["html"].encode(), r["response_id"], date)[:-1].decode() for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.string())], ["value"])

    planned = named.join(plan.hint("merge"), "page_id", "left").withColumn("response_id", F.coalesce("response_id", "page_id"))
    planned.mapInArrow(run, "value string").write.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(out)


def _files(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder, and its path there. Spark says s3a:// or s3n:// where Arrow says s3://."""
    scheme, colon, rest = folder.partition("://")
    return pafs.FileSystem.from_uri("s3://" + rest if colon and scheme in ("s3a", "s3n") else folder)


def normalise(spark: SparkSession, archives: str, out: str) -> DataFrame:
    """Rewrite gzip archives with a member per record; returns (archive, records) for each.

    `out` gets a .warc.gz file per archive and beside it a .idx file, JSON lines of the members'
    offsets and lengths. Both are written under a passing name and then renamed, so a task that
    is run again leaves whole files only.
    """
    files, root = _files(out)
    files.create_dir(root, recursive=True)

    def put(files, path: str, chunks) -> None:
        passing = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
        with files.open_output_stream(passing, compression=None) as f:
            for chunk in chunks:
                f.write(chunk)
        files.move(passing, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(out)
        for batch in batches:
            names, counts = [], []
            for source, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                name = posixpath.basename(source).split(".")[0] + ".warc.gz"
                places = []

                def members():
                    at = 0
                    for r in records(_inflate(content.as_py())):
                        gz = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = gz.compress(r) + gz.flush()
                        places.append({"archive": name, "offset": at, "length": len(member)})
                        at += len(member)
                        yield member

                put(files, f"{root}/{name}", members())
                put(files, f"{root}/{name}.idx", (json.dumps(p).encode() + b"\n" for p in places))
                names.append(name)
                counts.append(len(places))
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(counts, pa.int64())], ["archive", "records"])

    if not has_files(spark, archives):
        return spark.createDataFrame([], "archive string, records bigint")
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("path", "content")
    done = found.mapInArrow(run, "archive string, records bigint").collect()  # a row per archive
    return spark.createDataFrame(done, "archive string, records bigint")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of normalised archives through their indexes.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to), read from the
    records. The digest of a response is checked against its payload.
    """
    def number(urn: str | None) -> int | None:
        return int(urn.strip("<>").rpartition(":")[2]) if urn else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for place in batch.to_pylist():
                if place["archive"] != name:
                    name, archive = place["archive"], files.open_input_file(f"{root}/{place['archive']}")
                head, _, rest = zlib.decompress(archive.read_at(place["length"], place["offset"]), 31).partition(b"\r\n\r\n")
                h = headers(head)
                http, _, payload = rest[: int(h["content-length"])].partition(b"\r\n\r\n")
                known = h["warc-payload-digest"].removeprefix("sha1:")
                if h["warc-type"] == "response" and digest(payload) != known:
                    raise ValueError(f"the payload of {h['warc-record-id']} doesn't match its digest")
                rows.append({"page_id": number(h["warc-record-id"]), "payload_bytes": int(headers(http)["content-length"]), "payload_digest": known,
                             "record_type": h["warc-type"], "refers_to": number(h.get("warc-refers-to"))})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    index = spark.read.schema(INDEX).option("pathGlobFilter", "*.idx").json(folder)
    return index.mapInArrow(run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_pages(pages: DataFrame, out: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Write `pages` as normalised archives below `out` (or a new shared folder) and read them back."""
    spark = pages.sparkSession
    out = out or run_dir(spark, "warc")
    write_archives(pages, join_path(out, "streams"), min_bytes)
    normalise(spark, join_path(out, "streams"), join_path(out, "archives"))
    return read_archives(spark, join_path(out, "archives"))
