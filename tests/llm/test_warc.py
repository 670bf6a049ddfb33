"""Archives: an exact round trip, and members that can be read alone."""

import gzip
import json
import os

from ledgerline.llm import warc


def test_round_trip(spark, scratch):
    texts = ["<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "<p>a</p>", "\n", "x" * 300_000, "<p>a</p>", "\r"]
    rows = [(i * 2, f"http://e.org/{i} \r\n x" if i else None, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(table, scratch + "/w").collect()}
    last = {(t or ""): i for i, _, t in rows}
    want = {}
    for i, _, t in rows:
        data, keep = (t or "").encode(), last[t or ""]
        want[i] = (len(data), warc.digest(data), "response" if keep == i else "revisit", None if keep == i else keep)
    assert got == want
    folder = scratch + "/w/archives"
    for name in (n for n in os.listdir(folder) if n.endswith(".idx")):
        with open(f"{folder}/{name}") as f, open(f"{folder}/{name[:-4]}", "rb") as a:
            places = [json.loads(line) for line in f]
            data = a.read()
        members = [gzip.decompress(data[p["offset"] : p["offset"] + p["length"]]) for p in places]
        assert b"".join(members) == gzip.decompress(data) and all(m.startswith(b"WARC/1.1\r\n") for m in members)


def test_small_payloads_and_empty_table(spark, scratch):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, None, "abc"), (4, "u", "abc"), (None, "u", "x")], "page_id bigint, url string, html string")
    got = {r.page_id: r.refers_to for r in warc.archive_pages(table, min_bytes=3).collect()}
    assert got == {1: None, 2: None, 3: 4, 4: None}
    assert warc.archive_pages(table.limit(0)).count() == 0


def test_object_store_folders_get_the_name_that_arrow_knows(monkeypatch):
    class Asked:
        from_uri = staticmethod(lambda uri: uri)

    monkeypatch.setattr(warc.pafs, "FileSystem", Asked)
    assert [warc._files(f) for f in ("s3a://lake/warc", "s3://lake/warc", "file:///tmp/s3a://x", "/data/warc")] == [
        "s3://lake/warc", "s3://lake/warc", "file:///tmp/s3a://x", "/data/warc"]
