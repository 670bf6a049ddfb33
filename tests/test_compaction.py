"""Landed objects rewritten as few large files: the same rows, capped files, nothing twice."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import diff
from conftest import data_dir
from ledgerline import schemas as S
from ledgerline.jobs import compaction
from ledgerline.jobs.landing import landed_rows
from ledgerline.sources import tables as src


def files_below(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names)


@pytest.mark.parametrize("sf,max_rows", [("odd", 7), ("odd", 1_000_000), ("sf0.01", 100)])
def test_same_rows_in_few_files(spark, scratch, sf, max_rows):
    folder = data_dir(sf)
    report = compaction.compact_landing(spark, folder, scratch, max_rows).collect()
    want = {}
    for t in S.TABLES:
        landed = [tuple(r) for r in landed_rows(spark, folder, t).collect()]
        a, b, na, nb = diff([tuple(r) for r in compaction.compacted_rows(spark, scratch, t).collect()], landed)
        assert (na, nb) == (0, 0), (a, b)
        ts = 1 + S.RAW_SCHEMA[t].names.index("ts_ms")
        for row in landed:
            day = None if row[ts] is None else row[ts] // 86_400_000
            want.setdefault((t, day), []).append(row[0])
    epoch = dt.date(1970, 1, 1)
    got = {(r["table_name"], r["day"] and (r["day"] - epoch).days): (r["rows"], r["objects"], r["files"]) for r in report}
    assert got == {k: (len(paths), len(set(paths)), -(-len(paths) // max_rows)) for k, paths in want.items()}
    written = [f for f in files_below(scratch) if "part=" in f and f.endswith(".parquet")]
    assert len(written) == sum(r["files"] for r in report)
    assert all(pq.read_metadata(f).num_rows <= max_rows for f in written)


def test_repeating_writes_nothing(spark, scratch):
    landed = src.landed_files(spark, data_dir("odd"))
    first = sorted(map(str, compaction.compact(spark, landed, scratch).collect()))
    before = files_below(scratch)
    assert sorted(map(str, compaction.compact(spark, landed.repartition(5), scratch).collect())) == first
    assert files_below(scratch) == before
    fewer = landed.where("path not like '%customers%'")
    compaction.compact(spark, fewer, scratch)
    assert compaction.compacted_rows(spark, scratch, "customers").isEmpty()
    assert compaction.compact(spark, landed.limit(0), scratch).isEmpty()


def test_a_failed_check_publishes_nothing(spark, scratch, monkeypatch):
    landed = src.landed_files(spark, data_dir("odd"))
    whole = compaction._read
    monkeypatch.setattr(compaction, "_read", lambda *a: whole(*a).where("part > 0"))
    with pytest.raises(RuntimeError, match="landed rows"):
        compaction.compact(spark, landed, scratch)
    assert not os.path.exists(os.path.join(scratch, compaction.PUBLISHED))
