"""Change-stream decoding and the streaming jobs: exactly once across restarts."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from ledgerline import schemas as S
from ledgerline.jobs import changes
from ledgerline.sources import messages as msg
from ledgerline.sources import tables as src

T0 = dt.datetime(2026, 5, 27)


def message(topic, part, off, value):
    return (topic, part, off, T0, None, value)


def made_up_messages():
    # Made-up change messages for the test: both envelope shapes, a delete, broken JSON,
    # invalid UTF-8, a null value, another topic and a repeated delivery.
    after = {"account_id": 7, "customer_id": 1, "account_type": "current", "balance": 12345678.91,
             "currency": "USD", "created_at": "2026-05-26T00:00:00.000000Z"}
    env = {"before": None, "after": after, "source": {"lsn": 100}, "op": "c", "ts_ms": 1779800000000}
    wrapped = json.dumps({"schema": {"type": "struct"}, "payload": env}).encode()
    bare = json.dumps({**env, "source": {"lsn": 101}, "ts_ms": 1779800000001}).encode()
    delete = json.dumps({"payload": {"before": {"account_id": 8}, "after": None, "source": {"lsn": 102},
                                     "op": "d", "ts_ms": 1779800000002}}).encode()
    t = "banking.public.account"
    return [message(t, 0, 0, wrapped), message(t, 0, 0, wrapped), message(t, 1, 0, bare),
            message(t, 2, 0, delete), message(t, 0, 1, b'{"payload": {"op": "c", "ts_'),
            message(t, 0, 2, b"\xff\xfe\x00"), message(t, 0, 3, None),
            message("banking.public.audit_log", 0, 0, wrapped), message(t, 0, 4, b'{"op": "c"}')]


def test_decode_and_quarantine(spark):
    m = spark.createDataFrame(made_up_messages(), S.CHANGE_MESSAGES)
    d = {(r["partition"], r["offset"]): r for r in msg.decode(m).collect()}
    assert set(d) == {(0, 0), (1, 0), (2, 0)}
    assert d[(0, 0)]["key_id"] == 7 and d[(0, 0)]["seq"] == 100 and d[(2, 0)]["key_id"] == 8
    rows = {r["seq"]: r for r in msg.rows_of(msg.decode(m), "account").collect()}
    assert str(rows[100]["balance"]) == "12345678.91" and rows[100]["created_at"] == dt.datetime(2026, 5, 26)
    assert rows[102]["account_id"] == 8 and rows[102]["customer_id"] is None
    q = {(r["partition"], r["offset"]): r["reason"] for r in msg.quarantine(m).collect()}
    assert q == {(0, 1): "bad_json", (0, 2): "not_utf8", (0, 4): "bad_json"}


def test_table_filter_is_union_of_single_filters(spark):
    cm = src.change_messages(spark, data_dir("sf0.01"))
    both = changes.cdc_table_filter(spark, data_dir("sf0.01"))
    singles = [msg.table_filter(cm, [n]) for n in changes.INCLUDE]
    assert both.count() == singles[0].unionByName(singles[1]).count()


def test_capture_lag_ranks(spark):
    folder = data_dir("sf0.01")
    decoded = msg.decode(src.change_messages(spark, folder))
    lags = {}
    for r in decoded.select("topic", (F.unix_millis("timestamp") - F.col("ts_ms")).alias("lag")).collect():
        lags.setdefault(r["topic"], []).append(r["lag"])
    for r in changes.capture_lag_quantiles(spark, folder).collect():
        xs = sorted(lags[r["topic"]])
        assert r["messages"] == len(xs)
        for q, v in ((0.5, r["p50_ms"]), (0.9, r["p90_ms"]), (0.99, r["p99_ms"])):
            lo = sum(x < v for x in xs) / len(xs)
            hi = sum(x <= v for x in xs) / len(xs)
            assert lo - 0.01 <= q <= hi + 0.01


def write_parts(folder, name, out, parts, which):
    """Write parts `which` of a table cut into `parts` row ranges, as <name>-<i>.parquet."""
    t = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    n = t.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    os.makedirs(out, exist_ok=True)
    for i in which:
        pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), os.path.join(out, f"{name}-{i}.parquet"))
