"""Staging, SCD2 history, the fact upsert and the gate, on a worked two-run example and
against run-by-run merging."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from ledgerline import schemas as S
from ledgerline.jobs import models as JM
from ledgerline.jobs import refresh as JR
from ledgerline.operators import metrics as K
from ledgerline.operators.history import latest_per_key, scd2_merge, upsert
from ledgerline.operators.quality import QualityGateError
from ledgerline.plans import models as M
from ledgerline.plans.refresh import run_refresh
from ledgerline.sources import landing as LD
from ledgerline.sources import messages as msg
from ledgerline.sources import tables as src

D = decimal.Decimal


def customers(rows):
    return [(str(k), f, l, e, None, op, ts, None, seq) for k, f, l, e, op, ts, seq in rows]


def accounts(rows):
    return [(k, c, t, D(b), "USD", None, op, ts, None, seq) for k, c, t, b, op, ts, seq in rows]


def txns(rows):
    return [(k, a, t, D(x), r, "COMPLETED", None, "c", ts, None, seq) for k, a, t, x, r, ts, seq in rows]


# Made-up rows of the two-run example: three customers (two namesakes), four accounts,
# five transactions in run 1; an email change, a replay, a late account and one more
# transaction in run 2.
RUN1 = {
    "customers": customers([(1, "Ada", "Obi", "ada@x", "c", 1000, 1), (2, "Ben", "Roy", "ben@x", "c", 1000, 2),
                            (3, "Ada", "Obi", "ada3@x", "c", 1000, 3)]),
    "account": accounts([(10, 1, "current", "100.00", "c", 1000, 4), (11, 1, "savings", "50.00", "c", 1000, 5),
                         (20, 2, "current", "200.00", "c", 1000, 6), (30, 3, "current", "10.00", "c", 1000, 7),
                         (10, 1, "current", "125.50", "u", 2000, 9), (10, 1, "current", "105.50", "u", 2000, 11),
                         (20, 2, "current", "125.00", "u", 3000, 13), (11, 1, "savings", "125.00", "u", 3000, 14),
                         (30, 3, "current", "15.00", "u", 3000, 16)]),
    "transactions": txns([(1, 10, "deposit", "25.50", None, 2000, 8), (2, 10, "withdrawal", "20.00", None, 2000, 10),
                          (3, 20, "transfer", "75.00", 11, 3000, 12), (4, 30, "deposit", "5.00", None, 3000, 15),
                          (5, 40, "deposit", "9.00", None, 3000, 17)]),
}
RUN2 = {
    "customers": RUN1["customers"] + customers([(1, "Ada", "Obi", "ada.new@x", "u", 5000, 20)]),
    "account": RUN1["account"] + accounts([(40, 2, "savings", "0.00", "c", 1000, 18), (40, 2, "savings", "9.00", "u", 3000, 19),
                                           (11, 1, "savings", "100.00", "u", 6000, 22)]),
    "transactions": RUN1["transactions"] + txns([(3, 20, "transfer", "75.00", 11, 3000, 12),
                                                 (6, 11, "withdrawal", "25.00", None, 6000, 21)]),
}


def frames(spark, rows):
    return {t: spark.createDataFrame(rows[t], S.RAW_SCHEMA[t]) for t in S.TABLES}


def test_two_run_example(spark, scratch):
    raw1 = frames(spark, RUN1)
    rep1, state = run_refresh(spark, raw1, 1, "1970-01-01T00:00:04Z", scratch)
    assert all(r["passed"] for r in rep1.collect())
    fact1 = spark.read.parquet(state.fact)
    assert fact1.count() == 5 and fact1.agg(F.sum("amount")).first()[0] == D("134.50")
    assert fact1.where("transaction_id = '5'").first()["customer_id"] is None
    stg_a = {r["account_id"]: r["balance"] for r in M.stg_account(raw1["account"]).collect()}
    assert stg_a["10"] == D("105.50") and stg_a["11"] == D("125.00")
    star = M.star_join(fact1, M.stg_customers(raw1["customers"]), M.stg_account(raw1["account"]))
    assert {r["full_name"]: r["transactions"] for r in K.activity_by_name(star).collect()} == {
        "Ada Obi": 3, "Ben Roy": 1, None: 1}

    raw2 = frames(spark, RUN2)
    with pytest.raises(QualityGateError, match="dim_customers"):
        run_refresh(spark, raw2, 2, "1970-01-01T00:00:07Z", scratch, state)
    rep2, state2 = run_refresh(spark, raw2, 2, "1970-01-01T00:00:07Z", scratch, state, enforce=False)
    report = {r["model"]: r for r in rep2.collect()}
    assert report["fct_transactions"]["passed"] and report["dim_account"]["passed"]
    assert report["dim_customers"]["duplicate_keys"] == 1
    fact2 = spark.read.parquet(state2.fact)
    assert fact2.count() == 6 and fact2.agg(F.sum("amount")).first()[0] == D("159.50")
    assert fact2.where("transaction_id = '5'").first()["customer_id"] == "2"
    hist_c, hist_a = spark.read.parquet(state2.customers_history), spark.read.parquet(state2.account_history)
    assert M.dim_customers(hist_c).count() == 4 and M.dim_customers(hist_c, current_only=True).count() == 3
    assert M.dim_account(hist_a).count() == 5
    assert M.dim_account(hist_a).where("account_id = '11'").first()["balance"] == D("125.00")
    star2 = M.star_join(fact2, M.stg_customers(raw2["customers"]), M.stg_account(raw2["account"]))
    assert {r["full_name"]: r["transactions"] for r in K.activity_by_name(star2).collect()} == {"Ada Obi": 4, "Ben Roy": 2}
    with pytest.raises(ValueError, match="not after"):
        run_refresh(spark, raw2, 3, "1970-01-01T00:00:06Z", scratch, state2)


def test_upsert_rules(spark):
    target = spark.createDataFrame([("1", 1), ("2", 2)], "k string, v int")
    source = spark.createDataFrame([("2", 20), ("3", 30)], "k string, v int")
    merged = upsert(target, source, "k")
    assert sorted(map(tuple, merged.collect())) == [("1", 1), ("2", 20), ("3", 30)]
    assert sorted(map(tuple, upsert(merged, source, "k").collect())) == sorted(map(tuple, merged.collect()))
    with pytest.raises(ValueError):
        upsert(target, source.unionByName(source), "k")


def test_scd2_edge_cases(spark):
    run = "2026-01-02T00:00:00Z"
    hist = spark.createDataFrame([("1", "a", dt.datetime(2026, 1, 1), None), ("2", None, dt.datetime(2026, 1, 1), None),
                                  ("3", "c", dt.datetime(2026, 1, 1), None)], "k string, v string, valid_from timestamp, valid_to timestamp")
    staged = spark.createDataFrame([("1", "a"), ("2", "b"), ("4", "d")], "k string, v string")
    out = {(r["k"], r["valid_to"] is None): r["v"] for r in scd2_merge(hist, staged, "k", ["v"], run).collect()}
    assert out == {("1", True): "a", ("2", False): None, ("2", True): "b", ("3", True): "c", ("4", True): "d"}


@pytest.mark.parametrize("table", ["customers", "account"])
def test_replay_equals_run_by_run(spark, table):
    folder = data_dir("sf0.001")
    raw = src.raw_log(spark, folder, table)
    runs = src.refresh_runs(spark, folder).where("state = 'success'").orderBy("run_at").limit(6)
    key = S.PRIMARY_KEY[table]
    tracked, cols, shape, replay = ((M.CUSTOMER_TRACKED, M.SCD2_CUSTOMERS, M.shape_customers, M.scd2_customers)
                                    if table == "customers" else
                                    (M.ACCOUNT_TRACKED, M.SCD2_ACCOUNT, M.shape_account, M.scd2_account))
    history = None
    for r in runs.collect():
        seen = raw.where(F.col("ts_ms") * 1000 <= F.unix_micros(F.lit(r["run_at"])))
        staged = shape(latest_per_key(seen, key)).select(*cols)
        history = scd2_merge(history, staged, key, tracked, F.lit(r["run_at"]))
        history = spark.createDataFrame(history.collect(), history.schema)
    want = [tuple(x) for x in history.collect()]
    got = [tuple(x) for x in replay(raw, runs.select("run_id", "run_at")).select(*history.columns).collect()]
    a, b, na, nb = diff(got, want)
    assert (na, nb) == (0, 0), (a, b)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_incremental_merge_equals_rebuild(spark, sf, scratch):
    folder = data_dir(sf)
    merged = JR.fct_incremental_merge(spark, folder, out=scratch)
    full = JM.fct_transactions(spark, folder)
    a, b, na, nb = diff([tuple(r) for r in merged.collect()], [tuple(r) for r in full.select(*merged.columns).collect()])
    assert (na, nb) == (0, 0), (a, b)


def test_replay_report_matches_run_by_run(spark, scratch):
    folder = data_dir("sf0.001")
    raw = src.raw_logs(spark, folder)
    runs = src.refresh_runs(spark, folder).where("state = 'success'").orderBy("run_at").limit(3).collect()
    replay = {(r["run_id"], r["model"]): r["duplicate_keys"] for r in JR.refresh_history_replay(spark, folder).collect()}
    state = None
    for r in runs:
        at = r["run_at"].replace(tzinfo=dt.timezone.utc).isoformat()
        rep, state = run_refresh(spark, raw, r["run_id"], at, os.path.join(scratch, "t"), state, enforce=False)
        for row in rep.collect():
            assert replay[(r["run_id"], row["model"])] == row["duplicate_keys"]


def test_daily_refresh_passes(spark, scratch):
    rows = JR.daily_refresh(spark, data_dir("sf0.01"), target=scratch).collect()
    assert [r["model"] for r in rows] == ["fct_transactions", "dim_customers", "dim_account"]
    assert all(r["passed"] for r in rows)


def test_end_to_end_fact(spark, scratch):
    folder = data_dir("sf0.01")
    fact = JR.end_to_end_refresh(spark, folder, out=scratch)
    assert fact.count() == fact.select("transaction_id").distinct().count()
    raw_keys = JM.fct_transactions(spark, folder).select("transaction_id")
    assert raw_keys.join(fact, "transaction_id", "left_anti").count() == 0
    assert fact.count() > raw_keys.count()
    # All columns, from the same logs ranked here at once.
    decoded = LD.decode_objects(src.landed_files(spark, folder))
    streamed = msg.decode(src.change_messages(spark, folder))
    logs = {t: src.raw_log(spark, folder, t).unionByName(LD.loaded_values(decoded, t).select(*S.RAW_SCHEMA[t].names)).unionByName(msg.rows_of(streamed, t))
            for t in ("account", "transactions")}
    want = M.fct_transactions(M.stg_transactions(logs["transactions"]), M.stg_account(logs["account"]))
    a, b, na, nb = diff([tuple(r) for r in fact.collect()], [tuple(r) for r in want.select(*fact.columns).collect()])
    assert (na, nb) == (0, 0), (a, b)
    for table in ("history_customers", "history_account", "dim_customers", "dim_account", "gate"):
        assert os.path.isdir(os.path.join(scratch, "marts", table))
    again = JR.end_to_end_refresh(spark, folder, out=scratch)
    a, b, na, nb = diff([tuple(r) for r in again.collect()], [tuple(r) for r in fact.collect()])
    assert (na, nb) == (0, 0), (a, b)


def test_delete_modes(spark):
    # Made-up log: key 1 is inserted then deleted; key 2 is inserted, deleted, inserted again.
    log = spark.createDataFrame([(1, "a", "c", 1, 1), (1, None, "d", 2, 2), (2, "b", "c", 1, 3), (2, None, "d", 2, 4),
                                 (2, "b2", "c", 3, 5)], "k bigint, v string, op string, ts_ms bigint, seq bigint")
    ignore = {r["k"]: r["v"] for r in latest_per_key(log, "k").collect()}
    apply = {r["k"]: r["v"] for r in latest_per_key(log, "k", deletes="apply").collect()}
    assert ignore == {1: "a", 2: "b2"}
    assert apply == {2: "b2"}


def test_changes_between_runs_collapse(spark):
    # Made-up customer log: A at 5 s; then B at 12 s and back to A at 15 s, before run 2.
    rows = customers([(1, "Ada", "Obi", "a@x", "c", 5000, 1), (1, "Ada", "Obi", "b@x", "u", 12000, 2),
                      (1, "Ada", "Obi", "a@x", "u", 15000, 3)])
    raw = spark.createDataFrame(rows, S.RAW_CUSTOMERS)
    runs = spark.createDataFrame([(1, dt.datetime(1970, 1, 1, 0, 0, 10)), (2, dt.datetime(1970, 1, 1, 0, 0, 20))],
                                 "run_id int, run_at timestamp")
    history = M.scd2_customers(raw, runs).collect()
    assert len(history) == 1 and history[0]["email"] == "a@x" and history[0]["valid_to"] is None
