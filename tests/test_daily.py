"""Daily runs that go on from stored state."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import diff
from conftest import data_dir
from ledgerline import schemas as S
from ledgerline.__main__ import main
from ledgerline.jobs import daily
from ledgerline.operators.history import latest_per_key, scd2_merge, upsert
from ledgerline.operators.quality import QualityGateError
from ledgerline.plans import models as M
from ledgerline.plans import refresh, stored
from ledgerline.sources import landing as LD
from ledgerline.sources import tables as src

START = "2026-05-24T00:00:00Z"


def plain_runs(spark, folder, runs):
    """Every run from scratch: all rows up to it ranked, history merged in memory."""
    objects = src.landed_files(spark, folder)
    history = {"customers": None, "account": None}
    out = []
    for run in runs:
        at = F.lit(run["run_at"])
        decoded = LD.decode_objects(objects.where(F.col("modification_time") <= at))
        logs = {t: src.raw_log(spark, folder, t).unionByName(LD.loaded_values(decoded, t).select(*S.RAW_SCHEMA[t].names)).where(
            F.col("ts_ms").isNull() | (F.col("ts_ms") * 1000 <= F.unix_micros(at))) for t in S.TABLES}
        out.append((run["run_id"], "fct_transactions", logs["transactions"].where("op <> 'd'").select("transaction_id").distinct().count(), 0))
        for t, shape, cols, tracked in (("customers", M.shape_customers, M.SCD2_CUSTOMERS, M.CUSTOMER_TRACKED), ("account", M.shape_account, M.SCD2_ACCOUNT, M.ACCOUNT_TRACKED)):
            merged = scd2_merge(history[t], shape(latest_per_key(logs[t], S.PRIMARY_KEY[t])).select(*cols), S.PRIMARY_KEY[t], tracked, at)
            history[t] = spark.createDataFrame(merged.collect(), merged.schema)
            versions = history[t].groupBy(S.PRIMARY_KEY[t]).count()
            out.append((run["run_id"], f"dim_{t}", history[t].count(), versions.where("count > 1").count()))
    return out


def test_runs_equal_runs_from_scratch_and_go_on_in_new_processes(spark, scratch):
    folder = data_dir("sf0.001")
    runs = src.refresh_runs(spark, folder).where("state = 'success'").where(F.col("run_at") >= F.lit(START).cast("timestamp")).orderBy("run_at").collect()
    want = plain_runs(spark, folder, runs[:4])
    target = os.path.join(scratch, "marts")
    # The first run from the command line, as a scheduler would start it.
    at = runs[0]["run_at"].isoformat() + "Z"
    assert main(["daily", "--root", folder, "--target", target, "--run-at", at]) == 0
    first = daily.manifest(spark, target)
    got = {(r["run_id"], r["model"]): r for r in daily.stored_daily_runs(spark, folder, target, START).collect()}
    assert len(got) == 3 * len(runs)
    for run_id, model, rows, repeated in want:
        r = got[run_id, model]
        assert (r["row_count"], r["duplicate_keys"], r["passed"]) == (rows, repeated, repeated == 0)
    # Repeating everything writes nothing and reports the same.
    before = daily.manifest(spark, target)
    again = {(r["run_id"], r["model"]): r for r in daily.stored_daily_runs(spark, folder, target, START).collect()}
    assert again == got and daily.manifest(spark, target) == before
    assert daily.manifest(spark, target, f"{daily.instant_micros(at):020d}.json") == first
    with pytest.raises(ValueError):
        daily.run_day(spark, folder, target, "2026-05-23T00:00:00Z")
    # The current tables, by the one place that names them.
    current = daily.published(spark, target, "fct_transactions")
    assert current.count() == got[runs[-1]["run_id"], "fct_transactions"]["row_count"]
    a, b, na, nb = diff([(r["customer_id"],) for r in daily.published(spark, target, "dim_customers").collect()],
                        [(r["customer_id"],) for r in daily.published(spark, target, "history_customers").collect()])
    assert (na, nb) == (0, 0), (a, b)


def test_a_failing_gate_keeps_the_new_state(spark, scratch):
    # Made-up log: the customer's name changes between two runs, so the dimension repeats a key.
    folder = os.path.join(scratch, "tables")
    for t in S.TABLES:
        rows = [("1", "Ada", "Obi", "a@x", None, "c", 1000, None, 1), ("1", "Ada", "Eze", "a@x", None, "u", 70000, None, 2)] if t == "customers" else []
        spark.createDataFrame(rows, S.RAW_SCHEMA[t]).write.parquet(os.path.join(folder, f"{S.RAW_TABLE[t]}.parquet"))
    spark.createDataFrame([], S.LANDED_FILES).write.parquet(os.path.join(folder, "landed_files.parquet"))
    target = os.path.join(scratch, "marts")
    daily.run_day(spark, folder, target, "1970-01-01T00:01:00Z")
    with pytest.raises(QualityGateError, match="dim_customers"):
        daily.run_day(spark, folder, target, "1970-01-01T00:02:00Z")
    assert sorted(r["last_name"] for r in daily.published(spark, target, "dim_customers").collect()) == ["Eze", "Obi"]
    # The next run goes on from there; nothing is new, so the tables stay.
    with pytest.raises(QualityGateError):
        daily.run_day(spark, folder, target, "1970-01-01T00:03:00Z")
    assert daily.manifest(spark, target)["run_at"] == "1970-01-01T00:03:00Z"


def test_later_runs_store_only_changed_rows_and_publish_the_same(spark, scratch, monkeypatch):
    # Made-up logs of a small bank: (minute of the change, rows).
    def customer(i, minute, last="Obi"):
        return (str(i), "Ada", last, f"{i}@x", None, "u", minute * 60_000, None, minute * 10_000 + i)

    def account(i, owner, minute, balance=1):
        return (i, owner, "SAVINGS", Decimal(balance), "USD", None, "u", minute * 60_000, None, minute * 10_000 + i)

    def transaction(i, acct, minute, amount=5):
        return (i, acct, "deposit", Decimal(amount), None, "COMPLETED", None, "u", minute * 60_000, None, minute * 10_000 + i)

    logs = {
        "customers": [customer(i, 1) for i in range(40)] + [customer(2, 2, "Eze")],
        # Account 3 changes hands, 4 only its balance; 70 appears after its transaction; 3 goes back.
        "account": [account(i, i % 40, 1) for i in range(60)] + [account(3, 9, 2), account(4, 4, 2, 7), account(70, 1, 2), account(3, 3, 3)],
        # Transaction 5 leaves account 5 for 6; in the end half of all change.
        "transactions": [transaction(i, i % 60, 1) for i in range(600)] + [transaction(600, 70, 1), transaction(5, 6, 2), transaction(601, 8, 2)]
        + [transaction(i, i % 60, 3, 8) for i in range(300)],
    }
    folder, target = os.path.join(scratch, "tables"), os.path.join(scratch, "marts")
    raw = {}
    for t, rows in logs.items():
        path = os.path.join(folder, f"{S.RAW_TABLE[t]}.parquet")
        spark.createDataFrame(rows, S.RAW_SCHEMA[t]).write.parquet(path)
        raw[t] = spark.read.parquet(path)
    spark.createDataFrame([], S.LANDED_FILES).write.parquet(os.path.join(folder, "landed_files.parquet"))

    state, written = None, []
    for minute in (1, 2, 3):
        if minute == 3:  # as if no key set fitted in memory
            monkeypatch.setattr(stored, "FEW_KEYS", 0)
            monkeypatch.setattr(refresh, "FEW_KEYS", 0)
        at = f"1970-01-01T00:0{minute}:00Z"
        daily.run_day(spark, folder, target, at, enforce=False)
        _, state = refresh.run_refresh(spark, raw, minute, at, os.path.join(scratch, "whole"), state, enforce=False)
        for table, path in (("fct_transactions", state.fact), ("history_customers", state.customers_history), ("history_account", state.account_history),
                            ("dim_customers", state.dim_customers), ("dim_account", state.dim_account), ("gate", state.gate)):
            got, want = (sorted(map(str, df.collect())) for df in (daily.published(spark, target, table), spark.read.parquet(path)))
            assert got == want, (minute, table)
        run = os.path.join(target, "runs", f"{daily.instant_micros(at):020d}-*", "marts", "fct_transactions")
        written.append(spark.read.option("recursiveFileLookup", "true").parquet(run).count())
    # Ten facts of account 3, and transactions 5, 600 and 601.
    assert written[:2] == [601, 13]


def test_a_null_key_is_replaced_like_any_other(spark):
    old, new = (spark.createDataFrame(rows, "k string, v int") for rows in ([(None, 1), ("a", 1)], [(None, 2)]))
    assert sorted(map(str, upsert(old, new, "k").collect())) == ["Row(k='a', v=1)", "Row(k=None, v=2)"]
